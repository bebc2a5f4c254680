"""Label the languages of a text, word by word.

Scripts narrow down the languages a word can belong to. Short letter sequences score every word in
the languages left, and a Viterbi search with a price for each change of language joins the words
to spans. The language that covers most of the letters is that of the document.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import (
    NOT_SPACE,
    Words,
    crc_part,
    eight_bytes,
    map_texts,
    pieces,
    ranges,
    schema_with,
    without,
    words,
)

#: About how many labelled documents the model learns from; they are drawn evenly by id.
SAMPLE_DOCUMENTS = 20_000
#: What a change of language costs, in natural logarithms of a probability.
SWITCH_COST = 12.0
UNKNOWN = "und"
_SLOTS = 1 << 16
_GRAM = 4
_FOREIGN = -60.0

#: Scripts whose names begin alike are told apart by two words.
_SHARED_NAMES = frozenset("OLD TAI NEW LINEAR INSCRIPTIONAL".split())
#: Japanese mixes its two syllabaries within words.
_KANA = frozenset(("HIRAGANA", "KATAKANA", "KATAKANA-HIRAGANA"))
_SCRIPTS = 256


@lru_cache(1)
def _script_table() -> np.ndarray:
    """The number of the script of every code point that is a letter, else 0. A letter's Unicode name
    begins with its script; variants such as full-width letters belong to that of the plain letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    numbers: dict[str, int] = {}
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if char.isalpha():
            plain = next(filter(str.isalpha, unicodedata.normalize("NFKC", char)), char)
            name = unicodedata.name(plain, "OTHER").split()
            script = " ".join(name[:2]) if name[0] in _SHARED_NAMES else name[0]
            script = "KANA" if script in _KANA else script
            table[point] = numbers.setdefault(script, min(len(numbers) + 1, _SCRIPTS - 1))
    return table


@dataclass
class Model:
    languages: list[str]  # the most frequent first
    scores: np.ndarray  # slot x language
    scripts: np.ndarray  # language x script: whether the language uses it


def letter_scripts(data: np.ndarray) -> np.ndarray:
    """For each byte that begins a letter the number of its script, else 0."""
    table = _script_table()
    scripts = np.where(np.arange(256) < 128, table[:256], 0).astype(np.uint8)[data]
    lead = np.flatnonzero(data >= 0xC0)
    a, b, c, d = (data[np.minimum(lead + i, len(data) - 1)].astype(np.int64) for i in range(4))
    b, c, d = b & 63, c & 63, d & 63
    two, three = (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c
    four = (a & 7) << 18 | b << 12 | c << 6 | d
    scripts[lead] = table[np.where(a < 0xE0, two, np.where(a < 0xF0, three, four))]
    return scripts


def _grams(text: Words) -> np.ndarray:
    """For each byte the slot of the letter sequence that begins there."""
    gram = eight_bytes(text.data)[: len(text.data) - 8] & np.uint64((1 << 8 * _GRAM) - 1)
    return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 16)).astype(np.int64)


def learn_languages(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from the texts and labels (``lang``) of about ``sample_documents`` documents.

    Fewer documents are all used. Null labels and null texts teach nothing.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, sample_documents / max(labelled.select("lang").count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            text = words(batch["text"], NOT_SPACE, True)
            slots, scripts = _grams(text), letter_scripts(text.data)
            edges = np.append(text.start, len(slots))[text.first]
            for lang, a, b in zip(batch["lang"].to_pylist(), edges, edges[1:]):
                n = seen.setdefault(lang, np.zeros(_SLOTS + _SCRIPTS, np.int64))
                n[:_SLOTS] += np.bincount(slots[a:b], minlength=_SLOTS)
                n[_SLOTS:] += np.bincount(scripts[a:b], minlength=_SCRIPTS)
        for lang, n in seen.items():
            slot = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slot)), pa.array(slot), pa.array(n[slot])],
                ["lang", "slot", "n"],
            )

    sample = labelled.where(drawn).select("lang", "text")
    counts = map_texts(sample, count, "lang string, slot long, n long")
    table = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(table["lang"]))
    if not languages:
        return Model([], np.zeros((_SLOTS, 0), np.float32), np.zeros((0, _SCRIPTS), bool))
    number = {x: i for i, x in enumerate(languages)}
    n = np.zeros((_SLOTS + _SCRIPTS, len(languages)))
    n[table["slot"], [number[x] for x in table["lang"]]] = table["n"]
    order = np.argsort(-n[:_SLOTS].sum(0), kind="stable")
    grams, letters = n[:_SLOTS, order], n[_SLOTS:, order]
    scores = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * _SLOTS))
    letters[0] = 0  # bytes that begin no letter
    scripts = (letters >= 0.01 * np.maximum(letters.sum(0), 1)).T
    # Neighbouring sequences overlap: each counts for its own letter only.
    scores = ((scores - scores.mean(1, keepdims=True)) / _GRAM).astype(np.float32)
    return Model([languages[i] for i in order], scores, scripts)


def word_scores(text: Words, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of every word in every language, the number of its letters, and whether any language
    uses its script."""
    scripts = letter_scripts(text.data)
    letters = np.add.reduceat((scripts > 0).astype(np.int64), text.start)
    users = np.packbits(model.scripts, axis=0)[:, scripts]  # one bit for each language
    users = np.bitwise_or.reduceat(users, text.start, axis=1)
    fits = np.unpackbits(users, axis=0, count=len(model.languages)).T.astype(bool)
    sums = np.zeros((len(text.data) - 7, len(model.languages)))
    np.cumsum(model.scores[_grams(text)], axis=0, out=sums[1:], dtype=np.float64)
    scores = sums[text.end] - sums[np.maximum(text.start - 1, 0)]
    known = fits.any(1)
    scores[~fits & known[:, None]] = _FOREIGN
    scores[~known] = 0
    return scores, letters, known


def best_labels(scores: np.ndarray, first: np.ndarray, cost: float) -> np.ndarray:
    """The most probable language of each word if every change within a text costs ``cost``."""
    totals = np.add.reduceat(np.append(scores, np.zeros((1, scores.shape[1])), 0), first[:-1])
    best = np.where(np.diff(first) > 0, totals.argmax(1), 0)
    mixed = _may_change(scores, first, best, cost)
    label = np.repeat(best, np.diff(first)).astype(np.int16)
    where = ranges(first[:-1][mixed], np.diff(first)[mixed])
    if len(where):
        edges = np.concatenate([[0], np.cumsum(np.diff(first)[mixed])])
        label[where] = _search(scores[where], edges, cost)
    return label


def _may_change(
    scores: np.ndarray, first: np.ndarray, best: np.ndarray, cost: float
) -> np.ndarray:
    """Texts in which some span gains more than half of ``cost`` in another language than the best
    one. In all others no changes can pay: there are at least half as many as spans."""
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    own = scores[np.arange(len(scores)), best[row]]
    out = np.zeros(len(size), bool)
    for other in range(scores.shape[1]):
        gain = np.cumsum(scores[:, other] - own)
        before = gain - (scores[:, other] - own)
        # Each text lies far below the one before it, so that a running minimum starts anew.
        drop = row * (4.0 + 2 * np.abs(gain).max(initial=0))
        rise = gain - drop - np.minimum.accumulate(before - drop)
        out[row[rise > cost / 2]] = True
    return out


def _search(scores: np.ndarray, first: np.ndarray, cost: float) -> np.ndarray:
    """All texts advance together, one word at a time; the longest come first so that those still
    running lie side by side."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    stay = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    best = np.zeros((len(size), scores.shape[1]))
    for t, n in enumerate(running.tolist()):
        at = start[:n] + t
        if t:
            came = best[:n]
            lead = came.argmax(1)
            change = came[np.arange(n), lead][:, None] - cost
            leader[at], stay[at] = lead, came >= change
            best[:n] = np.maximum(came, change)
        best[:n] += scores[at]
    label = np.zeros(len(scores), np.int16)
    state = best.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = start[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], leader[at])
    return label


def identify_languages(docs: DataFrame, model: Model, switch_cost: float = SWITCH_COST) -> DataFrame:
    """Label the languages of every whole text.

    Adds ``lang_pred`` (the language that covers most letters), ``lang_score`` (the share of the
    letters it covers, 0 to 1) and ``lang_spans`` (first word, word after the last, language), in
    place of columns of these names. Words are cut at white space. A null text or one without a
    letter gets ``und``, score 0 and no spans; so does every text if the model knows no language.
    No language covers words in a script that none of those known uses; a text of such words alone
    gets the most frequent language and score 0.
    Equal coverage goes to the language more frequent in the sample.
    """
    docs = without(docs, "lang_pred", "lang_score", "lang_spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield _label(batch, shared.value, switch_cost)

    spans = "array<struct<start:int,end:int,lang:string>>"
    added = f"lang_pred string, lang_score double, lang_spans {spans}"
    return map_texts(docs, label, schema_with(docs, added))


def _label(batch: pa.RecordBatch, model: Model, cost: float) -> pa.RecordBatch:
    text, rows, known = words(batch["text"], NOT_SPACE, True), batch.num_rows, len(model.languages)
    covered = np.zeros((rows, max(known, 1)))
    total = np.zeros(rows)
    edge = label = np.zeros(0, np.int64)
    if known and len(text):
        scores, letters, fits = word_scores(text, model)
        label = best_labels(scores, text.first, cost)
        covered += np.bincount(
            text.row * known + label, weights=letters * fits, minlength=rows * known
        ).reshape(rows, known)
        total += np.bincount(text.row, letters, rows)
        new = np.ones(len(text), bool)
        new[1:] = (label[1:] != label[:-1]) | (text.row[1:] != text.row[:-1])
        edge = np.flatnonzero(new & (total[text.row] > 0))
    best, named = covered.argmax(1), total > 0
    score = np.where(named, covered[np.arange(rows), best] / np.maximum(total, 1), 0.0)
    names = [*model.languages, UNKNOWN]
    row = text.row[edge] if len(edge) else edge
    stop = np.minimum(np.append(edge[1:], len(text))[: len(edge)], text.first[row + 1])
    spans = pa.StructArray.from_arrays(
        [
            pa.array((edge - text.first[row]).astype(np.int32)),
            pa.array((stop - text.first[row]).astype(np.int32)),
            pa.array([names[i] for i in label[edge].tolist()], pa.string()),
        ],
        ["start", "end", "lang"],
    )
    at = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            *batch.columns,
            pa.array([names[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), named)]),
            pa.array(score),
            pa.ListArray.from_arrays(pa.array(at), spans),
        ],
        [*batch.schema.names, "lang_pred", "lang_score", "lang_spans"],
    )


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Per document its predicted language; every fourth document by checksum is held out from
    learning, to measure how well the model does on texts it never saw."""
    held_out = crc_part("doc_id", 4) == 2
    model = learn_languages(docs.select("doc_id", "text", "lang").where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
