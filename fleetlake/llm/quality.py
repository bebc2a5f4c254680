"""Judge documents by how far their characters and words diverge from their language.

The references are learned from the corpus: for every language, how its text divides over classes
of characters and over the words that are common in it. A document is compared with the nearest
reference by Jensen-Shannon distance, if it is long enough for its own shares to mean anything.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import LOWER, bytes_of, map_texts, pieces, schema_with, without

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Distances beyond which a document is rejected, and the lengths from which they count.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.28, 200
MAX_WORD_DISTANCE, MIN_WORDS_COMPARED = 0.4, 50
#: A word is common if it makes up this share of a language's words.
COMMON_SHARE = 1 / 250
#: A language gets a reference if it makes up this share of all words.
LANGUAGE_SHARE = 1 / 1000
SYMBOLS = "#*$%&|<>"
_REMEMBERED = 300_000
_SPACES = " \t\n\x0b\x0c\r"
_CLASSES = ["lower case", "upper case", "digit", "white space", "symbol", "punctuation", "other"]


def _class_of(byte: int) -> int:
    char = chr(byte)
    tests = (
        char.islower() or byte >= 0xC0,  # beyond ASCII a character counts by its first byte
        char.isupper(),
        char.isdigit(),
        char in _SPACES,
        char in SYMBOLS,
        char.isprintable(),
        True,
    )
    return tests.index(True)


_CLASS = np.array([_class_of(b) for b in range(256)])
_CONTINUES = np.array([0x80 <= b < 0xC0 for b in range(256)])


@dataclass
class References:
    words: list[bytes]  # common in some language
    word_shares: np.ndarray  # language x word, all other words last
    character_shares: np.ndarray  # language x class


def character_counts(column: pa.Array) -> np.ndarray:
    """How many characters of each class every text has."""
    data, offsets = bytes_of(column)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    first = ~_CONTINUES[data]
    slot = row[first] * len(_CLASSES) + _CLASS[data[first]]
    return np.bincount(slot, minlength=len(column) * len(_CLASSES)).reshape(len(column), -1)


def learn_references(docs: DataFrame) -> References:
    """Learn from all whole texts with a language (column ``lang``).

    Words are counted over the whole corpus before the common ones are chosen, however it is
    partitioned. The driver gets at most ``1 / COMMON_SHARE`` words of at most ``1 / LANGUAGE_SHARE``
    languages.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter[bytes]] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(_CLASSES), np.int64))
        for batch in pieces(batches, "text"):
            characters = character_counts(batch["text"])
            for lang, text, own in zip(batch["lang"].to_pylist(), batch["text"], characters):
                words[lang].update(_lowered(text.as_py() or "").split())
                classes[lang] += own
            if sum(map(len, words.values())) > _REMEMBERED:
                yield _counts(words, classes)
                words.clear()
                classes.clear()
        yield _counts(words, classes)

    texts = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = map_texts(texts, count, "lang string, kind string, key binary, n long")
    counts = counts.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).checkpoint()
    totals = counts.where("kind = 'words'").select("lang", F.col("n").alias("total"))
    corpus = totals.agg(F.sum("total")).first()[0] or 0
    totals = totals.where((F.col("total") > 0) & (F.col("total") >= corpus * LANGUAGE_SHARE))
    common = (F.col("kind") != "word") | (F.col("n") >= F.col("total") * COMMON_SHARE)
    rows = counts.join(totals, "lang").where(common).collect()

    languages = sorted({r["lang"] for r in rows})
    words = sorted({bytes(r["key"]) for r in rows if r["kind"] == "word"})
    place = {w: i for i, w in enumerate(words)}
    word_shares = np.zeros((len(languages), len(words) + 1))
    character_shares = np.zeros((len(languages), len(_CLASSES)))
    for r in rows:
        i = languages.index(r["lang"])
        if r["kind"] == "word":
            word_shares[i, place[bytes(r["key"])]] = r["n"] / r["total"]
        elif r["kind"] == "class":
            character_shares[i, int(bytes(r["key"]))] = r["n"]
    word_shares[:, -1] = 1 - word_shares.sum(1)
    return References(words, word_shares, _shares(character_shares))


def _counts(words: dict[str, Counter[bytes]], classes: dict[str, np.ndarray]) -> pa.RecordBatch:
    langs, kinds, keys, counts = [], [], [], []
    for lang, seen in words.items():
        langs += [lang] * (1 + len(_CLASSES) + len(seen))
        kinds += ["words"] + ["class"] * len(_CLASSES) + ["word"] * len(seen)
        keys += [b"", *(str(i).encode() for i in range(len(_CLASSES))), *seen]
        counts += [seen.total(), *classes[lang].tolist(), *seen.values()]
    columns = [
        pa.array(langs, pa.string()),
        pa.array(kinds, pa.string()),
        pa.array(keys, pa.binary()),
        pa.array(counts, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "kind", "key", "n"])


def _lowered(text: str) -> bytes:
    return text.encode().translate(LOWER.tobytes())


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The distance between each row of ``p`` and ``q``, from 0 (equal) to 1 (nothing shared)."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.nan_to_num(p * np.log2(p / middle)) + np.nan_to_num(q * np.log2(q / middle))
    return np.sqrt(np.maximum(parts.sum(1) / 2, 0))


def _nearest(shares: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The distance of each row to the nearest reference; 0 without references."""
    found = [jensen_shannon(shares, r) for r in references]
    return np.min(found, axis=0) if found else np.zeros(len(shares))


def text_measures(text: str, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, and words in repeated runs of three."""
    characters = len(text) - sum(map(text.count, _SPACES))
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    repeated = 0
    if len(seen) < len(runs):
        counted = 0  # words before this one are already judged
        for i, run in enumerate(runs):
            if seen[run] > 1:
                repeated += i + 3 - max(i, counted)
                counted = i + 3
    return characters, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


_ADDED = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "character_distance": "double",
    "word_distance": "double",
    "kept": "boolean",
}


def judge_documents(docs: DataFrame, references: References) -> DataFrame:
    """Measure every whole text and decide whether it reads like a language.

    Adds the columns of ``_ADDED`` in place of columns of these names. Words are cut at ASCII white
    space. ``base_failed`` says that a text has fewer than 50 words or that more than half of them
    lie in runs of three words that occur again. Other texts are kept if neither distance exceeds
    its limit; a distance counts only from a minimum length on, and not if there are no references.
    Null and empty texts have no words and fail. Rows that repeat are judged each.
    """
    docs = without(docs, *_ADDED)
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            measured = _judge(batch["text"], shared.value)
            columns = [pa.array(measured[name]) for name in _ADDED]
            names = [*batch.schema.names, *_ADDED]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    added = ", ".join(f"{name} {kind}" for name, kind in _ADDED.items())
    return map_texts(docs, judge, schema_with(docs, added))


def _judge(column: pa.Array, references: References) -> dict[str, np.ndarray]:
    measures = np.zeros((len(column), 5), np.int64)
    common = np.zeros((len(column), len(references.words) + 1))
    for i, text in enumerate(column.to_pylist()):
        text = text or ""
        words = text.encode().split()
        seen = Counter(_lowered(text).split())
        measures[i] = len(words), *text_measures(text, words)
        common[i, :-1] = [seen[w] for w in references.words]
    n_words, repeated = measures[:, 0], measures[:, 4]
    common[:, -1] = n_words - common.sum(1)
    characters = character_counts(column)
    by_character = _nearest(_shares(characters), references.character_shares)
    by_word = _nearest(_shares(common), references.word_shares)
    failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
    far = (by_character > MAX_CHARACTER_DISTANCE) & (characters.sum(1) >= MIN_CHARACTERS)
    far |= (by_word > MAX_WORD_DISTANCE) & (n_words >= MIN_WORDS_COMPARED)
    found = [*measures.T, failed, by_character, by_word, ~failed & ~far]
    return dict(zip(_ADDED, found))


def document_quality(docs: DataFrame) -> DataFrame:
    """Per document its measures, its distances to the nearest language, and the verdict."""
    references = learn_references(docs.select("lang", "text"))
    return judge_documents(docs.select("doc_id", "text"), references).drop("text")
