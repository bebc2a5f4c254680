"""Encode documents with a byte-level BPE vocabulary, and decode ids to text.

Frequent words of the corpus are compiled into a minimal acyclic transducer: equal endings share
states, and the numbers on the arcs of a word add up to its place in a list of ready-made ids. The
transducer is one array that each Python worker maps from a file. Words that it lacks are merged
pair by pair with the vocabulary's own merge ranks, so the ids never depend on the word list.
"""

from __future__ import annotations

import json
import tempfile
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import bytes_of, map_texts, pieces, ranges, schema_with, without

#: How byte-level vocabularies split text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A word enters the lexicon if it makes up this share of all words, so there are at most as many
#: words as its inverse.
FREQUENT_SHARE = 1 / 50_000
LONGEST_FREQUENT = 64
_REMEMBERED = 400_000
_NO_MERGE = (1 << 60, -1)


class Vocabulary:
    """A byte-level BPE vocabulary as read from the JSON file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        letters = _letters_of_bytes()
        byte_of = {c: b for b, c in letters.items()}
        vocab = read["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.ids = [vocab[letters[b]] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(read["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        spelled = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        self.spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one pre-token: the pair merged earliest in training is merged first."""
        parts, merges = [self.ids[b] for b in word], self.merges
        if len(parts) > LONGEST_FREQUENT:
            return self._merge_long(parts)
        ranks = [merges.get(p, _NO_MERGE) for p in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NO_MERGE:
            i = ranks.index(best)
            parts[i] = best[1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merges.get((parts[i - 1], parts[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = merges.get((parts[i], parts[i + 1]), _NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same for long pre-tokens: each pass merges all occurrences of the best pair."""
        while known := [m for p in zip(parts, parts[1:]) if (m := self.merges.get(p))]:
            best, out, i = min(known), [], 0
            while i < len(parts):
                if self.merges.get((parts[i], parts[i + 1] if i + 1 < len(parts) else -1)) == best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts


def _letters_of_bytes() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Lexicon:
    """A minimal acyclic transducer from words to ids, held in one array of whole numbers."""

    def __init__(self, cells: np.ndarray):
        sizes, at = cells[:4].tolist(), 4
        arcs, states, words, ids = sizes
        parts = []
        for size in (arcs, arcs, arcs, states, words + 1, ids):
            parts.append(cells[at : at + size])
            at += size
        self.arc, self.target, self.before, self.final, self.first, self.ids = parts

    @staticmethod
    def compile(entries: dict[bytes, list[int]]) -> np.ndarray:
        """The array of a lexicon with these words and ids."""
        words = sorted(w for w in entries if w)
        known: dict[tuple, int] = {}
        states: list[tuple[bool, list]] = []

        def state(low: int, high: int, depth: int) -> int:
            final = low < high and len(words[low]) == depth
            at, arcs = low + final, []
            while at < high:
                byte, end = words[at][depth], at
                while end < high and words[end][depth] == byte:
                    end += 1
                arcs.append((byte, state(at, end, depth + 1), at - low))
                at = end
            key = (final, *arcs)
            if key not in known:
                known[key] = len(states)
                states.append((final, arcs))
            return known[key]

        start = state(0, len(words), 0)
        arcs = [(s * 256 + b, t, n) for s, (_, own) in enumerate(states) for b, t, n in own]
        ids = [entries[w] for w in words]
        first = np.cumsum([0, *map(len, ids)])
        return np.concatenate(
            [
                [len(arcs), len(states) + 1, len(words), int(first[-1])],
                *np.array(arcs, np.int64).reshape(-1, 3).T,
                [s[0] for s in states],
                [start],  # after the states' ends, the state to begin with
                first,
                [i for own in ids for i in own],
            ]
        ).astype(np.int32)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The places in the list of ids of many words at once, -1 for words it lacks."""
        size = np.diff(offsets)
        place, at = np.full(len(size), -1), np.flatnonzero(size > 0)
        state, before, depth = np.full(len(at), self.final[-1]), np.zeros(len(at), np.int64), 0
        while at.size and len(self.arc):
            key = state * 256 + data[offsets[at] + depth]
            arc = np.minimum(np.searchsorted(self.arc, key), len(self.arc) - 1)
            on = self.arc[arc] == key
            at, arc, before, depth = at[on], arc[on], before[on], depth + 1
            state, before = self.target[arc].astype(np.int64), before + self.before[arc]
            over = size[at] == depth
            full = over & (self.final[state] == 1)
            place[at[full]] = before[full]
            at, state, before = at[~over], state[~over], before[~over]
        return place


def _mapped(cells: np.ndarray) -> np.ndarray:
    """The array mapped from a file, which has no name any more once it is mapped."""
    with tempfile.TemporaryFile() as file:
        cells.tofile(file)
        file.flush()
        return np.memmap(file, np.int32, "r")


class Encoder:
    """Encodes texts; keeps the ids of the words it met last."""

    def __init__(self, vocabulary: Vocabulary, cells: np.ndarray):
        self.vocabulary, self.lexicon = vocabulary, Lexicon(_mapped(cells))
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def split(self, text: str) -> list[str]:
        """Pre-tokens; special strings stand alone."""
        if self.special is None or not self.special.search(text):
            return PRE_TOKEN.findall(text)
        out = []
        for part in self.special.split(text):
            out += [part] if part in self.vocabulary.special else PRE_TOKEN.findall(part)
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin."""
        if len(self.number) > _REMEMBERED:
            self._forget()
        split = [self.split(t or "") for t in texts]
        self._learn(list(set().union(*split).difference(self.number)))
        place = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        first = np.array(self.ends)
        count = np.diff(first)[place]
        ids = np.array(self.ids)[ranges(first[place], count)]
        ends = np.concatenate([[0], np.cumsum(count)])
        return ids, ends[np.cumsum([0, *map(len, split)])]

    def _learn(self, words: list[str]) -> None:
        lexicon, special = self.lexicon, self.vocabulary.special
        places = lexicon.find(*bytes_of(pa.array(words, pa.string()))).tolist()
        for word, place in zip(words, places):
            if word in special:
                self.ids.append(special[word])
            elif place >= 0:
                self.ids.extend(lexicon.ids[lexicon.first[place] : lexicon.first[place + 1]].tolist())
            else:
                self.ids.extend(self.vocabulary.merge(word.encode()))
            self.number[word] = len(self.number)
            self.ends.append(len(self.ids))


_in_use: list = []


def _encoder(shared: tuple[Vocabulary, np.ndarray]) -> Encoder:
    """The encoder of this Python worker, which runs many tasks with the same vocabulary."""
    if not _in_use or _in_use[0] is not shared:
        _in_use[:] = [shared, Encoder(*shared)]
    return _in_use[1]


def frequent_words(docs: DataFrame) -> list[str]:
    """Pre-tokens of the words that make up at least ``FREQUENT_SHARE`` of all words of the documents.

    Each task leaves out words below that share of its own text; a word that reaches the share in
    the whole corpus reaches it in some task too.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in pieces(batches, "text"):
            for text in batch["text"].to_pylist():
                seen.update((text or "").split())
            if len(seen) > _REMEMBERED:
                yield _counts(seen)
                seen = Counter()
        yield _counts(seen)

    counts = map_texts(docs.select("text"), count, "word string, n long, total long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    counts = counts.where(F.col("total").isNotNull() | (F.col("n") > 1)).persist()
    total = counts.agg(F.sum("total")).first()[0] or 0
    rows = counts.where(F.col("word").isNotNull() & (F.col("n") >= total * FREQUENT_SHARE))
    words = [r["word"] for r in rows.select("word").collect()]
    counts.unpersist()
    return sorted({part for word in words for part in PRE_TOKEN.findall(f" {word}")})


def _counts(seen: Counter[str]) -> pa.RecordBatch:
    total = seen.total()
    kept = [(w, n) for w, n in seen.items() if n >= total * FREQUENT_SHARE]
    words, counts = zip(*kept) if kept else ((), ())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([None, *words], pa.string()),
            pa.array([None, *counts], pa.int64()),
            pa.array([total, *[None] * len(kept)], pa.int64()),
        ],
        ["word", "n", "total"],
    )


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``ids``, the token ids of every whole text, in place of a column of that name.

    Special strings inside a text become their special token; no begin or end tokens are added.
    Null and empty texts have no ids. Rows that repeat are encoded each. The driver reads the
    vocabulary file, so executors need no copy.
    """
    docs = without(docs, "ids")
    vocabulary = Vocabulary(vocabulary_path)
    words = [w.encode() for w in frequent_words(docs)]
    cells = Lexicon.compile({w: vocabulary.merge(w) for w in words if len(w) <= LONGEST_FREQUENT})
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, cells))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in pieces(batches, "text"):
            ids, offsets = encoder.encode(batch["text"].to_pylist())
            column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "ids"])

    return map_texts(docs, encode, schema_with(docs, "ids array<int>"))


def decode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``decoded``, the text that the column ``ids`` spells, in place of a column of that name.

    Bytes that form no character become U+FFFD. Null or no ids give an empty text.
    """
    docs = without(docs, "decoded")
    spelled = Vocabulary(vocabulary_path).spelled
    shared = docs.sparkSession.sparkContext.broadcast(spelled)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(shared.value), np.uint8)
        size = np.array([len(x) for x in shared.value])
        start = np.cumsum(size) - size
        for batch in batches:
            column = batch["ids"]
            ids = column.flatten().to_numpy(zero_copy_only=False)
            own = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            text = data[ranges(start[ids], size[ids])].tobytes()
            ends = np.concatenate([[0], np.cumsum(size[ids])])
            at = ends[np.concatenate([[0], np.cumsum(own)])].tolist()
            texts = [text[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"]
            )

    return map_texts(docs, decode, schema_with(docs, "decoded string"))


def encoded_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    encoded = encode_documents(docs.select("doc_id", "text"), vocabulary_path).drop("text")
    return decode_documents(encoded, vocabulary_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
