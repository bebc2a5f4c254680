"""Align the tokens of two tokenizers over the same texts.

Tokens of both sides are ranges of the text's bytes. Wherever a token of either side ends at the same
byte, the two are linked and the text is cut, so between two cuts the same bytes are spelled by both.
All documents of a batch are merged in lockstep: one vector holds a pointer into each side for every
stretch of text, each step advances the pointers that lag behind, and stretches that are through leave
the vector.

Two linked tokens end together, so one is the end of the other. A vocabulary has few such pairs (at
most one for each byte of each of its tokens), whatever the size of the corpus, so counts of linked
pairs can be shared with every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.bpe import Vocabulary
from fleetlake.llm.sentencepieces import PieceModel, encode_in_parts
from fleetlake.llm.text import bytes_of, map_texts, pieces, ranges, schema_with, without
from fleetlake.session import fresh_workspace

#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A place where that always splits.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: Bytes of text that one place of the merging vector covers.
STRETCH = 256
#: What follows an id inside a group's side, after side A and after the group.
_MARKS = ",|;"


class ByteTokens:
    """Token ids by a byte-level BPE vocabulary; special strings are ordinary text."""

    def __init__(self, vocabulary: Vocabulary):
        order = [*vocabulary.ids, *(merged for _, merged in sorted(vocabulary.merges.values()))]
        ranks = {vocabulary.spelled[token]: rank for rank, token in enumerate(order)}
        self.id_of_rank = np.array(order, np.int32)
        self.encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin."""
        ranks, offsets = encode_in_parts(texts, self.encoding.encode_ordinary, _WORD_START)
        return self.id_of_rank[ranks], offsets


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.tokens = tokens

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.start[ids], self.size[ids])]


class Aligner:
    """Both tokenizers, and all pairs of their tokens that can be linked."""

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        self.tokens, self.pieces = ByteTokens(vocabulary), PieceModel(model)
        self.a = Spelling(vocabulary.spelled)
        spelled, size = self.pieces.spelled.tobytes(), self.pieces.spelled_size.tolist()
        self.b = Spelling([spelled[i : i + n] for i, n in zip(self.pieces.spelled_start.tolist(), size)])
        self.pairs = _pairs_ending_alike(self.a.tokens, self.b.tokens)
        ids = range(max(len(size), len(vocabulary.spelled)))
        self.names = Spelling([f"{i}{mark}".encode() for i in ids for mark in _MARKS])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """For each side the ids of a space and each text, and where those of each text begin.

        Texts that the two sides spell differently, and empty ones, have no ids.
        """
        texts = pa.array([f" {text}" if text else "" for text in column.to_pylist()], pa.string())
        a, a_first = self.tokens.encode(texts.to_pylist())
        b, b_first, *_ = self.pieces.encode(column, ends=False)
        text, first = bytes_of(texts)
        same = np.ones(len(texts), bool)
        for side, ids, offsets in ((self.a, a, a_first), (self.b, b, b_first)):
            joined, ends = side.join(ids), np.concatenate([[0], np.cumsum(side.size[ids])])[offsets]
            same &= np.diff(ends) == np.diff(first)
            if not np.array_equal(joined, text):
                for i in np.flatnonzero(same).tolist():
                    same[i] = np.array_equal(joined[ends[i] : ends[i + 1]], text[first[i] : first[i + 1]])
        out = []
        for ids, offsets in ((a, a_first), (b, b_first)):
            count = np.diff(offsets)
            out += [ids[np.repeat(same, count)], np.concatenate([[0], np.cumsum(count * same)])]
        return tuple(out)

    def align(self, column: pa.Array) -> Aligned:
        a, a_first, b, b_first = self.encode(column)
        a_at, b_at = lockstep_links(np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b]))
        return Aligned(a, a_first, b, b_first, a_at, b_at, np.searchsorted(a_at, a_first))

    def spell_groups(self, found: Aligned) -> list[bytes]:
        """The ids of both sides between cuts, such as ``1,2|7;3|8,9``, for each text."""
        a, b = np.arange(len(found.a)), np.arange(len(found.b))
        a_last, b_last = np.zeros(len(a), int), np.zeros(len(b), int)
        a_last[found.a_at] = b_last[found.b_at] = 1
        # The tokens of a group follow all of both sides in the groups before, those of A first.
        order = np.empty(len(a) + len(b), np.int64)
        order[a + np.append(0, found.b_at + 1)[np.searchsorted(found.a_at, a)]] = len(_MARKS) * found.a + a_last
        order[b + found.a_at[np.searchsorted(found.b_at, b)] + 1] = len(_MARKS) * found.b + 2 * b_last
        names = self.names.join(order).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.names.size[order])])[found.a_first + found.b_first].tolist()
        return [names[i : j - 1] if i < j else b"" for i, j in zip(ends, ends[1:])]


@dataclass
class Aligned:
    """Ids of both sides, where those of each text begin, and the places of all linked tokens."""

    a: np.ndarray
    a_first: np.ndarray
    b: np.ndarray
    b_first: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    first: np.ndarray  # where the links of each text begin


def _pairs_ending_alike(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of tokens one of which is the end of the other, as sorted numbers that hold both ids."""
    place_a = {token: i for i, token in enumerate(a) if token}
    place_b = {token: i for i, token in enumerate(b) if token}
    same_a, same_b = _alike(a), _alike(b)
    found = set()
    for tokens, others, swapped in ((place_a, place_b, False), (place_b, place_a, True)):
        for token in tokens:
            for i in range(len(token)):
                if token[i:] in others:
                    found.add((token[i:], token) if swapped else (token, token[i:]))
    pairs = [i << 32 | j for x, y in found for i in same_a[x] for j in same_b[y]]
    return np.array(sorted(pairs), np.int64)


def _alike(tokens: list[bytes]) -> dict[bytes, list[int]]:
    """The ids that spell each string; a character can be a piece of its own and a single byte."""
    out: dict[bytes, list[int]] = {}
    for i, token in enumerate(tokens):
        out.setdefault(token, []).append(i)
    return out


def lockstep_links(a_end: np.ndarray, b_end: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """The places in both sides of all tokens that end together, in order.

    ``a_end`` and ``b_end`` hold where each token ends, counted through all texts. Texts are merged in
    stretches of equal length, so a long one takes no more steps than others.
    """
    total = int(a_end[-1]) if len(a_end) else 0
    edges = np.append(np.arange(0, total, stretch), total)
    a, b = np.searchsorted(a_end, edges, "right"), np.searchsorted(b_end, edges, "right")
    state = np.stack([a[:-1], b[:-1], a[1:], b[1:]])
    links = [np.zeros((2, 0), np.int64)]
    while (state := state[:, (state[0] < state[2]) & (state[1] < state[3])]).size:
        x, y = a_end[state[0]], b_end[state[1]]
        links.append(state[:2, x == y])
        state[0] += x <= y
        state[1] += y <= x
    a, b = np.concatenate(links, axis=1)
    order = np.argsort(a)
    return a[order], b[order]


_in_use: list = []


def _aligner(shared: tuple[Vocabulary, bytes]) -> Aligner:
    """The aligner of this Python worker, which runs many tasks with the same vocabularies."""
    if not _in_use or _in_use[0] is not shared:
        _in_use[:] = [shared, Aligner(*shared)]
    return _in_use[1]


def _share(docs: DataFrame, vocabulary_path: str, model_path: str):
    with open(model_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast((Vocabulary(vocabulary_path), file.read()))


def align_documents(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Add ``a_ids`` and ``b_ids``, the tokens of a space and each text by a byte-level BPE vocabulary
    and a SentencePiece model, and ``a_cuts`` and ``b_cuts``, how many of each lie before every cut, in
    place of columns of these names.

    The last tokens before a cut are linked. Special strings are ordinary text. Null and empty texts
    have no tokens, nor have texts that a side does not spell exactly, such as those with U+2581, the
    mark of the model. The driver reads both files, so executors need no copy.
    """
    names = ("a_ids", "b_ids", "a_cuts", "b_cuts")
    docs = without(docs, *names)
    shared = _share(docs, vocabulary_path, model_path)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        for batch in pieces(batches, "text"):
            found = aligner.align(batch["text"])
            count = np.diff(found.first)
            lists = [
                (found.a, found.a_first),
                (found.b, found.b_first),
                (found.a_at + 1 - np.repeat(found.a_first[:-1], count), found.first),
                (found.b_at + 1 - np.repeat(found.b_first[:-1], count), found.first),
            ]
            lists = [_lists(values, first) for values, first in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, *names])

    return map_texts(docs, align, schema_with(docs, ", ".join(f"{n} array<int>" for n in names)))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


def aligned_documents(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Per document the number of tokens of both sides and of groups between cuts, a digest of the
    groups, and how usual its links are: ``n_best`` of them are the most frequent of all documents for
    their B token, and ``count_sum`` adds up how often each link's pair is linked.

    Texts are encoded once: links are written as numbers of pairs to the shared folder, counted, and
    read again with the counts. There is one count for each pair that the vocabularies allow.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    shared = _share(docs, vocabulary_path, model_path)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        for batch in pieces(batches, "text"):
            found = aligner.align(batch["text"])
            pairs = found.a[found.a_at].astype(np.int64) << 32 | found.b[found.b_at]
            digests = [sha256(g).hexdigest() if g else "" for g in aligner.spell_groups(found)]
            columns = [
                batch["doc_id"],
                pa.array(np.diff(found.a_first)),
                pa.array(np.diff(found.b_first)),
                pa.array(np.diff(found.first)),
                pa.array(digests, pa.string()),
                _lists(np.searchsorted(aligner.pairs, pairs), found.first),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    schema = schema_with(docs.select("doc_id"), "n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>")
    path = fresh_workspace(spark, "alignment")
    map_texts(docs, align, schema).write.parquet(path)
    aligned = spark.read.schema(schema).parquet(path)

    pairs = Aligner(*shared.value).pairs
    counts = np.zeros(len(pairs), np.int64)
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toPandas()
    counts[counted["pair"]] = counted["count"]
    rates = spark.sparkContext.broadcast((counts, _most_frequent(counts, pairs & 0xFFFFFFFF)))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"]
            first = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            links = links.flatten().to_numpy()
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[links], dtype=np.int64)])[first]) for values in rates.value]
            columns = [*batch.columns[:-1], pa.array(sums[1]), pa.array(sums[0])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_best", "count_sum"])

    rated = map_texts(aligned, rate, schema_with(aligned.drop("links"), "n_best long, count_sum long"))
    return rated.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def _most_frequent(counts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether each count is the highest of its group."""
    highest = np.zeros(int(group.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, group, counts)
    return counts == highest[group]
