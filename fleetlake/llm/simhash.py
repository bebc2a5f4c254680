"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits must agree on some of the blocks that their 64 bits are cut
into, so each pair of blocks is a bucket key. Within a bucket, the Hamming distances to fixed
reference fingerprints are computed once for each fingerprint. By the triangle inequality two
fingerprints within k bits differ by k at most in every such distance; pairs that differ by more
are discarded, and the bits of the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import (
    NOT_SPACE,
    map_texts,
    mix,
    pieces,
    ranges,
    schema_with,
    without,
    words,
)
from fleetlake.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_PIVOTS = mix(np.arange(1, 25, dtype=np.uint64))


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit ``fingerprint`` of every whole text in place of a column of that name.

    A-Z is lower-cased and words are cut at white space. Each run of ``shingle_words`` words counts
    as often as it occurs; a text with fewer words is one run. A bit is set if it is set in more
    than half of the runs' XXH64 values. Null texts and texts without words get 0.
    """
    docs = without(docs, "fingerprint")

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            column = pa.array(_fingerprints(batch["text"], shingle_words).view(np.int64))
            names = [*batch.schema.names, "fingerprint"]
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names)

    return map_texts(docs, mark, schema_with(docs, "fingerprint long"))


def _fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    text = words(column, NOT_SPACE, True)
    out = np.zeros(len(column), np.uint64)
    size = np.diff(text.first)
    rows = np.flatnonzero(size)
    if not len(rows):
        return out
    last_first = np.maximum(text.first[1:] - shingle_words, text.first[:-1])
    begins = np.flatnonzero(np.arange(len(text)) <= last_first[text.row])
    ends = np.minimum(begins + shingle_words, text.first[1:][text.row[begins]]) - 1
    data, digest = text.data.tobytes(), xxhash.xxh64_intdigest
    spans = zip(text.start[begins].tolist(), text.end[ends].tolist())
    hashes = np.fromiter((digest(data[a:b], _SEED) for a, b in spans), np.uint64, len(begins))
    count = last_first[rows] - text.first[:-1][rows] + 1
    ones = _count_bits(hashes, np.cumsum(count) - count, count)
    packed = np.packbits(2 * ones > count[:, None], axis=1, bitorder="little")
    out[rows] = packed.view(np.uint64)[:, 0]
    return out


def _count_bits(hashes: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in each run of hashes. The counts of eight bits are
    added as one number, which holds for 255 hashes; longer runs are added in parts."""
    parts = -(-count // 255)
    edges = np.repeat(start, parts) + 255 * ranges(np.zeros_like(parts), parts)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.add.reduceat(bits.view(np.uint64), edges, axis=0).view(np.uint8)
    return np.add.reduceat(sums.astype(np.int64), np.cumsum(parts) - parts, axis=0)


def near_components(marked: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id``, the least ``doc_id`` reachable over links between fingerprints that
    differ in ``max_distance`` bits at most, in place of a column of that name.

    ``marked`` has the columns ``doc_id`` and ``fingerprint`` and is read more than once. Equal
    fingerprints are compared once, however many documents share them. Repeated ids stand for one
    document; a null id gets the component of its fingerprint.
    """
    marked = without(marked, "component_id")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = nodes.select("node", F.explode(_bucket_keys(max_distance)).alias("key"), "fingerprint")
    links = links.where("node is not null").repartition("key").sortWithinPartitions("key")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, node, fingerprint in _whole_buckets(batches):
            a, b = link_buckets(key, fingerprint.view(np.uint64), max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    found = connected_components(map_texts(links, link, "a long, b long"))
    nodes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(nodes, "fingerprint").select(*marked.columns, "component_id")


def _bucket_keys(max_distance: int):
    """For every two of ``max_distance + 2`` blocks of bits a hash of the block pair and its bits."""
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, (a, b) in enumerate(combinations(blocks, 2)):
        mask = (a | b) - (1 << 64) if (a | b) >> 63 else a | b
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows; all rows of a key come together."""
    rest: list[np.ndarray] = []
    for batch in batches:
        new = [batch[c].to_numpy() for c in ("key", "node", "fingerprint")]
        new = [np.concatenate(x) for x in zip(rest, new)] if rest else new
        last = np.searchsorted(new[0], new[0][-1]) if len(new[0]) else 0
        rest = [x[last:] for x in new]
        if last:
            yield [x[:last] for x in new]
    if rest:
        yield rest


def link_buckets(
    key: np.ndarray, fingerprint: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket which are near each other or joined by a
    chain of near ones: at most one for each fingerprint."""
    pivots = np.bitwise_count(fingerprint[:, None] ^ _PIVOTS).astype(np.int16)
    order = np.lexsort((pivots[:, 0], key))
    key, fingerprint, pivots = key[order], fingerprint[order], pivots[order]
    root = np.arange(len(key))
    at, step = root, 1
    while at.size:
        at = at[at < len(key) - step]
        near = key[at] == key[at + step]
        near &= pivots[at + step, 0] - pivots[at, 0] <= max_distance
        at = at[near]  # rows further on are further away in the first distance
        a = at
        for i in range(1, len(_PIVOTS)):
            a = a[np.abs(pivots[a, i] - pivots[a + step, i]) <= max_distance]
        a = a[np.bitwise_count(fingerprint[a] ^ fingerprint[a + step]) <= max_distance]
        _join(root, a, a + step)
        step += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return order[linked], order[root[linked]]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find over arrays: afterwards both ends of every link have the same root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def near_duplicate_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per document its fingerprint as 16 hexadecimal digits and the component it belongs to."""
    marked = fingerprint_documents(docs.select("doc_id", "text"), shingle_words).drop("text")
    found = near_components(marked.checkpoint(), max_distance)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
