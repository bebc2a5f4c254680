"""Remove lines that repeat, word for word or nearly, within or across documents.

The hashes of a line's character runs fall into bins, and the least of each bin makes a MinHash
signature. Lines that agree on a band of the signature meet in a bucket, where the exact Jaccard
similarity of their runs decides. Links are joined to components, and only the first line of each
component stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import (
    PIECE_BYTES,
    bytes_of,
    eight_bytes,
    map_texts,
    mix,
    pieces,
    ranges,
    schema_with,
    squeeze,
    unsqueeze,
    without,
)
from fleetlake.operators.components import connected_components

#: Bytes of a character run. Shorter lines have none and are only compared for equality.
RUN_BYTES = 8
MIN_SIMILARITY = 0.8
#: Lines at a similarity of 0.8 meet in one of the bands with a probability of 0.995.
BANDS, BAND_ROWS = 10, 4
#: Band keys are spread over as many groups for every this many bytes of text.
_GROUP_BYTES = 8 << 20
_BINS = BANDS * BAND_ROWS
_EMPTY = np.uint64((1 << 64) - 1)
_SEED = 42  # that of Spark's xxhash64, so that both sides name a line alike


def signatures(column: pa.Array) -> np.ndarray:
    """``BANDS * BAND_ROWS`` numbers for every text of ``RUN_BYTES`` bytes or more. Two texts agree
    on a number about as often as their runs agree. A bin that no run falls into takes its number
    from another bin of the text, in an order that is the same for all texts."""
    data, offsets = bytes_of(column)
    wide = eight_bytes(np.concatenate([data, np.zeros(8, np.uint8)]))
    count = np.maximum(np.diff(offsets) - RUN_BYTES + 1, 1)
    hashes = mix(wide[ranges(offsets[:-1], count)])
    row = np.repeat(np.arange(len(count)), count)
    slot = ((hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    out = np.full(len(count) * _BINS, _EMPTY)
    np.minimum.at(out, row * _BINS + slot, hashes)
    out = out.reshape(-1, _BINS)
    filled, donors = out != _EMPTY, out.copy()
    texts, bins = np.nonzero(~filled)
    for step in range(1, 8 * _BINS):
        if not len(texts):
            break
        seed = mix(np.arange(_BINS, dtype=np.uint64) << np.uint64(16) | np.uint64(step))
        donor = (seed % np.uint64(_BINS)).astype(np.int64)[bins]
        found = filled[texts, donor]
        out[texts[found], bins[found]] = mix(donors[texts[found], donor[found]] + np.uint64(step))
        texts, bins = texts[~found], bins[~found]
    return out


def band_keys(column: pa.Array) -> np.ndarray:
    """A hash for every band of every text."""
    parts = signatures(column).reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + parts[:, :, i])
    return keys


def _meetings(docs: DataFrame) -> DataFrame:
    """Which lines (``line_id``) meet in which bucket (``key``) because they share a band. Band keys
    travel as packed arrays. A bucket is named after the lines in it, so that buckets of several
    bands with the same lines are one."""
    groups = _groups(docs)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            lines, ids = _distinct_lines(batch["text"])
            keys, ids = band_keys(lines).ravel(), np.repeat(ids, BANDS)
            group = (keys % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            group, packed = group[order], np.stack([keys[order], ids[order]], axis=1)
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else [0]
            rows = [packed[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[edges[:-1]], pa.int64()), pa.array(rows, pa.binary())],
                ["group", "keys"],
            )

    def meet(parts: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(parts["keys"].to_pylist()), np.uint64).reshape(-1, 2)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(1)
        rows = rows[new]
        first = np.flatnonzero(np.diff(rows[:, 0], prepend=~rows[:1, 0]))
        count = np.diff(first, append=len(rows))
        shared = np.flatnonzero(count > 1)
        bucket = np.repeat(np.add.reduceat(mix(rows[:, 1]), first)[shared], count[shared])
        lines = rows[ranges(first[shared], count[shared]), 1]
        return pa.table({"key": bucket.view(np.int64), "line_id": lines.view(np.int64)})

    texts = docs.where("text is not null").select("text")
    packed = map_texts(texts, pack, "group long, keys binary")
    return packed.groupBy("group").applyInArrow(meet, "key long, line_id long").distinct()


def similar_lines(docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join the ids of all lines whose character runs have a Jaccard
    similarity of ``MIN_SIMILARITY`` or more; the id of a line is its ``xxhash64``.

    Within a bucket a line is compared until it has a link to each group of similar lines, so many
    variants of one line cost one comparison each.
    """
    meetings = _meetings(docs).checkpoint()
    lines = _texts(docs, meetings.select("line_id").distinct())
    buckets = meetings.join(lines, "line_id").repartition("key").sortWithinPartitions("key")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bucket = None, []
        for batch in pieces(batches, "line"):
            links = []
            for key, *line in zip(*(batch[c].to_pylist() for c in ("key", "line_id", "line"))):
                if key != last:
                    links += link_bucket(bucket)
                    last, bucket = key, []
                bucket.append(line)
            yield _pairs(links)
        yield _pairs(link_bucket(bucket))

    return map_texts(buckets, compare, "a long, b long")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts (``line``) of the lines whose ``line_id`` is wanted. All lines travel as packed
    strings, which take half the room of single rows."""
    groups = _groups(docs)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 * PIECE_BYTES):
            lines, ids = _distinct_lines(batch["text"])
            group = ids.view(np.int64) % groups
            order = np.argsort(group, kind="stable")
            lines, group = lines.take(pa.array(order)), group[order]
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
            rows = [
                squeeze(np.frombuffer("\n".join(lines[a:b].to_pylist()).encode(), np.uint8))
                for a, b in zip(edges, edges[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[edges[:-1]], pa.int64()), pa.array(rows, pa.binary())],
                ["group", "lines"],
            )

    def pick(ids: pa.Table, parts: pa.Table) -> pa.Table:
        left, out = set(ids["line_id"].to_pylist()), {}
        for part in parts["lines"] if left else ():
            for line in unsqueeze([part.as_py()], np.uint8)[0].tobytes().split(b"\n"):
                line_id = _signed(xxhash.xxh64_intdigest(line, _SEED))
                if line_id in left:
                    left.remove(line_id)
                    out[line_id] = line.decode()
        columns = [pa.array(list(out), pa.int64()), pa.array(list(out.values()), pa.string())]
        return pa.table(columns, ["line_id", "line"])

    packed = map_texts(
        docs.where("text is not null").select("text"), pack, "group long, lines binary"
    )
    group = F.pmod("line_id", F.lit(groups)).alias("group")
    wanted = wanted.select(group, "line_id").groupBy("group")
    return wanted.cogroup(packed.groupBy("group")).applyInArrow(pick, "line_id long, line string")


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _groups(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(64, size // _GROUP_BYTES)


def _distinct_lines(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct lines that have a character run, and their ids."""
    lines = pc.split_pattern(column, "\n").flatten()
    lines = lines.filter(pc.greater_equal(pc.binary_length(lines), RUN_BYTES)).unique()
    ids = [xxhash.xxh64_intdigest(x, _SEED) for x in lines.to_pylist()]
    return lines, np.array(ids, np.uint64)


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def link_bucket(bucket: list[tuple[int, str]]) -> list[tuple[int, int]]:
    """Links that join the lines of a bucket just as all its similar pairs would."""
    groups: list[list[tuple[int, frozenset]]] = []
    links = []
    for line_id, line in bucket:
        runs = line_runs(line)
        near = [any(similar(runs, other) for _, other in group) for group in groups]
        joined = [(line_id, runs)]
        for group, is_near in zip(groups, near):
            if is_near:
                links.append((group[0][0], line_id))
                joined = group + joined
        groups = [group for group, is_near in zip(groups, near) if not is_near]
        groups.append(joined)
    return links


def line_runs(line: str) -> frozenset[int]:
    """The character runs of a line, each as a number."""
    data = np.frombuffer(line.encode().ljust(RUN_BYTES, b"\0"), np.uint8)
    return frozenset(eight_bytes(data).tolist())


def similar(a: frozenset, b: frozenset) -> bool:
    """Whether the Jaccard similarity of two sets is ``MIN_SIMILARITY`` or more."""
    if min(len(a), len(b)) < MIN_SIMILARITY * max(len(a), len(b)):
        return False
    both = len(a & b)
    return both >= MIN_SIMILARITY * (len(a) + len(b) - both)


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Keep the first line of every group of equal or nearly equal lines.

    ``text`` becomes the lines that stay, in their order; ``n_lines`` and ``n_removed_lines`` are
    added in place of columns of these names. The first line is that of the smallest ``doc_id``,
    then the earliest. Lines without a visible character always stay and join no group. Lines are
    told apart by 64-bit hashes. Null texts stay null; documents without an id stay whole and are
    not compared. Rows with the same id count as one document and keep the same lines.
    """
    docs = without(docs, "n_lines", "n_removed_lines")
    known = docs.where("doc_id is not null").select("doc_id", "text")
    groups = connected_components(similar_lines(known))
    lines = known.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where(F.col("line").rlike(r"\S"))
    first = lines.groupBy(F.xxhash64("line").alias("node")).agg(F.min(F.struct("doc_id", "at")).alias("first"))
    group = F.coalesce("component", "node").alias("group")
    kept = first.join(groups, "node", "left").groupBy(group).agg(F.min("first").alias("first"))
    kept = kept.groupBy("first.doc_id").agg(F.collect_list("first.at").alias("_kept"))
    joined = docs.join(kept, "doc_id", "left").select(*docs.columns, "_kept")
    names = [*docs.columns, "n_lines", "n_removed_lines"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            columns = dict(zip(batch.schema.names, batch.columns))
            whole = [i is None for i in columns["doc_id"].to_pylist()]
            texts = columns["text"].to_pylist()
            rows = [_cut(*x) for x in zip(texts, columns.pop("_kept").to_pylist(), whole)]
            texts, n_lines, n_removed = zip(*rows)
            columns["text"] = pa.array(texts, pa.string())
            columns |= {"n_lines": pa.array(n_lines), "n_removed_lines": pa.array(n_removed)}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return map_texts(joined, cut, schema_with(docs, "n_lines long, n_removed_lines long"))


def _cut(text: str | None, kept: list[int] | None, whole: bool) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    lines = text.split("\n")
    if whole:
        return text, len(lines), 0
    kept = set(kept or ())
    left = [x for i, x in enumerate(lines) if i in kept or not x.strip(" \t\n\x0b\x0c\r")]
    return "\n".join(left), len(lines), len(lines) - len(left)
