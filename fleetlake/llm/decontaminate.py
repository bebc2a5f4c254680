"""Find passages of benchmark texts in documents with a Wu-Manber search over words.

Every run of ten words of a benchmark item is a pattern. Patterns of equal length share a table
that says, for the last two words under the search position, how far the search can jump without
missing a pattern. Where the jump is zero, the two words select the patterns that end with them,
and a comparison of the bytes decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text import (
    ALPHANUMERIC,
    Words,
    equal_spans,
    map_texts,
    pieces,
    ranges,
    schema_with,
    sequences,
    without,
    words,
)

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
_LANE_WORDS = 64


class PatternTable:
    """Wu-Manber tables of word patterns that all have the same number of words."""

    def __init__(self, length: int, patterns: list[bytes], owners: list[list[int]]):
        self.length, self.block = length, min(2, length)
        found = words(pa.array([p.decode() for p in patterns]), ALPHANUMERIC, False)
        self.data = found.data
        self.begin = found.start[found.first[:-1]]
        self.size = found.end[found.first[1:] - 1] - self.begin
        blocks = sequences(found.hashes(), self.block)
        longest = length - self.block + 1
        self.bits = min(28, max(16, int(len(patterns) * longest * 8).bit_length()))
        self.jump = np.full(1 << self.bits, longest, np.int8)
        for i in range(longest):  # the nearest block to the end is written last and stays
            self.jump[self._slot(blocks[found.first[:-1] + i])] = longest - 1 - i
        ending = blocks[found.first[:-1] + longest - 1]
        self.order = np.argsort(ending, kind="stable")
        self.ending = ending[self.order]
        self.owner = np.array([x for own in owners for x in own], np.int64)
        self.owned = np.array([len(own) for own in owners], np.int64)
        self.owner_at = np.cumsum(self.owned) - self.owned

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, text: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and pattern numbers of all occurrences."""
        blocks = sequences(hashes, self.block)
        ends = self._stops(text, blocks)
        key = blocks[ends - self.block + 1]
        low = np.searchsorted(self.ending, key, "left")
        count = np.searchsorted(self.ending, key, "right") - low
        pattern = self.order[ranges(low, count)]
        first = np.repeat(ends, count) - self.length + 1
        begin, size = text.start[first], text.end[first + self.length - 1] - text.start[first]
        fits = np.flatnonzero(size == self.size[pattern])
        first, pattern, begin, size = first[fits], pattern[fits], begin[fits], size[fits]
        same = equal_spans(text.data, begin, self.data, self.begin[pattern], size)
        return first[same], pattern[same]

    def _stops(self, text: Words, blocks: np.ndarray) -> np.ndarray:
        """Last words of all places where the table allows no jump. Texts are cut into lanes that
        advance together."""
        low, high = text.first[:-1] + self.length - 1, text.first[1:]
        lanes = np.maximum(-(-(high - low) // _LANE_WORDS), 0)
        at = np.repeat(low, lanes) + _LANE_WORDS * ranges(np.zeros_like(lanes), lanes)
        stop = np.minimum(at + _LANE_WORDS, np.repeat(high, lanes))
        found = [np.zeros(0, np.int64)]
        while at.size:
            jump = self.jump[self._slot(blocks[at - self.block + 1])]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        return np.concatenate(found)


def build_tables(texts: list[str | None]) -> list[PatternTable]:
    """Tables of all distinct windows of the texts; windows know the positions of their texts."""
    column = pa.array(texts, pa.string())
    found = words(column, ALPHANUMERIC, True)
    data, owners = found.data.tobytes(), defaultdict(dict)
    for item, (low, high) in enumerate(zip(found.first, found.first[1:])):
        length = min(WINDOW_WORDS, high - low)
        for i in range(low, high - length + 1 if length else low):
            window = data[found.start[i] : found.end[i + length - 1]]
            owners[int(length)].setdefault(window, {})[item] = None
    return [
        PatternTable(n, list(own), [list(items) for items in own.values()])
        for n, own in owners.items()
    ]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Mark the words of documents that lie in a benchmark passage.

    Words are the longest runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. Adds ``n_words``, ``hit_words`` (positions of the words inside an occurrence of a
    window, ascending) and ``hit_items`` (ids of the items with an occurring window as text,
    distinct, ascending) in place of columns of these names.

    Null and empty texts have no words. Items without words match nothing; of items without an id
    the words are marked but no id is listed. Rows that repeat are marked each. The documents are
    read once for every ``block_bytes`` of benchmark text, of which only one block at a time is
    held in memory.
    """
    added = ("n_words", "hit_words", "hit_items")
    docs = without(docs, *added)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    number = F.pmod(F.xxhash64("text"), F.lit(blocks))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    out = docs
    for block in range(blocks):
        rows = items.where(F.col("text").isNotNull() & (number == block)).collect()
        found = _search(out, rows, docs.sparkSession)
        if block:
            found = found.withColumns(
                {
                    c: F.array_sort(F.array_union(c, f"_before.{c}"))
                    for c in ("hit_words", "hit_items")
                }
            ).drop("_before")
        if block + 1 < blocks:
            found = found.withColumn("_before", F.struct("hit_words", "hit_items"))
            found = without(found, *added).checkpoint()
        out = found
    return out


def _search(docs: DataFrame, items: list, spark: SparkSession) -> DataFrame:
    ids = [r["item_id"] for r in items]
    shared = spark.sparkContext.broadcast((ids, build_tables([r["text"] for r in items])))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tables = shared.value
        for batch in pieces(batches, "text"):
            yield _mark(batch, ids, tables)

    added = "n_words long, hit_words array<int>, hit_items array<string>"
    return map_texts(docs, mark, schema_with(docs, added))


def _mark(batch: pa.RecordBatch, ids: list, tables: list[PatternTable]) -> pa.RecordBatch:
    text = words(batch["text"], ALPHANUMERIC, True)
    hashes = text.hashes()
    hit = np.zeros(len(text) + 1, np.int64)
    pairs = [np.zeros(0, np.int64)]
    for table in tables:
        first, pattern = table.search(text, hashes)
        np.add.at(hit, first, 1)
        np.add.at(hit, first + table.length, -1)
        count = table.owned[pattern]
        item = table.owner[ranges(table.owner_at[pattern], count)]
        pairs.append(np.unique(np.repeat(text.row[first], count) * len(ids) + item))
    where = np.flatnonzero(np.cumsum(hit)[:-1])
    row = text.row[where]
    at = np.searchsorted(row, np.arange(batch.num_rows + 1))
    items: list[set[str]] = [set() for _ in range(batch.num_rows)]
    for pair in np.unique(np.concatenate(pairs)).tolist():
        if ids[pair % len(ids)] is not None:
            items[pair // len(ids)].add(ids[pair % len(ids)])
    position = pa.array((where - text.first[row]).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            *batch.columns,
            pa.array(np.diff(text.first).astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), position),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        ],
        [*batch.schema.names, "n_words", "hit_words", "hit_items"],
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the number of words, of words in benchmark passages and of items found."""
    found = find_passages(docs.select("doc_id", "text"), benchmark)
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
