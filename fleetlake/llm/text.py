"""Vectorised word handling for whole columns of text inside Spark tasks.

The functions work on one Arrow column at a time: all its texts lie in one byte buffer, words are
found with NumPy, and hashes of words or word sequences come from array arithmetic instead of a
Python loop. Every text is handled whole; ``pieces`` only cuts a batch between texts so that the
arrays stay small.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 1 << 20
#: Text that a task holds at a time.
BATCH_BYTES = 8 << 20
SPACE = 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(inside) -> np.ndarray:
    return np.array([bool(inside(b)) for b in range(256)])


#: Bytes of words that end at ASCII white space only.
NOT_SPACE = _byte_set(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words made of ASCII digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = _byte_set(lambda b: b >= 0x80 or chr(b).isalnum())
#: Lower-cases A-Z and nothing else.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, size: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins and ends; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of many texts: ``data[start:end]`` of each, one space between neighbours."""

    data: np.ndarray  # with eight spare bytes at the end
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # the text each word belongs to
    first: np.ndarray  # number of words before each text, and of all words at the end

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        powers, inverses = _powers(max(len(self.data), 1))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_values()[self.data] * powers[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverses[self.start])


def words(column: pa.Array, inside: np.ndarray, lower: bool) -> Words:
    """Split texts into words, the longest runs of the bytes that ``inside`` marks."""
    data, offsets = bytes_of(column)
    if lower:
        data = LOWER[data]
    inside = inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    kept = np.flatnonzero(inside)
    number = np.cumsum(begins)[kept] - 1
    first = np.flatnonzero(begins[kept])
    count = len(first)
    out = np.full(len(kept) + count + 8, SPACE, np.uint8)
    out[np.arange(len(kept)) + number] = data[kept]
    start = first + np.arange(count)
    end = np.append(first[1:], len(kept))[:count] + np.arange(count)
    row = np.searchsorted(offsets, kept[first], "right") - 1
    return Words(out, start, end, row, np.searchsorted(row, np.arange(len(offsets))))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring values, by where they begin."""
    count = max(len(hashes) - length + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * _STEP + hashes[i : i + count]
    return mix(out)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...``, ``count`` numbers for each start, one after the other."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(int(count.sum()))


def equal_spans(a, a_start, b, b_start, length) -> np.ndarray:
    """Whether ``a[a_start:][:length]`` equals ``b[b_start:][:length]``, byte by byte, for many
    spans. Both arrays need eight spare bytes at the end."""
    same = np.ones(len(length), bool)
    at = np.arange(len(length))
    wide_a, wide_b = eight_bytes(a), eight_bytes(b)
    done = 0
    while at.size:
        rest = np.minimum(length[at] - done, 8)
        differ = (wide_a[a_start[at] + done] ^ wide_b[b_start[at] + done]) & _LOW_BYTES[rest]
        same[at[differ != 0]] = False
        done += 8
        at = at[(differ == 0) & (length[at] > done)]
    return same


_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each place the eight bytes from there on as one number."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


_kept: list[np.ndarray] = []


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    if not _kept or len(_kept[0]) < count:
        size = max(count, PIECE_BYTES * 5 // 4)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _kept[:] = [
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]))
            for x in (_BASE, inverse)
        ]
    return _kept[0], _kept[1]


def squeeze(data: np.ndarray) -> bytes:
    """An array as a compressed string that knows its own size."""
    data = np.ascontiguousarray(data)
    return data.nbytes.to_bytes(8, "little") + pa.compress(data.tobytes(), "zstd", asbytes=True)


def unsqueeze(packed: Iterable[bytes | None], kind: type) -> list[np.ndarray]:
    return [
        np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd"), kind)
        for x in packed
        if x is not None
    ]


def crc_part(column: str, parts: int):
    """The remainder that splits documents into parts for learning and testing: CRC-32 of the
    id's decimal text modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def without(frame: DataFrame, *names: str) -> DataFrame:
    """The frame without the columns that an operator is about to add."""
    taken = {n.lower() for n in names}
    return frame.select([F.col(f"`{c}`") for c in frame.columns if c.lower() not in taken])


def schema_with(frame: DataFrame, added: str) -> T.StructType:
    """The schema of the frame and of the columns in ``added``, such as ``n long, name string``."""
    return T.StructType([*frame.schema.fields, *T.StructType.fromDDL(added).fields])


def map_texts(frame: DataFrame, function, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with batches bounded by their bytes, since texts differ so much in length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return frame.mapInArrow(run, schema)


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps idle Python workers for later tasks, and
    their allocators would keep it beside the executor's own."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
