"""Remove passages that repeat across documents.

Windows of consecutive words are compared without holding all of them in one place: neighbouring
windows share the word that hashes lowest, their minimiser, so they travel together as one packed
string to the bucket of that word. In a bucket, sorting brings equal windows together, their bytes
are compared, and all but the copy in the first document are marked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import (
    NOT_SPACE,
    Words,
    equal_spans,
    map_texts,
    mix,
    pieces,
    ranges,
    schema_with,
    sequences,
    squeeze,
    unsqueeze,
    without,
    words,
)

WINDOW_WORDS = 13
#: Words whose hash orders the windows; runs of words spread evenly where single words would not.
MINIMISER_WORDS = 3
#: Text sent to one bucket, about.
BUCKET_BYTES = 4 << 20
#: Text of one task that is compared before it travels.
_MAP_BYTES = 4 << 20


def repeated_words(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Columns ``doc_id`` and ``starts``: the first words of all windows of ``window_words`` words
    that also begin in a document with a smaller id. A document can have several rows.

    A window that repeats within one piece of a task's text is marked there and only its first copy
    travels, so even a passage of a third of all documents reaches its bucket few times.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(256, 3 * size // BUCKET_BYTES)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _MAP_BYTES):
            yield _pack(batch, window_words, buckets)

    def compare(parts: pa.Table) -> pa.Table:
        return _compare(parts, window_words)

    packed = map_texts(texts, pack, "bucket long, texts binary, words binary, found binary")
    return packed.groupBy("bucket").applyInArrow(compare, "doc_id long, starts array<int>")


def _pack(batch: pa.RecordBatch, length: int, buckets: int) -> pa.RecordBatch:
    """One row for each bucket that gets runs of windows, and one for what is already marked."""
    text = words(batch["text"], NOT_SPACE, False)
    doc = batch["doc_id"].to_numpy()
    hashes = text.hashes()
    at = np.arange(max(len(text) - length + 1, 0))
    at = at[text.row[at] == text.row[at + length - 1]]
    repeated = _later_copies(text, sequences(hashes, length), at, doc[text.row], length)
    marked, at = at[repeated], at[~repeated]

    # The lowest hash among the short runs of each window, by doubling the span.
    low, span, spans = sequences(hashes, MINIMISER_WORDS), 1, length - MINIMISER_WORDS + 1
    while span < spans:
        step = min(span, spans - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    least = low[at] if len(at) else np.zeros(0, np.uint64)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (least[1:] != least[:-1]) | (np.diff(text.row[at]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    begin, count = at[first], at[last] - at[first] + length
    bucket = (mix(least[first]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    begin, count, bucket = begin[order], count[order], bucket[order]

    rows = {"bucket": [], "texts": [], "words": [], "found": []}
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist() if len(bucket) else []
    size = text.end[begin + count - 1] - text.start[begin] + 1 if len(begin) else begin
    for a, b in zip(edges, edges[1:]):
        own = text.data[ranges(text.start[begin[a:b]], size[a:b])]
        row = text.row[begin[a:b]]
        runs = np.stack([doc[row], begin[a:b] - text.first[row], count[a:b]])
        rows["bucket"].append(int(bucket[a]))
        rows["texts"].append(squeeze(own))
        rows["words"].append(squeeze(runs))
        rows["found"].append(None)
    if len(marked):
        row = text.row[marked]
        rows["bucket"].append(int(mix(hashes[:1])[0] % np.uint64(buckets)))
        rows["texts"].append(None)
        rows["words"].append(None)
        rows["found"].append(squeeze(np.stack([doc[row], marked - text.first[row]])))
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows.values(), kinds)], [*rows])


def _later_copies(
    text: Words, keys: np.ndarray, at: np.ndarray, doc: np.ndarray, length: int
) -> np.ndarray:
    """Which windows, of those that begin at ``at``, also begin in a document with a smaller id."""
    order = np.lexsort((doc[at], keys[at]))
    where = at[order]
    begin, size = text.start[where], text.end[where + length - 1] - text.start[where]
    key, own = keys[where], doc[where]
    out = np.zeros(len(at), bool)
    rest = np.arange(len(where))
    while len(rest):  # once, unless different windows have the same hash
        new = np.ones(len(rest), bool)
        new[1:] = key[rest[1:]] != key[rest[:-1]]
        head = rest[np.maximum.accumulate(np.where(new, np.arange(len(rest)), 0))]
        other = head != rest
        tail, head = rest[other], head[other]
        same = size[tail] == size[head]
        same[same] = equal_spans(
            text.data, begin[tail[same]], text.data, begin[head[same]], size[tail[same]]
        )
        later = same & (own[tail] > own[head])
        out[order[tail[later]]] = True
        rest = tail[~same]
    return out


def _compare(parts: pa.Table, length: int) -> pa.Table:
    """Mark the later copies among the windows of one bucket."""
    found = [x.reshape(2, -1) for x in unsqueeze(parts["found"].to_pylist(), np.int64)]
    runs = [x.reshape(3, -1) for x in unsqueeze(parts["words"].to_pylist(), np.int64)]
    if runs:
        doc, start, count = np.concatenate(runs, axis=1)
        data = np.concatenate(unsqueeze(parts["texts"].to_pylist(), np.uint8)).tobytes()
        text = words(pa.array([data.decode()]), NOT_SPACE, False)
        edge = np.cumsum(count) - count
        at = ranges(edge, count - length + 1)
        run = np.repeat(np.arange(len(count)), count)
        later = at[_later_copies(text, sequences(text.hashes(), length), at, doc[run], length)]
        found.append(np.stack([doc[run[later]], later - edge[run[later]] + start[run[later]]]))
    doc, start = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    order = np.argsort(doc, kind="stable")
    ids, first = np.unique(doc[order], return_index=True)
    at = np.append(first, len(doc)).astype(np.int32)
    starts = pa.ListArray.from_arrays(pa.array(at), pa.array(start[order].astype(np.int32)))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "starts": starts})


def remove_repeated(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word out of the texts that lies in a window which also begins in a document with a
    smaller id.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by single spaces) in
    place of columns of these names. Windows are judged on the texts as they are. Words are cut at
    ASCII white space. A repetition within one document alone stays. Null and empty texts have no
    words; documents without an id stay whole. Rows with the same id count as one document: each
    loses the windows found under that id.
    """
    docs = without(docs, "n_words", "n_removed", "kept_text")
    starts = repeated_words(docs, window_words)
    starts = starts.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("_starts"))
    joined = docs.join(starts, "doc_id", "left").select(*docs.columns, "_starts")

    names = [*docs.columns, "n_words", "n_removed", "kept_text"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != "_starts"]
            columns += _cut(batch["text"], batch["_starts"], window_words)
            yield pa.RecordBatch.from_arrays(columns, names)

    added = "n_words long, n_removed long, kept_text string"
    return map_texts(joined, cut, schema_with(docs, added))


def _cut(column: pa.Array, starts: pa.Array, length: int) -> list[pa.Array]:
    text = words(column, NOT_SPACE, False)
    own = pc.fill_null(pc.list_value_length(starts), 0).to_numpy(zero_copy_only=False)
    first = np.repeat(text.first[:-1], own) + starts.flatten().to_numpy(zero_copy_only=False)
    first = first[first + length <= np.repeat(text.first[1:], own)]
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + length, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    size = text.end[kept] - text.start[kept] + 1
    data = text.data[ranges(text.start[kept], size)].tobytes()
    ends = np.concatenate([[0], np.cumsum(size)])
    edges = np.searchsorted(text.row[kept], np.arange(len(column) + 1))
    at = ends[edges].tolist()
    texts = [data[a : max(a, b - 1)].decode() for a, b in zip(at, at[1:])]
    n_words = np.diff(text.first)
    return [pa.array(n_words), pa.array(n_words - np.diff(edges)), pa.array(texts, pa.string())]


def deduplicated_documents(docs: DataFrame) -> DataFrame:
    """Per document its words, how many of them were removed, and a digest of the rest."""
    return remove_repeated(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
    )
