"""Encode documents with a SentencePiece model and tell which bytes of the text each piece covers.

A model rewrites text before it cuts it: its compiled character map replaces the longest string that
it knows at each place, runs of spaces may shrink, and spaces become marks. Here that rewriting is
done for a whole batch of texts at once, and every byte that comes out remembers the character it came
from. The library then cuts the rewritten text, and each piece is projected back through these origins
to its span of the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from fleetlake.llm.text import SPACE, bytes_of, map_texts, pieces, ranges, schema_with, without

MARK = "▁"
_MARK = np.frombuffer(MARK.encode(), np.uint8)
#: A place that no piece reaches across, where long texts may be cut.
_WORD_START = re.compile(f"(?<!{MARK}){MARK}")
_PART_CHARS = 1 << 18
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def encode_in_parts(
    texts: list[str], encode: Callable[[str], list[int]], boundary: re.Pattern | None
) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and where those of each text begin.

    Long texts are cut where ``boundary`` matches, a place that no token reaches across, so that lists
    of ids stay short.
    """
    found, offsets = [np.zeros(0, np.int32)], [0]
    for text in texts:
        start, count = 0, 0
        while start < len(text):
            cut = boundary.search(text, start + _PART_CHARS) if boundary else None
            stop = cut.start() if cut else len(text)
            found.append(np.array(encode(text[start:stop] if cut or start else text), np.int32))
            start, count = stop, count + len(found[-1])
        offsets.append(offsets[-1] + count)
    return np.concatenate(found), np.array(offsets)


class CharacterMap:
    """The compiled character map of a model: a double-array trie of strings and their replacements.

    Each cell of the trie packs the byte that leads to it, the offset of its children and whether a
    string ends there; the cell for the end then holds the place of the replacement, which a zero
    byte closes.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.cells = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self.texts = np.frombuffer(compiled[4 + size :], np.uint8)
        self.ends = np.flatnonzero(self.texts == 0)

    def _children(self, cell: np.ndarray) -> np.ndarray:
        return (cell >> 10) << ((cell & 0x200) >> 6)

    def longest(self, data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The length of the longest known string at each place, 0 if there is none, and where its
        replacement begins. All places advance together by one byte a step."""
        length, value = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        live = np.flatnonzero(at < end)
        node, depth = np.full(len(live), self._children(self.cells[:1])[0]), 0
        while live.size:
            byte = data[at[live] + depth]
            node = node ^ byte
            cell = self.cells[np.minimum(node, len(self.cells) - 1)]
            on = (cell & 0x800000FF) == byte
            live, node, cell, depth = live[on], node[on] ^ self._children(cell[on]), cell[on], depth + 1
            full = (cell & 0x100) != 0
            length[live[full]] = depth
            value[live[full]] = self.cells[node[full]] & 0x7FFFFFFF
            more = at[live] + depth < end[live]
            live, node = live[more], node[more]
        return length, value

    def replace(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rewritten texts, where each begins, and for every byte the place of the character or
        string that it came from."""
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        origin = np.repeat(starts, np.diff(np.append(starts, len(data))))
        if not len(self.cells) or not len(data):
            return data, offsets, origin
        length, value = self.longest(data, starts, offsets[np.searchsorted(offsets, starts, "right")])
        found = np.flatnonzero(length)
        free, kept = 0, []
        for i, a, b in zip(found.tolist(), starts[found].tolist(), (starts + length)[found].tolist()):
            if a >= free:
                kept.append(i)
                free = b
        kept = np.array(kept, np.int64)
        at, length, value = starts[kept], length[kept], value[kept]
        width, source = np.ones(len(data), np.int64), np.arange(len(data))
        width[ranges(at, length)] = 0
        width[at] = self.ends[np.searchsorted(self.ends, value)] - value
        both = np.concatenate([data, self.texts])
        source[at] = len(data) + value
        ends = np.concatenate([[0], np.cumsum(width)])
        return both[ranges(source, width)], ends[offsets], np.repeat(origin, width)


def _places(data: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Where ``word`` occurs in ``data``."""
    at = np.flatnonzero(data[: max(len(data) - len(word) + 1, 0)] == word[0])
    for i in range(1, len(word)):
        at = at[data[at + i] == word[i]]
    return at


@dataclass
class Rewritten:
    """Texts as the model sees them, and the place in the source that each byte came from."""

    data: np.ndarray
    offsets: np.ndarray
    origin: np.ndarray
    end: np.ndarray  # where the source of each text ends, without spaces that were cut off

    def texts(self) -> list[str]:
        data, ends = self.data.tobytes(), self.offsets.tolist()
        return [data[a:b].decode() for a, b in zip(ends, ends[1:])]


class PieceModel:
    """A SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        read = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = np.array([p.type for p in read.pieces])
        if not (kinds == _BYTE).any() or not np.isin(kinds, [_NORMAL, _UNKNOWN, _CONTROL, _BYTE]).all():
            raise ValueError("only models with byte fallback and without user-defined pieces are supported")
        if read.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark the end of a word are not supported")
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(read.normalizer_spec.SerializeToString())
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        crosses = any(_WORD_START.search(p.piece, 1) for p in read.pieces)
        self.word_start = None if crosses else _WORD_START
        # The texts that this segmenter gets are rewritten already.
        read.normalizer_spec.Clear()
        read.normalizer_spec.name = "identity"
        read.normalizer_spec.add_dummy_prefix = False
        read.normalizer_spec.remove_extra_whitespaces = False
        read.normalizer_spec.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=read.SerializeToString())
        self.begin_id, self.end_id = self.segmenter.bos_id(), self.segmenter.eos_id()
        plain = [p.piece.encode() if p.type == _NORMAL else b"" for p in read.pieces]
        for i in np.flatnonzero(kinds == _BYTE).tolist():
            plain[i] = bytes([int(read.pieces[i].piece[1:-1], 16)])
        self.size = np.array([len(p) for p in plain])
        spelled = [p.replace(MARK.encode(), b" ") if k == _NORMAL else p for p, k in zip(plain, kinds)]
        spelled[self.segmenter.unk_id()] = read.trainer_spec.unk_surface.encode()
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.array([len(s) for s in spelled])
        self.spelled_start = np.cumsum(self.spelled_size) - self.spelled_size
        prefixed = self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces
        self.drops_space = np.array([prefixed and p.startswith(_MARK.tobytes()) for p in plain])

    def rewrite(self, column: pa.Array) -> Rewritten:
        """Apply the character map and the model's rules on spaces to all texts of a column."""
        source, bounds = bytes_of(column)
        data, offsets, origin = self.map.replace(source, bounds)
        end = bounds[1:].copy()
        if self.rules.remove_extra_whitespaces and len(data):
            blank = data == SPACE
            after = np.append(False, ~blank[:-1])
            after[offsets[:-1][offsets[:-1] < len(data)]] = False
            kept = ~blank | after
            if self.rules.escape_whitespaces:  # marks at the end of a text go as well
                marks = _places(data, _MARK)
                blank[ranges(marks, np.full(len(marks), len(_MARK)))] = True
            text = np.searchsorted(offsets, np.arange(len(data)), "right") - 1
            ink = np.concatenate([[0], np.cumsum(~blank)])
            tail = np.flatnonzero(ink[:-1] == ink[offsets[text + 1]])
            kept[tail] = False
            trimmed, first = np.unique(text[tail], return_index=True)
            end[trimmed] = origin[tail[first]]
            ends = np.concatenate([[0], np.cumsum(kept)])
            data, offsets, origin = data[kept], ends[offsets], origin[kept]
        if self.rules.add_dummy_prefix:
            # The space before a text comes from its first character.
            first = offsets[:-1][offsets[:-1] < offsets[1:]]
            source = np.insert(np.arange(len(data)), first, first)
            data, origin = data[source], origin[source]
            data[first + np.arange(len(first))] = SPACE
            offsets = offsets + np.searchsorted(first, offsets)
        if not self.rules.escape_whitespaces:
            return Rewritten(data, offsets, origin, end)
        width = np.where(data == SPACE, len(_MARK), 1)
        byte, part = np.repeat(data, width), ranges(np.zeros(len(data), np.int64), width)
        marks = byte == SPACE
        byte[marks] = _MARK[part[marks]]
        ends = np.concatenate([[0], np.cumsum(width)])
        return Rewritten(byte, ends[offsets], np.repeat(origin, width), end)

    def segment(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of rewritten texts, and where those of each text begin."""
        return encode_in_parts(texts, self.segmenter.encode, self.word_start)

    def encode(self, column: pa.Array, ends: bool = True) -> tuple[np.ndarray, ...]:
        """Ids of all texts, where those of each text begin, and the span of bytes behind each id.

        With ``ends`` every text has the begin and end ids, with empty spans at its edges.
        """
        _, bounds = bytes_of(column)
        seen = self.rewrite(column)
        ids, offsets = self.segment(seen.texts())
        count, size = np.diff(offsets), self.size[ids]
        row = np.repeat(np.arange(len(count)), count)
        stop = np.cumsum(size)
        origin = np.append(seen.origin, 0)
        spans = []
        for place in (stop - size, stop):
            source = np.where(place == seen.offsets[row + 1], seen.end[row], origin[place])
            spans.append((source - bounds[row]).astype(np.int32))
        if not ends:
            return ids, offsets, *spans
        edges = offsets + 2 * np.arange(len(offsets))
        inner = np.ones(edges[-1], bool)
        inner[edges[:-1]] = inner[edges[1:] - 1] = False
        out = []
        for values, first, last in (
            (ids, self.begin_id, self.end_id),
            *((span, 0, np.diff(bounds)) for span in spans),
        ):
            whole = np.empty(edges[-1], np.int32)
            whole[inner], whole[edges[:-1]], whole[edges[1:] - 1] = values, first, last
            out.append(whole)
        return out[0], edges, *out[1:]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that ids spell; begin and end ids spell nothing."""
        start, size = self.spelled_start[ids], self.spelled_size[ids]
        shown = np.flatnonzero(size)
        first = np.searchsorted(shown, offsets[:-1])
        first = shown[first[first < np.searchsorted(shown, offsets[1:])]]
        first = first[self.drops_space[ids[first]]]
        start[first] += 1
        size[first] -= 1
        data = self.spelled[ranges(start, size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[offsets].tolist()
        return [_text(data[a:b]) for a, b in zip(ends, ends[1:])]


def _text(data: bytes) -> str:
    """Bytes as text; each byte that belongs to no character becomes U+FFFD."""
    out, at = [], 0
    while True:
        try:
            return "".join([*out, data[at:].decode()])
        except UnicodeDecodeError as wrong:
            out += [data[at : at + wrong.start].decode(), "\ufffd"]
            at += wrong.start + 1


_in_use: list = []


def shared_model(model: bytes) -> PieceModel:
    """The model of this Python worker, which runs many tasks with the same one."""
    if not _in_use or _in_use[0] is not model:
        _in_use[:] = [model, PieceModel(model)]
    return _in_use[1]


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


Batches = Iterable[pa.RecordBatch]


def _encoding(shared) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        model = shared_model(shared.value)
        for batch in pieces(batches, "text"):
            ids, offsets, *spans = model.encode(batch["text"])
            offsets = pa.array(offsets.astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (ids, *spans)]
            names = [*batch.schema.names, "ids", "starts", "ends"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names)

    return encode


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, and where those of each row begin; null has none."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(size)])


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the piece ids of every whole text with begin and end ids, and ``starts`` and
    ``ends``, the bytes of the text that each piece covers, in place of columns of these names.

    The bytes of a character that the model lacks become one id each; the last of them covers the
    character. Null and empty texts have the begin and end ids only. Rows that repeat are encoded
    each. The driver reads the model file, so executors need no copy.
    """
    docs = without(docs, "ids", "starts", "ends")
    shared = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_path))
    added = "ids array<int>, starts array<int>, ends array<int>"
    return map_texts(docs, _encoding(shared), schema_with(docs, added))


def decode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that the column ``ids`` spells, in place of a column of that name.

    Null or no ids give an empty text; bytes that form no character become U+FFFD.
    """
    docs = without(docs, "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_path))

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        model = shared_model(shared.value)
        for batch in batches:
            texts = pa.array(model.decode(*_flat(batch["ids"])), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return map_texts(docs, decode, schema_with(docs, "decoded string"))


def encoded_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids, a digest of them as little-endian 32-bit numbers, and one of
    the text they decode to. Ids are digested where they arise instead of travelling as columns."""
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_path))
    encode = _encoding(shared)

    def digest(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            ids, offsets = _flat(batch["ids"])
            decoded = shared_model(shared.value).decode(ids, offsets)
            packed, ends = ids.astype("<u4").tobytes(), (4 * offsets).tolist()
            columns = [
                batch["doc_id"],
                pa.array(np.diff(offsets)),
                pa.array([hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = schema_with(docs.select("doc_id"), "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return map_texts(docs, digest, schema)
