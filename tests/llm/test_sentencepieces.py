"""Piece ids, spans and decoded texts against the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from fleetlake.llm import sentencepieces

ODD_TEXTS = [
    "", " ", "   ", "a", " a", "a ", "  two  spaces  ", "▁ marks▁▁in ▁text", "\n\n\ttabs\r\n", "é é é̂",
    "ﬁne ﬂuff Å Å ½ ㌀ ｶﾞ", "　wide　　space　", "emoji 😀😀 👩‍👩‍👧", "<s> </s> <unk> <0x41>", "\x00\x01\x7f﻿",
    "한국어 텍스트 각", "ÀÉ" * 40, "x" * 3_000, "ab  " * 500,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _changed(path, **rules):
    """The same pieces behind other rules of rewriting."""
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    for name, value in rules.items():
        setattr(model.normalizer_spec, name, value)
    return model.SerializeToString()


def _compiled(rule):
    made = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    return sentencepiece_model_pb2.ModelProto.FromString(made).normalizer_spec.precompiled_charsmap


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
def test_ids_and_spans_equal_the_library(path, rule, squeeze, prefix):
    model = _changed(
        path,
        precompiled_charsmap=b"" if rule == "identity" else _compiled(rule),
        remove_extra_whitespaces=squeeze,
        add_dummy_prefix=prefix,
    )
    rng = random.Random(5)
    letters = "ab cé  ﬁ½́̂Å▁각ㄱ　\n😀"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = sentencepieces.PieceModel(model)
    ids, offsets, starts, ends = (x.tolist() for x in own.encode(pa.array(texts), ends=False))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        expected = library.encode(text, return_type="proto").pieces
        found = list(zip(ids[a:b], starts[a:b], ends[a:b]))
        assert found == [(p.id, p.begin, p.end) for p in expected], text


def test_documents_equal_the_library(docs, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sentencepieces.decode_documents(sentencepieces.encode_documents(docs, path), path).collect()
    assert len(found) == docs.count()
    for row in found:
        text = row.text or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
        covered = b"".join(text.encode()[a:b] for a, b in zip(row.starts, row.ends))
        assert covered.decode() == text


def test_any_ids_decode_as_in_the_library(path):
    rng, own = random.Random(3), None
    with open(path, "rb") as file:
        own = sentencepieces.PieceModel(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for _ in range(500):
        # Mostly single bytes, many of which form no character.
        ids = [rng.choice([rng.randint(0, 300), rng.randint(0, 31_999)]) for _ in range(rng.randint(0, 12))]
        offsets = sentencepieces.np.array([0, len(ids)])
        assert own.decode(sentencepieces.np.array(ids, int), offsets) == [library.decode(ids)], ids


def test_long_texts_are_cut_without_effect(path, monkeypatch):
    with open(path, "rb") as file:
        own = sentencepieces.PieceModel(file.read())
    text = pa.array(["one two   three▁▁▁four " * 50 + "z" * 200])
    whole = [x.tolist() for x in own.encode(text)]
    monkeypatch.setattr(sentencepieces, "_PART_CHARS", 7)
    assert [x.tolist() for x in own.encode(text)] == whole


def test_empty_table(empty, path):
    assert sentencepieces.encoded_documents(empty, path).count() == 0
