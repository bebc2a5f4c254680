"""Token ids and counts against the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from fleetlake.llm import bpe, tokencount


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_ids_and_texts_equal_the_library(docs, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert len(found) == docs.count()
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_lexicon_finds_its_words_and_no_others():
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["tap", "taps", "top", "tops", "é", "stop"])}
    lexicon = bpe.Lexicon(bpe.Lexicon.compile(words))
    asked = [*words, b"ta", b"tapsx", b"", b"x"]
    data, offsets = bpe.bytes_of(bpe.pa.array([w.decode() for w in asked]))
    for word, place in zip(asked, lexicon.find(data, offsets).tolist()):
        ids = lexicon.ids[lexicon.first[place] : lexicon.first[place + 1]].tolist()
        assert (ids if place >= 0 else None) == words.get(word)


def test_counts_equal_the_library(docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in tokencount.count_tokens(docs, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_empty_tables(empty, folder):
    assert bpe.encoded_documents(empty, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert tokencount.document_sizes(empty, os.path.join(folder, "word_bpe_49k.json")).count() == 0
