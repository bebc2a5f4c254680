"""Token alignment against a plain search over the libraries' own tokens."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlake.llm import alignment
from fleetlake.llm.bpe import _letters_of_bytes


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _tokens(paths):
    """A function from a text to ids and bytes of both sides, by the libraries alone."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    letters = {c: i for i, c in _letters_of_bytes().items()}

    def spell(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()

    def tokens(text):
        if not text:
            return [], []
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
        right = [(i, spell(b.id_to_piece(i))) for i in b.encode(text)]
        same = b"".join(x for _, x in left) == b"".join(x for _, x in right) == f" {text}".encode()
        return (left, right) if same else ([], [])

    return tokens


def _ends(tokens):
    return np.cumsum([len(x) for _, x in tokens]).tolist()


def test_alignment_equals_a_plain_search(docs, paths):
    tokens, documents = _tokens(paths), docs.select("doc_id", "text").collect()
    links, groups = {}, {}
    for row in set(documents):
        left, right = tokens(row.text)
        ends = [dict(zip(_ends(side), range(1, len(side) + 1))) for side in (left, right)]
        a = b = 0
        links[row], sides = [], []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            links[row].append((left[i - 1][0], right[j - 1][0]))
            sides.append("|".join(",".join(str(token) for token, _ in part) for part in (left[a:i], right[b:j])))
            a, b = i, j
        groups[row] = (len(left), len(right), ";".join(sides))
    counts = Counter(pair for row in documents for pair in links[row])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = []
    for row in documents:
        n_a, n_b, text = groups[row]
        own = [counts[pair] for pair in links[row]]
        n_best = sum(counts[pair] == best[pair[1]] for pair in links[row])
        digest = sha256(text.encode()).hexdigest() if text else ""
        expected.append((row.doc_id, n_a, n_b, len(own), len(own), n_best, sum(own), digest))
    found = alignment.aligned_documents(docs, *paths).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_cuts_are_ends_of_both_sides(spark, paths):
    texts = [None, "", "▁ is the mark", "one <|endoftext|> two", "É ß 漢字 😀", "plain words"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "a_ids int, text string")
    rows = alignment.align_documents(docs, *paths).collect()
    tokens = _tokens(paths)
    for row in rows:
        left, right = tokens(row.text)
        assert row.a_ids == [i for i, _ in left] and row.b_ids == [i for i, _ in right]
        a, b = _ends(left), _ends(right)
        assert [a[n - 1] for n in row.a_cuts] == [b[n - 1] for n in row.b_cuts] == sorted(set(a) & set(b))
    assert [bool(row.a_ids) for row in rows] == [False, False, False, True, True, True]


def test_steps_do_not_depend_on_stretches():
    rng = random.Random(1)
    total = sorted(rng.sample(range(1, 2_000), 700))
    a, b = (np.array(sorted({*rng.sample(total, 400), total[-1]})) for _ in "ab")
    for stretch in (1, 7, 256, 5_000):
        i, j = alignment.lockstep_links(a, b, stretch)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table(empty, paths):
    assert alignment.aligned_documents(empty, *paths).count() == 0
