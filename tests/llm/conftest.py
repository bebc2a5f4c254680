"""Small corpora for the operators. All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string"


def sentence(rng, words, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus():
    """Random texts with copies, near copies, shared passages and odd rows. The column ``n_words``
    has the name of one that operators add."""
    rng = random.Random(7)
    passage = sentence(rng, 40)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += [f"{t} end" for t in texts[:10]] + texts[10:16]
    texts += [f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 20)}" for _ in range(8)]
    texts += [None, "", " \t\n", "a", "É ß 漢字   x\x1fy", sentence(rng, 30_000), "ab " * 300, "Z" * 5_000]
    texts += ["it's <|endoftext|> we'll 12,5 ΑΣ Σ\n\n  don't", texts[0].upper()]
    rows = [(i, t, rng.choice(["xx", "yy", None]), "kept out") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5]]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame([*corpus, (None, corpus[0][1], None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
