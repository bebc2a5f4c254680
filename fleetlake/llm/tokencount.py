"""Count the tokens of documents without encoding them whole.

Text is split into pre-tokens first, and a pre-token always has the same number of pieces. So a
task counts how often each pre-token occurs in each document, asks the tokenizer once for every
distinct pre-token, and joins the two counts.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.text import map_texts, pieces, schema_with, without

LIMIT_TOKENS = 2048
_REMEMBERED = 500_000


class PieceCounter:
    """Token counts by a vocabulary that lower-cases text and keeps words matching a pattern."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        read = json.loads(definition)
        pattern = read["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        special = [regex.escape(t["content"]) for t in read["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[Counter[str], int]:
        """How often each pre-token occurs, and the number of special strings."""
        parts = self.special.split(text) if self.special else [text]
        seen: Counter[str] = Counter()
        for part in parts:
            seen.update(self.words.findall(_normalized(part)))
        return seen, len(parts) - 1

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        found = [self.frequencies(t or "") for t in texts]
        new = list(set().union(*(seen for seen, _ in found)).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))
        known = self.known
        return [sum(n * known[w] for w, n in seen.items()) + special for seen, special in found]


_in_use: list = []


def _counter(definition: str) -> PieceCounter:
    """The counter of this Python worker, which runs many tasks with the same vocabulary."""
    if not _in_use or _in_use[0] is not definition:
        _in_use[:] = [definition, PieceCounter(definition)]
    return _in_use[1]


def _normalized(text: str) -> str:
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    # The lower case of a sigma depends on its neighbours only when a whole text is converted.
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of every whole text, in place of a column of that
    name.

    Counts equal the lengths of the tokenizer's own encodings without begin and end tokens; special
    strings inside a text count as one token each. Null and empty texts have none. The driver reads
    the vocabulary file, so executors need no copy.
    """
    docs = without(docs, "n_tokens")
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in pieces(batches, "text"):
            column = pa.array(counter.count(batch["text"].to_pylist()), pa.int64())
            names = [*batch.schema.names, "n_tokens"]
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names)

    return map_texts(docs, count, schema_with(docs, "n_tokens long"))


def document_sizes(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document its UTF-8 bytes and tokens, and whether it exceeds the context length."""
    return count_tokens(docs.select("doc_id", "text"), vocabulary_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LIMIT_TOKENS).alias("over_limit"),
    )
