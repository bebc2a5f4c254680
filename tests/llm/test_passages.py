"""Benchmark passages and repeated windows against plain searches."""

import hashlib
import re

from fleetlake.llm import decontaminate, substrings

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_passages_equal_a_plain_search(spark, docs, corpus):
    items = [
        (1, corpus[3][1]),
        (2, "a"),
        (None, corpus[4][1]),
        (10, corpus[3][1][-150:]),
        (11, None),
        (12, "?!"),
        (1, corpus[3][1]),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    want = []
    for row in docs.collect():
        words, hit, found = WORD.findall(lower(row.text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        want.append((row.doc_id, len(words), sorted(hit), sorted(str(x) for x in found - {None})))
    for block_bytes in (1 << 20, 300):  # in one pass and in several
        found = decontaminate.find_passages(docs, benchmark, block_bytes)
        got = [(r.doc_id, r.n_words, r.hit_words, r.hit_items) for r in found.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert any(hit for _, _, hit, _ in want)


def test_repeated_windows_equal_a_plain_search(docs):
    rows = sorted(docs.where("doc_id is not null").collect(), key=lambda r: r.doc_id)
    first = {}
    for row in rows:
        words = SPACED.findall(row.text or "")
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), row.doc_id)
    want = []
    for row in rows:
        words, gone = SPACED.findall(row.text or ""), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < row.doc_id:
                gone.update(range(i, i + 13))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((row.doc_id, len(words), len(gone), left))
    found = substrings.remove_repeated(docs)
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()]
    assert sorted(x for x in got if x[0] is not None) == sorted(want)
    assert [x[2] for x in got if x[0] is None] == [0]
    assert sum(x[2] for x in want) > 1000
    digest = {r.doc_id: r.kept_sha256 for r in substrings.deduplicated_documents(docs).collect()}
    assert digest[0] == hashlib.sha256(want[0][3].encode()).hexdigest()


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated_documents(empty, benchmark).count() == 0
    assert substrings.remove_repeated(empty).count() == 0
