"""Near-duplicate documents and lines against all pairs."""

import itertools
import re

import xxhash

from fleetlake.llm import lines, simhash


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_documents_equal_all_pairs(docs):
    rows = docs.collect()
    marks = {r.text: fingerprint(r.text) for r in rows}
    first = {}
    for r in sorted((r for r in rows if r.doc_id is not None), key=lambda r: r.doc_id):
        first.setdefault(marks[r.text], r.doc_id)
    near = [(first[a], first[b]) for a, b in itertools.combinations(first, 2) if (a ^ b).bit_count() <= 4]
    group = components(first.values(), near)
    want = [(r.doc_id, f"{marks[r.text]:016x}", group[first[marks[r.text]]]) for r in rows]
    got = [tuple(r) for r in simhash.near_duplicate_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(set(group.values())) < len({r.doc_id for r in rows}) - 10


def test_buckets_link_every_near_pair():
    import numpy as np

    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 20).astype(np.uint64)
    marks = np.array([s ^ np.uint64(1 << int(a) | 1 << int(b)) for s in seeds for a, b in rng.integers(0, 64, (15, 2))])
    key = np.repeat(np.arange(2), len(marks) // 2)
    a, b = simhash.link_buckets(key, marks, 4)
    pairs = itertools.combinations(range(len(marks)), 2)
    want = [(i, j) for i, j in pairs if key[i] == key[j] and int(marks[i] ^ marks[j]).bit_count() <= 4]
    nodes = range(len(marks))
    assert components(nodes, zip(a.tolist(), b.tolist())) == components(nodes, want)


def test_lines_keep_the_first_of_each_group(spark):
    base = "the quick brown fox jumps over the lazy dog while seven judges look on from afar"
    texts = [
        (3, f"{base}\nown line of three\n\nyes"),
        (1, f"{base} today\nyes\nyes"),
        (2, f"own line of two, which nobody else has written\n{base} now"),
        (4, None),
        (5, ""),
        (None, f"{base}\nyes"),
    ]
    found = lines.deduplicate_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in found.collect()}
    assert got == {
        1: (f"{base} today\nyes", 3, 1),
        2: ("own line of two, which nobody else has written", 2, 1),
        3: ("own line of three\n", 4, 2),
        4: (None, 0, 0),
        5: ("", 1, 0),
        None: (f"{base}\nyes", 2, 0),
    }


def test_short_lines_meet_their_variants(spark):
    texts = ["Share on Facebook", "Share on Facebook.", "Posted by admin 1", "Posted by admin 2", "Page 10", "Page 11", "--------", "-----------"]
    found = lines.deduplicate_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    kept = [r.text for r in found.where("text != ''").orderBy("doc_id").collect()]
    assert kept == ["Share on Facebook", "Posted by admin 1", "Page 10", "Page 11", "--------"]


def test_variants_of_one_line_form_one_group(spark):
    base = "a line that many people copy and then change by a word or two before they post it again"
    texts = [(i, base.replace("people", f"people{i}")) for i in range(300)]
    found = lines.deduplicate_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r.doc_id for r in found.where("text != ''").collect()] == [0]


def test_odd_rows_and_empty_tables(docs, empty):
    found = lines.deduplicate_lines(docs)
    assert found.count() == docs.count()
    assert lines.deduplicate_lines(empty).count() == 0
    assert simhash.near_duplicate_documents(empty).count() == 0
