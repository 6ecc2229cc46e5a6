"""Near duplicates by b-bit MinHash against a comparison of all pairs."""

import re
from collections import Counter

import numpy as np

from shelfrank.llm import minhash

# All texts here are made up for the tests.


def plain_sets(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    width = min(4, len(found))
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()


def plain_components(rows):
    sets = {doc: plain_sets(text) for doc, text in rows}
    root = {doc: doc for doc in sets}
    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {(doc, len(sets[doc]), root[doc], root[doc] == doc) for doc in sets}


def corpus(rng, groups=25):
    rows = []
    for _ in range(groups):
        base = [f"W{n}" for n in rng.integers(0, 3000, rng.integers(3, 90))]
        for _ in range(rng.integers(1, 14)):
            text = list(base)
            for _ in range(rng.integers(0, 4)):
                text[rng.integers(0, len(text))] = f"n{rng.integers(0, 3000)}"
            rows.append(" ".join(text))
    return [(int(doc), text) for doc, text in zip(rng.permutation(len(rows)) - 5, rows, strict=True)]


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [*corpus(rng), (10001, None), (10002, ""), (10003, " \n"), (10004, "two words"), (10005, "TWO\twords"), (10006, "spam " * 40000)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id int, text string, set_id int, root string")
    expected = plain_components(rows)
    assert {tuple(r) for r in minhash.near_duplicates(docs).collect()} == expected
    monkeypatch.setattr(minhash, "BLOCK_SETS", 3)
    assert {tuple(r) for r in minhash.near_duplicates(docs).collect()} == expected


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g h i j k l"
    rows = [(7, text), (7, text), (None, text), (None, "another text of some words"), (3, text + " m"), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(7, 3, False), (7, 3, False), (None, 3, False), (None, None, True), (3, 3, True), (None, None, True)]
    assert Counter(map(tuple, found.select("doc_id", "component_id", "kept").collect())) == Counter(expected)


def test_no_documents(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimates_are_close_to_the_similarity():
    rng = np.random.default_rng(9)
    errors = []
    for shared in rng.integers(100, 1000, 200):
        a, b = (rng.integers(0, 1 << 63, 1000 - shared).astype(np.uint64) for _ in range(2))
        both = rng.integers(0, 1 << 63, shared).astype(np.uint64)
        signatures = minhash.packed(minhash.minima([np.append(a, both), np.append(b, both)]))
        errors.append(minhash.estimate(signatures[0], signatures[1:])[0] - shared / (2000 - shared))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.06
