"""Text operators against plain Python versions of the same results, on small rows with odd cases."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import jaccard_join, license_scan, personal_data, sharding, text_rules

# All texts are made up for the tests, the personal data in them too.
WORDS = "the river runs past an old mill where two brothers once ground wheat for every village in the wide valley below".split()
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two words",
    " ".join(WORDS),
    " ".join(WORDS),
    " ".join(WORDS).upper(),
    " ".join(WORDS * 40),
    " ".join(WORDS * 40) + " end",
    "Released under the MIT License\nmit-license x",
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 1.2.3.999 +1 (830) 555-5433 x4111 1111-1111 1111",
    "é😀 a.b+c@x.yy.z. 255.0255.000.1 +49 30 1234567 5",
    "line one is here\nline one is here\n\nline one is here\n# $ % | < >",
    "a" * 50_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, row_key string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i in range(len(TEXTS)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = jaccard_join.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_links_in_group_span_the_same_components_as_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 280, replace=False), rng.integers(0, 1 << 60, k).astype(np.uint64)])) for k in range(0, 120, 2)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = list(range(len(sets)))
    for a, b in jaccard_join.links_in_group(sets):
        found = [min(found[a], found[b]) if r in (found[a], found[b]) else r for r in found]
    assert found == root
    may = jaccard_join.may_link(np.array(list(map(len, sets))), [np.frombuffer(jaccard_join.bit_table(s), np.uint8) for s in sets])
    assert all(may[i] for i, r in enumerate(root) if root.count(r) > 1)


def test_personal_data_is_learned_from_every_labelled_candidate(spark):
    # Addresses made up for the test.
    text = F.concat(F.lit("reader"), "id", F.lit("@example.com"))
    found = spark.range(21_000).select(*(c.alias(name) for name, c in personal_data.candidates(text).items()))
    assert personal_data._labelled(found).count() == 21_000


def test_fixed_patterns_of_personal_data_equal_plain_search(docs):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else 2 * int(c) - 9 * (int(c) > 4) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    found = by_id(personal_data.find_personal_data(docs))
    for i, text in enumerate(TEXTS[:-1]):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m[0])]
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[i].spans.split(",")) | {""}
    assert found[len(TEXTS) - 1].spans == ""


def test_license_phrases_equal_plain_search(docs):
    found = by_id(license_scan.scan_licenses(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        hits = [(j, label) for p, label in license_scan.PHRASES.items() for j in range(len(words)) if words[j : j + len(p.split())] == p.split()]
        places = [j for j, _ in hits]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(hits))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))


def test_license_template_is_found_without_a_phrase(spark):
    notice = "Redistribution and use in source or binary forms, with or without any modification, are permitted here."
    text = " ".join(WORDS * 20) + " " + notice + " " + " ".join(WORDS * 20)
    rows = spark.createDataFrame([(1, text), (2, " ".join(WORDS * 20))], "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(rows))
    assert (found[1].labels, found[1].base_labels, found[2].labels) == ("bsd", "", "")


def test_rule_counts_equal_plain_counts(docs):
    found = by_id(text_rules.apply_rules(docs))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        covered = {j + k for j in range(len(words) - 4) if windows[tuple(words[j : j + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_long_text_without_common_words_is_rejected(spark):
    rng = np.random.default_rng(4)
    common, rare = ([a + b + c for a in first for b in "aeiou" for c in "lnrst"] for first in ("bd", "fgkmpvwz"))
    rows = [(i, " ".join(np.where(rng.random(150) < 0.4, rng.choice(common[:30], 150), rng.choice(rare, 150))), "en") for i in range(60)]
    rows.append((60, " ".join(rng.choice(rare, 150)), "en"))
    found = by_id(text_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert not found[60].base_failed and not found[60].kept
    assert sum(r.kept for r in found.values()) >= 54


def test_every_shard_fits_or_is_one_document(spark):
    rows = [(1, "x" * 100)] * 300 + [(i, "y" * (i % 40)) for i in range(200)] + [(9999, "z" * 5000), (None, None)]
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 1000).toPandas()
    assert len(shards) == len(rows)
    sizes = shards.groupby("shard").n_bytes.agg(["sum", "count"])
    assert ((sizes["sum"] <= 1000) | (sizes["count"] == 1)).all()
    names = sorted(shards.shard.unique())
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_written_shards_hold_every_row_once_within_the_limit(spark, tmp_path):
    rows = [(1, "x\n" * 50)] * 60 + [(i, "y" * (i % 40)) for i in range(100)] + [(None, "no id"), (None, None), (7, "é" * 900)]
    for limit in (1000, 1 << 20):
        path = str(tmp_path / str(limit))
        sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), path, limit)
        written = spark.read.schema("doc_id long, text string").json(path).select("doc_id", "text").collect()
        assert Counter(map(tuple, written)) == Counter(rows)
        found = sharding.read_shards(spark, path).toPandas()
        sizes = found.groupby("shard").n_bytes.agg(["sum", "count"])
        assert len(found) == len(rows) and ((sizes["sum"] <= limit) | (sizes["count"] == 1)).all()
