"""Phrase collocations against a plain count of all phrases."""

import re
from collections import Counter

import numpy as np
import pytest

from shelfrank.llm import collocations

# All texts here are made up for the tests.


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for width in range(1, 6):
                counts.update((lang, tuple(found[i : i + width])) for i in range(len(found) - width + 1))
    frequent = {key: n for key, n in counts.items() if n >= min_count}
    covered = {}
    for (lang, phrase), n in frequent.items():
        for width in range(2, len(phrase)):
            for i in range(len(phrase) - width + 1):
                key = lang, phrase[i : i + width]
                covered[key] = max(covered.get(key, 0), n)
    result = []
    for lang in totals:
        rows = []
        for (of, phrase), a in frequent.items():
            if of != lang or len(phrase) < 2 or covered.get((of, phrase), 0) >= a:
                continue
            cuts = [(1000 * a * totals[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("top", [2000, 7])
def test_equals_a_plain_count(spark, top):
    rng = np.random.default_rng(3)
    vocabulary = ["the", "The", "of", "new", "york", "Ünder", "日本", "a\tb", "x,", "y.", "end\n", "  ", "\x00", "it's"]
    passage = " ".join(rng.choice(vocabulary, 150))
    rows = [(" ".join(rng.choice(vocabulary, rng.integers(0, 60))) + (passage if i % 3 == 0 else ""), ["en", "de", None][i % 3]) for i in range(200)]
    rows += [(None, "en"), ("", None), ("spam " * 9000, "en"), ("one", "fr"), *rows[:5]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, phrase int")
    found = collocations.collocations(docs, min_count=12, top=top).collect()
    assert sorted(tuple(row) for row in found) == plain_collocations(rows, 12, top)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    found = collocations.collocations(empty)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and found.count() == 0


def test_few_phrases_of_rare_keys_pass_the_bit_table(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20000)
    table = collocations.bit_table(spark.createDataFrame([(int(k),) for k in keys[:10000]], "key long"))
    found = collocations.may_hold(table, keys.view(np.uint64))
    assert found[:10000].all() and found[10000:].mean() < 0.05
