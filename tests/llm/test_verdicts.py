"""What the text operators report beyond their fixed patterns. All texts are made up for the tests."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from shelfrank.llm import decontamination, license_scan, line_dedup, personal_data, quality_model, text_rules

PROSE = "the river runs past an old mill where two brothers once ground wheat for every village in the wide valley below "


def test_license_labels_need_the_words_that_name_the_license(spark):
    texts = {
        "Mozilla Public License, Version 2.0": "mpl-2.0",
        "Licensed under the Mozilla Public License, Version 2.0": "mpl-2.0",
        "GNU General Public License, version 2": "gpl,gpl-2.0",
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "GNU Lesser General Public License, version 3": "lgpl",
        "CC BY 4.0": "cc-by,cc-by-4.0",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "under a license of version 2.0, licensed to the Apache people": "",
    }
    rows = spark.createDataFrame([(i, PROSE * 9 + text + ". " + PROSE * 9) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(rows).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_every_block_that_contains_a_template_is_found(spark):
    rng = np.random.default_rng(2)
    names, template = [f"w{i}" for i in range(40)], "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10"
    texts = [" ".join(rng.choice(names, 30)) + " w1 w2 " + " ".join(rng.choice(names[:14], 12)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in license_scan.scan_licenses(rows, (("x", "w1 w2", template),)).collect() if r.labels}
    wanted = set()
    for i, text in enumerate(texts):
        words = text.split()
        blocks = (words[at : at + 20] for at in range(0, len(words), 10))
        wanted |= {i for b in blocks if len(set(template.split()) & set(b)) >= 8 and " w1 w2 " in f" {' '.join(b)} "}
    assert found == wanted and 0 < len(found) < 300


def test_matches_that_fail_their_test_are_never_reported(spark):
    rows = [(i, f"mail a{i}@b.org from 10.0.{i % 250}.1 or 300.12.{i}.5, token = x{i:030d}, +49 30 12345{i:03d}, 4111 1111 1111 1112") for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        kinds = [span.split(":")[0] for span in row.spans.split(",")]
        assert kinds.count("ip") == 1 and "card" not in kinds


def test_a_stock_phrase_is_no_leak_and_equal_numbers_may_change(spark):
    item = "Yesterday the old farmer carried 2 apples and also 2 pears to the small market near the river bank"
    phrase = "to the small market near the river bank"
    docs = [
        (1, f"We went {phrase}. They came {phrase}. All walked {phrase}."),
        (2, item.replace("2 apples", "5 apples").replace("2 pears", "7 pears")),
        (None, item),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {(r.doc_id, r.changed) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(2, True), (None, False)}
    assert {r.doc_id for r in decontamination.remove_leaking_documents(docs, benchmark).collect()} == {1, None}


def test_good_text_keeps_its_place(spark):
    rng = np.random.default_rng(4)
    common, rare = ([a + b + c for a in first for b in "aeiou" for c in "lnrst"] for first in ("bd", "fgkmpvwz"))
    texts = [" ".join(np.where(rng.random(150) < 0.4, rng.choice(common[:30], 150), rng.choice(rare, 150))) for _ in range(300)]
    rows = [*enumerate(texts), (300, " ".join(rng.choice(rare, 150)))]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in text_rules.apply_rules(docs, labels).collect()}
    assert not found[300] and sum(found.values()) >= 295


@pytest.mark.parametrize("name", ["windows", "row_key", "_row_key", "new", "others", "n_removed_lines", "_windows", "document", "a.b"])
def test_columns_of_any_name_pass_through(spark, name):
    passage = "We value your privacy a lot.\nPlease read our terms before you go on.\nAll rights are reserved by the owner."
    docs = spark.createDataFrame([(1, passage, "en", 5), (2, f"Second.\n{passage}", "en", 6)], ["doc_id", "text", "lang", name])
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns.count("n_removed_lines") == 1
    if name != "n_removed_lines":
        assert {r[0]: r[3] for r in found.collect()} == {1: 5, 2: 6}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, quality_model.keep_good_documents(docs, labels).collect())) == sorted(map(tuple, docs.collect()))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (
        license_scan.scan_licenses(docs), personal_data.find_personal_data(docs), line_dedup.remove_repeated_lines(docs),
        text_rules.apply_rules(docs, labels), quality_model.judge_quality(docs, labels),
    ):
        assert found.count() == 0


def test_tokens_on_workers_without_the_package(tmp_path):
    """The driver finds the package by its own path only, which Python workers don't share."""
    script = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from shelfrank.llm import token_codec
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
def missing(batches):
    import importlib.util
    import pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("shelfrank") is not None]})
docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
print("package on workers:", docs.mapInArrow(missing, "found boolean").first().found)
print("tokens:", token_codec.token_digests(docs).first().n_tokens)
"""
    root = str(Path(line_dedup.__file__).resolve().parents[2])
    # Workers inherit this variable, which may name the package's folder.
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script, root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "package on workers: False" in done.stdout and "tokens: 2" in done.stdout, done.stderr[-2000:]
