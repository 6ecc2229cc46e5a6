"""Stored results follow their input: a changed export starts afresh, an unchanged one is reused."""

import shutil

from shelfrank.plans import prepare
from shelfrank.sources import store


def test_splits_follow_a_changed_export(spark, sf0001, tmp_path):
    folder = tmp_path / "ratings"
    folder.mkdir()
    shutil.copyfile(f"{sf0001}/interactions.parquet", folder / "interactions.parquet")
    before = prepare.prepared_splits(spark, str(folder)).count()
    root = store.job_root(spark, "splits", str(folder))
    assert store.job_root(spark, "splits", str(folder)) == root
    half = spark.read.parquet(f"{sf0001}/interactions.parquet").where("user_id % 2 = 0").toPandas()
    half.to_parquet(folder / "interactions.parquet")
    assert store.job_root(spark, "splits", str(folder)) != root
    after = prepare.prepared_splits(spark, str(folder)).count()
    assert 0 < after < before
    assert after == prepare.active_reader_rows(spark, str(folder)).count()
