"""The command line runs a job in the current session and writes its result."""

import pytest

from shelfrank import cli


def test_cli_writes_result(spark, sf0001, tmp_path):
    out = tmp_path / "evaluate"
    cli.main(["evaluate", "--data", sf0001, "--out", str(out)])
    row = spark.read.parquet(str(out)).first()
    assert row["users"] > 0 and 0 <= row["map"] <= 1


def test_cli_rejects_unknown_size(spark, sf0001):
    with pytest.raises(ValueError):
        cli.main(["warp", "--data", sf0001, "--pct", "2"])
