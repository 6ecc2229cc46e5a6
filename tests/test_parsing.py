"""Strict integers and trimmed keys on hand-written values."""

from pyspark.sql import functions as F

from shelfrank.functions.parsing import strict_int, trimmed


def test_strict_int_takes_ascii_digits_only(spark):
    texts = ["0", "-7", "+3", "0\r", "0\n", "٣", '"1"', " 1", "", "2147483648", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_int(F.col("t"))).collect()
    assert [r[0] for r in rows] == [0, -7, 3] + [None] * 8


def test_trimmed_removes_all_white_space_at_the_ends(spark):
    rows = spark.createDataFrame([("\t ab c\r\n",), ("x",)], "t string").select(trimmed(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["ab c", "x"]
