"""Property tests of the splitting laws on generated small tables (hypothesis)."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.operators import splitting

ROW = st.tuples(
    st.integers(0, 6),
    st.one_of(st.none(), st.integers(0, 40)),
    st.integers(0, 1),
    st.integers(1, 5),
    st.integers(0, 1),
)
SCHEMA = "user_id BIGINT, book_id BIGINT, is_read INT, rating INT, is_reviewed INT"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=80), parts=st.integers(1, 5))
def test_split_conserves_rows_and_holds_out_ceil_half(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    out = splitting.holdout_split(splitting.assign_folds(df)).collect()
    got = Counter((r["user_id"], r["book_id"], r["is_read"], r["rating"], r["is_reviewed"]) for r in out)
    assert got == Counter(rows)
    per = Counter((r["fold"], r["user_id"]) for r in out if r["fold"] != "train")
    held = Counter((r["fold"], r["user_id"]) for r in out if r["split"] == r["fold"] and r["fold"] != "train")
    for key, n in per.items():
        assert held[key] == math.ceil(n / 2)
    assert all(r["split"] == "train" for r in out if r["fold"] == "train")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=80))
def test_samples_nest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    sizes = [Counter(map(tuple, splitting.downsample(df, f).collect())) for f in (0.05, 0.25, 0.5, 1.0)]
    for small, large in zip(sizes, sizes[1:]):
        assert not small - large
    assert sizes[-1] == Counter(rows)
    assert df.where(F.lit(True)).count() == len(rows)
