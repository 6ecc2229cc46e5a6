"""Reports over the raw tables against SQL statements of the same results, on the regular
and the odd (NULL-heavy, repeated) tables."""

import pytest

from shelfrank.plans import reports as R
from tests.conftest import assert_same_rows, duck

CASES = [
    (R.duplicate_pairs, R.DUPLICATE_PAIRS_SQL),
    (R.quality_profile, R.QUALITY_PROFILE_SQL),
    (R.activity_distribution, R.ACTIVITY_DISTRIBUTION_SQL),
    (R.id_lookup, R.ID_LOOKUP_SQL),
    (R.book_report, R.BOOK_QUESTION),
    (R.best_trials, R.BEST_TRIALS_SQL),
    (R.resume_plan, R.RESUME_PLAN_SQL),
    (R.lateness_by_day, R.LATENESS_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_activity_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    counts = sorted(
        r[0]
        for r in con.sql(
            "SELECT count(book_id) FROM interactions WHERE rating <> 0 AND user_id IS NOT NULL GROUP BY user_id HAVING count(book_id) > 0"
        ).fetchall()
    )
    n = len(counts)
    for row in R.activity_quantiles(spark, sf001).collect():
        target = -(-int(row["q"] * n * 1000) // 1000)
        lo, hi = max(1, target - int(0.01 * n)), min(n, target + int(0.01 * n))
        assert row["n_items"] in counts[lo - 1 : hi]
