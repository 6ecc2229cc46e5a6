"""Factor model storage: round trip, and no overwrite unless asked."""

import pytest

from shelfrank.plans import evaluate as E
from shelfrank.sources import models, store


def test_round_trip_and_overwrite_rule(spark, sf0001):
    model = E.given_model(spark, sf0001)
    path = f"{store.shared_dir(spark)}/model-test"
    models.save(spark, model, path)
    with pytest.raises(FileExistsError):
        models.save(spark, model, path)
    loaded = models.load(spark, path)
    got = {(r["side"], r["id"]): list(r["features"]) for r in loaded.factor_rows().collect()}
    want = {(r["side"], r["id"]): list(r["features"]) for r in model.factor_rows().collect()}
    assert got == want
    trials = spark.createDataFrame([(1, 15, 0.1, 1.5)], "trial INT, rank INT, reg_param DOUBLE, rmse DOUBLE")
    models.save(spark, model, path, overwrite=True, trials=trials)
    assert len(store.committed_versions(spark, path)) == 2
    assert [tuple(r) for r in models.load_trials(spark, path).collect()] == [(1, 15, 0.1, 1.5)]
