"""Factor models: reader and book vectors whose dot product is the score.

A model is stored as one committed version of a folder in the shared file system:
``factors`` (side, id, features) partitioned by side, and ``meta`` (rank and training
settings). Saving to a folder that already holds a model fails unless ``overwrite`` is
set; an overwrite commits a new version, so the old model stays readable until the new
one is complete. The tuning trials of a model may be saved beside it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources import store


@dataclass
class FactorModel:
    users: DataFrame  # id BIGINT, features ARRAY<FLOAT>
    books: DataFrame  # id BIGINT, features ARRAY<FLOAT>
    rank: int
    params: dict = field(default_factory=dict)
    cached: tuple[DataFrame, ...] = ()  # tables that a fit keeps on the executors

    def factor_rows(self) -> DataFrame:
        """One table of both sides: (side, id, features)."""
        return self.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.books.select(F.lit("book").alias("side"), "id", "features")
        )


def from_tables(user_factors: DataFrame, book_factors: DataFrame, params: dict | None = None) -> FactorModel:
    users = user_factors.select(F.col("user_id").alias("id"), F.col("features").cast("array<float>").alias("features"))
    books = book_factors.select(F.col("book_id").alias("id"), F.col("features").cast("array<float>").alias("features"))
    rank = books.select(F.max(F.size("features"))).first()[0] or 0
    return FactorModel(users, books, int(rank), params or {})


def exists(spark: SparkSession, path: str) -> bool:
    return store.latest_version(spark, path) is not None


def save(spark: SparkSession, model: FactorModel, path: str, overwrite: bool = False, trials: DataFrame | None = None) -> str:
    """Write ``model`` (and optionally its tuning trials) as a new version of ``path``."""
    if not overwrite and exists(spark, path):
        raise FileExistsError(f"a model is already saved at {path}; pass overwrite=True to replace it")
    version = store.new_version()
    base = store.version_path(path, version)
    model.factor_rows().write.mode("errorifexists").partitionBy("side").parquet(f"{base}/factors")
    meta = json.dumps({"rank": model.rank, "params": model.params})
    spark.createDataFrame([(meta,)], "meta STRING").coalesce(1).write.mode("errorifexists").parquet(f"{base}/meta")
    if trials is not None:
        trials.coalesce(1).write.mode("errorifexists").parquet(f"{base}/trials")
    store.commit(spark, path, version)
    return base


def load(spark: SparkSession, path: str) -> FactorModel:
    version = store.latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model saved at {path}")
    base = store.version_path(path, version)
    meta = json.loads(spark.read.parquet(f"{base}/meta").first()["meta"])
    # Each side is its own scan of its partition folder.
    users = spark.read.parquet(f"{base}/factors/side=user").select("id", "features")
    books = spark.read.parquet(f"{base}/factors/side=book").select("id", "features")
    return FactorModel(users, books, meta["rank"], meta["params"])


def load_trials(spark: SparkSession, path: str) -> DataFrame:
    version = store.latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model saved at {path}")
    return spark.read.parquet(f"{store.version_path(path, version)}/trials")
