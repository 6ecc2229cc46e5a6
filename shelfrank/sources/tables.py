"""Scans of the rating tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INTERACTION_COLUMNS = ["user_id", "book_id", "is_read", "rating", "is_reviewed"]
INTERACTION_SCHEMA = "user_id BIGINT, book_id BIGINT, is_read INT, rating INT, is_reviewed INT"

# Tables of a data folder, by name.
TABLES = (
    "interactions",
    "user_id_map",
    "book_id_map",
    "interaction_feed",
    "rating_events",
    "shelf_times",
    "user_factors",
    "book_factors",
    "tuning_trials",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions").select(*INTERACTION_COLUMNS)


def register_views(spark: SparkSession, data_dir: str, names=TABLES) -> None:
    """Register tables as temporary views so jobs can also be written in SQL."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
