"""Streaming ingestion of export files as they land.

Files land in a folder laid out as ``<landing>/<delivery>/<export path>``; the export path is the
file's identity, so a file delivered again under another delivery folder is recognised. Large files are
read in parts, whose lines are then numbered through; a file without any line is not recorded.
Each micro-batch (``foreachBatch``) types and validates the lines, skips files already
committed, and writes loaded rows, quarantined lines and its file list into one folder
that is committed with a marker (:mod:`shelfrank.sources.store`). A batch retried after a
failure finds its marker and does nothing, and the stream's checkpoint records which
files were offered, so a stopped job resumes without loss or repeats.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.parsing import FEED_FIELDS
from shelfrank.sources import store
from shelfrank.sources.feed import numbered_lines, parse_lines


def _file_lines(lines: DataFrame, landing_name: str) -> DataFrame:
    name = F.regexp_extract("path", rf"/{re.escape(landing_name)}/[^/]+/(.+)$", 1)
    return numbered_lines(lines).select(name.alias("file_name"), "line_no", "line")


def _committed(spark: SparkSession, out_root: str, part: str, schema: str) -> DataFrame:
    root = f"{out_root}/batches"
    paths = [f"{store.version_path(root, version)}/{part}" for version in store.committed_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def committed_files(spark: SparkSession, out_root: str) -> DataFrame:
    return _committed(spark, out_root, "files", "file_name STRING")


def _batch_writer(out_root: str, landing_name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, label = batch.sparkSession, store.batch_label(batch, batch_id)
        if store.batch_committed(spark, f"{out_root}/batches", label):
            return  # committed before a restart; the retried batch changes nothing
        lines = _file_lines(batch, landing_name).distinct().join(committed_files(spark, out_root), "file_name", "left_anti").persist()
        typed = parse_lines(lines)
        version = f"{store.new_version()}-{label}"
        path = store.version_path(f"{out_root}/batches", version)
        typed.where(F.col("valid")).select("file_name", "line_no", *FEED_FIELDS).write.parquet(f"{path}/loaded")
        typed.where(~F.col("valid")).select("file_name", "line_no", "line").write.parquet(f"{path}/quarantine")
        lines.select("file_name").distinct().write.parquet(f"{path}/files")
        lines.unpersist()
        store.commit(spark, f"{out_root}/batches", version)

    return write


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int = 50,
) -> StreamingQuery:
    """Start the ingestion stream; with ``availableNow`` it stops when the landed files are done."""
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    )
    landing_name = landing.rstrip("/").rsplit("/", 1)[-1]
    return (
        lines.writeStream.foreachBatch(_batch_writer(out_root, landing_name))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def loaded_rows(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "file_name STRING, line_no INT, " + ", ".join(f"{c} INT" for c in FEED_FIELDS)
    return _committed(spark, out_root, "loaded", schema)


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return _committed(spark, out_root, "quarantine", "file_name STRING, line_no INT, line STRING")


def ingest_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Per file: rows loaded and lines quarantined over all committed batches."""
    loaded = loaded_rows(spark, out_root).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
    bad = quarantined_lines(spark, out_root).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    files = committed_files(spark, out_root)
    return (
        files.join(loaded, "file_name", "left")
        .join(bad, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined"),
        )
    )
