"""Interaction export files: typed CSV scans and line-level validation.

Exports are CSV files with a header line and five integer columns, without quoting. Two readers exist:

- :func:`read_export_csv` scans files line by line and binds fields by position; malformed fields become NULL.
- :func:`parse_lines` types raw lines (file name, line number, text) and flags each line
  as valid or not, so invalid lines can be quarantined with their original text.

Id maps are quoted CSV files whose columns are found by name (:func:`read_id_map_csv`).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.parsing import FEED_FIELDS, line_is_valid, split_fields, typed_fields
from shelfrank.operators.skew import join_bounded

# The functions here run in Python workers; pickle this module by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stands for a missing value while a CSV file is read, as an empty text is a value.
MISSING = "\x00missing\x00"


def _with_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch of rows, without ``file``, and which of them are the first of their file. ``file`` is NULL in rows that belong to a
    later part of a file; the rows of a part follow each other."""
    before = None
    for batch in batches:
        if len(batch):
            file = batch.column("file")
            starts, file = file.is_valid().to_numpy(zero_copy_only=False), file.fill_null(0).to_numpy()
            first = starts & (file != np.append(~file[0] if before is None else before, file[:-1]))
            before = file[-1]
            yield batch.drop_columns(["file"]), first


def _lines_after_the_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, first in _with_first_rows(batches):
        yield batch.filter(pa.array(~first))


def _with_file(rows: DataFrame) -> DataFrame:
    """Add ``file``, a number of the row's file, where the row belongs to the part that begins the file."""
    return rows.withColumn("file", F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """All export CSV files under ``path`` (searched recursively): one typed row for each line that is not empty, except
    the first line of every file. Large files are read in parts."""
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    lines = _with_file(text.withColumnRenamed("value", "line")).select("line", "file").mapInArrow(_lines_after_the_first, "line STRING")
    return lines.where(F.col("line") != "").select(split_fields(F.col("line")).alias("_fields")).select(*typed_fields(F.col("_fields")))


def _number_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``number``, counted from 1 in every part of a file; the rows of a part follow each other."""
    before, counted = None, 0
    for batch in batches:
        if len(batch):
            part = batch.column("part").to_numpy()
            starts = np.flatnonzero(np.append(before is None or part[0] != before, part[1:] != part[:-1]))
            number = 1 + np.arange(len(part)) - np.repeat([-counted, *starts], np.diff([0, *starts, len(part)]))
            before, counted = part[-1], int(number[-1])
            yield batch.append_column("number", pa.array(number))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, line) of text lines that Spark has read in parts: ``lines`` has ``path``, ``start`` (where the line's part of the
    file begins) and ``line``, in the order in which they were read."""
    parts = lines.select("path", "start", "line", F.xxhash64("path", "start").alias("part"))
    numbered = parts.mapInArrow(_number_parts, "path STRING, start BIGINT, line STRING, part BIGINT, number BIGINT")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("path", "start").agg(F.max("number").alias("lines"))
    offsets = sizes.select("path", "start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset"))
    placed = join_bounded(numbered, offsets, ["path", "start"])
    return placed.select("path", (F.col("offset") + F.col("number")).cast("int").alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) → typed rows with ``valid``; headers (line 1) and empty
    lines yield nothing. Callers remove redelivered copies first."""
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    split = body.select("file_name", "line_no", "line", split_fields(F.col("line")).alias("_fields"))
    typed = split.select("file_name", "line_no", "line", "_fields", *typed_fields(F.col("_fields")))
    return typed.withColumn("valid", line_is_valid(F.col("_fields"))).drop("_fields")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file delivered twice counts once. Copies are
    identical rows, so a hash aggregation over whole rows removes them."""
    return feed.select("file_name", "line_no", "line").distinct()


TYPED_COLUMNS = ["file_name", "line_no", *FEED_FIELDS, "valid"]


def _named_columns(names: list[str]):
    """Put the fields of each file in the order of ``names`` by the file's header, which is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = []
        for batch, first in _with_first_rows(batches):
            headers = np.flatnonzero(first).tolist()
            for start, end in zip([-1, *headers], [*headers, len(batch)], strict=True):
                if start >= 0:
                    header = [column[start].as_py() for column in batch.columns]
                    places = [header.index(name) if name in header else None for name in names]
                rows = batch.slice(start + 1, end - start - 1)
                if len(rows):
                    columns = [pa.nulls(len(rows), pa.string()) if at is None else rows.column(at) for at in places]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def read_id_map_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Columns ``names`` of all CSV files under ``path``, every value as text exactly as written.

    Each file's own header line tells where its columns are; a column that a file lacks is NULL. A field is
    quoted where it holds commas, quotes (doubled) or line breaks. An empty field is NULL, a quoted empty one is an empty text.
    All files have as many columns as the first. A file is read by one task, as line breaks may be quoted.
    """
    options = {"multiLine": True, "escape": '"', "nullValue": MISSING, "recursiveFileLookup": True}
    width = len(spark.read.options(**options).csv(path).columns)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    rows = _with_file(spark.read.options(**options).schema(schema).csv(path)).select(*[f"c{i}" for i in range(width)], "file")
    return rows.mapInArrow(_named_columns(names), ", ".join(f"{name} STRING" for name in names))
