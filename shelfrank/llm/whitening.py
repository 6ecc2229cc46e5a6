"""Whitening of embeddings with distributed block matrices.

Vectors are turned into whole numbers and centred on the nearest whole mean, so their scatter matrix is exact while its
entries stay below 2^53. The centred rows form a block matrix; its transpose times itself is the scatter. That has one row
for each dimension, so its eigenvectors are found on the driver. A second product projects all rows on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.store import ensure_checkpoint_dir, shared_dir

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
BLOCK_ROWS = 1024
# Directions with less than this share of the largest variance hold rounding errors only.
LEAST_VARIANCE = 1e-12

SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole numbers. Rows without a vector, or with missing or non-finite entries in it, go."""
    entries = F.col("embedding").cast("array<double>").alias("c")
    finite = "size(c) > 0 and forall(c, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
    whole = F.transform("c", lambda v: F.floor(v * SCALE).cast("long") + OFFSET).alias("x")
    return vectors.select(F.col("vec_id").cast("long"), entries).filter(finite).select("vec_id", whole)


def read_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a Parquet table with ``row``, a number of their own from 0 on. One count for each file passes through the driver."""
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    starts, at = [], 0
    for file, n in sorted(map(tuple, rows.groupBy("file").count().collect())):
        starts.append((file, at))
        at += n
    starts = spark.createDataFrame(starts, "file string, start long")
    return rows.join(F.broadcast(starts), "file").select("*", (F.col("start") + F.col("place")).alias("row")).drop("file", "start", "place")


def block_matrix(rows: DataFrame, n_cols: int) -> BlockMatrix:
    """Block matrix of ``rows`` (row, v: an array of ``n_cols`` numbers); numbers without a row are rows of zeros."""
    entries = rows.select(F.col("row").alias("index"), array_to_vector("v").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(entries, "vector"), numCols=n_cols).toBlockMatrix(BLOCK_ROWS, n_cols)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix. Row blocks are dealt over as many tasks as hold the matrix, then summed."""
    n_cols, tasks = matrix.numCols(), matrix.blocks.getNumPartitions()
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    return BlockMatrix(left.call("multiply", right, tasks), n_cols, n_cols).toLocalMatrix().toArray()


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, m in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            values = np.array(m["values"]).reshape(m["numCols"], m["numRows"]).T
            rows = at["_1"] * BLOCK_ROWS + np.arange(len(values))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(values), pa.list_(pa.float64()))], names=["row", "v"])


def projected(matrix: BlockMatrix, directions: np.ndarray) -> DataFrame:
    """row and v: each row of the matrix times ``directions`` (one column for each)."""
    context = SparkSession.getActiveSession().sparkContext
    n_rows, n_cols = directions.shape
    other = BlockMatrix(context.parallelize([((0, 0), DenseMatrix(n_rows, n_cols, directions.ravel("F")))], 1), n_rows, n_cols)
    product = matrix.multiply(other)
    return callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).mapInArrow(_block_rows, "row long, v array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding; other columns are ignored) on their first principal components, each scaled to
    variance 1.

    An entry c counts as x = floor(1024 c) + 100000. Returns for each vector and component: vec_id, component (from 1, by falling
    variance), n (number of vectors), deviation (n^2 times the squared distance from the mean, exact), whitened, explained (the component's share
    of all variance) and identity_error (how far the covariance of the result is from the identity, at most).

    Vectors that are missing or hold missing or non-finite entries have no rows; nor do those whose length is not the most
    common one (of two as common, the longer). Repeated rows count each time. Components without variance are left out, so
    equal vectors, a single one or an empty table give an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{shared_dir(spark)}/whole-vectors-{uuid.uuid4().hex}"
    whole_vectors(vectors).write.parquet(path)
    lengths = spark.read.parquet(path).groupBy(F.size("x").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return spark.createDataFrame([], SCHEMA)
    length, n = common
    rows = read_numbered(spark, path).filter(F.size("x") == length)
    sums = [s for _, s in sorted(map(tuple, rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()))]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]

    centred = rows.select("row", "vec_id", F.zip_with("x", F.lit(centre).cast("array<long>"), lambda x, c: x - c).alias("v"))
    matrix = block_matrix(centred, length)
    shift = np.array(rest) / n
    variance, directions = np.linalg.eigh(scatter(matrix) / n - np.outer(shift, shift))
    variance, directions = variance[::-1], directions[:, ::-1]
    kept = int((variance[:components] > max(LEAST_VARIANCE * variance[0], 0)).sum())
    if not kept:
        return spark.createDataFrame([], SCHEMA)
    directions = directions[:, :kept] / np.sqrt(variance[:kept])
    away = F.lit((shift @ directions).tolist())
    white = projected(matrix, directions).select("row", F.zip_with("v", away, lambda v, a: v - a).alias("white"))

    # With d = x - centre, the sum of (n d - rest)^2 over the dimensions, multiplied out.
    squares = F.aggregate("v", F.lit(0).cast("long"), lambda total, d: total + d * d)
    crossed = F.aggregate(F.zip_with("v", F.lit(rest).cast("array<long>"), lambda d, r: d * r), F.lit(0).cast("long"), lambda total, p: total + p)
    exact = f"cast(squares as decimal(19,0)) * {n}BD * {n}BD - cast(crossed as decimal(19,0)) * {2 * n}BD + {sum(r * r for r in rest)}BD"
    deviations = centred.select("row", "vec_id", squares.alias("squares"), crossed.alias("crossed"))
    deviations = deviations.select("row", "vec_id", F.expr(exact).cast("decimal(38,0)").alias("deviation"))
    found = deviations.join(white, "row").select("vec_id", "deviation", "white").checkpoint()

    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    covariance = found.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs, strict=True))
    explained = F.lit((variance[:kept] / variance.sum()).tolist())
    return found.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eight whitened components of the ``embeddings`` table. ``deviation`` is missing where it passes 64 bits;
    ``exact_deviation`` always holds it."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("exact_deviation", F.col("deviation")).withColumn("deviation", F.col("deviation").try_cast("long"))
