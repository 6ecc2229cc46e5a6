"""Deal documents into shards of bounded size by extendible hashing.

A directory is indexed by the first bits of each document's hash. It starts as one bucket; a bucket
over the byte limit is split on the next bit, and only such buckets are. Bucket sizes come
from sums over directory cells, so no step holds the documents of a bucket together.

The first 32 bits hash the document id and decide almost every split. The last 32 hash the row's place in the stored table,
so that repeated ids can be split as well.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.skew import join_bounded
from shelfrank.sources.store import ensure_checkpoint_dir, shared_dir

SHARD_BYTES = 8 << 20
# A task writes this many shards on average, however many there are.
SHARDS_PER_TASK = 8
HASH_BITS = 64
# Directory bits beyond those that evenly filled shards would need.
SPARE_BITS = 4
MAX_STEP_BITS = 24


def _buckets(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """Buckets (depth, bucket, shard_bytes): hash prefixes within the limit whose parent exceeds it. ``cells`` holds the
    bytes and rows of each prefix of ``bits`` bits; a cell of one row is never split further."""
    sums = (
        cells.select("cell", "n_bytes", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
        .select("depth", F.expr("shiftright(cell, %d - depth)" % bits).alias("bucket"), "n_bytes", "n")
        .groupBy("depth", "bucket")
        .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        .withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("n") == 1))
    )
    # The two halves of a bucket meet under their parent.
    parent = sums.groupBy("depth", F.shiftright("bucket", 1).alias("parent")).agg(
        F.sum("shard_bytes").alias("parent_bytes"), F.sum("n").alias("parent_n")
    )
    return (
        sums.withColumn("parent", F.shiftright("bucket", 1))
        .join(parent, ["depth", "parent"])
        .filter("fits")
        .filter((F.col("depth") == 0) | ((F.col("parent_bytes") > limit) & (F.col("parent_n") > 1)))
        .select("depth", "bucket", "shard_bytes")
    )


def _line_bytes():
    """Bytes of a row's JSON line, with its line feed."""
    return (F.octet_length(F.to_json(F.struct("doc_id", "text"))) + 1).cast("long")


def _hash():
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id"), 32), 32)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64("place"), 32))


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Shard of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_bytes (of its JSON line), shard (the hash bits of its bucket), depth (their
    number) and shard_bytes. Every shard holds at most ``shard_bytes`` unless it is a single
    larger document. Repeated rows are dealt out like different documents. An empty table has no shards.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    placed = docs.select("doc_id", F.col("text").cast("string").alias("text")).select("doc_id", _line_bytes().alias("n_bytes"))
    fixed = placed.withColumn("place", F.monotonically_increasing_id()).checkpoint()  # fixes each row's place
    return _deal(fixed.select("doc_id", "n_bytes", _hash().alias("hash")), shard_bytes)


def _deal(rest: DataFrame, shard_bytes: int) -> DataFrame:
    """Shards of rows (doc_id, n_bytes, hash)."""
    done, used = [], 0
    while True:
        total = rest.agg(F.sum("n_bytes")).first()[0]
        if total is None and done:
            break
        bits = min(HASH_BITS - used, MAX_STEP_BITS, max(0, math.ceil(math.log2(max(1, total or 0) / shard_bytes))) + SPARE_BITS)
        cell = F.shiftrightunsigned(F.shiftleft("hash", used), HASH_BITS - bits)
        placed = rest.withColumn("cell", cell)
        cells = placed.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        limit = shard_bytes if used + bits < HASH_BITS else (1 << 62)
        directory = _buckets(cells, bits, limit).withColumn(
            "cell", F.explode(F.expr(f"sequence(shiftleft(bucket, {bits} - depth), shiftleft(bucket + 1, {bits} - depth) - 1)"))
        )
        found = placed.join(directory, "cell", "left").checkpoint()
        prefix = F.lpad(F.bin(F.shiftrightunsigned("hash", HASH_BITS - used)), used, "0") if used else F.lit("")
        own = F.expr("if(depth = 0, '', lpad(bin(bucket), depth, '0'))")
        done.append(
            found.filter("bucket is not null").select(
                "doc_id", "n_bytes", F.concat(prefix, own).alias("shard"), (F.col("depth") + used).alias("depth"), "shard_bytes"
            )
        )
        rest = found.filter("bucket is null").select("doc_id", "n_bytes", "hash")
        used += bits
        if used == HASH_BITS:
            break
    return reduce(DataFrame.unionByName, done)


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write (doc_id, text) as one folder of compressed JSON lines per shard under a new folder ``path``.

    A folder is named shard=b and the hash bits of its bucket. Every row is written once, also those without an id or with a
    repeated one. The limit holds for the lines before compression.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    held = f"{shared_dir(spark)}/shard-rows-{uuid.uuid4().hex}"
    # Written first, as each row's place must stay the same.
    docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("place", F.monotonically_increasing_id()).write.parquet(held)
    rows = spark.read.parquet(held).withColumn("hash", _hash())
    shards = _deal(rows.select("doc_id", _line_bytes().alias("n_bytes"), "hash"), shard_bytes).select("shard", "depth").distinct().checkpoint()
    depths = [r.depth for r in shards.select("depth").distinct().collect()] or [0]  # at most HASH_BITS + 1
    # No shard's bits begin another's, so a row's hash meets exactly one.
    bits = F.lpad(F.bin("hash"), HASH_BITS, "0")
    dealt = (
        rows.withColumn("depth", F.explode(F.array(*map(F.lit, depths))))
        .withColumn("shard", F.substring(bits, F.lit(1), F.col("depth")))
    )
    dealt = join_bounded(dealt, shards, ["depth", "shard"]).select("doc_id", "text", F.concat(F.lit("b"), "shard").alias("shard"))
    dealt.repartition(math.ceil(max(1, shards.count()) / SHARDS_PER_TASK), "shard").write.partitionBy("shard").json(path, compression="gzip")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Rows of written shards: doc_id, n_bytes (of the line), shard (hash bits), depth (their number) and shard_bytes."""
    lines = spark.read.schema("value string, shard string").text(path).select(
        F.from_json("value", "doc_id long").doc_id.alias("doc_id"),
        (F.octet_length("value") + 1).cast("long").alias("n_bytes"),
        F.expr("substring(shard, 2)").alias("shard"),
    )
    sizes = lines.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return join_bounded(lines, sizes, ["shard"]).select("doc_id", "n_bytes", "shard", F.length("shard").alias("depth"), "shard_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as shards to the shared folder of the cluster and return their rows."""
    path = f"{shared_dir(spark)}/shards-{uuid.uuid4().hex}"
    write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_shards(spark, path)
