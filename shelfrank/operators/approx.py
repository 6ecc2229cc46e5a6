"""Approximate top-k for every reader by clustering reader vectors.

Readers are clustered on their direction (k-means on unit vectors). Each cluster's
centroid gets its exact top ``candidates`` books from the blocked scorer, and each reader
re-ranks only its cluster's candidates with exact dot products. Work is
readers x candidates instead of readers x catalogue; recall grows with ``candidates``
and with the number of clusters.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.ranking import dot
from shelfrank.operators import topk
from shelfrank.operators.skew import join_bounded
from shelfrank.sources import store


MAX_CLUSTERS = 4096


def approx_top_k(users: DataFrame, items: DataFrame, k: int = 10, candidates: int = 200, seed: int = 1) -> DataFrame:
    n_users = users.count()
    clusters = max(1, min(n_users, int(math.sqrt(max(n_users, 1))), MAX_CLUSTERS))
    norm = F.sqrt(F.aggregate(F.col("features"), F.lit(0.0).cast("double"), lambda a, x: a + x * x))
    unit = F.transform(F.col("features"), lambda x: F.when(norm > 0, x / norm).otherwise(x))
    data = users.select("id", "features", array_to_vector(unit).alias("v"))
    km = KMeans(k=clusters, seed=seed, featuresCol="v", predictionCol="cluster", maxIter=20).fit(data)
    assigned = km.transform(data).select("id", "features", "cluster")
    # At most MAX_CLUSTERS centroids: a small driver-side model, as any fitted k-means.
    cents = users.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(km.clusterCenters())], "id BIGINT, features ARRAY<FLOAT>"
    )
    store.ensure_checkpoint_dir(users.sparkSession)
    cand = topk.top_k_of_few(cents, items, candidates).select(F.col("user_id").alias("cluster"), "book_id").checkpoint()
    book_vecs = items.select(F.col("id").alias("book_id"), F.col("features").alias("_bf")).join(cand.select("book_id").distinct(), "book_id", "left_semi")
    pairs = assigned.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"), F.col("cluster").cast("bigint"))
    # At most MAX_CLUSTERS x candidates rows, and as many books: broadcast, so a large cluster never lands in
    # one task.
    scored = join_bounded(pairs.join(F.broadcast(cand), "cluster"), book_vecs, ["book_id"]).select(
        "user_id", "book_id", dot(F.col("_uf"), F.col("_bf")).alias("score")
    )
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("book_id").asc())
    return (
        scored.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= k)
        .select("user_id", "position", "book_id", "score")
    )

