"""Scoring and ranking evaluation from factor models.

Top-k lists come from the blocked catalogue scorer (:mod:`shelfrank.operators.topk`);
metrics are array expressions over (predicted, truth) pairs, aggregated in one pass.
Per-reader truth sets are distinct books, so they are bounded by the catalogue.
Rating rows meet per-reader factors through a salted join (the placeholder reader holds
a large share of rows) and book factors through a broadcast whose size is checked first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.parsing import trimmed
from shelfrank.functions.ranking import average_precision, dot, ndcg_at, precision_at
from shelfrank.operators import topk
from shelfrank.operators.approx import approx_top_k
from shelfrank.operators.fold_in import fold_in
from shelfrank.operators.skew import join_bounded, salted_join
from shelfrank.plans import prepare as P
from shelfrank.sources import models, store
from shelfrank.sources.tables import read_table

MODEL_JOB = "given_model"
EXPORT_JOB = "recommendation_export"
K = 10


def given_model(spark: SparkSession, data_dir: str) -> models.FactorModel:
    """The stored factor tables as a model."""
    return models.from_tables(read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "book_factors"))


# ---------------------------------------------------------------- rating predictions


def predict(rows: DataFrame, model: models.FactorModel, hot="find", broadcast_books: bool | None = None) -> DataFrame:
    """(user_id, book_id, rating, prediction) for rows whose reader and book have factors.

    ``hot`` (hot readers of ``rows``) and ``broadcast_books`` (whether the book factors may
    be broadcast) can be passed when known, e.g. when many models score the same rows."""
    users = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    books = model.books.select(F.col("id").alias("book_id"), F.col("features").alias("_bf"))
    rows = usable_rows(rows)
    joined = join_bounded(salted_join(rows, users, ["user_id"], hot=hot), books, ["book_id"], broadcast=broadcast_books)
    return joined.select("user_id", "book_id", "rating", dot(F.col("_uf"), F.col("_bf")).alias("prediction"))


def usable_rows(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", "book_id", "rating").where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())


def rmse_of(predictions: DataFrame) -> DataFrame:
    """One row: number of predictions and their RMSE in double (NULL without rows)."""
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict(P.split_of(spark, data_dir, "val"), given_model(spark, data_dir))


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return rmse_of(validation_predictions(spark, data_dir))


def predictions_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions ordered by the actual rating, highest first."""
    return validation_predictions(spark, data_dir).orderBy(F.col("rating").desc(), "user_id", "book_id")


# ---------------------------------------------------------------- top-k lists


def recommend_for(readers: DataFrame, model: models.FactorModel, k: int = K) -> DataFrame:
    """Top ``k`` books for the distinct ``readers`` (user_id) known to the model."""
    users = model.users.join(readers.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    return topk.top_k(users, model.books, k)


def recommend_test_readers(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    return recommend_for(P.split_readers(spark, data_dir, "test"), given_model(spark, data_dir), k)


def recommend_every_reader(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    model = given_model(spark, data_dir)
    return topk.top_k(model.users, model.books, k)


def approx_recommend_every_reader(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Approximate top ``k`` for every reader of the model (clustered candidates, exact re-rank)."""
    model = given_model(spark, data_dir)
    return approx_top_k(model.users, model.books, k)


def as_lists(recs: DataFrame, name: str = "books") -> DataFrame:
    """(user_id, books) with the recommended book ids in position order."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "book_id")))
    return recs.groupBy("user_id").agg(F.transform(ordered, lambda s: s["book_id"]).alias(name))


def recommended_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_lists(recommend_test_readers(spark, data_dir))


def pairs_for(split_rows: DataFrame, model: models.FactorModel, k: int = K) -> DataFrame:
    """(user_id, predicted, truth): top-k lists of the split's readers with factors, paired
    with their books in the split (ascending, repeats kept, NULLs left out)."""
    truth = split_rows.groupBy("user_id").agg(F.array_sort(F.collect_list("book_id")).alias("truth"))
    predicted = as_lists(recommend_for(split_rows.select("user_id"), model, k), "predicted")
    return predicted.join(truth, "user_id", "inner")


def ranking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_for(P.split_of(spark, data_dir, "test"), given_model(spark, data_dir))


def ranking_scores(pairs: DataFrame, k: int = K) -> DataFrame:
    """One row: users, MAP (over all relevant books), precision at k and NDCG at k."""
    truth = F.array_distinct(F.col("truth"))
    return pairs.select(
        average_precision(F.col("predicted"), truth).alias("ap"),
        precision_at(F.col("predicted"), truth, k).alias("p"),
        ndcg_at(F.col("predicted"), truth, k).alias("ndcg"),
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("ap").alias("map"),
        F.avg("p").alias(f"precision_at_{k}"),
        F.avg("ndcg").alias(f"ndcg_at_{k}"),
    )


def _distinct_truth_pairs(split_rows: DataFrame, model: models.FactorModel, k: int = K) -> DataFrame:
    """Pairs with distinct truth sets, which are what the metrics read and are bounded by
    the catalogue."""
    truth = split_rows.where(F.col("book_id").isNotNull()).groupBy("user_id").agg(F.collect_set("book_id").alias("truth"))
    readers = split_rows.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    predicted = as_lists(recommend_for(readers, model, k), "predicted")
    return predicted.join(truth, "user_id", "left").withColumn(
        "truth", F.coalesce(F.col("truth"), F.array().cast("array<bigint>"))
    )


def map_on_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = ranking_scores(_distinct_truth_pairs(P.split_of(spark, data_dir, "test"), given_model(spark, data_dir)))
    return scores.select("users", "map")


def precision_on_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = ranking_scores(_distinct_truth_pairs(P.split_of(spark, data_dir, "test"), given_model(spark, data_dir)))
    return scores.select("users", "precision_at_10")


def ndcg_on_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = ranking_scores(_distinct_truth_pairs(P.split_of(spark, data_dir, "test"), given_model(spark, data_dir)))
    return scores.select("users", "ndcg_at_10")


def evaluate_model(split_rows: DataFrame, model: models.FactorModel, k: int = K) -> DataFrame:
    return ranking_scores(_distinct_truth_pairs(split_rows, model, k), k)


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    return store.job_root(spark, MODEL_JOB, data_dir)


def save_given_model(spark: SparkSession, data_dir: str, overwrite: bool = True) -> str:
    """Save the stored factor tables as a model in the shared folder."""
    path = saved_model_path(spark, data_dir)
    models.save(spark, given_model(spark, data_dir), path, overwrite=overwrite)
    return path


def saved_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the factor tables as a model, load it back and return its factor rows."""
    path = save_given_model(spark, data_dir, overwrite=True)
    return models.load(spark, path).factor_rows()


def evaluate_saved_model(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Load the saved model (saving the stored factors first when none is saved) and score
    top-10 lists of the split's readers."""
    path = saved_model_path(spark, data_dir)
    if not models.exists(spark, path):
        save_given_model(spark, data_dir, overwrite=False)
    model = models.load(spark, path)
    return evaluate_model(P.split_of(spark, data_dir, split), model)


def evaluate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_model(P.split_of(spark, data_dir, "val"), given_model(spark, data_dir))


def evaluate_every_size(spark: SparkSession, data_dir: str) -> DataFrame:
    model = given_model(spark, data_dir)
    parts = []
    for pct in (1, 5, 25, 100):
        test = P.split_of(spark, data_dir, "test", pct)
        test_rows = test.select(F.count(F.lit(1))).scalar()
        known = P.known_in_training(test, P.split_of(spark, data_dir, "train", pct))
        known_rows = known.select(F.count(F.lit(1))).scalar()
        scores = evaluate_model(test, model)
        parts.append(
            scores.select(
                F.lit(pct).alias("pct"),
                test_rows.alias("test_rows"),
                known_rows.alias("known_rows"),
                "users",
                "map",
                "precision_at_10",
                "ndcg_at_10",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- whole-catalogue evaluation


def catalogue_readers(test_rows: DataFrame, train_rows: DataFrame, model: models.FactorModel) -> tuple[DataFrame, DataFrame]:
    """(readers, catalogue): the catalogue is the training books with factors; readers are
    the model's readers with known test rows in the catalogue, each with its truth set."""
    train_books = train_rows.select(F.col("book_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    catalogue = model.books.join(train_books, "id", "left_semi")
    known = P.known_in_training(test_rows, train_rows)
    known = known.join(catalogue.select(F.col("id").alias("book_id")), "book_id", "left_semi")
    truth = known.groupBy("user_id").agg(F.collect_set("book_id").alias("truth"))
    readers = model.users.join(truth.withColumnRenamed("user_id", "id"), "id", "inner")
    return readers, catalogue


def catalogue_precision(test_rows: DataFrame, train_rows: DataFrame, model: models.FactorModel, k: int = 500) -> DataFrame:
    readers, catalogue = catalogue_readers(test_rows, train_rows, model)
    hits = topk.catalogue_hits(readers, catalogue, k)
    return hits.agg(F.count(F.lit(1)).alias("users"), F.avg(F.col("hits") / F.lit(float(k))).alias(f"precision_at_{k}"))


def catalogue_precision_at_500(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_precision(
        P.split_of(spark, data_dir, "test"), P.split_of(spark, data_dir, "train"), given_model(spark, data_dir)
    )


def catalogue_mean_auc(spark: SparkSession, data_dir: str, sample: int | None = None) -> DataFrame:
    readers, catalogue = catalogue_readers(
        P.split_of(spark, data_dir, "test"), P.split_of(spark, data_dir, "train"), given_model(spark, data_dir)
    )
    auc = topk.catalogue_auc(readers, catalogue, sample=sample)
    return auc.agg(F.count(F.lit(1)).alias("users"), F.avg("auc").alias("mean_auc"))


def sampled_mean_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AUC estimated from 2000 sampled other books per reader instead of the catalogue."""
    return catalogue_mean_auc(spark, data_dir, sample=2000)


# ---------------------------------------------------------------- readers and books without a fit


def recommend_cold_readers(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Top ``k`` books for active readers whom the stored model lacks, by vectors that fit their ratings to its books."""
    model = given_model(spark, data_dir)
    ratings = P.cleaned_table(spark, data_dir).join(model.users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    store.ensure_checkpoint_dir(spark)
    readers = fold_in(ratings, model.books).checkpoint()
    # The list is chosen by float32 scores; its scores are then computed in double.
    listed = topk.top_k(readers, model.books, k).select("user_id", "book_id")
    listed = listed.join(readers.select(F.col("id").alias("user_id"), F.col("features").alias("x")), "user_id")
    listed = join_bounded(listed, model.books.select(F.col("id").alias("book_id"), "features"), ["book_id"])
    products = F.zip_with("x", "features", lambda a, b: a * b.cast("double"))
    scored = listed.select("user_id", "book_id", F.aggregate(products, F.lit(0.0), lambda total, p: total + p).alias("score"))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "book_id"))
    return scored.select("user_id", position.alias("position"), "book_id", "score")


def similar_books(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """For every modelled book the ``k`` books whose factors point most nearly the same way."""
    found = topk.most_similar(given_model(spark, data_dir).books, k)
    return found.select(F.col("id").alias("book_id"), "position", "similar_id", "similarity")


def popularity_baseline(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Ranking scores of showing every test reader the ``k`` books with the most training readers."""
    train, test = (P.split_of(spark, data_dir, split) for split in ("train", "test"))
    readers = train.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(F.count_distinct("user_id").alias("readers"))
    popular = [row["book_id"] for row in readers.orderBy(F.desc("readers"), "book_id").limit(k).collect()]
    truth = test.groupBy("user_id").agg(F.collect_set("book_id").alias("truth"))
    return ranking_scores(truth.withColumn("predicted", F.lit(popular).cast("array<bigint>")), k)


# ---------------------------------------------------------------- export


def export_top_books(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Top books of every reader with an account key, under external keys, written to the
    export folder as a new committed version (replacing the previous export)."""
    model = given_model(spark, data_dir)
    user_map = read_table(spark, data_dir, "user_id_map")
    book_map = read_table(spark, data_dir, "book_id_map")
    keyed = user_map.where(F.col("user_hash").isNotNull()).select(
        F.col("user_id").alias("id"), F.lower(trimmed(F.col("user_hash"))).alias("user_hash")
    )
    readers = model.users.join(keyed, "id", "inner").select("id", "features", "user_hash")
    candidates = model.books.join(book_map.select(F.col("book_id").alias("id")), "id", "left_semi")
    recs = topk.top_k(readers, candidates, k)
    out = (
        recs.join(readers.select(F.col("id").alias("user_id"), "user_hash"), "user_id", "inner")
        .join(book_map.select("book_id", "book_ref", "title"), "book_id", "inner")
        .select("user_id", "user_hash", "position", "book_id", "book_ref", "title", "score")
    )
    path = store.write_version(out, spark, store.job_root(spark, EXPORT_JOB, data_dir))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- SQL statements of the same results

_SPLITS = f"splits AS ({P.PREPARED_SPLITS_SQL})"

SIMILAR_BOOKS_SQL = """
WITH b AS (
  SELECT book_id, CAST(features AS DOUBLE[]) AS f, sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS len
  FROM book_factors
), s AS (
  SELECT a.book_id, b.book_id AS similar_id, round(list_dot_product(a.f, b.f) / (a.len * b.len), 6) AS similarity
  FROM b a JOIN b ON a.book_id <> b.book_id WHERE a.len > 0 AND b.len > 0
), r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, similar_id) AS position FROM s)
SELECT book_id, CAST(position AS INTEGER) AS position, similar_id, similarity FROM r WHERE position <= 10
"""

PREDICTED_RATINGS_SQL = f"""
WITH {_SPLITS}
SELECT s.user_id, s.book_id, s.rating,
       CAST(list_dot_product(u.features, b.features) AS FLOAT) AS prediction
FROM splits s JOIN user_factors u ON s.user_id = u.user_id JOIN book_factors b ON s.book_id = b.book_id
WHERE s.split = 'val'
"""

VALIDATION_RMSE_SQL = f"""
SELECT count(*) AS rows, sqrt(avg(power(CAST(prediction AS DOUBLE) - rating, 2))) AS rmse
FROM ({PREDICTED_RATINGS_SQL})
"""

TOP_BOOKS_OF_TEST_READERS_SQL = f"""
WITH {_SPLITS},
readers AS (SELECT DISTINCT user_id FROM splits WHERE split = 'test'),
scored AS (
  SELECT u.user_id, b.book_id, CAST(list_dot_product(u.features, b.features) AS FLOAT) AS score
  FROM user_factors u JOIN readers r ON u.user_id = r.user_id CROSS JOIN book_factors b
)
SELECT user_id, CAST(position AS INTEGER) AS position, book_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS position FROM scored
) WHERE position <= 10
"""

RANKING_PAIRS_SQL = f"""
WITH {_SPLITS},
recs AS ({TOP_BOOKS_OF_TEST_READERS_SQL}),
predicted AS (SELECT user_id, list(book_id ORDER BY position) AS predicted FROM recs GROUP BY user_id),
truth AS (
  SELECT user_id, coalesce(list(book_id ORDER BY book_id) FILTER (WHERE book_id IS NOT NULL), []) AS truth
  FROM splits WHERE split = 'test' GROUP BY user_id
)
SELECT p.user_id, p.predicted, t.truth FROM predicted p JOIN truth t ON p.user_id = t.user_id
"""


def _top_books_sql(readers_sql: str, books_sql: str, k: int) -> str:
    """Top k books per reader: (user_id, position, book_id, score), ties to the smaller id."""
    return f"""
SELECT user_id, CAST(position AS INTEGER) AS position, book_id, score FROM (
  SELECT u.user_id, b.book_id, CAST(list_dot_product(u.features, b.features) AS FLOAT) AS score,
         row_number() OVER (PARTITION BY u.user_id
                            ORDER BY CAST(list_dot_product(u.features, b.features) AS FLOAT) DESC, b.book_id) AS position
  FROM ({readers_sql}) u CROSS JOIN ({books_sql}) b
) WHERE position <= {k}
"""


def _ranking_scores_sql(split: str, k: int = K, splits_sql: str = P.PREPARED_SPLITS_SQL, recs_sql: str | None = None) -> str:
    """users, map, precision_at_k and ndcg_at_k of top-k lists (of the stored factors by default) against a split's books."""
    readers = f"""
SELECT user_id, features FROM user_factors
WHERE user_id IN (SELECT user_id FROM splits WHERE split = '{split}')"""
    return f"""
WITH splits AS ({splits_sql}),
recs AS ({recs_sql or _top_books_sql(readers, "SELECT book_id, features FROM book_factors", k)}),
truth AS (SELECT DISTINCT user_id, book_id FROM splits WHERE split = '{split}' AND book_id IS NOT NULL),
sizes AS (SELECT user_id, count(*) AS t FROM truth GROUP BY user_id),
hits AS (
  SELECT r.user_id, r.position, CASE WHEN t.book_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM recs r LEFT JOIN truth t ON r.user_id = t.user_id AND r.book_id = t.book_id
),
cum AS (SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY position) AS h FROM hits),
per_user AS (
  SELECT c.user_id, coalesce(max(s.t), 0) AS t,
         sum(CASE WHEN hit = 1 THEN h / position ELSE 0 END) AS ap_sum,
         sum(CASE WHEN position <= {k} THEN hit ELSE 0 END) AS hk,
         sum(CASE WHEN position <= {k} AND hit = 1 THEN 1 / log2(position + 1) ELSE 0 END) AS dcg
  FROM cum c LEFT JOIN sizes s ON c.user_id = s.user_id GROUP BY c.user_id
),
scored AS (
  SELECT user_id,
         CASE WHEN t = 0 THEN 0 ELSE ap_sum / t END AS ap,
         CASE WHEN t = 0 THEN 0 ELSE hk / {float(k)} END AS p,
         CASE WHEN t = 0 THEN 0 ELSE dcg / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(t, {k}) + 1) r(i)) END AS ndcg
  FROM per_user
)
SELECT count(*) AS users, avg(ap) AS map, avg(p) AS precision_at_{k}, avg(ndcg) AS ndcg_at_{k} FROM scored
"""


RANKING_SCORES_TEST_SQL = _ranking_scores_sql("test")
POPULARITY_BASELINE_SQL = _ranking_scores_sql(
    "test",
    recs_sql="""
SELECT user_id, position, book_id FROM (SELECT DISTINCT user_id FROM splits WHERE split = 'test'), (
  SELECT book_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, book_id) AS position
  FROM splits WHERE split = 'train' AND book_id IS NOT NULL GROUP BY book_id
) WHERE position <= 10""",
)
RANKING_SCORES_VAL_SQL = _ranking_scores_sql("val")
MAP_SQL = f"SELECT users, map FROM ({RANKING_SCORES_TEST_SQL})"
PRECISION_AT_10_SQL = f"SELECT users, precision_at_10 FROM ({RANKING_SCORES_TEST_SQL})"
NDCG_AT_10_SQL = f"SELECT users, ndcg_at_10 FROM ({RANKING_SCORES_TEST_SQL})"

TOP_500_EVERY_READER_SQL = _top_books_sql(
    "SELECT user_id, features FROM user_factors", "SELECT book_id, features FROM book_factors", 500
)

RECOMMENDED_LISTS_SQL = f"""
SELECT user_id, list(book_id ORDER BY position) AS books FROM ({TOP_BOOKS_OF_TEST_READERS_SQL}) GROUP BY user_id
"""

EXPORT_SQL = f"""
WITH readers AS (
  SELECT f.user_id, f.features, lower(trim(m.user_hash)) AS user_hash
  FROM user_factors f JOIN user_id_map m ON f.user_id = m.user_id WHERE m.user_hash IS NOT NULL
),
recs AS ({_top_books_sql(
    "SELECT user_id, features FROM readers",
    "SELECT book_id, features FROM book_factors WHERE book_id IN (SELECT book_id FROM book_id_map)",
    K,
)})
SELECT r.user_id, u.user_hash, r.position, r.book_id, b.book_ref, b.title, r.score
FROM recs r JOIN readers u ON r.user_id = u.user_id JOIN book_id_map b ON r.book_id = b.book_id
"""

FACTOR_ROWS_SQL = """
SELECT 'user' AS side, user_id AS id, features FROM user_factors
UNION ALL SELECT 'book', book_id, features FROM book_factors
"""

_CATALOGUE = f"""
{_SPLITS},
tr AS (SELECT * FROM splits WHERE split = 'train'),
cat AS (
  SELECT book_id, features FROM book_factors
  WHERE book_id IN (SELECT book_id FROM tr WHERE book_id IS NOT NULL)
),
known AS (
  SELECT DISTINCT user_id, book_id FROM splits
  WHERE split = 'test'
    AND user_id IN (SELECT user_id FROM tr WHERE user_id IS NOT NULL)
    AND book_id IN (SELECT book_id FROM cat)
),
readers AS (SELECT user_id, features FROM user_factors WHERE user_id IN (SELECT user_id FROM known)),
scores AS (
  SELECT r.user_id, c.book_id, CAST(list_dot_product(r.features, c.features) AS FLOAT) AS s
  FROM readers r CROSS JOIN cat c
)"""

CATALOGUE_PRECISION_SQL = f"""
WITH {_CATALOGUE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, book_id) AS position FROM scores),
hits AS (
  SELECT r.user_id, count(k.book_id) AS hits FROM readers r
  LEFT JOIN (SELECT a.user_id, a.book_id FROM ranked a JOIN known k2 ON a.user_id = k2.user_id AND a.book_id = k2.book_id
             WHERE a.position <= 500) k ON r.user_id = k.user_id
  GROUP BY r.user_id
)
SELECT count(*) AS users, avg(hits / 500.0) AS precision_at_500 FROM hits
"""

MEAN_AUC_SQL = f"""
WITH {_CATALOGUE},
labelled AS (
  SELECT s.*, k.book_id IS NOT NULL AS pos FROM scores s
  LEFT JOIN known k ON s.user_id = k.user_id AND s.book_id = k.book_id
),
sizes AS (
  SELECT user_id, count(*) FILTER (WHERE pos) AS m, count(*) FILTER (WHERE NOT pos) AS o FROM labelled GROUP BY user_id
),
wins AS (
  SELECT p.user_id, sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0 END) AS w
  FROM labelled p JOIN labelled q ON p.user_id = q.user_id AND p.pos AND NOT q.pos
  GROUP BY p.user_id
)
SELECT count(*) AS users, avg(w / (m * o)) AS mean_auc
FROM wins JOIN sizes USING (user_id) WHERE o > 0
"""


def _size_row_sql(pct: int) -> str:
    sized = P.size_splits_sql(pct)
    return f"""
SELECT {pct} AS pct,
  (SELECT count(*) FROM ({sized}) WHERE split = 'test') AS test_rows,
  (SELECT count(*) FROM ({sized}) t WHERE split = 'test'
     AND user_id IN (SELECT user_id FROM ({sized}) WHERE split = 'train' AND user_id IS NOT NULL)
     AND book_id IN (SELECT book_id FROM ({sized}) WHERE split = 'train' AND book_id IS NOT NULL)) AS known_rows,
  s.users, s.map, s.precision_at_10, s.ndcg_at_10
FROM ({_ranking_scores_sql("test", K, sized)}) s
"""


EVERY_SIZE_SQL = " UNION ALL ".join(_size_row_sql(p) for p in (1, 5, 25, 100))
