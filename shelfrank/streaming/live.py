"""Models in use, kept in step with the stream of shelf events.

- :func:`start_live_lists` keeps every reader's published books free of books that the reader has. Each list is stored with spare
  books behind the published ones. An event takes its book off the list; only a list that runs out of spare books is computed again
  from the reader's whole shelf. Shelves only grow, so neither order, batches nor repeated events change the result.
- :func:`publish_model_errors` compares predictions with the ratings in the event store, day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.ranking import dot
from shelfrank.operators.skew import join_bounded, salted_join
from shelfrank.operators.topk import unseen_top_k
from shelfrank.sources import store
from shelfrank.sources.models import FactorModel
from shelfrank.streaming.events import event_store, read_events

PUBLISHED = 10
SPARE = 40
SNAPSHOT_EVERY = 20
SHELF_SCHEMA = "user_id BIGINT, book_id BIGINT"
# ``complete``: no further book of the catalogue was left when the list was computed.
LIST_SCHEMA = "user_id BIGINT, revision INT, complete BOOLEAN, books ARRAY<STRUCT<book_id: BIGINT, score: FLOAT>>"

# ---------------------------------------------------------------- published lists


def _lists_from_shelves(readers: DataFrame, books: DataFrame, shelves: DataFrame, length: int) -> DataFrame:
    """(user_id, complete, books) for every one of ``readers`` (id, features), best book first."""
    own = shelves.dropna().groupBy(F.col("user_id").alias("id")).agg(F.collect_set("book_id").alias("seen"))
    found = unseen_top_k(readers.join(own, "id", "left"), books, length)
    lists = found.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("position", "book_id", "score"))).alias("found"))
    listed = F.transform(F.coalesce("found", F.expr("array()")), lambda b: F.struct(b["book_id"].alias("book_id"), b["score"].alias("score")))
    everyone = readers.select(F.col("id").alias("user_id")).join(lists, "user_id", "left")
    return everyone.select("user_id", (F.coalesce(F.size("found"), F.lit(0)) < length).alias("complete"), listed.alias("books"))


def _current_lists(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest revision of every list: newest snapshot plus changes since."""
    newest = store.latest_version(spark, f"{out_root}/snapshots")
    rows = store.read_versions(spark, f"{out_root}/lists", LIST_SCHEMA, since=newest or "")
    if newest:
        rows = rows.unionByName(spark.read.schema(LIST_SCHEMA).parquet(store.version_path(f"{out_root}/snapshots", newest)))
    return rows.groupBy("user_id").agg(F.max_by(F.struct("revision", "complete", "books"), "revision").alias("list")).select("user_id", "list.*")


def publish_first_lists(interactions: DataFrame, model: FactorModel, out_root: str, length: int = PUBLISHED + SPARE) -> None:
    """Publish a list for every reader of ``model``, unless ``out_root`` has lists already."""
    spark = interactions.sparkSession
    if store.latest_version(spark, f"{out_root}/lists") is None:
        lists = _lists_from_shelves(model.users, model.books, interactions.select("user_id", "book_id"), length)
        store.write_version(lists.withColumn("revision", F.lit(0)), spark, f"{out_root}/lists")


def _list_writer(interactions: DataFrame, model: FactorModel, out_root: str, published: int, length: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, label = batch.sparkSession, store.batch_label(batch, batch_id)
        shelved = batch.select("user_id", "book_id").dropna().distinct()
        store.write_batch(shelved, spark, f"{out_root}/shelved", label)
        if not store.batch_committed(spark, f"{out_root}/lists", label):
            new = shelved.groupBy("user_id").agg(F.collect_set("book_id").alias("new"))
            left = F.filter("books", lambda b: ~F.array_contains("new", b["book_id"]))
            changed = _current_lists(spark, out_root).join(new, "user_id").withColumn("left", left).where(F.size("left") < F.size("books"))
            changed = changed.select("user_id", (F.col("revision") + 1).alias("revision"), "complete", F.col("left").alias("books")).checkpoint()
            spent = (F.size("books") < published) & ~F.col("complete")
            short = changed.where(spent).select("user_id", "revision")
            if not short.isEmpty():
                added = store.read_versions(spark, f"{out_root}/shelved", SHELF_SCHEMA)
                shelves = interactions.select("user_id", "book_id").unionByName(added).join(short, "user_id", "left_semi")
                readers = model.users.join(short.select(F.col("user_id").alias("id")), "id", "left_semi")
                renewed = _lists_from_shelves(readers, model.books, shelves, length).join(short, "user_id")
                changed = changed.where(~spent).unionByName(renewed)
            store.write_batch(changed, spark, f"{out_root}/lists", label)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            store.write_batch(_current_lists(spark, out_root), spark, f"{out_root}/snapshots", label)

    return write


def start_live_lists(
    interactions: DataFrame, model: FactorModel, source: str, out_root: str, checkpoint: str, published: int = PUBLISHED, spare: int = SPARE, **opts
) -> StreamingQuery:
    """Publish first lists where there are none, then renew the lists that the event files in ``source`` change."""
    spark = interactions.sparkSession
    store.ensure_checkpoint_dir(spark)
    publish_first_lists(interactions, model, out_root, published + spare)
    return (
        read_events(spark, source, **opts)
        .writeStream.foreachBatch(_list_writer(interactions, model, out_root, published, published + spare))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def live_lists(spark: SparkSession, out_root: str, published: int = PUBLISHED) -> DataFrame:
    """The published books: (user_id, position, book_id, score), best first. A reader without any book left has no row."""
    shown = _current_lists(spark, out_root).select("user_id", F.posexplode(F.slice("books", 1, published)).alias("place", "book"))
    return shown.select("user_id", (F.col("place") + 1).alias("position"), "book.book_id", "book.score")


# ---------------------------------------------------------------- errors of the model in use


def daily_model_errors(events: DataFrame, model: FactorModel) -> DataFrame:
    """(event_day, ratings, scored, rmse, mean_error) of the ratings among ``events`` (one row per event).

    Events whose reader or book the model lacks count as ratings but are not scored; a day without a scored event has no
    errors. Days are those of the zone-less event times.
    """
    rated = F.lower(F.trim(F.col("action"))).isin("rate", "review") & F.col("rating").between(1, 5)
    rows = events.where(rated & F.col("event_ts").isNotNull()).select("event_id", "user_id", "book_id", "rating", F.col("event_ts").cast("date").alias("event_day"))
    rows = salted_join(rows, model.users.select(F.col("id").alias("user_id"), F.col("features").alias("reader")), ["user_id"], "left")
    rows = join_bounded(rows, model.books.select(F.col("id").alias("book_id"), F.col("features").alias("book")), ["book_id"], "left")
    error = dot(F.col("reader"), F.col("book")).cast("double") - F.col("rating")
    return rows.withColumn("error", error).groupBy("event_day").agg(
        F.count("*").alias("ratings"), F.count("error").alias("scored"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("error").alias("mean_error")
    )


def publish_model_errors(spark: SparkSession, sink: str, model: FactorModel, out_root: str) -> DataFrame:
    """Replace the published daily errors by those of all events that :func:`~shelfrank.streaming.events.start_event_dedup` has stored
    in ``sink`` so far, which corrects earlier days where late events arrived."""
    store.write_version(daily_model_errors(event_store(spark, sink), model), spark, out_root)
    return store.read_latest(spark, out_root)
