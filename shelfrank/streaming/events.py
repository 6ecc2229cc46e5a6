"""Structured Streaming jobs over shelf events.

- :func:`start_event_dedup` keeps, per event id, the copy that arrived first. It is a streaming ``min`` over a struct
  that begins with the arrival time, so the result does not depend on the order of the copies or the time between them. Each
  micro-batch appends the events it changed to the event store, from which :func:`event_store` reads one row per event.
- :func:`start_latest_ratings` keeps, per (reader, book), the deciding event: the
  relevant event with the latest event time, ties to the greater event id. It is a
  streaming ``max`` over a struct ordered by (event time, event id), so the result does not
  depend on arrival order, lateness or redelivery. Each micro-batch appends its changed
  pairs to a change log (committed per batch, so a retried batch changes nothing), with a
  periodic snapshot; the current ratings and per-reader counts are read from the newest
  snapshot and the later changes.
- :func:`start_daily_rating_counts` counts rate events (distinct event ids) per book and
  event-time day, closing a day once the watermark passes it; events later than the
  allowed lateness are dropped. Streaming state is keyed by event, and each micro-batch
  counts the days it closes. What counts as late depends on how events meet in batches.
- :func:`publish_closed_days` gives final counts from the event store: lateness is measured by arrival time, so neither order
  nor batches matter, and each day is published once.

One stream at a time writes to an output folder. Starting again with a new checkpoint is safe: the results of
events that are read twice agree.

Event times are stored without a time zone; they are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.sources import store

EVENT_SCHEMA = (
    "event_id BIGINT, user_id BIGINT, book_id BIGINT, action STRING, rating INT, "
    "event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ"
)
ACTIVE_MIN_BOOKS = 11


def as_utc(col: Column) -> Column:
    """A zone-less timestamp read as a UTC instant, independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
    return F.timestamp_micros(micros)


def read_events(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of event files (Parquet) in arrival order."""
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


# ---------------------------------------------------------------- de-duplication


EVENT_COLUMNS = ["received_ts", "event_id", "user_id", "book_id", "action", "rating", "event_ts"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: the copy with the earliest ``received_ts``."""
    first = F.min(F.struct(*EVENT_COLUMNS)).alias("first")
    return events.groupBy(F.col("event_id").alias("id")).agg(first).select("first.*")


def _append_batches(out_root: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        store.write_batch(changed, changed.sparkSession, out_root, store.batch_label(changed, batch_id))

    return write


def start_event_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str, **opts) -> StreamingQuery:
    """Append first arrivals to the event store ``sink``. The ids seen are kept in the checkpoint for good; a copy that turns out to
    have arrived earlier than the one stored is appended as well."""
    return (
        first_arrivals(read_events(spark, source, **opts))
        .writeStream.outputMode("update")
        .foreachBatch(_append_batches(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def event_store(spark: SparkSession, sink: str) -> DataFrame:
    """The events stored so far, one row each."""
    stored = store.read_versions(spark, sink, EVENT_SCHEMA)
    return first_arrivals(stored).select(stored.columns)


# ---------------------------------------------------------------- current ratings


def deciding_events(events: DataFrame) -> DataFrame:
    """Streaming aggregation: per (user_id, book_id) the latest relevant event."""
    action = F.lower(F.trim(F.col("action")))
    rating_event = action.isin("rate", "review") & F.col("rating").between(1, 5)
    relevant = events.where(F.col("event_ts").isNotNull() & (rating_event | (action == "unrate")))
    decision = F.struct(
        F.col("event_ts").alias("event_ts"),
        F.col("event_id").alias("event_id"),
        (action != "unrate").alias("rated"),
        F.col("rating").alias("rating"),
    )
    return relevant.groupBy("user_id", "book_id").agg(F.max(decision).alias("d"))


CHANGE_SCHEMA = "user_id BIGINT, book_id BIGINT, event_ts TIMESTAMP_NTZ, event_id BIGINT, rated BOOLEAN, rating INT"
SNAPSHOT_EVERY = 20


def _decisions(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest decision per (reader, book): newest snapshot plus changes since."""
    newest = store.latest_version(spark, f"{out_root}/snapshots")
    rows = store.read_versions(spark, f"{out_root}/changes", CHANGE_SCHEMA, since=newest or "")
    if newest:
        rows = rows.unionByName(spark.read.schema(CHANGE_SCHEMA).parquet(store.version_path(f"{out_root}/snapshots", newest)))
    latest = F.max(F.struct("event_ts", "event_id", "rated", "rating")).alias("d")
    return rows.groupBy("user_id", "book_id").agg(latest).select("user_id", "book_id", "d.*")


def _ratings_writer(out_root: str, snapshot_every: int):
    def write(changed: DataFrame, batch_id: int) -> None:
        spark, label = changed.sparkSession, store.batch_label(changed, batch_id)
        store.write_batch(changed.select("user_id", "book_id", "d.*"), spark, f"{out_root}/changes", label)
        if batch_id % snapshot_every == snapshot_every - 1:
            store.write_batch(_decisions(spark, out_root), spark, f"{out_root}/snapshots", label)

    return write


def start_latest_ratings(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, snapshot_every: int = SNAPSHOT_EVERY, **opts
) -> StreamingQuery:
    """Each micro-batch appends its changed (reader, book) decisions to a change log; every
    ``snapshot_every`` batches the current decisions are written as a snapshot, so reading
    the current table touches one snapshot and at most ``snapshot_every`` change sets."""
    return (
        deciding_events(read_events(spark, source, **opts))
        .writeStream.outputMode("update")
        .foreachBatch(_ratings_writer(out_root, snapshot_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """The current-ratings table: pairs whose deciding event sets a rating."""
    return _decisions(spark, out_root).where(F.col("rated")).select(
        "user_id", "book_id", "rating", F.col("event_ts").alias("rated_at")
    )


def active_readers(spark: SparkSession, out_root: str, min_books: int = ACTIVE_MIN_BOOKS) -> DataFrame:
    """Readers with at least ``min_books`` currently rated books and their count."""
    counts = current_ratings(spark, out_root).groupBy("user_id").agg(F.count(F.lit(1)).alias("rated_books"))
    return counts.where(F.col("rated_books") >= min_books)


# ---------------------------------------------------------------- daily counts


def closed_day_events(events: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Rate events keyed by (event day, book, event id), emitted once the watermark passes
    the day. State is kept per event, so no single (day, book) key accumulates a large
    state even when one book holds a large share of a day's events; redelivered copies
    share their event id and collapse into one key."""
    rated = events.where(F.col("event_ts").isNotNull() & (F.lower(F.trim(F.col("action"))) == "rate"))
    rated = rated.withColumn("_t", as_utc(F.col("event_ts"))).withWatermark("_t", lateness)
    return rated.groupBy(F.window("_t", "1 day").alias("w"), "book_id", "event_id").agg(F.count(F.lit(1)).alias("_copies"))


DAILY_SCHEMA = "event_day DATE, book_id BIGINT, rate_events BIGINT"


def _daily_writer(out_root: str):
    # Windows start at midnight UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int"))

    def write(closed: DataFrame, batch_id: int) -> None:
        # A day closes in exactly one micro-batch, so its events are all in this batch.
        counts = closed.groupBy(day.alias("event_day"), "book_id").agg(F.count(F.lit(1)).alias("rate_events"))
        store.write_batch(counts, closed.sparkSession, out_root, store.batch_label(closed, batch_id))

    return write


def start_daily_rating_counts(spark: SparkSession, source: str, out_root: str, checkpoint: str, lateness: str = "3 days", **opts) -> StreamingQuery:
    return (
        closed_day_events(read_events(spark, source, **opts), lateness)
        .writeStream.outputMode("append")
        .foreachBatch(_daily_writer(out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_rating_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """(event_day, book_id, rate_events) of every closed day."""
    return store.read_versions(spark, out_root, DAILY_SCHEMA)


# ---------------------------------------------------------------- final daily counts

FINAL_SCHEMA = "event_day DATE, book_id BIGINT, ratings BIGINT"


def closed_day_counts(events: DataFrame, allowance_days: int = 3) -> DataFrame:
    """(event_day, book_id, ratings) of the days closed by the latest arrival among ``events`` (one row per event).

    A day closes ``allowance_days`` after the midnight that ends it. Rate events without an event time, or received when their day
    was closed, don't count. Days are those of the zone-less event times.
    """
    day = F.col("event_ts").cast("date")
    closing = F.date_add(day, 1 + allowance_days).cast("timestamp_ntz")
    latest = events.select(F.max("received_ts")).scalar()
    counted = events.where((F.lower(F.trim(F.col("action"))) == "rate") & (F.col("received_ts") < closing) & (closing <= latest))
    return counted.groupBy(day.alias("event_day"), "book_id").agg(F.count(F.lit(1)).alias("ratings"))


def publish_closed_days(spark: SparkSession, sink: str, out_root: str, allowance_days: int = 3) -> DataFrame:
    """Append the counts of days that have closed since the last call, and return all published counts. ``sink`` is the
    store that :func:`start_event_dedup` fills; a published day is never counted again."""
    published = store.read_versions(spark, out_root, FINAL_SCHEMA)
    last = published.select(F.max("event_day")).first()[0]
    counts = closed_day_counts(event_store(spark, sink), allowance_days)
    store.write_version(counts if last is None else counts.where(F.col("event_day") > F.lit(last)), spark, out_root)
    return store.read_versions(spark, out_root, FINAL_SCHEMA)
