"""Streaming jobs on small made-up event and export files, with a stop and restart."""

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.streaming import events, feed_stream

T0 = datetime(2026, 3, 1, 12, 0, 0)
EVENT_SCHEMA = pa.schema(
    [
        ("event_id", pa.int64()),
        ("user_id", pa.int64()),
        ("book_id", pa.int64()),
        ("action", pa.string()),
        ("rating", pa.int32()),
        ("event_ts", pa.timestamp("us")),
        ("received_ts", pa.timestamp("us")),
    ]
)


def _write_events(folder, name, rows, stamp):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, EVENT_SCHEMA)], schema=EVENT_SCHEMA)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def _h(hours):
    return T0 + timedelta(hours=hours)


# Made-up shelf events: reader 1 rates book 10 twice (the later event wins even though it
# arrives first), event 3 is redelivered, reader 2 rates then unrates book 20, an upper-case
# padded action counts, a rating of 0 and a NULL event time are ignored.
WAVE1 = [
    (2, 1, 10, "rate", 5, _h(5), _h(5)),
    (3, 2, 20, "rate", 4, _h(1), _h(1)),
    (4, 3, 30, " REVIEW ", 3, _h(2), _h(2)),
    (5, 3, 31, "rate", 0, _h(2), _h(2)),
]
WAVE2 = [
    (1, 1, 10, "rate", 2, _h(3), _h(30)),
    (3, 2, 20, "rate", 4, _h(1), _h(31)),
    (6, 2, 20, "unrate", None, _h(4), _h(32)),
    (7, 4, 40, "rate", 5, None, _h(33)),
]


@pytest.mark.parametrize("snapshot_every", [1, 2, 20])
def test_latest_ratings_survive_restart_and_late_events(spark, snapshot_every):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    _write_events(src, "a.parquet", WAVE1, 1_700_000_000)
    events.start_latest_ratings(spark, src, out, ck, snapshot_every=snapshot_every).awaitTermination()
    _write_events(src, "b.parquet", WAVE2, 1_700_003_600)
    events.start_latest_ratings(spark, src, out, ck, snapshot_every=snapshot_every).awaitTermination()
    got = {(r["user_id"], r["book_id"]): r["rating"] for r in events.current_ratings(spark, out).collect()}
    assert got == {(1, 10): 5, (3, 30): 3}


def test_dedup_keeps_first_arrival(spark):
    base = tempfile.mkdtemp(prefix="dedup-test-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    _write_events(src, "a.parquet", WAVE1, 1_700_000_000)
    events.start_event_dedup(spark, src, out, ck).awaitTermination()
    _write_events(src, "b.parquet", WAVE2, 1_700_003_600)
    events.start_event_dedup(spark, src, out, ck).awaitTermination()
    rows = events.event_store(spark, out).collect()
    ids = sorted(r["event_id"] for r in rows)
    assert ids == [1, 2, 3, 4, 5, 6, 7]
    assert [r["received_ts"] for r in rows if r["event_id"] == 3] == [_h(1)]


def test_feed_stream_loads_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="feed-test-")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    header = "user_id,book_id,is_read,rating,is_reviewed"
    # Made-up export files; the second wave redelivers the first file unchanged.
    files = {
        "exports/2026/01/02/a.csv": [header, "1,10,1,5,0", "2,x,1,3,0", "", "3,30,1,4"],
        "exports/2026/01/03/b.csv": [header, "4,40,1,2,0", header, "5,50,0,0,0,9"],
    }

    def land(delivery, name):
        path = os.path.join(landing, delivery, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(files[name]) + "\n")

    land("d1", "exports/2026/01/02/a.csv")
    feed_stream.start_feed_ingest(spark, landing, out, ck).awaitTermination()
    land("d2", "exports/2026/01/03/b.csv")
    land("d3", "exports/2026/01/02/a.csv")
    feed_stream.start_feed_ingest(spark, landing, out, ck).awaitTermination()
    got = {r["file_name"]: (r["rows_loaded"], r["rows_quarantined"]) for r in feed_stream.ingest_summary(spark, out).collect()}
    assert got == {"exports/2026/01/02/a.csv": (1, 2), "exports/2026/01/03/b.csv": (1, 2)}


def test_large_export_files_are_numbered_through(spark, tmp_path):
    # A made-up export of 300 lines, read in parts of about 200 bytes; every seventh line is broken, some are empty.
    lines = ["user_id,book_id,is_read,rating,is_reviewed"] + ["" if i % 50 == 0 else f"x{i}" if i % 7 == 0 else f"{i},{i},1,5,0" for i in range(2, 301)]
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for delivery, name in (("d1", "a.csv"), ("d1", "b.csv"), ("d2", "a.csv")):
        (landing / delivery).mkdir(parents=True, exist_ok=True)
        (landing / delivery / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    feed_stream.start_feed_ingest(spark, str(landing), out, str(tmp_path / "checkpoint")).awaitTermination()
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    numbered = list(enumerate(lines, 1))[1:]
    loaded = sorted((r["file_name"], r["line_no"], r["user_id"]) for r in feed_stream.loaded_rows(spark, out).collect())
    assert loaded == [(f, i, i) for f in ("a.csv", "b.csv") for i, line in numbered if line and line[0] != "x"]
    broken = sorted((r["file_name"], r["line_no"], r["line"]) for r in feed_stream.quarantined_lines(spark, out).collect())
    assert broken == [(f, i, line) for f in ("a.csv", "b.csv") for i, line in numbered if line and line[0] == "x"]


@pytest.fixture(params=["UTC", "America/New_York"])
def time_zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_daily_counts_close_days_by_watermark(spark, time_zone):
    base = tempfile.mkdtemp(prefix="daily-test-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"

    def day(d, h=12):
        return datetime(2026, 3, d, h, 0, 0)

    # Made-up rate events: two books on 1 and 2 March (event 1 delivered twice), then an
    # event on 6 March that moves the watermark past both days. After the days are closed,
    # a late 1 March event and a redelivered copy arrive and are dropped.
    _write_events(src, "a.parquet", [
        (1, 1, 10, "rate", 5, day(1), day(1)),
        (1, 1, 10, "rate", 5, day(1), day(1, 16)),
        (2, 2, 10, "Rate", 4, day(1, 15), day(1, 15)),
        (3, 3, 11, "rate", 3, day(2), day(2)),
        (4, 3, 11, "shelve", None, day(2), day(2)),
    ], 1_700_000_000)
    _write_events(src, "b.parquet", [(5, 4, 12, "rate", 2, day(6), day(6))], 1_700_003_600)
    events.start_daily_rating_counts(spark, src, out, ck).awaitTermination()
    _write_events(src, "c.parquet", [
        (6, 5, 10, "rate", 1, day(1), day(6, 13)),
        (3, 3, 11, "rate", 3, day(2), day(6, 14)),
    ], 1_700_007_200)
    events.start_daily_rating_counts(spark, src, out, ck).awaitTermination()
    got = {(str(r["event_day"]), r["book_id"]): r["rate_events"] for r in events.daily_rating_counts(spark, out).collect()}
    assert got == {("2026-03-01", 10): 2, ("2026-03-02", 11): 1}


def test_dedup_keeps_the_earliest_copy_in_any_order(spark):
    # Made-up copies: the later one first in the file, and one that arrives four months later.
    rows = [(1, 1, 10, "rate", 4, _h(1), _h(9)), (1, 1, 10, "rate", 5, _h(1), _h(2)), (2, 1, 11, "read", None, None, _h(3))]
    base = tempfile.mkdtemp(prefix="dedup-test-")
    src, out = f"{base}/src", f"{base}/out"
    _write_events(src, "a.parquet", rows, 1_700_000_000)
    events.start_event_dedup(spark, src, out, f"{base}/ck").awaitTermination()
    _write_events(src, "b.parquet", [(2, 1, 11, "read", None, None, _h(3000)), (1, 1, 10, "rate", 3, _h(1), _h(1))], 1_700_003_600)
    events.start_event_dedup(spark, src, out, f"{base}/ck").awaitTermination()
    for _ in range(2):
        found = {r["event_id"]: (r["rating"], r["received_ts"]) for r in events.event_store(spark, out).collect()}
        assert found == {1: (3, _h(1)), 2: (None, _h(3))}
        events.start_event_dedup(spark, src, out, f"{base}/new-ck").awaitTermination()


def test_a_new_checkpoint_loses_no_events(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    _write_events(f"{base}/one", "a.parquet", WAVE1, 1_700_000_000)
    _write_events(f"{base}/two", "b.parquet", WAVE2, 1_700_000_000)
    for name in ("one", "two"):
        events.start_latest_ratings(spark, f"{base}/{name}", f"{base}/out", f"{base}/ck-{name}", snapshot_every=1).awaitTermination()
    got = {(r["user_id"], r["book_id"]): r["rating"] for r in events.current_ratings(spark, f"{base}/out").collect()}
    assert got == {(1, 10): 5, (3, 30): 3}


def test_final_counts_are_the_same_for_any_order_batches_and_time_zone(spark, time_zone):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        happened = T0 + timedelta(hours=int(rng.integers(0, 240)))
        received = happened + timedelta(hours=int(rng.choice([0, 1, 30, 80, 90, 100, 200])))
        row = (i, 1, int(rng.integers(0, 4)), str(rng.choice(["rate", " RATE ", "read"])), None, None if i % 50 == 0 else happened, received)
        rows += [row] if i % 9 else [row, (*row[:6], received + timedelta(hours=70))]
    first = {}
    for row in sorted(rows, key=lambda r: r[6]):
        first.setdefault(row[0], row)
    expected, latest = Counter(), max(r[6] for r in rows)
    for _, _, book, action, _, happened, received in first.values():
        if happened and action.strip().lower() == "rate":
            day = happened.replace(hour=0)
            if received < day + timedelta(days=4) <= latest:
                expected[day.date(), book] += 1
    for n_files in (1, 7):
        base = tempfile.mkdtemp(prefix="final-test-")
        order = rng.permutation(len(rows))
        for i in range(n_files):
            _write_events(f"{base}/src", f"{i}.parquet", [rows[k] for k in order[i::n_files]], 1_700_000_000 + i)
        events.start_event_dedup(spark, f"{base}/src", f"{base}/store", f"{base}/ck").awaitTermination()
        for _ in range(2):
            found = events.publish_closed_days(spark, f"{base}/store", f"{base}/days").collect()
            assert {(r["event_day"], r["book_id"]): r["ratings"] for r in found} == expected and len(found) == len(expected)
