"""Published lists and model errors that follow an event stream. All rows are made up."""

import random

import pytest

from shelfrank.sources.models import FactorModel
from shelfrank.streaming import events, live
from tests.test_streaming import _h, _write_events

READERS = [(1, [1.0]), (2, [2.0]), (3, [1.0])]
BOOKS = [(b, [b / 4]) for b in range(1, 13)]
SHELVES = [(1, 12), (1, 12), (2, 1), (None, 3), (3, None), (8, 5)]


def _model(spark):
    users, books = (spark.createDataFrame(rows, "id long, features array<float>") for rows in (READERS, BOOKS))
    return FactorModel(users, books, 1)


@pytest.mark.parametrize("seed", [0, 1])
def test_lists_never_hold_shelved_books(spark, tmp_path, seed):
    shelves, model = spark.createDataFrame(SHELVES, "user_id long, book_id long"), _model(spark)
    # Reader 1 shelves the best books one by one, reader 2 all but two; one event comes again, others lack an id.
    rows = [(b, 1, b, "shelve", None, _h(b), _h(b)) for b in range(6, 12)] + [(20 + b, 2, b, "unrate", None, None, _h(b)) for b in range(3, 13)]
    rows += [rows[0], (50, None, 4, "rate", 5, _h(1), _h(1)), (51, 3, None, "rate", 5, _h(1), _h(1))]
    random.Random(seed).shuffle(rows)
    source, out, checkpoint = (str(tmp_path / name) for name in ("events", "out", "checkpoint"))
    for wave in (rows[:9], rows[9:]):
        for row in wave:
            _write_events(source, f"{rows.index(row)}-{len(wave)}.parquet", [row], 1_700_000_000 + rows.index(row))
        live.start_live_lists(shelves, model, source, out, checkpoint, published=3, spare=1, files_per_batch=2).awaitTermination()
    lists = {u: [r["book_id"] for r in live.live_lists(spark, out, 3).where(f"user_id = {u}").orderBy("position").collect()] for u in (1, 2, 3)}
    assert lists == {1: [5, 4, 3], 2: [2], 3: [12, 11, 10]}


def test_first_lists_are_published_before_any_event(spark, tmp_path):
    shelves = spark.createDataFrame(SHELVES, "user_id long, book_id long")
    live.publish_first_lists(shelves, _model(spark), str(tmp_path), 4)
    found = live.live_lists(spark, str(tmp_path), 2).orderBy("user_id", "position").collect()
    assert [tuple(r) for r in found] == [(1, 1, 11, 2.75), (1, 2, 10, 2.5), (2, 1, 12, 6.0), (2, 2, 11, 5.5), (3, 1, 12, 3.0), (3, 2, 11, 2.75)]


def test_late_events_correct_a_day(spark, tmp_path):
    source, sink, checkpoint, out = (str(tmp_path / name) for name in ("events", "store", "checkpoint", "errors"))
    waves = [
        [(1, 1, 8, " Rate", 4, _h(0), _h(5)), (2, 77, 8, "review", 4, _h(1), _h(5)), (3, 77, 8, "rate", 1, _h(30), _h(31)), (4, 1, 8, "rate", 9, _h(0), _h(5))],
        [(1, 1, 8, "rate", 1, _h(0), _h(3)), (5, 2, 4, "rate", 5, _h(2), _h(90)), (6, 2, 4, "unrate", 5, _h(2), _h(90))],
    ]
    expected = [[(2, 1, 2.0, -2.0), (1, 0, None, None)], [(3, 2, 5**0.5, -1.0), (1, 0, None, None)]]
    for i, (wave, days) in enumerate(zip(waves, expected)):
        _write_events(source, f"{i}.parquet", wave, 1_700_000_000 + i)
        events.start_event_dedup(spark, source, sink, checkpoint).awaitTermination()
        found = live.publish_model_errors(spark, sink, _model(spark), out).orderBy("event_day").collect()
        assert [tuple(r)[1:] for r in found] == [pytest.approx(d) for d in days]
