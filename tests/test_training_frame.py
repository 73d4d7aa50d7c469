"""The stored training frame against recomputed ones, after late, corrected and repeated history."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta, timezone

from tests.conftest import assert_same_rows, check_against_sql
from txlab.plans.online_table import HISTORY_SCHEMA
from txlab.plans.training_frame import REFRESH_TRAINING_FRAME_SQL, read_frame, refresh_frame, refresh_training_frame
from txlab.sources.files import table

START = datetime(2025, 2, 1, tzinfo=timezone.utc)
SPINE = "driver_id BIGINT, event_timestamp TIMESTAMP, bonus INT"


def hours(n: float) -> datetime:
    return START + timedelta(hours=n)


def test_daily_refreshes_match_recomputed_frames(spark, odd):
    check_against_sql(refresh_training_frame(spark, odd), odd, REFRESH_TRAINING_FRAME_SQL)


def test_one_refresh_gives_the_rows_of_many(spark, sf001, scratch):
    spine, stats = table(spark, sf001, "driver_spine"), table(spark, sf001, "driver_stats")
    for n in (1, 9, 10, 30):
        refresh_frame(spine, stats.union(stats.where("driver_id % 3 = 0")), f"{scratch}/many", hours(24 * n))
    refresh_frame(spine, stats, f"{scratch}/one", hours(24 * 30))
    many, one = [read_frame(spine, stats, f"{scratch}/{name}").drop("revisions").toPandas() for name in ("many", "one")]
    assert_same_rows(many, one)


def test_only_days_that_history_reaches_are_rewritten(spark, scratch):
    root, spine = f"{scratch}/frame", spark.createDataFrame([(1, hours(10), 5), (1, hours(40), 6), (1, hours(80), 7), (None, None, 8)], SPINE)
    row = lambda at, created, trips: (1, hours(at), hours(created), 0.5, None, trips)
    history = [row(9, 9, 1), row(39, 39, 2)]

    def refresh(at: float) -> dict[int, tuple]:
        stats = spark.createDataFrame(history, HISTORY_SCHEMA)
        refresh_frame(spine, stats, root, hours(at))
        return {r["bonus"]: (r["avg_daily_trips"], r["revisions"]) for r in read_frame(spine, stats, root).collect()}

    written = lambda: len(glob.glob(f"{root}/data/*/bucket=*"))
    assert refresh(72) == {5: (1, 0), 6: (2, 0), 8: (None, 0)}
    assert written() == 3
    history += [row(9, 73, 3), row(8, 74, 4)]  # a correction, and a late row that is older than the known one
    assert refresh(76) == {5: (3, 1), 6: (2, 0), 8: (None, 0)}
    assert refresh(76) == refresh(75) == {5: (3, 1), 6: (2, 0), 8: (None, 0)}
    assert written() == 5  # the correction's day and the next
    assert refresh(78) == {5: (3, 1), 6: (2, 0), 8: (None, 0)}  # nothing came
    assert written() == 5
    assert refresh(96) == {5: (3, 1), 6: (2, 0), 7: (None, 0), 8: (None, 0)}


def test_no_rows_make_an_empty_frame(spark, scratch):
    spine, stats = spark.createDataFrame([], SPINE), spark.createDataFrame([], HISTORY_SCHEMA)
    refresh_frame(spine, stats, f"{scratch}/none", hours(24))
    refresh_frame(spine, stats, f"{scratch}/none", hours(48))
    assert read_frame(spine, stats, f"{scratch}/none").count() == 0
