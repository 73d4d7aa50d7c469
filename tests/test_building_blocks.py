"""Small operators that jobs of one's own are put together from."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from txlab.functions.derived import fill_missing
from txlab.operators import profile
from txlab.plans.catalog import driver_hourly_stats
from txlab.plans.online_table import HISTORY_SCHEMA
from txlab.plans.retrieval import feature_view, lookup_latest
from txlab.sources.files import from_rows

AT = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def test_line_counts(spark):
    lines = from_rows(spark, [(v,) for v in [None, None, "", "é" * 19, "x" * 20, "x" * 20, "y" * 5001]], "value STRING")
    assert tuple(profile.validity_counts(lines).first()) == (2, 2, 1)
    assert profile.duplicate_count(lines, ["value"]).first()[0] == 2  # NULL is one value
    assert profile.mean_length(lines).first()[0] == (0 + 19 + 20 + 20 + 5001) / 5
    stages = profile.stage_counts(before=lines, after=profile.filter_length(lines)).collect()
    assert [tuple(r) for r in stages] == [("before", 7), ("after", 2)]


def test_missing_numbers_are_filled_and_keep_their_type(spark):
    df = from_rows(spark, [(None, None, "a"), (float("nan"), 3, None)], "x DOUBLE, n INT, s STRING")
    filled = df.withColumns(fill_missing([("x", "double"), ("n", "int")], 7))
    assert filled.dtypes == df.dtypes and [tuple(r) for r in filled.collect()] == [(7.0, 7, "a"), (7.0, 3, None)]


def test_requests_get_the_latest_features(spark):
    rows = [(1, AT, AT, 0.5, 0.25, 9), (2, AT - timedelta(days=2), AT, 0.75, None, 4)]
    history = from_rows(spark, rows, HISTORY_SCHEMA)
    view = feature_view(history, driver_hourly_stats)
    assert view.columns == history.columns and tuple(profile.time_range(view).first()) == tuple(
        t.replace(tzinfo=None) for t in (AT - timedelta(days=2), AT)
    )
    requests = from_rows(spark, [(1, 1, 2), (2, 1, 2), (3, 1, 2), (1, 1, 2)], "driver_id BIGINT, val_to_add BIGINT, val_to_add_2 BIGINT")
    refs = ["driver_hourly_stats:conv_rate", "transformed_conv_rate:conv_rate_plus_val1"]
    served = lambda at: sorted((r["driver_id"], r["conv_rate"], r["conv_rate_plus_val1"]) for r in lookup_latest(requests, {"driver_stats": history}, refs, at=at).collect())
    assert served(None) == [(1, 0.5, 1.5), (1, 0.5, 1.5), (2, 0.75, 1.75), (3, None, None)]
    assert served(AT)[2] == (2, None, None)  # older than a day
