"""The generic SCD operators: chunked and per-key walks agree; Type 1 equals the open
Type 2 rows."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farebox.operators import current_versions, refresh_history_for_keys, scd_type1, scd_type2
from farebox.plans.users import USER_ATTRIBUTES, user_change_feed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _by_day(ts):
    return F.date_trunc("day", ts)


@pytest.fixture(scope="module")
def hot_feed(spark):
    """A made-up change feed: key 1 holds most rows over several days, with NULL
    updates, repeated values and several rows per sequence value."""
    rng = random.Random(7)
    start = datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.8 else rng.randint(2, 30)
        ts = start + timedelta(minutes=rng.randint(0, 60 * 24 * 6))
        status = rng.choice(["a", "b", None, None])
        tier = rng.choice([1, 2, None])
        rows.append((key, ts, i, status, tier))
    return spark.createDataFrame(rows, "user_id long, ts timestamp, event_id long, status string, tier int")


@pytest.mark.parametrize("ignore_nulls", [True, False])
def test_chunked_walk_equals_per_key_walk(hot_feed, ignore_nulls):
    args = (hot_feed, ["user_id"], "ts", USER_ATTRIBUTES, ["event_id"], ignore_nulls)
    plain = scd_type2(*args)
    chunked = scd_type2(*args, chunk_by=_by_day)
    assert _rows(chunked) == _rows(plain)


def test_chunked_walk_on_the_event_feed(spark, sf001):
    feed = user_change_feed(spark.read.parquet(os.path.join(sf001, "events.parquet")))
    args = (feed, ["user_id"], "ts", USER_ATTRIBUTES, ["event_id"])
    assert _rows(scd_type2(*args, chunk_by=_by_day)) == _rows(scd_type2(*args))


def test_history_laws(hot_feed):
    history = scd_type2(hot_feed, ["user_id"], "ts", USER_ATTRIBUTES, ["event_id"], chunk_by=_by_day)
    per_key = history.groupBy("user_id").agg(
        F.count_if(F.col("__END_AT").isNull()).alias("open"),
        F.count_if(F.col("__END_AT") <= F.col("__START_AT")).alias("empty"),
    )
    assert per_key.where("open <> 1 OR empty > 0").count() == 0
    # Intervals are contiguous: each end is the start of another version of the key.
    ends = history.where("__END_AT IS NOT NULL").select("user_id", F.col("__END_AT").alias("t"))
    starts = history.select("user_id", F.col("__START_AT").alias("t"))
    assert ends.join(starts, ["user_id", "t"], "left_anti").count() == 0
    current = current_versions(history).select("user_id", *USER_ATTRIBUTES)
    latest = scd_type1(hot_feed, ["user_id"], "ts", USER_ATTRIBUTES, ["event_id"])
    assert _rows(current) == _rows(latest)


def test_refreshing_touched_keys_equals_a_full_rebuild(spark, sf001):
    feed = user_change_feed(spark.read.parquet(os.path.join(sf001, "events.parquet")))
    cut = F.lit("2024-01-04 00:00:00").cast("timestamp")
    old, new = feed.where(F.col("ts") < cut), feed.where(F.col("ts") >= cut)

    def build(changes):
        return scd_type2(changes, ["user_id"], "ts", USER_ATTRIBUTES, ["event_id"])

    updated = refresh_history_for_keys(build(old), feed, new, ["user_id"], build)
    assert _rows(updated) == _rows(build(feed))
