"""Streaming jobs give the same result as the same computation in one batch, and a
rerun with nothing new changes nothing."""

from __future__ import annotations

import pytest

from farebox.plans.refresh import read_unified, refresh
from farebox.plans.taxi import FEEDS
from farebox.queries import _landing
from farebox.streaming.jobs import (
    hourly_pickups,
    read_hourly_pickups,
    run_hourly_pickups,
    run_running_totals,
    run_trip_zone_labels,
    running_totals,
)
from farebox.sources.tables import read_rebuilt
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def warehouse(spark, sf001, tmp_path_factory):
    return refresh(spark, _landing(sf001), str(tmp_path_factory.mktemp("streaming") / "warehouse"))


def test_hourly_pickups_equal_batch(spark, warehouse):
    out = warehouse.gold("hourly_pickups")
    run_hourly_pickups(spark, warehouse.unified, out, warehouse.checkpoint("hourly"))
    run_hourly_pickups(spark, warehouse.unified, out, warehouse.checkpoint("hourly"))
    expected = hourly_pickups(read_unified(spark, warehouse))
    assert_same_rows(spark_rows(read_hourly_pickups(spark, out).select(*expected.columns)), spark_rows(expected))


def test_running_totals_equal_batch(spark, warehouse):
    out = warehouse.gold("totals")
    cleans = [warehouse.clean(f) for f in FEEDS]
    run_running_totals(spark, cleans, out, warehouse.checkpoint("totals"))
    expected = running_totals([spark.read.parquet(c) for c in cleans])
    assert_same_rows(spark_rows(read_rebuilt(spark, out)), spark_rows(expected))


def test_zone_labels_cover_every_trip_once(spark, warehouse):
    out = warehouse.gold("labels")
    run_trip_zone_labels(spark, warehouse.unified, warehouse.gold("dim_location_scd1"), out, warehouse.checkpoint("labels"))
    run_trip_zone_labels(spark, warehouse.unified, warehouse.gold("dim_location_scd1"), out, warehouse.checkpoint("labels"))
    labelled = spark.read.parquet(out)
    assert labelled.count() == read_unified(spark, warehouse).count()
    assert labelled.where("pickup_location_id = 161 AND pickup_zone IS NULL").count() == 0
