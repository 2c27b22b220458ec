"""Physical plans: filters reach the Parquet reader, scans read only used columns,
small dimensions are broadcast, and aggregations run partially before shuffles."""

from __future__ import annotations

import pytest

from farebox import queries


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_validation_filters_are_pushed_to_parquet(spark, sf001, capsys):
    plan = _plan(queries.clean_yellow_trips(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance)" in plan
    assert "GreaterThanOrEqual(fare_amount,0.0)" in plan
    assert "GreaterThanOrEqual(trip_distance,0.0)" in plan


def test_scans_read_only_used_columns(spark, sf001, capsys):
    plan = _plan(queries.total_trips_revenue(spark, sf001), capsys)
    for unused in ("tip_amount", "tolls_amount", "store_and_fwd_flag", "Airport_fee", "dispatching_base_num", "SR_Flag"):
        assert unused not in plan
    fhv_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "dropOff_datetime" in line]
    assert fhv_scan and all("dispatching_base_num" not in line for line in fhv_scan)


def test_zone_dimension_is_broadcast(spark, sf001, capsys):
    plan = _plan(queries.trips_with_zone_names(spark, sf001), capsys)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["top_routes", "top_pickup_boroughs", "orphan_zone_ids"])
def test_dashboard_queries_aggregate_before_joining(spark, sf001, capsys, name):
    plan = _plan(getattr(queries, name)(spark, sf001), capsys)
    physical = plan.split("\n\n")[0]
    # The first join in the printed tree sits above a partial aggregation of the trips.
    join_at = min(physical.find(j) for j in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin") if j in physical)
    assert "HashAggregate" in physical[join_at:] or "SortAggregate" in physical[join_at:]
    assert "partial_count" in plan or "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "total_trips_revenue",
        "revenue_by_vendor",
        "trips_by_month",
        "busiest_weekday",
        "ratecode_distribution",
        "vendor_share_by_month",
        "weekend_vs_weekday",
        "monthly_revenue_change",
        "unmatched_codes",
    ],
)
def test_queries_without_zones_deduplicate_once(spark, sf001, capsys, name):
    plan = _plan(getattr(queries, name)(spark, sf001), capsys)
    # Each of the three trip feeds is scanned once, and nothing is joined.
    assert plan.count("ReadSchema") <= 3
    assert "Join" not in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_dedup_aggregates_partially_before_its_shuffle(spark, sf001, capsys):
    plan = _plan(queries.unified_trips(spark, sf001), capsys)
    assert "partial_min" in plan
