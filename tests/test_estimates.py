"""Approximate summaries and models against exact brute-force results at sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox import queries
from farebox.plans.replay import Replay
from farebox.plans.silver import union_feeds
from farebox.session import use_wall_clock


@pytest.fixture(scope="module")
def replay(spark, sf001):
    use_wall_clock(spark)
    return Replay(spark, sf001)


def _rank_ok(values: np.ndarray, q: float, got: float, tolerance: float = 0.01) -> bool:
    """``got`` is a value whose rank is within tolerance * n of ceil(q * n)."""
    values = np.sort(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    low = np.searchsorted(values, got, side="left") + 1
    high = np.searchsorted(values, got, side="right")
    return got in values and low - tolerance * n <= target <= high + tolerance * n


def test_fare_quantiles_are_within_rank_error(spark, sf001, replay):
    result = queries.approx_fare_quantiles_by_ratecode(spark, sf001).collect()
    fares = union_feeds(replay.metered_cleans).select("ratecode_id", "fare_amount").toPandas()
    for row in result:
        group = fares[fares.ratecode_id.isna()] if row.ratecode_id is None else fares[fares.ratecode_id == row.ratecode_id]
        assert row.trips == len(group)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(group.fare_amount.to_numpy(), q, got), (row.ratecode_id, q, got)


def test_duration_quantiles_are_within_rank_error(spark, sf001, replay):
    result = queries.approx_duration_quantiles_by_borough(spark, sf001).collect()
    micros = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    trips = union_feeds(replay.cleans).join(
        replay.zones.select(F.col("location_id").alias("pickup_location_id"), "borough"), "pickup_location_id", "left"
    )
    durations = trips.select("borough", (micros / 60_000_000.0).alias("m")).toPandas()
    assert sum(r.trips for r in result) == len(durations)
    for row in result:
        group = durations[durations.borough.isna()] if row.borough is None else durations[durations.borough == row.borough]
        assert _rank_ok(group.m.to_numpy(), 0.5, row.p50_minutes)
        assert _rank_ok(group.m.to_numpy(), 0.9, row.p90_minutes)


def test_heavy_pickup_zones_meet_the_bounds(spark, sf001, replay):
    got = {(r.year, r.month, r.pickup_location_id): r.trips for r in queries.approx_top_pickup_zones(spark, sf001).collect()}
    t = F.col("pickup_datetime")
    exact = replay.unified.groupBy(F.year(t).alias("y"), F.month(t).alias("m"), "pickup_location_id").count().toPandas()
    totals = exact.groupby(["y", "m"])["count"].sum()
    for rec in exact.itertuples():
        n = totals[(rec.y, rec.m)]
        zone = None if rec.pickup_location_id != rec.pickup_location_id else int(rec.pickup_location_id)
        key = (rec.y, rec.m, zone)
        if rec.count >= 0.01 * n:
            assert key in got and abs(got[key] - rec.count) <= 0.001 * n
        if rec.count < 0.009 * n:
            assert key not in got


def test_distinct_routes_are_close(spark, sf001, replay):
    got = {r.pickup_date: (r.trips, r.routes) for r in queries.approx_distinct_routes_per_day(spark, sf001).collect()}
    exact = (
        union_feeds(replay.cleans)
        .groupBy(F.to_date("pickup_datetime").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("pickup_location_id", "dropoff_location_id")).alias("r"))
        .collect()
    )
    close = sum(1 for e in exact if abs(got[e.d][1] - e.r) <= 0.05 * e.r)
    assert close >= 0.95 * len(exact)
    assert all(got[e.d][0] == e.n and got[e.d][1] <= e.n for e in exact)


def test_fare_model_matches_least_squares(spark, sf001, replay):
    fits = {r.ratecode_id: r for r in queries.fare_from_distance_model(spark, sf001).collect()}
    trips = union_feeds(replay.metered_cleans).where(
        "trip_distance > 0 AND trip_distance <= 100 AND fare_amount IS NOT NULL AND ratecode_id IS NOT NULL"
    )
    data = trips.select("ratecode_id", "trip_distance", "fare_amount").toPandas()
    for code, group in data.groupby("ratecode_id"):
        if group.trip_distance.nunique() < 2:
            assert code not in fits
            continue
        slope, intercept = np.polyfit(group.trip_distance, group.fare_amount, 1)
        fit = fits[code]
        assert fit.n == len(group)
        assert fit.per_mile == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert fit.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        r = np.corrcoef(group.trip_distance, group.fare_amount)[0, 1]
        assert fit.r2 == pytest.approx(r * r, rel=1e-6)


def test_duration_model_beats_the_global_median_on_held_out_trips(spark, sf001):
    scored = queries.trip_duration_model(spark, sf001).toPandas()
    assert len(scored) > 0 and scored.predicted_minutes.notna().all()
    model_error = (scored.predicted_minutes - scored.actual_minutes).abs().median()
    baseline_error = (scored.actual_minutes.median() - scored.actual_minutes).abs().median()
    assert model_error < baseline_error


def test_forecast_is_the_mean_of_the_same_hour_over_the_whole_history(spark, sf001, replay):
    forecast = queries.demand_forecast_by_zone(spark, sf001).toPandas()
    assert (forecast.groupby("pickup_location_id").size() == 168).all()
    origin = forecast.forecast_hour.min()
    trips = replay.unified.where("pickup_location_id IS NOT NULL").select("pickup_location_id", "pickup_datetime").toPandas()
    day = trips.pickup_datetime.dt.normalize()
    per_day = day.value_counts()
    usual = np.median(day.map(per_day))
    regular = per_day.index[per_day >= 0.05 * usual]
    assert origin == regular.max() + np.timedelta64(1, "D")
    weeks = (origin - regular.min()) / np.timedelta64(7, "D")
    history = trips[(trips.pickup_datetime >= regular.min()) & (trips.pickup_datetime < origin)]
    zone = int(history.pickup_location_id.mode()[0])
    hours = np.floor((history.pickup_datetime - origin) / np.timedelta64(1, "h")).astype(int) % 168
    expected = history[history.pickup_location_id == zone].groupby(hours).size() / weeks
    mine = forecast[forecast.pickup_location_id == zone].set_index("forecast_hour").forecast_trips
    for slot, value in expected.items():
        assert mine[origin + np.timedelta64(int(slot), "h")] == pytest.approx(value)
    assert mine.sum() == pytest.approx(expected.sum())
