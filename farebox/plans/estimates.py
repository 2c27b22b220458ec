"""Approximate summaries and a per-rate-code fare model over the trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import duration_minutes
from farebox.operators import distinct_estimate, frequent_items, linear_fit_by_group, lookup_join, quantiles_by_group
from farebox.plans.silver import union_feeds


def approx_fare_quantiles_by_ratecode(metered_cleans: Sequence[DataFrame], accuracy: int = 1000) -> DataFrame:
    """Exact trips and approximate 50th, 90th and 99th percentile fare per rate code."""
    return quantiles_by_group(
        union_feeds(metered_cleans), ["ratecode_id"], "fare_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy
    )


def approx_duration_quantiles_by_borough(cleans: Sequence[DataFrame], zones: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact trips and approximate median and 90th percentile duration (minutes) per
    pickup borough of the current zone dimension (NULL and unknown zones: one group)."""
    trips = union_feeds(cleans).select(
        "pickup_location_id", duration_minutes("pickup_datetime", "dropoff_datetime").alias("_minutes")
    )
    labelled = lookup_join(trips, zones, "pickup_location_id", "location_id", {"borough": "borough"})
    return quantiles_by_group(labelled, ["borough"], "_minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9}, accuracy)


def approx_top_pickup_zones(unified: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per pickup month, the pickup zones (NULL included) with at least ``min_share`` of
    the month's trips, and their counts."""
    t = F.col("pickup_datetime")
    heavy = frequent_items(
        unified.where(t.isNotNull()),
        [F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month")],
        "pickup_location_id",
        min_share,
    )
    return heavy.select("year", "month", F.col("item").alias("pickup_location_id"), "trips")


def approx_distinct_routes_per_day(cleans: Sequence[DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per pickup date: exact trips and the approximate number of distinct
    (pickup zone, dropoff zone) pairs, never above the trips."""
    per_day = (
        union_feeds(cleans)
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), distinct_estimate(["pickup_location_id", "dropoff_location_id"], rsd).alias("_routes"))
    )
    return per_day.select("pickup_date", "trips", F.least(F.col("_routes"), F.col("trips")).alias("routes"))


def fare_from_distance_model(metered_cleans: Sequence[DataFrame], max_distance: float = 100.0) -> DataFrame:
    """Least-squares ``fare = intercept + per_mile * distance`` per rate code, over trips
    with ``0 < distance <= max_distance`` and a fare, with its r2."""
    trips = union_feeds(metered_cleans).where(
        (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= max_distance)
        & F.col("fare_amount").isNotNull()
        & F.col("ratecode_id").isNotNull()
    )
    fit = linear_fit_by_group(trips, ["ratecode_id"], "trip_distance", "fare_amount")
    return fit.select("ratecode_id", "n", "intercept", F.col("slope").alias("per_mile"), "r2")
