"""Analytics over the star schema and the unified trips.

Plans aggregate the trip table first (Spark combines partial aggregates in each task
before the shuffle, so hot keys such as the busiest pickup zone cost nothing extra) and
join the zones to the aggregated rows, not to every trip. Vendor, rate and date labels
follow from the codes of the aggregated rows. Money is summed exactly as whole cents.

The seven dashboard tables also take a summary of the fact (``summarize_fact``) in its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import (
    cents,
    code_label,
    date_of_key,
    date_parts,
    is_weekend,
    money_sum,
    trim_space,
    weekday_name,
)
from farebox.operators import checked_broadcast
from farebox.operators import lookup_join as _lookup_join
from farebox.plans.silver import union_feeds
from farebox.plans.taxi import AIRPORT_RATECODES, RATE_DESCRIPTIONS, VENDOR_NAMES

WEEKEND_DAYS = ("Sat", "Sun")


def lookup_join(rows: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None, columns=None) -> DataFrame:
    """Label aggregated rows from a dimension. Both sides are small aggregates here, so
    no size check runs; adaptive execution broadcasts by their measured sizes."""
    return _lookup_join(rows, dim, fact_key, dim_key, columns, broadcast_max_rows=None)


def _dollars(cents_total: str) -> F.Column:
    return (F.col(cents_total) / F.lit(100.0)).cast("double")


def _count() -> F.Column:
    return F.count(F.lit(1))


def _fare_parts(prefix: str = "") -> list[F.Column]:
    """Partial aggregates for trip counts and fare and distance sums."""
    return [
        _count().alias(f"{prefix}trips"),
        F.sum(cents("fare_amount")).alias(f"{prefix}fare_cents"),
        F.count("fare_amount").alias(f"{prefix}fares"),
        F.sum("trip_distance").alias(f"{prefix}miles"),
        F.count("trip_distance").alias(f"{prefix}distances"),
    ]


# ---------------------------------------------------------------- dashboard

FACT_KEYS = ["date_key", "vendor_id", "ratecode_id", "pickup_location_id", "dropoff_location_id"]


def summarize_fact(fact: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Trips and fare revenue (``fare_amount``) per combination of ``keys``, of a fact or of a
    finer summary; NULL counts as a value."""
    return fact.groupBy(*keys).agg(_trips(fact).alias("trips"), money_sum("fare_amount").alias("fare_amount"))


def _trips(fact: DataFrame) -> F.Column:
    """Number of trips in a fact (its rows) or in a summary of it (its counts)."""
    return F.coalesce(F.sum("trips"), F.lit(0).cast("long")) if "trips" in fact.columns else _count()


def total_trips_revenue(fact: DataFrame) -> DataFrame:
    """Trips and fare revenue over the whole fact; FHV trips count but add no fare."""
    return fact.agg(_trips(fact).alias("trips"), money_sum("fare_amount").alias("revenue"))


def revenue_by_vendor(fact: DataFrame) -> DataFrame:
    """Trips and fare revenue per vendor id (NULL its own row), with the vendor name."""
    per_vendor = fact.groupBy("vendor_id").agg(_trips(fact).alias("trips"), money_sum("fare_amount").alias("revenue"))
    return per_vendor.select("vendor_id", code_label("vendor_id", VENDOR_NAMES).alias("vendor_name"), "trips", "revenue")


def _per_day(fact: DataFrame, *aggs: F.Column, by: Sequence[str] = ()) -> DataFrame:
    """Dated fact rows aggregated per date key (and ``by``), with year, month and weekday."""
    per_day = fact.where(F.col("date_key").isNotNull()).groupBy("date_key", *by).agg(_trips(fact).alias("trips"), *aggs)
    day = date_of_key("date_key")
    parts = date_parts(day)
    return per_day.select("*", parts["year"].alias("year"), parts["month"].alias("month"), weekday_name(day).alias("weekday"))


def trips_by_month(fact: DataFrame) -> DataFrame:
    """Trips per calendar month of pickup, in time order."""
    return (
        _per_day(fact)
        .groupBy("year", "month")
        .agg(F.sum("trips").alias("trips"))
        .orderBy("year", "month")
    )


def top_pickup_boroughs(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup boroughs with most trips; NULL and unknown zones form one group."""
    per_zone = fact.groupBy("pickup_location_id").agg(_trips(fact).alias("trips"))
    labelled = lookup_join(per_zone, zones, "pickup_location_id", "location_id", {"borough": "borough"})
    return (
        labelled.groupBy("borough")
        .agg(F.sum("trips").alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("borough").asc_nulls_last())
        .limit(k)
    )


def busiest_weekday(fact: DataFrame) -> DataFrame:
    """Trips per day of the week, busiest first."""
    return (
        _per_day(fact)
        .groupBy("weekday")
        .agg(F.sum("trips").alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("weekday").asc())
    )


def ratecode_distribution(fact: DataFrame) -> DataFrame:
    """Trips per rate code (NULL its own row) with the rate description."""
    per_code = fact.groupBy("ratecode_id").agg(_trips(fact).alias("trips"))
    return per_code.select("ratecode_id", code_label("ratecode_id", RATE_DESCRIPTIONS).alias("rate_description"), "trips")


def _per_route(fact: DataFrame, zones: DataFrame, *aggs: F.Column) -> DataFrame:
    """Fact rows aggregated per (pickup, dropoff) zone id, labelled with both zones."""
    per_route = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(_trips(fact).alias("trips"), *aggs)
    out = lookup_join(per_route, zones, "pickup_location_id", "location_id", {"borough": "pickup_borough", "zone": "pickup_zone"})
    return lookup_join(out, zones, "dropoff_location_id", "location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"})


def top_routes(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent (pickup zone, dropoff zone) name pairs."""
    return (
        _per_route(fact, zones)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.sum("trips").alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("pickup_zone").asc_nulls_last(), F.col("dropoff_zone").asc_nulls_last())
        .limit(k)
    )


# ---------------------------------------------------------------- zones and routes


def revenue_by_pickup_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fare revenue and average fare per pickup borough."""
    per_zone = fact.groupBy("pickup_location_id").agg(*_fare_parts())
    labelled = lookup_join(per_zone, zones, "pickup_location_id", "location_id", {"borough": "pickup_borough"})
    return labelled.groupBy("pickup_borough").agg(
        F.sum("trips").alias("trips"),
        _dollars_sum("fare_cents").alias("revenue"),
        (_dollars_sum("fare_cents") / F.sum("fares")).cast("double").alias("avg_fare"),
    )


def _dollars_sum(cents_col: str) -> F.Column:
    return (F.sum(cents_col) / F.lit(100.0)).cast("double")


def top_dropoff_zones(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k dropoff zone ids with most trips, with the current zone name."""
    per_zone = fact.groupBy("dropoff_location_id").agg(_count().alias("trips"))
    return (
        lookup_join(per_zone, zones, "dropoff_location_id", "location_id", {"zone": "dropoff_zone"})
        .select("dropoff_location_id", "dropoff_zone", "trips")
        .orderBy(F.col("trips").desc(), F.col("dropoff_location_id").asc_nulls_last())
        .limit(k)
    )


def route_revenue(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k zone-id pairs with the highest fare revenue, with trips and mean distance."""
    return (
        fact.groupBy("pickup_location_id", "dropoff_location_id")
        .agg(*_fare_parts())
        .select(
            "pickup_location_id",
            "dropoff_location_id",
            "trips",
            _dollars("fare_cents").alias("revenue"),
            (F.col("miles") / F.col("distances")).alias("avg_distance"),
        )
        .orderBy(
            F.col("revenue").desc_nulls_last(),
            F.col("pickup_location_id").asc_nulls_last(),
            F.col("dropoff_location_id").asc_nulls_last(),
        )
        .limit(k)
    )


def cross_borough_share(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough, trips and the share that end in another borough."""
    routes = _per_route(fact, zones).where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    return (
        routes.groupBy("pickup_borough")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.when(F.col("pickup_borough") != F.col("dropoff_borough"), F.col("trips")).otherwise(0)).alias("cross_trips"),
        )
        .select("pickup_borough", "trips", "cross_trips", (F.col("cross_trips") / F.col("trips")).alias("share"))
    )


def top_zones_per_borough(fact: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Within each pickup borough, the k zone ids with most pickups (ties by id)."""
    per_zone = fact.groupBy("pickup_location_id").agg(_count().alias("trips"))
    labelled = lookup_join(
        per_zone, zones, "pickup_location_id", "location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}
    ).where(F.col("pickup_borough").isNotNull())
    rank = F.row_number().over(
        Window.partitionBy("pickup_borough").orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_last())
    )
    return (
        labelled.select("pickup_borough", "pickup_location_id", "pickup_zone", "trips", rank.cast("int").alias("zone_rank"))
        .where(F.col("zone_rank") <= k)
    )


def orphan_zone_ids(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips (either role) that the zone dimension lacks."""
    routes = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(_count().alias("trips"))
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), F.col("trips").alias("pickups"), none.alias("dropoffs")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), none.alias("pickups"), F.col("trips").alias("dropoffs")),
    )
    used = (
        routes.select(F.inline(roles))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    return used.join(zones.select("location_id"), "location_id", "left_anti")


def trips_by_zone_version(unified: DataFrame, history: DataFrame) -> DataFrame:
    """Trips per pickup zone name valid when each trip started (from the zone history).

    The history is small and broadcast after a size check; each trip meets only the
    versions of its own zone id.
    """
    versions = checked_broadcast(
        history.select(
            F.col("location_id").alias("_id"), "borough", "zone", F.col("__START_AT").alias("_from"), F.col("__END_AT").alias("_to")
        )
    )
    t = F.col("pickup_datetime")
    on = (
        (F.col("pickup_location_id") == F.col("_id"))
        & (F.col("_from") <= t)
        & (F.col("_to").isNull() | (t < F.col("_to")))
    )
    return (
        unified.select("pickup_location_id", "pickup_datetime")
        .join(versions, on, "left")
        .groupBy("pickup_location_id", "borough", "zone")
        .agg(_count().alias("trips"))
    )


# ---------------------------------------------------------------- time series


def trips_by_month_and_feed(unified: DataFrame) -> DataFrame:
    """Trips and fare revenue per pickup month and feed."""
    return (
        unified.groupBy(
            F.year("pickup_datetime").cast("int").alias("year"),
            F.month("pickup_datetime").cast("int").alias("month"),
            "trip_type",
        )
        .agg(_count().alias("trips"), money_sum("fare_amount").alias("revenue"))
        .orderBy("year", "month", "trip_type")
    )


def trips_by_hour_of_day(unified: DataFrame) -> DataFrame:
    """Trips per wall-clock pickup hour, split by weekend (Sat, Sun) and weekday."""
    return (
        unified.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.hour("pickup_datetime").cast("int").alias("hour"), is_weekend("pickup_datetime").alias("is_weekend"))
        .agg(_count().alias("trips"))
    )


def daily_trips_and_revenue(unified: DataFrame) -> DataFrame:
    """Per pickup date: trips, fare revenue and distance."""
    return (
        unified.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            _count().alias("trips"),
            money_sum("fare_amount").alias("revenue"),
            F.sum("trip_distance").alias("distance"),
        )
    )


def running_daily_revenue(daily: DataFrame) -> DataFrame:
    """Per pickup date, the day's trips and revenue and their running sums within the year.

    The window runs over the daily table (one row per date), partitioned by year.
    """
    days = daily.select(
        "pickup_date", "trips", F.round(F.coalesce("revenue", F.lit(0.0)) * 100).cast("long").alias("_cents")
    )
    upto = Window.partitionBy(F.year("pickup_date")).orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "pickup_date",
        "trips",
        _dollars("_cents").alias("revenue"),
        F.sum("trips").over(upto).alias("cum_trips"),
        (F.sum("_cents").over(upto) / F.lit(100.0)).cast("double").alias("cum_revenue"),
    )


def monthly_revenue_change(fact: DataFrame) -> DataFrame:
    """Fare revenue per month with the change from the previous month that has trips."""
    months = (
        _per_day(fact, F.sum(cents("fare_amount")).alias("fare_cents"))
        .groupBy("year", "month")
        .agg(F.coalesce(F.sum("fare_cents"), F.lit(0).cast("long")).alias("_cents"))
    )
    prev = F.lag("_cents").over(Window.orderBy("year", "month"))
    out = months.select("year", "month", _dollars("_cents").alias("revenue"), (prev / F.lit(100.0)).cast("double").alias("prev_revenue"))
    return out.select(
        "year",
        "month",
        "revenue",
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).alias("change"),
        F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).alias("pct_change"),
    ).orderBy("year", "month")


def late_dated_trips(unified: DataFrame, start: str = "2024-01-01 00:00:00", end: str = "2026-01-01 00:00:00") -> DataFrame:
    """Trips picked up before ``start`` or from ``end`` on, per pickup year."""
    t = F.col("pickup_datetime")
    return (
        unified.where((t < F.lit(start).cast("timestamp")) | (t >= F.lit(end).cast("timestamp")))
        .groupBy(F.year(t).cast("int").alias("year"))
        .agg(_count().alias("trips"), F.min(t).alias("first_pickup"), F.max(t).alias("last_pickup"))
    )


def airport_trip_share(unified: DataFrame) -> DataFrame:
    """Monthly share of metered trips on an airport rate code."""
    metered = unified.where(F.col("trip_type").isin("yellow", "green"))
    return (
        metered.groupBy(F.year("pickup_datetime").cast("int").alias("year"), F.month("pickup_datetime").cast("int").alias("month"))
        .agg(_count().alias("metered"), F.count_if(F.col("ratecode_id").isin(*AIRPORT_RATECODES)).alias("airport"))
        .select("year", "month", "metered", "airport", (F.col("airport") / F.col("metered")).cast("double").alias("share"))
    )


def vendor_share_by_month(fact: DataFrame) -> DataFrame:
    """Each vendor's share of the month's metered trips."""
    per_day = _per_day(fact.where(F.col("vendor_id").isNotNull()), by=["vendor_id"])
    per_month = per_day.groupBy("year", "month", "vendor_id").agg(F.sum("trips").alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return per_month.select("year", "month", "vendor_id", "trips", (F.col("trips") / month_total).cast("double").alias("share"))


def weekend_vs_weekday(fact: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance on weekends against weekdays."""
    days = _per_day(
        fact,
        F.sum(cents("fare_amount")).alias("fare_cents"),
        F.count("fare_amount").alias("fares"),
        F.sum("trip_distance").alias("miles"),
        F.count("trip_distance").alias("distances"),
    )
    return days.groupBy(F.col("weekday").isin(*WEEKEND_DAYS).alias("is_weekend")).agg(
        F.sum("trips").alias("trips"),
        (F.sum("fare_cents") / F.lit(100.0) / F.sum("fares")).cast("double").alias("avg_fare"),
        (F.sum("miles") / F.sum("distances")).alias("avg_distance"),
    )


# ---------------------------------------------------------------- measures


def fare_per_mile_by_ratecode(fact: DataFrame) -> DataFrame:
    """Fare per mile per rate code over trips with a positive distance and a fare."""
    return (
        fact.where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
        .groupBy("ratecode_id")
        .agg(_count().alias("trips"), F.sum(cents("fare_amount")).alias("_fc"), F.sum("trip_distance").alias("_miles"))
        .select("ratecode_id", "trips", (F.col("_fc") / F.lit(100.0) / F.col("_miles")).alias("fare_per_mile"))
    )


def passenger_count_distribution(fact: DataFrame) -> DataFrame:
    """Trips per passenger count (NULL its own value) over metered trips, with shares."""
    per_count = fact.where(F.col("vendor_id").isNotNull()).groupBy("passenger_count").agg(_count().alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return per_count.select("passenger_count", "trips", (F.col("trips") / total).cast("double").alias("share"))


def trip_duration_by_feed(cleans: Sequence[DataFrame]) -> DataFrame:
    """Trips and mean, shortest and longest duration in minutes per feed.

    Microseconds are summed as decimals: a long would overflow near ten billion trips.
    """
    micros = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    return (
        union_feeds(cleans)
        .groupBy("trip_type")
        .agg(_count().alias("trips"), F.sum(micros.cast("decimal(20,0)")).alias("_sum"), F.min(micros).alias("_min"), F.max(micros).alias("_max"))
        .select(
            "trip_type",
            "trips",
            (F.col("_sum").cast("double") / F.col("trips") / F.lit(60_000_000.0)).alias("avg_minutes"),
            (F.col("_min") / F.lit(60_000_000.0)).alias("min_minutes"),
            (F.col("_max") / F.lit(60_000_000.0)).alias("max_minutes"),
        )
    )


def unmatched_codes(fact: DataFrame) -> DataFrame:
    """Trips per vendor or rate code that has no known label."""
    unknown = [
        F.when(~F.col(code).isin(*labels), F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code")))
        for kind, code, labels in (("vendor", "vendor_id", VENDOR_NAMES), ("ratecode", "ratecode_id", RATE_DESCRIPTIONS))
    ]
    pairs = fact.groupBy("vendor_id", "ratecode_id").agg(_count().alias("trips"))
    found = pairs.select(F.explode(F.array(*unknown)).alias("found"), "trips").where(F.col("found").isNotNull())
    return found.groupBy("found.kind", "found.code").agg(F.sum("trips").alias("trips"))


def fhv_base_activity(fhv_raw: DataFrame) -> DataFrame:
    """Monthly for-hire trips per dispatching base (trimmed, upper case) and the share
    that were shared rides."""
    t = F.col("pickup_datetime")
    return (
        fhv_raw.groupBy(
            F.upper(trim_space("dispatching_base_num")).alias("base"),
            F.year(t).cast("int").alias("year"),
            F.month(t).cast("int").alias("month"),
        )
        .agg(_count().alias("trips"), F.count_if(F.col("SR_Flag") == 1).alias("shared"))
        .select("base", "year", "month", "trips", "shared", (F.col("shared") / F.col("trips")).cast("double").alias("share"))
    )


# ---------------------------------------------------------------- from bronze columns


def tip_rate_by_payment_type(bronzes: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per pickup month, metered feed and payment type: all landed trips, their
    tips and fares (exact sums; refunds count as negative fares) and tips as a share of
    fares, NULL where the fares add up to nothing.

    Tips and payment types stay in the bronze tables (the common trip schema drops
    them), so this reads the landed metered feeds directly; each pickup time column is
    taken by its feed's name.
    """
    per_feed = []
    for tag, frame in bronzes:
        pickup = "tpep_pickup_datetime" if tag == "yellow" else "lpep_pickup_datetime"
        per_feed.append(
            frame.select(
                F.lit(tag).alias("feed"),
                F.year(pickup).cast("int").alias("year"),
                F.month(pickup).cast("int").alias("month"),
                F.col("payment_type").cast("int").alias("payment_type"),
                "fare_amount",
                "tip_amount",
            )
        )
    trips = union_feeds(per_feed)
    return (
        trips.groupBy("year", "month", "feed", "payment_type")
        .agg(_count().alias("trips"), F.sum(cents("tip_amount")).alias("_tips"), F.sum(cents("fare_amount")).alias("_fares"))
        .select(
            "year",
            "month",
            "feed",
            "payment_type",
            "trips",
            _dollars("_tips").alias("tips"),
            _dollars("_fares").alias("fares"),
            (F.col("_tips") / F.nullif("_fares", F.lit(0))).cast("double").alias("tip_rate"),
        )
    )


def average_speed_by_hour(unified: DataFrame) -> DataFrame:
    """Per wall-clock pickup hour and feed: metered trips with a positive duration and
    distance, their total miles and hours, and the average speed in miles per hour (total
    miles over total hours, so long trips weigh more)."""
    seconds = F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")
    trips = unified.where((F.col("trip_distance") > 0) & (seconds > 0)).select(F.hour("pickup_datetime").cast("int").alias("hour"), "trip_type", "trip_distance", seconds.alias("_s"))
    return (
        trips.groupBy("hour", "trip_type")
        .agg(_count().alias("trips"), F.sum("trip_distance").alias("miles"), F.sum("_s").alias("_seconds"))
        .select(
            "hour",
            "trip_type",
            "trips",
            "miles",
            (F.col("_seconds") / F.lit(3600.0)).alias("hours"),
            (F.col("miles") / (F.col("_seconds") / F.lit(3600.0))).alias("mph"),
        )
    )
