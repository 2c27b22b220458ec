"""Trip duration prediction and zone demand forecasting, as grouped aggregations.

Both models are tables of group statistics learned with one aggregation each and applied
with equi-joins, so training and scoring scale like any grouped query. The duration model
stores its trips once, as several passes read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import duration_minutes
from farebox.session import new_run_dir

# Backoff levels of the duration model, most specific first.
DURATION_LEVELS = (
    ("pickup_location_id", "dropoff_location_id", "hour", "weekday"),
    ("pickup_location_id", "dropoff_location_id", "hour"),
    ("pickup_location_id", "dropoff_location_id"),
    ("pickup_location_id",),
    (),
)


def _duration_features(trips: DataFrame) -> DataFrame:
    t = F.col("pickup_datetime")
    return trips.where(t.isNotNull() & F.col("dropoff_datetime").isNotNull()).select(
        F.coalesce(F.col("pickup_location_id"), F.lit(-1)).alias("pickup_location_id"),
        F.coalesce(F.col("dropoff_location_id"), F.lit(-1)).alias("dropoff_location_id"),
        F.hour(t).cast("int").alias("hour"),
        F.dayofweek(t).cast("int").alias("weekday"),
        t.alias("pickup_datetime"),
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("minutes"),
    )


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder under the shared folder and read back."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def trip_duration_model(unified: DataFrame, holdout_share: float = 0.2, min_support: int = 5) -> DataFrame:
    """Learn trip duration from pickup zone, dropoff zone, hour and weekday; score the
    held-out trips.

    The trips picked up last (the latest ``holdout_share`` of pickup times) are held
    out; the rest train. The model predicts the median duration of the most specific
    group (zone pair, hour, weekday; then coarser) with at least ``min_support``
    training trips, or that of all training trips. Medians resist the multi-day and
    zero-length trips in the feeds.
    Returns one row per held-out trip: its features, ``actual_minutes``,
    ``predicted_minutes`` and the backoff ``level`` used (0 = most specific).
    """
    trips = _stored(_duration_features(unified), "trip-durations")
    # One scalar, collected as microseconds so no time zone applies on the way.
    micros = F.unix_micros("pickup_datetime")
    cutoff = trips.agg(F.percentile_approx(micros, 1.0 - holdout_share, 10000).alias("c")).first()["c"]
    train = trips.where(micros < F.lit(cutoff))
    features = list(DURATION_LEVELS[0])
    medians = train.groupingSets([list(keys) for keys in DURATION_LEVELS], *features).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_n"), F.percentile_approx("minutes", 0.5, 1000).alias("_median")
    )
    medians = _stored(medians, "duration-medians")
    scored = trips.where(micros >= F.lit(cutoff))
    for level, keys in enumerate(DURATION_LEVELS):
        # A set's id has a bit for each feature left out, the last feature's being the lowest.
        stats = medians.where(F.col("_set") == 2 ** (len(features) - len(keys)) - 1)
        if keys:
            enough = stats.where(F.col("_n") >= min_support).select(*keys, F.col("_median").alias(f"_p{level}"))
            scored = scored.join(enough, list(keys), "left")
        else:
            # The global level is one value: collected and attached as a literal.
            overall = stats.first()
            scored = scored.withColumn(f"_p{level}", F.lit(overall and overall["_median"]).cast("double"))
    predictions = [F.col(f"_p{i}") for i in range(len(DURATION_LEVELS))]
    level = F.coalesce(*[F.when(p.isNotNull(), F.lit(i)) for i, p in enumerate(predictions)])
    return scored.select(
        "pickup_location_id",
        "dropoff_location_id",
        "hour",
        "weekday",
        "pickup_datetime",
        F.col("minutes").alias("actual_minutes"),
        F.coalesce(*predictions).cast("double").alias("predicted_minutes"),
        level.alias("level"),
    )


def demand_forecast_by_zone(unified: DataFrame, least_day: float = 0.05) -> DataFrame:
    """Hourly pickups per zone for the week after the history ends.

    The history runs from the first to the last regular day: one with at least
    ``least_day`` of the pickups of the day on which the median trip falls. That sets aside
    the few pickups dated years before or after all others. Each of the 168 hours of the
    next week is forecast as the mean count of that hour of the week over the whole history,
    hours without pickups included. Returns ``pickup_location_id``, ``forecast_hour`` and
    ``forecast_trips`` for every zone with pickups in the history.
    """
    t = F.col("pickup_datetime")
    known = unified.where(t.isNotNull() & F.col("pickup_location_id").isNotNull())
    days = known.groupBy(F.to_date(t).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    usual = days.agg(F.percentile("n", 0.5, F.col("n")).alias("usual"))
    span = days.join(F.broadcast(usual), F.col("n") >= least_day * F.col("usual")).agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["last"] is None:
        return unified.sparkSession.createDataFrame([], "pickup_location_id int, forecast_hour timestamp, forecast_trips double")
    origin = F.date_add(F.lit(span["last"]), 1).cast("timestamp")
    weeks = ((span["last"] - span["first"]).days + 1) / 7
    history = known.where((t >= F.lit(span["first"]).cast("timestamp")) & (t < origin))
    # Hours from the end of the history back, as a slot of the week after it.
    slot = F.pmod(F.floor((F.unix_seconds(t) - F.unix_seconds(origin)) / 3600), F.lit(168)).cast("int")
    counts = history.groupBy("pickup_location_id", slot.alias("slot")).agg(F.count(F.lit(1)).alias("_n"))
    zones = counts.select("pickup_location_id").distinct()
    grid = zones.select("pickup_location_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    return grid.join(counts, ["pickup_location_id", "slot"], "left").select(
        "pickup_location_id",
        (origin + F.make_interval(hours=F.col("slot"))).alias("forecast_hour"),
        # A history shorter than a week has seen each of its hours once.
        (F.coalesce(F.col("_n"), F.lit(0)) / F.lit(max(1.0, weeks))).alias("forecast_trips"),
    )
