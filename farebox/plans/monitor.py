"""Monthly figures about the landed trip files, for people who watch what the feeds deliver, and the
daily peak of trips under way."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farebox.functions.money import fixed_point_sum
from farebox.plans.silver import union_feeds
from farebox.plans.taxi import Feed

# What a metered trip's total is made of.
CHARGES = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "ehail_fee",
]

# Size of the distinct-count sketches (log2 of their buckets): a standard error of 1.6%.
SKETCH_BITS = 12


def _pickup_month(feed: Feed) -> list[Column]:
    pickup = feed.renames["pickup_datetime"]
    return [F.year(pickup).alias("year"), F.month(pickup).alias("month")]


def charge_breakdown_by_month(landed: Mapping[Feed, DataFrame]) -> DataFrame:
    """What metered trips were charged per feed and pickup month: each part of the total, and
    ``unexplained``, which the parts leave over. ``unexplained_trips`` counts the trips whose own
    parts miss their total by more than half a cent.

    Refunds count as negative amounts. A row landed twice counts once; a resent trip that differs
    in any column counts again. A part that the feed doesn't have is NULL.
    """
    per_feed = []
    for feed, rows in landed.items():
        present = {name.lower() for name in rows.columns}
        amount = {part: F.col(part) if part in present else F.lit(None).cast("double") for part in CHARGES}
        trips = rows.distinct().select(*_pickup_month(feed), *[amount[part].alias(part) for part in CHARGES], "total_amount")
        parts = sum((F.coalesce(part, F.lit(0.0)) for part in CHARGES), F.lit(0.0))
        trips = trips.withColumn("unexplained", F.coalesce("total_amount", F.lit(0.0)) - parts)
        # Added up to a hundredth of a cent, so that the order of rows doesn't matter.
        total = lambda name: F.round(fixed_point_sum(name, 4), 2).alias(name)
        counts = trips.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("trips"),
            *[total(name) for name in [*CHARGES, "total_amount", "unexplained"]],
            F.count_if(F.abs("unexplained") > 0.005).alias("unexplained_trips"),
        )
        per_feed.append(counts.select(F.lit(feed.tag).alias("feed"), "*"))
    return union_feeds(per_feed)


def landed_column_profile(landed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Per feed, pickup month and source column: how many rows fill it (and which share, also in the
    feed's month before), its range if it holds numbers, and about how many values it has.

    Each feed is read once. Tasks send one row of counts and fixed-size sketches per month, however
    many trips it has.
    """
    return union_feeds([_profile(rows, feed) for feed, rows in landed.items()])


def _profile(rows: DataFrame, feed: Feed) -> DataFrame:
    figures, columns = [], []
    for k, field in enumerate(rows.schema):
        value = F.col(f"`{field.name.replace('`', '``')}`")
        number = value.cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        # Hashed first: sketches take no times or fractions, and skip empty texts.
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)
        figures += [
            F.count(value).alias(f"filled_{k}"),
            F.min(number).alias(f"low_{k}"),
            F.max(number).alias(f"high_{k}"),
            F.hll_sketch_estimate(sketch).alias(f"distinct_{k}"),
        ]
        columns.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"filled_{k}").alias("filled"),
                F.col(f"low_{k}").alias("low"),
                F.col(f"high_{k}").alias("high"),
                F.least(f"distinct_{k}", f"filled_{k}").alias("distinct_values"),
            )
        )
    months = rows.groupBy(*_pickup_month(feed)).agg(F.count(F.lit(1)).alias("rows"), *figures)
    profile = months.select("year", "month", "rows", F.inline(F.array(*columns)))
    share = F.col("filled") / F.col("rows")
    before = F.lag(share).over(Window.partitionBy("column_name").orderBy("year", "month"))
    return profile.select(
        F.lit(feed.tag).alias("feed"),
        "year",
        "month",
        "column_name",
        "rows",
        "filled",
        share.alias("filled_share"),
        before.alias("filled_share_before"),
        "low",
        "high",
        "distinct_values",
    )


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per day: the most trips under way at one moment (``peak``), the first such moment
    (``peak_at``) and the hours that trips were under way (``trip_hours``).

    A trip is under way from its pickup until just before its dropoff, on every day in between.
    Trips are first reduced to the change in their number at each moment. The days' totals then
    give the number at each midnight, so that every day is added up on its own. With times in whole
    seconds a day has at most 86,400 moments, however many trips there are.
    """
    ends = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
    )
    changes = trips.where("dropoff_datetime > pickup_datetime").select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.select(F.to_date("at").alias("day"), "at", "change")
    moments = changes.unionByName(_under_way_at_midnight(changes))

    # Changes at one moment count together: the window's range takes in all rows with that time.
    in_day = Window.partitionBy("day").orderBy("at")
    next_moment = F.coalesce(F.lead("at").over(in_day), F.date_add("day", 1).cast("timestamp"))
    counted = moments.select(
        "day",
        "at",
        F.sum("change").over(in_day).alias("under_way"),
        (F.unix_micros(next_moment) - F.unix_micros("at")).alias("micros"),
    )
    days = counted.groupBy("day").agg(
        F.max("under_way").alias("peak"),
        F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at"),
        (F.sum(F.col("under_way") * F.col("micros")) / 3.6e9).alias("trip_hours"),
    )
    return days.where("peak > 0")


def _under_way_at_midnight(changes: DataFrame) -> DataFrame:
    """Trips carried into each day, as a change at 00:00; also for days on which no trip begins or
    ends. One row per calendar day, so one task can add them up."""
    in_order = Window.orderBy("day")
    days = changes.groupBy("day").agg(F.sum("change").alias("net")).select(
        "day", "net", F.sum("net").over(in_order).alias("left"), F.lead("day").over(in_order).alias("next_day")
    )
    quiet = (F.col("left") > 0) & (F.datediff("next_day", "day") > 1)
    between = F.when(quiet, F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).otherwise(F.array().cast("array<date>"))
    carried = F.transform(between, lambda day: F.struct(day.alias("day"), F.col("left").alias("change")))
    own = F.array(F.struct("day", (F.col("left") - F.col("net")).alias("change")))
    return days.select(F.inline(F.concat(own, carried))).select("day", F.col("day").cast("timestamp").alias("at"), "change")
