"""Lists and counts for people who look after the data: duplicates between feeds, unusual
fares, and zones that later snapshots leave out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators import lookup_join
from farebox.plans.silver import union_feeds
from farebox.plans.taxi import FEEDS, INGESTION, TRIP_KEY

ROUTE = ["pickup_location_id", "dropoff_location_id"]


def duplicate_copies_by_feed_pair(cleans: Sequence[DataFrame]) -> DataFrame:
    """For each ordered pair of feeds: ``copies`` that ``discarded_feed`` lost to a trip kept
    from ``kept_feed``, and ``shared_keys``, the trip keys with rows of both (of a feed with
    itself: with two or more of its rows).

    Rows are reduced to one per trip key, then to a single row of counts.
    """
    tags = [feed.tag for feed in FEEDS]
    # The survivor order ranks rows by load time, then feed.
    first = F.min(F.struct(INGESTION, "trip_type"))["trip_type"].alias("kept")
    per_key = union_feeds(cleans).groupBy(*TRIP_KEY).agg(first, *[F.count_if(F.col("trip_type") == t).alias(t) for t in tags])
    pairs = [(kept, lost) for kept in tags for lost in tags]
    counts = []
    for kept, lost in pairs:
        own = int(kept == lost)
        shared = F.col(lost) >= 2 if own else (F.col(kept) > 0) & (F.col(lost) > 0)
        counts.append(F.coalesce(F.sum(F.when(F.col("kept") == kept, F.col(lost) - own)), F.lit(0)).cast("long").alias(f"{kept}_{lost}_copies"))
        counts.append(F.count_if(shared).alias(f"{kept}_{lost}_shared"))
    rows = [
        F.struct(
            F.lit(kept).alias("kept_feed"),
            F.lit(lost).alias("discarded_feed"),
            F.col(f"{kept}_{lost}_copies").alias("copies"),
            F.col(f"{kept}_{lost}_shared").alias("shared_keys"),
        )
        for kept, lost in pairs
    ]
    return per_key.agg(*counts).select(F.inline(F.array(*rows)))


def fare_quartiles_by_route(trips: DataFrame, bin_width: float = 0.1) -> DataFrame:
    """Exact first and third quartile of ``fare_per_mile`` per route: the values at positions
    ceil(n / 4) and ceil(3n / 4) in ascending order, as ``q1`` and ``q3``, with ``route_trips`` = n.

    Counts per bin of values tell which bin holds each quartile, and only that bin is
    ranked, so no task has to sort all trips of a busy route.
    """
    values = trips.groupBy(*ROUTE, "fare_per_mile").agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col("fare_per_mile") / bin_width))
    route = Window.partitionBy(*ROUTE)
    bins = values.groupBy(*ROUTE, "bin").agg(F.sum("n").alias("n"))
    bins = bins.select("*", F.sum("n").over(route).alias("route_trips"), F.sum("n").over(route.orderBy("bin")).alias("upto"))
    positions = F.array(*[F.struct(F.lit(k).alias("quarter"), F.expr(f"({k} * route_trips + 3) div 4").alias("position")) for k in (1, 3)])
    wanted = bins.select("*", F.inline(positions)).where((F.col("position") <= F.col("upto")) & (F.col("position") > F.col("upto") - F.col("n")))
    wanted = wanted.select(*[F.col(c).alias(f"_{c}") for c in (*ROUTE, "bin")], "route_trips", "quarter", (F.col("position") - F.col("upto") + F.col("n")).alias("place"))
    same_bin = (F.col("bin") == F.col("_bin")) & _same_route("_")
    ranked = values.join(wanted, same_bin).withColumn("rank", F.sum("n").over(Window.partitionBy(*ROUTE, "quarter").orderBy("fare_per_mile")))
    quartile = {k: F.min(F.when((F.col("quarter") == k) & (F.col("rank") >= F.col("place")), F.col("fare_per_mile"))) for k in (1, 3)}
    return ranked.groupBy(*ROUTE).agg(quartile[1].alias("q1"), quartile[3].alias("q3"), F.max("route_trips").alias("route_trips"))


def _same_route(prefix: str) -> F.Column:
    pickup, dropoff = (F.col(c).eqNullSafe(F.col(prefix + c)) for c in ROUTE)
    return pickup & dropoff


def fare_outliers_by_route(metered_cleans: Sequence[DataFrame], reach: float = 3.0) -> DataFrame:
    """Metered trips whose fare per mile lies more than ``reach`` interquartile ranges outside
    the quartiles of their route (pickup zone to dropoff zone; NULL counts as a zone).

    Trips without a positive distance, or whose fare per mile is no finite number, take no part.
    """
    rate = F.col("fare_amount") / F.col("trip_distance")
    trips = union_feeds(metered_cleans).where(F.col("trip_distance") > 0).withColumn("fare_per_mile", rate).where(F.abs("fare_per_mile") < float("inf"))
    spread = F.col("q3") - F.col("q1")
    limits = fare_quartiles_by_route(trips).select(
        *[F.col(c).alias(f"_{c}") for c in ROUTE],
        (F.col("q1") - reach * spread).alias("low"),
        (F.col("q3") + reach * spread).alias("high"),
        "route_trips",
    )
    outside = (F.col("fare_per_mile") < F.col("low")) | (F.col("fare_per_mile") > F.col("high"))
    return trips.join(limits, _same_route("_") & outside).select(
        "trip_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE,
        "ratecode_id",
        "trip_distance",
        "fare_amount",
        "fare_per_mile",
        "low",
        "high",
        "route_trips",
    )


def zone_history_gaps(feed: DataFrame, zones: DataFrame, full_share: float = 0.5) -> DataFrame:
    """Zone ids that a full snapshot leaves out though an earlier one lists them, with the
    landing times of the snapshots that list them last before and first after it.

    A snapshot is full if it lists at least ``full_share`` of the ids known by then; others
    are corrections. Full snapshots are numbered, so an id's gap between two listings is a
    range of numbers, and only snapshots in it are looked up.
    """
    listed = feed.select(F.struct(F.col(INGESTION).alias("file_time"), "file_name").alias("snapshot"), "location_id").distinct()
    new = listed.groupBy("location_id").agg(F.min("snapshot").alias("snapshot")).groupBy("snapshot").agg(F.count("*").alias("new"))
    # One row per snapshot file: the two windows over all of them are small.
    order = Window.orderBy("snapshot")
    sizes = listed.groupBy("snapshot").agg(F.count("*").alias("ids")).join(new, "snapshot", "left")
    full = sizes.select("snapshot", (F.col("ids") >= full_share * F.sum(F.coalesce("new", F.lit(0))).over(order)).alias("full"))
    numbered = full.select("snapshot", "full", F.count_if("full").over(order).alias("number"))
    by_id = Window.partitionBy("location_id").orderBy("snapshot")
    listings = listed.join(numbered, "snapshot").select(
        "location_id",
        F.col("snapshot.file_time").alias("last_listed"),
        F.lead("snapshot.file_time").over(by_id).alias("next_listed"),
        (F.col("number") + 1).alias("from"),
        F.lead(F.col("number") - F.col("full").cast("int")).over(by_id).alias("to"),
    )
    last = numbered.agg(F.max("number").alias("last"))
    gaps = listings.join(F.broadcast(last)).withColumn("to", F.coalesce("to", "last")).where("from <= to")
    gaps = gaps.select("location_id", "last_listed", "next_listed", F.explode(F.sequence("from", "to")).alias("number"))
    found = gaps.join(numbered.where("full").select("snapshot.*", "number"), "number")
    labelled = lookup_join(found, zones, "location_id", columns={"borough": "borough", "zone": "zone"}, broadcast_max_rows=None)
    return labelled.select("file_name", "file_time", "location_id", "borough", "zone", "last_listed", "next_listed")
