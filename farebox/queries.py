"""Ready-made jobs: each takes a session and a source folder and returns its result.

The source folder holds the landed tables as Parquet (see ``farebox.plans.replay``).
Batch jobs replay the pipeline over one load of the folder; the landing, refresh and
streaming jobs run Structured Streaming with checkpoints in a fresh folder under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import analytics, estimates, gold, models, monitor, review, users
from farebox.plans.audit import audit_warehouse
from farebox.plans.refresh import (
    Landing,
    Warehouse,
    clean,
    current_warehouse,
    land,
    read_fact,
    read_trip_summary,
    read_unified,
    rebuild_warehouse,
    reclean_warehouse,
    refresh,
)
from farebox.plans.replay import FHV, GREEN, YELLOW, Replay, landing_glob, table_path
from farebox.plans.silver import feed_quality, union_feeds
from farebox.plans.taxi import Feed
from farebox.session import new_run_dir, use_wall_clock
from farebox.sources.landing import land_trip_files
from farebox.sources.tables import read_rebuilt
from farebox.streaming.jobs import read_hourly_pickups, run_hourly_pickups, run_running_totals, run_trip_zone_labels
from farebox.streaming.users import read_user_history, run_user_changes


def _replay(spark: SparkSession, folder: str) -> Replay:
    use_wall_clock(spark)
    return Replay(spark, folder)


# ---------------------------------------------------------------- silver


def clean_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips in the common trip schema that pass the metered rules."""
    return _replay(spark, folder).clean(YELLOW)


def clean_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips in the common trip schema that pass the metered rules."""
    return _replay(spark, folder).clean(GREEN)


def clean_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips in the common trip schema with a dropoff after pickup."""
    return _replay(spark, folder).clean(FHV)


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trips the cleaning rules drop, with the first rule each fails."""
    r = _replay(spark, folder)
    return union_feeds([r.rejected(f) for f in (YELLOW, GREEN, FHV)])


def unified_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One trip per (vendor, pickup, dropoff, pickup zone) across the clean feeds."""
    return _replay(spark, folder).unified


def duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips discarded by deduplication: all rows of a key but its survivor."""
    return _replay(spark, folder).duplicates


def feed_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows landed, rejected per rule, clean, and kept after deduplication."""
    r = _replay(spark, folder)
    return feed_quality(r.bronzes, r.unified)


# ---------------------------------------------------------------- gold


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact: date key, vendor, zone and rate keys and four measures per trip."""
    return _replay(spark, folder).fact


def dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor codes of the unified trips with company names."""
    return _replay(spark, folder).dim_vendor


def dim_ratecode(spark: SparkSession, folder: str) -> DataFrame:
    """Rate codes of the unified trips with descriptions."""
    return _replay(spark, folder).dim_ratecode


def dim_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days with pickups: date key, day, month, year and weekday."""
    return _replay(spark, folder).dim_datetime


def land_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone snapshot line as written, stamped with its file's landing time."""
    return _replay(spark, folder).zone_lines


def zone_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lines with a valid integer id, as a change feed."""
    return _replay(spark, folder).zone_feed


def zone_lookup_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lines without a valid id, and lines in conflict within one file."""
    return gold.zone_lookup_rejects(_replay(spark, folder).zone_lines)


def dim_location_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Current attributes of each zone id (Type 1, NULL updates ignored)."""
    return _replay(spark, folder).zones


def dim_location_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of each zone id (Type 2)."""
    return _replay(spark, folder).zone_history


def current_zone_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every zone id."""
    return gold.current_zone_versions(_replay(spark, folder).zone_history)


def zone_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone id's version valid at 2024-08-15 00:00:00."""
    return gold.zone_as_of(_replay(spark, folder).zone_history)


def zone_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone id: versions, first and latest start, current zone name."""
    return gold.zone_version_counts(_replay(spark, folder).zone_history)


def zone_changes_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone snapshot: ids it inserted, changed or left unchanged."""
    r = _replay(spark, folder)
    return gold.zone_changes_per_file(r.zone_feed, r.zone_history)


def trips_with_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips labelled with current pickup and dropoff borough and zone."""
    r = _replay(spark, folder)
    return gold.trips_with_zone_names(r.fact, r.zones)


def trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips with vendor name, rate description, date parts and zone labels."""
    r = _replay(spark, folder)
    return gold.trips_enriched(r.fact, r.zones)


def unplaced_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events left out of the user status tables: those without a user or a time."""
    return users.unplaced_events(_replay(spark, folder).raw("events"))


def user_status_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known status and tier per user from the event change feed."""
    return users.user_status_scd1(users.user_change_feed(_replay(spark, folder).raw("events")))


def user_status_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of each user's status and tier."""
    return users.user_status_scd2(users.user_change_feed(_replay(spark, folder).raw("events")))


# ---------------------------------------------------------------- dashboard


def total_trips_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total trips and fare revenue over the fact."""
    return analytics.total_trips_revenue(_replay(spark, folder).fact)


def revenue_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and fare revenue per vendor, with the vendor name."""
    return analytics.revenue_by_vendor(_replay(spark, folder).fact)


def trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup month, in time order."""
    return analytics.trips_by_month(_replay(spark, folder).fact)


def top_pickup_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pickup boroughs with most trips."""
    r = _replay(spark, folder)
    return analytics.top_pickup_boroughs(r.fact, r.zones)


def busiest_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per weekday, busiest first."""
    return analytics.busiest_weekday(_replay(spark, folder).fact)


def ratecode_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per rate code, with its description."""
    return analytics.ratecode_distribution(_replay(spark, folder).fact)


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent pickup-to-dropoff zone name pairs."""
    r = _replay(spark, folder)
    return analytics.top_routes(r.fact, r.zones)


# ---------------------------------------------------------------- other analytics


def revenue_by_pickup_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fare revenue and average fare per pickup borough."""
    r = _replay(spark, folder)
    return analytics.revenue_by_pickup_borough(r.fact, r.zones)


def trips_by_month_and_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and fare revenue per pickup month and feed."""
    return analytics.trips_by_month_and_feed(_replay(spark, folder).unified)


def trips_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup hour, weekends apart from weekdays."""
    return analytics.trips_by_hour_of_day(_replay(spark, folder).unified)


def daily_trips_and_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fare revenue and distance per pickup date."""
    return analytics.daily_trips_and_revenue(_replay(spark, folder).unified)


def running_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips and revenue with running sums within each year."""
    return analytics.running_daily_revenue(analytics.daily_trips_and_revenue(_replay(spark, folder).unified))


def top_dropoff_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten dropoff zones with most trips."""
    r = _replay(spark, folder)
    return analytics.top_dropoff_zones(r.fact, r.zones)


def airport_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of metered trips on an airport rate code."""
    return analytics.airport_trip_share(_replay(spark, folder).unified)


def fare_per_mile_by_ratecode(spark: SparkSession, folder: str) -> DataFrame:
    """Fare per mile per rate code over trips with a positive distance."""
    return analytics.fare_per_mile_by_ratecode(_replay(spark, folder).fact)


def trip_duration_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean, shortest and longest duration per feed (clean trips)."""
    return analytics.trip_duration_by_feed(_replay(spark, folder).cleans)


def passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and shares per passenger count over metered trips."""
    return analytics.passenger_count_distribution(_replay(spark, folder).fact)


def route_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty zone-id pairs with the highest fare revenue."""
    return analytics.route_revenue(_replay(spark, folder).fact)


def cross_borough_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup borough, the share of trips ending in another borough."""
    r = _replay(spark, folder)
    return analytics.cross_borough_share(r.fact, r.zones)


def trips_by_zone_version(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone name valid when each trip started."""
    r = _replay(spark, folder)
    return analytics.trips_by_zone_version(r.unified, r.zone_history)


def vendor_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's share of the month's metered trips."""
    return analytics.vendor_share_by_month(_replay(spark, folder).fact)


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and mean distance on weekends against weekdays."""
    return analytics.weekend_vs_weekday(_replay(spark, folder).fact)


def late_dated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips picked up outside 2024-2025, per pickup year."""
    return analytics.late_dated_trips(_replay(spark, folder).unified)


def monthly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Fare revenue per month and its change from the previous month."""
    return analytics.monthly_revenue_change(_replay(spark, folder).fact)


def top_zones_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest pickup zones of each borough."""
    r = _replay(spark, folder)
    return analytics.top_zones_per_borough(r.fact, r.zones)


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per vendor or rate code without a known label."""
    return analytics.unmatched_codes(_replay(spark, folder).fact)


def orphan_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids used by trips that the zone dimension lacks."""
    r = _replay(spark, folder)
    return analytics.orphan_zone_ids(r.fact, r.zones)


def fhv_base_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly for-hire trips and shared-ride share per dispatching base."""
    return analytics.fhv_base_activity(_replay(spark, folder).raw("fhv"))


# ---------------------------------------------------------------- estimates and models


def approx_fare_quantiles_by_ratecode(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fare median, 90th and 99th percentile per rate code."""
    return estimates.approx_fare_quantiles_by_ratecode(_replay(spark, folder).metered_cleans)


def approx_duration_quantiles_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup borough."""
    r = _replay(spark, folder)
    return estimates.approx_duration_quantiles_by_borough(r.cleans, r.zones)


def approx_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup month, the zones with at least 1% of the month's trips."""
    return estimates.approx_top_pickup_zones(_replay(spark, folder).unified)


def approx_distinct_routes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct zone pairs per pickup date."""
    return estimates.approx_distinct_routes_per_day(_replay(spark, folder).cleans)


def fare_from_distance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fare-from-distance fit per rate code."""
    return estimates.fare_from_distance_model(_replay(spark, folder).metered_cleans)


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out trips scored by the duration model."""
    return models.trip_duration_model(_replay(spark, folder).unified)


def demand_forecast_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly pickups per zone forecast for the week after the history."""
    return models.demand_forecast_by_zone(_replay(spark, folder).unified)


# ---------------------------------------------------------------- incremental jobs


def _landing(folder: str) -> Landing:
    return Landing(
        yellow=landing_glob(folder, "yellow"),
        green=landing_glob(folder, "green"),
        fhv=landing_glob(folder, "fhv"),
        zone_snapshots=table_path(folder, "zones"),
    )


def _land_one(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    use_wall_clock(spark)
    wh = Warehouse(new_run_dir(spark, f"land-{feed.tag}"))
    land_trip_files(spark, landing_glob(folder, feed.tag), feed.raw, wh.bronze(feed), wh.bronze_checkpoint(feed))
    return spark.read.parquet(wh.bronze(feed))


def land_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's yellow files into a new bronze table and read it."""
    return _land_one(spark, folder, YELLOW)


def land_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's green files into a new bronze table and read it."""
    return _land_one(spark, folder, GREEN)


def land_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's for-hire files into a new bronze table and read it."""
    return _land_one(spark, folder, FHV)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse from the folder's files, then refresh again with nothing
    new (which adds nothing); the fact table."""
    root = new_run_dir(spark, "warehouse")
    refresh(spark, _landing(folder), root)
    wh = refresh(spark, _landing(folder), root)
    return read_fact(spark, wh)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a warehouse, then replace all its tables by a full refresh; the fact table."""
    root = new_run_dir(spark, "warehouse")
    refresh(spark, _landing(folder), root)
    rebuild_warehouse(spark, _landing(folder), root)
    return read_fact(spark, current_warehouse(spark, root))


def reclean_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a warehouse, then ask for a distance above zero of all metered trips stored in it; the
    unified trips that remain."""
    root = new_run_dir(spark, "warehouse")
    refresh(spark, _landing(folder), root)
    return read_unified(spark, reclean_warehouse(spark, root, {"distance": "trip_distance > 0"}))


def refresh_dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse and read the stored dashboard summary per day, vendor and pickup zone."""
    wh = refresh(spark, _landing(folder), new_run_dir(spark, "warehouse"))
    summary = read_trip_summary(spark, wh, ["date_key", "vendor_id", "pickup_location_id"])
    return summary.withColumnRenamed("fare_amount", "revenue")


def apply_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the folder's event files one by one to a new user history and read it."""
    root = new_run_dir(spark, "user-history")
    schema = spark.read.parquet(table_path(folder, "events")).schema
    run_user_changes(spark, landing_glob(folder, "events"), schema, root, max_files_per_batch=1)
    return read_user_history(spark, root)


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse and check that its stored tables agree with each other."""
    return audit_warehouse(spark, refresh(spark, _landing(folder), new_run_dir(spark, "warehouse")))


def streaming_hourly_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse, run the hourly pickups stream and read its counts."""
    wh = refresh(spark, _landing(folder), new_run_dir(spark, "warehouse"))
    out = wh.gold("hourly_pickups")
    run_hourly_pickups(spark, wh.unified, out, wh.checkpoint("hourly_pickups"))
    return read_hourly_pickups(spark, out)


def streaming_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Land and clean the folder's trips (the stages the totals read), then run the
    running-totals stream over the clean tables."""
    use_wall_clock(spark)
    wh = Warehouse(new_run_dir(spark, "warehouse"))
    land(spark, _landing(folder), wh)
    clean(spark, wh)
    out = wh.gold("running_totals")
    run_running_totals(spark, [wh.clean(f) for f in (YELLOW, GREEN, FHV)], out, wh.checkpoint("running_totals"))
    return read_rebuilt(spark, out)


def streaming_trip_zone_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse, run the zone-label stream and read its output."""
    wh = refresh(spark, _landing(folder), new_run_dir(spark, "warehouse"))
    out = wh.gold("trip_zone_labels")
    run_trip_zone_labels(spark, wh.unified, wh.gold("dim_location_scd1"), out, wh.checkpoint("trip_zone_labels"))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- more analytics


def tip_rate_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Tips as a share of fares per month, metered feed and payment type."""
    r = _replay(spark, folder)
    return analytics.tip_rate_by_payment_type([("yellow", r.bronze(YELLOW)), ("green", r.bronze(GREEN))])


def average_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Average speed of metered trips per pickup hour and feed."""
    return analytics.average_speed_by_hour(_replay(spark, folder).unified)


# ---------------------------------------------------------------- data review


def duplicate_copies_by_feed_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Discarded duplicates per feed that kept the trip and feed that lost it."""
    return review.duplicate_copies_by_feed_pair(_replay(spark, folder).cleans)


def fare_outliers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Metered trips with a fare per mile far outside the usual range of their route."""
    return review.fare_outliers_by_route(_replay(spark, folder).metered_cleans)


def zone_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids that full snapshots leave out though earlier ones list them."""
    r = _replay(spark, folder)
    return review.zone_history_gaps(r.zone_feed, r.zones)


# ---------------------------------------------------------------- monitoring


def charge_breakdown_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """What makes up the totals of metered trips per feed and month, and what is left over."""
    r = _replay(spark, folder)
    return monitor.charge_breakdown_by_month({f: r.raw(f.tag) for f in (YELLOW, GREEN)})


def landed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Filled share, range and distinct values of every landed trip column per month."""
    r = _replay(spark, folder)
    return monitor.landed_column_profile({f: r.raw(f.tag) for f in (YELLOW, GREEN, FHV)})


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips under way at one moment of each day."""
    return monitor.peak_trips_under_way(_replay(spark, folder).unified)
