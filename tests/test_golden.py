"""The pipeline on hand-written trips and zone changes with known results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farebox.plans import analytics, gold, silver
from farebox.plans.taxi import FEEDS
from farebox.session import use_wall_clock
from tests.golden import ZONE_CHANGES, ZONE_HISTORY, bronze_trips, zone_snapshots


@pytest.fixture(scope="module")
def star(spark):
    use_wall_clock(spark)
    bronzes = {f.tag: bronze_trips(spark, f.tag) for f in FEEDS}
    cleans = {f.tag: silver.clean_trips(bronzes[f.tag], f) for f in FEEDS}
    unified = silver.unify_trips(list(cleans.values()))
    feed = gold.zone_change_feed(gold.zone_lines_from_snapshots(zone_snapshots(spark)))
    return {
        "bronzes": bronzes,
        "cleans": cleans,
        "unified": unified,
        "fact": gold.fact_trips(unified),
        "vendors": gold.dim_vendor(unified),
        "rates": gold.dim_ratecode(unified),
        "dates": gold.dim_datetime(unified),
        "zones": gold.dim_location_scd1(feed),
        "history": gold.dim_location_scd2(feed),
    }


def _pickups(df):
    return sorted((r.pickup_datetime.isoformat(sep=" "), r.trip_type) for r in df.collect())


def test_clean_feeds_keep_and_drop_by_rule(star):
    kept = {tag: df.count() for tag, df in star["cleans"].items()}
    assert kept == {"yellow": 4, "green": 2, "fhv": 3}
    green = star["cleans"]["green"].where("vendor_id = 6").first()
    assert green.passenger_count == 1  # 1.9 passengers truncate to 1
    assert "store_and_fwd_flag" in star["bronzes"]["yellow"].columns
    assert "store_and_fwd_flag" not in star["cleans"]["yellow"].columns


def test_rejected_rows_name_their_first_failing_rule(star):
    reasons = {}
    for f in FEEDS:
        for row in silver.rejected_trips(star["bronzes"][f.tag], f).collect():
            reasons[(f.tag, row.pickup_datetime.hour)] = row.reason
    assert reasons == {
        ("yellow", 10): "fare",
        ("yellow", 11): "distance",
        ("green", 12): "time",
        ("green", 13): "fare",
        ("fhv", 14): "time",
    }


def test_unified_keeps_one_row_per_trip_key(star):
    unified = star["unified"]
    assert unified.count() == 7
    # The same key from another feed and a later load loses to the first load.
    first = unified.where("pickup_datetime = '2025-01-15 08:00:00'").first()
    assert (first.trip_type, first.fare_amount) == ("yellow", 10.0)
    # Two for-hire trips differing only in destination collapse to one.
    fhv = unified.where("trip_type = 'fhv' AND pickup_datetime = '2025-01-17 13:00:00'").collect()
    assert len(fhv) == 1 and fhv[0].dropoff_location_id == 1


def test_duplicates_are_the_rest(star):
    dups = silver.duplicate_trips(list(star["cleans"].values())).collect()
    assert sorted((d.trip_type, d.dropoff_location_id) for d in dups) == [("fhv", 2), ("green", 3)]


def test_totals_and_dimensions(star):
    total = analytics.total_trips_revenue(star["fact"]).first()
    assert (total.trips, total.revenue) == (7, 130.0)
    vendors = {r.vendor_id: r.vendor_name for r in star["vendors"].collect()}
    assert vendors == {
        1: "Creative Mobile Technologies, LLC",
        2: "Curb Mobility, LLC",
        6: "Myle Technologies Inc",
        7: "Helix",
        9: "Unknown",
    }
    assert {r.ratecode_id: r.rate_description for r in star["rates"].collect()} == {
        1: "Standard rate",
        2: "JFK Airport",
        99: "Unknown",
    }
    assert sorted((r.date_key, r.weekday) for r in star["dates"].collect()) == [
        (20241231, "Tue"),
        (20250115, "Wed"),
        (20250117, "Fri"),
        (20250131, "Fri"),
        (20250203, "Mon"),
    ]


def test_dashboard_queries(star):
    fact = star["fact"]
    by_vendor = {r.vendor_id: (r.trips, r.revenue) for r in analytics.revenue_by_vendor(fact).collect()}
    assert by_vendor == {1: (1, 10.0), 2: (1, 0.0), 6: (1, 30.0), 7: (1, 70.0), 9: (1, 20.0), None: (2, None)}
    months = [(r.year, r.month, r.trips) for r in analytics.trips_by_month(fact).collect()]
    assert months == [(2024, 12, 1), (2025, 1, 5), (2025, 2, 1)]
    weekdays = [(r.weekday, r.trips) for r in analytics.busiest_weekday(fact).collect()]
    assert weekdays == [("Fri", 3), ("Wed", 2), ("Mon", 1), ("Tue", 1)]
    rates = {r.ratecode_id: r.trips for r in analytics.ratecode_distribution(fact).collect()}
    assert rates == {None: 3, 1: 2, 2: 1, 99: 1}
    boroughs = [(r.borough, r.trips) for r in analytics.top_pickup_boroughs(fact, star["zones"]).collect()]
    assert boroughs == [("North", 2), ("South", 2), (None, 2), ("Central", 1)]
    routes = [(r.pickup_zone, r.dropoff_zone, r.trips) for r in analytics.top_routes(fact, star["zones"], 2).collect()]
    assert routes == [("Harbor", "Midtown", 2), (None, "Harbor", 2)]


def test_zone_history(star):
    got = sorted(
        ((r.location_id, r.borough, r.zone, r.service_zone, r["__START_AT"], r["__END_AT"]) for r in star["history"].collect()),
        key=repr,
    )
    expected = sorted(
        ((i, b, z, s, datetime.fromisoformat(a), None if e is None else datetime.fromisoformat(e)) for i, b, z, s, a, e in ZONE_HISTORY),
        key=repr,
    )
    assert got == expected
    current = sorted((r.location_id, r.borough, r.zone, r.service_zone) for r in star["zones"].collect())
    assert current == [(1, "North", "Harbor", "A"), (2, "Central", "Midtown", "A"), (3, "South", "Docks", "B")]


def test_zone_history_without_the_late_file(spark):
    rows = [r for r in ZONE_CHANGES if r[0] != "2025-02-01"]
    history = gold.dim_location_scd2(gold.zone_change_feed(gold.zone_lines_from_snapshots(zone_snapshots(spark, rows))))
    assert history.where("location_id = 1").count() == 1


def test_zone_history_does_not_depend_on_arrival_order(spark):
    forward = gold.dim_location_scd2(gold.zone_change_feed(gold.zone_lines_from_snapshots(zone_snapshots(spark))))
    backward = gold.dim_location_scd2(
        gold.zone_change_feed(gold.zone_lines_from_snapshots(zone_snapshots(spark, list(reversed(ZONE_CHANGES)))))
    )
    assert sorted(map(tuple, forward.collect()), key=repr) == sorted(map(tuple, backward.collect()), key=repr)


def test_zone_ids_parse_with_padding(spark):
    rows = [
        ("2025-01-01", "7", "A", "Seven", "X"),
        ("2025-01-01", "007", "A", "Seven", "X"),
        ("2025-01-01", " 7 ", "A", "Seven", "X"),
        ("2025-01-01", "N/A", "Unknown", "NA", None),
        ("2025-01-01", None, None, "(blank line)", None),
        ("2025-01-01", "  ", None, None, None),
    ]
    lines = gold.zone_lines_from_snapshots(zone_snapshots(spark, rows))
    feed = gold.zone_change_feed(lines)
    assert [r.location_id for r in feed.collect()] == [7, 7, 7]
    assert gold.dim_location_scd1(feed).count() == 1
    rejects = gold.zone_lookup_rejects(lines).collect()
    assert sorted(r.reason for r in rejects) == ["bad_id", "bad_id", "bad_id"]


def test_conflicting_lines_in_one_file_are_flagged(spark):
    rows = [
        ("2025-01-01", "5", "A", "Five", "X"),
        ("2025-01-01", "5", "A", "Five", "X"),
        ("2025-01-01", "005", "B", "Five", "X"),
        ("2025-01-01", "6", "A", "Six", "X"),
        ("2025-01-01", "6", "A", "Six", "X"),
    ]
    rejects = gold.zone_lookup_rejects(gold.zone_lines_from_snapshots(zone_snapshots(spark, rows))).collect()
    assert sorted((r.LocationID, r.reason) for r in rejects) == [("005", "conflict"), ("5", "conflict"), ("5", "conflict")]


def test_daily_series_and_running_sums(star):
    daily = analytics.daily_trips_and_revenue(star["unified"])
    running = {r.pickup_date: (r.cum_trips, r.cum_revenue) for r in analytics.running_daily_revenue(daily).collect()}
    assert running[date(2024, 12, 31)] == (1, 0.0)
    assert running[date(2025, 2, 3)] == (6, 130.0)


def test_as_of_and_current_versions(star):
    at = {r.location_id: r.zone for r in gold.zone_as_of(star["history"], "2025-02-01 00:00:00").collect()}
    assert at == {1: "Old Harbor", 2: "Midtown", 3: "Docks"}
    assert gold.current_zone_versions(star["history"]).count() == 3
    counts = {r.location_id: r.versions for r in gold.zone_version_counts(star["history"]).collect()}
    assert counts == {1: 3, 2: 3, 3: 2}


def test_trips_by_zone_version_uses_the_version_valid_at_pickup(spark):
    history = spark.createDataFrame(
        [(1, "North", "Old", datetime(2025, 1, 1), datetime(2025, 2, 1)), (1, "North", "New", datetime(2025, 2, 1), None)],
        "location_id int, borough string, zone string, __START_AT timestamp, __END_AT timestamp",
    )
    trips = spark.createDataFrame(
        [(1, datetime(2025, 1, 31, 23)), (1, datetime(2025, 2, 1)), (1, datetime(2024, 12, 1)), (None, datetime(2025, 3, 1))],
        "pickup_location_id int, pickup_datetime timestamp",
    )
    got = sorted(
        ((r.pickup_location_id or 0), r.zone or "", r.trips) for r in analytics.trips_by_zone_version(trips, history).collect()
    )
    assert got == [(0, "", 1), (1, "", 1), (1, "New", 1), (1, "Old", 1)]


def test_fact_equals_unified_rows(star):
    assert star["fact"].count() == star["unified"].count()
    keyed = star["unified"].select("vendor_id", F.to_date("pickup_datetime").alias("d"), "pickup_location_id")
    fact_keyed = star["fact"].select(
        "vendor_id", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("d"), "pickup_location_id"
    )
    assert sorted(map(tuple, keyed.collect()), key=repr) == sorted(map(tuple, fact_keyed.collect()), key=repr)


def test_lenient_casts_turn_misfits_into_nulls(spark):
    from farebox.plans.taxi import YELLOW, YELLOW_RAW

    # A made-up row whose pickup zone id does not fit an int.
    values = {
        "VendorID": 1,
        "tpep_pickup_datetime": datetime(2025, 1, 1, 8),
        "tpep_dropoff_datetime": datetime(2025, 1, 1, 9),
        "PULocationID": 2**40,
        "trip_distance": 1.0,
        "fare_amount": 5.0,
        "total_amount": 6.0,
    }
    raw = spark.createDataFrame([tuple(values.get(n) for n in YELLOW_RAW.fieldNames())], YELLOW_RAW)
    bronze = silver.stamp_ingestion(raw, datetime(2025, 2, 1))
    with pytest.raises(Exception):
        silver.clean_trips(bronze, YELLOW).collect()
    assert silver.clean_trips(bronze, YELLOW, lenient=True).first().pickup_location_id is None
