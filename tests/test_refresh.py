"""The incremental refresh over files landing in folders, across several runs."""

from __future__ import annotations

import glob
import os
import re
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.plans.refresh import Landing, Warehouse, clean, land, refresh
from farebox.plans.taxi import FEEDS, YELLOW_RAW
from farebox.session import write_prunable_times
from farebox.sources.tables import read_rebuilt, rebuild_table
from tests.golden import raw_trips

ZONE_HEADER = "LocationID,Borough,Zone,service_zone\n"


def _land_trips(spark, root: str, load: int) -> None:
    for f in FEEDS:
        raw_trips(spark, f.tag, load).coalesce(1).write.mode("append").parquet(f"{root}/{f.tag}")


def _write_zone_file(root: str, name: str, lines: list[str], mtime: datetime, header: str = ZONE_HEADER) -> None:
    path = f"{root}/zones/{name}"
    with open(path, "w", encoding="utf-8") as out:
        out.write(header + "".join(line + "\n" for line in lines))
    stamp = mtime.timestamp()
    os.utime(path, (stamp, stamp))


def _landing(root: str) -> Landing:
    os.makedirs(f"{root}/zones", exist_ok=True)
    for f in FEEDS:
        os.makedirs(f"{root}/{f.tag}", exist_ok=True)
    return Landing(yellow=f"{root}/yellow", green=f"{root}/green", fhv=f"{root}/fhv", zone_csv=f"{root}/zones")


def _counts(spark, wh: Warehouse) -> dict[str, int]:
    return {
        "bronze": sum(spark.read.parquet(wh.bronze(f)).count() for f in FEEDS),
        "clean": sum(spark.read.parquet(wh.clean(f)).count() for f in FEEDS),
        "unified": spark.read.parquet(wh.unified).count(),
        "fact": spark.read.parquet(wh.fact).count(),
        "versions": read_rebuilt(spark, wh.gold("dim_location_scd2")).count(),
        "zone_lines": spark.read.parquet(wh.zone_log).count(),
    }


def _revenue(spark, wh: Warehouse) -> float:
    return spark.read.parquet(wh.fact).agg({"fare_amount": "sum"}).first()[0]


@pytest.fixture()
def landed(scratch_dir):
    root = f"{scratch_dir}/landing"
    return root, _landing(root)


def test_runs_add_only_new_files(spark, scratch_dir, landed):
    root, landing = landed
    wh_root = f"{scratch_dir}/warehouse"
    _land_trips(spark, root, 1)
    _write_zone_file(root, "zones_a.csv", ["1,North,Harbor,A", "2,Central,Midtown,A", "3,South,Docks,"], datetime(2025, 1, 1))
    wh = refresh(spark, landing, wh_root)
    first = _counts(spark, wh)
    assert first["fact"] == 5 and _revenue(spark, wh) == 60.0
    assert first["versions"] == 3

    _land_trips(spark, root, 2)
    refresh(spark, landing, wh_root)
    second = _counts(spark, wh)
    assert second["unified"] == second["fact"] == 7
    assert _revenue(spark, wh) == 130.0

    refresh(spark, landing, wh_root)
    assert _counts(spark, wh) == second
    vendors = sorted(r.vendor_id for r in read_rebuilt(spark, wh.gold("dim_vendor")).collect())
    assert vendors == [1, 2, 6, 7, 9]
    dates = sorted(r.date_key for r in read_rebuilt(spark, wh.gold("dim_datetime")).collect())
    assert dates == [20241231, 20250115, 20250117, 20250131, 20250203]
    assert sorted(r.ratecode_id for r in read_rebuilt(spark, wh.gold("dim_ratecode")).collect()) == [1, 2, 99]
    # The later green copy of the first yellow trip, and one of two for-hire trips that
    # differ only in destination.
    dups = sorted(r.trip_type for r in spark.read.parquet(wh.duplicates).collect())
    assert dups == ["fhv", "green"]


def test_stop_between_stages_then_rerun(spark, scratch_dir, landed):
    root, landing = landed
    _land_trips(spark, root, 1)
    _land_trips(spark, root, 2)
    _write_zone_file(root, "zones_a.csv", ["1,North,Harbor,A"], datetime(2025, 1, 1))
    interrupted = Warehouse(f"{scratch_dir}/interrupted")
    land(spark, landing, interrupted)
    clean(spark, interrupted)
    refresh(spark, landing, interrupted.root)
    straight = refresh(spark, landing, f"{scratch_dir}/straight")
    assert _counts(spark, interrupted) == _counts(spark, straight)


def test_old_file_is_read_and_rewritten_file_is_not(spark, scratch_dir, landed):
    root, landing = landed
    wh_root = f"{scratch_dir}/warehouse"
    _land_trips(spark, root, 1)
    wh = refresh(spark, landing, wh_root)
    before = spark.read.parquet(wh.bronze(FEEDS[0])).count()
    # A new file landing with a modification time a month in the past is still new.
    raw_trips(spark, "yellow", 2).coalesce(1).write.mode("append").parquet(f"{root}/yellow")
    newest = max(glob.glob(f"{root}/yellow/*.parquet"), key=os.path.getmtime)
    month_ago = time.time() - 31 * 86400
    os.utime(newest, (month_ago, month_ago))
    refresh(spark, landing, wh_root)
    after = spark.read.parquet(wh.bronze(FEEDS[0])).count()
    assert after == before + 1
    # Rewriting a file that was already read does not read it again.
    os.utime(newest, None)
    refresh(spark, landing, wh_root)
    assert spark.read.parquet(wh.bronze(FEEDS[0])).count() == after


def test_rewritten_zone_file_applies_its_changes(spark, scratch_dir, landed):
    root, landing = landed
    wh_root = f"{scratch_dir}/warehouse"
    _write_zone_file(root, "zones.csv", ["1,North,Harbor,A", "007,South,Docks,B"], datetime(2025, 1, 1))
    wh = refresh(spark, landing, wh_root)
    _write_zone_file(root, "zones.csv", ["1,North,Harbor Point,A", "7,South,Docks,B"], datetime(2025, 2, 1))
    refresh(spark, landing, wh_root)
    current = {r.location_id: r.zone for r in read_rebuilt(spark, wh.gold("dim_location_scd1")).collect()}
    assert current == {1: "Harbor Point", 7: "Docks"}
    assert read_rebuilt(spark, wh.gold("dim_location_scd2")).count() == 3
    # A zone missing from a later file stays current.
    _write_zone_file(root, "zones_later.csv", ["1,North,Harbor Point,A"], datetime(2025, 3, 1))
    refresh(spark, landing, wh_root)
    assert read_rebuilt(spark, wh.gold("dim_location_scd1")).count() == 2


def test_two_zone_files_at_one_time_leave_no_zero_length_version(spark, scratch_dir, landed):
    root, landing = landed
    when = datetime(2025, 1, 1)
    _write_zone_file(root, "zones_a.csv", ["1,North,Harbor,A"], when)
    _write_zone_file(root, "zones_b.csv", ["1,North,Harbor East,A"], when)
    wh = refresh(spark, landing, f"{scratch_dir}/warehouse")
    history = read_rebuilt(spark, wh.gold("dim_location_scd2")).collect()
    assert [(r.zone, r["__END_AT"]) for r in history] == [("Harbor East", None)]


def test_zone_file_with_reordered_columns_fails(spark, scratch_dir, landed):
    root, landing = landed
    _write_zone_file(root, "zones.csv", ["North,1,Harbor,A"], datetime(2025, 1, 1), header="Borough,LocationID,Zone,service_zone\n")
    with pytest.raises(Exception):
        refresh(spark, landing, f"{scratch_dir}/warehouse")


def test_wall_clock_times_survive_daylight_saving(spark, scratch_dir, landed):
    root, landing = landed
    # 02:30 does not exist on the wall clock of New York that day (clocks jump to 03:00).
    pickup, dropoff = datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 10)
    money = {"fare_amount": 10.0, "total_amount": 12.0}
    values = {"VendorID": 1, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff, "trip_distance": 1.0, **money}
    row = tuple(values.get(name) for name in YELLOW_RAW.fieldNames())
    spark.createDataFrame([row], YELLOW_RAW).write.parquet(f"{root}/yellow/dst")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    wh = refresh(spark, Landing(yellow=f"{root}/yellow/dst", green=f"{root}/green", fhv=f"{root}/fhv"), f"{scratch_dir}/warehouse")
    kept = spark.read.parquet(wh.clean(FEEDS[0])).collect()
    assert len(kept) == 1 and kept[0].pickup_datetime == datetime(2025, 3, 9, 2, 30)


def test_replayed_merge_batch_does_not_double(spark, scratch_dir):
    from farebox.plans import silver
    from farebox.plans.refresh import build_trip_dimensions, merge_batch, read_fact, read_unified
    from tests.golden import bronze_trips

    wh = Warehouse(f"{scratch_dir}/warehouse")
    batch = silver.union_feeds([silver.clean_trips(bronze_trips(spark, f.tag), f) for f in FEEDS])
    merge_batch(spark, wh, batch, 0)
    merge_batch(spark, wh, batch, 0)  # the same micro-batch run again after a stop
    assert read_unified(spark, wh).count() == read_fact(spark, wh).count() == 7
    merge_batch(spark, wh, batch, 1)  # every key was merged before: nothing is added
    assert read_unified(spark, wh).count() == 7
    merge_batch(spark, wh, batch.limit(0), 2)  # an empty batch writes nothing
    assert read_unified(spark, wh).count() == 7
    build_trip_dimensions(spark, wh)
    assert read_rebuilt(spark, wh.gold("dim_vendor")).count() == 5


def _trips(spark, rows):
    """Made-up trips: minute of pickup, zone, fare."""
    from farebox.plans.taxi import TRIP

    start = datetime(2025, 1, 31, 23, 30)
    made = [(1, start + timedelta(minutes=m), start + timedelta(minutes=m + 9), z, 4, 1, 2.0, fare, fare, start, 1, "yellow") for m, z, fare in rows]
    return spark.createDataFrame(made, TRIP)


@pytest.mark.parametrize("crowded_from", [5_000_000, 10])
def test_merge_keeps_the_first_row_of_each_key_and_lists_all_others(spark, scratch_dir, monkeypatch, crowded_from):
    from farebox.plans import refresh as plans
    from farebox.plans import silver

    monkeypatch.setattr(plans, "CROWDED_DAY", crowded_from)
    wh = Warehouse(f"{scratch_dir}/warehouse")
    first = _trips(spark, [(m, m % 3 or None, 5.0) for m in range(60)] + [(7, 1, 3.0)] * 30 + [(8, 2, 5.0)] * 4)
    second = _trips(spark, [(7, 1, 1.0)] * 3 + [(0, None, 9.0), (99, 1, 2.0), (99, 1, 2.0)])
    for number, batch in enumerate([first, second]):
        plans.merge_batch(spark, wh, batch, number)
    new = second.where("fare_amount = 2")
    sorted_rows = lambda df: sorted(df.collect(), key=repr)
    assert sorted_rows(plans.read_unified(spark, wh)) == sorted_rows(silver.unify_trips([first]).union(new.limit(1)))
    lost = silver.duplicate_trips([first]).union(second.where("fare_amount <> 2")).union(new.limit(1))
    assert sorted_rows(plans.read_duplicates(spark, wh)) == sorted_rows(lost)
    assert plans.read_fact(spark, wh).count() == plans.read_trip_summary(spark, wh).agg({"trips": "sum"}).first()[0] == 61


def test_merged_trips_cross_the_network_once(spark, scratch_dir, monkeypatch):
    from farebox.plans import refresh as plans

    plans_written = []
    write = plans._write_batch

    def noted(df, path, *args, **options):
        plan = (df if options.get("dealt") else df.hint("rebalance"))._jdf.queryExecution().executedPlan().toString()
        plans_written.append((os.path.basename(path), plan.split("InMemoryRelation")[0].count("Exchange")))
        write(df, path, *args, **options)

    monkeypatch.setattr(plans, "_write_batch", noted)
    plans.merge_batch(spark, Warehouse(f"{scratch_dir}/warehouse"), _trips(spark, [(m, 1, 5.0) for m in range(60)]), 0)
    exchanges = dict(plans_written)
    assert [exchanges[name] for name in ("unified_trips", "fact_trips", "trip_summary")] == [0, 0, 0]


def test_merges_sort_trips_by_pickup_time_first(spark, scratch_dir):
    from farebox.plans import refresh as plans

    ranked = plans._rank_batch(spark, Warehouse(f"{scratch_dir}/warehouse"), _trips(spark, [(m, 1, 5.0) for m in range(60)]), 0)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Sort \[(\w+)", plan) == ["pickup_datetime"]
    assert plan.count("Exchange") == 1


def test_small_merge_batches_give_the_same_tables(spark, scratch_dir, landed):
    root, landing = landed
    for load in (1, 2):
        _land_trips(spark, root, load)
    _write_zone_file(root, "zones_a.csv", ["1,North,Harbor,A"], datetime(2025, 1, 1))
    one_by_one = refresh(spark, landing, f"{scratch_dir}/small", max_files_per_batch=1)
    together = refresh(spark, landing, f"{scratch_dir}/large")
    assert _counts(spark, one_by_one) == _counts(spark, together)
    keys = "vendor_id, date_key, pickup_location_id"
    assert sorted(spark.read.parquet(one_by_one.fact).selectExpr(keys.split(", ")).collect(), key=repr) == sorted(
        spark.read.parquet(together.fact).selectExpr(keys.split(", ")).collect(), key=repr
    )


def test_merge_reads_only_the_touched_months(spark, scratch_dir, capsys):
    from farebox.plans import silver
    from farebox.plans.refresh import merge_batch, merged_keys
    from tests.golden import bronze_trips

    wh = Warehouse(f"{scratch_dir}/warehouse")
    merge_batch(spark, wh, silver.union_feeds([silver.clean_trips(bronze_trips(spark, f.tag), f) for f in FEEDS]), 0)
    seen = merged_keys(spark, wh, [202501], 1)
    assert seen.count() == 5
    seen.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "202501" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "fare_amount" not in scan and "pickup_datetime" in scan


def test_a_stray_trip_reads_only_keys_around_its_pickup_time(spark, scratch_dir, capsys):
    from farebox.plans.refresh import merge_batch, merged_keys, read_duplicates, read_unified
    from farebox.plans.taxi import TRIP

    wh = Warehouse(f"{scratch_dir}/warehouse")
    write_prunable_times(spark)
    columns = {"vendor_id": F.col("id") % 3, "pickup_datetime": F.timestamp_seconds(1735689600 + F.pmod(F.col("id") * 7919, F.lit(40000)) * 60)}
    trips = spark.range(40000).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIP.fields])
    merge_batch(spark, wh, trips, 0)
    for file in glob.glob(f"{wh.unified}/*/*/*.parquet"):
        times = pq.read_table(file, columns=["pickup_datetime"], partitioning=None)["pickup_datetime"].to_pylist()
        assert times == sorted(times)
        assert pq.read_metadata(file).row_group(0).column(TRIP.names.index("pickup_datetime")).statistics.has_min_max
    merge_batch(spark, wh, trips.where("id IN (5, 6)"), 1)
    assert (read_unified(spark, wh).count(), read_duplicates(spark, wh).count()) == (40000, 2)

    moment = 1735689600 * 1_000_000
    seen = merged_keys(spark, wh, [202501], 1, [(moment, moment + 60_000_000)])
    assert seen.count() == 2
    seen.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(pickup_datetime,2025-01-01" in pushed and "LessThanOrEqual(pickup_datetime,2025-01-01" in pushed


def test_changed_label_reaches_codes_merged_before(spark, scratch_dir, landed, monkeypatch):
    from farebox.plans import gold

    root, landing = landed
    _land_trips(spark, root, 1)
    wh = refresh(spark, landing, f"{scratch_dir}/warehouse")
    monkeypatch.setitem(gold.VENDOR_NAMES, 6, "Renamed")
    refresh(spark, landing, f"{scratch_dir}/warehouse")
    names = {r.vendor_id: r.vendor_name for r in read_rebuilt(spark, wh.gold("dim_vendor")).collect()}
    assert names[6] == "Renamed" and names[9] == "Unknown"


def test_full_refresh_replaces_the_tables_once_complete(spark, scratch_dir, landed, monkeypatch):
    from farebox.plans import refresh as plan

    root, landing = landed
    wh_root = f"{scratch_dir}/warehouse"
    _land_trips(spark, root, 1)
    first = refresh(spark, landing, wh_root)
    before = _counts(spark, first)
    _land_trips(spark, root, 2)

    # Stopped before its last step, a full refresh changes nothing for readers.
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(plan, "build_zone_dimensions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            plan.rebuild_warehouse(spark, landing, wh_root)
    assert plan.current_warehouse(spark, wh_root).root == first.root
    assert _counts(spark, first) == before

    for _ in range(2):
        built = plan.rebuild_warehouse(spark, landing, wh_root)
        assert plan.current_warehouse(spark, wh_root).root == built.root != first.root
        assert _counts(spark, built)["fact"] == 7
    # Later refreshes carry on from the new tables.
    assert refresh(spark, landing, wh_root).root == built.root
    assert _counts(spark, built)["fact"] == 7


def test_streams_count_a_replayed_merge_batch_once(spark, scratch_dir):
    from farebox.plans import silver
    from farebox.plans.refresh import build_zone_dimensions, merge_batch
    from farebox.sources.landing import append_new_snapshots
    from farebox.plans import gold
    from farebox.streaming.jobs import read_hourly_pickups, run_hourly_pickups, run_trip_zone_labels
    from tests.golden import bronze_trips, zone_snapshots

    wh = Warehouse(f"{scratch_dir}/warehouse")
    append_new_snapshots(spark, gold.zone_lines_from_snapshots(zone_snapshots(spark)), wh.zone_log)
    build_zone_dimensions(spark, wh)
    batch = silver.union_feeds([silver.clean_trips(bronze_trips(spark, f.tag), f) for f in FEEDS])
    pickups, labels = wh.gold("hourly_pickups"), wh.gold("trip_zone_labels")
    for _ in range(2):
        merge_batch(spark, wh, batch, 0)  # the second time, the same batch run again after a stop
        run_hourly_pickups(spark, wh.unified, pickups, wh.checkpoint("pickups"))
        run_trip_zone_labels(spark, wh.unified, wh.gold("dim_location_scd1"), labels, wh.checkpoint("labels"))
        assert read_hourly_pickups(spark, pickups).agg({"trips": "sum"}).first()[0] == 7
        assert spark.read.parquet(labels).count() == 7


def test_rebuilt_table_starts_empty(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    for expected in (0, 2, 1):
        rebuild_table(rows.limit(expected), path)
        assert read_rebuilt(spark, path).columns == ["id", "name"]
        assert read_rebuilt(spark, path).count() == expected


def test_readers_of_a_rebuilt_table_keep_its_old_rows_until_the_new_ones_are_complete(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    with pytest.raises(FileNotFoundError):
        read_rebuilt(spark, path)
    rebuild_table(spark.range(5), path)
    reader = read_rebuilt(spark, path)
    fails = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        rebuild_table(reader.select(fails.alias("id")), path)
    assert read_rebuilt(spark, path).count() == 5
    rebuild_table(reader.where("id < 2"), path)
    assert (reader.count(), read_rebuilt(spark, path).count()) == (5, 2)


def test_dashboards_from_the_stored_summary_equal_those_from_the_fact(spark, scratch_dir, landed):
    from farebox.plans import analytics
    from farebox.plans.refresh import merge_batch, read_fact, read_trip_summary

    root, landing = landed
    _write_zone_file(root, "zones.csv", ["1,North,Harbor,A", "2,Central,Midtown,A"], datetime(2025, 1, 1))
    for load in (1, 2):
        _land_trips(spark, root, load)
        wh = refresh(spark, landing, f"{scratch_dir}/warehouse")
    # The last merged batch run again after a stop.
    merge_batch(spark, wh, spark.read.parquet(wh.unified).where("batch_id = 1").drop("batch_id", "pickup_month"), 1)
    fact, summary = read_fact(spark, wh), read_trip_summary(spark, wh)
    zones = read_rebuilt(spark, wh.gold("dim_location_scd1"))
    for dashboard in (analytics.total_trips_revenue, analytics.revenue_by_vendor, analytics.trips_by_month, analytics.busiest_weekday, analytics.ratecode_distribution):
        assert sorted(dashboard(summary).collect(), key=repr) == sorted(dashboard(fact).collect(), key=repr)
    for dashboard in (analytics.top_pickup_boroughs, analytics.top_routes):
        assert dashboard(summary, zones).collect() == dashboard(fact, zones).collect()


def test_audit_counts_a_lost_fact_row_and_an_unknown_key(spark, scratch_dir, landed):
    from farebox.plans.audit import audit_warehouse
    from farebox.plans.refresh import read_fact

    root, landing = landed
    _land_trips(spark, root, 1)
    _write_zone_file(root, "zones.csv", ["1,North,Harbor,A", "2,Central,Midtown,A"], datetime(2025, 1, 1))
    _write_zone_file(root, "zones_later.csv", ["1,North,Old Harbor,A"], datetime(2025, 2, 1))
    wh = refresh(spark, landing, f"{scratch_dir}/warehouse")

    def audit():
        return {r.check_name: (r.checked, r.violations) for r in audit_warehouse(spark, wh).collect()}

    expected = {"landed": (11, 0), "trip_key": (5, 0), "fact": (5, 0), "vendor": (5, 0), "ratecode": (5, 0), "date": (5, 0), "zone_history": (2, 0), "zone_current": (2, 0)}
    assert audit() == expected
    # One fact row less, and its vendor renumbered in another.
    rows = read_fact(spark, wh).orderBy("fare_amount").collect()
    changed = spark.createDataFrame([(77, *rows[-1][1:]), *rows[1:-1]], read_fact(spark, wh).schema)
    wh_fact = f"{scratch_dir}/changed"
    changed.write.parquet(wh_fact)
    broken = type("Broken", (Warehouse,), {"fact": wh_fact})(wh.root)
    found = {r.check_name: r.violations for r in audit_warehouse(spark, broken).collect()}
    assert found == {name: 0 for name in expected} | {"fact": 1, "vendor": 1}


def test_partly_written_zone_snapshot_is_completed(spark, scratch_dir):
    from farebox.plans import gold
    from farebox.sources.landing import append_new_snapshots
    from tests.golden import zone_snapshots

    lines = gold.zone_lines_from_snapshots(zone_snapshots(spark))
    log = f"{scratch_dir}/log"
    # A run that stopped after the first of each snapshot's lines.
    append_new_snapshots(spark, lines.where("LocationID = '1'"), log)
    for _ in range(2):
        append_new_snapshots(spark, lines, log)
        assert sorted(spark.read.parquet(log).drop("snapshot").collect(), key=repr) == sorted(lines.collect(), key=repr)


def test_full_refresh_keeps_versions_of_a_rewritten_zone_file(spark, scratch_dir, landed):
    from farebox.plans.refresh import rebuild_warehouse

    root, landing = landed
    for month, name in ((1, "Harbor"), (2, "Harbor Point")):
        _write_zone_file(root, "zones.csv", [f"1,North,{name},A"], datetime(2025, month, 1))
        refresh(spark, landing, f"{scratch_dir}/warehouse")
    built = rebuild_warehouse(spark, landing, f"{scratch_dir}/warehouse")
    history = read_rebuilt(spark, built.gold("dim_location_scd2")).orderBy("__START_AT").collect()
    assert [r.zone for r in history] == ["Harbor", "Harbor Point"]
