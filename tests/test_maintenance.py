"""Packing small files and replacing corrected trip files, over stops and reruns."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest

from farebox.plans import maintenance
from farebox.plans.audit import audit_warehouse
from farebox.plans.maintenance import compact_trip_tables, replace_trip_file, withdraw_trip_file
from farebox.plans.refresh import Landing, read_bronze, read_clean, read_duplicates, read_fact, read_trip_summary, read_unified, refresh
from farebox.plans.taxi import GREEN_RAW, YELLOW, YELLOW_RAW
from farebox.sources.tables import read_rebuilt


@pytest.fixture()
def landing(scratch_dir):
    for tag in ("yellow", "green", "fhv"):
        os.makedirs(f"{scratch_dir}/{tag}")
    return Landing(*(f"{scratch_dir}/{tag}" for tag in ("yellow", "green", "fhv")))


def _land(spark, folder, name, trips, schema=YELLOW_RAW):
    """One file of (vendor, pickup day, fare) trips; each lasts ten minutes from zone 1 to 2."""
    prefix = "tpep" if schema is YELLOW_RAW else "lpep"
    rows = []
    for vendor, day, fare in trips:
        values = {"VendorID": vendor, f"{prefix}_pickup_datetime": datetime.fromisoformat(f"{day} 10:00:00"), f"{prefix}_dropoff_datetime": datetime.fromisoformat(f"{day} 10:10:00")}
        values |= {"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.0, "fare_amount": fare, "total_amount": fare}
        rows.append(tuple(values.get(c) for c in schema.fieldNames()))
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _fares(rows):
    return Counter((r.vendor_id, r.fare_amount) for r in rows.collect())


def _agree(spark, wh):
    assert {r.check_name: r.violations for r in audit_warehouse(spark, wh).where("checked > 0").collect() if r.violations} == {}
    assert read_trip_summary(spark, wh).agg({"trips": "sum"}).first()[0] == read_fact(spark, wh).count()


@pytest.fixture()
def loaded(spark, scratch_dir, landing):
    june = [(1, "2024-06-03", 10.0), (1, "2024-06-04", 11.0), (2, "2024-06-05", 12.0), (6, "2009-01-01", 13.0)]
    _land(spark, landing.yellow, "june", june)
    landing = Landing(f"{landing.yellow}/*", f"{landing.green}/*", f"{landing.fhv}/*", zone_csv=None)
    _land(spark, landing.green[:-2], "june", [(1, "2024-06-03", 20.0), (2, "2024-06-30", 21.0)], GREEN_RAW)
    _land(spark, landing.fhv[:-2], "none", [], YELLOW_RAW)
    return landing, f"{scratch_dir}/warehouse"


def test_corrected_file_takes_the_old_ones_place(spark, loaded, monkeypatch):
    landing, root = loaded
    wh = refresh(spark, landing, root)
    assert read_unified(spark, wh).count() == 5
    # The correction drops the first and last trip and changes a fare.
    _land(spark, landing.yellow[:-2], "june-corrected", [(1, "2024-06-04", 11.0), (2, "2024-06-05", 99.0)])
    expected = Counter({(1, 20.0): 1, (1, 11.0): 1, (2, 99.0): 1, (2, 21.0): 1})

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("replace_months", "switch_layout", "build_trip_dimensions"):
        with monkeypatch.context() as patched:
            patched.setattr(maintenance, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                replace_trip_file(spark, landing, root, YELLOW, "june")
    for _ in range(2):
        replace_trip_file(spark, landing, root, YELLOW, "june")
        assert _fares(read_unified(spark, wh)) == _fares(read_fact(spark, wh)) == expected
        assert read_bronze(spark, wh, YELLOW).count() == read_clean(spark, wh, YELLOW).count() == 2
        assert read_duplicates(spark, wh).count() == 0
        assert {r.vendor_id for r in read_rebuilt(spark, wh.gold("dim_vendor")).collect()} == {1, 2}
    # Later loads still know the trips that stayed.
    _land(spark, landing.yellow[:-2], "july", [(2, "2024-06-05", 99.0), (7, "2024-07-01", 5.0)])
    refresh(spark, landing, root)
    assert _fares(read_unified(spark, wh)) == expected + Counter({(7, 5.0): 1})


def test_withdrawn_file_stays_out_of_a_full_refresh(spark, loaded):
    from farebox.plans.refresh import rebuild_warehouse

    landing, root = loaded
    wh = refresh(spark, landing, root)
    withdraw_trip_file(spark, wh, YELLOW, "june")
    expected = Counter({(1, 20.0): 1, (2, 21.0): 1})
    assert _fares(read_unified(spark, wh)) == expected
    assert _fares(read_unified(spark, rebuild_warehouse(spark, landing, root))) == expected


def test_packing_keeps_rows_streams_and_later_loads(spark, loaded, monkeypatch):
    from farebox.streaming.jobs import compact_hourly_pickups, read_hourly_pickups, run_hourly_pickups

    landing, root = loaded
    pickups = f"{root}/pickups"
    total = 5
    for load in range(3):
        if load:
            _land(spark, landing.yellow[:-2], f"more-{load}", [(load, f"2024-0{load}-10", 1.0), (load, f"2024-06-1{load}", 2.0)])
            total += 2
        wh = refresh(spark, landing, root)
        run_hourly_pickups(spark, wh.unified, pickups, f"{root}/pickups-progress")
    before = sorted(read_unified(spark, wh).collect(), key=repr)
    facts = sorted(read_fact(spark, wh).collect(), key=repr)
    hourly = sorted(read_hourly_pickups(spark, pickups).collect(), key=repr)

    def stop(*_):
        raise RuntimeError("stopped")

    from farebox.sources import batches

    with monkeypatch.context() as patched:
        patched.setattr(batches, "switch_layout", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            compact_trip_tables(spark, wh)
    first = {r.table_name: r for r in compact_trip_tables(spark, wh).collect()}
    again = {r.table_name: r for r in compact_trip_tables(spark, wh).collect()}
    compact_hourly_pickups(spark, pickups)
    for name in ("unified_trips", "fact_trips"):
        assert first[name].rows == total and first[name].files_after == 1 < first[name].files_before
        assert again[name].files_before == again[name].files_after == 1
    assert sorted(read_unified(spark, wh).collect(), key=repr) == before
    assert sorted(read_fact(spark, wh).collect(), key=repr) == facts
    assert sorted(read_hourly_pickups(spark, pickups).collect(), key=repr) == hourly
    # A repeated trip isn't added again, a new one is; the stream counts only that.
    _land(spark, landing.yellow[:-2], "last", [(1, "2024-01-10", 1.0), (6, "2024-01-11", 3.0)])
    refresh(spark, landing, root)
    run_hourly_pickups(spark, wh.unified, pickups, f"{root}/pickups-progress")
    assert read_unified(spark, wh).count() == read_fact(spark, wh).count() == total + 1
    assert read_hourly_pickups(spark, pickups).agg({"trips": "sum"}).first()[0] == total + 1
    assert compact_trip_tables(spark, wh).where("files_after = 1").count() == 2


def test_changed_rule_reaches_stored_and_later_trips(spark, scratch_dir, monkeypatch):
    from farebox.plans import refresh as plan

    landing = Landing(*(f"{scratch_dir}/landing/{tag}/*" for tag in ("yellow", "green", "fhv")))
    root = f"{scratch_dir}/warehouse"

    def land(name, *trips, schema=YELLOW_RAW):
        """One file of (vendor, distance, fare) trips, all at one time from zone 1."""
        feed, prefix = ("yellow", "tpep") if schema is YELLOW_RAW else ("green", "lpep")
        time = {f"{prefix}_pickup_datetime": datetime(2024, 6, 3, 10), f"{prefix}_dropoff_datetime": datetime(2024, 6, 3, 11)}
        rows = [{**time, "VendorID": v, "PULocationID": 1, "trip_distance": d, "fare_amount": f, "total_amount": f} for v, d, f in trips]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.parquet(
            f"{scratch_dir}/landing/{feed}/{name}"
        )

    land("june", (1, 0.0, 10.0), (2, 0.0, 11.0), (6, 3.0, 12.0))
    land("june", (1, 2.0, 20.0), schema=GREEN_RAW)
    os.makedirs(f"{scratch_dir}/landing/fhv/none")
    old = refresh(spark, landing, root)
    usual = Counter({(1, 20.0): 1, (2, 11.0): 1, (6, 12.0): 1}), Counter({(1, 10.0): 1, (2, 11.0): 1, (6, 12.0): 1})
    assert _fares(read_unified(spark, old)) in usual
    loaded_at = {r.vendor_id: r.ingestion_timestamp for r in read_unified(spark, old).collect()}

    stricter = {"distance": "trip_distance > 0"}

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("merge", "switch_folder"):
        with monkeypatch.context() as patched:
            patched.setattr(plan, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                plan.reclean_warehouse(spark, root, stricter)
        assert _fares(read_unified(spark, plan.current_warehouse(spark, root))) in usual
    # The landed files are gone by then: only the bronze tables can be read.
    os.rename(f"{scratch_dir}/landing", f"{scratch_dir}/archive")
    wh = plan.reclean_warehouse(spark, root, stricter)
    os.rename(f"{scratch_dir}/archive", f"{scratch_dir}/landing")
    # Vendor 1's yellow row fails now, but its green one passes.
    expected = Counter({(1, 20.0): 1, (6, 12.0): 1})
    assert _fares(read_unified(spark, wh)) == _fares(read_fact(spark, wh)) == expected
    assert {r.vendor_id for r in read_rebuilt(spark, wh.gold("dim_vendor")).collect()} == {1, 6}
    assert {r.reason for r in plan.read_rejected(spark, wh, YELLOW).collect()} == {"distance"}
    assert {r.ingestion_timestamp for r in read_unified(spark, wh).where("vendor_id = 6").collect()} == {loaded_at[6]}
    assert plan.reclean_warehouse(spark, root, stricter).root == wh.root

    land("july", (7, 0.0, 30.0), (8, 1.0, 31.0))
    later = refresh(spark, landing, root)
    assert _fares(read_unified(spark, later)) == expected + Counter({(8, 31.0): 1})
    assert read_bronze(spark, later, YELLOW).count() == 5
    _agree(spark, later)
    rebuilt = plan.rebuild_warehouse(spark, landing, root)
    assert _fares(read_unified(spark, rebuilt)) == expected + Counter({(8, 31.0): 1})
    back = plan.reclean_warehouse(spark, root, {})
    assert {r.vendor_id for r in read_unified(spark, back).collect()} == {1, 2, 6, 7, 8}
    with pytest.raises(ValueError, match="no such cleaning rules"):
        plan.reclean_warehouse(spark, root, {"distnace": "true"})
