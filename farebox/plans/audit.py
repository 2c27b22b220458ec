"""Whether the stored tables of a warehouse agree with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.scd import END, START
from farebox.plans.refresh import Warehouse, read_bronze, read_clean, read_fact, read_rejected, read_unified
from farebox.plans.taxi import FEEDS, TRIP_KEY, ZONE_ATTRIBUTES
from farebox.sources.tables import read_rebuilt


def audit_warehouse(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per check: ``check_name``, the items ``checked`` and those in ``violations``.

    - landed: every landed trip row is either clean or rejected.
    - trip_key: no two unified trips share their trip key.
    - fact: the fact has a row per unified trip.
    - vendor, ratecode, date: each key in the fact is once in its dimension.
    - zone_history: a zone's versions follow each other without gap, the last one open.
    - zone_current: the current zones are the open versions.

    Trips may name unknown zones.
    """
    unified, fact = read_unified(spark, wh), read_fact(spark, wh)
    history, current = (read_rebuilt(spark, wh.gold(f"dim_location_{kind}")) for kind in ("scd2", "scd1"))
    checks = [_landed(spark, wh), _trip_keys(unified), _fact_rows(unified, fact)]
    for name, key, dimension in (("vendor", "vendor_id", "dim_vendor"), ("ratecode", "ratecode_id", "dim_ratecode"), ("date", "date_key", "dim_datetime")):
        checks.append(_dimension(name, fact, key, read_rebuilt(spark, wh.gold(dimension))))
    return reduce(DataFrame.unionByName, [*checks, _zone_history(history), _zone_current(history, current)])


def _check(name: str, rows: DataFrame, checked, violations) -> DataFrame:
    checked, violations = (F.coalesce(n, F.lit(0)).cast("long") for n in (checked, violations))
    return rows.agg(F.lit(name).alias("check_name"), checked.alias("checked"), violations.alias("violations"))


def _signed_counts(tables: list[tuple[DataFrame, int, int]]) -> DataFrame:
    """Per table, its rows times each of its two factors, as ``n`` and ``balance``."""
    counts = [rows.agg((F.count("*") * n).alias("n"), (F.count("*") * sign).alias("balance")) for rows, n, sign in tables]
    return reduce(DataFrame.union, counts)


def _landed(spark: SparkSession, wh: Warehouse) -> DataFrame:
    tables = []
    for feed in FEEDS:
        tables.append((read_bronze(spark, wh, feed), 1, 1))
        tables += [(rows, 0, -1) for rows in (read_clean(spark, wh, feed), read_rejected(spark, wh, feed))]
    return _check("landed", _signed_counts(tables), F.sum("n"), F.abs(F.sum("balance")))


def _trip_keys(unified: DataFrame) -> DataFrame:
    return _check("trip_key", unified.groupBy(*TRIP_KEY).agg(F.count("*").alias("n")), F.sum("n"), F.sum(F.when(F.col("n") > 1, F.col("n"))))


def _fact_rows(unified: DataFrame, fact: DataFrame) -> DataFrame:
    return _check("fact", _signed_counts([(unified, 1, 1), (fact, 0, -1)]), F.sum("n"), F.abs(F.sum("balance")))


def _dimension(name: str, fact: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    used = fact.groupBy(key).agg(F.count("*").alias("trips"))
    held = dimension.groupBy(F.col(key).alias("held")).agg(F.count("*").alias("n"))
    wrong = F.col(key).isNotNull() & ~F.col("n").eqNullSafe(1)
    return _check(name, used.join(held, F.col(key) == F.col("held"), "left"), F.sum("trips"), F.sum(F.when(wrong, F.col("trips"))))


def _zone_history(history: DataFrame) -> DataFrame:
    following = F.lead(START).over(Window.partitionBy("location_id").orderBy(START, F.col(END).asc_nulls_last()))
    wrong = ~F.col(END).eqNullSafe(following) | F.coalesce(F.col(END) <= F.col(START), F.lit(False))
    per_zone = history.select("location_id", wrong.alias("wrong")).groupBy("location_id").agg(F.max("wrong").alias("wrong"))
    return _check("zone_history", per_zone, F.count("*"), F.count_if("wrong"))


def _zone_current(history: DataFrame, current: DataFrame) -> DataFrame:
    columns = ["location_id", F.struct(*ZONE_ATTRIBUTES).alias("attributes")]
    sides = current.select(*columns, F.lit(1).alias("side")).union(history.where(F.col(END).isNull()).select(*columns, F.lit(2)))
    per_zone = sides.groupBy("location_id").agg(
        (F.count_distinct("side") == 2).alias("both"), F.min("attributes").eqNullSafe(F.max("attributes")).alias("equal")
    )
    return _check("zone_current", per_zone, F.count("*"), F.count_if(~F.col("both") | ~F.col("equal")))
