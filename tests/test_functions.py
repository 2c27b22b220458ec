"""Column functions on edge cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from farebox.functions import date_key, decode_labels, is_weekend, money_sum, parse_int_id, weekday_name


def test_parse_int_id(spark):
    texts = ["7", "007", " 7 ", "\t7\n", "+5", "-3", "7.0", "N/A", "", "  ", None, "99999999999", "1 2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.id for r in df.select(parse_int_id("t").alias("id")).collect()]
    assert got == [7, 7, 7, 7, 5, -3, None, None, None, None, None, None, None]


def test_date_key_weekday_and_weekend(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 15, 23, 59),), (datetime(2024, 12, 31, 0, 0),), (None,)], "ts timestamp")
    rows = df.select(date_key("ts").alias("k"), weekday_name("ts").alias("w"), is_weekend("ts").alias("e")).collect()
    assert [(r.k, r.w, r.e) for r in rows] == [(20250115, "Wed", False), (20241231, "Tue", False), (None, None, None)]
    sat = spark.createDataFrame([(datetime(2025, 1, 18, 12),)], "ts timestamp")
    assert sat.select(is_weekend("ts")).first()[0] is True


def test_money_sum_is_exact_and_order_free(spark):
    # 0.1 added ten times is not 1.0 in floating point; whole cents are.
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)], "fare double")
    assert df.repartition(4).agg(money_sum("fare")).first()[0] == 1.0
    assert spark.createDataFrame([(None,)], "fare double").agg(money_sum("fare")).first()[0] is None


def test_decode_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (9,), (None,)], "code int")
    got = [r[0] for r in df.select(decode_labels(F.col("code"), {1: "one", 2: "two"})).collect()]
    assert got == ["one", "two", "Unknown", "Unknown"]
