"""Keyed deduplication on heavy keys and mass copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.operators import discarded_by_key, expand_counts, keep_first_by_key


def test_expand_counts_emits_exact_multiplicities(spark):
    counts = spark.createDataFrame([("a", 25_000), ("b", 1), ("c", 0), ("d", 10_000)], "k string, n long")
    out = expand_counts(counts, "n", chunk=10_000).groupBy("k").count()
    assert {r.k: r["count"] for r in out.collect()} == {"a": 25_000, "b": 1, "d": 10_000}


def test_hot_key_keeps_one_survivor_and_lists_the_rest(spark):
    # Made-up rows: key 1 holds most rows, as exact copies and as distinct rows; NULL keys
    # equal each other.
    rows = [(1, "x", 5)] * 3000 + [(1, "y", i) for i in range(200)] + [(None, "z", 1), (None, "z", 2), (2, "w", 1)]
    df = spark.createDataFrame(rows, "k int, tag string, v int")
    kept = keep_first_by_key(df, ["k"], ["tag", "v"])
    assert sorted((r.k, r.tag, r.v) for r in kept.collect() if r.k is not None) == [(1, "x", 5), (2, "w", 1)]
    assert kept.where(F.col("k").isNull()).first().v == 1
    lost = discarded_by_key(df, ["k"], ["tag", "v"])
    assert lost.count() == df.count() - kept.count()
    per_row = {(r.k, r.tag): r["count"] for r in lost.groupBy("k", "tag").count().collect()}
    assert per_row == {(1, "x"): 2999, (1, "y"): 200, (None, "z"): 1}
