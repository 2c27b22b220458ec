"""Approximate aggregates with stated error bounds, all mergeable across tasks.

``percentile_approx`` (a quantile summary) and ``approx_count_distinct``
(HyperLogLog++) keep a fixed-size buffer per group and merge partial buffers after the
shuffle, so no group, however heavy, is ever collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantiles_by_group(
    df: DataFrame,
    groups: Sequence[Column | str],
    value: Column | str,
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
    count_as: str = "trips",
) -> DataFrame:
    """Per group: the exact row count and approximate quantiles of ``value``.

    Each quantile is a value of the group whose rank is within ``n / accuracy`` of the
    exact rank, so ``accuracy=1000`` meets a 0.1% rank error.
    """
    value = F.col(value) if isinstance(value, str) else value
    names = list(quantiles)
    qs = F.percentile_approx(value, [quantiles[n] for n in names], accuracy)
    out = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(count_as), qs.alias("_q"))
    group_names = [c for c in out.columns if c not in (count_as, "_q")]
    return out.select(*group_names, count_as, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def frequent_items(
    df: DataFrame,
    groups: Sequence[Column | str],
    item: Column | str,
    min_share: float,
    count_as: str = "trips",
) -> DataFrame:
    """Per group, the items holding at least ``min_share`` of the group's rows, with counts.

    Counts are exact: the (group, item) pairs are few (months times zones), so a partial
    aggregation shrinks every task's rows to at most one per pair before the shuffle.
    Exact counts satisfy any heavy-hitter error bound.
    """
    item = F.col(item) if isinstance(item, str) else item
    group_cols = [F.col(g) if isinstance(g, str) else g for g in groups]
    pairs = df.groupBy(*group_cols, item.alias("_item")).agg(F.count(F.lit(1)).alias(count_as))
    group_names = [c for c in pairs.columns if c not in ("_item", count_as)]
    total = F.sum(count_as).over(Window.partitionBy(*group_names))
    return (
        pairs.select("*", total.alias("_total"))
        .where(F.col(count_as) >= F.lit(min_share) * F.col("_total"))
        .drop("_total")
        .withColumnRenamed("_item", "item")
    )


def distinct_estimate(values: Sequence[Column | str], rsd: float = 0.01) -> Column:
    """Approximate number of distinct value tuples (a NULL counts as a value).

    The tuple is wrapped in a struct, which is never NULL itself, so NULL members count.
    """
    return F.approx_count_distinct(F.struct(*[F.col(v) if isinstance(v, str) else v for v in values]), rsd)
