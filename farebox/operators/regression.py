"""Per-group least squares from mergeable moments.

Spark's ``covar_pop`` and ``var_pop`` update and merge their moments with numerically
stable formulas, so a straight line fit per group is one grouped aggregation with
partial aggregation before the shuffle, whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_fit_by_group(df: DataFrame, groups: Sequence[Column | str], x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` per group.

    Returns the groups, ``n``, ``intercept``, ``slope`` and ``r2`` (the squared
    correlation; NULL when all ``y`` are equal). Groups with fewer than two distinct
    ``x`` values have no fit and are left out.
    """
    moments = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
    )
    fitted = moments.where(F.col("_xmin") < F.col("_xmax"))
    slope = F.col("_cxy") / F.col("_vx")
    group_names = [c for c in moments.columns if not c.startswith("_") and c != "n"]
    return fitted.select(
        *group_names,
        "n",
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )
