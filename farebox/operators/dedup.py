"""Keyed deduplication for batch data.

Both operators are built to survive heavy keys: a key (or an exact copy of a row) may
hold a large share of all rows.

- ``keep_first_by_key`` is one grouped aggregation whose buffer is the smallest
  struct of its other columns seen. Spark aggregates partially before the shuffle, so a
  hot key leaves each map task as a single row.
- ``discarded_by_key`` counts identical rows first, ranks the distinct rows within each key
  and emits all copies of each but one of the first. Large counts are emitted in bounded
  chunks spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One whole row per distinct key (NULL equals NULL): the first by the columns in
    ``order``, ascending with NULLs first; remaining ties are broken by the other columns,
    so the result is deterministic. Columns keep their order and types.

    Every column is shuffled once: the ordering columns are also the row's values.
    """
    payload = [*order, *[c for c in df.columns if c not in keys and c not in order]]
    if not payload:
        return df.distinct()
    kept = df.groupBy(*keys).agg(F.min(F.struct(*payload)).alias("_first"))
    return kept.select(*[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in df.columns])


def expand_counts(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with 0 vanish) and drop the count.

    A count is first split into pieces of at most ``chunk`` copies, the pieces are
    hashed over tasks by row and piece number, and only then are copies generated, so
    no task or array ever holds more than ``chunk`` copies of one row at once.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    last_piece = F.floor((n - 1) / F.lit(chunk)).cast("long")
    pieces = df.where(n > 0).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), last_piece)).alias("_piece")
    )
    spread = pieces.repartition(*[F.col(c) for c in cols], F.col("_piece"))
    copies = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_piece") * F.lit(chunk)).cast("int")
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")


def discarded_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The rows of ``df`` that ``keep_first_by_key`` leaves out: per key, n rows of ``df`` give
    n - 1 rows, all of them except one copy of the first. NULL keys equal each other.
    """
    payload = [*order, *[c for c in df.columns if c not in keys and c not in order]]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*(payload or keys)))
    lost = F.col("_copies") - F.when(rank == 1, 1).otherwise(0)
    return expand_counts(copies.select(*df.columns, lost.alias("_lost")), "_lost")
