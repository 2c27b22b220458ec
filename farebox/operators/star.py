"""Star-schema building blocks: code and date dimensions and dimension lookups.

Dimension lookups are left joins on a dimension key that is unique by construction, so
they neither add nor remove fact rows. A dimension is broadcast only after its row count
has been checked against a bound; beyond the bound the join stays a shuffle join, where
adaptive execution splits a skewed fact key (one pickup zone holds about a tenth of all
trips).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import date_key, date_parts, decode_labels, weekday_name

# Dimensions up to this many rows are broadcast to every task. Lookups select only the
# key and a few short labels, so this stays well under the broadcast size limits.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count runs a job over ``dim``; pass stored or small derived tables.
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def code_dimension(rows: DataFrame, key: str, labels: Mapping[int, str], label_as: str, default: str = "Unknown") -> DataFrame:
    """One row per distinct non-NULL ``key`` in ``rows``, labelled from ``labels``
    (``default`` for codes without a label)."""
    codes = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return codes.select(key, decode_labels(key, labels, default).alias(label_as))


def date_dimension(rows: DataFrame, ts: str) -> DataFrame:
    """One row per calendar date of a non-NULL ``ts`` in ``rows``: ``date_key``
    (yyyymmdd), ``day``, ``month``, ``year`` and ``weekday`` (Mon..Sun).

    Dates are made distinct before their parts are derived.
    """
    dates = rows.select(F.to_date(ts).alias("_date")).where(F.col("_date").isNotNull()).distinct()
    parts = date_parts("_date")
    return dates.select(
        date_key("_date").alias("date_key"),
        parts["day"].alias("day"),
        parts["month"].alias("month"),
        parts["year"].alias("year"),
        weekday_name("_date").alias("weekday"),
    )


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str | None = None,
    columns: Mapping[str, str] | None = None,
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join ``dim`` on ``fact_key = dim_key`` and add the dimension ``columns``
    (``{dim column: output name}``; default all non-key columns under their names).

    Used with one dimension in several roles (pickup and dropoff zone), each call gets
    its own output names. NULL and unmatched keys give NULL columns.
    """
    dim_key = dim_key or fact_key
    if columns is None:
        columns = {c: c for c in dim.columns if c != dim_key}
    side = dim.select(F.col(dim_key).alias("_dim_key"), *[F.col(c).alias(out) for c, out in columns.items()])
    if broadcast_max_rows is not None:
        side = checked_broadcast(side, broadcast_max_rows)
    return facts.join(side, facts[fact_key] == side["_dim_key"], "left").drop("_dim_key")
