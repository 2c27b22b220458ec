"""Slowly changing dimensions derived from an append-only change log.

A change log row carries a key, a sequence value (when the change took effect), optional
tie-breakers that order rows with the same sequence value, and attribute columns. Both
tables are pure functions of the whole log, so a change that arrives late, with an older
sequence value, lands in its place in the history instead of overwriting newer state.

Type 1 is one grouped aggregation: per key and attribute, the value of the last row in
sequence order where the attribute is not NULL (``max_by`` over an ordering that is NULL
for NULL values). It aggregates partially before the shuffle, so a heavy key costs no
more than any other.

Type 2 first collapses each (key, sequence value) to one row with a grouped aggregation,
then walks each key's rows in order: it fills NULL attributes forward, opens a version
wherever the attributes differ from the row before (comparing NULL-safely), and closes it
at the next version's start. For large feeds the walk can run in chunks of the sequence
(see ``scd_type2``), so no single key has to be walked by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"


def _cols(names: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def scd_type1(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    attributes: Sequence[str],
    tie_breakers: Sequence[Column | str] = (),
    ignore_null_updates: bool = True,
    last_sequence_as: str | None = None,
) -> DataFrame:
    """Current attributes per key: upsert in sequence order, keeping no history.

    With ``ignore_null_updates`` a NULL never overwrites a stored value; otherwise the
    last row's values are taken whole. ``last_sequence_as`` adds the key's greatest
    sequence value under that name.
    """
    order = F.struct(F.col(sequence_by), *_cols(tie_breakers), *[F.col(a) for a in attributes])
    if ignore_null_updates:
        aggs = [F.max_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in attributes]
    else:
        last = F.max_by(F.struct(*[F.col(a) for a in attributes]), order)
        aggs = [last.alias("_last")]
    if last_sequence_as:
        aggs.append(F.max(sequence_by).alias(last_sequence_as))
    out = changes.groupBy(*keys).agg(*aggs)
    if not ignore_null_updates:
        out = out.select(*keys, *[F.col(f"_last.{a}").alias(a) for a in attributes], *([last_sequence_as] if last_sequence_as else []))
    return out


def _collapse_per_sequence(
    changes: DataFrame,
    keys: list[str],
    sequence_by: str,
    attributes: list[str],
    tie_breakers: Sequence[Column | str],
    ignore_null_updates: bool,
) -> DataFrame:
    """One row per (key, sequence value): the values the last row of that sequence value
    holds after NULLs are filled from the rows before it in the same sequence value.

    With ``ignore_null_updates`` each attribute is the last non-NULL value within the
    sequence value (NULL if none; filled from earlier values later). This is a grouped
    aggregation, partial before the shuffle.
    """
    order = F.struct(*_cols(tie_breakers), *[F.col(a) for a in attributes])
    if ignore_null_updates:
        aggs = [F.max_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in attributes]
        return changes.groupBy(*keys, F.col(sequence_by).alias("_seq")).agg(*aggs)
    last = F.max_by(F.struct(*[F.col(a) for a in attributes]), order).alias("_last")
    return changes.groupBy(*keys, F.col(sequence_by).alias("_seq")).agg(last).select(
        *keys, "_seq", *[F.col(f"_last.{a}").alias(a) for a in attributes]
    )


def _differs(attrs: list[str], previous: list[Column]) -> Column:
    return reduce(lambda x, y: x | y, [~F.col(a).eqNullSafe(p) for a, p in zip(attrs, previous)])


def scd_type2(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    attributes: Sequence[str],
    tie_breakers: Sequence[Column | str] = (),
    ignore_null_updates: bool = True,
    start_as: str = START,
    end_as: str = END,
    chunk_by: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Full history per key: one row per version with half-open ``[start, end)``.

    Every attribute is tracked. Unchanged rows add nothing, a return to an earlier value
    is a new version, and rows that share a sequence value collapse to the last one by
    ``tie_breakers`` (so no version has zero length). The open version has a NULL end.

    ``chunk_by`` maps the sequence column to a coarser, order-preserving chunk label
    (for example ``lambda ts: F.date_trunc("day", ts)``). The walk over a key then runs
    chunk by chunk in parallel, and small per-chunk summaries carry filled values and
    version ends across chunk borders, so one key with a large share of the feed is
    spread over many tasks. Without it, each key is walked in one window partition.
    """
    keys, attrs = list(keys), list(attributes)
    rows = _collapse_per_sequence(changes, keys, sequence_by, attrs, tie_breakers, ignore_null_updates)
    if chunk_by is None:
        return _walk_keys(rows, keys, attrs, ignore_null_updates, start_as, end_as)
    return _walk_chunks(rows.withColumn("_chunk", chunk_by(F.col("_seq"))), keys, attrs, ignore_null_updates, start_as, end_as)


def _walk_keys(rows: DataFrame, keys: list[str], attrs: list[str], fill: bool, start_as: str, end_as: str) -> DataFrame:
    by_seq = Window.partitionBy(*keys).orderBy("_seq")
    if fill:
        running = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.select(*keys, "_seq", *[F.last(a, ignorenulls=True).over(running).alias(a) for a in attrs])
    first = F.lag("_seq").over(by_seq).isNull()
    opens = first | _differs(attrs, [F.lag(a).over(by_seq) for a in attrs])
    starts = rows.select(*keys, "_seq", *attrs, opens.alias("_opens")).where("_opens")
    return starts.select(*keys, *attrs, F.col("_seq").alias(start_as), F.lead("_seq").over(by_seq).alias(end_as))


def _walk_chunks(rows: DataFrame, keys: list[str], attrs: list[str], fill: bool, start_as: str, end_as: str) -> DataFrame:
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_seq")
    chunks = Window.partitionBy(*keys).orderBy("_chunk")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Per chunk: the values in force at its end, and those in force before it starts.
    if fill:
        local = rows.select(*keys, "_chunk", "_seq", *[F.last(a, ignorenulls=True).over(upto).alias(a) for a in attrs])
        own_last = local.groupBy(*keys, "_chunk").agg(
            *[F.max_by(F.col(a), F.when(F.col(a).isNotNull(), F.col("_seq"))).alias(f"_own_{a}") for a in attrs]
        )
        before = own_last.select(
            *keys,
            "_chunk",
            F.lag("_chunk").over(chunks).isNotNull().alias("_has_prev"),
            *[
                F.last(f"_own_{a}", ignorenulls=True).over(chunks.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_prev_{a}")
                for a in attrs
            ],
        )
    else:
        local = rows
        ends = local.groupBy(*keys, "_chunk").agg(F.max_by(F.struct(*attrs), F.col("_seq")).alias("_end"))
        before = ends.select(
            *keys,
            "_chunk",
            F.lag("_chunk").over(chunks).isNotNull().alias("_has_prev"),
            *[F.lag(f"_end.{a}").over(chunks).alias(f"_prev_{a}") for a in attrs],
        )
    joined = local.join(before, [*keys, "_chunk"])
    filled = [F.coalesce(F.col(a), F.col(f"_prev_{a}")).alias(a) if fill else F.col(a) for a in attrs]
    rows = joined.select(*keys, "_chunk", "_seq", "_has_prev", *filled, *[f"_prev_{a}" for a in attrs])
    first_in_chunk = F.lag("_seq").over(in_chunk).isNull()
    previous = [F.when(first_in_chunk, F.col(f"_prev_{a}")).otherwise(F.lag(a).over(in_chunk)) for a in attrs]
    opens = (first_in_chunk & ~F.col("_has_prev")) | _differs(attrs, previous)
    versions = rows.select(*keys, "_chunk", "_seq", *attrs, opens.alias("_opens")).where("_opens")
    # A chunk's last version ends where the next chunk holding a version starts.
    next_start = (
        versions.groupBy(*keys, "_chunk")
        .agg(F.min("_seq").alias("_first"))
        .select(*keys, "_chunk", F.lead("_first").over(chunks).alias("_next"))
    )
    return versions.join(next_start, [*keys, "_chunk"]).select(
        *keys,
        *attrs,
        F.col("_seq").alias(start_as),
        F.coalesce(F.lead("_seq").over(in_chunk), F.col("_next")).alias(end_as),
    )


def refresh_history_for_keys(
    history: DataFrame,
    log: DataFrame,
    new_changes: DataFrame,
    keys: Sequence[str],
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Bring a history up to date after ``new_changes`` joined the change ``log``.

    Only keys present in the new changes can have new or re-ranked versions, so only
    their log rows are walked again (``build`` is the history builder, for example a
    ``scd_type2`` call); every other key keeps its versions. ``log`` must already hold
    the new changes. The result equals ``build(log)``.
    """
    touched = new_changes.select(*keys).distinct()
    rebuilt = build(log.join(touched, list(keys), "left_semi"))
    kept = history.join(touched, list(keys), "left_anti")
    return kept.unionByName(rebuilt.select(*history.columns))


def current_versions(history: DataFrame, end_col: str = END) -> DataFrame:
    """The open version of every key: the rows whose end is NULL."""
    return history.where(F.col(end_col).isNull())


def versions_as_of(history: DataFrame, moment: Column | str, start_col: str = START, end_col: str = END) -> DataFrame:
    """Per key, the version valid at ``moment``: ``start <= moment < end`` (end NULL is open).
    Keys first seen after the moment are absent."""
    t = F.lit(moment).cast("timestamp") if isinstance(moment, str) else moment
    return history.where((F.col(start_col) <= t) & (F.col(end_col).isNull() | (t < F.col(end_col))))
