"""Conforming feeds to a common schema, and row validation rules.

``conform`` replaces a chain of ``withColumn`` calls with one ``select`` built from the
target schema: each target field is a renamed source column, a constant, or a typed NULL,
cast to the field's type. One projection keeps the plan flat and lets Catalyst prune the
scan to the source columns that are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _cast(column: Column, data_type, lenient: bool) -> Column:
    return column.try_cast(data_type) if lenient else column.cast(data_type)


def conform(
    df: DataFrame,
    target: StructType,
    renames: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Project ``df`` onto ``target``.

    ``renames`` maps a target field to its source column (default: the same name,
    matched case-insensitively as Spark resolves names). ``constants`` gives literal
    values. A field with neither a source column nor a constant becomes a typed NULL.
    Casts are strict (ANSI: an impossible cast fails the job); ``lenient=True`` turns
    them into ``try_cast``, which yields NULL instead.
    """
    renames = dict(renames or {})
    constants = dict(constants or {})
    present = {c.lower() for c in df.columns}
    columns = []
    for field in target.fields:
        if field.name in constants:
            value = F.lit(constants[field.name])
        else:
            source = renames.get(field.name, field.name)
            value = F.col(source) if source.lower() in present else F.lit(None)
        columns.append(_cast(value, field.dataType, lenient).alias(field.name))
    return df.select(*columns)


def pad_missing_columns(df: DataFrame, target: StructType) -> DataFrame:
    """Add every field of ``target`` that ``df`` lacks as a typed NULL column."""
    present = {c.lower() for c in df.columns}
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields if f.name.lower() not in present]
    return df.select("*", *missing) if missing else df


def all_rules_pass(rules: Sequence[tuple[str, Column]]) -> Column:
    """Filter condition: every rule holds. A rule that evaluates to NULL fails, as
    ``where`` drops rows whose condition is NULL; the plain conjunction lets Catalyst
    push comparisons with literals into the Parquet reader."""
    return reduce(lambda a, b: a & b, [ok for _, ok in rules])


def some_rule_fails(rules: Sequence[tuple[str, Column]]) -> Column:
    """Filter condition: at least one rule fails or evaluates to NULL (never NULL itself)."""
    return reduce(lambda a, b: a | b, [~F.coalesce(ok, F.lit(False)) for _, ok in rules])


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule, in order, that does not hold (NULL counts as failing);
    NULL when all hold."""
    expr = None
    for name, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr
