"""Labelled rows to fit a text classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labelled: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """About ``rows`` of the rows of ``labelled``, or all if there are no more.

    Rows are chosen by a hash of their id, so a rerun takes the same ones.
    """
    total = labelled.count()
    if total <= rows:
        return labelled
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
