"""Code-to-label decoding for dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_labels(code: Column | str, labels: Mapping[int, str], default: str = "Unknown") -> Column:
    """Map a code to its label by equality, any other value to ``default``.

    Built as one CASE expression, so it stays in generated code. A NULL code also gives
    ``default``; dimension builders drop NULL codes before decoding.
    """
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, label in labels.items():
        expr = F.when(code == F.lit(key), F.lit(label)) if expr is None else expr.when(code == F.lit(key), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def code_label(code: str, labels: Mapping[int, str], default: str = "Unknown") -> Column:
    """A row's own label for its code, as a lookup in the code's dimension would give it:
    NULL for a NULL code."""
    return F.when(F.col(code).isNotNull(), decode_labels(code, labels, default))
