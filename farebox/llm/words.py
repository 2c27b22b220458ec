"""Words and word shingles of a text column as hash arrays, in SQL functions alone.

The arrays are columns that later steps read element by element. A filter on what is made of
them would be pushed below those columns and compute them anew for every element, so callers
use ``explode_outer`` and filter its output.
"""

from __future__ import annotations

from collections.abc import Callable
from pyspark.sql import Column
from pyspark.sql import functions as F


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in order: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingle(hashes: Column, i: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])


def shingle_hashes(hashes: Column, width: int) -> Column:
    """Hashes of each ``width`` neighbouring words; none if there are fewer words."""
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0))), lambda _, i: _shingle(hashes, i, width))


def known_shingles_at(hashes: Column, width: int, known: Callable[[Column], Column]) -> Column:
    """Word positions where a shingle begins that satisfies ``known`` (given its hash)."""
    return F.array_compact(F.transform(hashes, lambda _, i: F.when((i + width <= F.size(hashes)) & known(_shingle(hashes, i, width)), i)))


def shingles_at(hashes: Column, at: Column, width: int) -> Column:
    """The shingles that begin at the positions ``at``, each with its position (``word``)."""
    return F.transform(at, lambda i: F.struct(i.alias("word"), _shingle(hashes, i, width).alias("shingle")))
