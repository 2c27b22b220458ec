"""Boilerplate lines: those that occur on many sites.

A HyperLogLog sketch of the sites is kept per line hash, and sketches merge by aggregation.
An estimate well away from the limit decides at once; lines near it get an exact count of
distinct sites. A boilerplate line stays where it occurs first (in the document with the
smallest id) and goes from all other documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import store

# Registers of a sketch as a power of two; the relative standard error is about 1.04 / 2 ** 5.
SKETCH_BITS = 10
ERROR = 0.033


def _line_hashes(text: Column) -> Column:
    """Hashes of a text's lines without outer blanks; 0 for blank lines."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) == "", F.lit(0).cast("long")).otherwise(F.xxhash64(F.trim(line))))


def boilerplate_lines(docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """(line, keeper, sites): hashes of the lines on at least ``min_sites`` sites, the
    smallest id of a document that holds each, and the number of sites (an estimate where
    it is far above the limit). Rows without text or site count for no line.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.explode(F.array_distinct(_line_hashes(F.col(text_col)))).alias("line")).where("line <> 0")
    # A line needs as many rows as sites; that leaves few lines to sketch.
    counts = lines.groupBy("line").agg(F.count("site").alias("n"), F.min("id").alias("keeper"))
    frequent = store(counts.where(F.col("n") >= min_sites).select("line", "keeper"), "frequent-lines")
    rows = store(lines.join(frequent.withColumnRenamed("line", "l"), F.col("line") == F.col("l")).select("line", "keeper", "site"), "line-sites")
    spread = rows.groupBy("line", "keeper").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(SKETCH_BITS))).alias("sites"))
    spread = store(spread, "line-spread")
    margin = 5 * ERROR * min_sites
    near = spread.where(F.abs(F.col("sites") - min_sites) <= max(1.0, margin))
    exact = rows.join(near.select(F.col("line").alias("l")), F.col("line") == F.col("l"), "left_semi").select("line", "keeper", "site").distinct()
    exact = exact.groupBy("line", "keeper").agg(F.count("site").alias("sites"))
    sure = spread.where(F.col("sites") - min_sites > max(1.0, margin))
    return sure.union(exact.where(F.col("sites") >= min_sites))


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` without the repeats of boilerplate lines, columns as they were.

    A document with nothing but such lines goes; documents without any keep their text to
    the byte. Rows with a null id, and repeated rows of the keeper, keep their lines.
    """
    found = store(boilerplate_lines(docs, min_sites, id_col, text_col, site_col), "boilerplate")
    lines = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.explode(F.array_distinct(_line_hashes(F.col(text_col)))).alias("line"))
    hits = lines.join(found.select(F.col("line").alias("l"), "keeper"), F.expr("line = l AND id <> keeper"))
    drops = hits.groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_drop"))

    def kept(text: Column) -> Column:
        return F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_drop", F.xxhash64(F.trim(line))))

    whole = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_doc_id"))
    text = F.col("_doc")[text_col]
    joined = whole.join(drops, F.col("_doc_id") == F.col("_id"), "left").withColumn("_text", F.when(F.col("_drop").isNull(), text).otherwise(F.array_join(kept(text), "\n")))
    joined = joined.where(F.col("_drop").isNull() | (F.trim("_text") != ""))
    return joined.select(*[F.col("_text").alias(c) if c == text_col else F.col("_doc")[c].alias(c) for c in docs.columns])
