"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it as Parquet
and gives it to the next. ``folder`` holds the tables ``documents``, ``labels`` and
``benchmark``. Documents are known by ``doc_id``; rows without one pass every stage that
compares documents. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontaminate import find_leaks
from farebox.llm.line_dedup import remove_boilerplate
from farebox.llm.packing import pack
from farebox.llm.queries import read, toxicity_model, vocabulary_file
from farebox.llm.sketch_dedup import near_duplicates
from farebox.llm.storage import store
from farebox.llm.toxicity import drop_toxic
from farebox.operators.star import checked_broadcast


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return drop_toxic(docs, toxicity_model(spark, folder))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the repeats of lines that five or more sources share."""
    kept = remove_boilerplate(docs, min_sites=5)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _without(docs, near_duplicates(docs, width=5, percent=80).where("NOT kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Windows of 1024 tokens, filled with documents on the same subject."""
    return pack(docs, vocabulary_file(), window=1024)


def _without(docs: DataFrame, named: DataFrame) -> DataFrame:
    ids = store(named.select(F.col("doc_id").alias("_dropped")).distinct(), "dropped")
    return docs.join(checked_broadcast(ids), docs["doc_id"] == ids["_dropped"], "left_anti")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
