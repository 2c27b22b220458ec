"""Benchmark passages inside documents, by exact matches of five-word shingles.

1. A shingle that several items share weighs less. The heaviest shingles of an item are its
   telling ones: so many that all others together weigh less than ``least`` of the item. A
   text that holds that share of the item holds a telling shingle.
2. Telling shingles in texts are looked up in a table of hash slots and confirmed by a join,
   which names the items each document may hold.
3. In those documents, a window as long as the item is weighed from every shingle of the item
   on. The item counts if a window holds at least ``least`` of its weight.

Items of fewer than ``WIDTH`` words are one shingle of their own length and count where all
their words follow each other. Null items and texts, and items without a word, are left out.
Results name ids, so rows without an id give none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import store
from farebox.llm.words import shingle_hashes, word_hashes
from farebox.operators.star import checked_broadcast

WIDTH = 5
MAX_SLOTS = 1 << 20
# Items have long arrays; more of them are joined by a shuffle.
MAX_BROADCAST_ITEMS = 20_000


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(doc_id, item_id, similarity, word): each document that holds a benchmark item, the
    share of the item found, and the word (from 0) where the passage begins."""
    benchmark = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    shingles = _weighted_shingles(benchmark, least)
    telling = store(shingles.where("telling").select("item", "shingle"), "telling-shingles")
    pairs = F.sort_array(F.collect_list(F.struct("weight", "shingle")), asc=False)
    items = shingles.groupBy("item", "item_id", "length").agg(pairs.alias("pairs"))
    items = store(items.select("item", "item_id", "length", F.col("pairs.shingle").alias("shingles"), F.col("pairs.weight").alias("weights")), "items")

    texts = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    hashed = lambda rows: rows.select("doc_id", word_hashes(F.col("text")).alias("words")).select("doc_id", shingle_hashes(F.col("words"), WIDTH).alias("found"))
    hits = hashed(texts).select("doc_id", F.explode_outer(F.filter("found", _may_be_in(telling))).alias("shingle")).where("shingle IS NOT NULL")
    candidates = store(hits.join(checked_broadcast(telling), "shingle").select("doc_id", "item").distinct(), "leak-candidates")

    named = store(candidates.select("doc_id").distinct(), "leak-documents")
    searched = store(hashed(texts.join(checked_broadcast(named), "doc_id", "left_semi")), "leak-texts")
    searched = searched.join(checked_broadcast(candidates), "doc_id").join(checked_broadcast(items, MAX_BROADCAST_ITEMS), "item")
    places = F.transform("found", lambda s, i: F.struct(i.alias("word"), F.array_position("shingles", s).cast("int").alias("k")))
    searched = searched.select("doc_id", "item_id", "length", "weights", F.filter(places, lambda p: p["k"] > 0).alias("places"))
    best = searched.select("doc_id", "item_id", _best_window().alias("best")).groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    long_items = best.where(F.col("best.similarity") >= least).select("doc_id", "item_id", "best.similarity", (-F.col("best.word")).alias("word"))
    return reduce(DataFrame.unionByName, _short_leaks(texts, benchmark), long_items)


def _short_leaks(texts: DataFrame, benchmark: DataFrame) -> list[DataFrame]:
    """Documents that hold an item of fewer than ``WIDTH`` words: a result per length that occurs."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words").between(1, WIDTH - 1) & F.col("item_id").isNotNull())
    results = []
    for (width,) in items.select(F.size("words")).distinct().collect():
        whole = items.where(F.size("words") == width).select("item_id", F.element_at(shingle_hashes(F.col("words"), width), 1).alias("shingle"))
        whole = store(whole.distinct(), "short-items")
        known = _may_be_in(whole)
        found = texts.select("doc_id", word_hashes(F.col("text")).alias("words")).select("doc_id", shingle_hashes(F.col("words"), width).alias("found"))
        places = F.filter(F.transform("found", lambda s, i: F.struct(i.alias("word"), s.alias("shingle"))), lambda p: known(p["shingle"]))
        hits = found.select("doc_id", F.explode_outer(places).alias("place")).where("place IS NOT NULL").select("doc_id", "place.*")
        hits = hits.groupBy("doc_id", "shingle").agg(F.min("word").alias("word"))
        results.append(hits.join(checked_broadcast(whole), "shingle").select("doc_id", "item_id", F.lit(1.0).alias("similarity"), "word"))
    return results


def _weighted_shingles(benchmark: DataFrame, least: float) -> DataFrame:
    """A row per item and distinct shingle: ``item`` (a key of id and text), ``item_id``,
    ``length`` in words, ``shingle``, ``weight`` and whether it is ``telling``."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where((F.size("words") >= WIDTH) & F.col("item_id").isNotNull())
    items = items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", F.size("words").alias("length"), shingle_hashes(F.col("words"), WIDTH).alias("shingles"))
    each = store(items.select("item", "item_id", "length", F.explode("shingles").alias("shingle")).distinct(), "item-shingles")
    each = each.join(each.groupBy("shingle").agg((1 / F.count("*")).alias("weight")), "shingle")
    item = Window.partitionBy("item")
    heavier = F.sum("weight").over(item.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, -1))
    spare = (1 - least) * F.sum("weight").over(item) + 1e-9
    return store(each.withColumn("telling", F.coalesce(heavier, F.lit(0.0)) <= spare), "weighted-shingles")


def _may_be_in(telling: DataFrame):
    """A test whether a shingle may be in ``telling``, by a table of at most ``MAX_SLOTS``
    hash slots. The fuller the table, the more other shingles pass."""
    size = min(MAX_SLOTS, 1 << max(16, (256 * telling.count()).bit_length()))
    table = bytearray(size)
    for row in telling.select(F.pmod("shingle", F.lit(size)).alias("slot")).distinct().collect():
        table[row["slot"]] = 1
    marks = F.lit(bytes(table))
    return lambda shingle: F.substring(marks, F.pmod(shingle, F.lit(size)).cast("int") + 1, 1) == F.lit(b"\x01")


def _best_window() -> Column:
    """The largest share of an item in a window, and minus the word where it begins."""
    zero = F.lit(0.0)
    # Weights are added in one order, so a whole item has a share of exactly 1.
    whole = F.aggregate("weights", zero, lambda total, w: total + w)

    def window(first: Column, j: Column) -> Column:
        near = F.filter(F.slice("places", j + 1, F.col("length") - (WIDTH - 1)), lambda p: p["word"] <= first["word"] + F.col("length") - WIDTH)
        kinds = F.array_sort(F.array_distinct(F.transform(near, lambda p: p["k"])))
        held = F.aggregate(kinds, zero, lambda total, k: total + F.get("weights", k - 1))
        return F.struct((held / whole).alias("similarity"), (-first["word"]).alias("word"))

    return F.array_max(F.transform("places", window))
