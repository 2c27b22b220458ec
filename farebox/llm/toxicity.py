"""Toxic texts by gradient-boosted trees over a few dense features.

The lexicon is learnt: words and word beginnings that labelled toxic texts hold far more
often than others. The features of a text are how densely it uses them, how many stand near
a second-person word, and its rates of capitals, exclamation marks, other punctuation and
signs put into words. Boosted trees read the features, and an isotonic fit on rows the trees
have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from farebox.llm.hashing import NOT_WORD, Words, text_chunks
from farebox.llm.storage import store
from farebox.llm.training import labelled_sample

# Words for the person spoken to, in English, Spanish, French and German.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "tú", "tu", "usted", "ustedes", "eres", "toi", "vous", "votre", "du", "dich", "dir", "dein", "ihr", "euch"]
# Letters of a word that make an entry of the lexicon; the last one is the whole word.
BEGINNINGS = (4, 6, 1 << 20)
NEAR = 5


@dataclass(frozen=True)
class Lexicon:
    """Sorted keys of words and beginnings, with the toxic and other texts that hold each."""

    keys: np.ndarray
    toxic: np.ndarray
    other: np.ndarray
    toxic_texts: int
    other_texts: int


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def lexicon_keys(words: Words) -> np.ndarray:
    """A key per word and length in ``BEGINNINGS``; 0 where the word is no longer than the
    length before it."""
    size = words.ends - words.starts
    keys = np.zeros((len(size), len(BEGINNINGS)), np.uint64)
    for k, length in enumerate(BEGINNINGS):
        ends = np.minimum(words.ends, words.starts + length)
        fits = size >= length if k < len(BEGINNINGS) - 1 else size > 2
        keys[:, k] = np.where(fits, words.spans(words.starts, ends) + np.uint64(k), 0)
    return keys


def learn_lexicon(labelled: DataFrame, min_texts: int = 3, min_odds: float = 2.0) -> Lexicon:
    """Entries in at least ``min_texts`` toxic texts and, in logarithms, ``min_odds`` more
    often in toxic texts than in others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in text_chunks(batch["text"], NOT_WORD):
                keys, first = lexicon_keys(words), words.first
                found = [np.unique(keys[first[i] : first[i + 1]]) for i in range(end - start)]
                labels = np.repeat(batch["label"][start:end].to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(labels)], ["key", "label"])

    totals = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    toxic, other = int(totals["toxic"]), int(totals["n"] - totals["toxic"])
    counts = labelled.select("text", "label").mapInArrow(run, "key long, label double").where("key <> 0").groupBy("key").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (other + 1))
    table = counts.where((F.col("t") >= min_texts) & (odds >= min_odds)).toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    t, n = table["t"].to_numpy()[order], table["n"].to_numpy()[order]
    return Lexicon(keys[order], t, n - t, toxic, other)


def _second_person() -> np.ndarray:
    words = next(text_chunks(pa.array(SECOND_PERSON), NOT_WORD))[2]
    return np.unique(words.hashes)


def text_features(words: Words, lexicon: Lexicon, labels: np.ndarray | None, second_person: np.ndarray) -> np.ndarray:
    """A row of features per text. ``labels`` are given for texts the lexicon was learnt
    from: a text's own share is taken out of its entries' counts."""
    n = len(words.starts)
    odds = np.zeros(n)
    if len(lexicon.keys):
        keys = lexicon_keys(words)
        # A small table of key ends turns most words away before the search.
        maybe = np.zeros(1 << 18, bool)
        maybe[lexicon.keys >> np.uint64(46)] = True
        at, column = np.nonzero(maybe[keys >> np.uint64(46)])
        found = np.minimum(np.searchsorted(lexicon.keys, keys[at, column]), len(lexicon.keys) - 1)
        hit = lexicon.keys[found] == keys[at, column]
        at, found = at[hit], found[hit]
        toxic, other = lexicon.toxic[found], lexicon.other[found]
        if labels is not None:
            own = labels[words.texts[at]]
            toxic, other = toxic - own, other - (1 - own)
        value = np.log((toxic + 0.5) / (lexicon.toxic_texts + 1)) - np.log((other + 0.5) / (lexicon.other_texts + 1))
        np.maximum.at(odds, at, np.where(toxic >= 2, value, 0))
    strong = odds >= 2
    person = np.zeros(n + 2 * NEAR + 1, np.int64)
    person[NEAR + 1 : n + NEAR + 1] = np.isin(words.hashes, second_person)
    person = np.cumsum(person)
    addressed = strong & (person[2 * NEAR + 1 :] > person[:n]) if n else strong
    data = words.data
    letter = ~NOT_WORD[data]
    capital = (data >= 65) & (data <= 90)
    sign = ~letter & (data > 32)
    inside = np.zeros(len(data), bool)
    inside[1:-1] = (sign | ((data >= 48) & (data <= 57)))[1:-1] & letter[:-2] & letter[2:]
    size = np.maximum(1, np.diff(words.first))
    chars = np.maximum(1, np.diff(words.offsets))
    most = np.zeros(len(size))
    np.maximum.at(most, words.texts, odds)
    hits = words.totals(strong)
    return np.stack(
        [hits / size, np.log1p(hits), words.totals(odds) / size, most, words.totals(addressed) / size]
        + [words.byte_totals(flags) / chars for flags in (capital, data == 33, sign, inside)]
        + [np.log(size)],
        1,
    )


def _features(texts: DataFrame, lexicon: Lexicon, labelled: bool) -> DataFrame:
    """``doc_id``, ``features`` and, if the lexicon was learnt from these texts, ``label``."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        second_person = _second_person()
        for batch in batches:
            for start, end, words in text_chunks(batch["text"], NOT_WORD):
                labels = batch["label"][start:end].to_numpy() if labelled else None
                rows = text_features(words, shared.value, labels, second_person)
                out = {"doc_id": batch["doc_id"][start:end], "features": pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float64()))}
                yield pa.RecordBatch.from_pydict(out | ({"label": pa.array(labels)} if labelled else {}))

    # Types as objects: a row used as doc_id may have columns of any name.
    schema = StructType([texts.schema["doc_id"], StructField("features", ArrayType(DoubleType()))])
    return texts.mapInArrow(run, schema.add("label", DoubleType()) if labelled else schema).withColumn("features", array_to_vector("features"))


def train_toxicity(labelled: DataFrame, rows: int = 8000, trees: int = 15) -> ToxicityModel:
    """A model from about ``rows`` rows of ``labelled`` (``doc_id``, ``text``, ``label`` 0 or
    1). Rows without a label are left out; labels all alike make every score that label's."""
    sample = labelled_sample(labelled.where("label IS NOT NULL"), rows).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label"))
    sample = store(sample, "toxicity-labels")
    lexicon = learn_lexicon(sample)
    if not lexicon.toxic_texts or not lexicon.other_texts:
        return ToxicityModel(lexicon, None, None)
    held_back = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0
    table = store(_features(sample, lexicon, True).coalesce(4), "toxicity-features")
    fitted = table.where(~held_back)
    if fitted.select("label").distinct().count() < 2:
        fitted = table
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=7, maxBins=64).fit(fitted)
    checked = table.where(held_back)
    if checked.isEmpty():
        checked = table
    return ToxicityModel(lexicon, model, IsotonicRegression(featuresCol="raw").fit(_raw(model, checked)))


def _raw(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability", "features")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1; null texts count
    as empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if model.trees is None:
        return texts.select("doc_id", F.lit(1.0 if model.lexicon.toxic_texts else 0.0).alias("score"))
    scored = model.calibration.transform(_raw(model.trees, _features(texts, model.lexicon, False)))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more, columns as they were."""
    rows = docs.select(F.struct("*").alias("doc_id"), F.col(text_col).alias("text"))
    return score_toxicity(rows, model).where(F.col("score") < limit).select(*[F.col("doc_id")[c].alias(c) for c in docs.columns])
