"""Text quality by logistic regression over hashed word n-grams.

Features are single words, pairs of neighbouring words, and pairs of word shapes (letters
and digits reduced to their kind) with a mark where a word is repeated. All are hashed into
one table of weights. Training follows the regularised leader (FTRL-proximal) over a bounded
labelled sample; a score is the sparse dot product of the weights and the n-gram shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.hashing import Words, mix, text_chunks
from farebox.llm.training import labelled_sample

BITS = 18
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[[*range(97, 123), *range(128, 256)]] = ord("a")
_SHAPES[65:91] = ord("A")
_SHAPES[48:58] = ord("0")


def ngram_slots(words: Words) -> np.ndarray:
    """Three table slots per word: the word, the word pair and the shape pair it begins."""
    own = words.hashes
    kinds = _SHAPES[words.data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[words.starts] = True
    at = np.concatenate([[0], np.cumsum(new)])
    shapes = Words(kinds[new], at[words.offsets]).spans(at[words.starts], at[words.ends]) if len(kinds) else own
    # The last word of a text is paired with an end mark.
    last = np.zeros(len(own), bool)
    ends = words.first[1:]
    last[ends[ends > words.first[:-1]] - 1] = True
    after = np.where(last, np.uint64(1), np.roll(own, -1))
    after_shape = np.where(last, np.uint64(1), np.roll(shapes, -1))
    pairs = mix(own) + after
    kinds_pair = mix(shapes + np.uint64(7)) + after_shape + (own == after).astype(np.uint64)
    return (np.stack([own, mix(pairs), mix(kinds_pair)], 1) >> np.uint64(64 - BITS)).astype(np.int64)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, alpha: float = 0.5, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Weights of the table's slots, then the bias. ``rows``: slots and values of each text.

    Each row moves only the weights of its own slots, by a step that shrinks with the
    gradients those slots have seen.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0) / ((1 + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            slots, values = rows[r]
            w = weights(slots)
            gradient = (_sigmoid(w @ values) - labels[r]) * values
            z[slots] += gradient - (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / alpha * w
            n[slots] += gradient**2
    return weights(slice(None))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


# Shares of a text's n-grams are small numbers; scaled up, they train as fast as the bias.
_SCALE = 10.0


def _slot_shares(texts: DataFrame) -> DataFrame:
    """(label, slots, shares) of each text, for training."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in text_chunks(batch["text"]):
                slots, first = ngram_slots(words), words.first
                found = [np.unique(slots[first[i] : first[i + 1]], return_counts=True) for i in range(end - start)]
                shares = [c * _SCALE / max(1, c.sum()) for _, c in found]
                yield pa.RecordBatch.from_arrays([batch["label"][start:end], pa.array([s for s, _ in found], pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))], ["label", "slots", "shares"])

    return texts.mapInArrow(run, "label double, slots array<long>, shares array<double>")


def train_quality(labelled: DataFrame, rows: int = 8000) -> np.ndarray:
    """Weights learnt from ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1), of which
    about ``rows`` rows are used. Rows without a label are left out; without any row every
    text scores one half."""
    sample = labelled_sample(labelled.where("label IS NOT NULL"), rows)
    table = _slot_shares(sample.select("text", F.col("label").cast("double").alias("label"))).toArrow()
    bias = np.array([1 << BITS])
    features = [(np.concatenate([s, bias]), np.concatenate([v, [1.0]])) for s, v in zip(_rows(table["slots"]), _rows(table["shares"]))]
    return train_ftrl(features, table["label"].to_numpy())


def _rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [part.values.to_numpy()[a:b] for part in column.chunks for a, b in zip(part.offsets.to_numpy()[:-1], part.offsets.to_numpy()[1:])]


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): how likely each whole text is of good quality, from 0 to 1. Null
    and blank texts score by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value[:-1], shared.value[-1]
        for batch in batches:
            for start, end, words in text_chunks(batch["text"]):
                total = words.totals(table[ngram_slots(words)].sum(1, dtype=np.float64))
                share = total * _SCALE / np.maximum(1, 3 * np.diff(words.first))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:end], pa.array(_sigmoid(bias + share))], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
