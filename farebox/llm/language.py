"""Language of a text from averaged subword embeddings.

Every run of three and of five bytes (a text's letters in lower case) is hashed to an
embedding; a text is the average of its embeddings, and a linear softmax reads the language
off it. Embeddings and softmax are trained by stochastic gradient descent in NumPy over a
bounded labelled sample. A part of that sample is held back to find the score under which a
prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.hashing import LOWER, Words, text_chunks
from farebox.llm.training import labelled_sample

BITS = 16
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``logits``: embeddings times softmax weights, a row per subword slot; scores under
    ``reject_below`` are those that the held-back part almost never gave a right answer."""

    languages: list[str]
    logits: np.ndarray
    reject_below: float


def subword_slots(words: Words) -> np.ndarray:
    """Two slots per byte: the runs of three and of five bytes that begin there.

    Runs may pass from a text into the next; ``_inside`` tells which don't.
    """
    data = np.concatenate([LOWER[words.data], np.full(4, 32, np.uint8)]).astype(np.uint32)
    n = len(words.data)
    out = np.empty((n, 2), np.uint16)
    run = np.zeros(n, np.uint32)
    for k in range(5):
        run = (run + data[k : k + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        run ^= run >> np.uint32(15)
        if k in (2, 4):
            out[:, k // 4] = run >> np.uint32(32 - BITS)
    return out


def _between_blanks(texts: pa.Array) -> pa.Array:
    """The texts with blanks around them, so that runs begin at every letter of the shortest word
    and its ends look as they do inside a text."""
    blanks = lambda n: pa.scalar(" " * n, pa.large_string())
    return pc.binary_join_element_wise(blanks(1), texts.cast(pa.large_string()).fill_null(""), blanks(4), pa.scalar("", pa.large_string()))


def _inside(words: Words) -> np.ndarray:
    """Bytes whose runs end within their text."""
    inside = np.ones(len(words.data), bool)
    for k in range(1, 5):
        near = words.offsets[1:] - k
        inside[near[near >= 0]] = False
    return inside


def train_language(labelled: DataFrame, rows: int = 4000, size: int = 16, epochs: int = 4) -> LanguageModel:
    """A model learnt from about ``rows`` rows of ``labelled`` (``doc_id``, ``text``,
    ``label``); rows without text or label are left out."""
    sample = labelled_sample(labelled.where("label IS NOT NULL AND text IS NOT NULL"), rows)
    table = _slot_counts(sample.select("text", "label")).toArrow()
    languages = sorted(set(table["label"].to_pylist()))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1 << BITS, 1), np.float32), 1.0)
    labels = np.searchsorted(languages, table["label"].to_pylist())
    texts = [(np.frombuffer(s, np.uint16), np.frombuffer(c, np.float32)) for s, c in zip(table["slots"].to_pylist(), table["shares"].to_pylist())]
    dice = np.random.default_rng(7)
    vectors = dice.normal(0, 1 / size, (1 << BITS, size)).astype(np.float32)
    softmax = np.zeros((size, len(languages)), np.float32)
    order = dice.permutation(len(texts))
    held_back, train = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for r in dice.permutation(train):
            slots, shares = texts[r]
            mean = shares @ vectors[slots]
            error = _softmax(mean @ softmax)
            error[labels[r]] -= 1
            back = softmax @ error
            softmax -= rate * np.outer(mean, error)
            vectors[slots] -= rate * 10 * np.outer(shares, back)
    logits = vectors @ softmax
    scores = np.array([_softmax(texts[r][1] @ logits[texts[r][0]]) for r in held_back]).reshape(-1, len(languages))
    right = scores.max(1)[scores.argmax(1) == labels[held_back]]
    return LanguageModel(languages, logits, float(np.quantile(right, 0.001)) if len(right) else 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _slot_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in text_chunks(_between_blanks(batch["text"])):
                slots, inside = subword_slots(words), _inside(words)
                found = []
                for a, b in zip(words.offsets[:-1], words.offsets[1:]):
                    own, count = np.unique(slots[a:b][inside[a:b]], return_counts=True)
                    found.append((own.tobytes(), (count / max(1, count.sum())).astype(np.float32).tobytes()))
                yield pa.RecordBatch.from_arrays([batch["label"][start:end], pa.array([s for s, _ in found], pa.binary()), pa.array([c for _, c in found], pa.binary())], ["label", "slots", "shares"])

    return texts.mapInArrow(run, "label string, slots binary, shares binary")


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for each whole text.

    ``lang_pred`` is the likeliest language and ``score`` its probability; ``rejected``
    marks scores below the calibrated limit. A null text, and one without any letter, gets
    ``und`` with score 0, rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        logits, limit = shared.value.logits, shared.value.reject_below
        for batch in batches:
            lettered = pc.match_substring_regex(batch["text"].fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            for start, end, words in text_chunks(_between_blanks(batch["text"])):
                slots, inside = subword_slots(words), _inside(words)
                counts = np.maximum(1, 2 * words.byte_totals(inside))
                mean = np.empty((end - start, len(names)))
                for k in range(len(names)):
                    own = logits[:, k]
                    sums = np.concatenate([[0.0], np.cumsum((own[slots[:, 0]] + own[slots[:, 1]]) * inside, dtype=np.float64)])
                    mean[:, k] = (sums[words.offsets[1:]] - sums[words.offsets[:-1]]) / counts
                share = _softmax(mean)
                known = lettered[start:end]
                score = np.where(known, share.max(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(np.where(known, names[share.argmax(1)], UNKNOWN), pa.string()), pa.array(score), pa.array(~known | (score < limit))],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")
