"""How likely texts are: by word counts over a corpus, and by an attention model of subwords.

A text counts as its words, A-Z in lower case, and one end mark. Word counts, subword counts
and the attention model cover all training texts. The model is fitted in lessons: in each, every task
goes on from the same weights with its own texts, and the outcomes are averaged. A corpus of up to
``START_TOKENS`` ids needs no lessons; of a larger one, that many give the weights to start from.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.attention import CONTEXT, SCORED, AttentionModel
from farebox.llm.hashing import mix
from farebox.llm.packing import encoding_of, text_ids
from farebox.llm.storage import store

START_TOKENS = 1_000_000
LESSONS = 4
# Windows that a task learns from at a time, and weights that are averaged together.
LEARNT_TOGETHER = 16_384
AVERAGED_TOGETHER = 1 << 16
CACHED_WORDS = 400_000
# At most this many words are common: a word is if it makes up that share of all tokens.
COMMON_WORDS = 500_000


def _read_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, training, n_tokens, words, ids): each text's distinct words as hashes with their
    counts, and its subword ids as 16-bit values, the end mark last."""
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    word = pa.struct([("word", pa.int64()), ("times", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(shared.value)
        end = np.array([encoding.n_vocab], "<u2").tobytes()
        known: dict[bytes, tuple[bytes, bytes]] = {}
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                sizes, ids, found, times = [], [], [], []
                for text in part["text"].to_pylist():
                    words = (text or "").encode().lower().split()
                    counts = Counter(words)
                    if len(known) > CACHED_WORDS:
                        known.clear()
                    for new in [w for w in counts if w not in known]:
                        known[new] = xxhash.xxh3_64_digest(new), np.array(text_ids(encoding, " " + new.decode()), "<u2").tobytes()
                    sizes.append(len(words) + 1)
                    ids.append(b"".join([known[w][1] for w in words]) + end)
                    found.append(b"".join([known[w][0] for w in counts]))
                    times += counts.values()
                offsets = pa.array(np.cumsum([0, *(len(f) // 8 for f in found)]), pa.int32())
                words = pa.StructArray.from_arrays([pa.array(np.frombuffer(b"".join(found), np.int64)), pa.array(times, pa.int64())], fields=list(word))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["training"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, words), pa.array(ids, pa.binary())],
                    ["doc_id", "training", "n_tokens", "words", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, training boolean, n_tokens long, words array<struct<word: long, times: long>>, ids binary")


def score_texts(docs: DataFrame, ranks_file: str, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``; ``n_tokens``; ``n_known``, those that a training
    text has; ``train_tokens``, the tokens of all training texts; ``base_score``, the log10
    probability by word counts (half a count added to each); and ``score``, that of the text's
    words by the attention model.

    ``training`` says which rows to learn from; a null counts as no. Null and empty texts are one
    end mark. ``ranks_file`` lists a byte-level vocabulary of less than 65,536 ids.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    texts = store(_read_texts(rows, ranks_file).withColumn("row", F.monotonically_increasing_id()), "texts")
    learnt = texts.where("training")
    total, ends = learnt.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count("*")).first()
    words = texts.select("row", F.explode("words").alias("w")).select("row", "w.*")
    counts = learnt.select(F.explode("words").alias("w")).groupBy("w.word").agg(F.sum("w.times").alias("c"))
    counts = store(counts, "word-counts")
    distinct = counts.count() + (ends > 0)
    base = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    sums = _word_sums(words, counts, total, base)
    end_score = float(np.log10((ends + 0.5) / (total + 0.5 * (distinct + 1))))
    scored = _attention_scores(texts, _fit(learnt, total)).withColumnRenamed("row", "r")
    return (
        texts.select("row", "doc_id", "n_tokens")
        .join(scored, F.col("row") == F.col("r"))
        .join(sums, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.coalesce("known", F.lit(0)) + int(ends > 0)).cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.coalesce("base", F.lit(0.0)) + end_score).alias("base_score"),
            "score",
        )
    )


def _word_sums(words: DataFrame, counts: DataFrame, total: int, base: Column) -> DataFrame:
    """(row, known, base) over the words of each row. No more than ``COMMON_WORDS`` words can make
    up that share of all tokens, so these are broadcast; the others, none of them frequent, are joined."""
    limit = total / COMMON_WORDS
    common = words.join(F.broadcast(counts.where(F.col("c") > limit)), "word", "left")
    rare = common.where("c IS NULL").drop("c").join(counts.where(F.col("c") <= limit), "word", "left")
    sums = lambda rows: rows.groupBy("row").agg(F.sum(F.when(F.col("c") > 0, F.col("times"))).alias("known"), F.sum(F.col("times") * base).alias("base"))
    both = sums(common.where("c IS NOT NULL")).union(sums(rare))
    return both.groupBy("row").agg(F.sum("known").alias("known"), F.sum("base").alias("base"))


def _windows(batch: pa.RecordBatch, last: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of each text, a row each, and a number from 0 to 1 per window that deals them out."""
    size = CONTEXT + SCORED
    for row, ids in zip(batch["row"].to_pylist(), batch["ids"]):
        text = np.frombuffer(ids.as_buffer(), "<u2")
        number = -(-len(text) // size)
        dice = mix(mix(np.full(number, row, np.uint64)) + np.arange(number, dtype=np.uint64)) / 2.0**64
        padded = np.full(number * size + 1, last, "<u2")
        padded[1 : len(text) + 1] = text
        yield np.lib.stride_tricks.sliding_window_view(padded, size + 1)[::size], dice


def _fit(texts: DataFrame, total: int) -> AttentionModel:
    """A model of the texts: counts of all their ids, weights from all their windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                ids = b"".join(batch["ids"][start : start + 1024].to_pylist())
                counts += np.bincount(np.frombuffer(ids, "<u2"), minlength=1 << 16)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": some, "n": counts[some]})

    found = texts.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = (found[name].to_numpy().astype(np.int64) for name in ("id", "n"))
    last = int(ids.max()) if len(ids) else 0
    counts = np.zeros(last + 1, np.int64)
    counts[ids] = n
    share = min(1.0, START_TOKENS / max(1, n.sum()))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [window.tobytes() for windows, dice in _windows(batch, last) for window in windows[dice < share]]
            yield pa.RecordBatch.from_pydict({"window": pa.array(out, pa.binary())})

    windows = texts.select("row", "ids").mapInArrow(draw, "window binary").toArrow()["window"].to_pylist()
    model = AttentionModel(counts)
    if windows:
        model.train(model.entry[np.frombuffer(b"".join(windows), "<u2").reshape(len(windows), -1)])
    for lesson in range(LESSONS if share < 1 else 0):
        _learn(texts, model, last, lesson)
    model.freeze()
    return model


def _learn(texts: DataFrame, model: AttentionModel, last: int, lesson: int) -> None:
    """Train ``model`` on the lesson's part of all windows; each window is in one lesson."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rate = 0.004 * (1 - lesson / LESSONS)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, waiting, learnt = copy.deepcopy(shared.value), [], 0, 0
        for batch in batches:
            for windows, dice in _windows(batch, last):
                held.append(windows[(dice * LESSONS).astype(int) == lesson])
                waiting += len(held[-1])
                if waiting >= LEARNT_TOGETHER:
                    own.train(own.entry[np.concatenate(held)], epochs=1, rate=rate, batch=128)
                    held, waiting, learnt = [], 0, learnt + waiting
        if waiting:
            own.train(own.entry[np.concatenate(held)], epochs=1, rate=rate, batch=128)
            learnt += waiting
        if learnt:
            weights = own.flat()
            for at in range(0, len(weights), AVERAGED_TOGETHER):
                part = weights[at : at + AVERAGED_TOGETHER].tobytes()
                yield pa.RecordBatch.from_pydict({"at": [at], "windows": [learnt], "weights": pa.array([part], pa.binary())})

    def average(parts: pa.Table) -> pa.Table:
        total = sum(n * np.frombuffer(w, np.float32).astype(float) for n, w in zip(parts["windows"].to_pylist(), parts["weights"].to_pylist()))
        mean = (total / sum(parts["windows"].to_pylist())).astype(np.float32)
        return pa.table({"at": parts["at"][:1], "weights": pa.array([mean.tobytes()], pa.binary())})

    trained = texts.select("row", "ids").mapInArrow(train, "at long, windows long, weights binary")
    means = trained.groupBy("at").applyInArrow(average, "at long, weights binary").toArrow().sort_by("at")
    if len(means):
        model.put(np.frombuffer(b"".join(means["weights"].to_pylist()), np.float32))
    shared.destroy()


def _attention_scores(texts: DataFrame, model: AttentionModel) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                ids = [np.frombuffer(i.as_buffer(), "<u2") for i in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(shared.value.log10(ids))], ["row", "score"])

    return texts.select("row", "ids").mapInArrow(run, "row long, score double")
