"""Packing documents into training windows next to documents on the same subject.

Documents are sorted by subject, the token ids that are most frequent in them for how few other
documents have them, and cut into shards of ``SHARD`` neighbours. A subject of any size thus
spreads over as many shards and tasks as it needs. Each shard keeps a BM25 inverted index over its
documents' token ids, weighed by how many documents of the whole corpus have an id. It starts a
window with the longest unused document and fills it with the unused documents that rank best
for the seed. Whole documents come first; when none fits, the best one is cut and its rest stays
available. So only the last window of a shard has room left.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import store

SHARD = 1024
# Shards that a task packs one after the other, at most.
SHARDS_PER_TASK = 64
IDS = 1 << 16
# How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Unicode's blanks, in runs so long that looking for the word behind them could fail.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(maxsize=1)
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={})


def text_ids(encoding: tiktoken.Encoding, text: str, special: Mapping[str, int] = {}) -> list[int]:
    """Ids of a text of any length; names in ``special`` give their id."""
    found = [name for name in special if name in text]
    if found:
        parts = re.split("(" + "|".join(map(re.escape, sorted(found, key=len, reverse=True))) + ")", text)
        return [i for part in parts for i in ([special[part]] if part in special else text_ids(encoding, part))]
    ids, start = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) >= 100000 else ():
        # The last blank before a word belongs to that word.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start : run.start()]) + encoding.encode_ordinary(text[run.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:] if start else text)


def tokenize(
    docs: DataFrame, ranks_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", special: Mapping[str, int] = {}
) -> DataFrame:
    """(doc_id, tokens): each text's ids, then ``end_id``, as little-endian 16-bit values.

    ``ranks_file`` lists a byte-level vocabulary of up to 65,536 ids, a token in base64 and
    its rank per line. Null texts count as empty; a special token's name is plain
    text unless ``special`` gives its id.
    """
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                tokens = [np.array([*text_ids(encoding, text or "", special), end_id], "<u2").tobytes() for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, tokens binary")


def pack(
    docs: DataFrame, ranks_file: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", special: Mapping[str, int] = {}
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids`` (little-endian 32-bit values), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence.

    Every id of every document, ``end_id`` included, is in exactly one piece. Rows without
    an id and repeated rows are packed like all others.
    """
    tokens = store(tokenize(docs, ranks_file, end_id, id_col, text_col, special), "tokens")
    corpus = count_ids(tokens)
    shared = docs.sparkSession.sparkContext.broadcast(corpus)
    shards = max(1, -(-corpus.docs // SHARD))
    tasks = min(shards, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-shards // SHARDS_PER_TASK)))
    # The row number tells equal rows apart, so that any number of them can be split.
    numbered = _with_subject(tokens.withColumn("row", F.monotonically_increasing_id()), shared)
    ordered = numbered.repartitionByRange(tasks, "subject", "row").sortWithinPartitions("subject", "row").select("doc_id", "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for shard in _shards(batches):
            tokens = [np.frombuffer(t, "<u2") for t in shard["tokens"].to_pylist()]
            pieces = np.array(pack_shard(tokens, window, shared.value), np.int64).reshape(-1, 5)
            row, start, length, own, offset = pieces.T
            packed = {
                "doc_id": shard["doc_id"].take(pa.array(row)),
                "start": start,
                "length": length,
                "ids": pa.array([tokens[r][s : s + n].astype("<u4").tobytes() for r, s, n in pieces[:, :3]], pa.binary()),
                "doc_tokens": np.array([len(t) for t in tokens], np.int64)[row],
                "sequence_id": sequence + own,
                "offset": offset,
            }
            yield from pa.table(packed).combine_chunks().to_batches()
            sequence += int(own.max()) + 1

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return ordered.mapInArrow(run, schema)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in pieces of ``SHARD``; the last takes what is left, up to twice as many."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting else table
        while len(waiting) >= 2 * SHARD:
            yield waiting.slice(0, SHARD)
            waiting = waiting.slice(SHARD)
    if waiting:
        yield waiting


@dataclass(frozen=True)
class IdCounts:
    """How many documents there are, their mean length in ids, and how many have each id."""

    docs: int
    mean_length: float
    with_id: np.ndarray

    @property
    def rarity(self) -> np.ndarray:
        """BM25's weight of each id; ids in over half of the documents tell nothing and weigh 0."""
        return np.maximum(0, np.log((self.docs - self.with_id + 0.5) / (self.with_id + 0.5)))


def distinct_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order and how often each occurs; for short texts faster than NumPy's own."""
    ordered = np.sort(ids)
    first = np.ones(len(ids) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:-1])
    at = first.nonzero()[0]
    return ordered[at[:-1]], at[1:] - at[:-1]


def count_ids(tokens: DataFrame) -> IdCounts:
    """Counts over all documents. Every task sends one row per id of the vocabulary at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(IDS + 2, np.int64)
        for batch in batches:
            for text in batch["tokens"]:
                ids = np.frombuffer(text.as_buffer(), "<u2")
                counts[distinct_ids(ids)[0]] += 1
                counts[IDS:] += 1, len(ids)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    totals = np.zeros(IDS + 2, np.int64)
    for row in tokens.select("tokens").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        totals[row["id"]] = row["n"]
    docs, length = totals[IDS:].tolist()
    return IdCounts(docs, length / max(1, docs), totals[:IDS])


def _with_subject(tokens: DataFrame, shared) -> DataFrame:
    """``tokens`` with ``subject``: the three ids that stand out most in the document, as one number.
    Ids that no other document has are no subject."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.where(shared.value.with_id > 1, shared.value.rarity, 0)
        for batch in batches:
            subjects = np.zeros(len(batch), np.int64)
            for row, text in enumerate(batch["tokens"]):
                ids, count = distinct_ids(np.frombuffer(text.as_buffer(), "<u2"))
                for i in ids[np.argsort(-count * weight[ids], kind="stable")[:3]].tolist():
                    subjects[row] = subjects[row] << 16 | i
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(subjects)], [*batch.schema.names, "subject"])

    return tokens.mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, tokens binary, row long, subject long")


class Bm25Index:
    """BM25 over the token ids of some documents, with the whole corpus' counts."""

    def __init__(self, docs: list[np.ndarray], corpus: IdCounts, k1: float = 1.2, b: float = 0.75):
        found = [distinct_ids(d) for d in docs]
        size = np.array([len(d) for d in docs], float)
        terms = np.concatenate([t for t, _ in found])
        counts = np.concatenate([c for _, c in found]).astype(float)
        owner = np.repeat(np.arange(len(docs)), [len(t) for t, _ in found])
        weight = corpus.rarity[terms] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * size[owner] / max(1, corpus.mean_length)))
        useful = (weight > 0) & (np.bincount(terms, minlength=IDS)[terms] > 1)
        order = np.flatnonzero(useful)[np.argsort(terms[useful], kind="stable")]
        self._owner, self._weight, self._docs = owner[order], weight[order], len(docs)
        self._first = np.searchsorted(terms[order], np.arange(IDS + 1))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Score of every document for a query's distinct ids."""
        terms = np.unique(query)
        first, size = self._first[terms], self._first[terms.astype(np.int64) + 1] - self._first[terms]
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        return np.bincount(self._owner[at], self._weight[at], self._docs)


def pack_shard(tokens: list[np.ndarray], window: int, corpus: IdCounts) -> list[tuple[int, int, int, int, int]]:
    """Pieces (row, start, length, sequence, offset) of one shard's documents."""
    pieces, sequence = [], 0
    start = np.zeros(len(tokens), np.int64)
    size = np.array([len(t) for t in tokens], np.int64)
    for row in np.flatnonzero(size >= window):
        for _ in range(size[row] // window):
            pieces.append((row, start[row], window, sequence, 0))
            start[row] += window
            sequence += 1
    left = size - start
    index = Bm25Index([t[s:] for t, s in zip(tokens, start)], corpus)
    for seed in np.argsort(-left, kind="stable"):
        while left[seed]:
            room, ranked = window, None
            take = seed
            while True:
                length = min(room, left[take])
                pieces.append((take, start[take], length, sequence, window - room))
                start[take] += length
                left[take] -= length
                room -= length
                if not room or not left.any():
                    break
                if ranked is None:
                    ranked = np.argsort(-index.scores(tokens[seed][-window:]), kind="stable")
                    ranked = ranked[left[ranked] > 0]
                ranked = ranked[left[ranked] > 0]
                fits = left[ranked] <= room
                take = ranked[fits.argmax()] if fits.any() else ranked[0]
            sequence += 1
    return pieces
