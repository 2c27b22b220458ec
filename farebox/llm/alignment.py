"""Alignment of the tokens that two tokenizers make of the same texts.

Where a token of each ends at the same byte, both sequences are cut; the tokens between two
cuts form a group. Most groups are one token on each side, so the arrays of token ends are
equal over long stretches once one of them is shifted. A stretch is passed by comparing runs of
doubling length at the current shift. Where they differ, the next common end is found token by
token, which gives the new shift.

Texts are taken apart where both tokenizers start afresh, mostly between words. Both have a token
end there, so no group reaches over such a place: each part is aligned by itself, and a part that
occurs again is looked up.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.packing import encoding_of, text_ids
from farebox.llm.storage import store
from farebox.operators.star import checked_broadcast

# Both tokenizers treat the parts between these places alike wherever they stand: before a
# single blank between two words, and after a single line break.
_SEAMS = re.compile(r"(?<=\S)(?= \S)|(?<=\S\n)(?=\S)")
CACHED_PARTS = 400_000
# Of both sides together; bounds what long parts hold.
CACHED_TOKENS = 4_000_000
# A part with more tokens than this on a side is aligned by runs.
SHORT_PART = 32
# Groups with more links than this are counted by distinct ids.
LARGE_GROUP = 1 << 20


class TokenizerPair:
    """Aligned ids of both tokenizers for parts of texts; parts seen lately are kept."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = encoding_of(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table))) for table in (a_bytes, self.b_bytes))
        self.a_lengths, self.b_lengths = self.a_sizes.tolist(), self.b_sizes.tolist()
        self.names = list(map(str, range(max(len(a_bytes), len(self.b_bytes)))))
        # A piece with a blank behind a letter could reach over a seam.
        self.seams = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, tuple | None] = {}
        self.held = 0

    def parts(self, text: str) -> list[str]:
        return _SEAMS.split(" " + text) if self.seams else [" " + text]

    def learn(self, parts: set[str]) -> None:
        """Align the parts not known yet; None where tokens don't spell the part."""
        if len(self.known) > CACHED_PARTS or self.held > CACHED_TOKENS:
            self.known.clear()
            self.held = 0
        new = [part for part in parts if part not in self.known]
        # The second tokenizer puts a blank before a text; parts that lack one get a line break, too.
        ids = self.b.encode([part[1:] if part[0] == " " else "\n" + part for part in new], num_threads=1)
        for part, b in zip(new, ids):
            b = b if part[0] == " " else b[2:]
            a = text_ids(self.a, part)
            # Byte-level tokens always spell their text.
            same = part.encode() == b"".join(map(self.b_bytes.__getitem__, b))
            self.known[part] = self.align(a, b) if same else None
            self.held += len(a) + len(b)

    def align(self, a: list[int], b: list[int]) -> tuple:
        """Of a part's ids: how many there are on each side, the number of groups and their text,
        the linked pairs as 64-bit values, and those of a long part as distinct pairs with counts."""
        names = self.names
        if len(a) == 1 == len(b):
            return 1, 1, 1, f"{names[a[0]]}|{names[b[0]]}", ((a[0] << 32) + b[0]).to_bytes(8, sys.byteorder), None
        if max(len(a), len(b)) > SHORT_PART:
            return self._align_long(np.array(a, np.int32), np.array(b, np.int32))
        groups, pairs = [], array("q")
        for x, y in self._groups(a, b):
            groups.append(",".join([names[i] for i in x]) + "|" + ",".join([names[i] for i in y]))
            pairs.extend([(i << 32) + j for i in x for j in y])
        return len(a), len(b), len(groups), ";".join(groups), pairs.tobytes(), None

    def _groups(self, a: list[int], b: list[int]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids between common ends, found token by token."""
        p = q = j = end_a = end_b = 0
        for i, token in enumerate(a, 1):
            end_a += self.a_lengths[token]
            while end_b < end_a:
                end_b += self.b_lengths[b[j]]
                j += 1
            if end_a == end_b:
                yield a[p:i], b[q:j]
                p, q = i, j

    def _align_long(self, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple:
        found = stretches(np.cumsum(self.a_sizes[a_ids]).tolist(), np.cumsum(self.b_sizes[b_ids]).tolist())
        a, b = (list(map(self.names.__getitem__, side.tolist())) for side in (a_ids, b_ids))
        groups: list[str] = []
        for p, i, q, j, single in found:
            if single:
                groups += map("|".join, zip(a[p:i], b[q:j]))
            else:
                groups.append(",".join(a[p:i]) + "|" + ",".join(b[q:j]))
        return len(a), len(b), len(groups), ";".join(groups), b"", _links(a_ids, b_ids, found)


def stretches(a: list[int], b: list[int]) -> list[tuple[int, int, int, int, bool]]:
    """Token ranges (from, to, from, to) of both sequences between common ends, in order.
    ``a`` and ``b`` rise to the same last end. The last value marks ranges that pair off one
    to one; any other range is one group."""
    out = []
    i = j = 0
    while i < len(a):
        p, q, step = i, j, 1
        while i < len(a) and a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, step * 2
        if i >= len(a):
            i, j = len(a), len(b)
        while step > 1 and i < len(a):
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i > p:
            out.append((p, i, q, j, True))
        if i < len(a):
            p, q = i, j
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            out.append((p, i, q, j, False))
    return out


def _links(a: np.ndarray, b: np.ndarray, found: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs (first id times 2 ** 32 plus second) and how often each occurs."""
    ranges = np.array(found, np.int64)
    single = ranges[:, 4] == 1
    sizes = np.stack([ranges[:, 1] - ranges[:, 0], ranges[:, 3] - ranges[:, 2]], 1)
    keys = (a.astype(np.int64) << 32)[np.repeat(single, sizes[:, 0])] + b[np.repeat(single, sizes[:, 1])]
    products = np.where(single, 0, sizes[:, 0] * sizes[:, 1])
    large = products > LARGE_GROUP
    small = np.where(large, 0, products)
    group = np.repeat(np.arange(len(ranges)), small)
    place = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    rows, columns = ranges[group, 0] + place // sizes[group, 1], ranges[group, 2] + place % sizes[group, 1]
    pairs, counts = np.unique(np.concatenate([keys, (a[rows].astype(np.int64) << 32) + b[columns]]), return_counts=True)
    for p, i, q, j, _ in ranges[large]:
        (x, nx), (y, ny) = np.unique(a[p:i], return_counts=True), np.unique(b[q:j], return_counts=True)
        more = ((x.astype(np.int64) << 32)[:, None] + y).ravel()
        pairs, where = np.unique(np.concatenate([pairs, more]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, np.outer(nx, ny).ravel()])).astype(np.int64)
    return pairs, counts


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``groups`` and ``links``.

    ``ranks_file`` is a byte-level vocabulary (a token in base64 and its rank per line), applied
    to a blank and the text; ``model_file`` is a sentencepiece model that adds that blank itself.
    ``groups`` lists the ids of each group as ``a1,a2|b1``, parted by semicolons. ``links`` holds
    each distinct ``pair`` of ids that share a group (first id times 2 ** 32 plus the second) and
    the ``times`` it does. Null and empty texts, and those that the pieces don't spell byte
    by byte, have no tokens.
    """
    files = []
    for path in (ranks_file, model_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    link = pa.struct([("pair", pa.int64()), ("times", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TokenizerPair(*shared.value)
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                texts = [both.parts(text) if text else [] for text in part["text"].to_pylist()]
                both.learn(set(chain.from_iterable(texts)))
                rows = [_align(both, parts) for parts in texts]
                ends = np.cumsum([0, *(len(row[4]) for row in rows)])
                links = pa.StructArray.from_arrays([pa.array(np.concatenate([row[k] for row in rows]), pa.int64()) for k in (4, 5)], fields=list(link))
                columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, times: long>>")


_NOTHING = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


def _align(both: TokenizerPair, parts: list[str]) -> tuple:
    aligned = [both.known[part] for part in parts]
    if not aligned or None in aligned:
        return _NOTHING
    n_a, n_b, n_groups, groups, pairs, long = zip(*aligned)
    pairs, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
    counted = [links for links in long if links]
    if counted:
        pairs, where = np.unique(np.concatenate([pairs, *(more for more, _ in counted)]), return_inverse=True)
        times = np.bincount(where, np.concatenate([times, *(n for _, n in counted)])).astype(np.int64)
    return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), pairs, times


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (from ``align_tokens``, stored) with ``n_links``, ``n_best`` and ``count_sum``
    in place of ``links``.

    A pair counts as many documents as hold it linked. ``count_sum`` adds that up over a
    document's links; ``n_best`` are its links with the pair that counts most for their first id.
    """
    aligned = store(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    linked = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = store(linked.groupBy("pair").agg(F.count("*").alias("docs")), "link-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    counts = store(counts.join(most, first == F.col("first")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "link-counts")
    totals = linked.join(checked_broadcast(counts), "pair").groupBy(F.col("row").alias("r"))
    totals = totals.agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    scores = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    kept = [name for name in aligned.columns if name not in ("row", "links")]
    return aligned.drop("links").join(totals, F.col("row") == F.col("r"), "left").select(*kept, *scores)
