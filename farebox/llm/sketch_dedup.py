"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set holds the hashes of its distinct word shingles; its sketch is the
``SKETCH`` smallest of them. One hash function serves both, so the smallest values of two
sets' union are found in their sketches.

1. Documents with equal sets form a class, and only its smallest id goes on.
2. Inverted lists are kept for runs of four neighbouring sketch values (two for tiny
   sets). A single common shingle would put a large share of a corpus in one list; a run
   hardly ever does. Sets with a similarity of 0.8 share a run: always if their union has
   up to 64 shingles, else with a probability above 0.999998.
3. Every list links its members to its smallest id, the hub. Two members of one list are
   then both in the hub's ball, so all pairs that could be similar lie within balls.
4. Members are compared with their hub. Where a ball still falls into several groups, the
   documents outside its largest group are compared with the whole ball, in blocks of
   bounded size. The two sketches estimate the similarity first; the full sets decide.

No pairs are listed but those that are similar, and no list or ball is cut short.

Rows without an id take part in nothing and come back as their own, kept; rows that share
an id are one document with several texts. Null and blank texts have an empty set and are
linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.hashing import mix, shingles, text_chunks
from farebox.llm.storage import store
from farebox.operators.star import checked_broadcast

SKETCH = 64
BLOCK = 256
_TOP = np.uint64(2**64 - 1)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, itself included) and ``kept`` (it is that id).

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` (80 or more) of their union.
    """
    if percent < 80:
        raise ValueError("the inverted lists find pairs of 80 percent and more")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = store(_sketches(texts, width), "sketches")
    classes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("d1", "d2").agg(F.min("doc_id").alias("leader"))
    classes = store(classes, "classes")
    leaders = sketches.join(classes.select("leader", F.col("d1").alias("c1"), F.col("d2").alias("c2")), F.expr("doc_id = leader AND d1 = c1 AND d2 = c2"))
    balls = store(_balls(leaders.select("leader", "n_shingles", "sketch")), "balls")
    members = checked_broadcast(store(balls.select("hub").union(balls.select("leader")).distinct(), "members").toDF("doc_id"))
    sets = store(_sets(texts.join(members, "doc_id", "left_semi"), width), "sets")

    to_hub = _compare(_against_hub(balls, sets), percent)
    links = store(to_hub, "links")
    groups = store(connected_components(links), "groups")
    rest = store(_compare(_against_ball(balls, groups, sets), percent), "links")
    if not rest.isEmpty():
        groups = connected_components(links.union(rest))

    named = classes.join(groups, F.col("leader") == F.col("id"), "left")
    named = named.select(F.col("d1").alias("c1"), F.col("d2").alias("c2"), F.coalesce("component", "leader").alias("found"))
    out = sketches.join(named, F.expr("d1 = c1 AND d2 = c2 AND n_shingles > 0 AND doc_id IS NOT NULL"), "left")
    component = F.coalesce("found", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _lists(values: list[np.ndarray], dtype: pa.DataType = pa.int64()) -> pa.ListArray:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64), dtype))


def _shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for start, end, words in text_chunks(column):
        hashes, first = words.hashes, words.first
        yield start, end, [np.unique(shingles(hashes[first[i] : first[i + 1]], width)) for i in range(end - start)]


def _sketches(texts: DataFrame, width: int) -> DataFrame:
    """Set size, digest of the whole set (``d1``, ``d2``) and sketch of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, sets in _shingle_sets(batch["text"], width):
                digests = np.array([[mix(s).sum(dtype=np.uint64), mix(s ^ _TOP).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), _lists([s[:SKETCH] for s in sets])],
                    ["doc_id", "n_shingles", "d1", "d2", "sketch"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_shingles long, d1 long, d2 long, sketch array<long>")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """(id, shingles): each text's whole set, in rising order of the unsigned hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, sets in _shingle_sets(batch["text"], width):
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:end], _lists(sets)], ["id", "shingles"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, shingles array<long>")


def run_keys(sketch: np.ndarray, size: int) -> np.ndarray:
    """Keys of the inverted lists of one set: runs of neighbouring sketch values.

    With a similarity of 0.8, a union of up to 15 shingles leaves a common run of two, and
    one of 16 to 64 a common run of four; 13 shingles is the least that the latter allows.
    """
    keys = []
    for length, wanted in ((2, size <= 15), (4, size >= 13)):
        if wanted and len(sketch) >= length:
            key = np.full(len(sketch) - length + 1, length, np.uint64)
            for k in range(length):
                key = mix(key) + sketch[k : len(sketch) - length + 1 + k]
            keys.append(mix(key))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _balls(leaders: DataFrame) -> DataFrame:
    """(hub, leader): the members of each inverted list and the list's smallest id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = _flat(batch["sketch"])
            keys = [run_keys(flat[a:b], n) for a, b, n in zip(offsets[:-1], offsets[1:], batch["n_shingles"].to_numpy())]
            ids = np.repeat(batch["leader"].to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)) if keys else pa.array([], pa.int64()), pa.array(ids)], ["key", "leader"])

    kind = leaders.schema["leader"].dataType.simpleString()
    postings = leaders.mapInArrow(run, f"key long, leader {kind}")
    shared = postings.groupBy("key").agg(F.min("leader").alias("hub"), F.count("*").alias("n")).where("n > 1").select(F.col("key").alias("list"), "hub")
    return postings.join(shared, F.expr("key = list AND leader <> hub")).select("hub", "leader").distinct()


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column as one unsigned array, with each row's offsets."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy().view(np.uint64), offsets


def _against_hub(balls: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks of a hub (left) and its members (right)."""
    sizes = balls.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    right = balls.join(sizes.withColumnRenamed("hub", "h"), F.col("hub") == F.col("h"))
    right = right.select("hub", F.lit(0).cast("long").alias("i"), F.expr("pmod(xxhash64(leader), blocks)").alias("j"), F.lit(False).alias("left"), F.col("leader").alias("node"), F.col("leader").alias("group"))
    left = sizes.select("hub", F.lit(0).cast("long").alias("i"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("j"), F.lit(True), F.col("hub"), F.col("hub"))
    return right.union(left).join(sets, F.col("node") == F.col("id"))


def _against_ball(balls: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks of the documents outside a ball's largest group (left) and of all (right)."""
    rows = balls.union(balls.select("hub", "hub").distinct())
    rows = rows.join(groups, F.col("leader") == F.col("id"), "left").select("hub", "leader", F.coalesce("component", "leader").alias("group"))
    counts = rows.groupBy("hub", "group").agg(F.count("*").alias("n"))
    main = counts.groupBy("hub").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    # A ball of two was settled by the comparison with its hub.
    main = main.where("all > most AND all > 2").select(
        F.col("hub").alias("h"), "main", F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("lefts"), F.ceil(F.col("all") / BLOCK).alias("rights")
    )
    open_balls = store(rows.join(main, F.col("hub") == F.col("h")), "open-balls")
    own = "pmod(xxhash64(leader), {})"
    left = open_balls.where(F.col("group") != F.col("main")).select(
        "hub", F.expr(own.format("lefts")).alias("i"), F.explode(F.expr("sequence(0L, rights - 1)")).alias("j"), F.lit(True).alias("left"), F.col("leader").alias("node"), "group"
    )
    right = open_balls.select("hub", F.explode(F.expr("sequence(0L, lefts - 1)")).alias("i"), F.expr(own.format("rights")).alias("j"), F.lit(False), F.col("leader"), "group")
    return left.union(right).join(sets, F.col("node") == F.col("id"))


def _compare(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the left and the right rows of each block that are in
    different groups; of those from one row to one group, a single link."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, groups, left = (table[c].to_numpy() for c in ("node", "group", "left"))
        values = table["shingles"].combine_chunks()
        flat, offsets = _flat(values)
        sets = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        a, b = links_between(sets, nodes, groups, np.flatnonzero(left), np.flatnonzero(~left), percent)
        return pa.table({"a": a, "b": b})

    kind = blocks.schema["node"].dataType.simpleString()
    return blocks.select("hub", "i", "j", "left", "node", "group", "shingles").groupBy("hub", "i", "j").applyInArrow(run, f"a {kind}, b {kind}")


def links_between(sets: list[np.ndarray], nodes: np.ndarray, groups: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of the rows numbered ``left`` and ``right``: sketches choose, full
    sets decide. An estimate may lie five standard errors below the limit."""
    sizes = np.array([len(s) for s in sets])
    sketch = np.full((len(right), SKETCH), _TOP)
    for row, r in enumerate(right):
        sketch[row, : min(SKETCH, sizes[r])] = sets[r][:SKETCH]
    last = np.where(sizes[right] >= SKETCH, sketch[:, -1], _TOP)
    least = percent / 100
    from_, to = [nodes[:0]], [nodes[:0]]
    for x in left:
        own = sets[x][:SKETCH]
        reach = np.minimum(last, own[-1] if sizes[x] >= SKETCH else _TOP)
        common = ((own[np.minimum(np.searchsorted(own, sketch), len(own) - 1)] == sketch) & (sketch <= reach[:, None])).sum(1)
        union = np.searchsorted(own, reach, "right") + ((sketch <= reach[:, None]) & (np.arange(SKETCH) < sizes[right][:, None])).sum(1) - common
        bound = least - 5 * np.sqrt(least * (1 - least) / np.maximum(union, 1))
        fits = 100 * np.minimum(sizes[right], sizes[x]) >= percent * np.maximum(sizes[right], sizes[x])
        near = right[fits & (groups[right] != groups[x]) & (common >= bound * union)]
        if not len(near):
            continue
        theirs = np.concatenate([sets[r] for r in near])
        hits = sets[x][np.minimum(np.searchsorted(sets[x], theirs), sizes[x] - 1)] == theirs
        shared = np.add.reduceat(hits, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
        linked = near[100 * shared >= percent * (sizes[near] + sizes[x] - shared)]
        linked = linked[np.unique(groups[linked], return_index=True)[1]]
        from_.append(np.full(len(linked), nodes[x]))
        to.append(nodes[linked])
    return np.concatenate(from_), np.concatenate(to)
