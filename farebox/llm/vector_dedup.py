"""Near-duplicate vectors by product quantisation.

Vectors of length one are dealt into inverted lists around coarse centres, and the rest
(vector minus centre) is coded as one of 256 values in each of eight subspaces. There are as
many lists as keep about ``LIST`` vectors in each, up to a fifth of ``FIT_ROWS``; beyond that
the lists grow.

A vector also searches the lists around its own whose border is near. How near is measured:
``ASKED`` vectors are compared with all others, and the border that their farthest neighbour
lies across, with a margin, holds for every vector. Vectors that vary in few directions thus
search more lists than vectors whose neighbours lie anywhere around them.

In a list, a table of distances to the subspace values gives the distance to every coded
vector; as the coding error of each is stored, no neighbour is lost there, and exact cosines
decide. Lists and searches are cut into blocks, so no task holds more than ``BLOCK`` of each.

Equal vectors are searched for once. Centres and codes are fitted to ``FIT_ROWS`` vectors;
all vectors are indexed and searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.storage import store
from farebox.llm.training import labelled_sample

FIT_ROWS = 20_000
BLOCK = 1024
PARTS = 8
LIST = 200
ASKED = 2048
MARGIN = 1.25


@dataclass(frozen=True)
class Quantizer:
    centres: np.ndarray
    codebooks: list[np.ndarray]
    bounds: list[slice]

    def code(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors minus centres, and how far each coded vector is off."""
        codes = np.stack([_nearest(rest[:, b], book) for b, book in zip(self.bounds, self.codebooks)], 1)
        return codes.astype(np.uint8), np.linalg.norm(rest - self.decode(codes), axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, k]] for k, book in enumerate(self.codebooks)], 1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1))


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_squares(rows[i : i + 4096], centres).argmin(1) for i in range(0, len(rows), 4096)] or [np.zeros(0, np.int64)])


def _k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = rows[np.random.default_rng(7).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(rows, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def fit_quantizer(rows: np.ndarray, lists: int) -> Quantizer:
    centres = _k_means(rows, max(1, min(lists, len(rows) // 5)))
    rest = rows - centres[_nearest(rows, centres)]
    edges = np.linspace(0, rows.shape[1], min(PARTS, rows.shape[1]) + 1).astype(int)
    bounds = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
    return Quantizer(centres, [_k_means(rest[:, b], 256) for b in bounds], bounds)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of one length as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_links(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors with at least
    that cosine), ``component_id`` (smallest id reachable by links) and ``kept``.

    Vectors that are null, zero or hold null or non-finite values link with nothing, as do
    rows without an id. Vectors of different lengths don't link; each length is searched on its
    own, so there should be few.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = store(rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector")), "vectors")
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"))
    classes = store(classes, "vector-classes")
    lengths = classes.groupBy(F.size("vector").alias("length")).count().where("count > 1").orderBy("length").collect()
    found = [_search(classes.where(F.size("vector") == r["length"]), r["count"], cosine) for r in lengths]
    if found:
        found = store(reduce(DataFrame.union, found), "vector-links")
        links = found.groupBy("a").agg(F.sum("n").alias("n")).where("n > 0")
        groups = connected_components(found.select("a", "b"))
        named = classes.join(links, F.col("leader") == F.col("a"), "left").join(groups, F.col("leader") == F.col("id"), "left")
    else:
        named = classes.withColumns({"n": F.lit(0), "component": F.col("leader")})
    named = named.select(F.col("vector").alias("v"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "leader").alias("component"))
    rows = rows.join(named, F.col("vector") == F.col("v"), "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _border(indexed: DataFrame, asked: np.ndarray, q: Quantizer, cosine: float) -> float:
    """How far beyond the border of its own list a vector has to search for its neighbours."""
    shared = indexed.sparkSession.sparkContext.broadcast((asked, _beyond(asked, q.centres)[0]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, beyond = shared.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                row, column = np.nonzero(asked @ _matrix(part["vector"]).T >= cosine)
                if len(row):
                    yield pa.RecordBatch.from_pydict({"beyond": [beyond[row, part["list"].to_numpy()[column]].max()]})

    farthest = indexed.select("vector", "list").mapInArrow(measure, "beyond double").agg(F.max("beyond")).first()[0] or 0.0
    # Where hardly any vector has a neighbour: two deviations of a step in a random direction.
    reach = np.sqrt(2 - 2 * cosine)
    return min(reach, max(MARGIN * farthest, 2 * reach / np.sqrt(asked.shape[1]))) + 1e-9


def _beyond(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each row to the border between its own list and every other, and to the
    centres."""
    squares = _squares(rows, centres)
    between = np.sqrt(_squares(centres[squares.argmin(1)], centres)) + 1e-12
    return (squares - squares.min(1)[:, None]) / (2 * between), np.sqrt(squares)


def _search(classes: DataFrame, total: int, cosine: float) -> DataFrame:
    """(a, b, n): per block, how many vectors ``a`` links to, and links that join the same
    groups as all links of the block. ``classes`` holds ``total`` vectors of one length."""
    sample = _matrix(labelled_sample(classes, FIT_ROWS, "leader").select("vector").toArrow()["vector"])
    quantizer = fit_quantizer(sample, max(1, total // LIST))
    shared = classes.sparkSession.sparkContext.broadcast(quantizer)
    reach = np.sqrt(2 - 2 * cosine)
    kind = classes.schema["leader"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        for batch in batches:
            rows = _matrix(batch["vector"])
            own = _nearest(rows, q.centres)
            rest = rows - q.centres[own]
            codes, off = q.code(rest)
            columns = {"leader": batch["leader"], "copies": batch["copies"], "vector": batch["vector"], "list": own, "radius": np.linalg.norm(rest, axis=1), "code": pa.array([c.tobytes() for c in codes], pa.binary()), "off": off}
            yield pa.RecordBatch.from_pydict(columns)

    indexed = store(classes.mapInArrow(index, f"leader {kind}, copies long, vector array<double>, list long, radius double, code binary, off double"), "vector-index")
    radii = dict(indexed.groupBy("list").agg(F.max("radius")).toArrow().to_pandas().itertuples(index=False, name=None))
    radius = np.array([radii.get(k, -np.inf) for k in range(len(quantizer.centres))])
    chosen = np.random.default_rng(7).permutation(len(sample))[:ASKED]
    border = _border(indexed, sample[chosen], quantizer, cosine)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value.centres
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                beyond, away = _beyond(_matrix(part["vector"]), centres)
                row, probed = np.nonzero((beyond <= border) & (away - radius <= reach + 1e-9))
                yield pa.RecordBatch.from_pydict({"leader": part["leader"].take(pa.array(row)), "vector": part["vector"].take(pa.array(row)), "list": probed})

    probes = indexed.select("leader", "vector").mapInArrow(probe, f"leader {kind}, vector array<double>, list long")
    probes = store(probes, "vector-probes")
    blocks = lambda rows, name: rows.groupBy(F.col("list").alias("l")).agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = store(blocks(indexed, "held").join(blocks(probes, "asked"), "l"), "vector-blocks")
    own = "pmod(xxhash64(leader), {})"
    held = indexed.join(sizes, F.col("list") == F.col("l")).select("list", F.expr(own.format("held")).alias("i"), F.explode(F.expr("sequence(0L, asked - 1)")).alias("j"), "leader", "copies", "vector", "code", "off")
    asked = probes.join(sizes, F.col("list") == F.col("l")).select("list", F.explode(F.expr("sequence(0L, held - 1)")).alias("i"), F.expr(own.format("asked")).alias("j"), "leader", F.lit(None).cast("long").alias("copies"), "vector", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("off"))

    def compare(table: pa.Table) -> pa.Table:
        entry = table["code"].is_valid()
        entries, queries = table.filter(entry), table.filter(pc.invert(entry))
        if not len(entries) or not len(queries):
            return pa.table({"a": table["leader"][:0], "b": table["leader"][:0], "n": pa.array([], pa.int64())})
        return _link_block(entries, queries, shared.value, cosine, reach)

    return held.union(asked).groupBy("list", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}, n long")


def _link_block(entries: pa.Table, queries: pa.Table, q: Quantizer, cosine: float, reach: float) -> pa.Table:
    ids, asking = entries["leader"].to_numpy(), queries["leader"].to_numpy()
    vectors, wanted = _matrix(entries["vector"]), _matrix(queries["vector"])
    codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    limit = (reach + entries["off"].to_numpy() + 1e-9) ** 2
    rest = wanted - q.centres[entries["list"][0].as_py()]
    distance = np.zeros((len(asking), len(ids)))
    for k, (bounds, book) in enumerate(zip(q.bounds, q.codebooks)):
        distance += _squares(rest[:, bounds], book)[:, codes[:, k]]
    row, column = np.nonzero(distance <= limit)
    exact = np.concatenate([np.einsum("ij,ij->i", wanted[row[s : s + 65536]], vectors[column[s : s + 65536]]) for s in range(0, len(row), 65536)] or [np.zeros(0)])
    linked = (exact >= cosine) & (asking[row] != ids[column])
    row, column = row[linked], column[linked]
    links = np.bincount(row, entries["copies"].to_numpy()[column], len(asking)).astype(np.int64)
    # Within the block, every linked vector ends up with the smallest entry it can reach.
    low, before = np.arange(len(ids)), None
    top = np.full(len(asking), len(ids))
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(top, row, low[column])
        np.minimum.at(low, column, top[row])
    some, held = np.unique(row), np.unique(column)
    a = np.concatenate([asking[some], ids[held]])
    b = np.concatenate([ids[top[some]], ids[low[held]]])
    return pa.table({"a": a, "b": b, "n": np.concatenate([links[some], np.zeros(len(held), np.int64)])})
