"""Approximate nearest neighbours from balanced posting lists.

Vectors are dealt to lists by their nearest centroids.  Centroids come from
repeated splits at the median, so lists are about equally long, and a vector near
a boundary stands in every list that is almost as close as its closest.  The
centroids are few enough to be held in memory and are searched along a graph of
neighbours; a query reads the lists whose distance is within a ratio of the best.

Lists are joined with their queries in blocks of bounded size, so a list that is
longer than others only has more blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centroids are fitted on, about, and the vectors wanted in a list.
SAMPLE_VECTORS, LIST_VECTORS = 20_000, 250
#: Most centroids; beyond, lists grow longer.
MAX_LISTS = 4096
#: A vector joins, and a query reads, lists up to this ratio of the closest one's distance.
JOIN_RATIO, READ_RATIO = 1.1, 1.35
#: Lists that a vector joins at most, and the part of all lists (at least some) that a query reads at most.
MOST_JOINED, MOST_READ, LEAST_READ = 4, 0.2, 48
#: Neighbours of a centroid in the graph.
DEGREE = 16
BLOCK_VECTORS = 4_000
#: Queries that are compared with a block at once.
QUERIES_AT_ONCE = 16


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of groups of equal size: each group is halved at the median until there are enough."""
    rng = np.random.default_rng(60)
    groups = [vectors]
    while len(groups) < lists and len(groups[0]) >= 4:
        halves = []
        for group in groups:
            pair = group[rng.choice(len(group), 2, replace=False)]
            for _ in range(6):
                side = group @ (pair[0] - pair[1])
                upper = side > np.median(side)
                if not upper.any():
                    break
                pair = np.stack([group[upper].mean(axis=0), group[~upper].mean(axis=0)])
            order = np.argsort(group @ (pair[0] - pair[1]), kind="stable")
            halves += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
        groups = sorted(halves, key=len, reverse=True)
    return np.stack([group.mean(axis=0) for group in groups])


@dataclass
class CentroidGraph:
    """Centroids, each with its nearest others and a few far ones as ``links``."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        count = len(centroids)
        near = np.empty((count, min(DEGREE, count)), dtype=np.int64)
        norms = (centroids**2).sum(axis=1)
        for at in range(0, count, 512):
            apart = norms - 2 * centroids[at : at + 512] @ centroids.T
            near[at : at + 512] = np.argsort(apart, axis=1)[:, : near.shape[1]]
        far = np.random.default_rng(61).integers(0, count, (count, 4))
        return cls(centroids.astype(np.float32), np.concatenate([near, far], axis=1))

    def search(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``wanted`` closest centroids found and their distances, closest first.

        All queries walk at once: each step opens every query's closest unopened
        centroid and keeps the closest of all met so far, some more than wanted.
        """
        beam = wanted + max(12, wanted // 4)
        count, rows = len(self.centroids), np.arange(len(queries))[:, None]
        norms, sizes = (queries**2).sum(axis=1)[:, None], (self.centroids**2).sum(axis=1)

        def apart(places: np.ndarray) -> np.ndarray:
            return norms + sizes[places] - 2 * np.einsum("qd,qpd->qp", queries, self.centroids[places])

        start = np.unique(np.linspace(0, count - 1, min(count, beam)).astype(int))
        places = np.broadcast_to(start, (len(queries), len(start))).copy()
        met = np.zeros((len(queries), count), dtype=bool)
        met[:, start] = True
        distances, opened = apart(places), np.zeros(places.shape, dtype=bool)
        while True:
            waiting = np.where(opened, np.inf, distances)
            best = waiting.argmin(axis=1)[:, None]
            if np.isinf(waiting[rows, best]).all():
                break
            opened[rows, best] = True
            new = self.links[places[rows, best][:, 0]]
            gap = np.where(met[rows, new], np.inf, apart(new))
            met[rows, new] = True
            places, distances = np.concatenate([places, new], axis=1), np.concatenate([distances, gap], axis=1)
            opened = np.concatenate([opened, np.isinf(gap)], axis=1)
            order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            places, distances, opened = places[rows, order], distances[rows, order], opened[rows, order]
        order = np.argsort(distances, axis=1, kind="stable")[:, :wanted]
        return places[rows, order], np.sqrt(np.maximum(distances[rows, order], 0))


def choose_lists(graph: CentroidGraph, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and lists of all pairs where the list is within ``ratio`` of the row's closest."""
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    places, distances = graph.search(unit, most)
    rows, columns = np.nonzero(np.isfinite(distances) & (distances <= ratio * distances[:, :1] + 1e-6))
    return rows, places[rows, columns]


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more vectors as the rows of a matrix; fails unless all are of one length."""
    size = len(column[0])
    numbers = column.cast(pa.list_(pa.float64(), size))
    if isinstance(numbers, pa.ChunkedArray):
        numbers = numbers.combine_chunks()
    return numbers.flatten().to_numpy().reshape(len(column), size)


def _join_lists(graph: Broadcast, ratio: float, most: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            part = batch.slice(at, 2048)
            rows, lists = choose_lists(graph.value, as_matrix(part.column("embedding")), ratio, most)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(pa.array(rows)), part.column("embedding").take(pa.array(rows)), pa.array(lists, pa.int32())],
                names=["vec_id", "embedding", "list"],
            )


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each query with the vector in its row, each computed alike so that equal rows tie."""
    return (vectors * queries).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((queries * queries).sum(axis=1)))


def _nearest(wanted: int, queries: pa.Table, block: pa.Table) -> pa.Table:
    """The ``wanted`` nearest vectors of a block for each of its queries, and all ties with the last."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and block.num_rows:
        ids, query_ids = block.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        vectors, asked = as_matrix(block.column("embedding")), as_matrix(queries.column("embedding"))
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for at in range(0, len(asked), QUERIES_AT_ONCE):
            some, some_ids = asked[at : at + QUERIES_AT_ONCE], query_ids[at : at + QUERIES_AT_ONCE]
            rough = (some / np.linalg.norm(some, axis=1, keepdims=True)) @ unit.T
            rough[some_ids[:, None] == ids] = -np.inf
            least = np.partition(rough, -wanted, axis=1)[:, [-wanted]] if len(ids) > wanted else -np.inf
            rows, near = np.nonzero((rough >= least - 1e-9) & (rough > -np.inf))
            found["query_id"].append(some_ids[rows])
            found["vec_id"].append(ids[near])
            # Where many vectors tie, no more of them are copied at once than the block has.
            for start in range(0, len(near), len(ids)):
                part = slice(start, start + len(ids))
                found["score"].append(cosines(some[rows[part]], vectors[near[part]]))
    return pa.table({
        name: np.concatenate([np.zeros(0, np.float64 if name == "score" else np.int64), *parts]) for name, parts in found.items()
    })


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, wanted: int = 5) -> DataFrame:
    """Find the nearest other vectors of each query by cosine.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers), all of
    one length; other columns are ignored.  ``is_query`` says which rows are
    queries; every usable row is a candidate.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, nearest first and ties by smaller ``vec_id``; fewer
    rows where there are fewer candidates.

    Vectors without a direction (null, zero, or with a null or non-finite
    component) take no part.  A row that repeats an id and its vector counts once.
    Of equal vectors only the ``wanted + 1`` smallest ids can be among the nearest,
    so only those are stored in lists.
    """
    spark = vectors.sparkSession
    good = vectors.select("vec_id", "embedding").where("vec_id is not null").where(usable(F.col("embedding"))).distinct()
    count = good.count()
    share = F.shiftrightunsigned(F.xxhash64("vec_id", F.lit("sample")), 11) / F.lit(float(1 << 53))
    sample = good.where(share < min(1.0, SAMPLE_VECTORS / max(count, 1))).select("embedding").orderBy("embedding").toArrow()
    if not sample.num_rows:
        sample = good.select("embedding").limit(1).toArrow()
    fitted = as_matrix(sample.column("embedding")) if sample.num_rows else np.ones((1, 1))
    fitted = fitted / np.linalg.norm(fitted, axis=1, keepdims=True)
    graph = CentroidGraph.build(balanced_centroids(fitted, min(MAX_LISTS, 1 + count // LIST_VECTORS)))
    shared, lists = spark.sparkContext.broadcast(graph), len(graph.centroids)
    schema = "vec_id long, embedding array<double>, list int"

    wide = good.withColumn("embedding", F.col("embedding").cast("array<double>"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = wide.withColumn("place", F.row_number().over(same)).where(F.col("place") <= wanted + 1).drop("place")
    postings = stored.mapInArrow(partial(_join_lists, shared, JOIN_RATIO, MOST_JOINED), schema)
    most = min(lists, max(LEAST_READ, int(MOST_READ * lists)))
    queries = wide.where(is_query).mapInArrow(partial(_join_lists, shared, READ_RATIO, most), schema)

    # Every list has as many blocks as the mean needs on the whole; each query goes to all blocks of its lists.
    blocks = 1 + MOST_JOINED * count // lists // BLOCK_VECTORS
    postings = postings.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = queries.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInArrow(
        lambda left, right: _nearest(wanted, left, right), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
        .select("query_id", "rank", "vec_id", "score")
    )
