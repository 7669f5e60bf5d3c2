"""Exact top-k search by inner product with a dual cover tree.

Every task turns its share of the vectors into cover trees, block by block,
and searches them with a tree over the queries. A pair of nodes is passed over
when even their covering radii leave no score as good as the worst k-th score
among the queries of the node. Queries go out in batches of bounded size, one
after another, so that no more than one batch is held anywhere; the vectors are
never moved, and only the best k of each task are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.llm.common import staged

SCALE = 1024
LEAF = 64
#: Vectors per tree, and queries sent to the tasks at once.
BLOCK = 8192
QUERIES = 20_000


@dataclass
class Node:
    """Vectors within ``radius`` of ``center``; an inner node has children
    whose centers cover its vectors at half the radius."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, center: int | None = None) -> Node:
    """A cover tree: centers of one level are further apart than the radius
    that they cover, and that radius halves from level to level."""
    rows = np.arange(len(vectors)) if rows is None else rows
    center = int(rows[0]) if center is None else center
    away = np.linalg.norm(vectors[rows] - vectors[center], axis=1)
    node = Node(rows, vectors[center], float(away.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    centers, nearest, owner = [center], away, np.zeros(len(rows), dtype=int)
    while nearest.max() > node.radius / 2:
        if len(centers) > len(rows) // 8:  # nothing to gain: too evenly spread
            return node
        far = int(nearest.argmax())
        away = np.linalg.norm(vectors[rows] - vectors[rows[far]], axis=1)
        owner[away < nearest] = len(centers)
        nearest = np.minimum(nearest, away)
        centers.append(int(rows[far]))
    node.children = [cover_tree(vectors, rows[owner == i], c) for i, c in enumerate(centers) if (owner == i).any()]
    return node


class Best:
    """The k best (score, smallest id) of each query so far."""

    def __init__(self, n: int, k: int):
        self.k, self.floor = k, np.full(n, -np.inf)
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(n)]

    def add(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` of some queries (rows) with some vectors (columns)."""
        hits = (scores >= self.floor[queries][:, None]) & (own[:, None] != ids)
        for i in np.flatnonzero(hits.any(axis=1)).tolist():
            q, which = int(queries[i]), np.flatnonzero(hits[i])
            pairs = self.found[q] + list(zip((-scores[i, which]).tolist(), ids[which].tolist()))
            self.found[q] = sorted(pairs)[:self.k]
            if len(self.found[q]) == self.k:
                self.floor[q] = -self.found[q][-1][0]


def search(query_tree: Node, queries: np.ndarray, own: np.ndarray, tree: Node, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Descend both trees together, the most promising pairs first."""
    def bound(q: Node, r: Node) -> float:
        a, b = np.linalg.norm(q.center), np.linalg.norm(r.center)
        most = float(q.center.astype(float) @ r.center) + a * r.radius + b * q.radius + q.radius * r.radius
        return most + 1e-9 * abs(most) + 1

    todo = [(bound(query_tree, tree), query_tree, tree)]
    while todo:
        most, q, r = todo.pop()
        if most < best.floor[q.rows].min():
            continue
        if not q.children and not r.children:
            best.add(q.rows, ids[r.rows], own[q.rows], (queries[q.rows] @ vectors[r.rows].T).astype(np.int64))
        elif r.children and (r.radius >= q.radius or not q.children):
            todo += sorted(((bound(q, c), q, c) for c in r.children), key=lambda x: x[0])
        else:
            todo += sorted(((bound(c, r), c, r) for c in q.children), key=lambda x: x[0])


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part, and their scaled integer vectors, short ones filled
    up with zeros. NULL vectors and such with NULL, NaN or infinite parts don't."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    whole = np.asarray(column.is_valid())
    whole[row[~np.isfinite(flat)]] = False
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(SCALE * np.where(np.isfinite(flat), flat, 0))
    return np.flatnonzero(whole), out[whole]


def _exact(vectors: np.ndarray, width: int) -> np.ndarray:
    """``width`` components each; integers once doubles might round."""
    vectors = np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))
    return vectors if np.abs(vectors).max(initial=0) < 2 ** 23 else vectors.astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, max_queries: int = QUERIES) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables have vec_id and embedding. A query doesn't find its own id.
    Ties go to the smaller id; with fewer than k vectors, all are returned.
    Rows without an id take no part, repeated rows count each. Scores have to
    fit into 64 bits. Returns query_id, rank, vec_id, score.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null").select("vec_id", "embedding")
    queries = queries.where("vec_id is not null").select("vec_id", "embedding")
    batches = max(1, -(-queries.count() // max_queries))
    found = None
    for number in range(batches):
        batch = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).toArrow().combine_chunks()
        rows, wanted = _integers(batch.column("embedding").combine_chunks()) if len(batch) else (np.zeros(0, int), np.zeros((0, 0)))
        own = batch.column("vec_id").to_numpy()[rows]
        wanted = _exact(wanted, wanted.shape[1])
        shared = spark.sparkContext.broadcast((wanted, own))
        result = staged(vectors.mapInArrow(_searcher(shared, k), "query int, query_id long, vec_id long, score long").withColumn("batch", F.lit(number)))
        shared.destroy()
        found = result if found is None else found.unionByName(result)
    order = Window.partitionBy("batch", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, own = shared.value
        if not len(queries):
            return
        best, query_tree = Best(len(queries), k), cover_tree(queries)
        for batch in batches:
            rows, all_vectors = _integers(batch.column(1))
            all_vectors, all_ids = _exact(all_vectors, queries.shape[1]), batch.column(0).to_numpy()[rows]
            for at in range(0, len(rows), BLOCK):
                vectors, ids = all_vectors[at:at + BLOCK], all_ids[at:at + BLOCK]
                search(query_tree, queries, own, cover_tree(vectors), vectors, ids, best)
        found = [(q, int(own[q]), i, -s) for q, pairs in enumerate(best.found) for s, i in pairs]
        if found:
            q, query_id, vec_id, score = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), *(pa.array(x, pa.int64()) for x in (query_id, vec_id, score))],
                                             names=["query", "query_id", "vec_id", "score"])
    return run


def top_k_search_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best matches, among all embeddings, of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
