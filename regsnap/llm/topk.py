"""Exact top-k search by inner product, with a cover tree over queries and one over candidates.

Queries and candidates are dealt to the nearest of a few centres each, and
crowded centres are split into blocks.  Every query first looks at one block of the
centre that promises most, which gives a kth score to beat.  Couples of centres
whose covering radii can't allow such a score are dropped before any vector is
sent.  Each couple of blocks that is left is one task: it builds both trees and
descends them together, from the most promising couple of nodes on, and leaves
out those below the worst kth score of their queries.  The best of every
block are ranked last.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.llm.common import stored

LEAF = 64
FANOUT = 16
#: The most centres of a table; their vectors, and a sample of so many for each, fit the driver at any size.
MAX_CENTERS = 512
SAMPLED_PER_CENTER = 8


@dataclass
class Node:
    """Points of a tree: all within ``radius`` of ``center``, and divided among the children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> Node:
    """Divide points around centres that are far from each other until ``LEAF`` or fewer are together.

    New centres are taken farthest first, until all points lie within half
    the radius of one or there are ``FANOUT`` centres.
    """

    def node(rows: np.ndarray, center: np.ndarray) -> Node:
        return Node(rows, center, float(np.sqrt(((points[rows] - center) ** 2).sum(axis=1).max())))

    top = node(np.arange(len(points)), points.mean(axis=0))
    open_ = [top]
    while open_:
        at = open_.pop()
        if len(at.rows) <= LEAF or at.radius == 0:
            continue
        own = points[at.rows]
        distance = np.full(len(own), np.inf)
        nearest = np.zeros(len(own), int)
        centers = [int(((own - at.center) ** 2).sum(axis=1).argmax())]
        while True:
            away = ((own - own[centers[-1]]) ** 2).sum(axis=1)
            nearest[away < distance] = len(centers) - 1
            distance = np.minimum(distance, away)
            if len(centers) == FANOUT or distance.max() <= at.radius**2 / 4:
                break
            centers.append(int(distance.argmax()))
        at.children = [node(at.rows[nearest == i], own[c]) for i, c in enumerate(centers)]
        open_ += at.children
    return top


def bound(a: np.ndarray, a_radius: float, b: np.ndarray, b_radius: float) -> float:
    """No inner product of a point near ``a`` and one near ``b`` is larger, rounding included."""
    norm_a, norm_b = np.linalg.norm(a), np.linalg.norm(b)
    most = float(a @ b + norm_a * b_radius + norm_b * a_radius + a_radius * b_radius)
    return most + 1 + abs(most) * 1e-9


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, worst: np.ndarray
) -> list[np.ndarray]:
    """The ``k`` best ``(score, id)`` rows for every query, without those below its ``worst`` score.

    A query's own id is no candidate.
    """
    best = [np.empty((0, 2), np.int64) for _ in query_ids]
    worst = worst.copy()
    q, v = queries.astype(float), vectors.astype(float)  # sums of products stay exact below 2**53
    turn = count()

    def offer(a: Node, b: Node) -> None:
        heapq.heappush(open_, (-bound(a.center, a.radius, b.center, b.radius), next(turn), a, b))

    open_: list = []
    offer(cover_tree(q), cover_tree(v))
    while open_:
        most, _, a, b = heapq.heappop(open_)
        if -most < worst[a.rows].min():
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            for child in a.children:
                offer(child, b)
        elif b.children:
            for child in b.children:
                offer(a, child)
        else:
            scores = (q[a.rows] @ v[b.rows].T).astype(np.int64)
            for row, found in zip(a.rows, scores, strict=True):
                good = (found >= worst[row]) & (ids[b.rows] != query_ids[row])
                if good.any():
                    rows = np.concatenate([best[row], np.column_stack([found[good], ids[b.rows][good]])])
                    best[row] = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:k]]
                    if len(best[row]) == k:
                        worst[row] = best[row][-1, 0]
    return best


@dataclass
class Dealt:
    """Vectors by their nearest center: rows ``(vec_id, vector, center, block)``, and each center's radius and blocks."""

    rows: DataFrame
    centers: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray


def deal(vectors: DataFrame, n: int, width: int, block_rows: int) -> Dealt:
    """Deal ``n`` vectors of ``width`` components to centers that lie far from each other in a sample."""
    n_centers = min(MAX_CENTERS, max(1, -(-n // block_rows)))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_PER_CENTER * n_centers).collect()
    points = np.array([r.vector for r in sample] or [[0] * width], float)
    chosen, away = [0], ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < n_centers and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    centers = points[chosen]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, width).astype(float)
            center = ((centers**2).sum(axis=1) - 2 * own @ centers.T).argmin(axis=1)
            away = np.sqrt(((own - centers[center]) ** 2).sum(axis=1))
            columns = [batch.column("vec_id"), batch.column("vector"), pa.array(center, pa.int32()), pa.array(away)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "center", "away"])

    rows = stored(vectors.mapInArrow(nearest, "vec_id bigint, vector array<bigint>, center int, away double"), "dealt")
    radii, blocks = np.zeros(len(centers)), np.ones(len(centers), int)
    for r in rows.groupBy("center").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radii[r.center], blocks[r.center] = r.radius, -(-r.n // block_rows)
    of_center = F.lit(blocks.tolist())[F.col("center")]
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), of_center).cast("int")).drop("away")
    return Dealt(rows, centers, radii, blocks)


def _search_couples(queries: DataFrame, vectors: DataFrame, couples: list[tuple[int, int, int, int]], k: int) -> DataFrame:
    """Search couples ``(query center, its blocks, candidate center, its blocks)``: ``(query_id, vec_id, score)``."""
    names = ["q", "q_blocks", "c", "c_blocks"]
    sent = F.broadcast(queries.sparkSession.createDataFrame(couples, ", ".join(f"{x} int" for x in names)))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (
            df.withColumnsRenamed({"center": own, "block": f"{own}_block"})
            .join(sent, own)
            .where(F.col(f"{own}_block") < F.col(f"{own}_blocks"))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
            .drop("q_blocks", "c_blocks")
        )

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        return ids, table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, found = left.column("vec_id").to_numpy(), []
        if left.num_rows and right.num_rows:
            found = search(*matrix(left), *matrix(right), k, left.column("worst").to_numpy())
        rows = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        owners = np.repeat(query_ids, [len(f) for f in found]) if found else np.empty(0, np.int64)
        return pa.table({"query_id": owners, "vec_id": rows[:, 1], "score": rows[:, 0]})

    keys = ["q", "q_block", "c", "c_block"]
    return (
        dealt(queries, "q", "c")
        .groupBy(*keys)
        .cogroup(dealt(vectors, "c", "q").groupBy(*keys))
        .applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    )


def promising_couples(queries: Dealt, vectors: Dealt, k: int) -> tuple[DataFrame, list[tuple[int, int, int, int]]]:
    """The queries with a ``worst`` score to beat, and the couples of centers that can reach it."""
    nothing = F.lit(float("-inf"))
    if len(vectors.centers) == 1:
        return queries.rows.withColumn("worst", nothing), [(q, int(n), 0, int(vectors.blocks[0])) for q, n in enumerate(queries.blocks)]
    best = (queries.centers @ vectors.centers.T).argmax(axis=1)
    first = [(q, int(queries.blocks[q]), int(c), 1) for q, c in enumerate(best)]
    found = _search_couples(queries.rows.withColumn("worst", nothing), vectors.rows, first, k).groupBy("query_id")
    kth = found.agg(F.min("score").cast("double").alias("worst"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    rows = queries.rows.join(kth.select(F.col("query_id").alias("vec_id"), "worst"), "vec_id", "left")
    rows = stored(rows.withColumn("worst", F.coalesce("worst", nothing)), "queries-with-scores")
    worst = {r.center: r.worst for r in rows.groupBy("center").agg(F.min("worst").alias("worst")).collect()}
    return rows, [
        (q, int(queries.blocks[q]), c, int(vectors.blocks[c]))
        for q in worst
        for c in range(len(vectors.centers))
        if bound(queries.centers[q], queries.radii[q], vectors.centers[c], vectors.radii[c]) >= worst[q]
    ]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, candidate_block: int = 8192, query_block: int = 8192
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables hold ``(vec_id, vector)`` with integer components; a shorter
    vector counts as if zeros followed.  Returns ``(query_id, rank, vec_id, score)``; ties go to the
    smaller id, and a query's own id is left out.  Rows whose id, vector or
    any component is null take no part.  Of rows with equal ids the one with
    the smallest vector counts.  Fewer than ``k`` candidates give fewer rows,
    none give none.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors, queries = (x.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector")) for x in (vectors, queries))
    vectors, queries = stored(vectors, "candidates"), stored(queries, "queries")
    (n_vectors, longest), (n_queries, longest_query) = (
        x.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for x in (vectors, queries)
    )
    width = max(longest, longest_query)
    zeros = F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector"))
    vectors, queries = (x.withColumn("vector", F.concat("vector", zeros)) for x in (vectors, queries))
    candidates = deal(vectors, n_vectors, width, candidate_block)
    asked, couples = promising_couples(deal(queries, n_queries, width, query_block), candidates, k)
    found = _search_couples(asked, candidates.rows, couples, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def scaled(embedding: str, factor: int = 1024) -> F.Column:
    """An embedding's components times ``factor``, rounded down; null if any is null or not finite."""
    doubles = F.col(embedding).cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * factor).cast("bigint")))
