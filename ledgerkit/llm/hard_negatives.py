"""Hard negatives: for each anchor, the rows of other labels that score nearly as high as its best partners.

A score is the inner product of two vectors of whole numbers.  Anchors are
searched against all rows in blocks: each task holds one group of anchors and
one block of rows.  There the anchors are clustered by direction.  For each
cluster the rows are sorted once by an upper bound of their score with any of
its members: the cosine of the angle to the cluster's centre, less the widest
angle of a member.  Every member walks that list and stops when no later row
can still enter its best ones, so the result is exact.

Defined cases: rows without a label or with a null, empty or partly null
vector take no part; an anchor without partners, or whose partner scores below
zero, has no negatives for it; equal scores go by the smaller id; rows with the
anchor's own id are never its partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.tables import written
from ledgerkit.llm.vectors import matrix, whole

#: Rows, and queries, that one task holds.
BLOCK = 50_000
#: Queries of a cluster that walk together.
TOGETHER = 2_000
NOTHING = np.iinfo(np.int64).min

QUERY = "anchor_id bigint, positive_id bigint, positive_score bigint"


def clusters_of(directions: np.ndarray, rounds: int = 5) -> np.ndarray:
    """A cluster number for each unit vector, by k-means; it decides speed, never results."""
    centres = directions[np.linspace(0, len(directions) - 1, int(np.ceil(np.sqrt(len(directions)) / 2))).astype(int)]
    for _ in range(rounds):
        cluster = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cluster, directions)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-300)[:, None]
    return cluster


class Block:
    """Rows to be searched."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], vectors[by_id].astype(float)
        self.length = np.linalg.norm(self.vectors, axis=1)

    def bounds(self, members: np.ndarray) -> np.ndarray:
        """For each row, what its score with any of these unit vectors, times that vector's length, cannot exceed."""
        centre = members.sum(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        widest = np.arccos(np.clip(members @ centre, -1, 1).min())
        angle = np.arccos(np.clip(self.vectors @ centre / np.maximum(self.length, 1e-300), -1, 1))
        return self.length * (np.cos(np.maximum(0, angle - widest - 1e-6)) + 1e-9)

    def best(self, queries: dict[str, np.ndarray], count: int, same_label: bool) -> Iterator[tuple[int, int, int]]:
        """(query, row id, score) of each query's ``count`` best rows in this block."""
        vectors = queries["anchor_vector"].astype(float)
        length = np.linalg.norm(vectors, axis=1)
        if length.max() * self.length.max() * len(self.ids) >= 2.0 ** 62:
            raise ValueError("vectors are too long for exact scores")
        directions = vectors / np.maximum(length, 1e-300)[:, None]
        cluster = clusters_of(directions)
        for c in np.unique(cluster):
            members = np.flatnonzero(cluster == c)
            bound = self.bounds(directions[members])
            order = np.argsort(-bound, kind="stable")
            for first in range(0, len(members), TOGETHER):
                together = members[first:first + TOGETHER]
                top = self.walk({k: v[together] for k, v in queries.items()}, length[together], order, bound[order], count, same_label)
                for query, keys in zip(together, top):
                    for key in keys[keys != NOTHING].tolist():
                        yield int(query), int(self.ids[len(self.ids) - 1 - key % len(self.ids)]), key // len(self.ids)

    def walk(self, queries: dict[str, np.ndarray], length: np.ndarray, order: np.ndarray, bound: np.ndarray, count: int, same_label: bool) -> np.ndarray:
        """Keys of each query's best rows: the score, then the place from the end, so that the largest key wins."""
        n, at, step = len(self.ids), 0, 256
        vectors = queries["anchor_vector"].astype(float)
        top, active = np.full((len(vectors), count), NOTHING), np.arange(len(vectors))
        while at < n:
            reach = length[active] * bound[at]  # no later row scores higher
            active = active[(top[active].min(axis=1) // n <= reach) & (queries["low"][active] <= reach)]
            if not len(active):
                break
            rows = order[at:at + step]
            scores = np.rint(vectors[active] @ self.vectors[rows].T).astype(np.int64)
            mine = {k: v[active, None] for k, v in queries.items() if k != "anchor_vector"}
            fits = ((mine["anchor_label"] == self.labels[rows]) == same_label) & (mine["anchor_id"] != self.ids[rows])
            fits &= (scores >= mine["low"]) & (scores <= mine["high"])
            keys = np.where(fits, scores * n + (n - 1 - rows), NOTHING)
            top[active] = np.partition(np.hstack([top[active], keys]), -count, axis=1)[:, -count:]
            at, step = at + step, min(2 * step, 2048)
        return top


def _search(queries: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """Each query's ``count`` best rows with a score from ``low`` to ``high``, ranked from 1."""
    spread = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-rows.count() // BLOCK), min(spread, -(-rows.count() // 1000)), 1)
    groups = max(-(-queries.count() // BLOCK), 1)

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            asked = {c: queries.column(c).to_numpy() for c in ("anchor_id", "anchor_label", "low", "high")} | {"anchor_vector": matrix(queries.column("anchor_vector"))}
            found = [*Block(rows.column("id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"))).best(asked, count, same_label)]
        query, ids, scores = (pa.array(list(x), pa.int64()) for x in (zip(*found) if found else ([], [], [])))
        return queries.select(["anchor_id", "positive_id", "positive_score"]).take(query).append_column("id", ids).append_column("score", scores)

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = queries.withColumn("group", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(groups)).cast("int")).withColumn("block", numbers(blocks))
    held = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", numbers(groups))
    found = asked.groupBy("group", "block").cogroup(held.groupBy("group", "block")).applyInArrow(compare, f"{QUERY}, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives`` best partners.

    ``rows`` has ``id``, ``label`` and ``vector``.  A negative scores ``low`` to ``high`` percent of the partner's score.
    """
    rows = written(rows.where(F.col("label").isNotNull() & whole(F.col("vector")))
                   .select("id", F.col("label").cast("bigint").alias("label"), "vector", anchors.alias("anchor")), "labelled-vectors")
    asked = rows.where("anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"))
    everything = asked.select("*", F.lit(None).cast("bigint").alias("positive_id"), F.lit(None).cast("bigint").alias("positive_score"),
                              F.lit(-2**62).alias("low"), F.lit(2**62).alias("high"))
    rows = rows.drop("anchor")
    partners = written(_search(everything, rows, positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "partners")
    score = F.col("positive_score")
    asked = partners.where(score >= 0).join(asked, "anchor_id").withColumns(
        {"low": F.expr(f"({low} * positive_score + 99) div 100"), "high": F.expr(f"{high} * positive_score div 100")})
    return _search(asked, rows, negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
