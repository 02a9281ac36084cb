"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into balanced parts with few neighbours apart. A
small classifier learns which parts a vector's neighbours lie in. It gives every vector one
part and sends each query to its most probable parts, where it is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import hash_sample, stored

#: Vectors that the parts are learned from, at most; parts, and parts that a query visits.
SAMPLE, PARTS, VISITED = 8000, 64, 36
#: Neighbours in the sample's graph.
GRAPH_NEIGHBOURS = 10
#: Candidates and queries that one task compares at a time.
CANDIDATE_BLOCK, QUERY_BLOCK = 20_000, 5_000


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size that keep neighbours together.

    Parts start as halves of halves along the direction of most spread. Nodes then move to
    the part where most of their neighbours are, as long as it has room.
    """
    count = len(vectors)
    labels = np.zeros(count, dtype=np.int64)
    pieces = [np.arange(count)]
    while len(pieces) < parts:
        pieces.sort(key=len)
        own = pieces.pop()
        centred = vectors[own] - vectors[own].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = own[np.argsort(centred @ direction, kind="stable")]
        pieces += [order[: len(order) // 2], order[len(order) // 2 :]]
    for label, own in enumerate(pieces):
        labels[own] = label
    sizes = np.bincount(labels, minlength=parts)
    room = int(np.ceil(1.1 * count / parts))
    around = [np.concatenate([row, extra]) for row, extra in zip(neighbours, _reversed(neighbours), strict=True)]
    for _ in range(rounds):
        moved = 0
        for node in range(count):
            votes = np.bincount(labels[around[node]], minlength=parts)
            votes[sizes >= room] = 0
            goal, own = int(votes.argmax()), labels[node]
            if votes[goal] > np.count_nonzero(labels[around[node]] == own):
                labels[node] = goal
                sizes[own] -= 1
                sizes[goal] += 1
                moved += 1
        if not moved:
            break
    return labels


def _reversed(neighbours: np.ndarray) -> list[np.ndarray]:
    """For each node, the nodes that have it as a neighbour."""
    goal = neighbours.ravel()
    order = np.argsort(goal, kind="stable")
    source = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])[order]
    return np.split(source, np.searchsorted(goal[order], np.arange(1, len(neighbours))))


@dataclass
class Router:
    """A softmax classifier from directions to parts."""

    weights: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Score of each part for each vector, whatever the vector's length."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.hstack([unit, np.ones((len(unit), 1))]) @ self.weights

    @classmethod
    def fit(cls, vectors: np.ndarray, parts: int, steps: int = 300) -> Router:
        """Learn parts from a sample of vectors."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        parts = max(1, min(parts, len(unit) // 20))
        near = max(1, min(GRAPH_NEIGHBOURS, len(unit) - 1))
        neighbours = np.concatenate(
            [
                np.argpartition(-(unit[at : at + 1000] @ unit.T), min(near, len(unit) - 1), axis=1)[:, : near + 1]
                for at in range(0, len(unit), 1000)
            ]
        )
        labels = balanced_parts(neighbours, unit, parts)
        goal = np.stack([(labels[neighbours] == part).mean(axis=1) for part in range(parts)], axis=1)
        inputs = np.hstack([unit, np.ones((len(unit), 1))])
        weights, pace = np.zeros((inputs.shape[1], parts)), np.zeros((inputs.shape[1], parts))
        for _ in range(steps):
            scores = inputs @ weights
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            pace = 0.9 * pace + inputs.T @ (chances - goal) / len(inputs)
            weights -= 2.0 * pace
        return cls(weights)


def _compare(neighbours: int):
    """Each query's nearest candidates of one block, by exact cosine."""

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or candidates.empty:
            return pd.DataFrame({name: [] for name in columns})
        ids = candidates["vec_id"].to_numpy()
        theirs = np.stack(candidates["vector"]).astype(np.float64)
        lengths = np.sqrt(np.einsum("ij,ij->i", theirs, theirs))
        found = []
        for at in range(0, len(queries), 250):
            own_ids = queries["vec_id"].to_numpy()[at : at + 250]
            own = np.stack(queries["vector"].iloc[at : at + 250]).astype(np.float64)
            own_lengths = np.sqrt(np.einsum("ij,ij->i", own, own))
            scores = (own / own_lengths[:, None]) @ (theirs / lengths[:, None]).T
            scores[own_ids[:, None] == ids] = -np.inf
            last = min(neighbours, len(ids)) - 1
            least = -np.partition(-scores, last, axis=1)[:, last]
            # All ties go on, whatever the product's rounding, and are scored pair by pair.
            i, j = np.nonzero((scores >= least[:, None] - 1e-12) & (scores > -np.inf))
            exact = np.einsum("ij,ij->i", own[i], theirs[j]) / (own_lengths[i] * lengths[j])
            part = pd.DataFrame({"query_id": own_ids[i], "vec_id": ids[j], "score": exact})
            part = part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            found.append(part.groupby("query_id").head(neighbours))
        return pd.concat(found)

    return run


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    neighbours: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = PARTS,
    visited: int = VISITED,
    sample: int = SAMPLE,
) -> DataFrame:
    """Find the vectors with the largest cosine to each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first and ties
    by smaller identifier. All rows are candidates, a query's own identifier excepted. Null,
    zero and empty vectors, those with null or non-finite components and those of another
    length than most take no part, nor do rows without an identifier. Parts are learned from
    up to ``sample`` distinct vectors chosen by content hash; every vector is indexed. A query
    visits ``visited`` parts, more when these hold too few candidates.
    """
    numbers = F.col(vector_column).cast("array<double>")
    usable = (
        vectors.select(F.col(id_column).cast("long").alias("vec_id"), numbers.alias("vector"), queries.alias("asks"))
        .where("vec_id is not null and vector is not null")
        .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .where("exists(vector, x -> x <> 0)")
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (sizes["size"] if sizes else 0))
    # Of equal vectors, only the smallest identifiers can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    chosen = hash_sample(usable, "vector", sample).toPandas()
    router = Router.fit(np.stack(chosen["vector"]), parts) if len(chosen) else Router(np.zeros((1, 1)))

    @F.pandas_udf("int")
    def part_of(column: pd.Series) -> pd.Series:
        return pd.Series(router.logits(np.stack(column)).argmax(axis=1) if len(column) else [], dtype="int32")

    candidates = stored(distinct.select("vec_id", "vector", part_of("vector").alias("part")), "index")
    held = np.zeros(router.weights.shape[1], dtype=np.int64)
    for row in candidates.groupBy("part").count().collect():  # one row per part
        held[row["part"]] = row["count"]

    @F.pandas_udf("array<int>")
    def parts_for(column: pd.Series) -> pd.Series:
        order = np.argsort(-router.logits(np.stack(column)), axis=1) if len(column) else np.zeros((0, 1), dtype=int)
        enough = (np.cumsum(held[order], axis=1) <= neighbours).sum(axis=1) + 1
        return pd.Series([row[: max(visited, size)].astype(np.int32) for row, size in zip(order, enough, strict=True)])

    asked = usable.where("asks").select("vec_id", "vector", F.explode(parts_for("vector")).alias("part"))
    asked = stored(asked, "queries")
    # Large parts are compared in blocks of candidates and of queries.
    blocks = (
        candidates.groupBy("part")
        .agg(F.ceil(F.count("*") / CANDIDATE_BLOCK).alias("blocks"))
        .join(asked.groupBy("part").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("askers")), "part")
    )
    blocks = F.broadcast(blocks)  # one row per part
    hashed = F.xxhash64("vec_id")
    theirs = (
        candidates.join(blocks, "part")
        .withColumn("block", F.pmod(hashed, "blocks"))
        .withColumn("asker", F.explode(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1)))
    )
    own = (
        asked.join(blocks, "part")
        .withColumn("asker", F.pmod(hashed, "askers"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    keys, columns = ["part", "block", "asker"], ["part", "block", "asker", "vec_id", "vector"]
    found = (
        own.select(*columns)
        .groupBy(*keys)
        .cogroup(theirs.select(*columns).groupBy(*keys))
        .applyInPandas(_compare(neighbours), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
