"""Hard negatives for contrastive training: rows of another label that score almost like a positive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.box_tree import BoxTree, Search
from tidewater.llm.staging import stored

#: Vectors of one tree, about, and anchors that search it in one task.
TREE_ROWS, ANCHOR_ROWS = 4096, 2048


def _search_blocks(anchors: DataFrame, indexed: DataFrame, trees: int, find: Callable, schema: str) -> DataFrame:
    """Let every anchor search every tree; ``find`` gives the rows for one anchor and one tree.

    A task holds one tree and one block of anchors, both of bounded size.
    """
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    asked = anchors.withColumn("asker", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    )
    held = indexed.withColumn("asker", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def run(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(own) and len(rows):
            tree = BoxTree.pack(np.stack(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy())
            for anchor in own.itertuples():
                found += find(anchor, tree.searcher(np.asarray(anchor.vector)))
        return pd.DataFrame(found, columns=[part.split()[0] for part in schema.split(", ")])

    return asked.groupBy("tree", "asker").cogroup(held.groupBy("tree", "asker")).applyInPandas(run, schema)


def _first(frame: DataFrame, count: int, keys: list[str], score: str, identifier: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), identifier)
    return frame.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Find hard negatives for every row for which ``anchors`` holds.

    A component counts as the whole number below ``scale`` times its value, and a score is the
    inner product of two such vectors, which has to fit 64 bits. Larger scores come first, ties
    by smaller identifier. An anchor's positives are its first ``positives`` other rows of the
    same label. For each of them the first ``negatives`` rows of other labels are returned whose
    score lies between ``least_percent`` and ``most_percent`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if their identifier, label or vector is null, if a component is null or not
    finite, or if the vector has another length than most. Of rows that share an identifier, the
    one with the least label and vector takes part. An empty table gives no rows.

    The table is cut into slabs along the first coordinate, each with an R-tree of its own. Every
    anchor searches every tree for its best rows there, and the best of these stay: the result is exact.
    """
    numbers = F.col(vector_column).cast("array<double>")
    usable = (
        vectors.select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.col(label_column).cast("long").alias("label"),
            numbers.alias("numbers"),
            F.coalesce(anchors, F.lit(False)).alias("anchor"),
        )
        .where("vec_id is not null and label is not null and numbers is not null")
        .where("forall(numbers, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .withColumn("vector", F.transform("numbers", lambda x: F.floor(x * scale)))
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (sizes["size"] if sizes else 0))
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    single = single.select("vec_id", "row.*")
    slabs = max(1, -(-(sizes["count"] if sizes else 0) // TREE_ROWS))
    slabbed = single.repartitionByRange(slabs, F.get("vector", F.lit(0)), "vec_id")
    indexed = stored(slabbed.withColumn("tree", F.spark_partition_id()), "trees")
    trees = (indexed.agg(F.max("tree")).first()[0] or 0) + 1
    asking = stored(indexed.where("anchor").select("vec_id", "label", "vector"), "anchors")
    indexed = indexed.select("vec_id", "label", "vector", "tree")

    def same(anchor, search: Search) -> Iterator[tuple]:
        best = search.best(positives, lambda ids, labels: (labels == anchor.label) & (ids != anchor.vec_id))
        return ((anchor.vec_id, found, score) for score, found in best)

    near = _search_blocks(asking, indexed, trees, same, "anchor_id long, positive_id long, positive_score long")
    near = stored(_first(near, positives, ["anchor_id"], "positive_score", "positive_id").drop("rank"), "positives")
    goals = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("goals")
    )

    def other(anchor, search: Search) -> Iterator[tuple]:
        for goal in anchor.goals:
            score = goal["positive_score"]
            least, most = -(-least_percent * score // 100), most_percent * score // 100
            if least <= most:
                for found, row in search.best(negatives, lambda ids, labels: labels != anchor.label, least, most):
                    yield anchor.vec_id, goal["positive_id"], row, score, found

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    far = _search_blocks(asking.join(goals, "vec_id"), indexed, trees, other, schema)
    far = _first(far, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
