"""Connected components over a table of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stored


def _toward_smallest(links: DataFrame, keep_own: bool) -> DataFrame:
    """Move each node's links to the smallest node next to it.

    The smallest neighbour is found by aggregation, so a node with very many links is
    combined in every task before the shuffle, and the join back can be split.
    """
    smallest = links.groupBy("node").agg(F.min("next").alias("smallest"))
    smallest = smallest.withColumn("smallest", F.least("node", "smallest"))
    moved = links.join(smallest, "node").select(F.col("next").alias("node"), F.col("smallest").alias("next"))
    if keep_own:
        moved = moved.unionByName(smallest.withColumnRenamed("smallest", "next"))
    return moved.where("node > next").distinct()


def _digest(links: DataFrame) -> tuple:
    """Number of links and the sum of their hashes, which tell when a round changed nothing."""
    total = F.sum(F.xxhash64("node", "next").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has two columns of identifiers. Components are named by their smallest
    node. Links of a node to itself, repeated links and links with a null end add
    nothing; a node without a link to another one has no row. Each round halves the depth
    of the remaining trees, so the number of rounds grows with the logarithm of the size.
    """
    left, right = links.columns
    current = stored(
        links.select(
            F.greatest(left, right).alias("node"), F.least(left, right).alias("next")
        ).where(f"`{left}` is not null and `{right}` is not null and node > next").distinct(),
        "links",
    )
    state = _digest(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("next").alias("node"), F.col("node").alias("next")))
        # First hang larger neighbours, then smaller ones, below the smallest.
        large = _toward_smallest(both, keep_own=False)
        current = stored(_toward_smallest(large, keep_own=True), "links")
        digest = _digest(current)
        if digest == state:
            break
        state = digest
    roots = current.select(F.col("next").alias("node")).distinct()
    return current.select("node", F.col("next").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
