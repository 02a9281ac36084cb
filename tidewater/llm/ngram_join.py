"""Similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles reaches a
threshold. MinHash bands deal documents into buckets such that a pair at the threshold
misses all of them less than once in a thousand million. Links to the smallest member
of each bucket join most near copies at the cost of one pair per member. Buckets that
still hold several components are searched with signature trees, large ones in blocks, so
that no pair between components is left out. Every pair is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.shingles import (
    bitmaps,
    distinct_sets,
    minhash_bands,
    sequence_hashes,
    word_hashes,
)
from tidewater.llm.signature_tree import SignatureTree, similar_pairs
from tidewater.llm.staging import stored, text_slices

#: Bands of minima; at 80 % similarity a pair misses all with probability 5e-10.
BANDS, ROWS = 32, 3
#: Bits of a signature, and members of a bucket that one tree holds.
SIGNATURE_BITS = 1024
TREE_MEMBERS = 4096


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles; a shorter text has one shingle of all its words."""
    return sequence_hashes(*word_hashes(texts), words)


def _signatures(words: int):
    def run(frames):
        for frame in text_slices(frames, "text"):
            hashes, offsets = shingle_sets(frame["text"].tolist(), words)
            sets = distinct_sets(hashes, offsets)
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "n_shingles": [len(own) for own in sets],
                    "set_hash": [hashlib.blake2b(own, digest_size=16).digest() for own in sets],
                    "keys": list(minhash_bands(hashes, offsets, BANDS, ROWS).view(np.int64)),
                    "signature": [row.tobytes() for row in bitmaps(sets, SIGNATURE_BITS)],
                }
            )

    return run


def _confirm(words: int, percent: int):
    """Keep pairs whose full sets reach the similarity."""

    def run(frames):
        for frame in text_slices(frames, "left_text", 500_000):
            # A text that many pairs share is prepared once.
            sides = []
            for side in ("left", "right"):
                first = ~frame[side].duplicated()
                own = distinct_sets(*shingle_sets(frame.loc[first, f"{side}_text"].tolist(), words))
                sides.append(dict(zip(frame.loc[first, side], own, strict=True)))
            keep = []
            for left, right in zip(frame["left"], frame["right"], strict=True):
                one, other = sides[0][left], sides[1][right]
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common) > 0)
            yield frame.loc[keep, ["left", "right"]]

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among candidate pairs (``left``, ``right``), checked on whole texts."""
    left = texts.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("right"), F.col("text").alias("right_text"))
    both = pairs.join(left, "left").join(right, "right")
    return stored(both.mapInPandas(_confirm(words, percent), "left long, right long"), "links")


def _tree_pairs(percent: int):
    """Pairs between components within each bucket; rows come sorted by bucket and block."""

    def pairs(group: pd.DataFrame):
        signatures = np.frombuffer(b"".join(group["signature"]), dtype=np.uint64).reshape(len(group), -1)
        sizes = group["n_shingles"].to_numpy(dtype=np.int64)
        ids, labels = group["doc_id"].to_numpy(), group["component"].to_numpy()
        low = (group["block"] == group["low"]).to_numpy()
        sides = [np.flatnonzero(low), np.flatnonzero(~low)] if not low.all() else [np.arange(len(low))] * 2
        if not all(map(len, sides)):
            return
        trees = [SignatureTree(sizes[side], signatures[side]) for side in sides]
        for i, j in similar_pairs(trees[0], trees[0] if low.all() else trees[1], percent):
            i, j = sides[0][i], sides[1][j]
            apart = labels[i] != labels[j]
            one, other = ids[i[apart]], ids[j[apart]]
            yield pd.DataFrame({"left": np.maximum(one, other), "right": np.minimum(one, other)})

    def run(frames):
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            key = frame[["key", "low", "high"]]
            starts = np.flatnonzero((key != key.shift()).any(axis=1))
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                yield from pairs(frame.iloc[start:end])
            rest = frame.iloc[starts[-1] :] if len(starts) else frame
        if rest is not None and len(rest):
            yield from pairs(rest)

    return run


def _between_components(
    members: DataFrame, signed: DataFrame, labels: DataFrame, percent: int, block: int
) -> DataFrame:
    """Candidate pairs in buckets whose members do not form one component yet."""
    labelled = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    mixed = (
        labelled.groupBy("key")
        .agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("size"))
        .where("a < b")
        .select("key", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    )
    # A bucket of several blocks is searched once for each pair of blocks.
    dealt = (
        stored(labelled.join(mixed, "key"), "mixed")
        .join(signed, "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "mate"))
        .withColumn("high", F.greatest("block", "mate"))
    )
    order = ["key", "low", "high"]
    return (
        dealt.select(*order, "block", "doc_id", "component", "n_shingles", "signature")
        .repartition(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_tree_pairs(percent), "left long, right long")
        .distinct()
    )


def join_similar(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    tree_members: int = TREE_MEMBERS,
) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest identifier that
    links lead to, the row's own included), one row per input row. Words are parted by
    ASCII white space and A-Z are lower-cased. A text with fewer than ``words`` words has
    one shingle of all of them; a null, empty or blank text has none and links with
    nothing. Rows that repeat an identifier belong to one component; a row without an
    identifier has no component. Other columns are ignored, and an empty table gives an
    empty result.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    signed = stored(
        texts.mapInPandas(
            _signatures(words),
            "doc_id long, n_shingles long, set_hash binary, keys array<long>, signature binary",
        ),
        "signatures",
    )
    # Equal sets are linked to their smallest document, which alone goes on.
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", "set_hash").join(first, "set_hash").where("doc_id > first")
    copies = copies.select(F.col("doc_id").alias("left"), F.col("first").alias("right"))
    alone = filled.join(first, "set_hash").where("doc_id = first").drop("first", "set_hash")

    keyed = alone.select("doc_id", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    members = stored(keyed.join(buckets.where("leader < last").drop("last"), "key"), "buckets")
    stars = members.where("doc_id > leader").select(
        F.col("doc_id").alias("left"), F.col("leader").alias("right")
    )
    # Only texts that share a bucket are compared. Their number grows with the input, so they
    # are never broadcast.
    sharing = members.select("doc_id").distinct().hint("merge")
    texts = stored(texts.join(sharing, "doc_id", "left_semi"), "texts")
    links = _confirmed(stars.distinct(), texts, words, percent).unionByName(copies)
    labels = components(links)
    rest = _between_components(
        members.drop("leader"),
        signed.select("doc_id", "n_shingles", "signature"),
        labels,
        percent,
        tree_members,
    )
    more = _confirmed(rest, texts, words, percent)
    known = labels.select(F.col("node").alias("left"), F.col("component").alias("right"))
    labels = components(known.unionByName(more))
    return signed.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
