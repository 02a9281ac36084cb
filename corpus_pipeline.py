"""Prepare a text corpus for training: filter, deduplicate, mix and encode it.

Each stage takes the documents that the one before it kept. Stages are written as Parquet
between steps, so that a lost executor never sets back more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.mixing import BLOCK_ROWS, mix_sources
from tidewater.llm.ngram_join import join_similar
from tidewater.llm.pieces import encode_texts
from tidewater.llm.queries import piece_model_path
from tidewater.llm.staging import stored
from tidewater.llm.toxicity import score_toxicity
from tidewater.sources.tables import read_parquet_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    scored = score_toxicity(docs, read_parquet_table(spark, sf_dir, "labels"))
    return scored.where("toxic_score < 0.5").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one that has nothing left but had text goes."""
    shorter = drop_repeated_lines(docs).where(r"n_dropped = 0 or text rlike '\\S'")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return shorter.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest identifier, of each group of similar ones."""
    groups = join_similar(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their place in an order that holds the sources by their target weights.

    Rows read back from files come in any order, so column ``mix_position`` keeps it: sorted
    by it, every prefix follows the weights. The numbers are distinct but have gaps.
    """
    kept = [name for name in docs.columns if name.lower() != "mix_position"]
    position = F.col("mix_slot") * BLOCK_ROWS + F.col("mix_place")
    return mix_sources(docs.select(*kept)).select(*kept, position.alias("mix_position"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece numbers."""
    return encode_texts(docs, piece_model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram join", drop_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; ``mix_position`` gives the order to read them in."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
