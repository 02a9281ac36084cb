"""Corpus jobs over the stored tables; each takes the session and the folder that holds them."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_dedup import find_copies
from tidewater.llm.hard_negatives import mine_negatives
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.lm_scores import score_texts
from tidewater.llm.mixing import mix_sources
from tidewater.llm.neighbours import nearest_neighbours
from tidewater.llm.ngram_join import join_similar
from tidewater.llm.pieces import encode_texts
from tidewater.llm.pii import KINDS, find_personal_data
from tidewater.llm.repeats import drop_repeats
from tidewater.llm.toxicity import score_toxicity
from tidewater.llm.turn_repair import conversation_digests, repair_conversations
from tidewater.sources.tables import read_parquet_table


def piece_model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SentencePiece numbers, with a check that they decode to its text."""
    documents = read_parquet_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, piece_model_path()).drop("text")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order in which documents of all sources are read, by the sources' target weights."""
    return mix_sources(read_parquet_table(spark, sf_dir, "documents").select("doc_id", "source"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, exactly or nearly."""
    return drop_repeated_lines(read_parquet_table(spark, sf_dir, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return find_copies(read_parquet_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its number of word shingles and its group of near copies."""
    return join_similar(read_parquet_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, a toxicity score learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_parquet_table(spark, sf_dir, "labels").where(~held_out)
    scored = score_toxicity(read_parquet_table(spark, sf_dir, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how much personal data of each kind it holds and where."""
    found = find_personal_data(read_parquet_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    return found.select(
        "doc_id",
        *(
            F.expr(f"cast(size(filter(pattern_spans, span -> span.kind = '{kind}')) as long)").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_parquet_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of smaller ones, and a digest of the rest."""
    return drop_repeats(read_parquet_table(spark, sf_dir, "documents")).drop("kept")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every row of ``conversations``, its faults, cheapest repair and a digest of the repaired turns.

    Conversations without any turn left have no faults and need no repair.
    """
    reports, repaired = repair_conversations(turns)
    found = conversations.select("conv_id").distinct().join(reports, "conv_id", "left")
    return (
        found.join(conversation_digests(repaired), "conv_id", "left")
        .withColumnRenamed("sha256", "repaired_sha256")
        .fillna(0)
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding."""
    return mine_negatives(embeddings, F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its log-probability by a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_parquet_table(spark, sf_dir, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
