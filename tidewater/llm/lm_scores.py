"""Log-likelihoods of whole texts by a gated recurrent language model and by word counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.recurrent import ENDINGS, FREQUENT, START, GatedModel
from tidewater.llm.shingles import find_words
from tidewater.llm.staging import SLICE_CHARS, stored, text_slices

#: Characters of the texts that are counted and scored together.
CHUNK_CHARS = 8_000_000
#: Tokens that are read for the first weights, before all training tokens are.
FIRST_TOKENS = 600_000

_CHUNK = (
    "chunk long, ids array<long>, lengths array<int>, training array<boolean>, tokens binary, "
    "hashes binary, endings binary, words array<binary>, counts array<long>"
)


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Each text's number of tokens, all tokens as places among distinct hashes, these hashes and their words."""
    lengths, places, hashes, words = [], [], [], []
    for part in text_slices([texts.rename("text").to_frame()], "text", SLICE_CHARS):
        found = find_words(part["text"].tolist())
        lengths.append(np.diff(found.offsets) + 1)
        inside = np.ones(lengths[-1].sum(), dtype=bool)
        inside[np.cumsum(lengths[-1]) - 1] = False
        own = np.zeros(len(inside), dtype=np.uint64)
        own[inside] = found.hashes()
        distinct, first, at = np.unique(own, return_index=True, return_inverse=True)
        text, number = found.data.tobytes(), np.cumsum(inside) - 1
        words += [text[found.starts[number[x]] : found.ends[number[x]]] if inside[x] else b"" for x in first.tolist()]
        hashes.append(distinct)
        places.append(at)
    distinct, first = np.unique(np.concatenate(hashes), return_index=True)
    merged = [np.searchsorted(distinct, own)[at] for own, at in zip(hashes, places, strict=True)]
    return np.concatenate(lengths), np.concatenate(merged), distinct, [words[at] for at in first.tolist()]


def _pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put texts together in chunks: tokens as places in a list of the chunk's distinct words.

    An empty word stands for the end of a text. Words are counted in training texts only.
    """
    number = TaskContext.get().partitionId() << 32
    for part in text_slices(frames, "text", CHUNK_CHARS):
        lengths, places, distinct, words = _tokens(part["text"])
        training = part["training"].to_numpy(dtype=bool)
        counts = np.bincount(places, np.repeat(training, lengths), minlength=len(distinct))
        row = {
            "chunk": number,
            "ids": part["doc_id"].tolist(),
            "lengths": lengths.tolist(),
            "training": training.tolist(),
            "tokens": places.astype(np.int32).tobytes(),
            "hashes": distinct.tobytes(),
            "endings": bytes(word[-1] % ENDINGS if word else 0 for word in words),
            "words": words,
            "counts": counts.astype(np.int64).tolist(),
        }
        yield pd.DataFrame([row])
        number += 1


class Vocabulary:
    """The most frequent words' numbers; every other word belongs to the class of its last byte."""

    def __init__(self, words: list[bytes]):
        hashes = find_words([word.decode("utf-8", "surrogatepass") for word in words if word]).hashes()
        numbers = np.array([number for number, word in enumerate(words) if word], dtype=np.int64)
        if b"" in words:
            hashes, numbers = np.append(hashes, np.uint64(0)), np.append(numbers, words.index(b""))
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], numbers[order]

    def symbols(self, chunk) -> np.ndarray:
        """The symbol of each distinct word of a chunk."""
        symbols = FREQUENT + np.frombuffer(chunk.endings, dtype=np.uint8).astype(np.int64)
        if len(self.hashes):
            own = np.frombuffer(chunk.hashes, dtype=np.uint64)
            at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
            symbols = np.where(self.hashes[at] == own, self.numbers[at], symbols)
        return symbols


def _trained(chunks: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, tokens: int | None, pace: float) -> DataFrame:
    """Let each task go on from ``weights`` with so many tokens of each of its chunks' training texts, or all."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, total = GatedModel(weights.copy()), 0
        for frame in frames:
            for chunk in frame.itertuples():
                lengths = np.asarray(chunk.lengths)
                taken = np.repeat(np.asarray(chunk.training, dtype=bool), lengths)
                starts = np.zeros(len(taken), dtype=bool)
                starts[np.cumsum(lengths) - lengths] = True
                symbols = vocabulary.symbols(chunk)[np.frombuffer(chunk.tokens, dtype=np.int32)[taken]]
                model.learn(symbols, starts[taken], pace, tokens or len(symbols))
                total += len(symbols)
        yield pd.DataFrame({"weights": [model.flat.tobytes()], "tokens": [total]})

    return chunks.mapInPandas(run, "weights binary, tokens long")


def _mean(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The mean of weights by the tokens that they were learned from."""
    total, tokens = 0.0, 0
    for frame in frames:
        for row in frame.itertuples():
            total = total + np.frombuffer(row.weights, dtype=np.float32) * np.float64(row.tokens)
            tokens += row.tokens
    if tokens:
        yield pd.DataFrame({"weights": [(total / tokens).astype(np.float32).tobytes()], "tokens": [tokens]})


def _fit(chunks: DataFrame, vocabulary: Vocabulary, counts: np.ndarray) -> np.ndarray:
    """Start with one chunk, then learn from all training texts, in all tasks at once, and take the mean."""
    weights = GatedModel.untrained(counts).flat
    first = chunks.agg(F.min("chunk")).first()[0]
    if first is None:
        return weights
    for part, read, pace in ((chunks.where(F.col("chunk") == first), FIRST_TOKENS, 5e-3), (chunks, None, 1e-3)):
        trained = _trained(part, vocabulary, weights, read, pace)
        tasks = trained.rdd.getNumPartitions()
        while tasks > 1:
            tasks = -(-tasks // 16)
            trained = trained.repartition(tasks).mapInPandas(_mean, trained.schema)
        for row in trained.where("tokens > 0").collect():  # one row
            weights = np.frombuffer(row["weights"], dtype=np.float32)
    return weights


def score_texts(
    documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every whole text by a language model learned from the rows for which ``training`` holds.

    A text's tokens are its words, parted by ASCII white space and with A-Z lower-cased, and one
    end. Returns the identifier as ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts
    hold), ``train_tokens`` (all tokens there), ``base_score`` (log10 probability by counts, with one
    added to each) and ``score`` (by the model). Null texts count as empty. Repeated identifiers are
    scored row by row. Without training texts every token is unknown. An empty table gives no rows.

    Words are counted over all training texts. The recurrent model predicts the most frequent
    ones, and for all others a class, in which counts decide. It starts with one chunk of
    texts; then every task learns from all of its own training texts. A chunk holds ``CHUNK_CHARS`` characters or one longer text.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    chunks = stored(texts.mapInPandas(_pack, _CHUNK), "chunks")
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "own"))
    everywhere = Window.partitionBy("own.words")
    counted = words.select(
        "chunk",
        "place",
        F.sum("own.counts").over(everywhere).alias("total"),
        F.when(F.min("chunk").over(everywhere) == F.col("chunk"), F.col("own.words")).alias("word"),
    )
    counted = stored(counted, "counts")
    known = counted.where("word is not null and total > 0")
    ending = F.coalesce(F.conv(F.hex(F.expr("substr(word, -1)")), 16, 10).cast("int") % ENDINGS, F.lit(0))
    # One row per class, and one per frequent word.
    masses = known.groupBy(ending.alias("ending")).agg(F.sum("total").alias("total"), F.count("*").alias("words")).collect()
    frequent = known.orderBy(F.desc("total"), "word").select("word", "total").limit(FREQUENT).collect()
    tokens, distinct = sum(row["total"] for row in masses), sum(row["words"] for row in masses)
    counts, slots = np.zeros(START), np.ones(ENDINGS)
    for row in masses:
        counts[FREQUENT + row["ending"]] = row["total"]
        slots[row["ending"]] += row["words"]
    for number, row in enumerate(frequent):
        own = row["word"][-1] % ENDINGS if row["word"] else 0
        counts[number] = row["total"]
        counts[FREQUENT + own] -= row["total"]
        slots[own] -= 1
    slots += counts[FREQUENT:]
    vocabulary = Vocabulary([bytes(row["word"]) for row in frequent])
    chunks = chunks.drop("words", "counts")
    weights = _fit(chunks, vocabulary, counts)

    def run(packed: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        model, parts = GatedModel(weights), []
        for chunk in packed.itertuples():
            seen = np.zeros(len(totals))
            seen[totals["place"].to_numpy()] = totals["total"].to_numpy()
            own = vocabulary.symbols(chunk)
            rare = np.log10((seen + 1) / slots[np.maximum(own - FREQUENT, 0)]) * (own >= FREQUENT)
            places = np.frombuffer(chunk.tokens, dtype=np.int32)
            offsets = np.concatenate([[0], np.cumsum(chunk.lengths)]).astype(np.int64)
            base, inside, old = (
                np.add.reduceat(values[places], offsets[:-1]) for values in (np.log10(seen + 1), rare, (seen > 0) * 1)
            )
            lengths = np.diff(offsets)
            scores = {
                "doc_id": pd.array(chunk.ids, dtype="Int64") if None in chunk.ids else chunk.ids,
                "n_tokens": lengths,
                "n_known": old,
                "train_tokens": tokens,
                "base_score": base - lengths * np.log10(tokens + distinct + 1),
                "score": model.score(own[places], offsets) / np.log(10) + inside,
            }
            parts.append(pd.DataFrame(scores))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[part.split()[0] for part in result.split(", ")])

    result = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    totals = counted.select("chunk", "place", "total")
    return chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInPandas(run, result)
