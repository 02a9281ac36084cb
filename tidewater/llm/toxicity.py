"""Toxic passages and document scores from a linear-chain conditional random field.

Labels mark whole documents. Words that occur in toxic documents far more often than
chance allows, in many different contexts, label the tokens that the field learns from. The
field's forward-backward marginals then give toxic spans and a score for each document.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.chains import WEIGHT_BITS, Chain, sigmoid
from tidewater.llm.shingles import Words, find_words, mix
from tidewater.llm.staging import text_slices

#: Labelled documents of each kind that a model is fitted on, at most.
TRAINING_DOCUMENTS = 1500
#: Longest text that a model is fitted on, in characters.
TRAINING_CHARS = 200_000
#: Characters whose words are held as numbers at a time.
SLICE_CHARS = 250_000
#: Least evidence (log-likelihood ratio) that a word or its beginning marks toxic text.
EVIDENCE = 20.0
#: Bytes of a word's beginning and end that are features of their own.
BEGINNINGS, ENDINGS = (3, 4, 5, 6), (4,)

#: ASCII characters other than letters, digits and the apostrophe part words.
_BREAKS = np.array([c < 128 and not (chr(c).isalnum() or c == 39) for c in range(256)])


_SENTENCE_ENDS = np.isin(np.arange(256), list(b"\n.!?"))


def _features(words: Words) -> np.ndarray:
    """Hashes of each word, its beginnings and its end; one row per word."""
    starts, ends = words.starts, words.ends
    columns = [words.hashes()]
    columns += [words.hashes(starts, np.minimum(starts + size, ends)) for size in BEGINNINGS]
    columns += [words.hashes(np.maximum(ends - size, starts), ends) for size in ENDINGS]
    salts = mix(np.arange(1, len(columns) + 1, dtype=np.uint64))
    return np.stack([mix(column ^ salt) for column, salt in zip(columns, salts, strict=True)], axis=1)


def _slots(features: np.ndarray) -> np.ndarray:
    slots = np.empty(features.shape, dtype=np.int32)
    return np.right_shift(features, np.uint64(64 - WEIGHT_BITS), out=slots, casting="unsafe")


def _chain_starts(words: Words) -> np.ndarray:
    """Chains are the sentences of each text."""
    lines = np.cumsum(_SENTENCE_ENDS[words.data])[words.starts]
    fresh = np.zeros(len(lines) + 1, dtype=bool)
    fresh[1:-1] = lines[1:] != lines[:-1]
    fresh[words.offsets] = True
    fresh[[0, -1]] = True
    return np.flatnonzero(fresh)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words, where chains start among them, and the words per text."""
    features, starts, counts, total = [], [], [], 0
    for part in text_slices([pd.DataFrame({"text": texts}, dtype=object)], "text", SLICE_CHARS):
        words = find_words(part["text"].tolist(), _BREAKS)
        features.append(_features(words))
        starts.append(_chain_starts(words)[:-1] + total)
        counts.append(np.diff(words.offsets))
        total += len(words.starts)
    if not features:
        features.append(_features(find_words([])))
    return np.concatenate(features), np.concatenate([*starts, [total]]), np.concatenate([*counts, np.zeros(0, np.int64)])


def _evidence(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each word, the evidence of its strongest feature for toxic text.

    A feature counts once for each word that stands before it, so that copies of one
    text do not add up.
    """
    before = np.concatenate([[0], features[:-1, 0]]).astype(np.uint64)
    base = max(toxic.mean(), 1e-9) if len(toxic) else 0.5
    best = np.zeros(len(features))
    for column in features.T:
        _, at = np.unique(mix(column ^ (before * np.uint64(3))), return_index=True)
        values, place, counts = np.unique(column[at], return_inverse=True, return_counts=True)
        hits = np.bincount(place, toxic[at], minlength=len(values))
        rate = np.clip(hits / counts, 1e-9, 1 - 1e-9)
        ratio = 2 * (hits * np.log(rate / base) + (counts - hits) * np.log((1 - rate) / (1 - base)))
        # Toxic words hardly occur elsewhere.
        ratio[rate < 0.9] = 0
        best = np.maximum(best, ratio[np.searchsorted(values, column)])
    return best


@dataclass
class ToxicityModel:
    """The fitted field and the weights that turn its marginals into a document score."""

    chain: Chain
    scale: np.ndarray

    def summaries(self, marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per document: a constant, the logit of the largest marginal, the log of their sum."""
        rows = np.full((len(offsets) - 1, 3), [1.0, np.log(1e-6), np.log(1e-3)])
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            at = offsets[:-1][filled]
            top = np.clip(np.maximum.reduceat(marginals, at), 1e-6, 1 - 1e-6)
            rows[filled, 1] = np.log(top / (1 - top))
            rows[filled, 2] = np.log(np.add.reduceat(marginals, at) + 1e-3)
        return rows

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's score and its toxic spans (code points, end exclusive)."""
        words = find_words(texts, _BREAKS)
        marginals = self.chain.marginals(_slots(_features(words)), _chain_starts(words))
        scores = sigmoid(self.summaries(marginals, words.offsets) @ self.scale)
        spans: list[list[dict]] = [[] for _ in texts]
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        for at in np.flatnonzero(marginals >= 0.5):
            text = np.searchsorted(words.offsets, at, side="right") - 1
            first = points[words.text_starts[text]]
            start, end = (int(points[x] - first) for x in (words.starts[at], words.ends[at]))
            if spans[text] and spans[text][-1]["end"] + 1 == start:
                spans[text][-1]["end"] = end
            else:
                spans[text].append({"start": start, "end": end})
        return scores, spans


def fit_toxicity(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Fit a model to documents marked as toxic (1) or not (0)."""
    features, starts, counts = _tokens(texts)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    own = np.repeat(np.asarray(toxic, dtype=float), counts)
    labels = ((_evidence(features, own) >= EVIDENCE) & (own > 0)).astype(float)
    slots = _slots(features)
    del features
    # Sentences without a tagged word are plentiful: a share of them is enough.
    tagged = np.add.reduceat(labels, starts[:-1]) > 0 if len(labels) else np.zeros(0, dtype=bool)
    plain = np.flatnonzero(~tagged)
    chosen = np.sort(np.concatenate([np.flatnonzero(tagged), plain[:: max(1, len(plain) // (4 * tagged.sum() + 1000))]]))
    sizes = np.diff(starts)[chosen]
    at = np.repeat(starts[:-1][chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    chain = Chain().fit(slots[at], np.concatenate([[0], np.cumsum(sizes)]), labels[at])

    model = ToxicityModel(chain, np.zeros(3))
    rows, goal = model.summaries(chain.marginals(slots, starts), offsets), np.asarray(toxic, dtype=float)
    for _ in range(30):  # Newton steps of a small logistic regression
        guess = sigmoid(rows @ model.scale)
        slope = rows.T @ (guess - goal) + 1e-2 * model.scale
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + 1e-2 * np.eye(3)
        model.scale = model.scale - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def training_sample(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Up to ``limit`` distinct labelled texts of each kind, chosen by content hash.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Null labels and texts beyond ``TRAINING_CHARS`` are left out; a text labelled both ways counts as toxic.
    """
    short = documents.where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARS)
    hashed = short.select("doc_id", F.xxhash64("text").alias("hash"))
    found = (
        hashed.join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
        .groupBy("hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    kinds = [found.where(F.col("toxic") == kind).orderBy("hash").limit(limit) for kind in (1, 0)]
    chosen = kinds[0].union(kinds[1]).select("doc_id", "toxic")
    # At most 2 * limit identifiers.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _fit_in_task(sample: DataFrame) -> ToxicityModel:
    """Fit the model in one task: the sample has a fixed size, but the driver's memory is scarce."""

    def run(frames):
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *frames]).sort_values("doc_id")
        model = fit_toxicity(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=float))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    fitted = sample.repartition(1).mapInPandas(run, "model binary").first()
    # Without any row there is no task either.
    return pickle.loads(fitted[0]) if fitted else fit_toxicity([], np.zeros(0))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """Score every document for toxicity and tell where it is toxic.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks documents to learn from; only texts go
    into a score. Returns every input row with its columns, then ``toxic_score`` (0 to 1)
    and ``toxic_spans`` (code points, end exclusive); input columns of these names are
    replaced. Null and empty texts are scored as texts without words. Without any
    labelled document all scores are 0.5.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    model = _fit_in_task(training_sample(texts, labels, training_documents))

    @F.pandas_udf("toxic_score double, toxic_spans array<struct<start: long, end: long>>")
    def scored(column: pd.Series) -> pd.DataFrame:
        parts = []
        for part in text_slices([column.rename("text").to_frame()], "text", SLICE_CHARS):
            scores, spans = model.score(part["text"].tolist())
            parts.append(pd.DataFrame({"toxic_score": scores, "toxic_spans": spans}))
        if not parts:
            return pd.DataFrame({"toxic_score": [], "toxic_spans": []})
        return pd.concat(parts, ignore_index=True)

    others = [name for name in documents.columns if name.lower() not in ("toxic_score", "toxic_spans")]
    packed = documents.select(F.struct(*others).alias("row"), scored(F.col(text_column).cast("string")).alias("result"))
    return packed.select("row.*", "result.toxic_score", "result.toxic_spans")
