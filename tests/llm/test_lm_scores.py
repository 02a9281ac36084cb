"""The recurrent language model and its scores against plain versions."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import lm_scores, recurrent
from tidewater.llm.recurrent import FREQUENT, START, UNITS, GatedModel

SCHEMA = "doc_id long, text string, score int, tokens string"


def made_up_texts(count=200):
    """Texts made up for the test: sentences that always continue in the same ways."""
    random = np.random.default_rng(3)
    follows = {"the": ["cat", "dog"], "cat": ["sat", "ran"], "dog": ["sat", "ran"], "sat": ["down."], "ran": ["off."]}
    texts = {}
    for number in range(count):
        words = ["the"]
        while len(words) < random.integers(5, 60):
            words.append(str(random.choice(follows.get(words[-1], ["the"]))))
        texts[number] = " ".join(words)
    return texts


def test_scores_equal_a_text_by_text_version():
    random = np.random.default_rng(0)
    model = GatedModel.untrained(np.arange(START) % 7)
    lengths = [5, 1, 130, 2]
    symbols, offsets = random.integers(0, START, sum(lengths)), np.cumsum([0, *lengths])
    expected = []
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        state, last, total = np.zeros((1, UNITS), dtype=np.float32), START, 0.0
        for symbol in symbols[begin:end]:
            state, _ = model.step(np.array([last]), state)
            total += model.outputs(state, np.array([symbol]))[0]
            last = symbol
        expected.append(total)
    assert np.allclose(model.score(symbols, offsets, rows=40), expected, rtol=1e-4)


def test_chances_of_all_symbols_sum_to_one():
    model = GatedModel.untrained(np.ones(START))
    state = np.random.default_rng(2).normal(size=(1, UNITS)).astype(np.float32)
    found = model.outputs(np.repeat(state, START, axis=0), np.arange(START))
    assert math.isclose(np.exp(found.astype(float)).sum(), 1, rel_tol=1e-4)


def test_gradients_equal_differences():
    random = np.random.default_rng(4)
    model = GatedModel(GatedModel.untrained(np.ones(START)).flat.astype(np.float64))
    before, goals = random.integers(0, FREQUENT, (2, 6, 3))
    fresh = np.zeros((6, 3), dtype=bool)
    fresh[3, 1] = True
    slope, state = np.zeros_like(model.flat), random.normal(size=(3, UNITS))

    def loss():
        own, total = state, 0.0
        for symbols, targets, new in zip(before, goals, fresh, strict=True):
            own, _ = model.step(symbols, np.where(new[:, None], 0, own))
            total -= model.outputs(own, targets).sum()
        return total

    model._slopes(before, goals, fresh, state, model._views(slope))
    for at in [*np.argsort(-np.abs(slope))[:40], *random.integers(0, len(slope), 20)]:
        kept = model.flat[at]
        model.flat[at] = kept + 1e-5
        above = loss()
        model.flat[at] = kept - 1e-5
        assert math.isclose((above - loss()) / 2e-5, slope[at], rel_tol=1e-3, abs_tol=1e-5)
        model.flat[at] = kept


def test_counts_follow_the_formula_and_the_model_predicts_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "CHUNK_CHARS", 5000)
    monkeypatch.setattr(lm_scores, "FIRST_TOKENS", 300_000)
    texts = made_up_texts() | {900: "", 901: None, 902: "Ünseen\vWORD  the\x1cTHE", 903: "cat " * 60_000}
    rows = [(number, text, 1, "x") for number, text in texts.items()]
    frame = spark.createDataFrame([*rows, (900, "", 1, "x"), (None, "the cat", 1, "x")], SCHEMA)
    found = lm_scores.score_texts(frame, F.col("doc_id") % 7 != 2).collect()
    assert len(found) == len(rows) + 2

    def tokens(text):
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]

    learned = [text for number, text in [*texts.items(), (900, "")] if number % 7 != 2]
    counts = Counter(word for text in learned for word in tokens(text))
    total = sum(counts.values())
    texts[None] = "the cat"
    for row in found:
        own = tokens(texts[row["doc_id"]])
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(word in counts for word in own))
        assert row["train_tokens"] == total and math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] < 0
    unseen = [row for row in found if row["doc_id"] is not None and row["doc_id"] < 900 and row["doc_id"] % 7 == 2]
    assert sum(row["score"] for row in unseen) > 0.6 * sum(row["base_score"] for row in unseen)


def test_without_training_texts_or_rows(spark):
    frame = spark.createDataFrame([(1, "a b", 1, "x")], SCHEMA)
    (row,) = lm_scores.score_texts(frame, F.lit(False)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)
    assert not lm_scores.score_texts(frame.limit(0), F.lit(True)).collect()
    assert recurrent.FREQUENT == recurrent.CLASSES * recurrent.MEMBERS


def test_every_training_token_is_learned_from(spark, monkeypatch):
    texts = made_up_texts()
    frame = spark.createDataFrame([(number, text, number % 7 != 2) for number, text in texts.items()], "doc_id long, text string, training boolean")
    chunks = frame.mapInPandas(lm_scores._pack, lm_scores._CHUNK)
    weights = GatedModel.untrained(np.ones(START)).flat
    learned = lm_scores._trained(chunks, lm_scores.Vocabulary([]), weights, None, 1e-3).agg(F.sum("tokens")).first()[0]
    assert learned == sum(len(text.split()) + 1 for number, text in texts.items() if number % 7 != 2)

    seen, slopes = set(), GatedModel._slopes

    def watch(model, before, goals, *rest):
        seen.update(goals.ravel().tolist())
        return slopes(model, before, goals, *rest)

    monkeypatch.setattr(GatedModel, "_slopes", watch)
    symbols = np.arange(2050)
    GatedModel(weights.copy()).learn(symbols, symbols == 0, 1e-3, len(symbols))
    assert seen == set(range(2050))
