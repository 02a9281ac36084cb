"""Personal data in texts: patterns, and a skip-chain field that extends them.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Other runs of digits
are judged by a conditional random field: neighbours in a text share a potential, and so
do distant runs with the same digits. Loopy message passing lets a number that a pattern
has recognised once be found again where it is written in another way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import hash_sample, text_slices

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits that the field is fitted on, at most.
TRAINING_DOCUMENTS = 500
#: Digits that a run needs to be judged, rounds of message passing, and score of a certain label.
RUN_DIGITS, ROUNDS, CERTAIN = 7, 8, 50.0

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"[0-9](?:[ .()/-]{0,2}[0-9])++")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses, found from their at signs: what stands before one is read backwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start; those of one kind never overlap."""
    found = _emails(text)
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


@dataclass
class Runs:
    """The nodes of many texts: pattern spans and the other runs of digits, in text order."""

    places: list[tuple[int, int, int]]  # text, start, end
    labels: np.ndarray  # 0: none or not known, else kind + 1
    shapes: list[str]
    next_to: np.ndarray  # pairs of neighbours in a text
    alike: np.ndarray  # pairs of following nodes with the same digits in a text


def _runs(texts: list[str], known: list[list[Span]]) -> Runs:
    places, labels, shapes, next_to, alike = [], [], [], [], []
    for number, (text, spans) in enumerate(zip(texts, known, strict=True)):
        covered = sorted((start, end, kind + 1) for kind, start, end in spans)
        nodes, free = [], 0
        for start, end, label in [*covered, (len(text), len(text), 0)]:
            if start > free:
                nodes += [
                    (*match.span(), 0)
                    for match in _RUN.finditer(text, free, start)
                    if len(_NOT_DIGITS.sub("", match[0])) >= RUN_DIGITS
                ]
            if label:
                nodes.append((start, end, label))
            free = max(free, end)
        latest: dict[str, int] = {}
        for place, (start, end, label) in enumerate(nodes):
            node = len(places)
            digits = _NOT_DIGITS.sub("", text[start:end])
            places.append((number, start, end))
            labels.append(label)
            separators = "".join(sorted(set(re.sub("[0-9A-Za-z]", "", text[start:end]))))
            shapes.append(f"{min(len(digits), 20)}{separators}")
            if place:
                next_to.append((node - 1, node))
            # A country code may be left out: the last digits decide.
            key = text[start:end] if label == 1 else digits[-10:]
            if key in latest:
                alike.append((latest[key], node))
            latest[key] = node
    pairs = [np.array(x, dtype=np.int64).reshape(-1, 2) for x in (next_to, alike)]
    return Runs(places, np.array(labels, dtype=np.int64), shapes, *pairs)


class SkipChain:
    """Potentials counted on texts that the patterns have labelled, each kind on its own."""

    def __init__(self, texts: list[str]) -> None:
        runs = _runs(texts, [pattern_spans(text) for text in texts])
        count = len(KINDS) + 1
        shapes = defaultdict(lambda: np.full(count, 0.1))
        for shape, label in zip(runs.shapes, runs.labels, strict=True):
            shapes[shape][label] += 1
        self.shapes = {shape: np.log(seen / seen.sum()) for shape, seen in shapes.items()}
        base = np.bincount(runs.labels, minlength=count) + 1.0
        self.unseen = np.log(base / base.sum())
        self.unseen[0] += 2.0
        self.next_to = self._ratio(runs.labels, runs.next_to, base, 10.0) / 4
        # Before any count, equal digits are taken to mean the same kind.
        self.alike = self._ratio(runs.labels, runs.alike, base, 1.0) + 12.0 * np.eye(count)
        self.alike[0, 0] = 0.0

    @staticmethod
    def _ratio(labels: np.ndarray, pairs: np.ndarray, base: np.ndarray, prior: float) -> np.ndarray:
        """Log of how much more often two labels meet than their frequencies suggest."""
        chance = np.outer(base, base) / base.sum() ** 2
        seen = prior * chance
        np.add.at(seen, (labels[pairs[:, 0]], labels[pairs[:, 1]]), 1)
        return np.clip(np.log(seen / seen.sum() / chance), -2, 2)

    def beliefs(self, runs: Runs) -> np.ndarray:
        """Probability of each label for each node, by loopy message passing."""
        own = np.array([self.shapes.get(shape, self.unseen) for shape in runs.shapes])
        own[runs.labels > 0] = -CERTAIN
        own[np.arange(len(own)), runs.labels] += np.where(runs.labels > 0, CERTAIN, 0)
        pairs = np.concatenate([runs.next_to, runs.alike])
        source, goal = np.concatenate([pairs, pairs[:, ::-1]]).T
        steps = [np.broadcast_to(x, (len(p), *x.shape)) for x, p in ((self.next_to, runs.next_to), (self.alike, runs.alike))]
        forward = np.concatenate(steps)
        potential = np.concatenate([forward, forward.transpose(0, 2, 1)])
        reverse = (np.arange(len(source)) + len(pairs)) % max(len(source), 1)
        messages, total = np.zeros((len(source), own.shape[1])), own.copy()
        for _ in range(ROUNDS):
            rest = (total[source] - messages[reverse])[:, :, None] + potential
            top = rest.max(axis=1)
            fresh = top + np.log(np.exp(rest - top[:, None, :]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
            total = own.copy()
            np.add.at(total, goal, messages)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)

    def extend(self, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
        """The known spans of each text and those that the field adds, sorted."""
        result = [list(spans) for spans in known]
        runs = _runs(texts, known)
        if len(runs.places):
            beliefs = self.beliefs(runs)
            best = beliefs.argmax(axis=1)
            for node in np.flatnonzero((runs.labels == 0) & (best > 0) & (beliefs.max(axis=1) >= 0.8)):
                text, start, end = runs.places[node]
                result[text].append((int(best[node]) - 1, start, end))
        return [sorted(spans) for spans in result]


def find_personal_data(
    documents: DataFrame,
    text_column: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """Find personal data in every text.

    Returns every input row with its columns, then ``pattern_spans`` and ``spans``, arrays of
    ``kind``, ``start`` and ``end`` (code points, end exclusive) by kind in the order of
    ``KINDS`` and then by start; input columns of these names are replaced. ``spans`` holds
    all pattern spans and those that the field adds. Null and empty texts have none. The
    field is fitted on up to ``training_documents`` distinct texts with digits, chosen by content
    hash; without any, the patterns' spans alone decide.
    """
    texts = documents.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("[0-9]{2}"))
    sample = hash_sample(texts, "text", training_documents).toPandas()
    model = SkipChain(sample["text"].tolist())
    span = "array<struct<kind: string, start: long, end: long>>"

    def named(spans: list[list[Span]]) -> list[list[dict]]:
        return [[{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in own] for own in spans]

    @F.pandas_udf(f"pattern_spans {span}, spans {span}")
    def found(column: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame({"pattern_spans": [], "spans": []})]
        for part in text_slices([column.rename("text").to_frame()], "text"):
            texts = part["text"].fillna("").tolist()
            known = [pattern_spans(text) for text in texts]
            parts.append(pd.DataFrame({"pattern_spans": named(known), "spans": named(model.extend(texts, known))}))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    kept = [name for name in documents.columns if name.lower() not in ("pattern_spans", "spans")]
    packed = documents.select(F.struct(*kept).alias("row"), found(F.col(text_column).cast("string")).alias("result"))
    return packed.select("row.*", "result.*")
