"""Repair conversations whose turns are out of order, empty, repeated or cut off.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Repairs keep, rerole or delete turns and insert empty ones. The
cheapest repair is found by interval parsing with a weighted grammar in Chomsky normal form:
nonterminal ``(p, q)`` derives the repairs of a span that take a conversation from state ``p``
to state ``q``, by rules ``(p, r) -> (p, q) (q, r)``, and each cell keeps the cheapest one.
Cells are closed under insertions on both sides, so every way to split a span gives the same
cell. One split of each span is therefore enough: spans double in length from step to step,
and a very long conversation can be parsed in parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stored

#: States of a conversation: nothing yet, after a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_MOVES = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: Added for a turn that is cut off and stays.
CUT_OFF = 1

#: For each pair of states, the cheapest repair's cost and its edits' initials.
Cell = dict[tuple[int, int], tuple[int, str]]


def _better(cell: Cell, states: tuple[int, int], repair: tuple[int, str]) -> None:
    if states not in cell or repair < cell[states]:
        cell[states] = repair


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    joined: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, later) in right.items():
            if middle == other:
                _better(joined, (start, end), (cost + more, edits + later))
    return joined


def _insertions() -> Cell:
    """What inserted turns alone can do; more than two in a row never pay."""
    nothing: Cell = {(state, state): (0, "") for state in range(4)}
    one = nothing | {(p, q): (INSERT, "I") for p, q in _MOVES if q != SYSTEM}
    return join_spans(one, one)


INSERTED = _insertions()


def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn: its role's initial, and ``x`` if it must go or ``t`` if it is cut off."""
    edits: Cell = {(state, state): (DELETE, "D") for state in range(4)}
    if fault != "x":
        extra = CUT_OFF if fault == "t" else 0
        for start, end in _MOVES:
            if end != SYSTEM:
                _better(edits, (start, end), (REROLE + extra, "R"))
            if _AFTER.get(initial) == end:
                _better(edits, (start, end), (KEEP + extra, "K"))
    return join_spans(join_spans(INSERTED, edits), INSERTED)


_TURNS = {initial + fault: turn_cell(initial, fault) for initial in "suao" for fault in " tx"}


def join_all(cells: list[Cell]) -> Cell:
    """The cell of a whole row of spans, put together from spans of doubling length."""
    while len(cells) > 1:
        pairs = [join_spans(*cells[at : at + 2]) for at in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


def parse(turns: str) -> Cell:
    """The cell of a run of turns, two characters each as in ``turn_cell``."""
    return join_all([_TURNS[turns[at : at + 2]] for at in range(0, len(turns), 2)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """The cheapest repair to a well-formed conversation; of equal ones, the least edits in ASCII."""
    return min(cell[START, end] for end in (START, ASSISTANT) if (START, end) in cell)


def _misplaced(initials: str) -> int:
    return sum(pair not in {("s", "u"), ("u", "a"), ("a", "u")} for pair in pairwise(initials))


_CELLS = "array<struct<start: int, end: int, cost: long, edits: string>>"


def _parsed(runs: pd.Series) -> pd.DataFrame:
    rows = [
        ([(*states, *repair) for states, repair in parse(run).items()], _misplaced(run[::2])) for run in runs
    ]
    return pd.DataFrame(rows, columns=["cells", "illegal"])


def _joined(parts: pd.Series) -> pd.DataFrame:
    rows = []
    for spans in parts:
        cells = [
            {(c["start"], c["end"]): (c["cost"], c["edits"]) for c in span["parsed"]["cells"]} for span in spans
        ]
        ends = "".join(span["first"] + span["last"] for span in spans)
        between = sum(_misplaced(ends[at : at + 2]) for at in range(1, len(ends) - 1, 2))
        rows.append((*cheapest(join_all(cells)), between + sum(span["parsed"]["illegal"] for span in spans)))
    return pd.DataFrame(rows, columns=["cost", "audit", "illegal"])


def _apply(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry out the edits: each conversation's row of edits comes first, then its turns in order."""
    names = ["conv_id", "number", "role", "text"]
    columns = ["conv_id", "role", "text", "audit"]
    conversation, edits, at, number, state = None, "", 0, 0, START

    def added() -> Iterator[tuple]:
        nonlocal at, number, state
        while at < len(edits) and edits[at] == "I":
            state = ASSISTANT if state == USER else USER
            yield conversation, number, "assistant" if state == ASSISTANT else "user", ""
            at, number = at + 1, number + 1

    for frame in frames:
        rows = []
        for conv_id, role, text, audit in zip(*(frame[name] for name in columns), strict=True):
            if isinstance(audit, str):
                rows.extend(added())
                conversation, edits, at, number, state = conv_id, audit, 0, 0, START
                continue
            rows.extend(added())
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            if edit == "K":
                state = _AFTER[role[0]]
            else:
                state = ASSISTANT if state == USER else USER
                role = "assistant" if state == ASSISTANT else "user"
            rows.append((conv_id, number, role, text))
            number += 1
        yield pd.DataFrame(rows, columns=names)
    yield pd.DataFrame(list(added()), columns=names)


class Repairs(NamedTuple):
    """``reports`` has one row per conversation, ``turns`` the repaired turns.

    Turns of one conversation follow each other in order inside one partition.
    """

    reports: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repairs:
    """Find each conversation's faults and its cheapest repair, and carry it out.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns
    are taken by ``turn``, nulls first, ties by role and text. A null role or text counts as one
    space. Rows without ``conv_id`` take no part, and an empty table gives none.

    A turn is ``blank`` without any character but ASCII white space, else ``duplicate`` if its
    role and text stood in an earlier turn, else ``truncated`` if it ends in none of ``.!?``.
    Blank and repeated turns are deleted. Reports hold ``conv_id``, ``gaps`` (numbers missing
    between the least and the greatest ``turn``), a count of each fault, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``, the initials of the edits
    Keep, Rerole, Delete and Insert in order.

    A conversation can be of any length: its turns are sorted and parsed in several tasks, and
    one task then holds a letter for each turn. Its repaired turns pass through one task as a stream.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")),
    ).where("conv_id is not null")
    # Sorted partitions follow each other, so these numbers rise within each conversation.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "turns")

    light = placed.select(
        "conv_id",
        "turn",
        "place",
        F.shiftright("place", 33).alias("part"),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"),
        F.expr("case when left(role, 1) in ('s', 'u', 'a') then left(role, 1) else 'o' end").alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
    )
    earliest = light.groupBy("conv_id", "content").agg(F.min("place").alias("earliest"))
    faulty = light.join(earliest, ["conv_id", "content"]).withColumn(
        "fault",
        F.expr("case when blank then 'blank' when place > earliest then 'duplicate' when open then 'truncated' end"),
    )
    letter = F.concat(
        "initial", F.expr("case when fault is null then ' ' when fault = 'truncated' then 't' else 'x' end")
    )
    parts = faulty.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))).alias("own"),
        F.min("turn").alias("least"),
        F.max("turn").alias("most"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    run = F.array_join("own.letter", "")
    parsed = F.pandas_udf(_parsed, f"cells {_CELLS}, illegal long")
    parts = parts.withColumn("parsed", parsed(run)).withColumn("run", run)
    span = F.struct("part", "parsed", F.expr("left(run, 1) as first"), F.expr("substr(run, -2, 1) as last"))
    reports = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    joined = F.pandas_udf(_joined, "cost long, audit string, illegal long")
    numbers = light.groupBy("conv_id").agg(F.count_distinct("turn").alias("numbers"))
    reports = reports.join(numbers, "conv_id").withColumn("repair", joined("spans"))
    gaps = F.coalesce(F.col("most") - F.col("least") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    columns = ["conv_id", gaps, "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.audit"]
    reports = stored(reports.select(*columns), "repairs")

    edits = reports.select("conv_id", F.lit(-1).cast("long").alias("place"), "audit")
    mixed = placed.unionByName(edits, allowMissingColumns=True)
    streamed = mixed.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    repaired = streamed.mapInPandas(_apply, "conv_id long, number long, role string, text string")
    return Repairs(reports, repaired)


def _digests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, digest = None, None
    for frame in frames:
        rows = []
        for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"], strict=True):
            if conv_id != conversation:
                if digest:
                    rows.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(rows, columns=["conv_id", "sha256"])
    if digest:
        yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines; ``turns`` as in ``Repairs``."""
    return turns.mapInPandas(_digests, "conv_id long, sha256 string")
