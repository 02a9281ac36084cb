"""Conversation repair against a plain cheapest-path search."""

import hashlib
import heapq
import itertools

import pytest

from tidewater.llm.queries import conversation_repairs
from tidewater.llm.turn_repair import cheapest, parse, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost int"
# Conversations made up for these tests, with every kind of fault.
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi.")],
    2: [(0, "user", "Well"), (0, "user", "Well"), (3, "user", " \n"), (5, "assistant", "Yes! ")],
    3: [(None, "user", "First."), (1, "system", "Late."), (2, None, None), (2, "tool", "Output.")],
    4: [(1, "assistant", "Same."), (2, "user", "x" * 200_000), (3, "assistant", "Same."), (4, "user", "Bye")],
    5: [(n, ("user", "assistant")[n % 3 % 2], f"Turn {n}{'.' * (n % 5 > 0)}") for n in range(300)],
    6: [(0, "user", "")],
}


def plain_repair(turns):
    """Cheapest edits by a search over (turns taken, last role); least in ASCII among equals."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in follows[last]:
            if role != "s":
                heapq.heappush(queue, (cost + 2, edits + "I", at, role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last))
            if fault != "x":
                for role in follows[last]:
                    if role != "s":
                        heapq.heappush(queue, (cost + 2 + (fault == "t"), edits + "R", at + 1, role))
                    if role == initial:
                        heapq.heappush(queue, (cost + (fault == "t"), edits + "K", at + 1, role))


def plain_report(turns):
    """Faults, repair and digest of one conversation."""
    turns = sorted(
        ((n, role or " ", text or (" " if text is None else "")) for n, role, text in turns),
        key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]),
    )
    seen, kinds, counts = set(), [], dict.fromkeys("bdt", 0)
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        counts |= {fault: counts[fault] + 1} if fault else {}
        kinds.append((role[0], {"": " ", "t": "t"}.get(fault, "x")))
    cost, edits = plain_repair(kinds)
    lines, last, rest = [], "", iter(turns)
    for edit in edits:
        role, text = next(rest)[1:] if edit != "I" else ("", "")
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    numbers = {n for n, *_ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [kind[0] for kind in kinds]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, edits, digest


@pytest.mark.parametrize("length", range(1, 5))
def test_interval_parsing_finds_the_cheapest_and_least_edits(length):
    letters = [(initial, fault) for initial in "suao" for fault in " tx"][: 12 if length < 4 else 9]
    for turns in itertools.product(letters, repeat=length):
        assert cheapest(parse("".join(map("".join, turns)))) == plain_repair(turns)


def test_reports_equal_a_plain_version(spark):
    rows = [(key, *turn, "p", 1) for key, turns in TALKS.items() for turn in turns]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "No conversation.", "p", 1)], SCHEMA)
    asked = spark.createDataFrame([(key,) for key in [*TALKS, 7, 7]], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in conversation_repairs(turns, asked).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {key: plain_report(turns) for key, turns in TALKS.items()} | {7: empty}


def test_repaired_turns_alternate_and_an_empty_table_has_none(spark):
    rows = [(2, *turn, "p", 1) for turn in TALKS[2]]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA)).turns.orderBy("number").collect()
    assert [row["role"] for row in repaired] == ["user", "assistant"]
    nothing = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert nothing.reports.count() == nothing.turns.count() == 0
