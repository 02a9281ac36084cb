import math
from fractions import Fraction

import pytest

from tidewater.llm.mixing import BLOCK_ROWS, OPEN, mix_sources, schedule, whole_shares


def mixed_rows(spark, sizes, weights, **options):
    rows = [(source,) for source, size in sizes.items() for _ in range(size)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string")
    mixed = mix_sources(frame, weights, **options).collect()
    assert sorted(row.doc_id for row in mixed) == list(range(len(rows)))
    assert all(row.mix_release <= row.mix_slot < row.mix_deadline for row in mixed)
    assert len({(row.mix_slot, row.mix_place) for row in mixed}) == len(rows)
    return mixed


def farthest(mixed, sizes, weights, block_rows=BLOCK_ROWS):
    """The largest distance of any source from its exact share, until one comes to its last block."""
    total = sum(weights.values())
    seen, worst = dict.fromkeys(sizes, 0), 0.0
    for count, row in enumerate(mixed, 1):
        seen[row.source] += 1
        if seen[row.source] > sizes[row.source] - block_rows:
            break
        worst = max(worst, *(abs(seen[source] - weights[source] / total * count) for source in sizes))
    assert count > 100
    return worst


@pytest.mark.parametrize(
    "sizes, weights, options",
    [
        ({"a": 600, "b": 200, "c": 100}, {"a": 0.5, "b": 0.3, "c": 0.2}, {"block_rows": 5, "slots": 103, "group_rows": 50}),
        ({"a": 9000, "b": 3000, "c": 1500}, {"a": 0.7, "b": 0.2, "c": 0.1}, {"block_rows": 8, "slots": 16}),
        ({"a": 9000, "b": 3000, "c": 60}, {"a": math.pi, "b": 1.0, "c": 0.01}, {"block_rows": 8, "slots": 16}),
    ],
)
def test_every_prefix_holds_the_exact_shares_to_within_a_block(spark, sizes, weights, options):
    mixed = mixed_rows(spark, sizes, weights, **options)
    assert farthest(mixed, sizes, weights, options["block_rows"]) < options["block_rows"]


def test_hundreds_of_small_sources_leave_a_large_one_its_share(spark):
    weights = {"large": 0.5, **{f"small{n}": 0.5 / 499 for n in range(499)}}
    sizes = {source: 40_000 if source == "large" else 120 for source in weights}
    mixed = mixed_rows(spark, sizes, weights)
    assert farthest(mixed, sizes, weights) < BLOCK_ROWS


def test_shares_stay_exact_over_many_periods():
    # Follow the planned sequences slot by slot, far beyond one period.
    weights = {"=a": Fraction(0.7), "=b": Fraction(0.2), "=c": Fraction(0.0999), "=d": Fraction(0.0001)}
    periods = whole_shares(weights, Fraction(100_000), 64)
    owner = []
    for period in periods:
        at = {slot: source for source, slots in schedule(period).items() for slot in slots}
        assert sorted(at) == list(range(64))
        owner.append(at)
    used = [0] * len(periods)
    seen = dict.fromkeys(weights, 0)
    for count in range(1, 100_001):
        source, level = OPEN, 0
        while source == OPEN:
            source = owner[level][used[level] % 64]
            used[level] += 1
            level += 1
        seen[source] += 1
        assert all(abs(seen[s] - weights[s] / sum(weights.values()) * count) < 2 * len(periods) for s in weights)


def test_missing_zero_and_null_sources_are_placed_too(spark):
    sizes = {"a": 300, "b": 30, "c": 30, None: 30}
    mixed = mixed_rows(spark, sizes, {"a": 0.8, "b": 0.0}, block_rows=4)
    assert {row.source for row in mixed} == set(sizes)
    # All get the smallest positive weight, that of "a", so they alternate.
    assert farthest(mixed, sizes, dict.fromkeys(sizes, 1), 4) < 4
