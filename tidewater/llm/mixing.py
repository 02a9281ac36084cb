"""Interleave documents of several sources so that every prefix follows target weights.

Each source's documents are cut into slices. A slice may start once its source's share has
reached it and must be placed before the share of the next slice is used up: these are
its release time and deadline. Serving the released slice with the earliest deadline
keeps every source less than one slice away from its share at any point.

Such an order is made for a period of slots and repeats. Weights seldom give whole numbers of
slots in a period, so what their fractions add up to stays open in each: the open slots of
all periods are a sequence of their own, shared out in the same way by the fractions. This
goes on until a sequence is no longer than a period. So rounding never adds up, and a
source may be far smaller than one slot in a period.
"""

from __future__ import annotations

import heapq
import json
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents that a source may be ahead of its share or behind it.
BLOCK_ROWS = 64
#: Slots in a period, four for each source at least.
SLOTS = 4096
#: Documents that are numbered together in one task.
GROUP_ROWS = 1_000
#: Sources are listed on the driver; more than this many raise an error.
MAX_SOURCES = 100_000
#: The name under which a period's open slots are scheduled; names of sources start with "=".
OPEN = "open"
#: Fractions of a source's slices are kept as multiples of 1 / 2 ** SHARE_BITS.
SHARE_BITS = 31


def whole_shares(weights: dict[str, Fraction], length: Fraction, slots: int) -> list[dict[str, int]]:
    """For each sequence of slots, how many slots of a period each source has, and how many stay open.

    ``length`` is the number of slots that the first sequence must cover. The last sequence
    has no open slots: there, the largest fractions are rounded up.
    """
    total = sum(weights.values())
    result = []
    while True:
        exact = {source: slots * weight / total for source, weight in weights.items()}
        whole = {source: int(share) for source, share in exact.items()}
        rest = {source: exact[source] - whole[source] for source in exact}
        free = slots - sum(whole.values())
        if length <= slots or not free:
            for source in sorted(rest, key=lambda source: (-rest[source], source))[:free]:
                whole[source] += 1
            return [*result, whole]
        result.append({**whole, OPEN: free})
        weights, total, length = rest, free, length * free / slots + 1


def schedule(slots_of: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one period: earliest deadline first among released slices."""
    slots = sum(slots_of.values())
    slices = sorted(
        (turn * slots // own, -(-(turn + 1) * slots // own), source)
        for source, own in slots_of.items()
        for turn in range(own)
    )
    ready: list[tuple] = []
    order: dict[str, list[int]] = {source: [] for source in slots_of}
    at = 0
    for slot in range(slots):
        while at < len(slices) and slices[at][0] <= slot:
            heapq.heappush(ready, slices[at][1:])
            at += 1
        order[heapq.heappop(ready)[1]].append(slot)
    return order


def slice_shares(source: str, periods: list[dict[str, int]], slots: int) -> list[int]:
    """For each sequence, the share it takes of those slices that earlier sequences left."""
    rates, reach = [], 1.0
    for period in periods:
        rates.append(reach * period[source])
        reach *= period.get(OPEN, 0) / slots
    left = [sum(rates[level:]) for level in range(len(rates))]
    # The last sequence with slots for the source takes all that is left, exactly.
    return [
        (1 << SHARE_BITS if not any(rates[level + 1 :]) else int(rate / left[level] * (1 << SHARE_BITS))) if rate else 0
        for level, rate in enumerate(rates)
    ]


def _table(documents: DataFrame, rows: list[dict], kinds: str) -> DataFrame:
    """A small table of planned values."""
    return documents.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kinds}>>")))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = BLOCK_ROWS,
    slots: int = SLOTS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Order documents so that each prefix holds the sources by their target weights.

    As long as every source has ``block_rows`` documents left, any number of first rows holds
    each source's share of them to within ``block_rows`` documents.

    Returns every input row with its columns, then ``mix_slot`` (the place of its slice),
    ``mix_release`` and ``mix_deadline`` (the bounds of that place), ``mix_place`` (its place
    in the slice); input columns of these names are replaced. Rows come sorted by slot and
    place. Without ``weights``, a source weighs the square root of its number of documents;
    a source that ``weights`` leaves out or sets to zero gets the smallest positive weight in
    it. A null source is one of its own. Every row is placed once: when a source has no
    slices left, its slots stay empty and the other sources go on. Within a source, documents
    follow a hash of their identifiers; rows that repeat an identifier stand side by side, in
    any order. An empty table gives an empty result.
    """
    names = {"mix_slot", "mix_release", "mix_deadline", "mix_place"}
    kept = [name for name in documents.columns if name.lower() not in names]
    # A mark tells a null source from an empty name.
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    rows = documents.select(
        F.struct(*kept).alias("row"), key.alias("source_key"), F.xxhash64(id_column).alias("shuffled")
    )
    listed = rows.groupBy("source_key").count().limit(MAX_SOURCES + 1).collect()
    if len(listed) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = {row["source_key"]: row["count"] for row in listed}
    if weights is None:
        target = {source: Fraction(count**0.5) for source, count in sizes.items()}
    else:
        given = {source: Fraction(weight) for source, weight in weights.items() if weight > 0}
        least = min(given.values(), default=Fraction(1))
        target = {source: given.get(source[1:] if source else None, least) for source in sizes}
    slots = max(slots, 4 * len(sizes))
    length = max((sizes[source] * sum(target.values()) / target[source] for source in sizes), default=Fraction(0))
    periods = whole_shares(target, length, slots) if sizes else []
    orders = [schedule(period) for period in periods]
    # Each sequence can be a slice off its share, and so can the open slots it fills.
    slice_rows = max(1, block_rows // (2 * max(1, len(periods))))

    per_source = F.broadcast(
        _table(
            documents,
            [{"source_key": key, "size": sizes[key], "shares": slice_shares(key, periods, slots)} for key in sizes],
            "source_key:string,size:long,shares:array<long>",
        )
    )
    plan = _table(
        documents,
        [
            {"source_key": key, "level": level, "turns": len(order[key]), "slots": order[key]}
            for level, order in enumerate(orders)
            for key in sizes
        ],
        "source_key:string,level:int,turns:long,slots:array<long>",
    ).select("source_key", "level", "turns", F.posexplode("slots").alias("turn", "slot"))
    turns = F.broadcast(plan.where("turn = 0").select("source_key", "level", "turns"))
    # From the last sequence up to the first: the slots that each leaves open to the next.
    opened = [{"above": level, "slots": order[OPEN]} for level, order in enumerate(orders[:-1])][::-1]
    opened = F.from_json(F.lit(json.dumps(opened)), "array<struct<above:int,slots:array<long>>>")

    def in_first(place):
        """A place in a row's own sequence as a slot of the first one."""

        def up(at, level):
            count = F.size(level["slots"])
            period = F.call_function("div", at, count)
            inside = F.get(level["slots"], (at - period * count).cast("int"))
            return F.when(F.col("level") > level["above"], period * slots + inside).otherwise(at)

        return F.aggregate(opened, place, up)

    # A source of any size is numbered by many tasks: counts of its groups give each an offset.
    grouped = rows.join(per_source, "source_key").withColumn(
        "part", F.pmod("shuffled", F.ceil(F.col("size") / group_rows))
    )
    counts = grouped.groupBy("source_key", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source_key", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_key", "part").orderBy("shuffled")
    numbered = (
        grouped.withColumn("number", F.row_number().over(inside))
        .join(offsets, ["source_key", "part"])
        .withColumn("number", F.col("offset") + F.col("number") - 1)
    )
    # Deal a source's slices to the sequences; each takes its share of what is left.
    dealt = F.expr(
        f"""aggregate(shares, struct(number div {slice_rows} as turn, 0 as level, false as found), (at, share) ->
            if(at.found, at, if(
                shiftright((at.turn + 1) * share, {SHARE_BITS}) > shiftright(at.turn * share, {SHARE_BITS}),
                struct(shiftright(at.turn * share, {SHARE_BITS}) as turn, at.level as level, true as found),
                struct(at.turn - shiftright(at.turn * share, {SHARE_BITS}) as turn, at.level + 1 as level, false as found)
            )))"""
    )
    placed = (
        numbered.withColumn("dealt", dealt)
        .select("row", "source_key", "number", F.col("dealt.level").alias("level"), F.col("dealt.turn").alias("at"))
        .join(turns, ["source_key", "level"])
        .withColumn("turn", F.expr("cast(at % turns as int)"))
        .join(F.broadcast(plan.drop("turns")), ["source_key", "level", "turn"])
    )
    return placed.select(
        "row.*",
        in_first(F.expr(f"at div turns * {slots} + slot")).alias("mix_slot"),
        in_first(F.expr(f"at * {slots} div turns")).alias("mix_release"),
        (in_first(F.expr(f"((at + 1) * {slots} - 1) div turns")) + 1).alias("mix_deadline"),
        (F.col("number") % slice_rows).alias("mix_place"),
    ).orderBy("mix_slot", "mix_place")
