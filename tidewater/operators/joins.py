"""Size-checked lookups and dimension roles.

A lookup table (a dimension such as the zone list, or a per-file attribute table) is
broadcast only after its row count has been checked against a limit. Beyond the limit the
join falls back to a shuffle join. A sketch of the keys then finds those that hold more than
a task's fair share of the rows (one busy zone, one huge file). Only these are spread, each
over as many tasks as its rows fill, and only their lookup rows are copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every task. A broadcast row here is a key and a
# handful of short columns, so this keeps the broadcast well under a hundred megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# Tasks that every key of a stream is spread over when a lookup is too large to broadcast:
# a stream's keys cannot be counted first.
SALT_BUCKETS = 32
# Keys the sketch follows for each shuffle partition. More keys make its counts closer.
KEYS_PER_PARTITION = 16


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Keys that hold more than one of ``partitions`` equal shares of the rows, and their ``spread``.

    Returns ``key_hash`` (``xxhash64`` of the key columns) and ``spread``, the number of fair
    shares that the key's rows fill. One pass over the key columns fills a sketch of bounded
    size; fewer than ``partitions`` keys can be hot, so the result is small for any input.
    Rows with a NULL in a key match nothing and are not counted. ``partitions`` defaults to
    the session's shuffle partitions.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(max(KEYS_PER_PARTITION * partitions, 1_000), 1_000_000)
    columns = [F.col(f"`{key}`") for key in keys]
    hashes = df.dropna(subset=[f"`{key}`" for key in keys]).select(F.xxhash64(*columns).alias("key_hash"))
    found = hashes.agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(key_hash, {min(partitions, tracked)}, {tracked})").alias("top")
    ).first()
    spreads = [(item["item"], -(-item["count"] * partitions // found["total"])) for item in found["top"] or []]
    return spark.createDataFrame([pair for pair in spreads if pair[1] > 1], "key_hash long, spread long")


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` to a lookup table ``small`` (``how`` is ``inner`` or ``left``).

    Column names of the two sides must not overlap; the result has ``big``'s columns then
    ``small``'s. NULL keys never match. Beyond the broadcast limit, a table's hot keys are
    found first, which reads ``big``'s key columns once more. Streams, and any input when
    ``salt_buckets`` is given, spread every key evenly instead. The salt is a hash of the
    row, so a recomputed task deals its rows out as before.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"lookup_join supports inner and left joins, not {how!r}")
    if len(left_on) != len(right_on) or not left_on:
        raise ValueError("left_on and right_on must name the same number of key columns")
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if fits_broadcast(small, limit):
        cond = [big[f"`{lk}`"] == small[f"`{rk}`"] for lk, rk in zip(left_on, right_on)]
        return big.join(F.broadcast(small), cond, how)
    if salt_buckets or big.isStreaming:
        even = F.lit(salt_buckets or SALT_BUCKETS).cast("bigint")
        spread_big, spread_small = big.withColumn("__spread", even), small.withColumn("__spread_r", even)
    else:
        # Both sides must hash the same types, or equal keys could get different hashes.
        types = dict(big.dtypes)
        cast_small = small.select(
            "*", *[F.col(f"`{rk}`").cast(types[lk]).alias(f"__key_{i}") for i, (lk, rk) in enumerate(zip(left_on, right_on))]
        )
        hot = hot_keys(big, left_on)
        spread_big = _with_spread(big, left_on, hot, "__spread")
        spread_small = _with_spread(cast_small, [f"__key_{i}" for i in range(len(left_on))], hot, "__spread_r").drop(
            *[f"__key_{i}" for i in range(len(left_on))]
        )
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    salted_big = spread_big.withColumn("__salt", F.pmod(row_hash, F.col("__spread"))).drop("__spread")
    salted_small = spread_small.withColumn(
        "__salt_r", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__spread_r") - 1))
    ).drop("__spread_r")
    cond = [salted_big[f"`{lk}`"] == salted_small[f"`{rk}`"] for lk, rk in zip(left_on, right_on)]
    cond.append(salted_big["__salt"] == salted_small["__salt_r"])
    return salted_big.join(salted_small, cond, how).drop("__salt", "__salt_r")


def _with_spread(df: DataFrame, keys: Sequence[str], hot: DataFrame, name: str) -> DataFrame:
    """``df`` with the spread of each row's key: one unless the key is hot."""
    hashed = df.withColumn("__hash", F.xxhash64(*[F.col(f"`{key}`") for key in keys]))
    hot = hot.select(F.col("key_hash").alias("__hot"), F.col("spread").alias(name))
    joined = hashed.join(F.broadcast(hot), F.col("__hash") == F.col("__hot"), "left")
    return joined.withColumn(name, F.coalesce(name, F.lit(1).cast("bigint"))).drop("__hash", "__hot")


def dimension_role(dim: DataFrame, key: str, prefix: str, columns: Sequence[str]) -> DataFrame:
    """The dimension under one role: its key as ``{prefix}_key`` and chosen columns prefixed.

    Joining a dimension once per foreign key needs one such copy per role, so the two
    copies' columns can be told apart (``pickup_borough`` vs ``dropoff_borough``).
    """
    return dim.select(
        F.col(f"`{key}`").alias(f"{prefix}__key"),
        *[F.col(f"`{c}`").alias(f"{prefix}_{c.lower()}") for c in columns],
    )


def attach_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Sequence[tuple[str, str]],
    columns: Sequence[str],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Inner-join ``dim`` to ``fact`` once per ``(foreign_key, prefix)`` role.

    A NULL or unmatched foreign key drops the fact row; a dimension key listed twice
    repeats it. Output: the fact columns, then ``{prefix}_{column}`` per role.
    """
    out = fact
    for fk, prefix in roles:
        role = dimension_role(dim, dim_key, prefix, columns)
        out = lookup_join(out, role, [fk], [f"{prefix}__key"], "inner", max_broadcast_rows)
        out = out.drop(f"{prefix}__key")
    return out
