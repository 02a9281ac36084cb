"""Repeated and near-repeated lines across documents.

Lines are compared by their sets of character shingles. MinHash bands deal distinct lines
into buckets. Each line is first paired with the leader of its buckets; buckets whose other
lines do not form one component then are searched for pairs between components, large
ones in blocks. Pairs are confirmed on the lines' full sets. A search hands on only links that
join two components, so a bucket gives fewer links than it has lines. A distributed union-find
joins them all, and one line of each component stays.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.shingles import bitmaps, distinct_sets, minhash_bands, mix, reduce_runs, sequence_hashes
from tidewater.llm.signature_tree import SignatureTree, leaves, possible, similar_pairs
from tidewater.llm.staging import stored, text_slices

#: Bands of minima; two lines at 80 % similarity miss all with probability 0.3 %.
BANDS, ROWS = 8, 3
#: Bits of a line's signature, members of a bucket searched at once, and those compared without a tree.
SIGNATURE_BITS = 512
BLOCK_LINES = 4096
FEW_LINES = 32
#: Columns of a pair of lines.
ENDS = ["left_doc", "left_no", "right_doc", "right_no"]
_ENDS = ", ".join(f"{name} long" for name in ENDS)


def _codes(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _line_offsets(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters without line feeds, and where each line starts among them."""
    breaks = np.flatnonzero(codes == 10)
    ends = np.concatenate([breaks, [len(codes)]]) - np.arange(len(breaks) + 1)
    return codes[codes != 10], np.concatenate([[0], ends])


def _line_hashes(codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit hashes per line."""
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    values = mix(codes + (place << np.uint64(21)))
    other = mix(values + np.uint64(1))
    return [reduce_runs(np.add, x, offsets, np.uint64(0)).view(np.int64) for x in (values, other)]


def _describe(chars: int):
    """One row per line that has more than white space; ``again`` marks repeats in one document."""

    def run(frames):
        for frame in text_slices(frames, "text", 1_000_000):
            texts = frame["text"].fillna("").tolist()
            codes, offsets = _line_offsets(_codes("\n".join(texts)))
            counts = np.array([text.count("\n") + 1 for text in texts])
            a, b = _line_hashes(codes, offsets)
            spaces = (codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 0xA0)
            filled = reduce_runs(np.add, (~spaces).astype(np.int64), offsets, 0) > 0
            keys = minhash_bands(*sequence_hashes(codes, offsets, chars), BANDS, ROWS).view(np.int64)
            lines = pd.DataFrame(
                {
                    "doc_id": np.repeat(frame["doc_id"].to_numpy(), counts),
                    "line_no": np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts),
                    "a": a,
                    "b": b,
                    "keys": list(keys),
                }
            )
            lines["again"] = lines.duplicated(["doc_id", "a", "b"])
            yield lines[filled]

    return run


def _pick_lines(frames):
    """The text of wanted lines: documents come with an array of line numbers."""
    for frame in frames:
        rows = [
            (doc_id, int(number), lines[number])
            for doc_id, text, numbers in zip(frame["doc_id"], frame["text"], frame["numbers"], strict=True)
            for lines in [text.split("\n")]
            for number in numbers
        ]
        yield pd.DataFrame(rows, columns=["doc_id", "line_no", "line"])


def _sets(lines: pd.Series, chars: int) -> list[np.ndarray]:
    """Each line's distinct shingles."""
    codes, offsets = _line_offsets(_codes("\n".join(lines)))
    return distinct_sets(*sequence_hashes(codes, offsets, chars))


def _sign(chars: int):
    """Signature of each line and its set of shingles, each as half a hash."""

    def run(frames):
        for frame in text_slices(frames, "line", 500_000):
            sets = _sets(frame["line"], chars)
            halves = [np.unique((own >> np.uint64(32)).astype(np.uint32)) for own in sets]
            yield frame[["doc_id", "line_no"]].assign(
                n_shingles=list(map(len, halves)),
                signature=[row.tobytes() for row in bitmaps(sets, SIGNATURE_BITS)],
                shingles=[own.tobytes() for own in halves],
            )

    return run


def _joining(pairs, groups: np.ndarray, shingles: list[bytes], percent: int):
    """Of candidate pairs, similar ones that join two groups; ``groups`` follows them."""
    for i, j in pairs:
        apart = groups[i] != groups[j]
        for one, other in zip(i[apart].tolist(), j[apart].tolist(), strict=True):
            if groups[one] == groups[other]:
                continue
            left, right = (np.frombuffer(shingles[at], dtype=np.uint32) for at in (one, other))
            common = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * common >= percent * (len(left) + len(right) - common):
                groups[groups == groups[other]] = groups[one]
                yield one, other


def _bucket_links(percent: int):
    """Links that join components within buckets; rows come sorted by bucket and pair of blocks."""

    def places(frame: pd.DataFrame, starts: np.ndarray, groups: np.ndarray):
        """Places in the frame of the pairs inside each bucket; ``starts`` ends with the frame's length."""
        signatures = np.frombuffer(b"".join(frame["signature"]), dtype=np.uint64).reshape(len(frame), -1)
        sizes = frame["n_shingles"].to_numpy(dtype=np.int64)
        members = np.diff(starts)
        ends = np.repeat(starts[1:], members)
        nodes = leaves(sizes, signatures, groups)
        low = (frame["block"] == frame["low"]).to_numpy()
        one_block = (frame["low"] == frame["high"]).to_numpy()
        # In small buckets, every line meets the next one, then the one after it, and so on.
        at = np.flatnonzero((np.repeat(members, members) <= FEW_LINES) & one_block)
        for step in range(1, FEW_LINES):
            at = at[at + step < ends[at]]
            keep = possible(nodes, nodes, at, at + step, percent)
            yield at[keep], at[keep] + step
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if one_block[start] and end - start <= FEW_LINES:
                continue
            own = np.arange(start, end)
            sides = [own] if one_block[start] else [own[low[own]], own[~low[own]]]
            if all(map(len, sides)):
                trees = [SignatureTree(sizes[side], signatures[side], groups[side]) for side in sides]
                for i, j in similar_pairs(trees[0], trees[-1], percent):
                    yield sides[0][i], sides[-1][j]

    def run(frames):
        rest = None
        for frame in chain(frames, [None]):
            last = frame is None
            frame = pd.concat([part for part in (rest, frame) if part is not None], ignore_index=True) if not last else rest
            if frame is None or not len(frame):
                continue
            key = frame[["key", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
            # The last bucket may go on in the next batch.
            rest = None if last else frame.iloc[starts[-1] :]
            starts = np.append(starts, len(frame)) if last else starts
            if len(starts) > 1:
                frame = frame.iloc[: starts[-1]]
                groups = frame.groupby(["own_doc", "own_no"]).ngroup().to_numpy()
                pairs = places(frame, starts, groups.copy())
                links = np.array(list(_joining(pairs, groups, frame["shingles"].tolist(), percent)), dtype=np.int64)
                lines = frame[["doc_id", "line_no"]].to_numpy()
                yield pd.DataFrame(lines[links.reshape(-1, 2)].reshape(-1, 4), columns=ENDS)

    return run


def _between_components(
    others: DataFrame, picked: DataFrame, labels: DataFrame, chars: int, percent: int, block_lines: int
) -> DataFrame:
    """Links in buckets whose lines, the leader aside, do not form one component yet."""
    own = labels.select("node.*", F.col("component.doc_id").alias("own_doc"), F.col("component.line_no").alias("own_no"))
    labelled = stored(
        others.join(own, ["doc_id", "line_no"], "left")
        .withColumn("own_no", F.coalesce("own_no", "line_no"))
        .withColumn("own_doc", F.coalesce("own_doc", "doc_id")),
        "labelled",
    )
    mixed = (
        labelled.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            *(f(name).alias(f"{f.__name__}_{name}") for f in (F.min, F.max) for name in ("own_doc", "own_no")),
        )
        .where("min_own_doc < max_own_doc or min_own_no < max_own_no")
        .select("key", F.ceil(F.col("size") / block_lines).cast("int").alias("blocks"))
    )
    unsearched = stored(labelled.join(mixed, "key"), "mixed")
    signed = picked.join(unsearched.select("doc_id", "line_no").distinct(), ["doc_id", "line_no"]).mapInPandas(
        _sign(chars), "doc_id long, line_no long, n_shingles long, signature binary, shingles binary"
    )
    # A bucket of several blocks is searched once for each pair of blocks.
    dealt = (
        unsearched.join(signed, ["doc_id", "line_no"])
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "line_no"), "blocks").cast("int"))
        .withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "mate"))
        .withColumn("high", F.greatest("block", "mate"))
        .drop("blocks", "mate")
    )
    order = ["key", "low", "high"]
    return _links(dealt.repartition(*order).sortWithinPartitions(*order).mapInPandas(_bucket_links(percent), _ENDS))


def _links(pairs: DataFrame) -> DataFrame:
    """Pairs of lines as two columns of structs."""
    return pairs.select(
        F.struct(F.col("left_doc").alias("doc_id"), F.col("left_no").alias("line_no")).alias("left"),
        F.struct(F.col("right_doc").alias("doc_id"), F.col("right_no").alias("line_no")).alias("right"),
    )


def _confirm(chars: int, percent: int):
    def run(frames):
        for frame in text_slices(frames, "left_line", 500_000):
            keep = [
                100 * common >= percent * (len(one) + len(other) - common)
                for one, other in zip(_sets(frame["left_line"], chars), _sets(frame["right_line"], chars), strict=True)
                for common in [len(np.intersect1d(one, other, assume_unique=True))]
            ]
            yield frame.loc[keep, ENDS]

    return run


def _confirmed(pairs: DataFrame, picked: DataFrame, chars: int, percent: int) -> DataFrame:
    """Links among candidate pairs, checked on whole lines."""
    both = pairs.join(picked.toDF("left_doc", "left_no", "left_line"), ["left_doc", "left_no"]).join(
        picked.toDF("right_doc", "right_no", "right_line"), ["right_doc", "right_no"]
    )
    return _links(both.mapInPandas(_confirm(chars, percent), _ENDS))


def repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chars: int = 9,
    percent: int = 80,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """The lines that repeat an earlier one, exactly or nearly: ``doc_id`` and ``line_no``.

    ``line_no`` counts from 0. Lines are parted by line feeds; they are near copies when
    the Jaccard similarity of their sets of ``chars`` characters is at least ``percent``.
    Of each component, the line in the smallest document stays, there the first one.
    Lines of white space never count as repeated. Documents without an identifier or text take no part; rows
    that repeat an identifier count as one document.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    ).where("doc_id is not null and text is not null")
    described = stored(
        texts.mapInPandas(_describe(chars), "doc_id long, line_no long, a long, b long, keys array<long>, again boolean"),
        "lines",
    )
    lines = described.where("not again")
    # Equal lines go on as one, that of the smallest document.
    first = lines.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    alone = lines.join(first, ["a", "b"]).where("doc_id = first")

    keyed = alone.select("doc_id", "line_no", F.explode("keys").alias("key"))
    leaders = (
        keyed.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("right_doc"))
        .where("size > 1")
    )
    members = stored(keyed.join(leaders, "key"), "buckets")
    heads = members.where("doc_id = right_doc").groupBy("key").agg(F.min("line_no").alias("right_no"))
    others = (
        members.join(heads, "key")
        .where("doc_id > right_doc or line_no > right_no")
        .select("key", "size", "doc_id", "line_no", "right_doc", "right_no")
    )
    pairs = stored(others.select("doc_id", "line_no", "right_doc", "right_no").distinct().toDF(*ENDS), "pairs")
    wanted = (
        pairs.select(F.col("left_doc").alias("doc_id"), F.col("left_no").alias("line_no"))
        .union(pairs.select("right_doc", "right_no"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("numbers"))
    )
    picked = stored(
        texts.join(wanted, "doc_id").mapInPandas(_pick_lines, "doc_id long, line_no long, line string"), "picked"
    )
    labels = components(_confirmed(pairs, picked, chars, percent))
    # A bucket of two lines has no pair besides that with its leader.
    crowded = others.where("size > 2").select("key", "doc_id", "line_no")
    rest = _between_components(crowded, picked, labels, chars, percent, block_lines)
    known = labels.select(F.col("node").alias("left"), F.col("component").alias("right"))
    similar = (
        components(known.unionByName(rest))
        .where("node > component")
        .select("node.*")
    )
    fuzzy = alone.join(similar, ["doc_id", "line_no"], "left_semi").select("a", "b").withColumn("gone", F.lit(True))
    return (
        described.select("doc_id", "line_no", "a", "b", "again")
        .join(first, ["a", "b"])
        .join(fuzzy, ["a", "b"], "left")
        .where("again or gone or doc_id > first")
        .select("doc_id", "line_no")
    )


def drop_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", chars: int = 9, percent: int = 80
) -> DataFrame:
    """Take the lines that ``repeated_lines`` lists out of the documents' texts.

    Returns every input row with its columns, the text shortened, and then ``n_lines``
    (before, 0 for a null text) and ``n_dropped``; input columns of these names are replaced.
    A document all of whose lines repeat keeps an empty text; one without an identifier
    or text stays as it is.
    """
    gone = repeated_lines(documents, id_column, text_column, chars, percent)
    gone = gone.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
    packed = documents.select(
        F.struct("*").alias("row"), F.col(id_column).cast("long").alias("doc_id")
    ).join(gone, "doc_id", "left")
    text = F.col("row").getField(text_column)
    lines = F.split(text, "\n")
    numbers = F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1)
    kept = F.transform(F.array_except(numbers, "numbers"), lambda at: F.get(lines, at.cast("int")))
    shortened = F.when(F.col("numbers").isNull() | text.isNull(), text).otherwise(F.array_join(kept, "\n"))
    counted = {
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "n_dropped": F.when(text.isNull() | F.col("numbers").isNull(), 0).otherwise(F.size("numbers")).cast("long"),
    }
    others = [name for name in documents.columns if name.lower() not in counted]
    return packed.select(
        *(
            (shortened if name == text_column else F.col("row").getField(name)).alias(name)
            for name in others
        ),
        *(column.alias(name) for name, column in counted.items()),
    )
