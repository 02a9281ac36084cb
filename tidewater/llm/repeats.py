"""Long byte strings that repeat across documents.

Every string of ``LENGTH`` bytes has an anchor: its inner run of ``ANCHOR`` bytes with the
smallest hash. Equal strings have equal anchors, at the same place. Documents are packed in slices
of bounded size and stored by slice; all that is found out about them comes to where they lie, so
that no text is shuffled as a whole. One exchange of packed anchor hashes tells each slice which of its
anchors other documents have too; only the bytes around those are sorted by anchor and
compared, so that each string is credited to the smallest document that has it.

A text that a smaller document has as a whole needs no comparison: all of it goes, and it holds
no string that the smaller document lacks. So of equal texts only the first is compared.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import window_hashes
from tidewater.llm.staging import stored, stored_by_key, text_slices

#: Bytes of a repeated string and of its anchor; an anchor has so many places in a string.
LENGTH, ANCHOR = 50, 16
PLACES = LENGTH - ANCHOR + 1
#: Bits that hold a place in a stretch of data, and string starts in a stretch.
PLACE_BITS = 28
STRETCH = 1 << 24

_PACKED = (
    "slice long, doc_ids array<long>, known array<boolean>, sizes array<long>, digests array<binary>, content binary"
)

def _pack(frames):
    """Documents in slices: identifiers and if they are known, sizes in bytes, digests and all texts compressed as one."""
    for part in text_slices(frames, "text"):
        texts = [(text or "").encode("utf-8", "surrogatepass") for text in part["text"]]
        yield pd.DataFrame(
            {
                "slice": [uuid.uuid4().int >> 65],
                "doc_ids": [part["doc_id"].to_numpy()],
                "known": [part["known"].to_numpy()],
                "sizes": [np.array(list(map(len, texts)), dtype=np.int64)],
                "digests": [[hashlib.sha256(text).digest() for text in texts]],
                "content": [zstandard.compress(b"".join(texts))],
            }
        )


def anchors(data: np.ndarray, sizes: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, ...]:
    """Anchor hash, first string start, last string start and document of each anchor.

    ``data`` joins the documents' bytes; strings never cross documents. Longer data is taken
    in stretches of so many string starts; an anchor whose strings lie in two of them comes twice.
    """
    ends = np.cumsum(sizes)
    parts = [_stretch_anchors(data, ends, start, stretch) for start in range(0, max(len(data), 1), stretch)]
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _stretch_anchors(data: np.ndarray, ends: np.ndarray, begin: int, stretch: int) -> tuple[np.ndarray, ...]:
    """The anchors of strings that start in one stretch of the data."""
    data = data[begin : begin + stretch + LENGTH - 1]
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    hashes = window_hashes(data, ANCHOR)
    # The place in the low bits makes the first of equal hashes the smallest.
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < PLACES:
        step = min(width, PLACES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least)) + begin
    document = np.searchsorted(ends, starts, side="right")
    inside = np.flatnonzero(starts + LENGTH <= ends[document])
    starts, document, place = starts[inside], document[inside], (least[inside] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
    last = np.concatenate([first[1:], [len(place)]]) - 1 if len(place) else place
    return hashes[place[first]], starts[first], starts[last], document[first]


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.decompress(row.content), dtype=np.uint8), np.asarray(row.sizes)


def _compared_anchors(row, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """:func:`anchors` of those documents of a slice that are compared."""
    found = anchors(data, sizes)
    compared = np.zeros(len(sizes), dtype=bool)
    compared[np.asarray(row.places)] = True
    keep = compared[found[3]]
    return tuple(column[keep] for column in found)


def _keys(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and 32-bit code of anchor hashes; a code that clashes only costs a comparison."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), hashes.astype(np.uint32)


def _announce(buckets: int):
    """Per slice and bucket, the codes of its anchors; those of several documents twice."""

    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                hashes, _, _, document = _compared_anchors(row, *_unpack(row))
                bucket, code = _keys(hashes, buckets)
                both = (bucket.astype(np.uint64) << np.uint64(32)) | code
                order = np.lexsort((document, both))
                both, document = both[order], document[order]
                new = np.concatenate([[True], both[1:] != both[:-1]])[: len(both)]
                other = np.concatenate([[False], (both[1:] == both[:-1]) & (document[1:] != document[:-1])])[: len(both)]
                kept = np.sort(np.concatenate([both[new], np.unique(both[other])]))
                of = (kept >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]])[: len(of)])
                yield pd.DataFrame(
                    {
                        "slice": row.slice,
                        "bucket": of[cuts],
                        "codes": [x.astype(np.uint32).tobytes() for x in np.split(kept, cuts[1:])] if len(cuts) else [],
                    }
                )

    return run


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """For each slice, those of its codes in a bucket that more than one document has."""
    own = [np.frombuffer(codes, dtype=np.uint32) for codes in group["codes"]]
    codes, offsets = np.concatenate(own), np.cumsum([0, *map(len, own)])
    ordered = np.sort(codes)
    common = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    keep = np.zeros(len(codes), dtype=bool)
    if len(common):
        keep = common[np.minimum(np.searchsorted(common, codes), len(common) - 1)] == codes
    # A slice's codes are sorted; those that it holds twice go on once.
    again = np.concatenate([[False], codes[1:] == codes[:-1]])
    again[offsets[:-1]] = False
    keep &= ~again
    parts = [codes[a:b][keep[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    result = group[["slice", "bucket"]].assign(codes=parts)
    return result[result["codes"].str.len() > 0]


def _surroundings(buckets: int):
    """The bytes around each shared anchor: all strings that have this anchor."""

    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                data, sizes = _unpack(row)
                hashes, first, last, document = _compared_anchors(row, data, sizes)
                bucket, code = _keys(hashes, buckets)
                common = [
                    np.frombuffer(own["codes"], dtype=np.uint32).astype(np.uint64) | np.uint64(own["bucket"] << 32)
                    for own in row.shared
                ]
                keep = np.isin((bucket.astype(np.uint64) << np.uint64(32)) | code, np.concatenate(common))
                hashes, first, last, document = (x[keep] for x in (hashes, first, last, document))
                begin, content = np.cumsum(sizes) - sizes, data.tobytes()
                yield pd.DataFrame(
                    {
                        "anchor": hashes.view(np.int64),
                        "doc_id": np.asarray(row.doc_ids)[document],
                        "slice": row.slice,
                        "place": document,
                        "start": first - begin[document],
                        "bytes": [content[a : b + LENGTH] for a, b in zip(first, last, strict=True)],
                    }
                )

    return run


def _covered(frames):
    """Runs of strings that a smaller document has too; rows come sorted by anchor and document."""
    current, whole, strings = None, {}, {}
    for frame in frames:
        rows = []
        for anchor, doc_id, part, place, start, content in frame.itertuples(index=False):
            if anchor != current:
                current, whole, strings = anchor, {}, {}
            if whole.setdefault(content, doc_id) < doc_id:
                rows.append((part, place, start, start + len(content)))
                continue
            begin = None
            for at in range(len(content) - LENGTH + 1):
                if strings.setdefault(content[at : at + LENGTH], doc_id) < doc_id:
                    begin = at if begin is None else begin
                elif begin is not None:
                    rows.append((part, place, start + begin, start + at - 1 + LENGTH))
                    begin = None
            if begin is not None:
                rows.append((part, place, start + begin, start + len(content)))
        yield pd.DataFrame(rows, columns=["slice", "place", "start", "end"], dtype="int64")


def _shorten(frames):
    """What is left of each document of a slice; ``runs`` holds the place, start and end of what goes."""
    for frame in frames:
        for row in frame.itertuples():
            data, sizes = _unpack(row)
            content, ends = data.tobytes(), np.cumsum(sizes).tolist()
            merged: list[list[list[int]]] = [[] for _ in ends]
            runs = row.runs if row.runs is not None else []
            for place, start, end in sorted((run["place"], run["start"], run["end"]) for run in runs):
                own = merged[place]
                if own and start <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], end)
                else:
                    own.append([start, end])
            rows = []
            for size, end, own in zip(sizes.tolist(), ends, merged, strict=True):
                edges = [0, *(edge for span in own for edge in span), size]
                begin = end - size
                kept = b"".join(content[begin + a : begin + b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((size, size - len(kept), len(own), kept, hashlib.sha256(kept).hexdigest()))
            result = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
            ids = pd.Series(row.doc_ids, dtype="Int64").where(np.asarray(row.known, dtype=bool))
            result.insert(0, "doc_id", ids)
            yield result


def _later_copies(digests: DataFrame) -> DataFrame:
    """``slice``, ``place`` and ``n_bytes`` of texts that a smaller document has as a whole.

    They are stored, so that Spark knows their size when it chooses the join.
    """
    keys = digests.where(f"n_bytes >= {LENGTH}")
    firsts = keys.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = keys.join(firsts.where("first < last"), "digest").where("doc_id > first")
    return stored(later.select("slice", "place", "n_bytes"), "copies")


def drop_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte in a string of ``LENGTH`` bytes that a smaller document has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the bytes
    left) and ``kept_sha256``, one row per input row. Texts are taken as UTF-8; strings are
    judged on the input and never cross documents. A null text counts as empty. Rows without
    an identifier lose nothing and take nothing from others; rows that repeat one count as
    the same document. Other columns are ignored.
    """
    number = F.col(id_column).cast("long")
    texts = documents.select(
        F.coalesce(number, F.lit(0)).alias("doc_id"),
        number.isNotNull().alias("known"),
        F.col(text_column).cast("string").alias("text"),
    )
    packed = stored_by_key(texts.mapInPandas(_pack, _PACKED), "slice", "packed")
    each = F.posexplode(F.arrays_zip("doc_ids", "known", "sizes", "digests")).alias("place", "own")
    digests = packed.select("slice", each).where("own.known")
    digests = stored(
        digests.selectExpr("slice", "place", "own.doc_ids doc_id", "own.sizes n_bytes", "own.digests digest"), "digests"
    )
    copies = _later_copies(digests)
    slices = stored(
        digests.join(copies, ["slice", "place"], "left_anti")
        .groupBy("slice")
        .agg(F.collect_list("place").alias("places"), F.collect_list("doc_id").alias("doc_ids")),
        "slices",
    ).drop("doc_ids")

    def beside_texts(facts: DataFrame, how: str = "inner") -> DataFrame:
        # Hashing the facts spares sorting the texts.
        return packed.drop("digests").join(facts.hint("shuffle_hash"), "slice", how)

    buckets = slices.count() // 4 + 1
    announced = beside_texts(slices).mapInPandas(_announce(buckets), "slice long, bucket long, codes binary")
    shared = announced.groupBy("bucket").applyInPandas(_shared, "slice long, bucket long, codes binary")
    replies = shared.groupBy("slice").agg(F.collect_list(F.struct("bucket", "codes")).alias("shared"))
    around = beside_texts(replies.join(slices, "slice")).mapInPandas(
        _surroundings(buckets), "anchor long, doc_id long, slice long, place int, start long, bytes binary"
    )
    runs = (
        around.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInPandas(_covered, "slice long, place int, start long, end long")
        .union(copies.select("slice", "place", F.lit(0).cast("long"), "n_bytes"))
        .groupBy("slice")
        .agg(F.collect_list(F.struct("place", "start", "end")).alias("runs"))
    )
    return beside_texts(runs, "left").mapInPandas(
        _shorten, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
