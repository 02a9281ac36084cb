"""Exact copies of whole texts, found with compressed radix tries.

Every task first inserts its own texts into a trie, so that a text with millions of
copies leaves a task once. The distinct texts are then dealt out by length and content
hash and inserted, byte for byte, into tries again; each terminal node knows the row
that stays and how many rows share its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stored

#: Bytes of text a task's trie holds before its heaviest subtree is written out.
TRIE_BYTES = 48_000_000


@dataclass(slots=True)
class Node:
    """A trie node: the bytes on the edge above it, its children and what ends here."""

    label: bytes
    children: dict[int, Node] = field(default_factory=dict)
    terminal: list | None = None


def _common_prefix(text: bytes, start: int, label: bytes) -> int:
    """Length of the common prefix of ``text[start:]`` and ``label``, by bisection."""
    low, high = 0, min(len(label), len(text) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if text[start + low : start + middle] == label[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Compressed trie over byte strings whose terminals are lists the caller fills."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.weights: dict[int, int] = {}

    @property
    def weight(self) -> int:
        """Bytes inserted and not yet taken out."""
        return sum(self.weights.values())

    def insert(self, text: bytes) -> tuple[list, bool]:
        """Return the terminal of ``text`` and whether the text is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.weights[text[0]] = self.weights.get(text[0], 0) + len(text) - at + 200
                node, at = child, len(text)
                continue
            if not text.startswith(child.label, at):
                shared = _common_prefix(text, at, child.label)
                upper = Node(child.label[:shared], {child.label[shared]: child})
                child.label = child.label[shared:]
                child = node.children[text[at]] = upper
            node, at = child, at + len(child.label)
        new = node.terminal is None
        if new:
            node.terminal = []
        return node.terminal, new

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, list]]:
        """Remove a subtree (that of a first byte, or all) and yield its texts and terminals."""
        if first is None:
            stack = [(b"", self.root)]
            self.root, self.weights = Node(b""), {}
        else:
            stack = [(b"", self.root.children.pop(first))]
            del self.weights[first]
        while stack:
            above, node = stack.pop()
            text = above + node.label
            if node.terminal is not None:
                yield text, node.terminal
            stack.extend((text, child) for child in node.children.values())

    def heaviest(self) -> int:
        """First byte of the subtree that holds most."""
        return max(self.weights, key=self.weights.__getitem__)


def _better(one, other, largest: bool):
    """The identifier that stays; null ones only stay among themselves."""
    if one is None or other is None:
        return other if one is None else one
    return max(one, other) if largest else min(one, other)


_LOCAL = pa.schema(
    {
        "doc_id": pa.int64(), "terminal": pa.int64(), "text": pa.binary(),
        "best": pa.int64(), "copies": pa.int64(), "text_sha256": pa.string(),
    }
)
_OWNERS = pa.schema(
    {
        "terminal": pa.int64(), "keep_id": pa.int64(),
        "group_size": pa.int64(), "text_sha256": pa.string(),
    }
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def _local_owners(largest: bool, trie_bytes: int):
    """Rows of a task: one per document, and one with the text for each distinct text."""

    def owners(found) -> pa.RecordBatch:
        rows = [
            (None, key, text, best, copies, hashlib.sha256(text).hexdigest())
            for text, (key, best, copies) in found
        ]
        return _batch(rows, _LOCAL)

    def run(batches):
        trie, number = RadixTrie(), TaskContext.get().partitionId() << 36
        for batch in batches:
            members = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                terminal, new = trie.insert(text.as_py())
                if new:
                    terminal[:] = [number, doc_id, 0]
                    number += 1
                terminal[1] = _better(terminal[1], doc_id, largest)
                terminal[2] += 1
                members.append((doc_id, terminal[0], None, None, None, None))
                if trie.weight > trie_bytes:
                    yield owners(trie.take(trie.heaviest()))
            yield _batch(members, _LOCAL)
        yield owners(trie.take())

    return run


def _global_owners(largest: bool):
    """Owner and size for every task's terminal; rows come sorted by length and hash."""

    def settled(trie: RadixTrie) -> list[tuple]:
        return [
            (key, terminal[0], terminal[1], terminal[2])
            for _, terminal in trie.take()
            for key in terminal[3]
        ]

    def run(batches):
        trie, current = RadixTrie(), None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if (row["length"], row["content_hash"]) != current:
                    rows += settled(trie)
                    current = (row["length"], row["content_hash"])
                terminal, new = trie.insert(row["text"])
                if new:
                    terminal[:] = [row["best"], 0, row["text_sha256"], []]
                terminal[0] = _better(terminal[0], row["best"], largest)
                terminal[1] += row["copies"]
                terminal[3].append(row["terminal"])
            yield _batch(rows, _OWNERS)
        yield _batch(settled(trie), _OWNERS)

    return run


def find_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "largest",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Tell for every row which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row
    per input row. Texts are equal when their UTF-8 bytes are; a null text counts as
    empty, and empty texts form a group like any other. ``keep`` is ``largest`` or
    ``smallest`` and speaks of the identifier. Rows that repeat the identifier that stays
    are all marked as kept; a null identifier stays only where its group has no other.
    Other columns are ignored, and an empty table gives an empty result.
    """
    largest = {"largest": True, "smallest": False}[keep]
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    local = stored(
        texts.mapInArrow(
            _local_owners(largest, trie_bytes),
            "doc_id long, terminal long, text binary, best long, copies long, text_sha256 string",
        ),
        "copies",
    )
    owners = (
        local.where(F.col("text").isNotNull())
        .select(
            F.octet_length("text").alias("length"),
            F.xxhash64("text").alias("content_hash"),
            "terminal", "text", "best", "copies", "text_sha256",
        )
        .repartition("length", "content_hash")
        .sortWithinPartitions("length", "content_hash")
        .mapInArrow(
            _global_owners(largest),
            "terminal long, keep_id long, group_size long, text_sha256 string",
        )
    )
    members = local.where(F.col("text").isNull()).select("doc_id", "terminal")
    return members.join(owners, "terminal").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
