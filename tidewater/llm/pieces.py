"""SentencePiece encoding and decoding of whole texts.

The distinct words of a batch are sorted, which is the order of a depth-first walk through
their trie, and encoded by a forward pass over their characters. States at a prefix that a
word shares with the one before it are used again. The pieces are those that the
model's merges give: a path may only join two pieces that merging would leave apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

#: The character that stands for a space.
MARK = "▁"
#: Words whose pieces a task remembers, and characters that it encodes at a time.
REMEMBERED_WORDS = 150_000
SLICE_CHARS = 1_000_000

_WORDS = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")


class PieceCodec:
    """Encoder and decoder for a merge-based model that keeps white space as it is."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(processor.get_piece_size())
        plain = [
            number
            for number in numbers
            if not (processor.is_byte(number) or processor.is_control(number) or processor.is_unknown(number))
        ]
        self.ids = {processor.id_to_piece(number): number for number in plain}
        self.scores = {piece: processor.get_score(number) for piece, number in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.endings = ahocorasick.Automaton()  # finds the pieces that end at each character
        for piece in self.ids:
            self.endings.add_word(piece, piece)
        self.endings.make_automaton()
        self.bytes = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.output = [b""] * len(numbers)
        for piece, number in self.ids.items():
            self.output[number] = piece.replace(MARK, " ").encode()
        for value, number in enumerate(self.bytes):
            self.output[number] = bytes([value])
        self.known: dict[str, tuple[int, ...]] = {}
        self.apart = lru_cache(maxsize=1 << 18)(self._apart)

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends in just these two."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right]

    def encode_words(self, words: set[str]) -> None:
        """Learn the pieces of words, sharing the forward pass between common prefixes."""
        last: list[str] = [""]  # the last piece of each prefix of the current word
        before, apart, ids = "", self.apart, self.ids
        for word in sorted(words):
            shared = len(commonprefix((word, before)))
            del last[shared + 1 :]
            last += word[shared:]  # a character that no piece covers is written as bytes
            done = shared - 1
            for end, piece in self.endings.iter(word, max(0, shared + 1 - self.longest)):
                if end > done:
                    start = end + 1 - len(piece)
                    if start == 0 or last[start] not in ids or apart(last[start], piece):
                        last[end + 1] = piece
                        done = end
            before, found, end = word, [], len(word)
            while end:
                piece = last[end]
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found += [self.bytes[value] for value in reversed(piece.encode("utf-8", "replace"))]
                end -= len(piece)
            found.reverse()
            self.known[word] = tuple(found)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Piece numbers of each text; a null or empty text has none."""
        split = [_WORDS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set().union(*split)
        self.encode_words(new)
        pieces_of = self.known.__getitem__
        return [list(chain.from_iterable(map(pieces_of, words))) for words in split]

    def decode(self, numbers: list[int]) -> str:
        """The text of piece numbers."""
        text = b"".join(map(self.output.__getitem__, numbers)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, so that the tasks it runs share the words it knows."""
    return PieceCodec(model)


def encode_texts(documents: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Encode every text with a SentencePiece model and check that it decodes to itself.

    Returns every input row with its columns, then ``pieces`` (piece numbers), ``n_pieces``
    and ``round_trip`` (whether decoding gives the text back; false only for texts that hold
    the model's own space mark); input columns of these names are replaced. A null or
    empty text has no pieces. The model file is read on the driver, through Spark.
    """
    spark = documents.sparkSession
    model = bytes(spark.read.format("binaryFile").load(model_path).select("content").first()[0])

    added = ("pieces", "n_pieces", "round_trip")
    kept = documents.select(
        *(
            F.col(f"`{name}`").cast("string").alias(name) if name == text_column else F.col(f"`{name}`")
            for name in documents.columns
            if name.lower() not in added
        )
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model)
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(text_column)), 0).to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff((lengths.cumsum() - lengths) // SLICE_CHARS)) + 1
            # Each slice leaves before the next is encoded, so that memory holds only one.
            for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
                part = batch.slice(start, end - start)
                texts = part.column(text_column).to_pylist()
                numbers = codec.encode(texts)
                same = [codec.decode(own) == (text or "") for own, text in zip(numbers, texts, strict=True)]
                results = [
                    pa.array(numbers, pa.list_(pa.int32())),
                    pa.array(map(len, numbers), pa.int64()),
                    pa.array(same, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *results], [*part.schema.names, *added])

    fields = StructType(list(kept.schema.fields))
    for name, kind in zip(added, (ArrayType(IntegerType()), LongType(), BooleanType()), strict=True):
        fields = fields.add(name, kind)
    return kept.mapInArrow(encoded, fields)
