"""Packing documents into training sequences by harmonic classes, each worker on its own.

A piece of text belongs to class k if exactly k pieces of its length fit into a sequence: its length is over the capacity's
(k+1)th part, but not over its kth part. Any k pieces of class k fill one sequence, whatever they are, so a worker has
one open sequence per class and needs to know of no other worker. No tokens are shuffled, and memory stays at one open
sequence per class.

What a document has beyond whole sequences stays one piece if k such pieces nearly fill a sequence. Otherwise the largest
(k+1)th part of the capacity is cut off, which wastes nothing, and the same rule holds for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import column
from fleetlens.llm.tokens import ByteLevelTokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
# Share of a sequence that may stay empty before a piece is cut.
MOST_PADDING = 1 / 64
TOKENS_AT_ONCE = 1_000_000


@lru_cache(maxsize=4)
def rest_pieces(capacity: int, most_padding: float = MOST_PADDING) -> list[list[int]]:
    """Lengths that a rest of 0, 1, 2 ... ``capacity`` - 1 ids is cut into."""
    pieces: list[list[int]] = [[]]
    for rest in range(1, capacity):
        fit = capacity // rest
        if capacity - fit * rest <= most_padding * capacity:
            pieces.append([rest])
        else:
            part = capacity // (fit + 1)
            pieces.append([part, *pieces[rest - part]])
    return pieces


class HarmonicBins:
    """Open sequences, one per class. ``add`` returns a class's pieces once they are as many as its sequence takes."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list] = {}

    def add(self, length: int, piece) -> list | None:
        fit = self.capacity // length
        pieces = self.open.setdefault(fit, [])
        pieces.append(piece)
        return self.open.pop(fit) if len(pieces) == fit else None


def pack_harmonic(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    key: str = "doc_id", text: str = "text", most_padding: float = MOST_PADDING,
) -> DataFrame:
    """The pieces of all sequences, one per row:

    * ``sequence_id`` (unique bigint) and ``offset``: where the piece lies; a sequence's pieces leave no gaps
    * ``key``, ``start`` and ``doc_tokens``: its document, the document's ids before the piece, and all ids of the document
    * ``length`` and ``ids``: the ids, as little-endian unsigned 32-bit numbers

    A document's ids are those of its text and ``end_id``; NULL counts as an empty text. Every id is in exactly one piece.
    Equal keys don't matter. When a worker's rows end, the pieces in its open sequences are joined up, cut where a
    sequence is full. So each worker leaves only one sequence that isn't nearly full.
    """
    source = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))
    long = T.LongType()
    schema = T.StructType([
        T.StructField("sequence_id", long), T.StructField("offset", long), source.schema["key"], T.StructField("start", long),
        T.StructField("doc_tokens", long), T.StructField("length", long), T.StructField("ids", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, held = TaskContext.get().partitionId() << 33, [], 0
        for sequence in _sequences(_documents(batches, tokenizer, end_id), sequence_tokens, most_padding):
            offset = 0
            for name, start, total, ids in sequence:
                rows.append((number, offset, name, start, total, len(ids), ids.tobytes()))
                offset += len(ids)
            number, held = number + 1, held + offset
            if held >= TOKENS_AT_ONCE:
                yield _batch(rows, arrow_schema)
                rows, held = [], 0
        if rows:
            yield _batch(rows, arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return source.mapInArrow(run, schema)


def _documents(batches, tokenizer: ByteLevelTokenizer, end_id: int) -> Iterator[tuple]:
    for batch in batches:
        for name, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary())):
            ids = tokenizer.encode((text.as_py() or b"").decode(errors="replace"))
            yield name.as_py(), np.append(ids, end_id).astype("<u4")


def _sequences(documents, capacity: int, most_padding: float) -> Iterator[list[tuple]]:
    """Lists of ``(key, start, doc_tokens, ids)`` that fill a sequence each."""
    bins, rests = HarmonicBins(capacity), rest_pieces(capacity, most_padding)
    for name, ids in documents:
        start = 0
        for length in [capacity] * (len(ids) // capacity) + rests[len(ids) % capacity]:
            full = bins.add(length, (name, start, len(ids), ids[start : start + length]))
            start += length
            if full:
                yield full
    yield from _joined([piece for pieces in bins.open.values() for piece in pieces], capacity)


def _joined(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences of ``pieces`` one after the other, cut where a sequence is full."""
    sequence, room = [], capacity
    for name, start, total, ids in pieces:
        while len(ids):
            sequence.append((name, start, total, ids[:room]))
            taken = len(sequence[-1][3])
            start, ids, room = start + taken, ids[taken:], room - taken
            if not room:
                yield sequence
                sequence, room = [], capacity
    if sequence:
        yield sequence


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def harmonic_packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 ids."""
    tokenizer = ByteLevelTokenizer.from_file(special_as_text=False)
    pieces = pack_harmonic(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
