"""Token ids packed into fixed-length training sequences, ready to be read as binary matrices.

Documents are tokenized and closed with an end-of-text id. Those longer than a sequence are split, without
losing an id. The pieces are packed by best-fit decreasing: longest first, each into the open
sequence with the least room that still holds it, found through a segment tree over capacities.

Packing runs inside each task on one buffer of pieces after the other. So no token is shuffled, memory is
bounded, a lost task is simply done again, and neighbouring documents stay near each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.llm.text import column
from fleetlens.llm.tokens import BytePairTokenizer

SEQUENCE_TOKENS = 2048
BUFFER_TOKENS = 4_000_000
ROWS_AT_ONCE = 256


class CapacityTree:
    """Open bins by remaining capacity, with a segment tree that counts them per range of capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_number: int, room: int) -> None:
        self.bins[room].append(bin_number)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``, and its room."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.bins[room].pop(), room

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bins of at most ``capacity``, each a list of positions in ``sizes``; equal sizes keep their order."""
    open_bins, packed = CapacityTree(capacity), []
    for position in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = open_bins.take(sizes[position])
        if found is None:
            found = len(packed), capacity
            packed.append([])
        number, room = found
        packed[number].append(position)
        if room > sizes[position]:
            open_bins.put(number, room - sizes[position])
    return packed


def pack_tokens(
    docs: DataFrame, tokenizer: BytePairTokenizer, sequence_tokens: int = SEQUENCE_TOKENS, key: str = "doc_id",
    text: str = "text", buffer_tokens: int = BUFFER_TOKENS,
) -> DataFrame:
    """Training sequences of ``sequence_tokens`` ids, one per row; stacked, the binary columns are matrices.

    * ``sequence_id``: unique bigint
    * ``token_ids``, ``position_ids``: little-endian uint32 (uint16 where all ids and positions fit), ``sequence_tokens`` each; room
      left over holds the end-of-text id, with positions from 0. Positions restart at 0 with each piece.
    * ``cumulative_lengths``: piece borders from 0 to the number of ids used
    * ``keys``, ``starts``: the document of each piece and where in the document's ids it begins

    NULL and empty texts have no ids and are in no sequence. Equal keys don't matter. The ids of a
    document, joined by ``starts``, are those of its text and one end-of-text id.
    """
    source = docs.select(column(key).alias("key"), column(text).alias("text"))
    small = tokenizer.end_of_text < 2**16 and sequence_tokens <= 2**16
    kind = np.dtype("<u2" if small else "<u4")
    schema = T.StructType([
        T.StructField("sequence_id", T.LongType()),
        T.StructField("token_ids", T.BinaryType()),
        T.StructField("position_ids", T.BinaryType()),
        T.StructField("cumulative_lengths", T.ArrayType(T.IntegerType())),
        T.StructField("keys", T.ArrayType(source.schema["key"].dataType)),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for pieces in _buffers(batches, tokenizer, sequence_tokens, buffer_tokens, kind):
            bins = best_fit_decreasing([len(ids) for _, _, ids in pieces], sequence_tokens)
            for start in range(0, len(bins), ROWS_AT_ONCE):
                rows = [[pieces[i] for i in members] for members in bins[start : start + ROWS_AT_ONCE]]
                yield _matrix_rows(rows, number, sequence_tokens, tokenizer.end_of_text, kind, batch_types)
                number += len(rows)

    from pyspark.sql.pandas.types import to_arrow_schema

    batch_types = to_arrow_schema(schema)
    return source.mapInArrow(run, schema)


def _buffers(batches, tokenizer, sequence_tokens, buffer_tokens, kind) -> Iterator[list[tuple]]:
    """Lists of ``(key, start, ids)`` pieces with about ``buffer_tokens`` ids in all."""
    pieces, held = [], 0
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for key, text in zip(keys, batch.column(1)):
            text = text.as_py()
            if not text:
                continue
            ids = tokenizer.encode(text)
            ids.append(tokenizer.end_of_text)
            ids = np.array(ids, kind)
            pieces += [(key, at, ids[at : at + sequence_tokens]) for at in range(0, len(ids), sequence_tokens)]
            held += len(ids)
            if held >= buffer_tokens:
                yield pieces
                pieces, held = [], 0
    if pieces:
        yield pieces


def _matrix_rows(rows, number, sequence_tokens, filler, kind, schema) -> pa.RecordBatch:
    tokens = np.full((len(rows), sequence_tokens), filler, kind)
    positions = np.zeros_like(tokens)
    count = np.arange(sequence_tokens, dtype=kind)
    borders = []
    for r, pieces in enumerate(rows):
        ends = np.cumsum([0] + [len(ids) for _, _, ids in pieces])
        used = ends[-1]
        tokens[r, :used] = np.concatenate([ids for _, _, ids in pieces])
        lengths = np.diff(np.append(ends, sequence_tokens))
        positions[r] = count - np.repeat(ends, lengths).astype(kind)
        borders.append(ends.tolist())
    columns = [
        range(number, number + len(rows)), [t.tobytes() for t in tokens], [p.tobytes() for p in positions], borders,
        [[key for key, _, _ in pieces] for pieces in rows], [[start for _, start, _ in pieces] for pieces in rows],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def packed_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of 2,048 token ids."""
    return pack_tokens(spark.read.parquet(f"{folder}/documents.parquet"), BytePairTokenizer.from_file())
