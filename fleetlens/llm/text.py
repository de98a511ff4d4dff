"""Running a function over whole texts in Arrow batches, next to the columns that go along."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts turned into Python objects at a time; bounds a worker's memory on long texts.
TEXTS_AT_ONCE = 500

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def map_texts(
    docs: DataFrame,
    function: Callable[[list[bytes | None]], Sequence[Sequence]],
    fields: Sequence[T.StructField],
    text: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``carry`` columns of ``docs`` and the new ``fields``, which ``function`` computes from the texts.

    ``function`` gets a list of texts as UTF-8 bytes (NULL: None) and returns one sequence per
    field. A carried column with the name of a new field gives way to it.
    """
    new = T.StructType(list(fields))
    kept = [c for c in carry if c not in new.names]
    schema = T.StructType([docs.schema[c] for c in kept] + list(fields))
    source = docs.select(*[column(c) for c in kept], column(text).cast("string").alias("_text_to_map"))
    arrow = [_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                texts = batch.column(len(kept)).cast(_binary_like(batch.column(len(kept)).type)).to_pylist()
                made = [pa.array(v, t) for v, t in zip(function(texts), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + made, names=schema.names)

    return source.mapInArrow(run, schema)


def column(name: str):
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _binary_like(kind: pa.DataType) -> pa.DataType:
    return pa.large_binary() if pa.types.is_large_string(kind) else pa.binary()


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def expand_texts(
    docs: DataFrame,
    function: Callable[[list[bytes | None]], tuple[Sequence[int], Sequence[Sequence]]],
    fields: Sequence[T.StructField],
    text: str,
    carry: Sequence[str],
) -> DataFrame:
    """Any number of rows per text: ``function`` returns each new row's position in the list, and the fields."""
    schema = T.StructType([docs.schema[c] for c in carry] + list(fields))
    source = docs.select(*[column(c) for c in carry], column(text).cast("string").alias("_text_to_map"))
    arrow = [_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                texts = batch.column(len(carry)).cast(_binary_like(batch.column(len(carry)).type)).to_pylist()
                rows, values = function(texts)
                kept = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[: len(carry)]]
                made = [pa.array(v, t) for v, t in zip(values, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(kept + made, names=schema.names)

    return source.mapInArrow(run, schema)
