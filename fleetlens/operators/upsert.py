"""Keyed merge into a curated table, safe to rerun and to resume.

The target is stored merge-on-read: each delivery is written, one row per key, into a folder of its own,
``_batch=<number>/_origin=<stream and batch>``. The current table is, per key, the row of the delivery with the highest
number. Numbers rise with every delivery to the target, whichever stream it comes by, so the latest one
wins. A delivery that is written again after a failure keeps its number, and only its last complete write counts.

Deliveries come from a Structured Streaming file source through ``foreachBatch``: the stream's checkpoint
records which ones are done, so a restarted job skips them. When many have piled up, the merged table is
written as one snapshot, and reading starts there. Only folders whose write was completed count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import last_written, write_new

BATCH_COLUMN = "_batch"
ORIGIN_COLUMN = "_origin"
SNAPSHOT = "snapshot"
FILES_PER_BATCH = 1000
COMPACT_AFTER = 20


def _deliveries(spark: SparkSession, target: str) -> list[tuple[int, str, str]]:
    """``(number, origin, path)`` of all completed deliveries, oldest first."""
    folders = last_written(spark, f"{target}/{BATCH_COLUMN}=*/{ORIGIN_COLUMN}=*")
    parts = [(path, folder.split("/")[-2:]) for folder, path in folders.items()]
    return [(int(number.split("=")[1]), origin.split("=")[1], path) for path, (number, origin) in parts]


def write_batch(batch: DataFrame, target: str, keys: Sequence[str], origin: str, newest: Sequence[str] = ()) -> None:
    """Write one delivery. Of rows with the same key, the one with the largest ``newest`` columns stays."""
    values = [c for c in batch.columns if c not in {*keys, *newest}]
    order = F.struct(*newest, *values)
    latest = batch.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
    rows = latest.select(*[F.col(f"_row.{c}").alias(c) if c in values else F.col(c) for c in batch.columns if c not in newest])
    known = _deliveries(batch.sparkSession, target)
    number = next((n for n, o, _ in known if o == origin), max([n for n, _, _ in known], default=0) + 1)
    write_new(rows, f"{target}/{BATCH_COLUMN}={number:020d}/{ORIGIN_COLUMN}={origin}")


def current(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The merged table: per key, the row of the latest delivery holding it."""
    known = _deliveries(spark, target)
    start = max((n for n, origin, _ in known if origin == SNAPSHOT), default=0)
    paths = [path for number, _, path in known if number >= start]
    if not paths:
        return spark.createDataFrame([], schema)
    stored_as = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(ORIGIN_COLUMN, T.StringType())])
    stored = spark.read.schema(stored_as).option("basePath", target).parquet(*paths)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def compact(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType) -> None:
    """Write the merged table as a snapshot, from which reading starts. Older folders stay until someone removes them."""
    number = max([n for n, _, _ in _deliveries(spark, target)], default=0) + 1
    merged = current(spark, target, keys, schema)
    write_new(merged, f"{target}/{BATCH_COLUMN}={number:020d}/{ORIGIN_COLUMN}={SNAPSHOT}")


def merge_stream(
    files: DataFrame,
    keys: Sequence[str],
    target: str,
    checkpoint: str,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Merge all files of the stream ``files`` that ``checkpoint`` doesn't know yet into ``target``; return the merged table.

    Within one delivery, the row from the file that was changed last wins.
    """
    spark = files.sparkSession
    changed = files.select(
        "*", F.col("_metadata.file_modification_time").alias("_changed"), F.col("_metadata.file_path").alias("_file")
    )

    def deliver(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch, target, keys, f"{stream}-{batch_id}", ["_changed", "_file"])

    query = (
        changed.writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    since = 0
    for _, origin, _ in _deliveries(spark, target):
        since = 0 if origin == SNAPSHOT else since + 1
    if since > compact_after:
        compact(spark, target, keys, files.schema)
    return current(spark, target, keys, files.schema)
