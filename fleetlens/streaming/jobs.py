"""Structured Streaming jobs over arriving catch and landing lines.

Each job reads its line table as a file stream, keeps its running state in the
state store (RocksDB, so state larger than memory spills to local disk and is
checkpointed with the stream), and after every micro-batch publishes the
complete current result to a snapshot table with ``foreachBatch``. The stream
checkpoint makes a stopped job resume where it committed: no batch is lost
and none is counted twice. Each snapshot has a new folder, so readers always find a
complete one, and a replayed batch writes the same snapshot again. Older ones stay until someone removes them.

Resent lines (same ID) are dropped by a streaming deduplication on ID, whose
state holds every ID seen; there is no lateness cutoff, so a line counts in
its own group however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import sum_weight
from fleetlens.session import job_dir, last_written, write_new
from fleetlens.sources.logbook import Logbook, read_logbook, table_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot that was completed last."""
    return spark.read.parquet(*last_written(spark, folder).values())


def run_to_snapshot(spark: SparkSession, result: DataFrame, out: str) -> DataFrame:
    """Run the streaming ``result`` over all available input and return the snapshot.

    ``result`` is emitted in complete mode and published as a new snapshot under ``out`` after each batch.
    Progress and state live in ``out/checkpoint``, so calling this again with the same ``out`` resumes.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: write_new(batch, f"{out}/snapshot"))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_snapshot(spark, f"{out}/snapshot")


def catch_totals_stream(lines: DataFrame) -> DataFrame:
    """Distinct catch lines, their total weight and its whole tonnes, over a stream of lines."""
    totals = lines.dropDuplicates(["ID"]).groupBy().agg(
        F.count(F.lit(1)).alias("lines"), sum_weight("Weight").alias("total_weight")
    )
    return totals.withColumn("total_t", F.coalesce(F.col("total_weight").cast("long"), F.lit(0).cast("long")))


def catch_stream_totals(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Continuous headline catch totals: lines, weight and whole tonnes."""
    return run_to_snapshot(spark, catch_totals_stream(table_stream(spark, source, "fish_catch", files_per_batch)), out)


def catch_species_daily_stream(lines: DataFrame) -> DataFrame:
    """Distinct lines and weight per species and logbook entry day."""
    return (
        lines.dropDuplicates(["ID"])
        .where(F.col("LoggedAt").isNotNull())
        .groupBy("FishSpecieID", F.to_date("LoggedAt").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("lines"), sum_weight("Weight").alias("total_weight"))
    )


def catch_stream_species_daily(spark: SparkSession, source: str, out: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Streaming catch per species and entry day; late entries count in their own day."""
    stream = catch_species_daily_stream(table_stream(spark, source, "fish_catch", files_per_batch))
    return run_to_snapshot(spark, stream, out)


def landing_port_stream(lines: DataFrame, unloading: DataFrame) -> DataFrame:
    """Distinct landing lines matched to their landing, per port."""
    landings = unloading.select(F.col("ID").alias("UnloadingID"), "PortID")
    return (
        lines.dropDuplicates(["ID"])
        .join(landings, "UnloadingID")
        .groupBy("PortID")
        .agg(F.count(F.lit(1)).alias("lines"), sum_weight("Weight").alias("landed_weight"))
    )


def landing_stream_port_totals(spark: SparkSession, source: str, out: str, lb: Logbook | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Streaming landed weight per port; landing records are read as they are."""
    lb = read_logbook(spark, source) if lb is None else lb
    stream = landing_port_stream(table_stream(spark, source, "unloading_data", files_per_batch), lb.unloading)
    return run_to_snapshot(spark, stream, out)


# ---------------------------------------------------------------------------
# jobs over a logbook folder


def catch_stream_totals_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return catch_stream_totals(spark, path, out or job_dir(spark, "catch_stream_totals", path))


def catch_stream_species_daily_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return catch_stream_species_daily(spark, path, out or job_dir(spark, "catch_stream_species_daily", path))


def landing_stream_port_totals_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return landing_stream_port_totals(spark, path, out or job_dir(spark, "landing_stream_port_totals", path))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) that the tests compare the jobs with.

CATCH_STREAM_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM fish_catch)
SELECT count(*) AS lines, sum(Weight) AS total_weight, coalesce(CAST(trunc(sum(Weight)) AS BIGINT), 0) AS total_t
FROM c"""

CATCH_STREAM_SPECIES_DAILY_SQL = """
WITH c AS (SELECT DISTINCT * FROM fish_catch)
SELECT FishSpecieID, CAST(LoggedAt AS DATE) AS log_date, count(*) AS lines, sum(Weight) AS total_weight
FROM c WHERE LoggedAt IS NOT NULL GROUP BY 1, 2"""

LANDING_STREAM_PORT_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM unloading_data)
SELECT u.PortID, count(*) AS lines, sum(d.Weight) AS landed_weight
FROM d JOIN unloading u ON u.ID = d.UnloadingID GROUP BY 1"""
