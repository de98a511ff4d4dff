"""Curation jobs: validate raw lines and trips, merge batches into curated
tables, and load the logbook from its relational source.

Validation writes two tables, the curated rows (once per key) and the
quarantined rows with the reasons they failed, and returns the verdict per key
read back from what was written, so each run computes its checks once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.lineage import TRIP_KEY, distinct_catch, distinct_landing_lines, distinct_trips
from fleetlens.operators.upsert import FILES_PER_BATCH, merge_stream
from fleetlens.schemas import TABLES, schema_of
from fleetlens.session import job_dir, work_dir
from fleetlens.sources.jdbc import read_table_jdbc
from fleetlens.sources.logbook import Logbook, conform, read_logbook, table_stream


def reasons_column(checks: Sequence[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the checks whose condition holds."""
    flags = [F.when(cond, F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_compact(F.array(*flags)))


def _missing(df: DataFrame, col: str, parent: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: the non-NULL ``col`` finds no ``ID`` in ``parent``."""
    ids = parent.select(F.col("ID").alias(f"_{flag}_id")).distinct().withColumn(f"_{flag}_hit", F.lit(True))
    joined = df.join(ids, F.col(col) == F.col(f"_{flag}_id"), "left")
    return joined.withColumn(flag, F.col(col).isNotNull() & F.col(f"_{flag}_hit").isNull()).drop(
        f"_{flag}_id", f"_{flag}_hit"
    )


def split_valid(checked: DataFrame, keys: Sequence[str], columns: Sequence[str], out: str) -> DataFrame:
    """Write valid rows to ``out/curated`` and the rest with reasons to
    ``out/quarantine``; return (keys, is_valid, reasons) read back."""
    checked = checked.withColumn("is_valid", F.size("reasons") == 0)
    checked.write.parquet(f"{out}/_checked")
    stored = checked.sparkSession.read.parquet(f"{out}/_checked")
    stored.where(F.col("is_valid")).select(*columns).write.parquet(f"{out}/curated")
    stored.where(~F.col("is_valid")).select(*columns, "reasons").write.parquet(f"{out}/quarantine")
    spark = checked.sparkSession
    valid = spark.read.parquet(f"{out}/curated").select(
        *keys, F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("reasons")
    )
    invalid = spark.read.parquet(f"{out}/quarantine").select(*keys, F.lit(False).alias("is_valid"), "reasons")
    return valid.unionByName(invalid)


def catch_lines_validate(lb: Logbook, out: str) -> DataFrame:
    """Check each distinct catch line: orphan set, unknown species, missing or
    unknown size, missing or negative weight."""
    lines = distinct_catch(lb)
    lines = _missing(lines, "FishingSetID", lb.fishing_set, "orphan_set")
    lines = _missing(lines, "FishSpecieID", lb.fish_specie, "unknown_specie")
    lines = _missing(lines, "FishSizeID", lb.fish_size, "unknown_size")
    checks = [
        ("orphan_set", F.col("orphan_set")),
        ("unknown_specie", F.col("unknown_specie")),
        ("missing_size", F.col("FishSizeID").isNull()),
        ("unknown_size", F.col("unknown_size")),
        ("missing_weight", F.col("Weight").isNull()),
        ("negative_weight", F.col("Weight") < 0),
    ]
    checked = lines.withColumn("reasons", reasons_column(checks))
    return split_valid(checked, ["ID"], schema_of("fish_catch").fieldNames(), out)


def landing_lines_validate(lb: Logbook, out: str) -> DataFrame:
    """Check each distinct landing line: orphan landing, missing or negative weight."""
    lines = _missing(distinct_landing_lines(lb), "UnloadingID", lb.unloading, "orphan_unloading")
    checks = [
        ("orphan_unloading", F.col("orphan_unloading")),
        ("missing_weight", F.col("Weight").isNull()),
        ("negative_weight", F.col("Weight") < 0),
    ]
    checked = lines.withColumn("reasons", reasons_column(checks))
    return split_valid(checked, ["ID"], schema_of("unloading_data").fieldNames(), out)


def trip_validate(lb: Logbook, out: str) -> DataFrame:
    """Check each distinct trip: unknown vessel, missing departure, arrival before departure."""
    trips = _missing(distinct_trips(lb), "VesselID", lb.vessel, "orphan_vessel")
    checks = [
        ("orphan_vessel", F.col("orphan_vessel")),
        ("missing_departure", F.col("DateStart").isNull()),
        ("arrival_before_departure", F.col("DateEnd") < F.col("DateStart")),
    ]
    checked = trips.withColumn("reasons", reasons_column(checks))
    return split_valid(checked, TRIP_KEY, schema_of("trip").fieldNames(), out)


# Each table's references, as parent table and columns; parents come before their children.
REFERENCES: dict[str, list[tuple[str, list[str]]]] = {
    "vessel": [],
    "fish_specie": [],
    "fish_size": [],
    "port": [],
    "pier": [],
    "trip": [("vessel", ["VesselID"])],
    "fishing_zone": [("trip", TRIP_KEY)],
    "unloading": [("trip", TRIP_KEY), ("port", ["PortID"]), ("pier", ["PierID"])],
    "fishing_set": [("fishing_zone", ["FishingZoneID"])],
    "fish_catch": [("fishing_set", ["FishingSetID"]), ("fish_specie", ["FishSpecieID"]), ("fish_size", ["FishSizeID"])],
    "unloading_data": [("unloading", ["UnloadingID"])],
}


def build_curated_logbook(lb: Logbook, out: str) -> DataFrame:
    """Write a copy of the logbook in which every reference finds its parent; return one row of counts per table.

    Identical rows count as one. ``out/curated`` gets the rows whose references all find a kept row (a NULL
    refers to nothing), ``out/quarantine`` the others with the parent tables that ``failed``.
    """
    spark, counts = lb.spark, None
    for table, references in REFERENCES.items():
        columns = schema_of(table).fieldNames()
        rows = lb[table].groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        failed = []
        for parent, refers in references:
            kept = spark.read.parquet(f"{out}/curated/{parent}.parquet")
            names = refers if parent == "trip" else ["ID"]
            keys = kept.select(*[F.col(n).alias(f"{parent}.{n}") for n in names]).distinct()
            found = [F.col(c) == F.col(f"`{parent}.{n}`") for c, n in zip(refers, names)]
            rows = rows.join(keys, found, "left")
            given = F.concat(*[F.col(c).cast("string") for c in refers]).isNotNull()
            failed.append(F.when(given & F.col(f"`{parent}.{names[0]}`").isNull(), F.lit(parent)))
        reasons = F.array_compact(F.array(*failed)) if failed else F.array()
        rows.select(*columns, "copies", reasons.cast("array<string>").alias("failed")).write.parquet(f"{out}/checked/{table}")
        checked = spark.read.parquet(f"{out}/checked/{table}")
        fits = F.size("failed") == 0
        checked.where(fits).select(*columns).write.parquet(f"{out}/curated/{table}.parquet")
        checked.where(~fits).select(*columns, "failed").write.parquet(f"{out}/quarantine/{table}.parquet")
        row = checked.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
            F.count_if(~fits).alias("rejected_rows"), F.count_if(fits).alias("kept_rows"),
        ).select(F.lit(table).alias("table_name"), "*")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def logbook_curated_build_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return build_curated_logbook(read_logbook(spark, path), out or work_dir(spark, "curated-logbook"))


# Key of each curated table that batches are merged by.
UPSERT_KEYS = {"fish_catch": ["ID"], "trip": TRIP_KEY, "unloading_data": ["ID"]}


def upsert_table(spark: SparkSession, source: str, table: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge the files of ``table`` under the folder ``source`` into the curated
    table ``out/target``, resumable through ``out/checkpoint``.

    ``source`` holds ``<table>.parquet`` (a file or a folder) or ``<table>-*.parquet`` files. Running
    again with the same ``out`` takes only files that are new.
    """
    files = table_stream(spark, source, table, files_per_batch)
    return merge_stream(files, UPSERT_KEYS[table], f"{out}/target", f"{out}/checkpoint")


def logbook_table_load(
    spark: SparkSession,
    out: str,
    url: str | None = None,
    properties: dict | None = None,
    path: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Load the eleven tables with their declared schemas into Parquet tables under ``out``.

    The source is a relational database (``url`` and connection
    ``properties``, supplied by the caller), read in ``partitions`` parallel
    ranges of each table's key; or a folder of files (``path``). Every source
    row is copied once, nothing is cleaned. Returns (table_name, rows_written)
    counted from the written tables.
    """
    if (url is None) == (path is None):
        raise ValueError("give exactly one of url and path")
    files = read_logbook(spark, path) if path is not None else None
    counts = []
    for name in TABLES:
        if files is not None:
            df = files[name]
        else:
            df = conform(read_table_jdbc(spark, url, name, properties or {}, partitions), name)
        df.write.parquet(f"{out}/{name}")
        counts.append(
            spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("table_name"), "rows_written")
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------------------
# jobs over a logbook folder


def catch_lines_validate_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return catch_lines_validate(read_logbook(spark, path), out or work_dir(spark, "catch_lines_validate"))


def landing_lines_validate_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return landing_lines_validate(read_logbook(spark, path), out or work_dir(spark, "landing_lines_validate"))


def trip_validate_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return trip_validate(read_logbook(spark, path), out or work_dir(spark, "trip_validate"))


def catch_lines_upsert_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return upsert_table(spark, path, "fish_catch", out or job_dir(spark, "catch_lines_upsert", path))


def trip_upsert_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return upsert_table(spark, path, "trip", out or job_dir(spark, "trip_upsert", path))


def landing_lines_upsert_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return upsert_table(spark, path, "unloading_data", out or job_dir(spark, "landing_lines_upsert", path))


def logbook_table_load_job(
    spark: SparkSession, path: str | None = None, out: str | None = None, url: str | None = None, properties: dict | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Load the logbook folder at ``path``, or the database at ``url``, into declared-schema Parquet tables."""
    return logbook_table_load(spark, out or work_dir(spark, "logbook_table_load"), url, properties, path, partitions)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) that the tests compare the jobs with.

CATCH_LINES_VALIDATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM fish_catch)
SELECT ID, len(r) = 0 AS is_valid, r AS reasons FROM (
  SELECT ID, list_sort(list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM fishing_set s WHERE s.ID = c.FishingSetID) THEN 'orphan_set' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM fish_specie s WHERE s.ID = c.FishSpecieID) THEN 'unknown_specie' END,
    CASE WHEN FishSizeID IS NULL THEN 'missing_size' END,
    CASE WHEN FishSizeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fish_size s WHERE s.ID = c.FishSizeID)
         THEN 'unknown_size' END,
    CASE WHEN Weight IS NULL THEN 'missing_weight' END,
    CASE WHEN Weight < 0 THEN 'negative_weight' END], lambda x: x IS NOT NULL)) AS r
  FROM c)"""

LANDING_LINES_VALIDATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM unloading_data)
SELECT ID, len(r) = 0 AS is_valid, r AS reasons FROM (
  SELECT ID, list_sort(list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM unloading u WHERE u.ID = d.UnloadingID) THEN 'orphan_unloading' END,
    CASE WHEN Weight IS NULL THEN 'missing_weight' END,
    CASE WHEN Weight < 0 THEN 'negative_weight' END], lambda x: x IS NOT NULL)) AS r
  FROM d)"""

TRIP_VALIDATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM trip)
SELECT VesselID, TripNumber, len(r) = 0 AS is_valid, r AS reasons FROM (
  SELECT VesselID, TripNumber, list_sort(list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM vessel v WHERE v.ID = t.VesselID) THEN 'orphan_vessel' END,
    CASE WHEN DateStart IS NULL THEN 'missing_departure' END,
    CASE WHEN DateEnd < DateStart THEN 'arrival_before_departure' END], lambda x: x IS NOT NULL)) AS r
  FROM t)"""

CATCH_LINES_UPSERT_SQL = "SELECT DISTINCT * FROM fish_catch"
TRIP_UPSERT_SQL = "SELECT DISTINCT * FROM trip"
LANDING_LINES_UPSERT_SQL = "SELECT DISTINCT * FROM unloading_data"

LOGBOOK_TABLE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in TABLES
)
