"""Data-quality checks over the raw logbook: broken references, repeated rows,
name conflicts, trips after deletion, landings without lines and late entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import fold_name
from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, set_trips
from fleetlens.plans.trips import MICROS_PER_DAY
from fleetlens.schemas import TABLES, schema_of
from fleetlens.sources.logbook import Logbook, read_logbook

# Every reference of the logbook schema: (name, child table, child columns,
# parent table, parent columns).
REFERENCES = [
    ("fish_catch.FishingSetID", "fish_catch", ["FishingSetID"], "fishing_set", ["ID"]),
    ("fish_catch.FishSpecieID", "fish_catch", ["FishSpecieID"], "fish_specie", ["ID"]),
    ("fish_catch.FishSizeID", "fish_catch", ["FishSizeID"], "fish_size", ["ID"]),
    ("fishing_set.FishingZoneID", "fishing_set", ["FishingZoneID"], "fishing_zone", ["ID"]),
    ("fishing_zone.VesselID+TripNumber", "fishing_zone", ["VesselID", "TripNumber"], "trip",
     ["VesselID", "TripNumber"]),
    ("trip.VesselID", "trip", ["VesselID"], "vessel", ["ID"]),
    ("unloading.VesselID+TripNumber", "unloading", ["VesselID", "TripNumber"], "trip", ["VesselID", "TripNumber"]),
    ("unloading.PortID", "unloading", ["PortID"], "port", ["ID"]),
    ("unloading.PierID", "unloading", ["PierID"], "pier", ["ID"]),
    ("unloading_data.UnloadingID", "unloading_data", ["UnloadingID"], "unloading", ["ID"]),
]


def orphan_counts(lb: Logbook, child: str, refs: list[tuple[str, list[str], str, list[str]]]) -> DataFrame:
    """For one child table: all its rows, and per reference the rows whose
    non-NULL reference finds no parent. The child is scanned once; each
    parent's distinct keys are left-joined with a found flag (lookup tables are
    broadcast by the planner), and one aggregate counts every reference."""
    needed = list(dict.fromkeys(c for _, cols, _, _ in refs for c in cols))
    joined = lb[child].select(*needed)
    counts = [F.count(F.lit(1)).alias("child_rows")]
    for i, (_, cols, parent, parent_cols) in enumerate(refs):
        keys = lb[parent].select(*[F.col(p).alias(f"_r{i}_{j}") for j, p in enumerate(parent_cols)]).distinct()
        keys = keys.withColumn(f"_found{i}", F.lit(True))
        joined = joined.join(keys, [F.col(c) == F.col(f"_r{i}_{j}") for j, c in enumerate(cols)], "left")
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counts.append(F.count_if(present & F.col(f"_found{i}").isNull()).alias(f"_orphans{i}"))
    cells = ", ".join(f"'{name}', _orphans{i}" for i, (name, _, _, _) in enumerate(refs))
    return joined.agg(*counts).selectExpr(
        f"stack({len(refs)}, {cells}) AS (reference, orphan_rows)", "child_rows"
    ).select("reference", "child_rows", "orphan_rows")


def orphan_references(lb: Logbook) -> DataFrame:
    """Child rows and orphaned child rows for every reference of the schema."""
    by_child: dict[str, list] = {}
    for name, child, cols, parent, parent_cols in REFERENCES:
        by_child.setdefault(child, []).append((name, cols, parent, parent_cols))
    return reduce(DataFrame.unionByName, [orphan_counts(lb, child, refs) for child, refs in by_child.items()])


def duplicate_rows_report(lb: Logbook) -> DataFrame:
    """Rows, distinct whole rows, repeated rows and distinct first-column values per table."""
    parts = []
    for name in TABLES:
        df = lb[name]
        first = df.columns[0]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct(first).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"), "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "distinct_keys",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def vessel_name_conflicts(lb: Logbook) -> DataFrame:
    """Folded vessel names (NFC, trimmed, lower case) held by two or more vessels."""
    named = lb.vessel.where(F.col("Name").isNotNull()).select("ID", "Name", fold_name("Name").alias("name_key"))
    return (
        named.groupBy("name_key")
        .agg(
            F.count_distinct("ID").alias("vessels"),
            F.array_sort(F.collect_set("ID")).alias("vessel_ids"),
            F.count_distinct("Name").alias("spellings"),
        )
        .where(F.col("vessels") >= 2)
    )


def deleted_vessel_trips(lb: Logbook) -> DataFrame:
    """Trips departing strictly after their vessel was soft-deleted."""
    deleted = lb.vessel.where(F.col("DeletedDate").isNotNull()).select(F.col("ID").alias("VesselID"), "DeletedDate")
    return (
        distinct_trips(lb).join(deleted, "VesselID")
        .where(F.col("DateStart") > F.col("DeletedDate"))
        .select(*TRIP_KEY, "DateStart", "DeletedDate")
    )


def unloadings_without_lines(lb: Logbook) -> DataFrame:
    """Landings that no landing line names."""
    lines = lb.unloading_data.select(F.col("UnloadingID").alias("ID"))
    return lb.unloading.join(lines, "ID", "left_anti").select("ID", *TRIP_KEY, "PortID")


def _lines_with_trip_end(lb: Logbook) -> DataFrame:
    trips = distinct_trips(lb).where(F.col("DateEnd").isNotNull()).select(*TRIP_KEY, "DateEnd")
    lines = catch_by_set(lb).select("ID", "FishingSetID", "LoggedAt")
    return lines.join(set_trips(lb), "FishingSetID").join(trips, TRIP_KEY)


def _days_late() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("DateEnd"), F.col("LoggedAt")).cast("double") / MICROS_PER_DAY


def late_logged_lines(lb: Logbook) -> DataFrame:
    """Catch lines logged after their trip had ended, with the delay in days."""
    return (
        _lines_with_trip_end(lb)
        .where(F.col("LoggedAt") > F.col("DateEnd"))
        .select("ID", *TRIP_KEY, "LoggedAt", "DateEnd", _days_late().alias("days_late"))
    )


def logging_delay_by_vessel(lb: Logbook) -> DataFrame:
    """Per vessel: lines with a known entry time on finished trips, late ones, share and longest delay."""
    late = F.col("LoggedAt") > F.col("DateEnd")
    return (
        _lines_with_trip_end(lb)
        .where(F.col("LoggedAt").isNotNull())
        .groupBy("VesselID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.max(F.when(late, _days_late())).alias("max_days_late"),
        )
        .select("VesselID", "lines", "late_lines",
                (F.col("late_lines").cast("double") / F.col("lines").cast("double")).alias("late_share"),
                "max_days_late")
    )


# ---------------------------------------------------------------------------
# jobs over a logbook folder


def _job(fn):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return fn(read_logbook(spark, path))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


orphan_references_job = _job(orphan_references)
duplicate_rows_report_job = _job(duplicate_rows_report)
vessel_name_conflicts_job = _job(vessel_name_conflicts)
deleted_vessel_trips_job = _job(deleted_vessel_trips)
unloadings_without_lines_job = _job(unloadings_without_lines)
late_logged_lines_job = _job(late_logged_lines)
logging_delay_by_vessel_job = _job(logging_delay_by_vessel)


def orphan_references_table_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the reference counts to a data-quality table and return it as written."""
    from fleetlens.session import work_dir

    target = out or f"{work_dir(spark, 'orphan_references')}/rows"
    orphan_references(read_logbook(spark, path)).write.parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) that the tests compare the jobs with.


def _orphan_sql(name: str, child: str, cols: list[str], parent: str, pcols: list[str]) -> str:
    on = " AND ".join(f"p.{p} = c.{c}" for c, p in zip(cols, pcols))
    present = " AND ".join(f"c.{c} IS NOT NULL" for c in cols)
    return (
        f"SELECT '{name}' AS reference, count(*) AS child_rows, "
        f"count(*) FILTER (WHERE {present} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {on})) AS orphan_rows "
        f"FROM {child} c"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in REFERENCES)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"(SELECT count(DISTINCT {schema_of(t).fields[0].name}) FROM {t}) AS distinct_keys"
    for t in TABLES
)

DELETED_VESSEL_TRIPS_SQL = """
SELECT DISTINCT t.VesselID, t.TripNumber, t.DateStart, v.DeletedDate
FROM trip t JOIN vessel v ON v.ID = t.VesselID
WHERE v.DeletedDate IS NOT NULL AND t.DateStart > v.DeletedDate"""

UNLOADINGS_WITHOUT_LINES_SQL = """
SELECT u.ID, u.VesselID, u.TripNumber, u.PortID FROM unloading u
WHERE NOT EXISTS (SELECT 1 FROM unloading_data d WHERE d.UnloadingID = u.ID)"""

_LATE = """
WITH c AS (SELECT DISTINCT * FROM fish_catch),
t AS (SELECT DISTINCT VesselID, TripNumber, DateEnd FROM trip WHERE DateEnd IS NOT NULL),
j AS (SELECT c.ID, fz.VesselID, fz.TripNumber, c.LoggedAt, t.DateEnd,
             (epoch_us(c.LoggedAt) - epoch_us(t.DateEnd)) / 86400000000.0 AS days_late
      FROM c JOIN fishing_set fs ON fs.ID = c.FishingSetID JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID
      JOIN t ON t.VesselID = fz.VesselID AND t.TripNumber = fz.TripNumber)"""

LATE_LOGGED_LINES_SQL = _LATE + """
SELECT ID, VesselID, TripNumber, LoggedAt, DateEnd, days_late FROM j WHERE LoggedAt > DateEnd"""

LOGGING_DELAY_BY_VESSEL_SQL = _LATE + """
SELECT VesselID, count(*) AS lines, count(*) FILTER (WHERE LoggedAt > DateEnd) AS late_lines,
       CAST(count(*) FILTER (WHERE LoggedAt > DateEnd) AS DOUBLE) / count(*) AS late_share,
       max(days_late) FILTER (WHERE LoggedAt > DateEnd) AS max_days_late
FROM j WHERE LoggedAt IS NOT NULL GROUP BY 1"""

VESSEL_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT ID, Name, lower(trim(nfc_normalize(Name))) AS name_key FROM vessel WHERE Name IS NOT NULL)
SELECT name_key, count(DISTINCT ID) AS vessels, list_sort(list(DISTINCT ID)) AS vessel_ids,
       count(DISTINCT Name) AS spellings
FROM n GROUP BY 1 HAVING count(DISTINCT ID) >= 2"""
