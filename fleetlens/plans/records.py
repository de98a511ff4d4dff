"""Complete trip records for authorities, buyers and other systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, landing_lines_by_landing, lookup, set_trips
from fleetlens.plans.trip_report import export_records, read_records
from fleetlens.session import work_dir
from fleetlens.sources.logbook import Logbook, read_logbook


def _by_id(*fields: str | Column) -> Column:
    """The group's rows as a list of structs; the first field, an ID, orders them."""
    return F.array_sort(F.collect_list(F.struct(*fields)))


def _or_empty(items: str) -> Column:
    return F.coalesce(F.col(items), F.array()).alias(items)


def trip_records(lb: Logbook) -> DataFrame:
    """One nested record per trip: its sets with their catch lines, and its landings with their lines.

    Lists are in order of ID and empty where there is nothing to hold. Unknown names are NULL. Lines are
    gathered per set or landing first, then those per trip, so a task never holds more than single trips.
    """
    catches = (
        catch_by_set(lb)
        .join(lookup(lb.fish_specie, "FishSpecieID", "Specie"), "FishSpecieID", "left")
        .join(lookup(lb.fish_size, "FishSizeID", "Size"), "FishSizeID", "left")
        .groupBy("FishingSetID").agg(_by_id("ID", "Specie", "Size", "Weight").alias("catches"))
    )
    sets = set_trips(lb).join(catches, "FishingSetID", "left").groupBy(*TRIP_KEY).agg(
        _by_id(F.col("FishingSetID").alias("ID"), F.col("FishingSetNumber").alias("Number"), _or_empty("catches")).alias("sets")
    )
    lines = landing_lines_by_landing(lb).groupBy("UnloadingID").agg(_by_id("ID", "Weight").alias("lines"))
    landings = (
        lb.unloading.withColumnRenamed("ID", "UnloadingID")
        .join(lines, "UnloadingID", "left")
        .join(lookup(lb.port, "PortID", "Port"), "PortID", "left")
        .join(lookup(lb.pier, "PierID", "Pier"), "PierID", "left")
        .groupBy(*TRIP_KEY).agg(_by_id(F.col("UnloadingID").alias("ID"), "Port", "Pier", _or_empty("lines")).alias("landings"))
    )
    return (
        distinct_trips(lb)
        .join(lookup(lb.vessel, "VesselID", "VesselName"), "VesselID", "left")
        .join(sets, TRIP_KEY, "left")
        .join(landings, TRIP_KEY, "left")
        .select(*TRIP_KEY, "VesselName", "DateStart", "DateEnd", _or_empty("sets"), _or_empty("landings"))
    )


def trip_record_export_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write one JSON record per trip, NULL fields kept, and return the records read back."""
    records = trip_records(read_logbook(spark, path))
    target = out or f"{work_dir(spark, 'trip-records')}/rows"
    export_records(records, target)
    return read_records(spark, target, records)
