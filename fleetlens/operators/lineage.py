"""Joins along the logbook's chain of references.

A catch line reaches its trip through its set and the set's zone; the zone
names the trip by ``(VesselID, TripNumber)``. Landings name the trip by the same
pair. All joins are equi-joins; lookup tables (species, sizes, ports, piers)
are small and fixed, so the planner broadcasts them on its own size check
(``spark.sql.autoBroadcastJoinThreshold``), and adaptive execution re-plans the
other joins from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.logbook import Logbook

TRIP_KEY = ["VesselID", "TripNumber"]
# Catch or landing lines that one task groups.
TASK_LINES = 500_000


def lookup(df: DataFrame, key: str, name: str) -> DataFrame:
    """A lookup table as ``(key, name)`` columns."""
    return df.select(F.col("ID").alias(key), F.col("Name").alias(name))


def set_trips(lb: Logbook) -> DataFrame:
    """Each fishing set with its number and the trip key its zone names.

    Sets whose zone is missing are dropped (inner join).
    """
    sets = lb.fishing_set.select(
        F.col("ID").alias("FishingSetID"), F.col("Number").alias("FishingSetNumber"), "FishingZoneID"
    )
    zones = lb.fishing_zone.select(F.col("ID").alias("FishingZoneID"), *TRIP_KEY)
    return sets.join(zones, "FishingZoneID")


def distinct_catch(lb: Logbook) -> DataFrame:
    """Catch lines once per ID (resent lines are identical copies)."""
    return lb.fish_catch.dropDuplicates(["ID"])


def dealt_by(rows: DataFrame, key: str | list[str], count: int) -> DataFrame:
    """``count`` rows hash-partitioned by ``key``, about ``TASK_LINES`` to a task at most.

    Lines are a few bytes each once compressed, so partitions merged by their compressed size
    would hold millions, and grouping these takes gigabytes in one task.
    """
    keys = [key] if isinstance(key, str) else key
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_LINES)), *keys)


def catch_by_set(lb: Logbook) -> DataFrame:
    """Catch lines once per ID, hash-partitioned by set ID.

    Copies of a line are identical, so they share their set: deduplicating by
    (set, ID) within a set partitioning is deduplicating by ID, and any later
    grouping or join keyed by the set needs no further shuffle. Sets are small,
    so this partitioning does not concentrate a hot species or vessel.
    """
    return dealt_by(lb.fish_catch, "FishingSetID", lb.count("fish_catch")).dropDuplicates(["FishingSetID", "ID"])


def landing_lines_by_landing(lb: Logbook) -> DataFrame:
    """Landing lines once per ID, hash-partitioned by landing (see ``catch_by_set``)."""
    return dealt_by(lb.unloading_data, "UnloadingID", lb.count("unloading_data")).dropDuplicates(["UnloadingID", "ID"])


def landed_sets(lb: Logbook) -> DataFrame:
    """The port that each landed set's catch went to, once per set.

    Sets are dealt like the catch lines, so that sums made per set meet them where they are.
    """
    ports = lb.unloading.select(F.col("ID").alias("UnloadingID"), "PortID")
    sets = dealt_by(lb.unloading_set, "FishingSetID", lb.count("fish_catch")).dropDuplicates(["FishingSetID"])
    return sets.join(ports, "UnloadingID").select("FishingSetID", "PortID")


def distinct_landing_lines(lb: Logbook) -> DataFrame:
    """Landing lines once per ID (repeated lines are identical copies)."""
    return lb.unloading_data.dropDuplicates(["ID"])


def distinct_trips(lb: Logbook) -> DataFrame:
    """Trips once per ``(VesselID, TripNumber)`` (repeated rows are identical copies)."""
    return lb.trip.dropDuplicates(TRIP_KEY)


def catch_with_trip(catch: DataFrame, lb: Logbook) -> DataFrame:
    """Catch rows with the set number and trip key of their set's zone.

    Rows whose set or zone is missing vanish. ``catch`` may be raw lines or
    lines already aggregated per ``FishingSetID``.
    """
    return catch.join(set_trips(lb), "FishingSetID")


def catch_lineage(lb: Logbook) -> DataFrame:
    """Every catch line joined to its set, zone, trip and vessel.

    One row per joined combination: a resent line or a repeated trip row gives
    extra rows, and lines whose chain breaks are absent. This is the feed of
    the per-vessel charts.
    """
    trips = lb.trip.select(
        *TRIP_KEY, F.col("DateStart").alias("DepartureDate"), F.col("DateEnd").alias("ArrivalDate")
    )
    vessels = lb.vessel.select(F.col("ID").alias("VesselID"), F.col("Name").alias("VesselName"))
    lines = lb.fish_catch.select(F.col("ID").alias("FishCatchID"), "FishingSetID", "Weight")
    return (
        catch_with_trip(lines, lb)
        .join(trips, TRIP_KEY)
        .join(vessels, "VesselID")
        .select("FishCatchID", "VesselName", "VesselID", "TripNumber", "Weight", "DepartureDate", "ArrivalDate")
    )


def landing_rows(lb: Logbook, landing_lines: DataFrame | None = None) -> DataFrame:
    """The landing side of each trip: one row per line of each landing, one row
    for a landing without lines, with optional port and pier names."""
    lines = lb.unloading_data if landing_lines is None else landing_lines
    lines = lines.select(F.col("UnloadingID"), F.col("Weight").alias("UnloadingWeight"))
    landings = lb.unloading.select(F.col("ID").alias("UnloadingID"), *TRIP_KEY, "PortID", "PierID")
    return (
        landings.join(lines, "UnloadingID", "left")
        .join(lookup(lb.port, "PortID", "Port"), "PortID", "left")
        .join(lookup(lb.pier, "PierID", "Pier"), "PierID", "left")
    )


def trip_detail_lines(lb: Logbook) -> DataFrame:
    """The trip report's detail rows, built literally.

    Every catch line (joined to set, zone, trip, vessel, species and size) times
    every landing-side row of its trip: each line of each landing, once per
    landing without lines, or once with NULLs when the trip has no landing. A
    trip with ``n`` lines and ``m`` landing-side rows gives ``n*m`` rows.
    """
    trips = lb.trip.select(
        *TRIP_KEY, F.col("DateStart").alias("DepartureDate"), F.col("DateEnd").alias("ArrivalDate")
    )
    vessels = lb.vessel.select(F.col("ID").alias("VesselID"), F.col("Name").alias("VesselName"))
    lines = lb.fish_catch.select(
        "FishingSetID", "FishSpecieID", "FishSizeID", F.col("Weight").alias("TotalWeight")
    )
    catch = (
        catch_with_trip(lines, lb)
        .join(trips, TRIP_KEY)
        .join(vessels, "VesselID")
        .join(lookup(lb.fish_specie, "FishSpecieID", "FishSpecieName"), "FishSpecieID")
        .join(lookup(lb.fish_size, "FishSizeID", "FishSize"), "FishSizeID")
    )
    landing = landing_rows(lb).select(*TRIP_KEY, "Port", "Pier", "UnloadingWeight")
    return catch.join(landing, TRIP_KEY, "left").select(
        "VesselName", "TripNumber", "DepartureDate", "ArrivalDate", "FishingSetNumber",
        "FishSpecieName", "FishSize", "TotalWeight", "FishingSetID", "Port", "Pier", "UnloadingWeight",
    )
