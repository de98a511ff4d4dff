"""What vessels were doing: spells of work, and the order in which trips turn to other species."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import WEIGHT_SUM
from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, set_trips
from fleetlens.session import checkpoint_root
from fleetlens.sources.logbook import Logbook, read_logbook

QUIET = "12 hours"
# A sequence is frequent if it occurs in this share of the trips with a target.
SUPPORT = 0.01
MOST_TURNS = 4


def fishing_bouts(lb: Logbook, quiet: str = QUIET) -> DataFrame:
    """Spells in which a vessel kept entering catch lines, without a pause of more than ``quiet``.

    They come from entry times alone, so they also show work on trips whose dates are missing or wrong. Lines without an entry
    time or whose set or zone is missing are left out.
    """
    vessels = set_trips(lb).select("FishingSetID", "VesselID")
    entries = (
        catch_by_set(lb).where("LoggedAt is not null")
        .groupBy("FishingSetID", "LoggedAt").agg(F.count(F.lit(1)).alias("lines"), F.sum("Weight").alias("weight"))
        .join(vessels, "FishingSetID")
    )
    return entries.groupBy("VesselID", F.session_window("LoggedAt", quiet)).agg(
        F.min("LoggedAt").alias("FirstEntry"), F.max("LoggedAt").alias("LastEntry"), F.sum("lines").alias("Lines"),
        F.sum("weight").cast(WEIGHT_SUM).alias("Weight"),
    ).drop("session_window")


def trip_targets(lb: Logbook) -> DataFrame:
    """``VesselID``, ``TripNumber`` and ``targets``: the species a trip fished for, in order, each named when the trip turns to it.

    A set's target is the species it caught most of by weight, the smaller ID at a tie. Sets are ordered by number, those
    without one last, then by ID. A trip's sets are few, so they fit one row.
    """
    weights = catch_by_set(lb).groupBy("FishingSetID", "FishSpecieID").agg(F.sum("Weight").alias("weight")).where("weight > 0")
    heaviest = F.max_by("FishSpecieID", F.struct("weight", -F.col("FishSpecieID"))).alias("target")
    sets = weights.groupBy("FishingSetID").agg(heaviest).join(set_trips(lb), "FishingSetID")
    number = F.col("FishingSetNumber")
    ordered = F.array_sort(F.collect_list(F.struct(number.isNull().alias("last"), number.alias("number"), "FishingSetID", "target")))
    trips = sets.groupBy(*TRIP_KEY).agg(ordered["target"].alias("all"))
    turns = F.filter("all", lambda x, i: (i == 0) | (x != F.get("all", i - 1)))
    return trips.select(*TRIP_KEY, turns.alias("targets"))


def target_species_sequences(lb: Logbook, support: float = SUPPORT, most_turns: int = MOST_TURNS) -> DataFrame:
    """Orders of target species that at least a share ``support`` of trips follow, and how many trips do.

    A trip follows an order if it turned to these species one after the other, whatever it fished for in between. Orders have up
    to ``most_turns`` species. They are grown one species at a time from the trips that follow their beginning.
    """
    checkpoint_root(lb.spark)
    targets = trip_targets(lb).select(F.transform("targets", lambda x: F.array(x)).alias("sequence")).checkpoint()
    found = PrefixSpan(minSupport=support, maxPatternLength=most_turns).findFrequentSequentialPatterns(targets)
    return found.select(F.flatten("sequence").alias("Species"), F.col("freq").alias("Trips"))


def fishing_bouts_job(spark: SparkSession, path: str) -> DataFrame:
    return fishing_bouts(read_logbook(spark, path))


def target_species_sequences_job(spark: SparkSession, path: str) -> DataFrame:
    return target_species_sequences(read_logbook(spark, path))


# Reference statement (DuckDB dialect) that the tests compare the job with.
FISHING_BOUTS_SQL = """
WITH lines AS (
  SELECT DISTINCT c.ID, z.VesselID, c.LoggedAt, c.Weight
  FROM fish_catch c JOIN fishing_set s ON s.ID = c.FishingSetID JOIN fishing_zone z ON z.ID = s.FishingZoneID
  WHERE c.LoggedAt IS NOT NULL),
starts AS (
  SELECT *, coalesce(LoggedAt - lag(LoggedAt) OVER (PARTITION BY VesselID ORDER BY LoggedAt, ID) > INTERVAL 12 HOURS, true) AS starts FROM lines),
bouts AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY VesselID ORDER BY LoggedAt, ID) AS bout FROM starts)
SELECT VesselID, min(LoggedAt) AS FirstEntry, max(LoggedAt) AS LastEntry, count(*) AS Lines, sum(Weight) AS Weight
FROM bouts GROUP BY VesselID, bout"""
