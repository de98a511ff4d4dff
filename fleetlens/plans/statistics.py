"""Official catch statistics: weights with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import WEIGHT_SUM
from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, landed_sets, set_trips
from fleetlens.sources.logbook import Logbook, read_logbook

DIMENSIONS = ["FishSpecieID", "FishSizeID", "PortID", "Month"]


def catch_cells(lb: Logbook) -> DataFrame:
    """Lines and weight per species, size, landing port and month of departure.

    The port is NULL where a set hasn't been landed, or its landing is missing or names no port. The month is NULL where the
    trip is missing or has no departure. Every catch line counts once, in one cell.
    """
    sums = catch_by_set(lb).groupBy("FishingSetID", "FishSpecieID", "FishSizeID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Weight").alias("weight")
    )
    months = distinct_trips(lb).select(*TRIP_KEY, F.trunc("DateStart", "month").alias("Month"))
    departed = set_trips(lb).join(months, TRIP_KEY).select("FishingSetID", "Month")
    placed = sums.join(departed, "FishingSetID", "left").join(landed_sets(lb), "FishingSetID", "left")
    return placed.groupBy(*DIMENSIONS).agg(F.sum("lines").alias("lines"), F.sum("weight").alias("weight"))


def catch_cube(lb: Logbook) -> DataFrame:
    """Catch by species, size, port and month, with the subtotals of every choice of these.

    ``Level`` names what a row is broken down by, such as ``FishSpecieID,Month``, and is empty for the grand total. Columns it
    doesn't name are NULL; a NULL in one that it names stands for lines without that value. Subtotals are made from
    the cells of the finest breakdown, whose number doesn't grow with the catch lines.
    """
    named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]
    return catch_cells(lb).cube(*DIMENSIONS).agg(
        F.concat_ws(",", *named).alias("Level"), F.sum("lines").alias("Lines"), F.sum("weight").cast(WEIGHT_SUM).alias("Weight")
    )


def catch_cube_job(spark: SparkSession, path: str) -> DataFrame:
    return catch_cube(read_logbook(spark, path))


# Reference statement (DuckDB dialect) that the tests compare the job with.
CATCH_CUBE_SQL = """
WITH lines AS (
  SELECT c.ID, c.FishSpecieID, c.FishSizeID, c.Weight,
    (SELECT any_value(u.PortID) FROM unloading_set us JOIN unloading u ON u.ID = us.UnloadingID WHERE us.FishingSetID = c.FishingSetID) AS PortID,
    (SELECT any_value(date_trunc('month', t.DateStart)::DATE) FROM fishing_set s JOIN fishing_zone z ON z.ID = s.FishingZoneID
      JOIN trip t ON t.VesselID = z.VesselID AND t.TripNumber = z.TripNumber WHERE s.ID = c.FishingSetID) AS Month
  FROM (SELECT DISTINCT * FROM fish_catch) c)
SELECT FishSpecieID, FishSizeID, PortID, Month,
  concat_ws(',', CASE WHEN grouping(FishSpecieID) = 0 THEN 'FishSpecieID' END, CASE WHEN grouping(FishSizeID) = 0 THEN 'FishSizeID' END,
    CASE WHEN grouping(PortID) = 0 THEN 'PortID' END, CASE WHEN grouping(Month) = 0 THEN 'Month' END) AS Level,
  count(*) AS Lines, sum(Weight) AS Weight
FROM lines GROUP BY CUBE (FishSpecieID, FishSizeID, PortID, Month)"""
