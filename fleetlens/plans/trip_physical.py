"""The trip report's layout with physical figures.

The page's trip report multiplies its catch subtotals by each trip's
landing-side rows and sums trip totals per trip number across vessels. This
report keeps the same rows and columns (plus ``VesselID``) but counts every
catch and landing line once: subtotals per size, species and set are plain
sums of the set's distinct lines, the trip total and landed weight belong to
the one trip (vessel and trip number), and the ratio is their quotient, with
the report's rounding rule. Put next to the page's report it shows how far the
published figures are from the weights actually caught and landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ratio_half_away_2
from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, dealt_by, distinct_trips, landing_lines_by_landing, lookup
from fleetlens.plans.trip_report import MEASURES, REPORT_COLUMNS, catch_rows, landing_places, milli, tonnes
from fleetlens.sources.logbook import Logbook, read_logbook

PHYSICAL_COLUMNS = ["VesselID", *REPORT_COLUMNS]


def trip_report_physical(lb: Logbook) -> DataFrame:
    """The trip report's rows with each line counted once and per-trip totals."""
    units = catch_by_set(lb).select("FishingSetID", "FishSpecieID", "FishSizeID", milli("Weight").alias("w"))
    # dealt once by trip: the trip totals, the join with the trips and the final distinct reuse it
    rows = dealt_by(catch_rows(lb, units), TRIP_KEY, lb.count("fish_catch"))
    per_trip = rows.groupBy(*TRIP_KEY).agg(F.sum("w").alias("per_trip"))
    landed = (
        landing_lines_by_landing(lb).groupBy("UnloadingID").agg(F.sum(milli("Weight")).alias("u"))
        .join(lb.unloading.select(F.col("ID").alias("UnloadingID"), *TRIP_KEY), "UnloadingID")
        .groupBy(*TRIP_KEY).agg(F.sum("u").alias("landed"))
    )
    trips = (
        distinct_trips(lb)
        .join(lookup(lb.vessel, "VesselID", "VesselName"), "VesselID")
        .select(*TRIP_KEY, "VesselName", F.col("DateStart").alias("DepartureDate"),
                F.col("DateEnd").alias("ArrivalDate"))
        .join(per_trip, TRIP_KEY)
        .join(landed, TRIP_KEY, "left")
        .join(landing_places(lb), TRIP_KEY, "left")
        .withColumn("P_D", ratio_half_away_2("per_trip", "landed"))
    )
    report = rows.join(trips, TRIP_KEY).select(
        "VesselID", "VesselName", "TripNumber", "DepartureDate", "ArrivalDate", "FishingSetNumber",
        "FishSpecieName", "FishSize",
        F.col("ws").alias("TotalWeightPerSize"), F.col("wsp").alias("TotalWeightPerSpecies"),
        F.col("wset").alias("TotalWeightPerSet"), F.col("per_trip").alias("TotalWeightPerTrip"),
        "Port", "Pier", F.col("landed").alias("TotalUnloadingWeight"), "P_D",
    ).distinct()
    return report.select(*[tonnes(c).alias(c) if c in MEASURES else F.col(c) for c in PHYSICAL_COLUMNS])


def trip_report_physical_job(spark: SparkSession, path: str) -> DataFrame:
    return trip_report_physical(read_logbook(spark, path))


# Reference statement (DuckDB dialect) that the tests compare the job with.
TRIP_REPORT_PHYSICAL_SQL = """
WITH c AS (SELECT DISTINCT * FROM fish_catch),
t AS (SELECT DISTINCT VesselID, TripNumber, DateStart, DateEnd FROM trip),
lines AS (
  SELECT v.ID AS VesselID, v.Name AS VesselName, t.TripNumber, t.DateStart AS DepartureDate,
         t.DateEnd AS ArrivalDate, fs.ID AS FishingSetID, fs.Number AS FishingSetNumber,
         s.Name AS FishSpecieName, z.Name AS FishSize, c.Weight
  FROM c JOIN fishing_set fs ON fs.ID = c.FishingSetID JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID
  JOIN t ON t.VesselID = fz.VesselID AND t.TripNumber = fz.TripNumber JOIN vessel v ON v.ID = t.VesselID
  JOIN fish_specie s ON s.ID = c.FishSpecieID JOIN fish_size z ON z.ID = c.FishSizeID),
g AS (
  SELECT VesselID, VesselName, TripNumber, DepartureDate, ArrivalDate, FishingSetID, FishingSetNumber,
         FishSpecieName, FishSize, sum(Weight) AS w
  FROM lines
  GROUP BY VesselID, VesselName, TripNumber, DepartureDate, ArrivalDate, FishingSetID, FishingSetNumber,
           FishSpecieName, FishSize),
s AS (
  SELECT *, sum(w) OVER (PARTITION BY FishingSetID, FishSpecieName, FishSize) AS PerSize,
         sum(w) OVER (PARTITION BY FishingSetID, FishSpecieName) AS PerSpecies,
         sum(w) OVER (PARTITION BY FishingSetID) AS PerSet,
         sum(w) OVER (PARTITION BY VesselID, TripNumber) AS PerTrip
  FROM g),
landed AS (
  SELECT u.VesselID, u.TripNumber, sum(d.Weight) AS Landed
  FROM (SELECT DISTINCT * FROM unloading_data) d JOIN unloading u ON u.ID = d.UnloadingID GROUP BY 1, 2),
places AS (
  SELECT DISTINCT u.VesselID, u.TripNumber, p.Name AS Port, r.Name AS Pier
  FROM unloading u LEFT JOIN port p ON p.ID = u.PortID LEFT JOIN pier r ON r.ID = u.PierID)
SELECT DISTINCT s.VesselID, VesselName, s.TripNumber, DepartureDate, ArrivalDate, FishingSetNumber, FishSpecieName,
  FishSize, CAST(PerSize AS DOUBLE) AS TotalWeightPerSize, CAST(PerSpecies AS DOUBLE) AS TotalWeightPerSpecies,
  CAST(PerSet AS DOUBLE) AS TotalWeightPerSet, CAST(PerTrip AS DOUBLE) AS TotalWeightPerTrip, Port, Pier,
  CAST(Landed AS DOUBLE) AS TotalUnloadingWeight,
  CASE WHEN Landed = 0 THEN 0.0
       ELSE sign(PerTrip) * sign(Landed)
            * ((200 * abs(CAST(PerTrip * 1000 AS HUGEINT)) + abs(CAST(Landed * 1000 AS HUGEINT)))
               // (2 * abs(CAST(Landed * 1000 AS HUGEINT)))) / 100.0
  END AS P_D
FROM s LEFT JOIN landed ON landed.VesselID = s.VesselID AND landed.TripNumber = s.TripNumber
LEFT JOIN places ON places.VesselID = s.VesselID AND places.TripNumber = s.TripNumber"""
