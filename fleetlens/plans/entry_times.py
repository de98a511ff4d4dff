"""What the times of logbook entries tell: lines filed under the wrong trip, and catch that is still to be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import WEIGHT_SUM
from fleetlens.operators.asof import join_as_of
from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, set_trips
from fleetlens.sources.logbook import Logbook, read_logbook


def misfiled_catch_lines(lb: Logbook) -> DataFrame:
    """Catch lines entered while their vessel was on another trip than the one they are filed under.

    The trip under way is the vessel's last one to have departed, unless it had arrived by then. Lines entered in port,
    without an entry time or without a zone are left out.
    """
    own = set_trips(lb).select("FishingSetID", *TRIP_KEY)
    lines = catch_by_set(lb).select("ID", "FishingSetID", F.col("LoggedAt").alias("at")).join(own, "FishingSetID")
    trips = distinct_trips(lb).select("VesselID", F.col("DateStart").alias("at"), F.col("TripNumber").alias("number"), "DateEnd")
    known = join_as_of(lines.where("at is not null"), trips, "VesselID", "at", "under_way")
    at_sea = F.col("under_way.DateEnd").isNull() | (F.col("under_way.DateEnd") >= F.col("at"))
    return known.where(at_sea & (F.col("under_way.number") != F.col("TripNumber"))).select(
        "ID", "VesselID", "TripNumber", F.col("at").alias("LoggedAt"), F.col("under_way.number").alias("TripUnderWay")
    )


def months_between(early: str, late: str):
    """Calendar months from ``early`` to ``late``."""
    return (F.year(late) - F.year(early)) * 12 + F.month(late) - F.month(early)


def reported_by_delay(lb: Logbook) -> DataFrame:
    """``month``, ``age``, ``delay`` and ``weight``: catch per month of departure and months until it was entered.

    ``age`` counts the months to the last one in which anything was entered. Each month has a row for every delay up to its age.
    """
    departures = distinct_trips(lb).select(*TRIP_KEY, F.trunc("DateStart", "month").alias("month")).where("month is not null")
    sets = set_trips(lb).select("FishingSetID", *TRIP_KEY).join(departures, TRIP_KEY).select("FishingSetID", "month")
    entered = catch_by_set(lb).where("LoggedAt is not null and Weight is not null").groupBy(
        "FishingSetID", F.trunc("LoggedAt", "month").alias("entered")
    ).agg(F.sum("Weight").alias("weight"))
    last = lb.fish_catch.agg(F.trunc(F.max("LoggedAt"), "month").alias("last"))
    cells = (
        entered.join(sets, "FishingSetID")
        .groupBy("month", F.greatest(months_between("month", "entered"), F.lit(0)).alias("delay"))
        .agg(F.sum("weight").alias("weight"))
        .join(F.broadcast(last), F.col("month") <= F.col("last"))
        .withColumn("age", months_between("month", "last"))
    )
    # From here on there is a row per month and delay, so at most as many as the square of the months covered.
    grid = cells.select("month", "age").distinct().select("*", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
    return grid.join(cells.drop("age", "last"), ["month", "delay"], "left").select("month", "age", "delay", "weight")


def catch_nowcast(lb: Logbook) -> DataFrame:
    """Each month's catch as reported so far, and as expected once all late lines are in.

    What a month will gain with each further month of waiting is taken from all months that have waited longer: the sum of
    their catch by then over that of a month earlier. The factors still ahead of a month are multiplied.
    """
    by_month = Window.partitionBy("month").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    sums = reported_by_delay(lb).withColumn("so_far", F.coalesce(F.sum("weight").over(by_month), F.lit(0)).cast(WEIGHT_SUM))
    later = sums.withColumn("next", F.lead("so_far").over(Window.partitionBy("month").orderBy("delay")))
    before, after = (F.sum(F.when(F.col("next").isNotNull(), F.col(c))) for c in ("so_far", "next"))
    growth = later.groupBy("delay").agg(
        F.when((before > 0) & (after > 0), after.cast("double") / before.cast("double")).otherwise(1.0).alias("growth")
    )
    # One row per delay in months.
    ahead = Window.orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, 0)
    factors = growth.select(F.col("delay").alias("age"), F.product("growth").over(ahead).alias("factor"))
    return sums.where("delay = age").join(factors, "age").select(
        "month", F.col("age").cast("int").alias("age"), F.col("so_far").alias("reported_weight"),
        (F.col("so_far").cast("double") * F.col("factor")).alias("expected_weight"),
    )


def misfiled_catch_lines_job(spark: SparkSession, path: str) -> DataFrame:
    return misfiled_catch_lines(read_logbook(spark, path))


def catch_nowcast_job(spark: SparkSession, path: str) -> DataFrame:
    return catch_nowcast(read_logbook(spark, path))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) that the tests compare the jobs with.

MISFILED_CATCH_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT c.ID, z.VesselID, z.TripNumber, c.LoggedAt
  FROM fish_catch c JOIN fishing_set s ON s.ID = c.FishingSetID JOIN fishing_zone z ON z.ID = s.FishingZoneID
  WHERE c.LoggedAt IS NOT NULL),
candidates AS (
  SELECT l.*, t.TripNumber AS number, t.DateEnd,
    row_number() OVER (PARTITION BY l.ID ORDER BY t.DateStart DESC, t.TripNumber DESC) AS place
  FROM lines l JOIN (SELECT DISTINCT * FROM trip) t ON t.VesselID = l.VesselID AND t.DateStart <= l.LoggedAt)
SELECT ID, VesselID, TripNumber, LoggedAt, number AS TripUnderWay FROM candidates
WHERE place = 1 AND (DateEnd IS NULL OR DateEnd >= LoggedAt) AND number <> TripNumber"""

CATCH_NOWCAST_SQL = """
WITH t AS (SELECT DISTINCT * FROM trip),
last AS (SELECT date_trunc('month', max(LoggedAt))::DATE AS last FROM fish_catch),
lines AS (
  SELECT DISTINCT c.ID, c.Weight, date_trunc('month', t.DateStart)::DATE AS m,
    greatest(datediff('month', t.DateStart, c.LoggedAt), 0) AS delay
  FROM fish_catch c JOIN fishing_set s ON s.ID = c.FishingSetID JOIN fishing_zone z ON z.ID = s.FishingZoneID
  JOIN t ON t.VesselID = z.VesselID AND t.TripNumber = z.TripNumber
  WHERE c.LoggedAt IS NOT NULL AND c.Weight IS NOT NULL AND t.DateStart IS NOT NULL),
months AS (SELECT DISTINCT m, datediff('month', m, last) AS age FROM lines, last WHERE m <= last),
sums AS (
  SELECT m, age, d, (SELECT coalesce(sum(Weight), 0) FROM lines l WHERE l.m = months.m AND l.delay <= d) AS c
  FROM months, (SELECT unnest(range(0, 200)) AS d) WHERE d <= age),
growth AS (
  SELECT a.d, CASE WHEN sum(a.c) > 0 AND sum(b.c) > 0 THEN sum(b.c)::DOUBLE / sum(a.c)::DOUBLE ELSE 1 END AS g
  FROM sums a JOIN sums b ON b.m = a.m AND b.d = a.d + 1 GROUP BY a.d)
SELECT m AS month, age, c AS reported_weight,
  c::DOUBLE * coalesce((SELECT product(g) FROM growth WHERE growth.d >= age), 1) AS expected_weight
FROM sums WHERE d = age"""
