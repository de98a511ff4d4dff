"""How long vessels stay in port between trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.asof import join_as_of
from fleetlens.operators.lineage import TRIP_KEY, distinct_trips
from fleetlens.sources.logbook import Logbook, read_logbook


def port_stays(lb: Logbook) -> DataFrame:
    """``PortID``, ``days`` and ``left`` for every stay at a port where the trip before it landed.

    A stay lasts from a trip's arrival to the vessel's next departure, in whole days. If it hasn't departed again, the stay
    is open and lasts until the latest departure of any vessel.
    """
    trips = distinct_trips(lb)
    arrivals = trips.where("DateEnd is not null").select(*TRIP_KEY, F.col("DateEnd").alias("at"))
    departures = trips.select("VesselID", F.col("DateStart").alias("at"))
    latest = trips.agg(F.max("DateStart").alias("latest"))
    stays = join_as_of(arrivals, departures, "VesselID", "at", "next", forward=True).join(F.broadcast(latest))
    end = F.coalesce("next.at", "latest")
    seconds = F.timestamp_diff("SECOND", F.col("at"), end)
    ports = lb.unloading.where("PortID is not null").select(*TRIP_KEY, "PortID").distinct()
    return stays.where(end >= F.col("at")).join(ports, TRIP_KEY).select(
        "PortID", F.floor(seconds / 86400).cast("int").alias("days"), F.col("next").isNotNull().alias("left")
    )


def time_to_next_trip(lb: Logbook) -> DataFrame:
    """Per port and day, how many stays were that long or longer, how many ended, and the share that goes on beyond it.

    Open stays count among those in port as long as they have lasted, so vessels that never left again don't
    make stays look shorter than they are.
    """
    lengths = port_stays(lb).groupBy("PortID", F.col("days").alias("day")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("left").alias("departures")
    )
    # One row per port and day: a port's rows are as many as the longest stay has days.
    longer = Window.partitionBy("PortID").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("PortID").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = lengths.withColumn("in_port", F.sum("stays").over(longer)).where("departures > 0")
    share = F.product(1 - F.col("departures") / F.col("in_port")).over(so_far)
    return known.select("PortID", "day", "in_port", "departures", share.alias("share_staying"))


def time_to_next_trip_job(spark: SparkSession, path: str) -> DataFrame:
    return time_to_next_trip(read_logbook(spark, path))


# Reference statement (DuckDB dialect) that the tests compare the job with.
TIME_TO_NEXT_TRIP_SQL = """
WITH t AS (SELECT DISTINCT * FROM trip),
stays AS (
  SELECT VesselID, TripNumber, DateEnd, (SELECT min(n.DateStart) FROM t n WHERE n.VesselID = t.VesselID AND n.DateStart >= t.DateEnd) AS left_at,
    (SELECT max(DateStart) FROM t) AS latest
  FROM t WHERE DateEnd IS NOT NULL),
lengths AS (
  SELECT p.PortID, CAST(floor(epoch(coalesce(left_at, latest) - DateEnd) / 86400) AS INT) AS day, left_at IS NOT NULL AS departed
  FROM stays s JOIN (SELECT DISTINCT VesselID, TripNumber, PortID FROM unloading WHERE PortID IS NOT NULL) p
    ON p.VesselID = s.VesselID AND p.TripNumber = s.TripNumber
  WHERE coalesce(left_at, latest) >= DateEnd),
days AS (
  SELECT PortID, day, count(*) FILTER (departed) AS departures,
    (SELECT count(*) FROM lengths o WHERE o.PortID = l.PortID AND o.day >= l.day) AS in_port
  FROM lengths l GROUP BY PortID, day)
SELECT PortID, day, in_port, departures,
  (SELECT product(1 - o.departures / o.in_port) FROM days o WHERE o.PortID = d.PortID AND o.day <= d.day) AS share_staying
FROM days d WHERE departures > 0"""
