"""Trip analytics: physical catch and landings per trip, time at sea, gaps,
overlaps, running catch, ranks and vessel profiles.

A trip is a distinct ``(VesselID, TripNumber)``; repeated trip rows are
identical copies. Each catch or landing line counts once per ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.functions.columns import WEIGHT_SUM, sum_weight_or_zero
from fleetlens.operators.lineage import (
    TRIP_KEY,
    catch_by_set,
    distinct_trips,
    landing_lines_by_landing,
    lookup,
    set_trips,
)
from fleetlens.operators.ordering import running_sum
from fleetlens.sources.logbook import Logbook, read_logbook

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours (double), exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end).cast("double") / MICROS_PER_HOUR


def trip_catch(lb: Logbook) -> DataFrame:
    """Per trip key named by a zone: distinct catch lines and their weight sum
    (NULL when no weight). Lines are reduced per set before the zone join."""
    per_set = catch_by_set(lb).groupBy("FishingSetID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Weight").alias("w")
    )
    return per_set.join(set_trips(lb), "FishingSetID").groupBy(*TRIP_KEY).agg(
        F.sum("lines").alias("catch_lines"), F.sum("w").alias("caught")
    )


def trip_landings(lb: Logbook) -> DataFrame:
    """Per trip key named by a landing: distinct landing lines and their weight sum."""
    per_landing = landing_lines_by_landing(lb).groupBy("UnloadingID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Weight").alias("w")
    )
    landings = lb.unloading.select(F.col("ID").alias("UnloadingID"), *TRIP_KEY)
    return per_landing.join(landings, "UnloadingID").groupBy(*TRIP_KEY).agg(
        F.sum("lines").alias("landing_lines"), F.sum("w").alias("landed")
    )


def trip_catch_landed(lb: Logbook) -> DataFrame:
    """Physical caught and landed weight per trip, each line counted once."""
    trips = distinct_trips(lb).select(*TRIP_KEY)
    rows = trips.join(trip_catch(lb), TRIP_KEY, "left").join(trip_landings(lb), TRIP_KEY, "left")
    caught = F.coalesce("caught", F.lit(0)).cast(WEIGHT_SUM)
    landed = F.coalesce("landed", F.lit(0)).cast(WEIGHT_SUM)
    return rows.select(
        *TRIP_KEY,
        F.coalesce("catch_lines", F.lit(0)).cast("long").alias("catch_lines"),
        caught.alias("caught_weight"),
        F.coalesce("landing_lines", F.lit(0)).cast("long").alias("landing_lines"),
        landed.alias("landed_weight"),
        F.try_divide(caught.cast("double"), F.when(landed != 0, landed.cast("double"))).alias("caught_to_landed"),
    )


def trip_durations(lb: Logbook) -> DataFrame:
    """Hours at sea per trip; negative when arrival precedes departure."""
    return distinct_trips(lb).select(*TRIP_KEY, hours_between("DateStart", "DateEnd").alias("hours_at_sea"))


def trips_without_catch(lb: Logbook) -> DataFrame:
    """Trips no catch line reaches through a zone and a set."""
    reached = lb.fish_catch.select("FishingSetID").distinct().join(set_trips(lb), "FishingSetID").select(*TRIP_KEY)
    return distinct_trips(lb).join(reached, TRIP_KEY, "left_anti").select(*TRIP_KEY, "DateStart", "DateEnd")


def trips_without_landing(lb: Logbook) -> DataFrame:
    """Finished trips that no landing names."""
    return (
        distinct_trips(lb).where(F.col("DateEnd").isNotNull())
        .join(lb.unloading.select(*TRIP_KEY), TRIP_KEY, "left_anti")
        .select(*TRIP_KEY, "DateStart", "DateEnd")
    )


def trip_number_gaps(lb: Logbook) -> DataFrame:
    """Missing numbers in each vessel's trip sequence 1..max.

    Only the gaps are expanded: each present number contributes the range
    between its predecessor and itself, so the work follows the output size.
    """
    numbers = lb.trip.where(F.col("TripNumber") >= 1).select(*TRIP_KEY).distinct()
    prev = F.lag("TripNumber").over(Window.partitionBy("VesselID").orderBy("TripNumber"))
    gaps = numbers.select(
        "VesselID", (F.coalesce(prev, F.lit(0)) + 1).alias("lo"), (F.col("TripNumber") - 1).alias("hi")
    ).where(F.col("lo") <= F.col("hi"))
    return gaps.select("VesselID", F.explode(F.sequence("lo", "hi")).alias("MissingTripNumber"))


def overlapping_trips(lb: Logbook) -> DataFrame:
    """Pairs of trips of one vessel whose periods at sea overlap.

    Each trip is listed under every calendar day it spans, and trips are only
    paired with trips of the same vessel on the same day; a pair is kept on the
    day its overlap begins, so it is found once. No vessel-wide pairing.
    """
    trips = distinct_trips(lb).where(
        F.col("DateStart").isNotNull() & F.col("DateEnd").isNotNull() & (F.col("DateStart") <= F.col("DateEnd"))
    )
    days = trips.select(
        *TRIP_KEY, "DateStart", "DateEnd",
        F.explode(F.sequence(F.to_date("DateStart"), F.to_date("DateEnd"))).alias("day"),
    )
    a = days.select(*[F.col(c).alias(f"a_{c}") for c in ["VesselID", "TripNumber", "DateStart", "DateEnd", "day"]])
    b = days.select(*[F.col(c).alias(f"b_{c}") for c in ["VesselID", "TripNumber", "DateStart", "DateEnd", "day"]])
    begin = F.greatest("a_DateStart", "b_DateStart")
    end = F.least("a_DateEnd", "b_DateEnd")
    pairs = a.join(
        b,
        (F.col("a_VesselID") == F.col("b_VesselID")) & (F.col("a_day") == F.col("b_day"))
        & (F.col("a_TripNumber") < F.col("b_TripNumber")),
    ).where(
        (F.col("a_DateStart") < F.col("b_DateEnd")) & (F.col("b_DateStart") < F.col("a_DateEnd"))
        & (F.col("a_day") == F.to_date(begin))
    )
    return pairs.select(
        F.col("a_VesselID").alias("VesselID"), F.col("a_TripNumber").alias("TripNumberA"),
        F.col("b_TripNumber").alias("TripNumberB"), hours_between(begin, end).alias("overlap_hours"),
    )


def daily_vessels_at_sea(lb: Logbook) -> DataFrame:
    """Distinct vessels at sea per calendar day (both dates known, in order)."""
    trips = lb.trip.where(
        F.col("DateStart").isNotNull() & F.col("DateEnd").isNotNull() & (F.col("DateStart") <= F.col("DateEnd"))
    )
    days = trips.select("VesselID", F.explode(F.sequence(F.to_date("DateStart"), F.to_date("DateEnd"))).alias("day"))
    return days.groupBy("day").agg(F.count_distinct("VesselID").alias("vessels"))


def vessel_season_calendar(lb: Logbook) -> DataFrame:
    """Days at sea per vessel and month, each day counted once however many trips cover it.

    A trip gives one row per month it touches, with a bit set for each of its days there. Joining
    the bits of all trips counts shared days once, without a row per day.
    """
    start, end = F.to_date("DateStart"), F.to_date("DateEnd")
    months = lb.trip.where("DateStart <= DateEnd").select(
        "VesselID", start.alias("first"), end.alias("last"),
        F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    days = F.expr("shiftleft(2L, day(least(last, last_day(month)))) - shiftleft(1L, day(greatest(first, month)))")
    return months.groupBy("VesselID", "month").agg(F.bit_count(F.bit_or(days)).cast("long").alias("days_at_sea"))


def _trip_catch_totals(lb: Logbook) -> DataFrame:
    trips = distinct_trips(lb).select(*TRIP_KEY, "DateStart")
    return trips.join(trip_catch(lb), TRIP_KEY, "left").select(
        *TRIP_KEY, "DateStart", F.coalesce("caught", F.lit(0)).cast(WEIGHT_SUM).alias("trip_catch")
    )


def vessel_trip_running_catch(lb: Logbook) -> DataFrame:
    """Each trip's catch and the vessel's running catch in departure order.

    One window per vessel: its trips are bounded by the days it has been in service.
    """
    totals = _trip_catch_totals(lb)
    order = [F.col("DateStart").asc_nulls_last(), F.col("TripNumber").asc()]
    out = running_sum(totals, ["VesselID"], order, "trip_catch", "running_catch")
    return out.select(*TRIP_KEY, "DateStart", "trip_catch", "running_catch")


def trip_rank_by_catch(lb: Logbook) -> DataFrame:
    """Rank of each trip within its vessel by caught weight (ties share a rank)."""
    totals = _trip_catch_totals(lb)
    rank = F.rank().over(Window.partitionBy("VesselID").orderBy(F.col("trip_catch").desc()))
    return totals.select(*TRIP_KEY, "trip_catch", rank.cast("int").alias("catch_rank"))


def vessel_last_trip(lb: Logbook) -> DataFrame:
    """Each vessel's latest departure (ties: greater trip number) and whether it is at sea."""
    latest = lb.trip.where(F.col("DateStart").isNotNull()).groupBy("VesselID").agg(
        F.max_by(F.struct("TripNumber", "DateStart", "DateEnd"), F.struct("DateStart", "TripNumber")).alias("t")
    )
    return latest.select(
        "VesselID", "t.TripNumber", "t.DateStart", "t.DateEnd", F.col("t.DateEnd").isNull().alias("at_sea")
    )


def vessel_activity_summary(lb: Logbook) -> DataFrame:
    """One profile row per vessel: trips, first and last departure, caught and landed weight."""
    trips = lb.trip.groupBy("VesselID").agg(
        F.count_distinct("TripNumber").alias("trips"),
        F.min("DateStart").alias("first_departure"),
        F.max("DateStart").alias("last_departure"),
    )
    per_set = catch_by_set(lb).groupBy("FishingSetID").agg(F.sum("Weight").alias("w"))
    caught = per_set.join(set_trips(lb), "FishingSetID").groupBy("VesselID").agg(F.sum("w").alias("caught"))
    per_landing = landing_lines_by_landing(lb).groupBy("UnloadingID").agg(F.sum("Weight").alias("w"))
    landed = (
        per_landing.join(lb.unloading.select(F.col("ID").alias("UnloadingID"), "VesselID"), "UnloadingID")
        .groupBy("VesselID").agg(F.sum("w").alias("landed"))
    )
    return (
        lookup(lb.vessel, "VesselID", "Name")
        .join(trips, "VesselID", "left")
        .join(caught, "VesselID", "left")
        .join(landed, "VesselID", "left")
        .select(
            "VesselID", "Name", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
            "first_departure", "last_departure",
            F.coalesce("caught", F.lit(0)).cast(WEIGHT_SUM).alias("caught_weight"),
            F.coalesce("landed", F.lit(0)).cast(WEIGHT_SUM).alias("landed_weight"),
        )
    )


def fleet_weekly_summary(lb: Logbook) -> DataFrame:
    """Trips, vessels and caught weight per week of departure (weeks start on Monday)."""
    trips = distinct_trips(lb).where(F.col("DateStart").isNotNull()).select(
        *TRIP_KEY, F.to_date(F.date_trunc("week", "DateStart")).alias("week_start")
    )
    per_trip = trips.join(trip_catch(lb), TRIP_KEY, "left")
    return per_trip.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("VesselID").alias("vessels"),
        sum_weight_or_zero("caught").alias("caught_weight"),
    )


# ---------------------------------------------------------------------------
# jobs over a logbook folder


def _job(fn):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return fn(read_logbook(spark, path))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


trip_catch_landed_job = _job(trip_catch_landed)
trip_durations_job = _job(trip_durations)
trips_without_catch_job = _job(trips_without_catch)
trips_without_landing_job = _job(trips_without_landing)
trip_number_gaps_job = _job(trip_number_gaps)
overlapping_trips_job = _job(overlapping_trips)
daily_vessels_at_sea_job = _job(daily_vessels_at_sea)
vessel_season_calendar_job = _job(vessel_season_calendar)
vessel_trip_running_catch_job = _job(vessel_trip_running_catch)
trip_rank_by_catch_job = _job(trip_rank_by_catch)
vessel_last_trip_job = _job(vessel_last_trip)
vessel_activity_summary_job = _job(vessel_activity_summary)
fleet_weekly_summary_job = _job(fleet_weekly_summary)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) that the tests compare the jobs with.

_T = "t AS (SELECT DISTINCT * FROM trip)"
_TRIP_CATCH = """tc AS (
  SELECT fz.VesselID, fz.TripNumber, count(*) AS catch_lines, sum(c.Weight) AS caught
  FROM (SELECT DISTINCT * FROM fish_catch) c JOIN fishing_set fs ON fs.ID = c.FishingSetID
  JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID GROUP BY 1, 2)"""
_TRIP_LANDED = """tl AS (
  SELECT u.VesselID, u.TripNumber, count(*) AS landing_lines, sum(d.Weight) AS landed
  FROM (SELECT DISTINCT * FROM unloading_data) d JOIN unloading u ON u.ID = d.UnloadingID GROUP BY 1, 2)"""
_HOURS = "(epoch_us({end}) - epoch_us({start})) / 3600000000.0"

TRIP_CATCH_LANDED_SQL = f"""
WITH {_T}, {_TRIP_CATCH}, {_TRIP_LANDED}
SELECT t.VesselID, t.TripNumber, coalesce(tc.catch_lines, 0) AS catch_lines, coalesce(tc.caught, 0) AS caught_weight,
       coalesce(tl.landing_lines, 0) AS landing_lines, coalesce(tl.landed, 0) AS landed_weight,
       CASE WHEN coalesce(tl.landed, 0) = 0 THEN NULL
            ELSE CAST(coalesce(tc.caught, 0) AS DOUBLE) / CAST(tl.landed AS DOUBLE) END AS caught_to_landed
FROM t LEFT JOIN tc USING (VesselID, TripNumber) LEFT JOIN tl USING (VesselID, TripNumber)"""

TRIP_DURATIONS_SQL = f"""
WITH {_T}
SELECT VesselID, TripNumber, {_HOURS.format(start="DateStart", end="DateEnd")} AS hours_at_sea FROM t"""

TRIPS_WITHOUT_CATCH_SQL = f"""
WITH {_T}
SELECT VesselID, TripNumber, DateStart, DateEnd FROM t
WHERE NOT EXISTS (
  SELECT 1 FROM fish_catch c JOIN fishing_set fs ON fs.ID = c.FishingSetID
  JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID
  WHERE fz.VesselID = t.VesselID AND fz.TripNumber = t.TripNumber)"""

TRIPS_WITHOUT_LANDING_SQL = f"""
WITH {_T}
SELECT VesselID, TripNumber, DateStart, DateEnd FROM t
WHERE DateEnd IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM unloading u WHERE u.VesselID = t.VesselID AND u.TripNumber = t.TripNumber)"""

TRIP_NUMBER_GAPS_SQL = """
WITH m AS (SELECT VesselID, max(TripNumber) AS hi FROM trip GROUP BY 1),
n AS (SELECT VesselID, CAST(unnest(range(1, hi + 1)) AS INTEGER) AS MissingTripNumber FROM m WHERE hi >= 1)
SELECT VesselID, MissingTripNumber FROM n
WHERE NOT EXISTS (SELECT 1 FROM trip t WHERE t.VesselID = n.VesselID AND t.TripNumber = n.MissingTripNumber)"""

OVERLAPPING_TRIPS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trip WHERE DateStart IS NOT NULL AND DateEnd IS NOT NULL AND DateStart <= DateEnd)
SELECT a.VesselID, a.TripNumber AS TripNumberA, b.TripNumber AS TripNumberB,
       {_HOURS.format(start="greatest(a.DateStart, b.DateStart)", end="least(a.DateEnd, b.DateEnd)")} AS overlap_hours
FROM t a JOIN t b ON a.VesselID = b.VesselID AND a.TripNumber < b.TripNumber
WHERE a.DateStart < b.DateEnd AND b.DateStart < a.DateEnd"""

DAILY_VESSELS_AT_SEA_SQL = """
WITH t AS (SELECT * FROM trip WHERE DateStart IS NOT NULL AND DateEnd IS NOT NULL AND DateStart <= DateEnd),
d AS (SELECT VesselID, CAST(unnest(generate_series(CAST(DateStart AS DATE), CAST(DateEnd AS DATE), INTERVAL 1 DAY))
                            AS DATE) AS day FROM t)
SELECT day, count(DISTINCT VesselID) AS vessels FROM d GROUP BY 1"""

VESSEL_SEASON_CALENDAR_SQL = """
WITH d AS (
  SELECT DISTINCT VesselID, CAST(unnest(generate_series(CAST(DateStart AS DATE), CAST(DateEnd AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM trip WHERE DateStart <= DateEnd)
SELECT VesselID, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days_at_sea FROM d GROUP BY 1, 2"""

_TRIP_TOTALS = f"""
WITH {_T}, {_TRIP_CATCH}, x AS (
  SELECT t.VesselID, t.TripNumber, t.DateStart, CAST(coalesce(tc.caught, 0) AS DECIMAL(38,3)) AS trip_catch
  FROM t LEFT JOIN tc USING (VesselID, TripNumber))"""

VESSEL_TRIP_RUNNING_CATCH_SQL = _TRIP_TOTALS + """
SELECT VesselID, TripNumber, DateStart, trip_catch,
       sum(trip_catch) OVER (PARTITION BY VesselID ORDER BY DateStart ASC NULLS LAST, TripNumber
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_catch
FROM x"""

TRIP_RANK_BY_CATCH_SQL = _TRIP_TOTALS + """
SELECT VesselID, TripNumber, trip_catch,
       CAST(rank() OVER (PARTITION BY VesselID ORDER BY trip_catch DESC) AS INTEGER) AS catch_rank
FROM x"""

VESSEL_LAST_TRIP_SQL = """
SELECT VesselID, TripNumber, DateStart, DateEnd, DateEnd IS NULL AS at_sea FROM (
  SELECT *, row_number() OVER (PARTITION BY VesselID ORDER BY DateStart DESC, TripNumber DESC) AS rn
  FROM trip WHERE DateStart IS NOT NULL) WHERE rn = 1"""

VESSEL_ACTIVITY_SUMMARY_SQL = """
WITH tr AS (SELECT VesselID, count(DISTINCT TripNumber) AS trips, min(DateStart) AS f, max(DateStart) AS l
            FROM trip GROUP BY 1),
ca AS (SELECT fz.VesselID, sum(c.Weight) AS w FROM (SELECT DISTINCT * FROM fish_catch) c
       JOIN fishing_set fs ON fs.ID = c.FishingSetID JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID GROUP BY 1),
la AS (SELECT u.VesselID, sum(d.Weight) AS w FROM (SELECT DISTINCT * FROM unloading_data) d
       JOIN unloading u ON u.ID = d.UnloadingID GROUP BY 1)
SELECT v.ID AS VesselID, v.Name, coalesce(tr.trips, 0) AS trips, tr.f AS first_departure, tr.l AS last_departure,
       coalesce(ca.w, 0) AS caught_weight, coalesce(la.w, 0) AS landed_weight
FROM vessel v LEFT JOIN tr ON tr.VesselID = v.ID LEFT JOIN ca ON ca.VesselID = v.ID LEFT JOIN la ON la.VesselID = v.ID"""

FLEET_WEEKLY_SUMMARY_SQL = f"""
WITH {_T}, {_TRIP_CATCH}
SELECT CAST(date_trunc('week', t.DateStart) AS DATE) AS week_start, count(*) AS trips,
       count(DISTINCT t.VesselID) AS vessels, coalesce(sum(tc.caught), 0) AS caught_weight
FROM t LEFT JOIN tc USING (VesselID, TripNumber)
WHERE t.DateStart IS NOT NULL GROUP BY 1"""
