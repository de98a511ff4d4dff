"""Copies and statistics of the logbook that can be given away: neither tells which vessel caught what."""

from __future__ import annotations

import hmac
import secrets

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import sum_weight_or_zero
from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, set_trips
from fleetlens.schemas import LOOKUP_TABLES
from fleetlens.session import work_dir
from fleetlens.sources.logbook import Logbook, read_logbook

LEAST_VESSELS = 3
MOST_WEEKS = 8
MIXING_STEPS = 6


def public_catch_statistics(lb: Logbook, least_vessels: int = LEAST_VESSELS) -> DataFrame:
    """Catch per month of landing, species and port, with ports of too few vessels merged into one row without a port.

    The merged row takes the ports with the fewest vessels, and one more if these have too few vessels even together. If
    there is none to add, nothing is published for that month and species.
    """
    months = distinct_trips(lb).select(*TRIP_KEY, F.trunc("DateEnd", "month").alias("month")).where("month is not null")
    landings = lb.unloading.where("PortID is not null").join(months, TRIP_KEY).select(F.col("ID").alias("UnloadingID"), "VesselID", "PortID", "month")
    per_set = catch_by_set(lb).groupBy("FishingSetID", "FishSpecieID").agg(F.sum("Weight").alias("Weight"))
    landed_at = lb["unloading_set"].distinct().join(landings, "UnloadingID")
    group = ["month", "FishSpecieID"]
    per_vessel = per_set.join(landed_at, "FishingSetID").groupBy(*group, "PortID", "VesselID").agg(F.sum("Weight").alias("Weight"))
    # One row per month, species and port from here to the choice of ports.
    vessels = per_vessel.groupBy(*group, "PortID").agg(F.count(F.lit(1)).alias("vessels"))
    few = per_vessel.join(vessels.where(F.col("vessels") < least_vessels), [*group, "PortID"], "left_semi")
    together = few.groupBy(*group).agg(F.count_distinct("VesselID").alias("together"))
    small = F.col("vessels") < least_vessels
    is_next = F.row_number().over(Window.partitionBy(*group, small).orderBy("vessels", "PortID")) == 1
    needs_next = F.coalesce(F.col("together") < least_vessels, F.lit(False))
    chosen = vessels.join(together, group, "left").select(*group, "PortID", (small | (needs_next & is_next)).alias("merged"))
    port = F.when(~F.col("merged"), F.col("PortID")).alias("PortID")
    published = per_vessel.join(chosen, [*group, "PortID"]).groupBy(*group, port).agg(
        F.count_distinct("VesselID").alias("vessels"), sum_weight_or_zero("Weight").alias("caught_weight")
    )
    return published.where(F.col("vessels") >= least_vessels)


def _mask_of(secret: bytes):
    """UDF: from a vessel's ID, ``code`` and the ``weeks`` that its times move. The secret stays out of query plans and logs."""

    @F.pandas_udf("code string, weeks int")
    def mask(names: pd.Series) -> pd.DataFrame:
        known = {n: hmac.digest(secret, n.encode(), "sha256") for n in names.dropna().unique()}
        steps = {n: d[-1] % MOST_WEEKS + 1 if d[-2] % 2 else -(d[-1] % MOST_WEEKS + 1) for n, d in known.items()}
        codes = names.map({n: d[:16].hex() for n, d in known.items()})
        return pd.DataFrame({"code": codes, "weeks": names.map(steps).astype("Int32")})

    return mask


def _shuffled_ids(secret: bytes):
    """UDF: another ID for every ID, never the same for two, in no order. Each table's IDs can go through the same one."""
    keys = np.frombuffer(hmac.digest(secret, b"ids", "sha512"), np.uint64)[:MIXING_STEPS]

    @F.pandas_udf("long")
    def shuffled(ids: pd.Series) -> pd.Series:
        given = ids.notna()
        bits = ids[given].astype("int64").to_numpy().view(np.uint64)
        left, right = bits >> np.uint64(32), bits & np.uint64(2**32 - 1)
        for key in keys:
            # Each half in turn is changed by a hash of the other one, which can be undone: so no two IDs meet.
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32))
        out = pd.Series(pd.NA, ids.index, dtype="Int64")
        out[given] = ((left << np.uint64(32)) | right).view(np.int64)
        return out

    return shuffled


def masked_logbook(lb: Logbook, secret: str | None = None) -> dict[str, DataFrame]:
    """All tables without vessel names, vessels shown as codes, all other growing IDs replaced, and times moved.

    All times of a vessel move by the same 1 to 8 weeks, earlier or later. The times of lines that reach no vessel move as their set
    decides. Tables still join, and weights and durations stay. One secret always gives the same copy;
    without one, a new secret is drawn and forgotten.
    """
    key = (secret or secrets.token_hex(32)).encode()
    mask, new_id = _mask_of(key), _shuffled_ids(key)

    def masked(vessel: str) -> Column:
        return mask(F.col(vessel).cast("string"))

    def moved(time: str, weeks: str) -> Column:
        return (F.col(time) + F.make_dt_interval(F.col(weeks) * 7)).alias(time)

    trips = lb.trip.withColumn("m", masked("VesselID"))
    vessels = lb.vessel.withColumn("m", masked("ID"))
    code = F.col("m.code").alias("VesselCode")
    per_set = set_trips(lb).select("FishingSetID", masked("VesselID")["weeks"].alias("own"))
    lines = lb.fish_catch.join(per_set, "FishingSetID", "left").withColumn(
        "weeks", F.coalesce("own", mask(F.concat(F.lit("set "), F.col("FishingSetID").cast("string")))["weeks"], F.lit(1))
    )

    def ids(*names: str) -> list[Column]:
        return [new_id(n).alias(n) for n in names]

    return {
        "vessel": vessels.select(code, "Active", moved("DeletedDate", "m.weeks")),
        "trip": trips.select(code, "TripNumber", moved("DateStart", "m.weeks"), moved("DateEnd", "m.weeks")),
        "fishing_zone": lb.fishing_zone.withColumn("m", masked("VesselID")).select(*ids("ID"), code, "TripNumber"),
        "fishing_set": lb.fishing_set.select(*ids("ID", "FishingZoneID"), "Number"),
        "fish_catch": lines.select(*ids("ID", "FishingSetID"), "FishSpecieID", "FishSizeID", "Weight", moved("LoggedAt", "weeks")),
        "unloading": lb.unloading.withColumn("m", masked("VesselID")).select(*ids("ID"), code, "TripNumber", "PortID", "PierID"),
        "unloading_data": lb.unloading_data.select(*ids("ID", "UnloadingID"), "Weight"),
    } | {name: lb[name] for name in LOOKUP_TABLES}


def logbook_masked_export(lb: Logbook, out: str, secret: str | None = None) -> DataFrame:
    """Write the masked tables to ``out/<table>.parquet`` and return the masked trips, each once."""
    for name, rows in masked_logbook(lb, secret).items():
        # Rows leave in the order of their new IDs or codes, which tells nothing of the old order.
        rows.repartitionByRange(rows.columns[0]).sortWithinPartitions(rows.columns[0]).write.parquet(f"{out}/{name}.parquet")
    return lb.spark.read.parquet(f"{out}/trip.parquet").distinct()


def logbook_masked_export_job(spark: SparkSession, path: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    return logbook_masked_export(read_logbook(spark, path), out or work_dir(spark, "masked-logbook"), secret)


def public_catch_statistics_job(spark: SparkSession, path: str) -> DataFrame:
    return public_catch_statistics(read_logbook(spark, path))


# Reference statement (DuckDB dialect) that the tests compare the job with.
PUBLIC_CATCH_STATISTICS_SQL = """
WITH lines AS (
  SELECT DISTINCT c.ID, c.FishSpecieID AS s, c.Weight, u.PortID AS p, u.VesselID AS v, date_trunc('month', t.DateEnd)::DATE AS m
  FROM fish_catch c JOIN (SELECT DISTINCT * FROM unloading_set) x ON x.FishingSetID = c.FishingSetID
  JOIN unloading u ON u.ID = x.UnloadingID
  JOIN (SELECT DISTINCT * FROM trip) t ON t.VesselID = u.VesselID AND t.TripNumber = u.TripNumber
  WHERE u.PortID IS NOT NULL AND t.DateEnd IS NOT NULL),
ports AS (SELECT m, s, p, count(DISTINCT v) AS n FROM lines GROUP BY m, s, p),
placed AS (SELECT *, row_number() OVER (PARTITION BY m, s ORDER BY n, p) AS place FROM ports),
runs AS (
  SELECT a.m, a.s, a.place, (SELECT count(DISTINCT v) FROM lines l JOIN placed b ON b.m = l.m AND b.s = l.s AND b.p = l.p
    WHERE l.m = a.m AND l.s = a.s AND b.place <= a.place) AS together
  FROM placed a),
small AS (SELECT m, s, max(place) AS upto FROM placed WHERE n < 3 GROUP BY m, s),
cut AS (
  SELECT small.m, small.s, (SELECT min(place) FROM runs r WHERE r.m = small.m AND r.s = small.s AND r.place >= upto AND together >= 3) AS cut
  FROM small)
SELECT l.m AS month, l.s AS FishSpecieID, CASE WHEN place <= cut THEN NULL ELSE l.p END AS PortID,
  count(DISTINCT v) AS vessels, coalesce(sum(Weight), 0) AS caught_weight
FROM lines l JOIN placed USING (m, s, p) LEFT JOIN small USING (m, s) LEFT JOIN cut USING (m, s)
WHERE small.upto IS NULL OR cut IS NOT NULL
GROUP BY 1, 2, 3"""
