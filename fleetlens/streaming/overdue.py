"""Alerts for vessels at sea that have given no sign of life for days, while trips and catch lines stream in.

A vessel's signs of life are its departures, its arrivals and the times its catch lines were entered. The state per vessel holds all
of them, so lines and trips may arrive in any order and late: each batch looks at the vessels it has news of, and
tells after which signs they were silent at sea. Whether a silence is long enough by now depends on the latest
entry of the whole fleet, and is decided when the alerts are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.operators.lineage import set_trips
from fleetlens.operators.upsert import COMPACT_AFTER, compact, current, write_batch
from fleetlens.session import job_dir, last_written, write_new
from fleetlens.sources.logbook import Logbook, read_logbook, table_stream
from fleetlens.streaming.jobs import ROCKSDB

DAYS_SILENT = 5
DAY = 86_400_000_000  # microseconds

# Times as microseconds since 1970; departures with their trip numbers.
STATE = "starts array<long>, numbers array<long>, ends array<long>, entries array<long>"
SILENCES = "VesselID bigint, latest_entry bigint, last_signs array<long>, numbers array<long>"
_SILENCES = T.StructType([
    T.StructField("VesselID", T.LongType()), T.StructField("latest_entry", T.LongType()),
    T.StructField("last_signs", T.ArrayType(T.LongType())), T.StructField("numbers", T.ArrayType(T.LongType())),
])


def signs_of_life(trips: DataFrame, lines: DataFrame, lb: Logbook) -> DataFrame:
    """``VesselID``, ``kind`` (start, end or entry), ``at`` and ``TripNumber`` from streams of trips and catch lines.

    Lines that reach no vessel have a NULL one; their times count for the fleet's latest entry only.
    """
    number = F.col("TripNumber").cast("long").alias("TripNumber")
    vessels = set_trips(lb).select("FishingSetID", "VesselID")
    starts = trips.select("VesselID", F.lit("start").alias("kind"), F.col("DateStart").alias("at"), number)
    ends = trips.select("VesselID", F.lit("end").alias("kind"), F.col("DateEnd").alias("at"), number)
    entries = lines.select("FishingSetID", F.col("LoggedAt").alias("at")).join(vessels, "FishingSetID", "left").select(
        "VesselID", F.lit("entry").alias("kind"), "at", F.lit(None).cast("long").alias("TripNumber")
    )
    return starts.union(ends).union(entries).where("at is not null")


def silences(starts: np.ndarray, numbers: np.ndarray, ends: np.ndarray, entries: np.ndarray, days: int = DAYS_SILENT):
    """Signs after which a vessel was at sea and silent for over ``days``, and the numbers of its trips then.

    ``starts`` are in order, those at the same time by their ``numbers``; ``ends`` are in order too.
    """
    signs = np.unique(np.concatenate([starts, ends, entries]))
    silent = signs[np.append(np.diff(signs) > days * DAY, True)[: len(signs)]]
    last_start, last_end = (np.searchsorted(times, silent, "right") - 1 for times in (starts, ends))
    started = last_start >= 0
    silent, last_start, last_end = silent[started], last_start[started], last_end[started]
    at_sea = (last_end < 0) | (starts[last_start] >= np.append(ends, 0)[last_end])
    return silent[at_sea], numbers[last_start[at_sea]]


def _update(key: tuple, news: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, numbers, ends, entries = (np.array(v, np.int64) for v in (state.get if state.exists else ([], [], [], [])))
    for rows in news:
        at = rows["at"].to_numpy().astype("datetime64[us]").astype(np.int64)
        kind = rows["kind"].to_numpy()
        starts = np.concatenate([starts, at[kind == "start"]])
        numbers = np.concatenate([numbers, rows["TripNumber"][kind == "start"].to_numpy(np.int64)])
        ends, entries = np.union1d(ends, at[kind == "end"]), np.union1d(entries, at[kind == "entry"])
    departures = np.unique(np.stack([starts, numbers], axis=1), axis=0)
    starts, numbers = departures[:, 0], departures[:, 1]
    latest = int(entries[-1]) if len(entries) else None
    unknown = key[0] is None or pd.isna(key[0])
    if unknown:
        entries, found = entries[-1:], (np.empty(0, np.int64), np.empty(0, np.int64))
    else:
        found = silences(starts, numbers, ends, entries)
    state.update(tuple(v.tolist() for v in (starts, numbers, ends, entries)))
    yield pd.DataFrame({
        "VesselID": pd.Series([None if unknown else key[0]], dtype="Int64"), "latest_entry": pd.Series([latest], dtype="Int64"),
        "last_signs": [found[0].tolist()], "numbers": [found[1].tolist()],
    })


def _time(microseconds: Column) -> Column:
    seconds = (microseconds.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def overdue_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold by all that has arrived so far: vessel, last sign, when it became overdue, and its trip."""
    known = current(spark, f"{out}/silences", ["VesselID"], _SILENCES)
    latest = known.agg(F.max("latest_entry").alias("latest"))
    each = known.select("VesselID", F.explode(F.arrays_zip("last_signs", "numbers")).alias("s"))
    overdue = F.col("s.last_signs") + DAYS_SILENT * DAY
    return each.join(F.broadcast(latest), overdue <= F.col("latest")).select(
        "VesselID", _time(F.col("s.last_signs")).alias("last_sign"), _time(overdue).alias("overdue_from"),
        F.col("s.numbers").cast("int").alias("TripNumber"),
    )


def raised_alerts(spark: SparkSession, out: str) -> DataFrame | None:
    """All alerts ever raised, each once, also those that late news have made void since; None before the first batch."""
    written = list(last_written(spark, f"{out}/alerts/*").values())
    return spark.read.parquet(*written) if written else None


def overdue_vessels(spark: SparkSession, source: str, out: str, lb: Logbook | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take up all trips and catch lines in ``source`` that are new, raise alerts, and return those that hold.

    After each batch, alerts that weren't raised before are written to ``out/alerts``. State and progress lie in ``out`` too,
    so running again with the same ``out`` goes on where it stopped; a batch that is done again raises the same alerts.
    """
    lb = read_logbook(spark, source) if lb is None else lb
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    streams = [table_stream(spark, source, name, files_per_batch) for name in ("trip", "fish_catch")]
    changed = signs_of_life(*streams, lb).groupBy("VesselID").applyInPandasWithState(
        _update, SILENCES, STATE, "update", GroupStateTimeout.NoTimeout
    )

    def deliver(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{out}/silences", ["VesselID"], f"stream-{number}")
        if number % COMPACT_AFTER == COMPACT_AFTER - 1:
            compact(spark, f"{out}/silences", ["VesselID"], _SILENCES)
        folder = f"{out}/alerts/batch={number:020d}"
        before = [path for name, path in last_written(spark, f"{out}/alerts/*").items() if not name.endswith(folder.rsplit("/", 1)[1])]
        alerts = overdue_alerts(spark, out)
        if before:
            alerts = alerts.join(spark.read.parquet(*before), ["VesselID", "last_sign"], "left_anti")
        write_new(alerts, folder)

    query = changed.writeStream.outputMode("update").foreachBatch(deliver).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return overdue_alerts(spark, out)


def overdue_vessels_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return overdue_vessels(spark, path, out or job_dir(spark, "overdue_vessels", path))


# Reference statement (DuckDB dialect) that the tests compare the job with.
OVERDUE_VESSELS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trip),
signs AS (
  SELECT VesselID, DateStart AS sign FROM t UNION SELECT VesselID, DateEnd FROM t
  UNION SELECT z.VesselID, c.LoggedAt FROM fish_catch c JOIN fishing_set s ON s.ID = c.FishingSetID JOIN fishing_zone z ON z.ID = s.FishingZoneID),
silent AS (
  SELECT VesselID, sign, sign + INTERVAL 5 DAY AS overdue, lead(sign) OVER (PARTITION BY VesselID ORDER BY sign) AS next
  FROM signs WHERE sign IS NOT NULL),
known AS (
  SELECT *, (SELECT max(DateStart) FROM t WHERE t.VesselID = silent.VesselID AND DateStart <= sign) AS departed,
    (SELECT max(DateEnd) FROM t WHERE t.VesselID = silent.VesselID AND DateEnd <= sign) AS arrived
  FROM silent WHERE (next IS NULL OR next > overdue) AND overdue <= (SELECT max(LoggedAt) FROM fish_catch))
SELECT VesselID, sign AS last_sign, overdue AS overdue_from,
  (SELECT max(TripNumber) FROM t WHERE t.VesselID = known.VesselID AND DateStart = departed) AS TripNumber
FROM known WHERE departed IS NOT NULL AND (arrived IS NULL OR departed >= arrived)"""
