"""Catch rates as a sign of the stock, corrected for which vessels fished."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, set_trips
from fleetlens.sources.logbook import Logbook, read_logbook


def catch_rates(lb: Logbook) -> DataFrame:
    """``log_rate`` per species, vessel and departure year: weight caught in a set of the vessel, on average over all its sets.

    Only positive rates are kept.
    """
    trips = distinct_trips(lb).where("DateStart is not null").select(*TRIP_KEY, F.year("DateStart").alias("year"))
    sets = set_trips(lb).join(trips, TRIP_KEY).select("FishingSetID", "VesselID", "year")
    effort = sets.groupBy("VesselID", "year").agg(F.count(F.lit(1)).alias("sets"))
    per_set = catch_by_set(lb).groupBy("FishingSetID", "FishSpecieID").agg(F.sum("Weight").alias("w"))
    caught = per_set.join(sets, "FishingSetID").groupBy("FishSpecieID", "VesselID", "year").agg(F.sum("w").alias("w"))
    rate = F.log(F.col("w").cast("double") / F.col("sets"))
    return caught.where("w > 0").join(effort, ["VesselID", "year"]).select("FishSpecieID", "VesselID", "year", rate.alias("log_rate"))


def standardised_catch_index(lb: Logbook) -> DataFrame:
    """Yearly catch-rate index per species: 1 in its first year, NULL where no vessels link a year to the first.

    The logarithm of a rate is fitted as a vessel effect plus a year effect by least squares. Taking each vessel's mean from its
    rates removes the vessel effects, so what is left to solve per species has one unknown per year. Its
    coefficients are sums over vessels and come from ordinary aggregations.
    """
    seen = F.collect_list(F.struct("year", "log_rate"))
    vessels = catch_rates(lb).groupBy("FishSpecieID", "VesselID").agg(seen.alias("seen"), F.avg("log_rate").alias("mean"))
    rows = vessels.select("FishSpecieID", "mean", "seen", F.explode("seen").alias("at"))
    years = rows.groupBy("FishSpecieID", F.col("at.year").alias("year")).agg(
        F.count(F.lit(1)).alias("vessels"), F.sum(F.col("at.log_rate") - F.col("mean")).alias("excess")
    )
    shared = rows.select(
        "FishSpecieID", F.col("at.year").alias("year"), (1 / F.size("seen")).alias("share"), F.explode("seen.year").alias("other")
    ).groupBy("FishSpecieID", "year", "other").agg(F.sum("share").alias("share"))
    schema = "FishSpecieID bigint, year int, vessels bigint, catch_index double"
    return years.join(shared, ["FishSpecieID", "year"]).groupBy("FishSpecieID").applyInPandas(_year_effects, schema)


def _year_effects(rows: pd.DataFrame) -> pd.DataFrame:
    """Solve one species: a row for each two years that a vessel was seen in."""
    years = rows.drop_duplicates("year").sort_values("year").reset_index(drop=True)
    share = rows.pivot(index="year", columns="other", values="share").fillna(0.0).to_numpy()
    linked = np.arange(len(years)) == 0
    for _ in range(len(years)):
        linked = linked | (share[linked] > 0).any(axis=0)
    index = np.where(linked, 1.0, np.nan)
    unknown = np.flatnonzero(linked)[1:]
    if len(unknown):
        system = np.diag(years["vessels"].to_numpy(float)) - share
        index[unknown] = np.exp(np.linalg.solve(system[np.ix_(unknown, unknown)], years["excess"].to_numpy()[unknown]))
    known = [None if np.isnan(i) else i for i in index]
    return years[["FishSpecieID", "year", "vessels"]].assign(catch_index=pd.Series(known, dtype=object))


def standardised_catch_index_job(spark: SparkSession, path: str) -> DataFrame:
    return standardised_catch_index(read_logbook(spark, path))
