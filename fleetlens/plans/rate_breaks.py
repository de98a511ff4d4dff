"""Months in which a species' catch rate moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, set_trips
from fleetlens.sources.logbook import Logbook, read_logbook

LEAST_MONTHS = 6
# Price of a further run, in variances times the logarithm of the series' length.
BREAK_PRICE = 3


def monthly_catch_rates(lb: Logbook) -> DataFrame:
    """``log_rate`` per species and month of departure: weight caught per set of the whole fleet, where it is positive."""
    trips = distinct_trips(lb).select(*TRIP_KEY, F.trunc("DateStart", "month").alias("month")).where("month is not null")
    sets = set_trips(lb).join(trips, TRIP_KEY).select("FishingSetID", "month")
    effort = sets.groupBy("month").agg(F.count(F.lit(1)).alias("sets"))
    per_set = catch_by_set(lb).groupBy("FishingSetID", "FishSpecieID").agg(F.sum("Weight").alias("w"))
    caught = per_set.join(sets, "FishingSetID").groupBy("FishSpecieID", "month").agg(F.sum("w").alias("w"))
    rate = F.log(F.col("w").cast("double") / F.col("sets"))
    return caught.where("w > 0").join(effort, "month").select("FishSpecieID", "month", rate.alias("log_rate"))


def run_starts(values: np.ndarray, least: int = LEAST_MONTHS, price: float = BREAK_PRICE) -> list[int]:
    """Where the runs begin that split ``values`` best.

    The split has the least sum of squared deviations from the runs' means plus a price per run, which rises with the noise between
    neighbours. It is found from the best splits of all shorter series, so none is missed.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    price = price * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    # Deviations are sums of small numbers once the overall mean is taken off.
    centred = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (centred, centred**2))
    best, runs, start_of = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        costs = best[starts] + price + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        equal = costs <= costs.min() + 1e-12 * (1 + squares[-1])
        chosen = starts[equal][np.argmin(runs[starts[equal]])]
        best[end], runs[end], start_of[end] = costs[chosen], runs[chosen] + 1, chosen
    found, end = [], n
    while end:
        end = start_of[end]
        found.append(int(end))
    return found[::-1]


def catch_rate_breaks(lb: Logbook) -> DataFrame:
    """Runs of months over which a species' catch rate kept one level; a new run begins where it shifted for good.

    A species' series has one value per month, so each is split in one task however many lines there are.
    """
    schema = "FishSpecieID bigint, first_month date, last_month date, months bigint, mean_rate double"
    return monthly_catch_rates(lb).groupBy("FishSpecieID").applyInPandas(_runs, schema)


def _runs(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    values, months = series["log_rate"].to_numpy(), series["month"].to_numpy()
    starts = run_starts(values)
    rows = [
        (series["FishSpecieID"].iloc[0], months[a], months[b - 1], b - a, float(np.exp(values[a:b].mean())))
        for a, b in zip(starts, [*starts[1:], len(values)])
    ]
    return pd.DataFrame(rows, columns=["FishSpecieID", "first_month", "last_month", "months", "mean_rate"])


def catch_rate_breaks_job(spark: SparkSession, path: str) -> DataFrame:
    return catch_rate_breaks(read_logbook(spark, path))
