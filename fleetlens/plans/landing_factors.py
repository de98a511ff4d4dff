"""How much of each species' catch is left when it is landed, learned from whole trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, landing_lines_by_landing, set_trips
from fleetlens.sources.logbook import Logbook, read_logbook

# Relative size below which a number counts as rounding error.
ROUNDING = 1e-9


def trip_catch_shares(lb: Logbook) -> DataFrame:
    """``landed``: a trip's landed weight per tonne caught, and ``caught``: ``(species, share)`` of its catch.

    Only trips that caught something and have a weighed landing line. A list has an entry per species at most.
    """
    per_set = catch_by_set(lb).where("Weight is not null").groupBy("FishingSetID", "FishSpecieID").agg(F.sum("Weight").alias("w"))
    per_trip = per_set.join(set_trips(lb), "FishingSetID").groupBy(*TRIP_KEY, "FishSpecieID").agg(F.sum("w").alias("w"))
    catch = per_trip.groupBy(*TRIP_KEY).agg(
        F.sum("w").alias("total"), F.collect_list(F.struct(F.col("FishSpecieID").alias("species"), "w")).alias("caught")
    )
    per_landing = landing_lines_by_landing(lb).groupBy("UnloadingID").agg(F.sum("Weight").alias("w"))
    landings = lb.unloading.select(F.col("ID").alias("UnloadingID"), *TRIP_KEY)
    landed = per_landing.join(landings, "UnloadingID").groupBy(*TRIP_KEY).agg(F.sum("w").alias("landed"))
    total = F.col("total").cast("double")
    share = F.transform("caught", lambda c: F.struct(c["species"].alias("species"), (c["w"].cast("double") / total).alias("share")))
    return catch.where("total > 0").join(landed.where("landed is not null"), TRIP_KEY).select(
        (F.col("landed").cast("double") / total).alias("landed"), share.alias("caught")
    )


def species_landing_factors(lb: Logbook) -> DataFrame:
    """Tonnes landed per tonne caught for each species: the factors >= 0 that fit the trips' landings best.

    Landings are weighed without naming species, so the factors are fitted by least squares over all trips, each trip's error
    taken per tonne caught. The trips are summed up into one number per pair of species; only these are solved
    in one place. A factor is NULL if the trips leave it open.
    """
    rows = trip_catch_shares(lb).select("landed", "caught", F.explode("caught").alias("own"))
    own, other = F.col("own.species").alias("species"), F.col("other.species").alias("other")
    pairs = rows.select("own", F.explode("caught").alias("other")).groupBy(own, other).agg(
        F.sum(F.col("own.share") * F.col("other.share")).alias("product")
    )
    sums = rows.groupBy(own).agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("own.share") * F.col("landed")).alias("landed"))
    schema = "FishSpecieID bigint, trips bigint, factor double"
    return pairs.join(sums, "species").groupBy().applyInPandas(_factors, schema)


def _factors(pairs: pd.DataFrame) -> pd.DataFrame:
    species = pairs.drop_duplicates("species").sort_values("species")
    products = pairs.pivot(index="species", columns="other", values="product").fillna(0.0).to_numpy()
    # Species are caught in very different amounts; on one scale, rounding errors are alike.
    scale = np.sqrt(np.where(products.diagonal() > 0, products.diagonal(), 1))
    products = products / scale / scale[:, None]
    fitted = non_negative_fit(products, species["landed"].to_numpy() / scale)
    factors = np.where(left_open(products, fitted), None, fitted / scale)
    return pd.DataFrame({"FishSpecieID": species["species"], "trips": species["trips"], "factor": pd.Series(factors, species.index, dtype=object)})


def non_negative_fit(products: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``x`` >= 0 that minimises ``x' products x - 2 target' x``, by the active-set method."""
    x, free = np.zeros(len(target)), np.zeros(len(target), bool)
    least = ROUNDING * max(abs(target).max(initial=0), ROUNDING)
    while True:
        slope = np.where(free, -np.inf, target - products @ x)
        if slope.max(initial=-np.inf) <= least:
            return x
        free[slope.argmax()] = True
        while True:
            best = np.zeros(len(x))
            best[free] = np.linalg.lstsq(products[np.ix_(free, free)], target[free], rcond=ROUNDING)[0]
            below = free & (best <= 0)
            if not below.any():
                break
            # Go towards the best point until the first value reaches 0, and hold that one there.
            steps = np.where(below, x / np.where(below, np.maximum(x - best, 1e-300), 1), np.inf)
            x = x + steps.min() * (best - x)
            free &= steps > steps.min()
            x[~free] = 0
        x = best


def left_open(products: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Which values of ``fitted`` could be others without a worse fit.

    Changes that keep the fit are those that ``products`` takes to 0. Such a change is possible if it lowers no value that is 0.
    """
    sizes, vectors = np.linalg.eigh(products)
    kept = vectors[:, sizes <= ROUNDING * max(sizes.max(initial=0), 1)]
    open_values = np.zeros(len(fitted), bool)
    if not kept.shape[1]:
        return open_values
    at_zero = fitted <= ROUNDING * max(fitted.max(initial=0), 1)
    for i in np.flatnonzero(abs(kept).max(axis=1) > 1e-6):
        for change in (1.0, -1.0):
            # Is there a mix of kept changes that moves value i by this much, and values at 0 by something >= 0?
            rows = np.vstack([np.hstack([kept[at_zero], -kept[at_zero], -np.eye(at_zero.sum())]),
                              np.hstack([kept[i], -kept[i], np.zeros(at_zero.sum())])])
            wanted = np.append(np.zeros(at_zero.sum()), change)
            mix = non_negative_fit(rows.T @ rows, rows.T @ wanted)
            open_values[i] |= abs(rows @ mix - wanted).max() < 1e-6
    return open_values


def species_landing_factors_job(spark: SparkSession, path: str) -> DataFrame:
    return species_landing_factors(read_logbook(spark, path))
