"""Learned models over the logbook, trained and applied with Spark ML.

* ``landed_weight_model`` predicts a finished trip's landed weight from its
  catch composition and its vessel's history, and flags trips whose landings
  stray far from the prediction.
* ``vessel_fishing_profiles`` clusters vessels by the species and size mix of
  their catch.

Features are built with DataFrame aggregations and windows; the learners are
the distributed Spark ML estimators, so training data never leaves the
executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, set_trips
from fleetlens.plans.trips import hours_between, trip_catch_landed
from fleetlens.sources.logbook import Logbook, read_logbook

TRIP_FEATURES = [
    "caught", "catch_lines", "species", "top_species_share", "hours_at_sea",
    "prev_trips", "prev_ratio", "prev_landed",
]


def trip_features(lb: Logbook) -> DataFrame:
    """One row per finished trip with landing lines: catch composition, time at
    sea and the vessel's history over its earlier finished trips."""
    totals = trip_catch_landed(lb).where(F.col("landing_lines") > 0)
    trips = distinct_trips(lb).where(F.col("DateEnd").isNotNull() & F.col("DateStart").isNotNull())
    per_species = (
        catch_by_set(lb).groupBy("FishingSetID", "FishSpecieID").agg(F.sum("Weight").alias("w"))
        .join(set_trips(lb), "FishingSetID")
        .groupBy(*TRIP_KEY, "FishSpecieID").agg(F.sum("w").alias("w"))
    )
    mix = per_species.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("species"), F.max("w").alias("top_w"), F.sum("w").alias("all_w")
    )
    rows = (
        trips.select(*TRIP_KEY, "DateStart", hours_between("DateStart", "DateEnd").alias("hours_at_sea"))
        .join(totals, TRIP_KEY)
        .join(mix, TRIP_KEY, "left")
        .withColumn("caught", F.col("caught_weight").cast("double"))
        .withColumn("label", F.col("landed_weight").cast("double"))
        .withColumn("ratio", F.try_divide(F.col("label"), F.when(F.col("caught") > 0, F.col("caught"))))
    )
    history = Window.partitionBy("VesselID").orderBy("DateStart", "TripNumber").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return rows.select(
        *TRIP_KEY, "caught_weight", "landed_weight", "label", "caught",
        F.col("catch_lines").cast("double").alias("catch_lines"),
        F.coalesce(F.col("species"), F.lit(0)).cast("double").alias("species"),
        F.coalesce(F.try_divide(F.col("top_w").cast("double"), F.col("all_w").cast("double")), F.lit(0.0))
        .alias("top_species_share"),
        F.coalesce("hours_at_sea", F.lit(0.0)).alias("hours_at_sea"),
        F.count(F.lit(1)).over(history).cast("double").alias("prev_trips"),
        F.coalesce(F.avg("ratio").over(history), F.lit(0.0)).alias("prev_ratio"),
        F.coalesce(F.avg("label").over(history), F.lit(0.0)).alias("prev_landed"),
    )


def landed_weight_model(lb: Logbook, seed: int = 7, flag_sigmas: float = 3.0, folds: int = 3) -> DataFrame:
    """Predict every trip's landed weight with a gradient-boosted regressor that hasn't seen the trip.

    Trips are dealt to ``folds`` by a hash of their key, and each fold is scored by a model of the others, so an
    odd landing can't hide by having been learned. The logarithm of the weight is learned, so that a few landings
    with misplaced decimals don't rule the fit. A trip is flagged when that logarithm
    differs from the prediction by more than ``flag_sigmas`` root mean squared errors.

    Columns: VesselID, TripNumber, caught_weight, landed_weight,
    predicted_landed, residual, fold, flagged.
    """
    from fleetlens.session import checkpoint_root

    checkpoint_root(lb.spark)
    # the learner passes over its input many times: cut the feature lineage once
    data = trip_features(lb).withColumn("log_label", F.log1p(F.greatest("label", F.lit(0.0)))).withColumn("fold", F.pmod(F.xxhash64(*TRIP_KEY), F.lit(folds)).cast("int")).checkpoint()
    assembler = VectorAssembler(inputCols=TRIP_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="log_label", maxIter=25, maxDepth=4, seed=seed)
    learner = Pipeline(stages=[assembler, gbt])
    parts = [learner.fit(data.where(F.col("fold") != k)).transform(data.where(F.col("fold") == k)) for k in range(folds)]
    scored = reduce(DataFrame.unionByName, parts)
    rmse = RegressionEvaluator(labelCol="log_label", predictionCol="prediction", metricName="rmse").evaluate(scored)
    predicted, off = F.expm1("prediction"), F.abs(F.col("log_label") - F.col("prediction"))
    return scored.select(
        *TRIP_KEY, "caught_weight", "landed_weight", predicted.alias("predicted_landed"),
        (F.col("label") - predicted).alias("residual"), "fold", (off > F.lit(flag_sigmas * rmse)).alias("flagged"),
    )


def _shares(per_vessel: DataFrame, key: str, prefix: str, known: DataFrame) -> tuple[DataFrame, list[str]]:
    """Pivot per-vessel weights by ``key`` into share columns: one for each ID of the lookup table
    ``known`` that occurs, and one for all other IDs together."""
    listed = known.select(F.col("ID").alias(key), F.lit(True).alias("listed"))
    one = F.when(F.col("listed"), F.col(key)).otherwise(F.lit(-1)).alias(key)
    per_vessel = per_vessel.join(listed, key, "left").groupBy("VesselID", one).agg(F.sum("w").alias("w"))
    values = sorted(r[0] for r in per_vessel.select(key).distinct().collect())
    wide = per_vessel.groupBy("VesselID").pivot(key, values).agg(F.first("w")).na.fill(0.0)
    total = sum((F.col(f"`{v}`") for v in values), F.lit(0.0))
    names = [f"{prefix}_{v}" for v in values]
    cols = [F.try_divide(F.col(f"`{v}`"), total).alias(n) for v, n in zip(values, names)]
    return wide.select("VesselID", total.alias("catch_weight"), *cols), names


def vessel_mix(lb: Logbook) -> tuple[DataFrame, list[str]]:
    """Per vessel, the share of its positive caught weight in each species and
    in each size class present in the data."""
    per_set = (
        catch_by_set(lb).where(F.col("Weight") > 0)
        .select("FishingSetID", "FishSpecieID", F.coalesce(F.col("FishSizeID"), F.lit(-1)).alias("FishSizeID"),
                "Weight")
        .join(set_trips(lb).select("FishingSetID", "VesselID"), "FishingSetID")
    )
    by_species = per_set.groupBy("VesselID", "FishSpecieID").agg(F.sum("Weight").cast("double").alias("w"))
    by_size = per_set.groupBy("VesselID", "FishSizeID").agg(F.sum("Weight").cast("double").alias("w"))
    species, species_cols = _shares(by_species, "FishSpecieID", "species", lb.fish_specie)
    sizes, size_cols = _shares(by_size, "FishSizeID", "size", lb.fish_size)
    mix = species.join(sizes.drop("catch_weight"), "VesselID").na.fill(0.0)
    return mix, species_cols + size_cols


def vessel_fishing_profiles(lb: Logbook, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster vessels by their (species, size) catch mix with k-means.

    Columns: VesselID, cluster, catch_weight, distance (to the cluster centre,
    in standardised units).
    """
    from fleetlens.session import checkpoint_root

    checkpoint_root(lb.spark)
    shares, cols = vessel_mix(lb)
    shares = shares.checkpoint()
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(shares)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(shares)
    # distance to the assigned centre with array expressions (no Python per row)
    centre_table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    features = vector_to_array("features")
    centre = F.element_at(centre_table, F.col("cluster") + 1)
    squares = F.zip_with(features, centre, lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    return out.select(
        "VesselID", F.col("cluster").cast("int").alias("cluster"), "catch_weight", distance.alias("distance"),
    )


def landed_weight_model_job(spark: SparkSession, path: str) -> DataFrame:
    return landed_weight_model(read_logbook(spark, path))


def vessel_fishing_profiles_job(spark: SparkSession, path: str) -> DataFrame:
    return vessel_fishing_profiles(read_logbook(spark, path))
