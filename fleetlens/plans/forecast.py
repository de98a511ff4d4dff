"""Weekly landings per port, and what to expect in the coming weeks.

All ports share one linear model, which weighs a port's recent landings, those of the same week a year before, and the
catch still aboard its vessels.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_trips, landing_lines_by_landing, lookup, set_trips
from fleetlens.session import checkpoint_root
from fleetlens.sources.logbook import Logbook, read_logbook

WEEKS_AHEAD = 4
# The latest weeks, on which the model is judged instead of fitted.
JUDGED_WEEKS = 26
SIGNS = ["last_week", "last_month", "last_quarter", "usual", "year_before", "aboard"]


def weekly_landings(lb: Logbook) -> DataFrame:
    """``(PortID, week, landed)`` by the Monday of the trip's arrival; weeks without landings are 0.

    Each port begins with its first landing. All end with the last full week before the logbook's latest arrival.
    """
    trips = distinct_trips(lb).where("DateEnd is not null").select(*TRIP_KEY, F.trunc("DateEnd", "week").alias("week"))
    weights = landing_lines_by_landing(lb).groupBy("UnloadingID").agg(F.sum("Weight").cast("double").alias("w"))
    landings = lb.unloading.where("PortID is not null").select(F.col("ID").alias("UnloadingID"), *TRIP_KEY, "PortID")
    landed = landings.join(weights, "UnloadingID").join(trips, TRIP_KEY).groupBy("PortID", "week").agg(F.sum("w").alias("w"))
    last = F.date_sub(F.lit(trips.agg(F.max("week")).first()[0]).cast("date"), 7)
    begun = landed.groupBy("PortID").agg(F.min("week").alias("first")).where(F.col("first") <= last)
    weeks = begun.select("PortID", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week"))
    return weeks.join(landed, ["PortID", "week"], "left").select("PortID", "week", F.coalesce("w", F.lit(0.0)).alias("landed"))


def catch_aboard(lb: Logbook, weeks: int = WEEKS_AHEAD) -> DataFrame:
    """``(PortID, week, aboard)``: catch of the last ``weeks`` weeks on trips not over by the end of the week.

    It counts for the port where the vessel lands most often.
    """
    ports = lb.unloading.where("PortID is not null").groupBy("VesselID", "PortID").agg(F.count(F.lit(1)).alias("n"))
    home = ports.groupBy("VesselID").agg(F.max_by("PortID", F.struct("n", "PortID")).alias("PortID"))
    trips = distinct_trips(lb).select(*TRIP_KEY, F.trunc("DateEnd", "week").alias("ended"))
    logged = F.trunc("LoggedAt", "week").alias("logged")
    caught = catch_by_set(lb).where("LoggedAt is not null").groupBy("FishingSetID", logged).agg(F.sum("Weight").alias("w"))
    per_trip = caught.join(set_trips(lb), "FishingSetID").groupBy(*TRIP_KEY, "logged").agg(F.sum("w").cast("double").alias("w"))
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("later")
    held = per_trip.join(trips, TRIP_KEY).select("VesselID", "ended", "w", "logged", later)
    held = held.withColumn("week", F.date_add("logged", F.col("later") * 7)).where("ended is null or ended > week")
    return held.join(home, "VesselID").groupBy("PortID", "week").agg(F.sum("w").alias("aboard"))


def forecast_rows(lb: Logbook, weeks_ahead: int = WEEKS_AHEAD) -> DataFrame:
    """For each port and week, and each week ahead of it: the model's signs, and what was landed then (NULL: yet to come).

    ``usual`` is the port's weekly mean of the year up to then. The windows hold one row per week of a port.
    """
    by_week = Window.partitionBy("PortID").orderBy("week")

    def mean(weeks: int):
        return F.avg("landed").over(by_week.rowsBetween(1 - weeks, 0))

    ahead = F.array(*[
        F.struct(F.lead("landed", n).over(by_week).alias("actual"), F.lag("landed", 52 - n).over(by_week).alias("year_before"))
        for n in range(1, weeks_ahead + 1)
    ])
    known = weekly_landings(lb).join(catch_aboard(lb), ["PortID", "week"], "left")
    signs = known.select(
        "PortID", "week", mean(52).alias("usual"), F.col("landed").alias("last_week"), mean(4).alias("last_month"),
        mean(13).alias("last_quarter"), F.coalesce("aboard", F.lit(0.0)).alias("aboard"), ahead.alias("ahead"),
    )
    rows = signs.select("*", F.posexplode("ahead").alias("place", "then"))
    return rows.select(
        "PortID", "week", (F.col("place") + 1).alias("weeks_ahead"), "usual", "last_week", "last_month", "last_quarter", "aboard",
        F.coalesce("then.year_before", "usual").alias("year_before"), "then.actual",
    )


def scored_weeks(lb: Logbook, weeks_ahead: int = WEEKS_AHEAD, judged_weeks: int = JUDGED_WEEKS) -> DataFrame:
    """``forecast_rows`` with the model's ``forecast``, and ``judged`` where the model wasn't fitted on the row.

    With too little history to learn from, the forecast is the usual weight.
    """
    checkpoint_root(lb.spark)
    last = F.max("week").over(Window.partitionBy("PortID"))
    judged = F.date_add("week", 7 * (judged_weeks + weeks_ahead)) > last
    rows = forecast_rows(lb, weeks_ahead).withColumn("judged", judged).checkpoint()
    learned = rows.where("not judged and actual is not null")
    if learned.isEmpty():
        return rows.withColumn("forecast", F.col("usual"))
    assembler = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    # No constant term: a port without any sign of activity is expected to land nothing.
    learner = LinearRegression(featuresCol="signs", labelCol="actual", predictionCol="landed", fitIntercept=False, regParam=0.1)
    scored = learner.fit(assembler.transform(learned)).transform(assembler.transform(rows))
    return scored.select(*rows.columns, F.greatest("landed", F.lit(0.0)).alias("forecast"))


def port_landing_forecast(lb: Logbook) -> DataFrame:
    """Weight expected at each port in each of the four weeks after the last full one.

    ``typical_error`` is the mean absolute error of forecasts as far ahead over the last half year, none of which the model
    was fitted on; NULL for a port without such weeks.
    """
    scored = scored_weeks(lb)
    missed = F.when(F.col("judged"), F.abs(F.col("forecast") - F.col("actual")))
    latest = scored.groupBy("PortID", "weeks_ahead").agg(
        F.max("week").alias("week"), F.max_by("forecast", "week").alias("forecast"), F.avg(missed).alias("typical_error")
    )
    return latest.join(lookup(lb.port, "PortID", "port_name"), "PortID", "left").select(
        "PortID", "port_name", F.date_add("week", F.col("weeks_ahead") * 7).alias("week"), "weeks_ahead", "forecast", "typical_error"
    )


def port_landing_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    """Landed weight to expect per port in the coming four weeks."""
    return port_landing_forecast(read_logbook(spark, path))
