"""The landing forecast: weeks are complete, and it is better than taking last week's landings again."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.plans import forecast
from fleetlens.sources.logbook import read_logbook


def test_forecast_beats_repeating_last_week(spark, sf001):
    judged = forecast.scored_weeks(read_logbook(spark, sf001)).where("judged and actual is not null")
    errors = judged.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("last_week") - F.col("actual")))).first()
    assert 0 < errors[0] < 0.9 * errors[1]


def test_each_port_has_the_same_four_weeks(spark, odd):
    rows = forecast.port_landing_forecast(read_logbook(spark, odd)).collect()
    weeks = {r.week for r in rows}
    assert len(weeks) == 4 and all(w.weekday() == 0 for w in weeks) and len(rows) == 4 * len({r.PortID for r in rows})
    assert all(r.forecast >= 0 for r in rows)


def test_weekly_landings_add_up(spark, odd):
    lb = read_logbook(spark, odd)
    weeks = forecast.weekly_landings(lb)
    assert weeks.count() == weeks.select("PortID", "week").distinct().count()
    gaps = weeks.groupBy("PortID").agg((F.datediff(F.max("week"), F.min("week")) / 7 + 1 - F.count("*")).alias("gap"))
    assert gaps.where("gap <> 0").count() == 0


def test_logbook_without_landings(spark, odd):
    lb = read_logbook(spark, odd)
    assert forecast.port_landing_forecast(lb.replace(unloading=lb.unloading.limit(0))).count() == 0
    assert forecast.port_landing_forecast(lb.replace(trip=lb.trip.limit(0))).count() == 0
