"""Caller-supplied SQL over the logbook.

The eleven tables are registered as temporary views under their own names
(``vessel``, ``trip``, ``fish_catch`` ...); the statement may use named
parameter markers (``:name``), each bound by name and usable more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.logbook import Logbook, read_logbook


def sql_over_logbook(lb: Logbook, statement: str, params: dict | None = None) -> DataFrame:
    """Run ``statement`` over the logbook's tables with optional named parameters."""
    lb.register_views()
    return lb.spark.sql(statement, args=params or None)


# The statement the job runs when none is given: landed weight per port name
# for trips departing on or after a day, that day given as a named parameter.
EXAMPLE_STATEMENT = """
SELECT p.Name AS port, count(DISTINCT u.ID) AS landings, count(d.ID) AS lines, sum(d.Weight) AS landed_weight
FROM unloading u
JOIN (SELECT DISTINCT VesselID, TripNumber, DateStart FROM trip) t
  ON t.VesselID = u.VesselID AND t.TripNumber = u.TripNumber
LEFT JOIN (SELECT DISTINCT * FROM unloading_data) d ON d.UnloadingID = u.ID
LEFT JOIN port p ON p.ID = u.PortID
WHERE t.DateStart >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY p.Name
"""
EXAMPLE_PARAMS = {"since": "2020-01-01 00:00:00"}


def sql_over_logbook_job(spark: SparkSession, path: str, statement: str = EXAMPLE_STATEMENT,
                         params: dict | None = None) -> DataFrame:
    return sql_over_logbook(read_logbook(spark, path), statement, EXAMPLE_PARAMS if params is None else params)
