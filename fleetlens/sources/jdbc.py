"""Reading logbook tables from a relational database over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller. Each table is read in parallel ranges of its key column: the bounds
are fetched with one pushed-down ``min``/``max`` query, then Spark issues one
range query per partition. Rows whose key is NULL go to the first range, so
every source row is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import KEY_COLUMN


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """``(min, max)`` of ``key`` in ``table``, computed by the database."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties
    ).first()
    return bounds["lo"], bounds["hi"]


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partitions: int = 8,
    source_name: str | None = None,
) -> DataFrame:
    """One logbook table over JDBC, split into ``partitions`` key ranges.

    ``source_name`` is the table's name in the database when it differs from
    the logbook name.
    """
    name = source_name or table
    key = KEY_COLUMN[table]
    lo, hi = key_bounds(spark, url, name, key, properties)
    if lo is None or hi is None or lo == hi or partitions <= 1:
        return spark.read.jdbc(url, name, properties=properties)
    return spark.read.jdbc(
        url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=partitions, properties=properties,
    )
