"""What differs between two stored copies of the logbook."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.lineage import TRIP_KEY
from fleetlens.schemas import TABLES
from fleetlens.session import work_dir
from fleetlens.sources.logbook import Logbook, read_logbook

# Parts that a table is compared in first. At most so many numbers of differing parts are broadcast.
PARTS = 65_536


def key_columns(table: str) -> list[str]:
    return TRIP_KEY if table == "trip" else ["ID"]


def row_key(table: str) -> Column:
    """The key as text; a trip's is its vessel, a slash and its number."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in key_columns(table)])


def _with_part(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int"))


def _sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per part, the number of its rows and sums of both ends of their hashes. Hashes pass over NULLs, so these are hashed as flags."""
    columns = rows.columns
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    hashed = _with_part(rows, keys).select("_part", row_hash.alias("h"))
    ends = F.sum(F.shiftrightunsigned("h", 24)), F.sum(F.col("h").bitwiseAND(F.lit(2**40 - 1)))
    return hashed.groupBy("_part").agg(F.struct(F.count(F.lit(1)), *ends).alias("sums"))


def differing_rows(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``change``, ``changed_columns``, ``old`` and ``new`` of every key that two tables don't hold alike.

    ``old`` and ``new`` are the distinct rows with that key, usually one. Both tables have the same columns.

    Parts of both tables are summed up first. Only rows of parts with different sums are shuffled and compared, so the cost
    of comparing follows what has changed.
    """
    first, second = _sums(earlier, keys), _sums(later, keys).withColumnRenamed("sums", "others")
    parts = first.join(second, "_part", "full").where(~F.col("sums").eqNullSafe(F.col("others"))).select("_part")
    values = [c for c in earlier.columns if c not in keys]

    def by_key(rows: DataFrame, name: str) -> DataFrame:
        changed = _with_part(rows, keys).join(F.broadcast(parts), "_part", "left_semi").select(*keys, F.struct(*values).alias("row"))
        return changed.distinct().groupBy(*keys).agg(F.array_sort(F.collect_list("row")).alias(name))

    both = by_key(earlier, "old").join(by_key(later, "new"), keys, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = [F.when(kept & ~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(values)]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*keys, change.alias("change"), F.array_compact(F.array(*differing)).alias("changed_columns"), "old", "new")


def compare_copies(earlier: Logbook, later: Logbook, out: str) -> DataFrame:
    """Every row that ``later`` has added, removed or changed; one row per table and key.

    Identical repeated rows count as one, and NULL equals only NULL. ``out/<table>.parquet`` gets the differing rows with their old
    and new values; the result names table, key, change and changed columns.
    """
    spark, found = earlier.spark, []
    for table in TABLES:
        path = f"{out}/{table}.parquet"
        rows = differing_rows(earlier[table], later[table], key_columns(table))
        rows.select(row_key(table).alias("row_key"), "*").write.parquet(path)
        found.append(spark.read.parquet(path).select(F.lit(table).alias("table_name"), "row_key", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, found)


def logbook_changes_job(spark: SparkSession, earlier: str, later: str, out: str | None = None) -> DataFrame:
    """Compare the copies of the logbook stored in two folders."""
    return compare_copies(read_logbook(spark, earlier), read_logbook(spark, later), out or work_dir(spark, "logbook-changes"))
