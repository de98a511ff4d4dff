"""Mixing the documents of several sources to target weights by weighted fair queueing.

Each source's documents are put in a fixed random order. A document's virtual finish time is its
source's running total of words, divided by the source's target. All sources' documents stand in one
queue in order of that time, so every source is served in proportion to its target at any moment. A source
whose target exceeds its size stands in the queue again, up to a set number of times.

The queue is cut where the words served reach the budget. It is sorted in narrow ranges of time: the ranges'
totals show which of them the budget ends in, and only that one is gone through document by document.
The document that runs over the budget is taken if at least half of it lies within.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import column, free_name
from fleetlens.operators.ordering import running_sum
from fleetlens.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
BUDGET = 1.5
MOST_REPEATS = 2
CYCLING_WEIGHTS = (3.0, 1.0, 2.0)
# A source's random order is cut into 2**12 slices, and one unit of virtual time into as many ranges.
ORDER_BITS = 12
# Repeated rows that are numbered at a time.
NUMBERS_AT_ONCE = 100_000


def cycling_weight(rank: Column) -> Column:
    """Weight 3, 1 or 2 by a source's rank among all sources, starting over after three."""
    return F.element_at(F.array(*[F.lit(w) for w in CYCLING_WEIGHTS]), (rank - 1) % len(CYCLING_WEIGHTS) + 1)


def source_targets(
    sizes: DataFrame, budget: float = BUDGET, most_repeats: int = MOST_REPEATS, weight=cycling_weight
) -> DataFrame:
    """``(source, source_rank, source_size, target)`` from ``(source, size)`` rows, one row per source.

    The sources share ``budget`` times all sizes by weight. No target exceeds ``most_repeats`` times its
    source's size; what is over goes to the other sources by weight. ``weight`` gives a source's
    weight from its rank in code-point order, NULL last. The windows below see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = totals.withColumn("source_rank", F.row_number().over(by_name)).select(
        "*", weight(F.col("source_rank")).alias("weight"), (F.col("source_size") * most_repeats).alias("cap")
    )
    # Sources fill up in the order of cap / weight. Each row's level is the words per unit of weight if
    # exactly the sources before it are full; the first level that its own source can hold is the right one.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_rank")
    before, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    used, past = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("cap", "weight"))
    level = (F.sum("source_size").over(everyone) * budget - used) / (F.sum("weight").over(everyone) - past)
    levels = shares.withColumn("level", level).withColumn("place", F.row_number().over(filling))
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct("place", "level"))
    target = F.least(F.col("cap").cast("double"), F.min(fits).over(everyone)["level"] * F.col("weight"))
    return levels.select("source", "source_rank", "source_size", target.alias("target"))


def mix_plan(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", budget: float = BUDGET,
    most_repeats: int = MOST_REPEATS, weight=cycling_weight,
) -> DataFrame:
    """How often the mix takes each row of ``docs``, and when.

    Columns: ``key``, ``order`` (hash of the row), ``number`` (from 1, among ``rows`` equal ones), ``size`` (words; a NULL text
    has none), ``source_size``, ``target``, ``times`` (virtual finish time of each copy taken) and ``copies``. Further
    arguments are those of ``source_targets``. Texts without words are taken once. Equal rows are counted before anything is
    shuffled and numbered afterwards, so they spread over all tasks as other rows do.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        column(key).alias("key"), column(source).alias("source"), row_hash(docs).alias("order"),
        F.coalesce(F.regexp_count(column(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    alike = sized.groupBy("order", "key", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    words = alike.select("source", (F.col("size") * F.col("rows")).alias("size"))
    targets = source_targets(words, budget, most_repeats, weight).withColumnRenamed("source", "name")
    first = F.explode(F.sequence(F.lit(1).cast("long"), "rows", F.lit(NUMBERS_AT_ONCE).cast("long"))).alias("first")
    last = F.least(F.col("first") + NUMBERS_AT_ONCE - 1, "rows")
    numbered = (
        alike.join(targets, F.col("source").eqNullSafe(F.col("name"))).select("*", first)
        .select("*", F.explode(F.sequence("first", last)).alias("number")).drop("name", "source", "first")
        .withColumn("place", F.xxhash64("order", "number"))
    )
    shuffled = [F.col(c) for c in ("place", "order", "number")]
    served = running_sum(numbered, ["source_rank"], shuffled, "size", "served", F.shiftright("place", 64 - ORDER_BITS))
    rounds = F.array(*[F.lit(n) for n in range(most_repeats)])
    finish = F.transform(
        rounds, lambda n: F.try_divide((n * F.col("source_size") + F.col("served").cast("long")).cast("double"), "target")
    )
    queue = served.withColumn("times", finish).checkpoint()
    end = _end_of_mix(queue, budget * (words.agg(F.sum("size")).first()[0] or 0))
    taken = F.filter("times", lambda t: F.coalesce(F.struct(t, "place", "number") < end, F.lit(False)))
    once = F.array(F.coalesce(F.element_at("times", 1), F.lit(0.0)))
    return queue.withColumn("times", F.when(F.col("size") > 0, taken).otherwise(once)).select(
        "key", "order", "number", "rows", "size", "source_size", "target", "times", F.size("times").alias("copies")
    )


def _end_of_mix(queue: DataFrame, words: float) -> Column:
    """``(time, place, number)`` of the first copy in the queue that a budget of ``words`` leaves out."""
    copies = queue.where("size > 0").select("place", "number", "size", F.explode("times").alias("time"))
    copies = copies.withColumn("range", F.floor(F.col("time") * 2**ORDER_BITS))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = copies.groupBy("range").agg(F.sum("size").alias("held"))
    ahead = totals.select("range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("ahead"))
    found = ahead.where(F.col("ahead") < words).orderBy(F.desc("range")).first()
    if found is None:
        return _position(0.0, 0, 0)
    before = Window.orderBy("time", "place", "number").rowsBetween(Window.unboundedPreceding, -1)
    middle = found.ahead + F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    left_out = copies.where(F.col("range") == found.range).withColumn("middle", middle).where(F.col("middle") > words)
    first = left_out.orderBy("time", "place", "number").first()
    return _position(first.time, first.place, first.number) if first else _position((found.range + 1) / 2**ORDER_BITS, -(2**63), 0)


def _position(time: float, place: int, number: int) -> Column:
    return F.struct(F.lit(time).cast("double"), F.lit(place).cast("long"), F.lit(number).cast("long"))


def row_hash(docs: DataFrame) -> Column:
    """A hash of all columns that tells a NULL from a value."""
    return F.xxhash64(*[part for c in docs.columns for part in (column(c), column(c).isNull())])


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **shares) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as planned, in order of virtual finish time.

    The columns are those of ``docs``. Rows are sorted across the whole result, so any leading part of it
    has the target proportions. Texts without words are taken once.
    """
    order, times, same = (free_name(docs, c) for c in ("order", "times", "same"))
    plan = mix_plan(docs, text, source, key, **shares).where("copies > 0")
    plan = plan.select(F.col("order").alias(order), F.col("key").alias(same), "rows", F.explode("times").alias(times))
    marked = docs.withColumn(order, row_hash(docs))

    def taken(rows: DataFrame, copies: DataFrame) -> DataFrame:
        copies = copies.withColumnRenamed(order, f"_{order}")
        both = (F.col(order) == F.col(f"_{order}")) & column(key).eqNullSafe(F.col(same))
        return rows.join(copies, both).select(*[column(c) for c in docs.columns], order, times)

    # Equal rows can stand for each other: one of them is repeated as often as all are taken.
    repeated = plan.where("rows > 1")
    one_each = marked.join(repeated.select(order), order, "left_semi").dropDuplicates([order, key])
    mixed = taken(marked, plan.where("rows = 1")).union(taken(one_each, repeated))
    return mixed.orderBy(times, order).select(*[column(c) for c in docs.columns])


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, with its source's size and target."""
    plan = mix_plan(spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
