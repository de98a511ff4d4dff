"""Order-dependent operators: running sums and display blanking.

Window functions process one window partition in one task. Where a partition
key can be hot (a vessel name shared by many vessels), ``running_sum`` splits
the work into ordered blocks so that no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.functions.columns import WEIGHT_SUM


def running_sum(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
    block: Column | None = None,
    null_when: Column | None = None,
) -> DataFrame:
    """Cumulative sum of ``value`` per ``partition`` in ``order`` (a ROWS frame).

    NULL values are skipped by the sum. ``null_when`` marks rows whose result
    is NULL (they still do not break the running total).

    ``block`` must be an expression whose ascending order, NULLs last, is a
    prefix of ``order`` (for example the departure hour when ordering by
    departure). The sum is then computed as a distributed scan: a running sum
    inside each (partition, block), block totals by a partial aggregation,
    block offsets by a window over the far smaller table of block totals, and
    a join of the offsets back. A hot partition is thus spread over many tasks.
    """
    part = list(partition)
    if block is None:
        frame = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        total = F.sum(value).over(frame).cast(WEIGHT_SUM)
    else:
        df = df.withColumn("_block", block)
        local_frame = (
            Window.partitionBy(*part, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )
        df = df.withColumn("_local", F.sum(value).over(local_frame))
        keys = [*part, "_block"]
        renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
        blocks = df.groupBy(*renamed).agg(F.sum(value).alias("_block_sum"))
        offsets = blocks.select(
            *[f"_key{i}" for i in range(len(keys))],
            F.sum("_block_sum")
            .over(
                Window.partitionBy(*[f"_key{i}" for i in range(len(part))])
                .orderBy(F.col(f"_key{len(part)}").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            .alias("_offset"),
        )
        cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
        df = df.join(offsets, cond, "left").drop(*[f"_key{i}" for i in range(len(keys))])
        total = (F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))).cast(WEIGHT_SUM)
        # the frame sum is NULL while no non-NULL value has been seen
        seen = F.col("_local").isNotNull() | F.col("_offset").isNotNull()
        total = F.when(seen, total)
    result = F.col(value).isNull() if null_when is None else (F.col(value).isNull() | null_when)
    df = df.withColumn(out, F.when(~result, total))
    return df.drop("_block", "_local", "_offset")


def group_start(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """True for the first row of each ``partition`` group, and for any row
    with a NULL key (a missing key never equals the row above)."""
    first = F.row_number().over(Window.partitionBy(*partition).orderBy(*order)) == 1
    for k in partition:
        first = first | F.col(k).isNull()
    return first


def suppress_repeats(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    text_columns: Sequence[str],
    start: Column | None = None,
) -> DataFrame:
    """Blanks each text cell equal to the cell above it, except at group starts.

    Rows are ordered by ``order`` within ``partition`` groups; a new group (or a
    NULL key) resets the comparison. Each column is compared with the original
    cell above, not the blanked one, so blanking is per column. ``start`` may
    give the group-start flag when the caller already numbers the rows.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    df = df.withColumn("_start", group_start(partition, order) if start is None else start)
    blanked = [
        F.when(~F.col("_start") & F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit("")).otherwise(F.col(c)).alias(c)
        for c in text_columns
    ]
    others = [c for c in df.columns if c not in text_columns and c != "_start"]
    return df.select(*others, *blanked)


def null_safe_key(c: str) -> Column:
    """A non-NULL text key equal for equal values and for two NULLs, so that
    joins and partitionings on it treat NULL as one value."""
    return F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("NULL"))


def number_and_blank_blocked(
    df: DataFrame,
    partition: Sequence[str],
    block: Sequence[str],
    rest: Sequence[str],
    text_columns: Sequence[str],
    number_col: str = "RowInGroup",
) -> DataFrame:
    """Row numbers and repeat blanking per ``partition``, computed in blocks.

    Rows are ordered by ``block`` then ``rest`` columns, ascending with NULLs
    first. ``block`` columns should take few values per partition (for example
    a set number and a species name), so that a very large partition is split
    into many blocks, each handled by its own task:

    * inside a block, a window gives each row its local number and the cells
      of the row above;
    * per block, a partial aggregation gives its row count and its last row;
    * a window over the (few) blocks of a partition gives each block its row
      offset and the last row of the block before it, joined back on NULL-safe
      keys the rows are already partitioned by.

    The result equals numbering and blanking with one window per partition:
    ``number_col`` counts rows from 1, and a text cell equal to the cell above
    becomes '' except on a partition's first row or where a partition key is NULL.
    """
    part, blk, rst = list(partition), list(block), list(rest)
    keys = [*part, *blk]
    key_cols = [f"_key{i}" for i in range(len(keys))]
    df = df.select("*", *[null_safe_key(k).alias(kc) for k, kc in zip(keys, key_cols)])
    local = Window.partitionBy(*key_cols).orderBy(*[F.col(c).asc_nulls_first() for c in rst])
    df = df.withColumn("_local", F.row_number().over(local))
    for i, c in enumerate(text_columns):
        df = df.withColumn(f"_above{i}", F.lag(c).over(local))

    last = F.max_by(F.struct(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(text_columns)]),
                    F.struct(*[F.col(c) for c in rst]))
    blocks = df.groupBy(*key_cols).agg(
        *[F.first(b).alias(f"_bv{j}") for j, b in enumerate(blk)],
        F.count(F.lit(1)).alias("_rows"), last.alias("_last"),
    )
    across = Window.partitionBy(*key_cols[:len(part)]).orderBy(
        *[F.col(f"_bv{j}").asc_nulls_first() for j in range(len(blk))]
    )
    blocks = blocks.select(
        *[F.col(kc).alias(f"_b{kc}") for kc in key_cols],
        F.coalesce(F.sum("_rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_before"),
    )
    cond = [F.col(kc) == F.col(f"_b{kc}") for kc in key_cols]
    df = df.join(blocks, cond, "left").drop(*[f"_b{kc}" for kc in key_cols], *key_cols)

    number = F.col("_offset") + F.col("_local")
    start = number == 1
    for k in part:
        start = start | F.col(k).isNull()
    blanked = []
    for i, c in enumerate(text_columns):
        above = F.when(F.col("_local") == 1, F.col(f"_before._t{i}")).otherwise(F.col(f"_above{i}"))
        blanked.append(F.when(~start & F.col(c).eqNullSafe(above), F.lit("")).otherwise(F.col(c)).alias(c))
    helpers = {"_local", "_offset", "_before", *[f"_above{i}" for i in range(len(text_columns))]}
    others = [c for c in df.columns if c not in text_columns and c not in helpers]
    return df.select(*others, number.cast("int").alias(number_col), *blanked)
