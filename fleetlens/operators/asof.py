"""Joining each event with what was last known, or comes next, at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(events: DataFrame, facts: DataFrame, by: str, at: str, into: str, forward: bool = False) -> DataFrame:
    """``events`` with a struct ``into``: the row of ``facts`` with the same ``by`` and the latest ``at`` not after the event's.

    With ``forward`` it is the earliest one not before the event. Of facts at the same time, the one with the largest columns,
    from left to right, counts. ``into`` is NULL where there is none, or where the event's ``by`` or ``at`` is NULL.

    Both tables are put in one order per ``by`` and read once, so no event is paired with facts that don't count. One task
    takes all rows of a ``by``: choose one with bounded rows, such as a vessel.
    """
    rows = events.select(by, at, F.lit(True).alias("_event"), F.struct("*").alias("_row")).unionByName(
        facts.where(F.col(by).isNotNull() & F.col(at).isNotNull()).select(by, at, F.lit(False).alias("_event"), F.struct("*").alias(into)),
        allowMissingColumns=True,
    )
    time = F.desc(at) if forward else F.asc(at)
    so_far = Window.partitionBy(by).orderBy(time, "_event", into).rowsBetween(Window.unboundedPreceding, 0)
    found = F.when(F.col(at).isNotNull() & F.col(by).isNotNull(), F.last(into, ignorenulls=True).over(so_far))
    return rows.withColumn(into, found).where("_event").select("_row.*", into)
