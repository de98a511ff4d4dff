"""Chart datasets and headline figures on the hand-made logbook and edge cases."""

from __future__ import annotations

import copy
import unicodedata

from pyspark.sql import functions as F

from handmade import ROWS, logbook


def rows_with(**changes) -> dict:
    rows = copy.deepcopy(ROWS)
    rows.update(changes)
    return rows


def test_running_sum_blocks_agree_with_a_single_window(spark):
    """The blocked running sum equals the plain window (hour blocks vs none)."""
    from fleetlens.operators.lineage import catch_lineage
    from fleetlens.operators.ordering import running_sum

    lines = catch_lineage(logbook(spark))
    order = [F.col("DepartureDate").asc_nulls_last(), F.col("FishCatchID")]
    plain = running_sum(lines, ["VesselName"], order, "Weight", "c")
    blocked = running_sum(lines, ["VesselName"], order, "Weight", "c",
                          block=F.date_trunc("hour", "DepartureDate"))
    key = ["FishCatchID", "VesselID", "TripNumber", "c"]
    assert sorted(plain.select(*key).collect()) == sorted(blocked.select(*key).collect())
