"""Overdue alerts: any order of arrival gives the same ones, and a stopped stream goes on where it was."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_rows
from fleetlens.sources.logbook import read_logbook
from fleetlens.streaming import overdue


def hours(*values: int) -> np.ndarray:
    return np.array(values, np.int64) * 3_600_000_000


def test_silence_counts_only_at_sea():
    none = hours()
    signs, trips = overdue.silences(hours(0), np.array([4]), none, hours(120, 241))
    assert (signs // 3_600_000_000).tolist() == [120, 241] and trips.tolist() == [4, 4]
    assert len(overdue.silences(hours(0), np.array([4]), hours(10), hours(9))[0]) == 0
    # Arrival and next departure at the same time: the vessel is at sea.
    assert overdue.silences(hours(0, 10, 10), np.array([4, 5, 6]), hours(10), none)[1].tolist() == [6]
    assert len(overdue.silences(none, none, hours(3), hours(5))[0]) == 0


@pytest.mark.parametrize("backwards", [False, True])
def test_alerts_in_any_order_and_after_a_stop(spark, odd, tmp_path, backwards):
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    parts = []
    for table, count in (("trip", 3), ("fish_catch", 4)):
        rows = pq.read_table(f"{odd}/{table}.parquet")
        size = -(-rows.num_rows // count)
        parts += [(f"{source}/{table}-{n}.parquet", rows.slice(n * size, size)) for n in range(count)]
    parts = parts[::-1] if backwards else parts
    known = read_logbook(spark, odd)
    for upto in (3, 7):
        for path, rows in parts[:upto]:
            if not os.path.exists(path):
                pq.write_table(rows, path)
        got = overdue.overdue_vessels(spark, str(source), out, known, files_per_batch=1)
    assert_same_rows(got.collect(), duck_rows(odd, overdue.OVERDUE_VESSELS_SQL), got.columns)
    raised = overdue.raised_alerts(spark, out)
    assert raised.count() == raised.select("VesselID", "last_sign").distinct().count()
    assert got.join(raised, ["VesselID", "last_sign"], "left_anti").count() == 0
    again = overdue.overdue_vessels(spark, str(source), out, known)
    assert again.count() == got.count() and overdue.raised_alerts(spark, out).count() == raised.count()
