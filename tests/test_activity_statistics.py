"""Spells of work, turns to other species and catch statistics with subtotals, on small made-up rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from conftest import assert_same_rows, duck_rows
from handmade import d, logbook, ts
from fleetlens.plans import activity, statistics
from fleetlens.sources.logbook import read_logbook


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize(
    "job, sql", [(activity.fishing_bouts, activity.FISHING_BOUTS_SQL), (statistics.catch_cube, statistics.CATCH_CUBE_SQL)]
)
def test_jobs_equal_reference_statements(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    got = job(read_logbook(spark, path))
    assert_same_rows(got.collect(), duck_rows(path, sql), got.columns)


def made_up(lines: list[tuple]) -> dict:
    """Catch lines of three trips; set 105 has no number, set 106 no zone."""
    return {
        "trip": [(1, 1, ts("2024-03-01"), ts("2024-03-10")), (1, 2, None, None)],
        "fishing_zone": [(10, 1, 1), (11, 1, 2), (12, 2, 1)],
        "fishing_set": [(100, 10, 2), (101, 10, 1), (102, 10, 3), (103, 11, 1), (104, 12, 1), (105, 10, None), (106, 99, 1)],
        "fish_catch": lines,
        "unloading": [(1, 1, 1, 7, None), (2, 1, 2, None, None)],
        "unloading_set": [(100, 1), (100, 1), (103, 2), (104, 99)],
    }


def test_more_than_half_a_day_of_quiet_ends_a_bout(spark):
    times = ["2024-03-01 00:00", "2024-03-01 12:00", "2024-03-02 00:01", "2024-03-02 00:01", None]
    lines = [(i, 100 + i % 2, 1, 1, d(i), t and ts(t)) for i, t in enumerate(times)]
    lines += [lines[0], (20, 104, 1, 1, None, ts("2024-03-01 05:00")), (21, 106, 1, 1, d(1), ts("2024-03-01"))]
    got = {(r.VesselID, r.FirstEntry, r.LastEntry, r.Lines, r.Weight) for r in activity.fishing_bouts(logbook(spark, made_up(lines))).collect()}
    at = [t and ts(t) for t in times]
    assert got == {(1, at[0], at[1], 2, d(1)), (1, at[2], at[2], 2, d(5)), (2, ts("2024-03-01 05:00"), ts("2024-03-01 05:00"), 1, None)}


def test_targets_follow_the_order_of_sets(spark):
    lines = [
        (1, 100, 4, 1, d(5), None), (2, 100, 3, 1, d(5), None), (3, 100, 2, 1, d(4), None), (4, 101, 8, 1, d(1), None), (5, 102, 3, 1, d(1), None),
        (6, 105, 8, 1, d(2), None), (7, 103, 1, 1, None, None), (8, 104, 2, 1, d(1), None), (9, 106, 2, 1, d(1), None),
    ]
    got = {(r.VesselID, r.TripNumber): r.targets for r in activity.trip_targets(logbook(spark, made_up(lines))).collect()}
    assert got == {(1, 1): [8, 3, 8], (2, 1): [2]}


def test_sequences_equal_counting_all_orders(spark, sf001):
    lb = read_logbook(spark, sf001)
    trips = [r.targets for r in activity.trip_targets(lb).collect()]
    counts = Counter(order for t in trips for order in {o for n in (1, 2, 3) for o in combinations(t, n)})
    got = {tuple(r.Species): r.Trips for r in activity.target_species_sequences(lb, 0.02, 3).collect()}
    assert got == {order: n for order, n in counts.items() if n >= 0.02 * len(trips)} and max(map(len, got)) > 1


def test_subtotals_add_up_and_missing_values_stay_apart(spark):
    lines = [(1, 100, 1, 1, d(5), None), (1, 100, 1, 1, d(5), None), (2, 103, 1, None, d(2), None), (3, 104, 2, 1, None, None), (4, 999, 2, 1, d(1), None)]
    rows = statistics.catch_cube(logbook(spark, made_up(lines))).collect()
    totals = Counter()
    for r in rows:
        totals[r.Level] += r.Lines
    assert len(totals) == 16 and set(totals.values()) == {4}
    assert {(r.PortID, r.Lines, r.Weight) for r in rows if r.Level == "PortID"} == {(7, 1, d(5)), (None, 3, d(3))}
    assert [(r.Lines, r.Weight) for r in rows if r.Level == ""] == [(4, d(8))]


def test_empty_tables(spark):
    lb = logbook(spark, {name: [] for name in made_up([])})
    assert activity.fishing_bouts(lb).count() == activity.target_species_sequences(lb).count() == 0
    assert [(r.Level, r.Lines) for r in statistics.catch_cube(lb).collect()] in ([], [("", None)])
