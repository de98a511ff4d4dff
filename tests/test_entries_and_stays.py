"""As-of joins, misfiled lines, late catch and port stays on small made-up rows."""

from __future__ import annotations

import pytest

from handmade import d, logbook, ts
from fleetlens.operators.asof import join_as_of
from fleetlens.plans import entry_times, port_stays


def test_last_known_and_next_fact(spark):
    events = spark.createDataFrame([(1, 5, "a"), (1, 4, "b"), (1, 1, "c"), (2, 9, "d"), (None, 5, "e"), (1, None, "f")], "k int, t int, name string")
    facts = spark.createDataFrame([(1, 2, 20), (1, 4, 41), (1, 4, 40), (1, 8, 80), (None, 1, 0), (1, None, 7)], "k int, t int, x int")
    back = {r.name: r.fact and r.fact.x for r in join_as_of(events, facts, "k", "t", "fact").collect()}
    ahead = {r.name: r.fact and r.fact.t for r in join_as_of(events, facts, "k", "t", "fact", forward=True).collect()}
    assert back == {"a": 41, "b": 41, "c": None, "d": None, "e": None, "f": None}
    assert ahead == {"a": 8, "b": 4, "c": 2, "d": None, "e": None, "f": None}
    assert join_as_of(events, facts.limit(0), "k", "t", "fact").where("fact is null").count() == 6


def lines_of(times: dict[int, tuple[int, str | None]]) -> dict:
    """Catch lines by ID, each with its set and the time it was entered."""
    return {
        "trip": [(1, 1, ts("2024-03-01"), ts("2024-03-10")), (1, 2, ts("2024-04-01"), ts("2024-04-09")), (1, 3, ts("2024-05-01"), None), (2, 1, None, None)],
        "fishing_zone": [(10, 1, 1), (11, 1, 2), (12, 1, 9), (13, 2, 1)],
        "fishing_set": [(100, 10, 1), (101, 11, 1), (102, 12, 1), (103, 13, 1)],
        "fish_catch": [(i, s, 1, 1, d(1), at and ts(at)) for i, (s, at) in times.items()],
    }


def test_only_lines_entered_on_another_trip_are_misfiled(spark):
    times = {
        1: (100, "2024-03-05"), 2: (100, "2024-03-20"), 3: (100, "2024-04-01"), 4: (101, "2024-04-09"), 5: (101, "2024-12-01"), 6: (102, "2024-03-10"),
        7: (100, None), 8: (100, "2024-02-01"), 9: (103, "2024-03-05"), 10: (999, "2024-03-05"),
    }
    rows = lines_of(times)
    rows["fish_catch"].append(rows["fish_catch"][2])
    got = {r.ID: (r.TripNumber, r.TripUnderWay) for r in entry_times.misfiled_catch_lines(logbook(spark, rows)).collect()}
    assert got == {3: (1, 2), 5: (2, 3), 6: (9, 1)}


def test_late_catch_is_expected_as_in_earlier_months(spark):
    # Half of March's catch came a month late, so April's, entered up to April, should double. May has the same ahead.
    times = {1: (100, "2024-03-05"), 2: (100, "2024-04-20"), 3: (101, "2024-04-02"), 4: (100, "2024-02-01")}
    rows = lines_of(times)
    rows["fish_catch"] = rows["fish_catch"][:3]
    got = {str(r.month): tuple(r)[1:] for r in entry_times.catch_nowcast(logbook(spark, rows)).collect()}
    assert got == {"2024-03-01": (1, d(2), 2.0), "2024-04-01": (0, d(1), 2.0)}
    early = entry_times.catch_nowcast(logbook(spark, lines_of({4: (100, "2024-02-01")}))).collect()
    assert early == []  # its trip departs after anything was entered


def test_open_stays_count_while_they_last(spark):
    rows = {
        "trip": [(1, 1, ts("2024-01-01"), ts("2024-01-10")), (1, 2, ts("2024-01-12 23:00"), ts("2024-02-01")), (2, 1, ts("2024-01-02"), ts("2024-01-08")),
                 (3, 1, ts("2024-02-11"), ts("2024-02-12")), (4, 1, ts("2024-01-03"), ts("2024-01-05")), (4, 2, ts("2024-01-05"), None)],
        "unloading": [(1, 1, 1, 7, None), (2, 1, 1, 7, 1), (3, 1, 2, 7, None), (4, 2, 1, 7, None), (5, 3, 1, 7, None), (6, 4, 1, 7, None), (7, 4, 1, None, None)],
    }
    rows["trip"].append(rows["trip"][0])
    got = [tuple(r) for r in port_stays.time_to_next_trip(logbook(spark, rows)).orderBy("day").collect()]
    # Stays: 0 days (left), 2 days (left), 10 and 34 days (open); vessel 3 arrived after the last departure.
    assert got == [(7, 0, 4, 1, 0.75), (7, 2, 3, 1, pytest.approx(0.5))]
