"""Nested trip records, the curated copy of the logbook, the catch-rate index and days at sea, on hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from handmade import ROWS, d, logbook, ts
from fleetlens.plans import catch, curation, records, stock, trips
from fleetlens.sources.logbook import read_logbook


def test_trip_records_hold_every_line_once(spark, tmp_path):
    rows = {**ROWS, "fish_catch": ROWS["fish_catch"] + [ROWS["fish_catch"][0]]}
    got = {(r.VesselID, r.TripNumber): r for r in records.trip_records(logbook(spark, rows)).collect()}
    first = got[1, 1]
    assert [(s.ID, s.Number, [c.ID for c in s.catches]) for s in first.sets] == [(100, 1, [1, 2, 3, 4]), (101, 2, [5])]
    assert first.sets[0].catches[2].asDict() == {"ID": 3, "Specie": "Skipjack", "Size": "Small", "Weight": d(15)}
    assert [(u.ID, u.Port, u.Pier, [x.ID for x in u.lines]) for u in first.landings] == [(1, "North", "P1", [1, 2])]
    assert [(u.ID, u.Pier, len(u.lines)) for u in got[2, 1].landings] == [(2, None, 1), (4, "P1", 0)]
    assert got[6, 1].VesselName is None and got[6, 1].sets == got[6, 1].landings == []


def test_curated_logbook_has_no_orphans(spark, tmp_path):
    # zone 13's trip is gone, and with it set 104 and catch line 10; line 11 never had a set
    rows = {**ROWS, "trip": [t for t in ROWS["trip"] if t[0] != 3] + [ROWS["trip"][0]]}
    out = str(tmp_path / "built")
    got = {r.table_name: tuple(r)[1:] for r in curation.build_curated_logbook(logbook(spark, rows), out).collect()}
    assert got["trip"] == (6, 1, 0, 5) and got["fishing_zone"] == (4, 0, 1, 3) and got["fishing_set"] == (5, 0, 1, 4)
    assert got["fish_catch"] == (11, 0, 2, 9) and got["unloading"] == (4, 0, 1, 3) and got["unloading_data"] == (4, 0, 1, 3)
    failed = {r.ID: r.failed for r in spark.read.parquet(f"{out}/quarantine/fish_catch.parquet").collect()}
    assert failed == {10: ["fishing_set"], 11: ["fishing_set", "fish_specie"]}
    again = curation.build_curated_logbook(read_logbook(spark, f"{out}/curated"), str(tmp_path / "again"))
    assert all(r.rejected_rows == r.repeated_rows == 0 for r in again.collect())


def test_catch_index_equals_least_squares(spark):
    # made-up rates: vessel 4 fished alone in 2023, so nothing links that year to the first
    rates = {(1, 2020): 2.0, (1, 2021): 3.0, (2, 2020): 5.0, (2, 2021): 4.0, (2, 2022): 9.0, (3, 2022): 1.0, (4, 2023): 7.0}
    rows = {name: [] for name in ROWS}
    for i, ((vessel, year), rate) in enumerate(rates.items()):
        rows["trip"].append((vessel, year, ts(f"{year}-05-01"), None))
        rows["fishing_zone"].append((i, vessel, year))
        rows["fishing_set"] += [(2 * i, i, 1), (2 * i + 1, i, 2)]
        rows["fish_catch"].append((i, 2 * i, 1, 1, d(2 * rate), None))
    got = {r.year: (r.vessels, r.catch_index) for r in stock.standardised_catch_index(logbook(spark, rows)).collect()}
    design = np.array([[v == k for k in (1, 2, 3)] + [y == k for k in (2021, 2022)] for v, y in rates if v != 4], float)
    effects = np.linalg.lstsq(design, np.log([r for (v, _), r in rates.items() if v != 4]), rcond=None)[0]
    assert got[2020] == (2, 1.0) and got[2023] == (1, None)
    assert got[2021][1] == pytest.approx(math.exp(effects[3])) and got[2022][1] == pytest.approx(math.exp(effects[4]))


def test_shared_days_at_sea_count_once(spark):
    periods = [("2024-01-30 10:00", "2024-02-02 01:00"), ("2024-02-02 05:00", "2024-02-03 05:00"), ("2024-02-01 00:00", "2024-02-02 00:00"),
               ("2024-05-02 00:00", "2024-05-01 00:00"), ("2024-06-01 00:00", None), ("2024-12-01 00:00", "2024-12-31 23:00")]
    rows = {"trip": [(1, n, ts(a), b and ts(b)) for n, (a, b) in enumerate(periods)]}
    got = {str(r.month): r.days_at_sea for r in trips.vessel_season_calendar(logbook(spark, rows)).collect()}
    assert got == {"2024-01-01": 2, "2024-02-01": 3, "2024-12-01": 31}


def test_species_pairs_count_each_set_once(spark):
    lines = [(1, 1, 5, 1), (2, 1, 3, 1), (3, 1, 3, 1), (4, 2, 3, 1), (5, 2, 5, 1), (6, 2, 9, 1), (7, 3, 9, 1), (8, 3, None, 1)]
    rows = {"fish_catch": [(*line, None, None) for line in lines]}
    assert {tuple(r) for r in catch.species_cooccurrence(logbook(spark, rows)).collect()} == {(3, 5, 2), (3, 9, 1), (5, 9, 1)}
