"""Landing factors and catch-rate breaks against exhaustive search."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from conftest import duck_rows
from handmade import d, logbook, ts
from fleetlens.plans import landing_factors, rate_breaks
from fleetlens.sources.logbook import read_logbook

TRIPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM fish_catch), u AS (SELECT DISTINCT * FROM unloading_data),
caught AS (SELECT z.VesselID v, z.TripNumber t, c.FishSpecieID s, sum(c.Weight)::DOUBLE w FROM c JOIN fishing_set f ON f.ID = c.FishingSetID
  JOIN fishing_zone z ON z.ID = f.FishingZoneID WHERE c.Weight IS NOT NULL GROUP BY ALL),
landed AS (SELECT VesselID v, TripNumber t, sum(Weight)::DOUBLE landed FROM u JOIN unloading l ON l.ID = u.UnloadingID GROUP BY ALL)
SELECT v || '/' || t, s, w, landed FROM caught JOIN landed USING (v, t) WHERE landed IS NOT NULL"""


def test_factors_fit_best(spark, odd):
    trips: dict[str, tuple[dict, float]] = {}
    for trip, species, weight, landed in duck_rows(odd, TRIPS_SQL):
        trips.setdefault(trip, ({}, landed))[0][species] = weight
    trips = {t: (caught, landed) for t, (caught, landed) in trips.items() if sum(caught.values()) > 0}
    species = sorted({s for caught, _ in trips.values() for s in caught})
    shares = np.array([[caught.get(s, 0) / sum(caught.values()) for s in species] for caught, _ in trips.values()])
    landed = np.array([w / sum(caught.values()) for caught, w in trips.values()])
    got = {r.FishSpecieID: r for r in landing_factors.species_landing_factors(read_logbook(spark, odd)).collect()}
    assert sorted(got) == species and all(got[s].trips == sum(s in caught for caught, _ in trips.values()) for s in species)
    factors = np.array([got[s].factor for s in species], float)
    # At the best point no factor can move without the error growing: the slope is 0, or positive where the factor is 0.
    slope = shares.T @ (shares @ factors - landed)
    assert factors.min() >= 0 and slope.min() > -1e-6 and abs(slope[factors > 0]).max() < 1e-6


def factors_of(spark, trips: list[tuple[dict[int, float | None], float | None]]) -> dict:
    rows: dict[str, list] = {name: [] for name in ("fishing_zone", "fishing_set", "fish_catch", "unloading", "unloading_data")}
    for n, (caught, landed) in enumerate(trips):
        rows["fishing_zone"].append((n, 1, n))
        rows["fishing_set"].append((n, n, 1))
        rows["fish_catch"] += [(100 * n + s, n, s, 1, d(w), None) for s, w in caught.items()]
        rows["unloading"].append((n, 1, n, 1, 1))
        rows["unloading_data"] += [(n, n, d(landed))] * 2
    return {r.FishSpecieID: (r.trips, r.factor) for r in landing_factors.species_landing_factors(logbook(spark, rows)).collect()}


def test_factors_that_trips_leave_open_are_null(spark):
    # Species 2 and 3 are always caught half and half, 4 never weighs anything, and 5 lowers what is landed.
    trips = [({1: 10}, 8), ({2: 5, 3: 5}, 6), ({1: 4, 2: 3, 3: 3, 4: 0}, 6.8), ({1: 5, 5: 5}, 3), ({6: None, 1: 1}, 0.8), ({7: 2}, None), ({8: -1}, 1)]
    got = factors_of(spark, trips)
    assert set(got) == {1, 2, 3, 4, 5} and got[2] == got[3] == (2, None) and got[4] == (1, None)
    assert got[1][0] == 4 and got[5] == (1, 0.0) and 0.7 < got[1][1] < 0.8
    twice = factors_of(spark, [(caught, landed and 2 * landed) for caught, landed in trips])
    assert twice[1][1] == pytest.approx(2 * got[1][1])


def test_pairs_held_at_zero_are_not_open():
    # Two equal columns whose best common value is 0: neither can rise, as the other can't fall below 0.
    products = np.array([[1.0, 1.0], [1.0, 1.0]])
    assert landing_factors.left_open(products, np.zeros(2)).tolist() == [False, False]
    assert landing_factors.left_open(products, np.array([1.0, 0.0])).tolist() == [True, True]


def split_by_hand(values: np.ndarray, least: int) -> list[int]:
    n, best = len(values), None
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    for runs in range(1, n // least + 1):
        for borders in itertools.combinations(range(1, n), runs - 1):
            cuts = [0, *borders, n]
            if min(b - a for a, b in zip(cuts, cuts[1:])) >= least:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, cuts[1:]))
                if best is None or cost < best[0] - 1e-9:
                    best = cost, cuts[:-1]
    return best[1]


@pytest.mark.parametrize("seed", range(25))
def test_runs_equal_the_best_of_all_splits(seed):
    random = np.random.default_rng(seed)
    length = int(random.integers(12, 27))
    values = random.normal(0, 0.3, length) + np.repeat(random.normal(0, 1, 9), 3)[:length]
    assert rate_breaks.run_starts(values) == split_by_hand(values, 6)
    assert rate_breaks.run_starts(values[:11]) == [0] and rate_breaks.run_starts(np.ones(30)) == [0]


@pytest.mark.parametrize("factor", [1, 7])
def test_a_fall_in_the_catch_rate_is_found(spark, factor):
    months = [f"{2020 + m // 12}-{m % 12 + 1:02d}" for m in range(20)]
    rows = {
        "trip": [(1, n, ts(f"{m}-03"), None) for n, m in enumerate(months)], "fishing_zone": [(n, 1, n) for n in range(20)],
        "fishing_set": [(10 * n + k, n, k) for n in range(20) for k in (0, 1)],
        "fish_catch": [(n, 10 * n, 5, 1, d(factor * (40 if n < 8 else 10) * (1 + n % 2 / 50)), None) for n in range(20)],
    }
    got = sorted(tuple(r) for r in rate_breaks.catch_rate_breaks(logbook(spark, rows)).collect())
    assert [(s, str(a), str(b), n) for s, a, b, n, _ in got] == [(5, "2020-01-01", "2020-08-01", 8), (5, "2020-09-01", "2021-08-01", 12)]
    assert got[0][4] == pytest.approx(20 * factor * math.sqrt(1.02))
