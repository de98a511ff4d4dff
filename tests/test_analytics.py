"""Jobs whose answers are approximate, graph-shaped or learned: checked against
brute force on small inputs, stated error bounds and held-out accuracy."""

from __future__ import annotations

import math
import os

from conftest import duck_rows
from handmade import d, logbook
from fleetlens.plans import catch, models
from fleetlens.sources.logbook import read_logbook
from fleetlens.sources.sql import sql_over_logbook


def test_approximate_quantiles_are_within_rank_bounds(spark, odd):
    got = {r.FishSpecieID: r for r in catch.approx_catch_weight_quantiles(read_logbook(spark, odd)).collect()}
    weights: dict = {}
    for sp, w in duck_rows(odd, "SELECT FishSpecieID, CAST(Weight AS DOUBLE) FROM (SELECT DISTINCT * FROM fish_catch) "
                                "WHERE Weight IS NOT NULL"):
        weights.setdefault(sp, []).append(w)
    assert set(got) == set(weights)
    for sp, ws in weights.items():
        ws.sort()
        n = len(ws)
        assert got[sp].lines == n
        for q, value in ((0.5, got[sp].p50), (0.9, got[sp].p90), (0.99, got[sp].p99)):
            ranks = [i + 1 for i, w in enumerate(ws) if w == value]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (sp, q, value)


def _components_by_union_find(edges):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for vessel, port in edges:
        a, b = find(("v", vessel)), find(("p", port))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for vessel, _ in edges:
        groups.setdefault(find(("v", vessel)), set()).add(vessel)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_sql_over_logbook_binds_named_parameters(spark):
    lb = logbook(spark)
    out = sql_over_logbook(
        lb,
        "SELECT count(*) AS n FROM trip WHERE DateStart >= CAST(:since AS TIMESTAMP_NTZ) "
        "OR DateEnd >= CAST(:since AS TIMESTAMP_NTZ)",
        {"since": "2024-04-01 00:00:00"},
    )
    assert out.first().n == 3


def test_landed_weight_model_beats_the_mean_on_held_out_trips(spark, data_root):
    scored = models.landed_weight_model(read_logbook(spark, os.path.join(data_root, "sf0.01")))
    held = [(math.log1p(max(r.landed_weight, 0)), math.log1p(r.predicted_landed)) for r in scored.collect()]
    assert len(held) > 100
    mean = sum(y for y, _ in held) / len(held)
    sse = sum((y - p) ** 2 for y, p in held)
    sst = sum((y - mean) ** 2 for y, _ in held)
    assert 1 - sse / sst > 0.5
    flagged = scored.where("flagged").count()
    assert flagged < 0.1 * scored.count()


def test_fishing_profiles_separate_distinct_catch_mixes(spark):
    # made-up fleet: vessels 1-6 catch only species 1 (large), vessels 7-12 only species 2 (small)
    vessels = [(v, f"V{v}", True, None) for v in range(1, 13)]
    trips = [(v, 1, None, None) for v in range(1, 13)]
    zones = [(100 + v, v, 1) for v in range(1, 13)]
    sets = [(1000 + v, 100 + v, 1) for v in range(1, 13)]
    lines = []
    for v in range(1, 13):
        species, size = (1, 1) if v <= 6 else (2, 2)
        lines += [(v * 10 + i, 1000 + v, species, size, d(1 + i + v % 3), None) for i in range(3)]
    rows = {"vessel": vessels, "trip": trips, "fishing_zone": zones, "fishing_set": sets, "fish_catch": lines,
            "fish_specie": [(1, "A"), (2, "B")], "fish_size": [(1, "L"), (2, "S")]}
    got = {r.VesselID: r.cluster for r in models.vessel_fishing_profiles(logbook(spark, rows), k=2).collect()}
    assert len({got[v] for v in range(1, 7)}) == 1 and len({got[v] for v in range(7, 13)}) == 1
    assert got[1] != got[7]
    assert all(not math.isnan(x) for x in got.values())
