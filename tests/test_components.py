"""Connected components on chains, hubs and odd edges."""

from __future__ import annotations

from fleetlens.operators.components import connected_components


def components(spark, edges):
    table = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(table, "a", "b").collect()}


def test_long_chain_hub_and_odd_edges(spark):
    chain = [(n, n + 1) for n in range(1, 150)]
    hub = [(1000, n) for n in range(500, 600)]
    odd = [(7000, 7000), (None, 5), (6, None), (8001, 8000), (8000, 8001), (8000, 8001)]
    got = components(spark, chain + hub + odd)
    expected = dict.fromkeys(range(1, 151), 1) | dict.fromkeys([*range(500, 600), 1000], 500) | {8000: 8000, 8001: 8000}
    assert got == expected


def test_no_edges(spark):
    assert components(spark, []) == {}
