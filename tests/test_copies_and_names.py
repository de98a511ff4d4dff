"""Comparing copies, masking, publishing, misspelt names, loading over JDBC and the order of chart groups, on made-up rows."""

from __future__ import annotations

import itertools
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from conftest import assert_same_rows
from handmade import ROWS, d, frames, logbook, ts, write_folder
from fleetlens.plans import changes, curation, publication
from fleetlens.schemas import KEY_COLUMN, LOOKUP_TABLES, TABLES
from fleetlens.sources.logbook import read_logbook


def test_changes_between_two_copies(spark, tmp_path):
    later = {name: list(rows) for name, rows in ROWS.items()}
    later["vessel"][0] = (1, None, True, None)
    later["trip"] = [*later["trip"][1:], (9, 9, None, None), later["trip"][2]]
    later["unloading"][1] = (2, 2, 1, None, 2)  # port and pier swapped
    later["fish_catch"] = later["fish_catch"][::-1] + [later["fish_catch"][0]]
    first, second = logbook(spark), logbook(spark, later)
    got = {(r.table_name, r.row_key): (r.change, r.changed_columns) for r in changes.compare_copies(first, second, f"{tmp_path}/a").collect()}
    assert got == {
        ("vessel", "1"): ("changed", ["Name"]), ("trip", "1/1"): ("removed", []), ("trip", "9/9"): ("added", []),
        ("unloading", "2"): ("changed", ["PierID", "PortID"]),
    }
    row = spark.read.parquet(f"{tmp_path}/a/unloading.parquet").first()
    assert [(r.PortID, r.PierID) for r in (*row.old, *row.new)] == [(2, None), (None, 2)]
    back = {(r.table_name, r.row_key): r.change for r in changes.compare_copies(second, first, f"{tmp_path}/b").collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: swap[change] for k, (change, _) in got.items()}
    write_folder(spark, f"{tmp_path}/copy")
    assert changes.logbook_changes_job(spark, f"{tmp_path}/copy", f"{tmp_path}/copy", f"{tmp_path}/c").count() == 0


def test_masked_copy_joins_and_adds_up(spark, odd, tmp_path):
    given = read_logbook(spark, odd)
    trips = publication.logbook_masked_export(given, f"{tmp_path}/a", "made up for the test")
    again = publication.logbook_masked_export(given, f"{tmp_path}/b", "made up for the test")
    other = publication.logbook_masked_export(given, f"{tmp_path}/c")
    assert_same_rows(trips.collect(), again.collect())
    assert trips.count() == given.trip.distinct().count() and not trips.join(other, "VesselCode").count()
    masked = {name: spark.read.parquet(f"{tmp_path}/a/{name}.parquet") for name in TABLES}
    assert all(masked[name].count() == given[name].count() for name in TABLES)
    assert masked["vessel"].columns == ["VesselCode", "Active", "DeletedDate"]

    def caught(lines, sets, zones, vessel):
        joined = lines.join(sets.withColumnRenamed("ID", "FishingSetID"), "FishingSetID").join(zones.withColumnRenamed("ID", "FishingZoneID"), "FishingZoneID")
        sums = joined.groupBy(vessel, "TripNumber").agg(F.count(F.lit(1)), F.sum("Weight"))
        return sorted((tuple(r)[1:] for r in sums.collect()), key=str)

    tables = ("fish_catch", "fishing_set", "fishing_zone")
    assert caught(*[masked[n] for n in tables], "VesselCode") == caught(*[given[n] for n in tables], "VesselID")
    length, gap = F.col("DateEnd") - F.col("DateStart"), F.max("DateStart") - F.min("DateStart")
    lengths = [
        (sorted(str(r[0]) for r in rows.select(length).collect()), sorted(str(r[1]) for r in rows.groupBy(vessel).agg(gap).collect()))
        for rows, vessel in ((masked["trip"], "VesselCode"), (given.trip, "VesselID"))
    ]
    assert lengths[0] == lengths[1]
    moved = sorted(r[0] for r in masked["fishing_set"].select("ID").collect())
    assert len(set(moved)) == given.fishing_set.count() and not {r[0] for r in given.fishing_set.select("ID").collect()} & set(moved)


def test_no_published_figure_rests_on_few_vessels(spark):
    at = {1: [1], 2: [1, 2], 3: [3, 4, 5], 4: [6, 7, 8, 9]}  # vessels landing at each port
    pairs = [(port, vessel) for port, vessels in at.items() for vessel in vessels]
    rows = {
        "trip": [(v, p, None, ts("2024-05-09")) for p, v in pairs], "unloading": [(n, v, p, p, None) for n, (p, v) in enumerate(pairs)],
        "unloading_set": [(n, n) for n in range(len(pairs))] * 2, "fish_catch": [(n, n, 1, 1, d(1), None) for n in range(len(pairs))],
    }
    # Another species is caught by two vessels only.
    rows["fish_catch"] += [(50, 0, 2, 1, d(5), None), (51, 4, 2, 1, d(5), None)]
    from fleetlens.schemas import EXTRA_DDL
    from fleetlens.sources.logbook import Logbook

    tables = frames(spark, {k: v for k, v in rows.items() if k not in EXTRA_DDL})
    tables["unloading_set"] = spark.createDataFrame(rows["unloading_set"], EXTRA_DDL["unloading_set"])
    got = {tuple(r)[1:] for r in publication.public_catch_statistics(Logbook.from_frames(spark, tables)).collect()}
    # Ports 1 and 2 have two vessels between them, so port 3 joins them.
    assert got == {(1, None, 5, Decimal("6.000")), (1, 4, 4, Decimal("4.000"))}


def alike_by_hand(a: str, b: str) -> bool:
    def numbers(name):
        return [w for w in name.split() if re.fullmatch("[0-9]+|[ivx]+", w)]

    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :] for i in range(len(a) - 1)}
    edits |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in set(b) for k in (0, 1)}
    return numbers(a) == numbers(b) and b in edits


def test_database_is_read_in_key_ranges(spark, tmp_path, monkeypatch):
    """Nothing is connected to: reads are recorded and answered from made-up rows."""
    rows = {**ROWS, "fishing_set": [*ROWS["fishing_set"], (None, 10, 3), (None, None, None)], "pier": [], "port": [(5, "Alone")]}
    tables, asked = frames(spark, rows), {}

    def answer(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        assert url == "jdbc:made-up" and properties == {"user": "made up"}
        if "MIN(" in table:
            key, name = re.search(r"MIN\((\w+)\).* FROM (\w+)\)", table).groups()
            return tables[name].agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        asked[table] = (column, lowerBound, upperBound, numPartitions)
        return tables[table].withColumn("Extra", F.lit(1))

    monkeypatch.setattr(DataFrameReader, "jdbc", answer)
    out = str(tmp_path / "loaded")
    got = {r.table_name: r.rows_written for r in curation.logbook_table_load_job(
        spark, out=out, url="jdbc:made-up", properties={"user": "made up"}, partitions=4).collect()}
    assert got == {name: len(rows[name]) for name in TABLES}
    for name in TABLES:
        keys = [r[tables[name].columns.index(KEY_COLUMN[name])] for r in rows[name]]
        keys = [k for k in keys if k is not None]
        one_read = len(set(keys)) < 2
        assert asked[name] == ((None,) * 4 if one_read else (KEY_COLUMN[name], min(keys), max(keys) + 1, 4))
        assert_same_rows(spark.read.parquet(f"{out}/{name}").collect(), [tuple(r) for r in tables[name].collect()])
    with pytest.raises(ValueError):
        curation.logbook_table_load_job(spark, "somewhere", out, url="jdbc:made-up")
    assert set(LOOKUP_TABLES) < set(asked)
