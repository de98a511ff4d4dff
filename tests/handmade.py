"""A small hand-made logbook with known report results.

All names, dates and weights are made up for the tests. The rows cover a
shared vessel name, a NULL name, a trip still at sea, a trip number used by two
vessels, a landing without lines, a NULL weight, an orphan catch line and a
species at exactly 2 percent.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from fleetlens.schemas import schema_of
from fleetlens.sources.logbook import Logbook


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.001"))


ROWS = {
    "vessel": [
        (1, "Alba", True, None),
        (2, "Brisa", True, None),
        (3, "Coral", False, None),
        (4, "Duna", True, ts("2024-01-15 00:00:00")),
        (5, "Alba", True, None),
        (6, None, True, None),
    ],
    "trip": [
        (1, 1, ts("2024-03-01 06:00:00"), ts("2024-03-10 18:00:00")),
        (1, 2, ts("2024-04-01 06:00:00"), None),
        (2, 1, ts("2024-03-05 06:00:00"), ts("2024-03-20 18:00:00")),
        (3, 3, ts("2024-05-01 06:00:00"), ts("2024-05-09 18:00:00")),
        (5, 1, ts("2024-06-01 06:00:00"), ts("2024-06-05 18:00:00")),
        (6, 1, ts("2024-02-01 06:00:00"), ts("2024-02-05 18:00:00")),
    ],
    "fishing_zone": [(10, 1, 1), (11, 1, 2), (12, 2, 1), (13, 3, 3)],
    "fishing_set": [(100, 10, 1), (101, 10, 2), (102, 11, 1), (103, 12, 1), (104, 13, 1)],
    "fish_catch": [
        (1, 100, 1, 1, d(10.0), None),
        (2, 100, 1, 1, d(5.0), None),
        (3, 100, 1, 2, d(15.0), None),
        (4, 100, 2, 1, d(20.0), None),
        (5, 101, 2, 1, d(10.0), None),
        (6, 102, 3, 2, d(2.0), None),
        (7, 102, 4, 2, d(1.5), None),
        (8, 103, 1, 1, d(36.0), None),
        (9, 103, 1, 1, None, None),
        (10, 104, 5, 1, d(0.5), None),
        (11, 999, 99, 1, d(0.9), None),
    ],
    "fish_specie": [(1, "Skipjack"), (2, "Yellowfin"), (3, "Bigeye"), (4, "Wahoo"), (5, "Marlin")],
    "fish_size": [(1, "Large"), (2, "Small")],
    "unloading": [(1, 1, 1, 1, 1), (2, 2, 1, 2, None), (3, 3, 3, 1, 1), (4, 2, 1, 1, 1)],
    "unloading_data": [(1, 1, d(30.0)), (2, 1, d(28.5)), (3, 2, d(35.25)), (4, 3, d(0.0))],
    "port": [(1, "North"), (2, "South")],
    "pier": [(1, "P1")],
}


def frames(spark: SparkSession, rows: dict | None = None) -> dict:
    rows = ROWS if rows is None else rows
    return {name: spark.createDataFrame(data, schema_of(name)) for name, data in rows.items()}


def logbook(spark: SparkSession, rows: dict | None = None) -> Logbook:
    return Logbook.from_frames(spark, frames(spark, rows))


def write_folder(spark: SparkSession, folder: str, rows: dict | None = None) -> str:
    """Write the tables as ``folder/<table>.parquet`` and return ``folder``."""
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
