"""Reusable operators against their plain single-window forms."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from fleetlens.operators.ordering import number_and_blank_blocked, suppress_repeats


def _rows(seed: int, n: int) -> list[tuple]:
    # made-up rows: few groups (one NULL), few blocks, many repeated cells
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        out.append((
            rnd.choice(["a", "b", None]), rnd.choice([1, 2]),
            rnd.choice([1, 2, 3, None]), rnd.choice(["x", "y", None]),
            i,
            rnd.choice(["p", "q", ""]), rnd.choice(["1", "2"]),
        ))
    return out


def test_blocked_numbering_and_blanking_equal_one_window(spark):
    df = spark.createDataFrame(_rows(7, 400), "g1 string, g2 int, b1 int, b2 string, r long, t1 string, t2 string")
    part, block, rest, texts = ["g1", "g2"], ["b1", "b2"], ["r"], ["t1", "t2"]
    order = [F.col(c).asc_nulls_first() for c in [*block, *rest]]
    plain = suppress_repeats(
        df.withColumn("RowInGroup", F.row_number().over(Window.partitionBy(*part).orderBy(*order))),
        part, order, texts,
    )
    blocked = number_and_blank_blocked(df, part, block, rest, texts)
    cols = ["g1", "g2", "r", "RowInGroup", "t1", "t2"]
    assert sorted(plain.select(*cols).collect(), key=repr) == sorted(blocked.select(*cols).collect(), key=repr)
