"""Column expressions shared by the reports.

All of them are native Spark expressions (whole-stage code generation) except
``fold_name``, which needs Unicode normalisation and runs as a vectorised
pandas UDF over name lookups only.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHT_SUM = T.DecimalType(38, 3)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_weight(c: str | Column) -> Column:
    """Exact decimal sum of a weight column, NULL when there is no value."""
    return F.sum(col_of(c)).cast(WEIGHT_SUM)


def sum_weight_or_zero(c: str | Column) -> Column:
    """Exact decimal sum of a weight column, 0 when there is no value."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(WEIGHT_SUM)


def ratio_half_away_2(num: str, den: str) -> Column:
    """Caught-to-landed ratio: ``num / den`` rounded half away from zero to 2 places.

    0 when ``den`` is 0, NULL when either side is NULL. The quotient is
    rounded once, exactly, with decimal integer division; plain decimal
    division would first round to six places and so round twice.
    """
    n, d = f"`{num}`", f"`{den}`"
    hundredths = F.expr(f"(abs({n}) * 200 + abs({d})) div (abs({d}) * 2)")
    sign = F.signum(F.col(num)) * F.signum(F.col(den))
    rounded = (hundredths * sign.cast("long")).cast("double") / F.lit(100.0)
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(rounded)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` in double precision; NULL when ``whole`` is 0."""
    return F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double")) * F.lit(100.0)


def day_text(c: str | Column) -> Column:
    """A timestamp or date as ``yyyy-MM-dd``; NULL as ``''``."""
    return F.coalesce(F.date_format(col_of(c), "yyyy-MM-dd"), F.lit(""))


def plain_text(c: str | Column) -> Column:
    """Any value as text; NULL as ``''``."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def to_bound(value: object) -> str | None:
    """Normalise a date-range bound to ``yyyy-MM-dd HH:mm:ss.ffffff``.

    ``None`` and ``''`` mean a missing bound. A bare date means midnight.
    """
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00.000000")
    text = str(value).strip()
    if not text:
        return None
    return pd.Timestamp(text).strftime("%Y-%m-%d %H:%M:%S.%f")


def kpi_label(value: str | Column, unit: str | None = None) -> Column:
    """A headline figure as text, with an optional unit suffix (``'100 t'``)."""
    text = col_of(value).cast("string")
    return F.concat(text, F.lit(f" {unit}")) if unit else text


def share_label(pct: str | Column, total: str | Column) -> Column:
    """Pie-slice label: one-decimal percentage (half up), newline, and in
    parentheses the truncated amount the percentage stands for."""
    pct_text = F.round(col_of(pct), 1).cast(T.DecimalType(38, 1)).cast("string")
    amount = (col_of(pct) / F.lit(100.0) * col_of(total).cast("double")).cast("long")
    return F.format_string("%s%%\n(%d)", pct_text, amount)


@F.pandas_udf(T.StringType())
def _fold_text(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: unicodedata.normalize("NFC", s).strip().lower() if isinstance(s, str) else None
    )


def fold_name(c: str | Column) -> Column:
    """A name folded for comparison: Unicode NFC, outer white space removed, lower case."""
    return _fold_text(col_of(c))
