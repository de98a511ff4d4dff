"""Reading the logbook tables into DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import EXTRA_DDL, TABLES, schema_of


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them.

    Extra columns are dropped; a declared column the source lacks becomes NULL.
    The projection lets the Parquet reader prune columns and push filters down.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema_of(table).fields:
        src = present.get(field.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Logbook:
    """The eleven logbook tables, loaded lazily by attribute or item access.

    ``loader(name)`` returns the raw DataFrame of a table; each table is read
    at most once per ``Logbook`` so that every report built from one instance
    sees one consistent listing of the source files.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES and name not in EXTRA_DDL:
            raise KeyError(f"unknown logbook table {name!r}")
        if name not in self._frames:
            self._frames[name] = conform(self._loader(name), name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or (name not in TABLES and name not in EXTRA_DDL):
            raise AttributeError(name)
        return self[name]

    def count(self, name: str) -> int:
        """The rows of a table, counted once; stored tables know their number."""
        if name not in self._counts:
            self._counts[name] = self[name].count()
        return self._counts[name]

    def replace(self, **frames: DataFrame) -> "Logbook":
        """A copy of this logbook with some tables swapped for other DataFrames."""
        other = Logbook(self.spark, self._loader)
        other._frames = dict(self._frames)
        for name, df in frames.items():
            other._frames[name] = conform(df, name)
        return other

    def stored(self, folder: str) -> "Logbook":
        """Write the tables to ``folder`` and return the logbook read from there: what is built on it sees one state."""
        for name in TABLES:
            self[name].write.parquet(f"{folder}/{name}.parquet")
        return read_logbook(self.spark, folder)

    def register_views(self, names: Iterable[str] = TABLES) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Logbook":
        """A logbook over DataFrames the caller already has."""

        def missing(name: str) -> DataFrame:
            raise KeyError(f"logbook table {name!r} was not given")

        book = cls(spark, missing)
        for name, df in frames.items():
            book._frames[name] = conform(df, name)
        return book


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of ``table`` in ``folder`` as a stream: a file or a folder ``<table>.parquet``, or files ``<table>-*.parquet``.

    A file counts whenever it arrives, however old it is.
    """
    reader = spark.readStream.schema(schema_of(table)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{.parquet,-*.parquet}}")


def read_logbook(spark: SparkSession, path: str, fmt: str = "parquet") -> Logbook:
    """The logbook stored as one file or folder per table under ``path``.

    ``path/<table>.parquet`` is read for each table (``fmt`` names another file
    format with the same layout).
    """
    root = path.rstrip("/")

    def load(name: str) -> DataFrame:
        return spark.read.format(fmt).load(f"{root}/{name}.{fmt}")

    return Logbook(spark, load)
