"""Declared schemas of the eleven logbook tables.

Ids are bigint, trip and set numbers int, weights decimal(18,3) in metric
tonnes, times timestamps without time zone. Every column but the key may be
NULL. Sources are read with these types; extra source columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Table name -> declared columns, in the logbook's own column order.
TABLE_DDL: dict[str, str] = {
    "vessel": "ID bigint, Name string, Active boolean, DeletedDate timestamp_ntz",
    "trip": "VesselID bigint, TripNumber int, DateStart timestamp_ntz, DateEnd timestamp_ntz",
    "fishing_zone": "ID bigint, VesselID bigint, TripNumber int",
    "fishing_set": "ID bigint, FishingZoneID bigint, Number int",
    "fish_catch": (
        "ID bigint, FishingSetID bigint, FishSpecieID bigint, FishSizeID bigint, "
        "Weight decimal(18,3), LoggedAt timestamp_ntz"
    ),
    "fish_specie": "ID bigint, Name string",
    "fish_size": "ID bigint, Name string",
    "unloading": "ID bigint, VesselID bigint, TripNumber int, PortID bigint, PierID bigint",
    "unloading_data": "ID bigint, UnloadingID bigint, Weight decimal(18,3)",
    "port": "ID bigint, Name string",
    "pier": "ID bigint, Name string",
}

TABLES: tuple[str, ...] = tuple(TABLE_DDL)

# A table that not every logbook has: which landing took a fishing set's catch.
EXTRA_DDL: dict[str, str] = {"unloading_set": "FishingSetID bigint, UnloadingID bigint"}

# Tables whose size does not grow with the fleet: lookups of species, sizes,
# ports and piers.
LOOKUP_TABLES: tuple[str, ...] = ("fish_specie", "fish_size", "port", "pier")

# The column each table is keyed (or partitioned for parallel reads) by.
KEY_COLUMN: dict[str, str] = {name: ("VesselID" if name == "trip" else "ID") for name in TABLES}


# The column types the declarations use.
_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,3)": T.DecimalType(18, 3),
}


def schema_of(table: str) -> T.StructType:
    """The declared ``StructType`` of a logbook table (no session needed)."""
    fields = []
    for column in (TABLE_DDL | EXTRA_DDL)[table].split(", "):
        name, type_name = column.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)
