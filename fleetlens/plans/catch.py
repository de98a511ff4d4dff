"""Catch analytics: species, sizes, sets, months and years.

These jobs count each catch line once per ID (a resent line is an identical
copy). Lines are reduced as early as possible: first to one row per ID, then
to one row per (set, species) before any join up the set-zone-trip chain, so
the joins see far fewer rows than there are lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.functions.columns import WEIGHT_SUM, percent_of, sum_weight_or_zero
from fleetlens.operators.grouping import collapse_tail, share_with_flag
from fleetlens.operators.lineage import TRIP_KEY, catch_by_set, distinct_catch, distinct_trips, lookup, set_trips
from fleetlens.sources.logbook import Logbook, read_logbook


def _per_set_species(lb: Logbook) -> DataFrame:
    """Distinct catch lines per (set, species): line count, non-NULL weight
    count and weight sum (NULL when no weight)."""
    return catch_by_set(lb).groupBy("FishingSetID", "FishSpecieID").agg(
        F.count(F.lit(1)).alias("lines"), F.count("Weight").alias("weights"), F.sum("Weight").alias("w")
    )


def _with_departure(per_set: DataFrame, lb: Logbook) -> DataFrame:
    """Rows per set joined to the (distinct) trip their zone names, with its
    departure; rows whose set, zone, trip or departure is missing vanish."""
    trips = distinct_trips(lb).where(F.col("DateStart").isNotNull()).select(*TRIP_KEY, "DateStart")
    return per_set.join(set_trips(lb), "FishingSetID").join(trips, TRIP_KEY)


def catch_by_species_size(lb: Logbook) -> DataFrame:
    """Line count and weight per stored (species ID, size ID), with their names."""
    groups = distinct_catch(lb).groupBy("FishSpecieID", "FishSizeID").agg(
        F.count(F.lit(1)).alias("lines"), sum_weight_or_zero("Weight").alias("total_weight")
    )
    return (
        groups.join(lookup(lb.fish_specie, "FishSpecieID", "specie_name"), "FishSpecieID", "left")
        .join(lookup(lb.fish_size, "FishSizeID", "size_name"), "FishSizeID", "left")
        .select("FishSpecieID", "FishSizeID", "specie_name", "size_name", "lines", "total_weight")
    )


def monthly_catch_by_species(lb: Logbook) -> DataFrame:
    """Lines and weight per species and month of the trip's departure."""
    rows = _with_departure(_per_set_species(lb), lb)
    return rows.groupBy(
        F.trunc("DateStart", "month").alias("month"), "FishSpecieID"
    ).agg(F.sum("lines").cast("long").alias("lines"), sum_weight_or_zero("w").alias("total_weight"))


def _vessel_species(lb: Logbook) -> DataFrame:
    per_set = _per_set_species(lb)
    return (
        per_set.join(set_trips(lb), "FishingSetID")
        .groupBy("VesselID", "FishSpecieID")
        .agg(sum_weight_or_zero("w").alias("total_weight"))
    )


def vessel_species_share(lb: Logbook) -> DataFrame:
    """Each vessel's catch per species, with its percentage of the vessel's total.

    The vessel total is a window over the vessel's species rows, which number
    at most the species in the lookup.
    """
    totals = _vessel_species(lb)
    vessel_total = F.sum("total_weight").over(Window.partitionBy("VesselID"))
    return totals.withColumn("share_pct", percent_of("total_weight", vessel_total))


def top_species_per_vessel(lb: Logbook, n: int = 3) -> DataFrame:
    """The ``n`` heaviest species of each vessel (ties broken by species ID)."""
    totals = _vessel_species(lb)
    w = Window.partitionBy("VesselID").orderBy(F.col("total_weight").desc(), F.col("FishSpecieID").asc())
    return (
        totals.withColumn("species_rank", F.row_number().over(w))
        .where(F.col("species_rank") <= n)
        .select("VesselID", "species_rank", "FishSpecieID", "total_weight")
    )


def catch_per_set(lb: Logbook) -> DataFrame:
    """Lines, weight and distinct species per fishing set, sets without lines included."""
    per_set = catch_by_set(lb).groupBy("FishingSetID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Weight").alias("w"),
        F.count_distinct("FishSpecieID").alias("species"),
    )
    return (
        lb.fishing_set.select(F.col("ID").alias("FishingSetID"))
        .join(per_set, "FishingSetID", "left")
        .select(
            "FishingSetID",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("w", F.lit(0)).cast(WEIGHT_SUM).alias("total_weight"),
            F.coalesce("species", F.lit(0)).cast("long").alias("species"),
        )
    )


def _species_year(lb: Logbook) -> DataFrame:
    rows = _with_departure(_per_set_species(lb), lb)
    return rows.groupBy("FishSpecieID", F.year("DateStart").alias("year")).agg(
        sum_weight_or_zero("w").alias("total_weight")
    )


def species_yearly_trend(lb: Logbook) -> DataFrame:
    """Weight per species and departure year, the year before, and the change in percent."""
    cur = _species_year(lb)
    prev = cur.select(
        "FishSpecieID", (F.col("year") + 1).alias("year"), F.col("total_weight").alias("prev_weight")
    )
    change = F.try_divide(
        (F.col("total_weight") - F.col("prev_weight")).cast("double"), F.col("prev_weight").cast("double")
    ) * F.lit(100.0)
    return cur.join(prev, ["FishSpecieID", "year"], "left").select(
        "FishSpecieID", "year", "total_weight", "prev_weight",
        F.when(F.col("prev_weight") != 0, change).alias("change_pct"),
    )


def set_number_conflicts(lb: Logbook) -> DataFrame:
    """Set numbers used by two or more sets of one trip."""
    return (
        set_trips(lb)
        .where(F.col("FishingSetNumber").isNotNull())
        .groupBy(*TRIP_KEY, F.col("FishingSetNumber").alias("Number"))
        .agg(F.count_distinct("FishingSetID").alias("sets"))
        .where(F.col("sets") >= 2)
    )


def species_share_by_year(lb: Logbook, threshold: float = 2.0) -> DataFrame:
    """The species-share breakdown, with its 'Other' row, per departure year."""
    rows = _with_departure(_per_set_species(lb), lb)
    per_id = rows.groupBy(F.year("DateStart").alias("year"), "FishSpecieID").agg(
        F.sum("w").alias("w"), F.sum("weights").alias("n")
    )
    named = (
        per_id.join(lookup(lb.fish_specie, "FishSpecieID", "Name"), "FishSpecieID")
        .where(F.col("Name").isNotNull())
        .groupBy("year", "Name")
        .agg(sum_weight_or_zero("w").alias("TotalWeight"), F.sum("n").cast("long").alias("Count"))
    )
    shares = share_with_flag(named, "TotalWeight", "WeightPercentage", "IsSmall", threshold, within=["year"])
    merged = collapse_tail(shares, "Name", "IsSmall", ["TotalWeight", "WeightPercentage"], ["Count"],
                           keep=["year"])
    return merged.select(
        "year", "Name", F.col("TotalWeight").cast(WEIGHT_SUM).alias("TotalWeight"),
        F.col("Count").cast("long").alias("Count"), "WeightPercentage", "IsSmall",
    )


def catch_per_unit_effort(lb: Logbook) -> DataFrame:
    """Catch per fishing set, per vessel and month of departure."""
    per_set = catch_by_set(lb).groupBy("FishingSetID").agg(F.sum("Weight").alias("w"))
    sets = lb.fishing_set.select(F.col("ID").alias("FishingSetID"), "FishingZoneID")
    zones = lb.fishing_zone.select(F.col("ID").alias("FishingZoneID"), *TRIP_KEY)
    trips = distinct_trips(lb).where(F.col("DateStart").isNotNull()).select(*TRIP_KEY, "DateStart")
    rows = sets.join(zones, "FishingZoneID").join(trips, TRIP_KEY).join(per_set, "FishingSetID", "left")
    out = rows.groupBy("VesselID", F.trunc("DateStart", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sets"), sum_weight_or_zero("w").alias("catch_weight")
    )
    return out.withColumn("cpue", F.col("catch_weight").cast("double") / F.col("sets").cast("double"))


def species_cooccurrence(lb: Logbook) -> DataFrame:
    """How many fishing sets contain each pair of species (SpecieA < SpecieB).

    Each set becomes the sorted list of its species. Sets with equal lists are counted first, so pairs are
    made once per distinct list, not per set, and unknown species IDs widen nothing.
    """
    species = F.array_sort(F.collect_set("FishSpecieID"))
    lists = lb.fish_catch.groupBy("FishingSetID").agg(species.alias("species")).where(F.size("species") > 1)
    counted = lists.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    first = counted.select("n", "species", F.posexplode("species").alias("place", "SpecieA"))
    later = F.slice("species", F.col("place") + 2, F.size("species"))
    pairs = first.select("n", "SpecieA", F.explode(later).alias("SpecieB"))
    return pairs.groupBy("SpecieA", "SpecieB").agg(F.sum("n").alias("sets"))


def _weight_histogram(lb: Logbook, positive_only: bool = False) -> DataFrame:
    """Per species, each distinct weight with its count and running count.

    The partial aggregation to (species, weight) bounds each species' window by
    its number of distinct weights, not its number of lines.
    """
    lines = distinct_catch(lb).where(F.col("Weight").isNotNull())
    if positive_only:
        lines = lines.where(F.col("Weight") > 0)
    hist = lines.groupBy("FishSpecieID", "Weight").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("FishSpecieID").orderBy("Weight").rowsBetween(Window.unboundedPreceding, 0)
    return hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("FishSpecieID"))
    )


def catch_weight_percentiles(lb: Logbook) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of line weight per species.

    The p-th percentile is the smallest weight ``w`` with at least p percent of
    the species' weights ``<= w``.
    """
    hist = _weight_histogram(lb)

    def nearest(p: int) -> Column:
        return F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col("Weight")))

    return hist.groupBy("FishSpecieID").agg(
        F.max("n").alias("lines"), nearest(50).alias("p50"), nearest(90).alias("p90")
    )


def approx_catch_weight_quantiles(lb: Logbook, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line weight per species.

    ``percentile_approx`` keeps a mergeable sketch per species, so a species
    with many lines costs one sketch per task; with ``accuracy`` 10000 each
    value's rank is within n/10000 of the exact rank.
    """
    lines = distinct_catch(lb).where(F.col("Weight").isNotNull())
    q = F.percentile_approx(F.col("Weight").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("FishSpecieID").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "FishSpecieID", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def catch_weight_outliers(lb: Logbook, factor: int = 50) -> DataFrame:
    """Lines heavier than ``factor`` times their species' median positive weight.

    The exact median (mean of the two middle values for an even count) comes
    from the species' weight histogram; the one-row-per-species medians are
    joined back to the lines.
    """
    hist = _weight_histogram(lb, positive_only=True)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def first_at(rank: Column) -> Column:
        return F.min(F.when(F.col("cum") >= rank, F.col("Weight")))

    medians = hist.groupBy("FishSpecieID").agg(
        ((first_at(lo).cast("double") + first_at(hi).cast("double")) / 2).alias("species_median")
    )
    lines = distinct_catch(lb).select("ID", "FishSpecieID", "Weight")
    return (
        lines.join(medians, "FishSpecieID")
        .where(F.col("Weight") > F.col("species_median") * factor)
        .select("ID", "FishSpecieID", "Weight", "species_median",
                (F.col("Weight").cast("double") / F.col("species_median")).alias("ratio"))
    )


# ---------------------------------------------------------------------------
# jobs over a logbook folder


def _job(fn):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return fn(read_logbook(spark, path))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


catch_by_species_size_job = _job(catch_by_species_size)
monthly_catch_by_species_job = _job(monthly_catch_by_species)
vessel_species_share_job = _job(vessel_species_share)
top_species_per_vessel_job = _job(top_species_per_vessel)
catch_per_set_job = _job(catch_per_set)
species_yearly_trend_job = _job(species_yearly_trend)
set_number_conflicts_job = _job(set_number_conflicts)
species_share_by_year_job = _job(species_share_by_year)
catch_per_unit_effort_job = _job(catch_per_unit_effort)
species_cooccurrence_job = _job(species_cooccurrence)
catch_weight_percentiles_job = _job(catch_weight_percentiles)
approx_catch_weight_quantiles_job = _job(approx_catch_weight_quantiles)
catch_weight_outliers_job = _job(catch_weight_outliers)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) that the tests compare the jobs with.

_LINES = "c AS (SELECT DISTINCT * FROM fish_catch)"
_TRIPS = "t AS (SELECT DISTINCT VesselID, TripNumber, DateStart FROM trip WHERE DateStart IS NOT NULL)"
_CHAIN = (
    "c JOIN fishing_set fs ON fs.ID = c.FishingSetID JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID"
)
_TO_TRIP = " JOIN t ON t.VesselID = fz.VesselID AND t.TripNumber = fz.TripNumber"

CATCH_BY_SPECIES_SIZE_SQL = f"""
WITH {_LINES}
SELECT c.FishSpecieID, c.FishSizeID, s.Name AS specie_name, z.Name AS size_name, count(*) AS lines,
       coalesce(sum(c.Weight), 0) AS total_weight
FROM c LEFT JOIN fish_specie s ON s.ID = c.FishSpecieID LEFT JOIN fish_size z ON z.ID = c.FishSizeID
GROUP BY c.FishSpecieID, c.FishSizeID, s.Name, z.Name"""

MONTHLY_CATCH_BY_SPECIES_SQL = f"""
WITH {_LINES}, {_TRIPS}
SELECT CAST(date_trunc('month', t.DateStart) AS DATE) AS month, c.FishSpecieID, count(*) AS lines,
       coalesce(sum(c.Weight), 0) AS total_weight
FROM {_CHAIN}{_TO_TRIP}
GROUP BY 1, 2"""

_VESSEL_SPECIES = f"""
WITH {_LINES}, g AS (
  SELECT fz.VesselID, c.FishSpecieID, coalesce(sum(c.Weight), 0) AS total_weight FROM {_CHAIN} GROUP BY 1, 2)"""

VESSEL_SPECIES_SHARE_SQL = _VESSEL_SPECIES + """
SELECT VesselID, FishSpecieID, total_weight,
  CASE WHEN sum(total_weight) OVER (PARTITION BY VesselID) = 0 THEN NULL
       ELSE CAST(total_weight AS DOUBLE) / CAST(sum(total_weight) OVER (PARTITION BY VesselID) AS DOUBLE) * 100
  END AS share_pct
FROM g"""

TOP_3_SPECIES_PER_VESSEL_SQL = _VESSEL_SPECIES + """
SELECT VesselID, species_rank, FishSpecieID, total_weight FROM (
  SELECT *, row_number() OVER (PARTITION BY VesselID ORDER BY total_weight DESC, FishSpecieID) AS species_rank
  FROM g) WHERE species_rank <= 3"""

CATCH_PER_SET_SQL = f"""
WITH {_LINES}
SELECT fs.ID AS FishingSetID, count(c.ID) AS lines, coalesce(sum(c.Weight), 0) AS total_weight,
       count(DISTINCT c.FishSpecieID) AS species
FROM fishing_set fs LEFT JOIN c ON c.FishingSetID = fs.ID
GROUP BY fs.ID"""

SPECIES_YEARLY_TREND_SQL = f"""
WITH {_LINES}, {_TRIPS}, y AS (
  SELECT c.FishSpecieID, CAST(year(t.DateStart) AS INTEGER) AS year, coalesce(sum(c.Weight), 0) AS total_weight
  FROM {_CHAIN}{_TO_TRIP} GROUP BY 1, 2)
SELECT a.FishSpecieID, a.year, a.total_weight, b.total_weight AS prev_weight,
  CASE WHEN b.total_weight IS NULL OR b.total_weight = 0 THEN NULL
       ELSE CAST(a.total_weight - b.total_weight AS DOUBLE) / CAST(b.total_weight AS DOUBLE) * 100 END AS change_pct
FROM y a LEFT JOIN y b ON b.FishSpecieID = a.FishSpecieID AND b.year = a.year - 1"""

SET_NUMBER_CONFLICTS_SQL = """
SELECT fz.VesselID, fz.TripNumber, fs.Number, count(DISTINCT fs.ID) AS sets
FROM fishing_set fs JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID
WHERE fs.Number IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT fs.ID) >= 2"""

SPECIES_SHARE_BY_YEAR_SQL = f"""
WITH {_LINES}, {_TRIPS}, j AS (
  SELECT CAST(year(t.DateStart) AS INTEGER) AS year, s.Name, c.Weight
  FROM {_CHAIN}{_TO_TRIP} JOIN fish_specie s ON s.ID = c.FishSpecieID WHERE s.Name IS NOT NULL),
g AS (SELECT year, Name, coalesce(sum(Weight), 0) AS TotalWeight, count(Weight) AS Count FROM j GROUP BY 1, 2),
p AS (SELECT *, CASE WHEN sum(TotalWeight) OVER (PARTITION BY year) = 0 THEN NULL
        ELSE CAST(TotalWeight AS DOUBLE) / CAST(sum(TotalWeight) OVER (PARTITION BY year) AS DOUBLE) * 100
        END AS WeightPercentage FROM g),
f AS (SELECT *, coalesce(WeightPercentage < 2, false) AS IsSmall FROM p)
SELECT year, Name, TotalWeight, Count, WeightPercentage, IsSmall FROM f WHERE NOT IsSmall
UNION ALL
SELECT year, 'Other', sum(TotalWeight), NULL, sum(WeightPercentage), true FROM f WHERE IsSmall GROUP BY year"""

CATCH_PER_UNIT_EFFORT_SQL = f"""
WITH {_LINES}, {_TRIPS}, ps AS (SELECT FishingSetID, sum(Weight) AS w FROM c GROUP BY 1)
SELECT fz.VesselID, CAST(date_trunc('month', t.DateStart) AS DATE) AS month, count(*) AS sets,
       coalesce(sum(ps.w), 0) AS catch_weight, CAST(coalesce(sum(ps.w), 0) AS DOUBLE) / count(*) AS cpue
FROM fishing_set fs JOIN fishing_zone fz ON fz.ID = fs.FishingZoneID{_TO_TRIP}
LEFT JOIN ps ON ps.FishingSetID = fs.ID
GROUP BY 1, 2"""

SPECIES_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT FishingSetID, FishSpecieID FROM fish_catch)
SELECT a.FishSpecieID AS SpecieA, b.FishSpecieID AS SpecieB, count(*) AS sets
FROM p a JOIN p b ON a.FishingSetID = b.FishingSetID AND a.FishSpecieID < b.FishSpecieID
GROUP BY 1, 2"""

CATCH_WEIGHT_PERCENTILES_SQL = """
WITH c AS (SELECT DISTINCT * FROM fish_catch WHERE Weight IS NOT NULL),
r AS (SELECT FishSpecieID, Weight, row_number() OVER (PARTITION BY FishSpecieID ORDER BY Weight) AS rn,
             count(*) OVER (PARTITION BY FishSpecieID) AS n FROM c)
SELECT FishSpecieID, max(n) AS lines, min(CASE WHEN rn * 100 >= n * 50 THEN Weight END) AS p50,
       min(CASE WHEN rn * 100 >= n * 90 THEN Weight END) AS p90
FROM r GROUP BY 1"""

CATCH_WEIGHT_OUTLIERS_SQL = f"""
WITH {_LINES}, m AS (
  SELECT FishSpecieID, median(CAST(Weight AS DOUBLE)) AS species_median FROM c WHERE Weight > 0 GROUP BY 1)
SELECT c.ID, c.FishSpecieID, c.Weight, m.species_median, CAST(c.Weight AS DOUBLE) / m.species_median AS ratio
FROM c JOIN m USING (FishSpecieID)
WHERE CAST(c.Weight AS DOUBLE) > 50 * m.species_median"""
