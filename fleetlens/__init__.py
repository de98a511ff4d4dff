"""fleetlens: fishing-fleet logbook analytics on Apache Spark.

The library turns the eleven tables of a vessel logbook (vessels, trips, fishing
zones and sets, catch lines, landings and landing lines, and the species, size,
port and pier lookups) into reports: the trip report with its multi-level catch
subtotals and caught-to-landed ratio, its display and date-range forms, the
chart datasets and headline figures of the fleet page, data-quality checks,
curation jobs, streaming totals and further catch, landing and trip analytics.

Every job is a lazy DataFrame plan built from Spark's own operators; nothing is
collected to the driver except single scalars.

Layout:

* ``sources``   reading the logbook (Parquet or JDBC), SQL over it, record export
* ``functions`` column expressions (ratios, labels, name folding, formatting)
* ``operators`` reusable DataFrame operators (lineage joins, grouping, running
  sums, repeat suppression, tail collapsing, merge-on-read upserts)
* ``plans``     the reports and jobs themselves
* ``streaming`` Structured Streaming jobs over arriving catch and landing lines
"""

from fleetlens.session import build_session, work_dir
from fleetlens.sources.logbook import Logbook, read_logbook

__all__ = ["Logbook", "build_session", "read_logbook", "work_dir"]
