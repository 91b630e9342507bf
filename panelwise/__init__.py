"""panelwise: analytics for snapshot panels on Spark.

A snapshot panel is the same set of entities (here: rental listings) observed
again and again on irregular dates.  The package loads such snapshots from
files with drifting schemas, maintains a listing fact and its version history,
builds district-level KPIs, price trends, indices and rankings from exact
medians, runs data-quality checks and exports locale-formatted CSV.

Everything is expressed as DataFrame functions so Catalyst plans and
optimises the work; no Python UDF runs in a hot path.

Sub-packages:

* ``functions``  -- column expressions (parsing, keys, rounding, labels) and
  aggregate expressions (filtered counts, shares, exact medians).
* ``operators``  -- reusable DataFrame operators: size-checked joins, as-of
  lookups, dense numbering, top-k with ties, incremental upserts, SCD2.
* ``sources``    -- file discovery, snapshot loading, lookups, the warehouse
  folder, locale CSV export and read-back.
* ``plans``      -- the listing warehouse: marts, measures, quality checks
  and the end-to-end build, plus one job per report table.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
