"""The whole warehouse in dependency order: load, stage, build, history, check, export.

Every table is written to the warehouse and read back before the next step
uses it, so later steps read Parquet instead of recomputing lineage, and a
failed step can be rerun from the tables already written.  Checks and the
export run over the written tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import incremental
from panelwise.plans import jobs, marts
from panelwise.session import scratch_dir
from panelwise.sources import export
from panelwise.sources.warehouse import SNAPSHOT_PARTITIONS, Warehouse

SNAP = SNAPSHOT_PARTITIONS

#: Written tables whose required columns are checked, by the names that checks use.
CHECKED_AS = {
    "raw_listings_all": "load_summary_snapshots",
    "neighbourhoods": "load_area_lists",
    "fct_listing_snapshot": "build_listing_fact",
    "dim_neighbourhood": "area_dimension",
    "mart_district_kpis": "district_kpis",
    "dim_district_snapshot": "district_snapshot_dimension",
    "mart_flat_listings": "flat_listings_mart",
    "mart_report_fact": "report_fact",
}


def materialize_core(land: jobs.Landing, wh: Warehouse, keep=None, loaded_at: dt.datetime | None = None) -> None:
    """Write the loaded and built tables once and make ``land`` read them back.

    Later steps (checks, exports, history) then read Parquet instead of
    recomputing the fact from raw rows for every consumer.  ``keep`` is
    called as ``keep(step, name, df)`` for each written table.
    """
    def write(step: str, name: str, df: DataFrame, partition_by=()) -> DataFrame:
        if checked := CHECKED_AS.get(name):
            written = land.watched.write(checked, df, jobs.NOT_NULL_COLUMNS[checked], lambda rows: wh.write(name, rows, partition_by))
        else:
            written = wh.write(name, df, partition_by)
        if keep is not None:
            keep(step, name, written)
        return written

    raw = write("load", "raw_listings_all", land.raw_listings, SNAP)
    if loaded_at is not None:
        write("load", "load_log", jobs.summary_audit(raw, loaded_at))
        raw_detail = write("load", "raw_listings_detail", land.raw_details, SNAP)
        write("load", "load_log_detail", jobs.detail_audit(raw_detail, loaded_at))
        land.__dict__["raw_details"] = raw_detail
    areas = write("load", "neighbourhoods", land.area_lists)
    rooms = write("seed", "room_type_mapping", land.room_types)
    land.__dict__.update(raw_listings=raw, area_lists=areas, room_types=rooms)

    fact = write("build", "fct_listing_snapshot", land.fact, SNAP)
    land.__dict__["fact"] = fact
    land.__dict__["area_dimension"] = write("build", "dim_neighbourhood", land.area_dimension)
    numbered = wh.write("_district_aggregates", marts.numbered_district_aggregates(fact))
    land.__dict__["numbered_districts"] = numbered
    land.__dict__["district_kpis"] = write("build", "mart_district_kpis", marts.district_kpis(fact, numbered))
    land.__dict__["district_snapshot_dimension"] = write(
        "build", "dim_district_snapshot", marts.district_snapshot_dimension(fact, numbered))
    land.__dict__["availability_profile"] = write(
        "build", "dim_district_availability", marts.availability_profile(fact, numbered))
    land.__dict__["flat"] = write("build", "mart_flat_listings", land.flat, SNAP)
    land.__dict__["report"] = write("build", "mart_report_fact", land.report, SNAP)


def build_warehouse(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                    export_dir: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Run every step; return one row per step with the table written, its rows and status."""
    wh = warehouse or Warehouse(spark, scratch_dir(spark, "warehouse-build"))
    land = jobs.Landing(spark, data_dir)
    steps: list[tuple[str, str, DataFrame]] = []

    def keep(step: str, name: str, df: DataFrame) -> None:
        steps.append((step, name, df))

    materialize_core(land, wh, keep, now or jobs._now())
    keep("build", "mart_price_trend", wh.write("mart_price_trend", marts.price_trend(land.district_kpis)))
    keep("build", "dim_snapshot", wh.write("dim_snapshot", marts.snapshot_dimension(land.fact)))
    keep("history", "listings_history", wh.write("listings_history", incremental.scd2_build(land.staged)))

    checks = wh.write("check_results", jobs.run_quality_checks_on(spark, land, now or jobs.FRESHNESS_NOW))
    failed = checks.filter(F.col("status") == "fail").count()
    keep("check", "check_results", checks)

    dest = export_dir or scratch_dir(spark, "export")
    sources = jobs._export_sources(land)
    tables = {name: (sources[name](), key) for name, key in jobs.REPORT_TABLE_KEYS.items()}
    keep("export", dest, export.export_tables(spark, tables, dest))

    rows = [(i + 1, step, name, df.count()) for i, (step, name, df) in enumerate(steps)]
    report = spark.createDataFrame(rows, "step_no int, step string, table_name string, row_count bigint")
    return report.withColumn("status", F.when((F.col("step") == "check") & F.lit(failed > 0), "fail")
                             .otherwise("ok"))
