"""Physical plans stay JVM-side, avoid cartesian products and prune the scan."""

from __future__ import annotations

import pytest

from panelwise.plans import jobs

PLANNED = ["district_kpis", "district_snapshot_dimension", "median_price", "extreme_districts",
           "host_portfolio", "detail_summary_reconcile", "listing_history_build", "latest_snapshot_gap",
           "pooled_vs_snapshot", "city_kpis"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_and_no_cartesian(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_kpi_scan_reads_only_needed_columns(spark, sf0001):
    text = jobs.district_kpis(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "listing_rows.parquet" in line]
    assert scan
    for unused in ("host_name", "license", "host_profile_id", "number_of_reviews,", "last_review"):
        assert all(unused not in line for line in scan), unused


def test_report_ids_are_dense_and_follow_key_order(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    report = jobs.report_fact(spark, sf0001)
    n = report.count()
    stats = report.agg(F.min("listing_snapshot_id"), F.max("listing_snapshot_id"),
                       F.count_distinct("listing_snapshot_id")).first()
    assert tuple(stats) == (1, n, n)
    w = Window.orderBy("listing_snapshot_id")
    out_of_order = (report.select("listing_snapshot_id", F.struct("city", "snapshot_date", "listing_id").alias("k"))
                    .withColumn("prev", F.lag("k").over(w)).filter(F.col("prev") > F.col("k")))
    assert out_of_order.isEmpty()
    assert report.filter(F.col("district_snapshot_id").isNull()).isEmpty()


@pytest.fixture()
def no_small_tables(spark):
    """Spark plans as it does for large tables, whose aggregates it does not take for small."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_file_list_does_not_shuffle_the_listing_rows(spark, sf0001, no_small_tables):
    from panelwise.sources import snapshots
    rows = spark.createDataFrame([], jobs.Landing(spark, sf0001).table("listing_rows").schema)
    files = spark.createDataFrame([("a.csv", ["id", "price"])], "source_file string, header array<string>")
    assert "Exchange hashpartitioning" not in plan_text(snapshots.conform_rows(rows, files))


def test_district_lookups_do_not_shuffle_the_fact(spark, sf0001, no_small_tables):
    from panelwise.plans import marts
    fact = spark.createDataFrame([], jobs.Landing(spark, sf0001).fact.schema)
    areas = spark.createDataFrame([], "district_key string, subdistrict_count long, centroid_latitude double, centroid_longitude double")
    dates = spark.createDataFrame([], "district_key string, snapshot_date date, district_snapshot_id long, snapshot_label string")
    text = marts.report_fact(fact, dates, areas)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_a_replayed_run_reads_only_its_files(spark, sf0001):
    from pyspark.sql import functions as F
    staged = jobs._replay_landing(spark, sf0001).staged
    text = plan_text(staged.filter(F.col("source_file") == "a.csv"))
    assert "PartitionFilters: [isnotnull(source_file" in text
