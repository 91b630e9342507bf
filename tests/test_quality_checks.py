"""Quality checks find violations that the tests plant, and nothing else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelwise.plans import jobs, quality
from panelwise.plans.warehouse_build import materialize_core
from panelwise.sources.warehouse import Warehouse


def test_column_checks_count_planted_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (2, None), (3, "A")], "id int, kind string")
    found = {r.column_name: (r.failing_rows, r.status) for r in quality.not_null([("t", df, ["id", "kind"]), ("u", df.filter("id = 3"), ["id"])]).filter("table_name = 't'").collect()}
    assert found == {"id": (1, "fail"), "kind": (1, "fail")}
    assert [tuple(r) for r in quality.unique([("t", df, "id")]).collect()] == [("t", "id", "1", 2)]
    allowed = spark.createDataFrame([("a",), ("b",)], "v string")
    assert [tuple(r) for r in quality.accepted_values([("t", df, "kind", allowed)]).collect()] == [("t", "kind", "A", 1)]
    parents = spark.createDataFrame([(1,), (None,)], "key int")
    assert sorted(tuple(r) for r in quality.relationships([("t", df, "id", parents, "key")]).collect()) == [("t", "id", "2", 1), ("t", "id", "3", 1)]


def test_freshness_has_three_levels(spark):
    files = spark.createDataFrame([(dt.datetime(2026, 6, 1),), (dt.datetime(2026, 5, 1),)], "arrived_at timestamp")
    status = lambda day, month=6: quality.freshness(files, dt.datetime(2026, month, day)).first().status
    assert [status(8), status(9), status(1, 7), status(2, 7)] == ["pass", "warn", "warn", "error"]


def test_all_checks_over_damaged_tables(spark, sf0001):
    """A repeated key, a missing id, a negative price, an unknown district and an unknown room type, each in one fact or staged row."""
    land = jobs.Landing(spark, sf0001)
    before = {r.check_name: r for r in jobs.run_quality_checks_on(spark, land).collect()}
    damaged = jobs.Landing(spark, sf0001)
    damaged.__dict__["numbered_districts"] = land.numbered_districts
    row = land.fact.orderBy("listing_snapshot_key").limit(1)
    damaged.__dict__["fact"] = land.fact.unionByName(row.withColumns({
        "listing_id": F.lit(None).cast("bigint"), "price_eur": F.lit(-5.0), "district_key": F.lit("Nowhere|Nowhere")}))
    damaged.__dict__["staged"] = land.staged.unionByName(land.staged.limit(1).withColumn("room_type", F.lit("Castle")))
    after = {r.check_name: r for r in jobs.run_quality_checks_on(spark, damaged).collect()}
    assert set(after) == set(before)
    more = {name for name, r in after.items() if r.failures > before[name].failures}
    for name in ("not_null:build_listing_fact.listing_id", "unique:build_listing_fact.listing_snapshot_key", "price_plausibility",
                 "relationships:build_listing_fact.district_key", "accepted_values:stage_listings.room_type"):
        assert name in more and after[name].status == "fail", name
    assert "not_null:load_area_lists.city" not in more and all(r.status != "fail" for r in after.values() if r.severity == "warn")


def test_missing_values_are_counted_while_tables_are_written(spark, tmp_path):
    """The same lines as from reading the tables, also for an empty one and one that a filter empties."""
    df = spark.createDataFrame([(1, "a", "x"), (None, "b", "x"), (2, None, "y"), (None, None, "y")], "id int, kind string, part string")
    tables = {"full": df, "empty": spark.createDataFrame([], df.schema), "emptied": df.join(df.filter("id > 9").select("part"), "part", "left_semi"),
              "grouped": df.groupBy("part").agg(F.max("id").alias("id"), F.max("kind").alias("kind"))}
    watched, warehouse = quality.WatchedTables(), Warehouse(spark, str(tmp_path))
    for name, rows in tables.items():
        written = watched.write(name, rows, ["id", "kind"], lambda seen: warehouse.write(name, seen, ["part"]))
        assert written.count() == rows.count()
    lines = lambda found: sorted(tuple(r) for r in found.collect())
    assert lines(watched.not_null(spark)) == lines(quality.not_null([(n, t, ["id", "kind"]) for n, t in tables.items()]))
    assert watched.counts["full"] == {"id": 2, "kind": 2}


def test_written_tables_are_not_read_again_for_missing_values(spark, sf0001, tmp_path):
    land = jobs.Landing(spark, sf0001)
    materialize_core(land, Warehouse(spark, str(tmp_path)))
    checks = jobs.not_null_checks(spark, sf0001, land)
    plan = checks._jdf.queryExecution().executedPlan().toString()
    assert "mart_report_fact" not in plan and "mart_flat_listings" not in plan and "dim_neighbourhood" not in plan
    expected = jobs.not_null_checks(spark, sf0001)
    assert sorted(map(tuple, checks.collect())) == sorted(map(tuple, expected.collect()))
