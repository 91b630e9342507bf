"""Snapshot tables that change from one whole version to the next."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelwise.sources.versioned import ConcurrentLoad, VersionedTable, with_columns_of

from factory import make_fact

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def fact(spark):
    return make_fact(spark, [{"listing_id": k, "snapshot_date": d, "city": c} for k in (1, 2, 3) for d in (D1, D2) for c in ("A b", "Ü/x")])


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_load_that_stops_before_the_switch_changes_nothing(spark, tmp_path, fact, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    table.load(fact)
    want, reader = _rows(fact), table.read()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(table, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.load(fact.filter(F.col("snapshot_date") == D1).withColumn("price_eur", F.lit(0.0)))
    assert _rows(table.read()) == want
    table.load(fact.filter(F.col("snapshot_date") == D1).withColumn("price_eur", F.lit(0.0)))
    assert _rows(reader) == want and table.read().filter("price_eur = 0").count() == 6


def test_of_two_loads_at_once_one_has_to_run_again(spark, tmp_path, fact):
    table = VersionedTable(spark, str(tmp_path))
    table.load(fact)
    begun = table.current()
    table.load(fact.filter(F.col("snapshot_date") == D2))
    with pytest.raises(ConcurrentLoad):
        table.publish(begun, begun.columns, begun.parts)


def test_columns_change_without_writing_rows(spark, tmp_path, fact):
    table = VersionedTable(spark, str(tmp_path))
    table.load(fact.drop("reviews_ltm").withColumn("retired", F.lit(1)).withColumn("min_nights", F.col("min_nights").cast("string")))
    before = _files(tmp_path)
    table.take_columns(fact.schema)
    assert _files(tmp_path) == before
    assert _rows(table.read()) == _rows(fact.withColumn("reviews_ltm", F.lit(None).cast("bigint")))


def test_a_value_that_does_not_fit_its_new_type_is_null(spark):
    old = spark.createDataFrame([("5", 1), ("x", 2), (None, 3)], "a string, gone int")
    new = spark.createDataFrame([], "a bigint, b date").schema
    assert [tuple(r) for r in with_columns_of(old, new).collect()] == [(5, None), (None, None), (None, None)]


def test_no_version_and_no_rows(spark, tmp_path, fact):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.load(fact.limit(0))
    assert table.read().count() == 0 and table.read().columns == fact.columns
