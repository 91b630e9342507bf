"""Price measures over stored price counts: exact medians, few rows read."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from panelwise.plans import jobs, measures
from panelwise.sources.warehouse import Warehouse

from factory import make_fact

MAR, JUN, JUL = dt.date(2026, 3, 31), dt.date(2026, 6, 1), dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [{"city": rng.choice("AB"), "district": rng.choice(("N", "S", None)), "snapshot_date": rng.choice((MAR, JUN, JUL)),
             "price_eur": rng.choice((None, 40.0, 55.5, 80.0, 99.0, 1000.0, 2500.0)), "room_type": rng.choice(("Entire home/apt", "Private room"))}
            for _ in range(400)]


def median(rows, **where):
    prices = [r["price_eur"] for r in rows if r["room_type"].startswith("Entire") and r["price_eur"] and r["price_eur"] <= 1000
              and all(r[k] == v for k, v in where.items())]
    return statistics.median(prices) if prices else None


def test_counts_merge_to_exact_medians(spark, rows):
    fact = make_fact(spark, rows)
    counts = measures.price_counts(fact)
    assert counts.count() < fact.count() and measures.price_counts(counts) is counts
    for source in (fact, counts):
        index = {(r.city, r.snapshot_date): r for r in measures.price_index(source).collect()}
        assert {k: r.median for k, r in index.items()} == {(c, d): median(rows, city=c, snapshot_date=d) for c in "AB" for d in (MAR, JUN, JUL)}
        assert index["A", JUL].price_index == pytest.approx(100 * median(rows, city="A", snapshot_date=JUL) / median(rows, city="A", snapshot_date=MAR))
        gaps = {(r.city, r.district): (r.median_a, r.median_b) for r in measures.period_gap(source).collect()}
        assert gaps == {(c, d): (median(rows, city=c, district=d, snapshot_date=MAR), median(rows, city=c, district=d, snapshot_date=JUN))
                        for c in "AB" for d in ("N", "S", None)}
        pooled = {r.city: r.range_median for r in measures.change_to_range(source, MAR, JUN).collect()}
        assert pooled == {c: median([r for r in rows if r["snapshot_date"] != JUL], city=c) for c in "AB"}
        latest = {r.city: r.entire_count for r in measures.latest_summary(source).collect()}
        assert latest == {c: sum(r["city"] == c and r["snapshot_date"] == JUL and r["room_type"].startswith("Entire") for r in rows) for c in "AB"}


def test_growth_between_pinned_dates(spark):
    fact = make_fact(spark, [{"city": c, "snapshot_date": d, "price_eur": p} for c in "AB" for d, p in ((MAR, 100.0), (JUN, 110.0), (JUL, 130.0))])
    pins = spark.createDataFrame([("A", JUN, JUL)], "city string, start_date date, end_date date")
    found = {r.city: (r.start_median, r.end_median) for r in measures.cagr_pinned(measures.price_counts(fact), pins).collect()}
    assert found == {"A": (110.0, 130.0), "B": (100.0, 130.0)}
    base = {r.city: (r.baseline_date, r.baseline_median, r.pinned_median) for r in measures.baseline(fact, pins).collect()}
    assert base == {"A": (MAR, 100.0, 110.0), "B": (MAR, 100.0, None)}


def test_two_months_read_only_their_partitions(spark, rows, tmp_path):
    stored = Warehouse(spark, str(tmp_path)).write("counts", measures.price_counts(make_fact(spark, rows)), ["snapshot_date"])
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # plans cut long filters short
    plan = measures.period_gap(stored)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: [", 1)[1].split("PushedFilters", 1)[0]
    assert "2026-03-01" in filters and "2026-07-01" in filters


@pytest.mark.parametrize("name", ["price_baseline", "price_index", "annualized_price_index", "price_cagr", "price_cagr_pinned", "change_to_date_range",
                                  "period_price_gap", "latest_snapshot_gap", "latest_snapshot_summary", "district_ranking_top5", "first_to_last_change"])
def test_measures_read_stored_counts_only(spark, sf0001, name):
    files = getattr(jobs, name)(spark, sf0001).inputFiles()
    assert any("/price_counts/" in f for f in files) and not any("listing_rows" in f for f in files)
