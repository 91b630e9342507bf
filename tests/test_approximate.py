"""Approximate measures stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelwise.plans import jobs
from panelwise.plans.marts import usable


def test_approx_host_count_within_five_percent(spark, sf001):
    approx = jobs.approx_host_count(spark, sf001)
    exact = jobs.listing_fact(spark, sf001).groupBy("city", "snapshot_date").agg(
        F.count_distinct("host_id").alias("exact"))
    rows = approx.join(exact, ["city", "snapshot_date"]).collect()
    assert rows
    assert all(abs(r["approx_hosts"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_approx_median_rank_error(spark, sf001):
    fact = jobs.listing_fact(spark, sf001)
    approx = jobs.approx_district_median(spark, sf001)
    prices = fact.filter(usable()).select("district_key", "snapshot_date", "price_eur")
    ranks = (prices.join(approx, ["district_key", "snapshot_date"])
             .groupBy("district_key", "snapshot_date", "usable_count", "approx_median").agg(
                 F.count_if(F.col("price_eur") < F.col("approx_median")).alias("below"),
                 F.count_if(F.col("price_eur") <= F.col("approx_median")).alias("upto"),
                 F.count_if(F.col("price_eur") == F.col("approx_median")).alias("equal")))
    rows = ranks.collect()
    assert rows
    for r in rows:
        n = r["usable_count"]
        middle = (n + 1) / 2
        slack = max(1.0, 0.01 * n)
        assert r["equal"] >= 1
        assert r["below"] + 1 - slack <= middle <= r["upto"] + slack
    empty = approx.filter(F.col("usable_count") == 0).collect()
    assert all(r["approx_median"] is None for r in empty)
