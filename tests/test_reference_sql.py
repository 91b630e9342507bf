"""Each job equals its independently written reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from panelwise.plans import jobs
from panelwise.plans.reference_sql import BY_QUERY

from helpers import duck, duck_rows, spark_rows

JOB = {name: getattr(jobs, name) for name in BY_QUERY if hasattr(jobs, name)}
JOB.update({
    "discover_snapshot_files": jobs.discover_snapshot_files,
    "load_summary_snapshots": jobs.load_summary_snapshots,
    "stage_listings": jobs.stage_listings,
    "build_listing_fact": jobs.listing_fact,
    "district_kpis": jobs.district_kpis,
    "district_price_trend": jobs.district_price_trend,
    "median_price": jobs.median_price,
    "price_coverage": jobs.price_coverage,
    "snapshot_dimension": jobs.snapshot_dimension,
    "volume_drift": jobs.volume_drift,
    "room_type_mix": jobs.room_type_mix,
    "host_portfolio": jobs.host_portfolio,
    "coverage_profile": jobs.coverage_profile,
    "duplicate_listing_snapshots": jobs.duplicate_listing_snapshots,
    "change_vs_previous_snapshot": jobs.change_vs_previous_snapshot,
    "price_index": jobs.price_index,
    "detail_summary_reconcile": jobs.detail_summary_reconcile,
})


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, sf001, con, name):
    got, cols = spark_rows(JOB[name](spark, sf001))
    want = duck_rows(con, BY_QUERY[name], cols)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    got, cols = spark_rows(JOB[name](spark, odd_dir))
    want = duck_rows(odd_con, BY_QUERY[name], cols)
    assert len(got) == len(want)
    assert [g for g, w in zip(got, want) if g != w] == []
