"""Edge cases of the marts, measures and checks on small hand-built facts."""

from __future__ import annotations

import datetime as dt

from panelwise.plans import marts, measures, quality

from factory import make_fact

D1, D2, D3 = dt.date(2026, 1, 10), dt.date(2026, 3, 20), dt.date(2026, 6, 5)


def test_outlier_flag_is_strict_and_null_for_missing_price(spark):
    fact = make_fact(spark, [{"price_eur": 1000.0}, {"price_eur": 1000.01}, {"price_eur": None}])
    assert [r[0] for r in fact.orderBy("listing_id").select("is_price_outlier").collect()] == [False, True, None]


def test_district_with_only_outliers(spark):
    fact = make_fact(spark, [{"price_eur": 1500.0}, {"price_eur": 2000.0}])
    kpis = marts.district_kpis(fact)
    row = kpis.first()
    assert row["price_coverage_share"] == 1.0 and row["median_price_eur"] is None
    plaus = quality.price_plausibility(fact, kpis).collect()
    assert [r["reason"] for r in plaus] == ["Median ohne auswertbare Preise"]


def test_three_meanings_of_previous(spark):
    fact = make_fact(spark, [
        {"snapshot_date": D1, "price_eur": 100.0},
        {"snapshot_date": D2, "price_eur": None},
        {"snapshot_date": D3, "price_eur": 120.0},
    ])
    kpis = marts.district_kpis(fact)
    trend = marts.price_trend(kpis).orderBy("snapshot_date").collect()
    assert len(trend) == 2 and trend[1]["price_change_eur"] == 20.0 and trend[1]["price_change_share"] == 0.2
    dsd = marts.district_snapshot_dimension(fact).orderBy("snapshot_date").collect()
    assert len(dsd) == 3
    assert dsd[2]["district_price_change_eur"] == 20.0 and dsd[2]["district_prev_snapshot_date"] == D1
    assert dsd[1]["district_prev_median_price_eur"] is None
    assert [r["district_snapshot_id"] for r in dsd] == [1, 2, 3]
    x5 = measures.vs_previous_snapshot(fact).orderBy("snapshot_date").collect()
    assert x5[2]["previous_date"] == D2 and x5[2]["change_share"] is None


def test_previous_median_zero_gives_null_share(spark):
    fact = make_fact(spark, [{"snapshot_date": D1, "price_eur": 0.0}, {"snapshot_date": D2, "price_eur": 50.0}])
    trend = marts.price_trend(marts.district_kpis(fact)).orderBy("snapshot_date").collect()
    assert trend[1]["price_change_eur"] == 50.0 and trend[1]["price_change_share"] is None


def test_commercial_host_flag_and_shares(spark):
    fact = make_fact(spark, [{"host_listings_count": None, "host_id": 1}, {"host_listings_count": 1, "host_id": 2},
                             {"host_listings_count": 2, "host_id": 3}])
    assert [r[0] for r in fact.orderBy("listing_id").select("is_commercial_host").collect()] == [False, False, True]
    row = marts.district_kpis(fact).first()
    assert row["host_count"] == 3 and row["commercial_host_count"] == 1 and row["commercial_host_share"] == 0.3333


def test_unknown_district_key(spark):
    fact = make_fact(spark, [{"district": None, "price_eur": 10.0}])
    assert fact.first()["district_key"] == "Testburg|unbekannt"


def test_volume_drift_threshold_is_strict(spark):
    rows = ([{"city": "A", "snapshot_date": D1}] * 100 + [{"city": "A", "snapshot_date": D2}] * 130
            + [{"city": "B", "snapshot_date": D1}] * 100 + [{"city": "B", "snapshot_date": D2}] * 131)
    drift = quality.volume_drift(make_fact(spark, rows)).collect()
    assert [(r["city"], r["change_share"]) for r in drift] == [("B", 0.31)]


def test_eligibility_and_ties(spark):
    rows = []
    for d, n, price in [("Nord", 29, 300.0), ("Sued", 30, 100.0), ("West", 30, 100.0), ("Ost", 30, 200.0)]:
        rows += [{"district": d, "price_eur": price}] * n
    fact = make_fact(spark, rows)
    ext = measures.extreme_areas(fact).first()
    assert ext["dearest"] == "Ost" and ext["cheapest"] == "Sued / West"
    assert ext["cheapest_label"] == "Sued / West 100 €"
    ranking = measures.area_ranking(fact, k=1).filter("direction = 'bottom'").collect()
    assert sorted(r["district"] for r in ranking) == ["Sued", "West"]
    assert all(r["spread"] == 100.0 for r in ranking)


def test_weighted_rollup_equals_city_rows(spark):
    rows = ([{"district": "A", "availability_365": 0}] * 3 + [{"district": "A", "availability_365": 100}]
            + [{"district": "B", "availability_365": 0}] + [{"district": "B", "availability_365": 350}] * 5)
    row = measures.weighted_city_shares(make_fact(spark, rows)).first()
    assert row["base_count"] == 10 and row["share_blocked"] == 0.4 and row["share_300plus"] == 0.5


def test_median_is_null_not_zero_without_rows(spark):
    fact = make_fact(spark, [{"price_eur": None, "room_type": "Private room"}])
    row = measures.median_price(fact).first()
    assert row["median_all"] is None and row["median_entire"] is None and row["usable_count"] == 0


def test_midpoint_of_two_prices_rounds_up(spark):
    fact = make_fact(spark, [{"price_eur": 10.0}, {"price_eur": 10.01}])
    assert marts.district_kpis(fact).first()["median_price_eur"] == 10.01


def test_huge_price_does_not_end_the_estimator_comparison(spark):
    fact = make_fact(spark, [{"price_eur": 1e17}, {"price_eur": 100.0}])
    row = measures.estimator_comparison(fact).first()
    assert row["mean_priced"] == (1e17 + 100.0) / 2 and row["mean_usable"] == 100.0


def test_measures_start_no_job_before_they_are_read(spark):
    fact = make_fact(spark, [{"snapshot_date": D1, "price_eur": 100.0}, {"snapshot_date": D2, "price_eur": 110.0}])
    spark.sparkContext.setJobGroup("building", "plans only")
    try:
        measures.latest_summary(fact)
        measures.price_index(fact)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
