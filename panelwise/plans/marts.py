"""Warehouse tables built from staged listing snapshots.

Dependency order::

    raw listings + room types -> stage_listings -> listing_fact -> snapshot_dimension
                                                            |-> district aggregates -> district_kpis -> price_trend
                                                            |                      |-> district_snapshot_dimension
                                                            |                      '-> availability_profile
                                                            |-> flat_listings (+ area_dimension)
                                                            '-> report_fact (+ district_snapshot_dimension)
    area lists -> stage_areas -> area_dimension (+ stage_listings)

Medians and shares are never combined from coarser tables; each is
aggregated from listing rows.  District KPIs, the district-snapshot dimension
and the availability profile are projections of one wide aggregate, so a
build that needs all three aggregates the fact once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.aggregates import bucket_share, count_where, exact_mean, median_where
from panelwise.functions.scalar import (
    analysis_level, area_key, composite_key, date_parts, month_label, round_half_up,
    round_ratio_of, unify_level,
)
from panelwise.operators.joins import enrich, previous_valid
from panelwise.operators.windows import dense_id, dense_row_id, with_previous

PRICE_CAP = 1000.0
ENTIRE_HOME = "Entire home/apt"

STAGED_COLUMNS = [
    "listing_id", "city", "snapshot_date", "source_file", "listing_name", "host_id", "host_name",
    "district", "subdistrict", "analysis_district", "analysis_level", "latitude", "longitude",
    "room_type", "room_type_label", "room_category", "price_eur", "has_price", "min_nights",
    "review_count", "last_review_date", "reviews_per_month", "host_listings_count",
    "availability_365", "reviews_ltm", "license", "is_entire_home", "is_commercial_host",
]

FACT_COLUMNS = [
    "listing_snapshot_key", "district_key", "listing_id", "city", "snapshot_date", "district",
    "subdistrict", "analysis_level", "room_type", "room_type_label", "room_category",
    "is_entire_home", "is_commercial_host", "host_id", "host_listings_count", "price_eur",
    "has_price", "is_price_outlier", "min_nights", "availability_365", "review_count",
    "reviews_ltm", "reviews_per_month", "last_review_date", "latitude", "longitude",
]


def usable() -> Column:
    """A price that counts: present and not an outlier."""
    return F.col("has_price") & ~F.col("is_price_outlier")


def stage_listings(raw: DataFrame, room_types: DataFrame) -> DataFrame:
    """Add the analysis district and level, room labels and three flags. No filter."""
    rooms = room_types.select("room_type", "room_type_label", "room_category")
    staged = enrich(raw, rooms, "room_type", "left").withColumns({
        "analysis_district": unify_level("district", "subdistrict"),
        "analysis_level": analysis_level("district"),
        "has_price": F.col("price_eur").isNotNull(),
        "is_entire_home": F.col("room_type") == F.lit(ENTIRE_HOME),
        "is_commercial_host": F.coalesce(F.col("host_listings_count"), F.lit(0)) > 1,
    })
    return staged.select(*STAGED_COLUMNS)


def stage_areas(areas: DataFrame) -> DataFrame:
    """Area lookup with its analysis district; rows without one are dropped."""
    return (areas.filter(F.col("district").isNotNull() | F.col("subdistrict").isNotNull())
            .select("city", "district", "subdistrict",
                    unify_level("district", "subdistrict").alias("analysis_district")))


def listing_fact(staged: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """The listing-snapshot fact: row key, district key and the outlier flag.

    ``district`` becomes the analysis district.  Rows above ``cap`` are
    flagged, never dropped; a NULL price gives a NULL flag.
    """
    return staged.select(
        composite_key("city", "snapshot_date", "listing_id").alias("listing_snapshot_key"),
        area_key("city", "analysis_district").alias("district_key"),
        "listing_id", "city", "snapshot_date",
        F.col("analysis_district").alias("district"),
        "subdistrict", "analysis_level", "room_type", "room_type_label", "room_category",
        "is_entire_home", "is_commercial_host", "host_id", "host_listings_count", "price_eur",
        "has_price", (F.col("price_eur") > F.lit(cap)).alias("is_price_outlier"),
        "min_nights", "availability_365", "review_count", "reviews_ltm", "reviews_per_month",
        "last_review_date", "latitude", "longitude",
    )


def area_dimension(areas_staged: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per district of the area lists: key, subdistrict count, listing centroid.

    Driven by the lists, so a district seen only in listings is absent.
    """
    lists = (areas_staged.groupBy("city", F.col("analysis_district").alias("district"))
             .agg(F.count_distinct("subdistrict").alias("subdistrict_count")))
    centroids = (staged.groupBy("city", F.col("analysis_district").alias("district"))
                 .agg(exact_mean("latitude", 6).alias("centroid_latitude"),
                      exact_mean("longitude", 6).alias("centroid_longitude")))
    return (lists.join(centroids, ["city", "district"], "left")
            .select(area_key("city", "district").alias("district_key"), "city", "district",
                    "subdistrict_count", "centroid_latitude", "centroid_longitude"))


def snapshot_dimension(fact: DataFrame) -> DataFrame:
    """One row per snapshot date: dense key, German month label, parts, sort key."""
    dates = fact.select("snapshot_date").distinct()
    return (dense_id(dates, ["snapshot_date"], "snapshot_key")
            .select("snapshot_key", "snapshot_date",
                    month_label("snapshot_date").alias("snapshot_label"),
                    *date_parts("snapshot_date"),
                    F.date_format("snapshot_date", "yyyy-MM").alias("snapshot_sort"))
            .orderBy("snapshot_date"))


def row_kpi_aggregates() -> list[Column]:
    """The KPIs that are plain (non-distinct) aggregates over fact rows.

    Shares are derived afterwards by :func:`kpi_shares` from the counts.
    """
    n = F.count(F.lit(1))
    return [
        n.alias("listing_count"),
        count_where(F.col("is_entire_home")).alias("entire_home_count"),
        count_where(F.col("has_price")).alias("listings_with_price"),
        # Two prices' midpoint has no exact double: 10.005 would round down.
        F.round(median_where("price_eur", usable()).cast("decimal(24,6)"), 2).cast("double").alias("median_price_eur"),
        exact_mean(F.when(usable(), F.col("price_eur")), 2).alias("avg_price_eur"),
        count_where(F.col("is_price_outlier")).alias("price_outlier_count"),
        F.sum("availability_365").alias("__avail_sum"), F.count("availability_365").alias("__avail_n"),
        F.sum("reviews_ltm").alias("__ltm_sum"), F.count("reviews_ltm").alias("__ltm_n"),
        count_where(F.col("is_commercial_host")).alias("__commercial_rows"),
    ]


def kpi_shares() -> dict[str, Column]:
    """Shares and means of the KPIs, from the counts of :func:`row_kpi_aggregates`."""
    return {
        "entire_home_share": round_ratio_of("entire_home_count", "listing_count", 4),
        "price_coverage_share": round_ratio_of("listings_with_price", "listing_count", 4),
        "avg_availability_365": round_ratio_of("__avail_sum", "__avail_n", 1),
        "avg_reviews_ltm": round_ratio_of("__ltm_sum", "__ltm_n", 1),
        "listings_from_commercial_hosts_share": round_ratio_of("__commercial_rows", "listing_count", 4),
    }


def host_counts(fact: DataFrame, by: list[str]) -> DataFrame:
    """Distinct hosts and distinct commercial hosts per group.

    Rows are first reduced to one per (group, host) -- map-side, so a host
    holding a large share of all rows shrinks to one row per task before the
    shuffle -- and then counted.  This keeps the distinct counts out of the
    main aggregate, where they would multiply its input rows.
    """
    per_host = (fact.filter(F.col("host_id").isNotNull()).groupBy(*by, "host_id")
                .agg(F.bool_or(F.coalesce(F.col("is_commercial_host"), F.lit(False))).alias("__commercial")))
    return per_host.groupBy(*by).agg(
        F.count(F.lit(1)).alias("host_count"),
        count_where(F.col("__commercial")).alias("commercial_host_count"),
    )


def _join_groups(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Left join of two per-group tables on ``by``, NULL keys matching NULL keys."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in by]
    return left.join(r, cond, "left").drop(*[f"__r_{c}" for c in by])


def kpi_table(fact: DataFrame, by: list[str], extra: list[Column] | None = None) -> DataFrame:
    """All fourteen KPIs per group ``by`` (plus ``extra`` row aggregates)."""
    rows = fact.groupBy(*by).agg(*row_kpi_aggregates(), *(extra or [])).withColumns(kpi_shares())
    hosts = host_counts(fact, by)
    out = _join_groups(rows, hosts, by).withColumns({
        "host_count": F.coalesce(F.col("host_count"), F.lit(0)).cast("bigint"),
        "commercial_host_count": F.coalesce(F.col("commercial_host_count"), F.lit(0)).cast("bigint"),
    })
    out = out.withColumn("commercial_host_share", round_ratio_of("commercial_host_count", "host_count", 4))
    return out.drop("__avail_sum", "__avail_n", "__ltm_sum", "__ltm_n", "__commercial_rows")


def availability_aggregates() -> list[Column]:
    """Availability shape per group: counts, exact median and the bucket counts behind the shares."""
    days = F.col("availability_365")
    active = days > 0
    return [
        count_where(active).alias("avail_active_count"),
        F.sum(F.when(active, days)).alias("__active_sum"),
        round_half_up(median_where(days), 1).alias("avail_median_all"),
        count_where(days == 0).alias("__blocked_rows"),
        count_where(days.between(1, 89)).alias("__1_89_rows"),
        count_where(days.between(90, 299)).alias("__90_299_rows"),
        count_where(days >= 300).alias("__300plus_rows"),
    ]


def availability_shares() -> dict[str, Column]:
    """Mean over active listings and the four bucket shares (NULL days stay in the denominator)."""
    return {
        "avail_mean_active": round_ratio_of("__active_sum", "avail_active_count", 1),
        "share_blocked": round_ratio_of("__blocked_rows", "listing_count", 4),
        "share_1_89": round_ratio_of("__1_89_rows", "listing_count", 4),
        "share_90_299": round_ratio_of("__90_299_rows", "listing_count", 4),
        "share_300plus": round_ratio_of("__300plus_rows", "listing_count", 4),
    }


DISTRICT_GRAIN = ["district_key", "city", "district", "snapshot_date"]


def district_aggregates(fact: DataFrame) -> DataFrame:
    """One wide row per district and date with every KPI and availability measure.

    Catalyst drops the aggregates a projection does not use, so each table
    below pays only for its own columns.
    """
    table = kpi_table(fact, DISTRICT_GRAIN, availability_aggregates()).withColumns(availability_shares())
    return table.drop("__active_sum", "__blocked_rows", "__1_89_rows", "__90_299_rows", "__300plus_rows")


KPI_COLUMNS = [
    "listing_count", "entire_home_count", "entire_home_share", "listings_with_price",
    "price_coverage_share", "median_price_eur", "avg_price_eur", "price_outlier_count",
    "avg_availability_365", "avg_reviews_ltm", "host_count", "commercial_host_count",
    "commercial_host_share", "listings_from_commercial_hosts_share",
]


def district_kpis(fact: DataFrame, aggregates: DataFrame | None = None) -> DataFrame:
    """Fourteen KPIs per district and snapshot date."""
    agg = aggregates if aggregates is not None else district_aggregates(fact)
    return agg.select(*DISTRICT_GRAIN, *KPI_COLUMNS)


def exact_change(cur: Column | str, prev: Column | str, digits_abs: int = 2, digits_rel: int = 4) -> tuple[Column, Column]:
    """Absolute and relative change of two decimal amounts, rounded exactly.

    The relative change is NULL when ``prev`` is NULL or 0.
    """
    c = (F.col(cur) if isinstance(cur, str) else cur).cast("decimal(24,6)")
    p = (F.col(prev) if isinstance(prev, str) else prev).cast("decimal(24,6)")
    absolute = F.round(c - p, digits_abs).cast("double")
    relative = F.when(p != 0, F.round((c - p) / p, digits_rel)).cast("double")
    return absolute, relative


def price_trend(kpis: DataFrame) -> DataFrame:
    """Median per district over its priced snapshots, with change to the previous priced one."""
    priced = kpis.filter(F.col("median_price_eur").isNotNull())
    trend = with_previous(priced, ["city", "district"], "snapshot_date",
                          ["median_price_eur", "snapshot_date"])
    change_abs, change_rel = exact_change("median_price_eur", "previous_median_price_eur")
    return trend.select(
        "city", "district", "snapshot_date", "median_price_eur", "listing_count",
        "listings_with_price", "previous_median_price_eur", "previous_snapshot_date",
        change_abs.alias("price_change_eur"), change_rel.alias("price_change_share"),
    )


DSD_COLUMNS = [
    "district_snapshot_id", "district_key", "city", "district", "snapshot_date", "snapshot_label",
    "district_listing_count", "district_entire_home_count", "district_entire_home_share",
    "district_listings_with_price", "district_price_coverage_share", "district_median_price_eur",
    "district_avg_price_eur", "district_price_outlier_count", "district_avg_availability_365",
    "district_median_availability_365", "district_share_availability_zero",
    "district_share_availability_300plus", "district_avg_availability_active",
    "district_avg_reviews_ltm", "district_host_count", "district_commercial_host_count",
    "district_commercial_host_share", "district_commercial_listings_share",
    "district_prev_median_price_eur", "district_prev_snapshot_date", "district_price_change_eur",
    "district_price_change_share",
]


def numbered_district_aggregates(fact: DataFrame) -> DataFrame:
    """The wide district aggregate with its dense id and month label.

    The id numbers (district_key, snapshot_date) 1..n.  The table has one
    row per district and date, a size bounded by the area model rather than
    by listings, so a single ordered window is fine.
    """
    agg = district_aggregates(fact)
    return (dense_id(agg, ["district_key", "snapshot_date"], "district_snapshot_id")
            .withColumn("snapshot_label", month_label("snapshot_date")))


def district_snapshot_dimension(fact: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """District KPIs plus availability shape, label, dense id and change since the previous priced date.

    Unpriced dates are kept; the previous median looks past them.
    """
    agg = numbered if numbered is not None else numbered_district_aggregates(fact)
    prev = previous_valid(agg, ["district_key"], "snapshot_date", "median_price_eur",
                          "__prev_median", "__prev_date")
    priced = F.col("median_price_eur").isNotNull()
    change_abs, change_rel = exact_change("median_price_eur", "__prev_median")
    renamed = {c: f"district_{c}" for c in KPI_COLUMNS}
    renamed["listings_from_commercial_hosts_share"] = "district_commercial_listings_share"
    return prev.select(
        "district_snapshot_id", "district_key", "city", "district", "snapshot_date", "snapshot_label",
        *[F.col(c).alias(renamed[c]) for c in KPI_COLUMNS[:10]],
        F.col("avail_median_all").alias("district_median_availability_365"),
        F.col("share_blocked").alias("district_share_availability_zero"),
        F.col("share_300plus").alias("district_share_availability_300plus"),
        F.col("avail_mean_active").alias("district_avg_availability_active"),
        *[F.col(c).alias(renamed[c]) for c in KPI_COLUMNS[10:]],
        F.when(priced, F.col("__prev_median")).alias("district_prev_median_price_eur"),
        F.when(priced, F.col("__prev_date")).alias("district_prev_snapshot_date"),
        F.when(priced, change_abs).alias("district_price_change_eur"),
        F.when(priced, change_rel).alias("district_price_change_share"),
    ).select(*DSD_COLUMNS)


def availability_profile(fact: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Availability profile per district and date with the district-snapshot id and label."""
    agg = numbered if numbered is not None else numbered_district_aggregates(fact)
    return agg.select(
        "district_snapshot_id", "district_key", "city", "district", "snapshot_date", "snapshot_label",
        F.col("listing_count").alias("avail_base_count"), "avail_active_count",
        F.col("avg_availability_365").alias("avail_mean_all"), "avail_median_all",
        "avail_mean_active", "share_blocked", "share_1_89", "share_90_299", "share_300plus",
        "listings_with_price", "price_coverage_share", "median_price_eur", "avg_price_eur",
    )


FLAT_COLUMNS = [
    "listing_snapshot_key", "listing_id", "district_key", "city", "snapshot_date", "snapshot_year",
    "snapshot_quarter", "snapshot_month", "district", "subdistrict", "subdistrict_count",
    "centroid_latitude", "centroid_longitude", "room_type", "room_type_label", "room_category",
    "is_entire_home", "is_commercial_host", "host_id", "host_listings_count", "price_eur",
    "has_price", "is_price_outlier", "min_nights", "availability_365", "review_count",
    "reviews_ltm", "reviews_per_month", "last_review_date", "latitude", "longitude",
]


def flat_listings(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """The fact with date parts and its district's subdistrict count and centroid."""
    geo = areas.select("district_key", "subdistrict_count", "centroid_latitude", "centroid_longitude")
    parts = {"snapshot_year", "snapshot_quarter", "snapshot_month"}
    # One row per listed district; without the hint Spark shuffles the fact before it sees how few they are.
    return (enrich(fact, F.broadcast(geo), "district_key", "left")
            .select(*[c for c in FLAT_COLUMNS if c not in parts], *date_parts("snapshot_date"))
            .select(*FLAT_COLUMNS))


REPORT_COLUMNS = ["listing_snapshot_id", "district_snapshot_id"] + [
    c for c in FLAT_COLUMNS if c != "listing_snapshot_key"
]
REPORT_COLUMNS.insert(REPORT_COLUMNS.index("district"), "snapshot_label")


def report_fact(fact: DataFrame, district_snapshots: DataFrame, areas: DataFrame) -> DataFrame:
    """Slim report fact: dense row id, district-snapshot id as foreign key, month label."""
    flat = flat_listings(fact, areas).drop("listing_snapshot_key")
    ids = district_snapshots.select("district_key", "snapshot_date", "district_snapshot_id", "snapshot_label")
    numbered = dense_row_id(flat, ["city", "snapshot_date", "listing_id"], "listing_snapshot_id")
    return enrich(numbered, F.broadcast(ids), ["district_key", "snapshot_date"], "left").select(*REPORT_COLUMNS)
