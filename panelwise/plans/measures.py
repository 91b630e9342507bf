"""Measures and analyses over the listing fact.

A measure is an aggregate evaluated under the caller's grouping: each
function takes the fact (already filtered by the caller) and returns one row
per group.  Medians are exact and always taken from listing rows, never from
coarser medians.  "Usable" prices are present and not outliers; "median
price" of the index measures means the usable median over entire homes.

Where a measure compares dates ("previous", "first", "baseline"), it first
aggregates per (group, date) -- a table bounded by groups times snapshot
dates -- and then uses windows or ``min_by``/``max_by`` over those rows.

Measures that compare prices over dates take either the fact or its price
counts (:func:`price_counts`): how often each price occurs per district and
date.  Counts merge to any coarser group and still give exact medians, so one
stored table of them, much smaller than the fact, serves all these measures.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.aggregates import count_where, exact_mean, median_where
from panelwise.functions.scalar import (
    GERMAN_MONTHS, annualize, format_amount, month_label, ratio_minus_one, relative_change, round_ratio,
    safe_divide, years_between,
)
from panelwise.operators.ranking import join_labels, top_k_with_ties
from panelwise.plans.marts import kpi_table, usable

DISTRICT = ["city", "district"]
DISTRICT_DATE = ["city", "district", "snapshot_date"]
CITY_DATE = ["city", "snapshot_date"]


PRICE_FIELDS = ["price_eur", "is_entire_home", "has_price", "is_price_outlier"]


def usable_entire() -> Column:
    return usable() & F.col("is_entire_home")


def price_counts(fact: DataFrame, by: list[str] = DISTRICT_DATE) -> DataFrame:
    """Rows per group, date, price and price flags, as ``price_rows``; price counts come back as they are."""
    if "price_rows" in fact.columns:
        return fact
    levels = dict.fromkeys([*by, "snapshot_date", *PRICE_FIELDS])
    return fact.groupBy(*levels).agg(F.count(F.lit(1)).alias("price_rows"))


def _median(pred: Column) -> Column:
    """Exact median price over the counted rows where ``pred`` holds."""
    return F.percentile(F.when(pred, F.col("price_eur")), F.lit(0.5), F.col("price_rows"))


def _rows(pred: Column) -> Column:
    """Counted rows where ``pred`` holds."""
    return F.coalesce(F.sum(F.when(pred, F.col("price_rows"))), F.lit(0))


def median_price(fact: DataFrame, by: list[str] = DISTRICT_DATE) -> DataFrame:
    """Median of usable prices, all room types and entire homes, with their counts."""
    return fact.groupBy(*by).agg(
        count_where(usable()).alias("usable_count"),
        median_where("price_eur", usable()).alias("median_all"),
        count_where(usable_entire()).alias("usable_entire_count"),
        median_where("price_eur", usable_entire()).alias("median_entire"),
    )


def price_coverage(fact: DataFrame, by: list[str] = DISTRICT_DATE) -> DataFrame:
    """Rows, priced rows (outliers included), their unrounded share, outliers."""
    n = F.count(F.lit(1))
    return fact.groupBy(*by).agg(
        n.alias("row_count"),
        count_where(F.col("has_price")).alias("priced_count"),
        (count_where(F.col("has_price")) / n).alias("coverage_share"),
        count_where(F.col("is_price_outlier")).alias("outlier_count"),
    )


def parent_median(fact: DataFrame, by: list[str] = DISTRICT_DATE, drop: str = "district") -> DataFrame:
    """Each group's usable median beside the median of its parent group (``by`` minus ``drop``).

    The parent median is pooled over the parent's listing rows.
    """
    parent = [c for c in by if c != drop]
    child = fact.groupBy(*by).agg(median_where("price_eur", usable()).alias("district_median"))
    whole = fact.groupBy(*parent).agg(median_where("price_eur", usable()).alias("city_median"))
    return child.join(whole, parent, "left").select(*by, "district_median", "city_median")


def availability_stats(fact: DataFrame, by: list[str] = DISTRICT_DATE) -> DataFrame:
    """Entire homes: count, exact median free days, mean free days among active ones."""
    days = F.col("availability_365")
    return (fact.filter(F.col("is_entire_home")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("entire_count"),
        median_where(days).alias("median_availability"),
        exact_mean(F.when(days > 0, days), integral=True).alias("mean_active"),
    ))


def vs_previous_snapshot(fact: DataFrame, by: list[str] = DISTRICT) -> DataFrame:
    """Usable median against the immediately preceding date of the group, priced or not."""
    per_date = price_counts(fact, by).groupBy(*by, "snapshot_date").agg(_median(usable()).alias("median"))
    w = Window.partitionBy(*by).orderBy("snapshot_date")
    return (per_date
            .withColumn("previous_date", F.lag("snapshot_date").over(w))
            .withColumn("previous_median", F.lag("median").over(w))
            .withColumn("change_share", relative_change("median", "previous_median"))
            .select(*by, "snapshot_date", "median", "previous_date", "previous_median", "change_share"))


def entire_medians(fact: DataFrame, by: list[str]) -> DataFrame:
    """Per group and date: the usable entire-home median (NULL when none)."""
    return price_counts(fact, by).groupBy(*by, "snapshot_date").agg(_median(usable_entire()).alias("median"))


def first_to_last(fact: DataFrame, by: list[str] = DISTRICT) -> DataFrame:
    """First and last date of each group, priced or not, their medians and the change."""
    per_date = entire_medians(fact, by)
    return (per_date.groupBy(*by).agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.min_by("median", "snapshot_date").alias("first_median"),
        F.max_by("median", "snapshot_date").alias("last_median"),
    ).withColumn("change_share", ratio_minus_one("last_median", "first_median")))


def _baseline(per_date: DataFrame, by: list[str]) -> DataFrame:
    """First date with a median and that median, per group."""
    return (per_date.filter(F.col("median").isNotNull()).groupBy(*by).agg(
        F.min("snapshot_date").alias("baseline_date"),
        F.min_by("median", "snapshot_date").alias("baseline_median"),
    ))


def baseline(fact: DataFrame, endpoints: DataFrame | None = None, by: list[str] = ["city"]) -> DataFrame:
    """First priced date and its median per group, plus the median at a pinned start date."""
    per_date = entire_medians(fact, by)
    groups = fact.select(*by).distinct()
    out = groups.join(_baseline(per_date, by), by, "left")
    if endpoints is None:
        return out.withColumns({"pinned_date": F.lit(None).cast("date"), "pinned_median": F.lit(None).cast("double")})
    pins = endpoints.select(*by, F.col("start_date").alias("pinned_date"))
    at = per_date.select(*by, F.col("snapshot_date").alias("pinned_date"), F.col("median").alias("pinned_median"))
    return (out.join(pins, by, "left").join(at, [*by, "pinned_date"], "left")
            .select(*by, "baseline_date", "baseline_median", "pinned_date", "pinned_median"))


def price_index(fact: DataFrame, by: list[str] = ["city"]) -> DataFrame:
    """Median as an index of the first priced date (=100) and total growth; gaps stay NULL."""
    per_date = entire_medians(fact, by)
    base = _baseline(per_date, by)
    ratio = safe_divide("median", "baseline_median")
    return (per_date.join(base, by, "left").select(
        *by, "snapshot_date", "median", "baseline_median",
        (ratio * 100).alias("price_index"), (ratio - 1).alias("growth"),
    ))


def annualized_index(fact: DataFrame, by: list[str] = ["city"]) -> DataFrame:
    """Yearly growth since the baseline as an index: ``(median / baseline) ^ (1 / years) * 100``."""
    per_date = entire_medians(fact, by)
    base = _baseline(per_date, by)
    years = years_between("baseline_date", "snapshot_date")
    ratio = safe_divide("median", "baseline_median")
    return (per_date.join(base, by, "left").select(
        *by, "snapshot_date", "median", "baseline_date", years.alias("years"),
        (annualize(ratio, years) * 100).alias("annual_index"),
    ))


def _cagr(start_median: Column, end_median: Column, years: Column) -> Column:
    ok = (years > 0) & (start_median > 0) & end_median.isNotNull()
    return F.when(ok, F.pow(end_median / start_median, F.lit(1.0) / years) - 1)


def cagr(fact: DataFrame, by: list[str] = ["city"]) -> DataFrame:
    """Compound yearly growth from the first to the last priced date."""
    per_date = entire_medians(fact, by).filter(F.col("median").isNotNull())
    spans = per_date.groupBy(*by).agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.min_by("median", "snapshot_date").alias("first_median"),
        F.max_by("median", "snapshot_date").alias("last_median"),
    )
    groups = fact.select(*by).distinct()
    years = years_between("first_date", "last_date")
    return (groups.join(spans, by, "left").select(
        *by, "first_date", "last_date", "first_median", "last_median", years.alias("years"),
        _cagr(F.col("first_median"), F.col("last_median"), years).alias("cagr"),
    ))


def cagr_pinned(fact: DataFrame, endpoints: DataFrame, by: list[str] = ["city"]) -> DataFrame:
    """Growth between pinned start and end dates per group, spans computed from the dates.

    A group without pinned dates uses its first and last priced dates.
    """
    per_date = entire_medians(fact, by)
    fallback = cagr(fact, by).select(*by, "first_date", "last_date")
    pins = endpoints.select(*by, "start_date", "end_date")
    dates = (fallback.join(pins, by, "left").select(
        *by, F.coalesce("start_date", "first_date").alias("start_date"),
        F.when(F.col("start_date").isNotNull(), F.col("end_date")).otherwise(F.col("last_date")).alias("end_date")))
    at = per_date.select(*by, "snapshot_date", "median")
    years = years_between("start_date", "end_date")
    out = (dates
           .join(at.withColumnsRenamed({"snapshot_date": "start_date", "median": "start_median"}), [*by, "start_date"], "left")
           .join(at.withColumnsRenamed({"snapshot_date": "end_date", "median": "end_median"}), [*by, "end_date"], "left"))
    return out.select(*by, "start_date", "end_date", "start_median", "end_median", years.alias("years"),
                      _cagr(F.col("start_median"), F.col("end_median"), years).alias("cagr"))


def change_to_range(fact: DataFrame, lo: dt.date = dt.date(2026, 6, 1), hi: dt.date = dt.date(2026, 6, 30),
                    by: list[str] = ["city"]) -> DataFrame:
    """Median pooled over the dates in ``[lo, hi]`` and its change from the group's first date."""
    in_range = F.col("snapshot_date").between(F.lit(lo), F.lit(hi))
    pooled = price_counts(fact, by).groupBy(*by).agg(_median(usable_entire() & in_range).alias("range_median"))
    first = first_to_last(fact, by).select(*by, "first_date", "first_median")
    return (pooled.join(first, by, "left")
            .withColumn("change_share", ratio_minus_one("range_median", "first_median"))
            .select(*by, "range_median", "first_date", "first_median", "change_share"))


def _in_month(year: int, month: int) -> Column:
    """A range of dates, so that files and partitions of other months are skipped."""
    after = dt.date(year + month // 12, month % 12 + 1, 1)
    return (F.col("snapshot_date") >= F.lit(dt.date(year, month, 1))) & (F.col("snapshot_date") < F.lit(after))


def period_gap(fact: DataFrame, a: tuple[int, int] = (2026, 3), b: tuple[int, int] = (2026, 6),
               by: list[str] = DISTRICT) -> DataFrame:
    """Medians of two calendar months side by side, with absolute and relative gap."""
    in_a, in_b = _in_month(*a), _in_month(*b)
    return (price_counts(fact.filter(in_a | in_b), by).groupBy(*by).agg(
        _median(usable_entire() & in_a).alias("median_a"),
        _median(usable_entire() & in_b).alias("median_b"),
    ).withColumns({
        "gap_abs": F.col("median_b") - F.col("median_a"),
        "gap_rel": ratio_minus_one("median_b", "median_a"),
    }))


def latest_gap(fact: DataFrame, by: list[str] = DISTRICT, scope: list[str] = ["city"]) -> DataFrame:
    """Median at the scope's newest date minus that at its second newest, per group.

    Dates are ranked within each scope (city); ranking across scopes would
    leave the scopes with older data empty.
    """
    fact = price_counts(fact, [*scope, *by])
    dates = fact.select(*scope, "snapshot_date").distinct()
    ranked = dates.withColumn("__r", F.dense_rank().over(Window.partitionBy(*scope).orderBy(F.desc("snapshot_date"))))
    marks = ranked.filter(F.col("__r") <= 2).groupBy(*scope).agg(
        F.max(F.when(F.col("__r") == 1, F.col("snapshot_date"))).alias("last_date"),
        F.max(F.when(F.col("__r") == 2, F.col("snapshot_date"))).alias("prev_date"))
    marked = fact.join(marks, scope, "inner")
    out = marked.groupBy(*by, "last_date", "prev_date").agg(
        _median(usable_entire() & (F.col("snapshot_date") == F.col("last_date"))).alias("last_median"),
        _median(usable_entire() & (F.col("snapshot_date") == F.col("prev_date"))).alias("prev_median"),
    )
    return out.select(*by, "last_date", "prev_date", "last_median", "prev_median",
                      (F.col("last_median") - F.col("prev_median")).alias("gap"))


def latest_summary(fact: DataFrame, by: list[str] = ["city"]) -> DataFrame:
    """At each group's newest date: entire count, usable entire count, share and caption."""
    fact = price_counts(fact, by)
    newest = fact.groupBy(*by).agg(F.max("snapshot_date").alias("snapshot_date"))
    latest = fact.join(newest, [*by, "snapshot_date"], "left_semi")
    entire, good = _rows(F.col("is_entire_home")), _rows(usable_entire())
    return latest.groupBy(*by).agg(
        F.max("snapshot_date").alias("latest_date"),
        entire.alias("entire_count"), good.alias("usable_entire_count"),
        safe_divide(good, entire).alias("usable_share"),
    ).withColumn("caption", F.concat(F.lit("Stand "), month_label("latest_date", GERMAN_MONTHS)))


def eligible_districts(fact: DataFrame, min_n: int = 30) -> DataFrame:
    """Districts per city and date with a usable median and at least ``min_n`` priced rows."""
    return (price_counts(fact.filter(F.col("district").isNotNull())).groupBy(*DISTRICT_DATE).agg(
        _median(usable()).alias("median"),
        _rows(F.col("has_price")).alias("priced_count"),
    ).filter(F.col("median").isNotNull() & (F.col("priced_count") >= min_n)))


def extreme_areas(fact: DataFrame, min_n: int = 30) -> DataFrame:
    """Dearest and cheapest eligible districts per city and date; ties joined by ' / '."""
    elig = eligible_districts(fact, min_n)
    w = Window.partitionBy(*CITY_DATE)
    marked = elig.withColumns({"__hi": F.max("median").over(w), "__lo": F.min("median").over(w)})
    out = marked.groupBy(*CITY_DATE).agg(
        join_labels(F.when(F.col("median") == F.col("__hi"), F.col("district"))).alias("dearest"),
        F.max("__hi").alias("dearest_median"),
        join_labels(F.when(F.col("median") == F.col("__lo"), F.col("district"))).alias("cheapest"),
        F.max("__lo").alias("cheapest_median"),
    )
    return out.select(
        *CITY_DATE, "dearest", "dearest_median",
        F.concat_ws(" ", "dearest", format_amount("dearest_median")).alias("dearest_label"),
        "cheapest", "cheapest_median",
        F.concat_ws(" ", "cheapest", format_amount("cheapest_median")).alias("cheapest_label"),
    )


def area_ranking(fact: DataFrame, k: int = 5, min_n: int = 30) -> DataFrame:
    """Top and bottom ``k`` eligible districts per city and date with ties, and the spread."""
    elig = eligible_districts(fact, min_n)
    w = Window.partitionBy(*CITY_DATE)
    elig = elig.withColumn("spread", F.max("median").over(w) - F.min("median").over(w))
    top = top_k_with_ties(elig, CITY_DATE, "median", k, True).withColumn("direction", F.lit("top"))
    bottom = top_k_with_ties(elig, CITY_DATE, "median", k, False).withColumn("direction", F.lit("bottom"))
    cols = [*CITY_DATE, "direction", "rank", "district", "median", "spread"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def _rank_non_null(value: str, by: list[str]) -> Column:
    w = Window.partitionBy(*by, F.col(value).isNull()).orderBy(F.desc(value))
    return F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("bigint")


def pooled_vs_snapshot(fact: DataFrame, period: tuple[int, int] = (2026, 6)) -> DataFrame:
    """Median pooled over all dates against the median and rank in one month."""
    in_p = _in_month(*period)
    out = fact.groupBy(*DISTRICT).agg(
        median_where("price_eur", usable()).alias("pooled_median"),
        median_where("price_eur", usable() & in_p).alias("period_median"),
        (count_where(in_p) / F.count(F.lit(1))).alias("period_row_share"),
    )
    return out.select(*DISTRICT, "pooled_median", _rank_non_null("pooled_median", ["city"]).alias("pooled_rank"),
                      "period_median", _rank_non_null("period_median", ["city"]).alias("period_rank"),
                      "period_row_share")


def estimator_comparison(fact: DataFrame) -> DataFrame:
    """Means against medians with and without outliers, and the spread of district medians."""
    priced = F.col("has_price")
    pooled = fact.groupBy(*CITY_DATE).agg(
        exact_mean(F.when(priced, F.col("price_eur"))).alias("mean_priced"),
        median_where("price_eur", priced).alias("median_priced"),
        exact_mean(F.when(usable(), F.col("price_eur"))).alias("mean_usable"),
        median_where("price_eur", usable()).alias("median_usable"),
    )
    districts = (fact.groupBy(*DISTRICT_DATE).agg(median_where("price_eur", usable()).alias("m"))
                 .groupBy(*CITY_DATE).agg(exact_mean("m").alias("mean_of_district_medians"),
                                          F.median("m").alias("median_of_district_medians")))
    return pooled.join(districts, CITY_DATE, "left")


def group_gap(fact: DataFrame, city_a: str = "Altstein", city_b: str = "Brelau") -> DataFrame:
    """Entire-home medians of two cities per calendar month, side by side."""
    a, b = F.col("city") == city_a, F.col("city") == city_b
    month = [F.year("snapshot_date").cast("bigint").alias("year"), F.month("snapshot_date").cast("bigint").alias("month")]
    return (price_counts(fact.filter(a | b)).groupBy(*month).agg(
        _median(usable_entire() & a).alias("median_a"),
        _median(usable_entire() & b).alias("median_b"),
    ).withColumns({"gap_abs": F.col("median_b") - F.col("median_a"),
                   "gap_rel": ratio_minus_one("median_b", "median_a")}))


def top_movers(gaps: DataFrame, k: int = 5, by: list[str] = ["city"]) -> DataFrame:
    """Groups with the largest absolute gap per scope, keeping ties."""
    moved = gaps.filter(F.col("gap_abs").isNotNull()).withColumn("__abs", F.abs("gap_abs"))
    return (top_k_with_ties(moved, by, "__abs", k, True)
            .select(*by, "district", "median_a", "median_b", "gap_abs", "rank"))


def weighted_rollup(district_counts: DataFrame, by: list[str], parts: list[str], weight: str,
                    digits: int = 4) -> DataFrame:
    """Roll shares up with ``weight``: ``sum(share * w) / sum(w)`` from exact counts.

    ``district_counts`` carries, per child group, the count behind each share
    (``share * weight``) and the weight; the parent share is the ratio of the
    sums, which equals the parent's own rows in the part over its rows.
    """
    return district_counts.groupBy(*by).agg(
        F.sum(weight).alias("base_count"),
        *[round_ratio(F.sum(p), F.sum(weight), digits).alias(p.removesuffix("_rows")) for p in parts],
    )


def bucket_counts(fact: DataFrame, by: list[str]) -> DataFrame:
    """Per group: rows and rows per availability bucket (0, 1-89, 90-299, 300+)."""
    days = F.col("availability_365")
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("avail_base_count"),
        count_where(days == 0).alias("share_blocked_rows"),
        count_where(days.between(1, 89)).alias("share_1_89_rows"),
        count_where(days.between(90, 299)).alias("share_90_299_rows"),
        count_where(days >= 300).alias("share_300plus_rows"),
    )


def weighted_city_shares(fact: DataFrame) -> DataFrame:
    """City availability shares from district shares weighted by their row counts."""
    parts = ["share_blocked_rows", "share_1_89_rows", "share_90_299_rows", "share_300plus_rows"]
    districts = bucket_counts(fact, ["district_key", *CITY_DATE])
    return weighted_rollup(districts, CITY_DATE, parts, "avail_base_count")


def trailing_window(details: DataFrame, days: int = 365) -> DataFrame:
    """Per detail snapshot and scrape day: the trailing window the l365d figures cover."""
    occ = F.col("occupancy_l365d")
    return (details.filter(F.col("last_scraped").isNotNull())
            .groupBy("city", "snapshot_date", "last_scraped").agg(
                F.count(F.lit(1)).alias("rows"), count_where(occ > 0).alias("occupied_rows"),
                median_where(occ).alias("median_occupancy"))
            .select("city", "snapshot_date", "last_scraped", "rows",
                    F.date_sub("last_scraped", days).alias("window_start"),
                    F.col("last_scraped").alias("window_end"), "occupied_rows", "median_occupancy"))


def median_by_category(fact: DataFrame) -> DataFrame:
    """Usable median per district, date and room category (NULL category is a group)."""
    return fact.groupBy(*DISTRICT_DATE, "room_category").agg(
        F.count(F.lit(1)).alias("row_count"), count_where(usable()).alias("usable_count"),
        median_where("price_eur", usable()).alias("median_price"))


def room_type_mix(fact: DataFrame) -> DataFrame:
    """Rows and share of each delivered room type per city and date."""
    counts = fact.groupBy(*CITY_DATE, "room_type").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*CITY_DATE))
    return counts.withColumn("share", F.col("rows") / total)


def host_portfolio(fact: DataFrame) -> DataFrame:
    """Per city, date and host: listings present, rows, claimed count, commercial flag."""
    return (fact.filter(F.col("host_id").isNotNull()).groupBy(*CITY_DATE, "host_id").agg(
        F.count_distinct("listing_id").alias("listings"), F.count(F.lit(1)).alias("rows"),
        F.max("host_listings_count").alias("claimed_max"),
        F.bool_or(F.coalesce(F.col("is_commercial_host"), F.lit(False))).alias("commercial")))


def detail_occupancy(details: DataFrame) -> DataFrame:
    """Occupancy, revenue and superhost share per district of each detail snapshot."""
    occ = F.col("occupancy_l365d")
    return (details.withColumn("district", F.coalesce("district", "subdistrict"))
            .groupBy(*DISTRICT_DATE).agg(
                F.count(F.lit(1)).alias("rows"), count_where(occ > 0).alias("occupied_rows"),
                median_where(occ).alias("median_occupancy"), median_where("revenue_l365d").alias("median_revenue"),
                (count_where(F.col("host_is_superhost")) / F.count(F.lit(1))).alias("superhost_share")))


def approx_median(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate usable median per district key and date.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``1 / accuracy`` of the requested rank; its buffer is bounded by
    ``accuracy``, not by the group's rows.
    """
    return fact.groupBy("district_key", "snapshot_date").agg(
        count_where(usable()).alias("usable_count"),
        F.percentile_approx(F.when(usable(), F.col("price_eur")), 0.5, accuracy).alias("approx_median"))


def approx_hosts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts per city and date (HyperLogLog++), exact rows."""
    return fact.groupBy(*CITY_DATE).agg(F.count(F.lit(1)).alias("rows"),
                                        F.approx_count_distinct("host_id", rsd).alias("approx_hosts"))


def city_kpis(fact: DataFrame) -> DataFrame:
    """The main district KPIs recomputed per city and date from listing rows."""
    wanted = ["listing_count", "entire_home_share", "listings_with_price", "price_coverage_share",
              "median_price_eur", "avg_price_eur", "price_outlier_count", "host_count", "commercial_host_share"]
    return kpi_table(fact, CITY_DATE).select(*CITY_DATE, *wanted)


def history_stats(history: DataFrame) -> DataFrame:
    """Per listing: versions, price changes between consecutive versions, first and last date.

    NULL against a number counts as a change; NULL against NULL does not.
    """
    w = Window.partitionBy("listing_key").orderBy("valid_from")
    prev = F.lag("price_eur").over(w)
    changed = F.when(F.row_number().over(w) > 1, ~F.col("price_eur").eqNullSafe(prev))
    return (history.withColumn("__changed", changed)
            .groupBy("city", "listing_id").agg(
                F.count(F.lit(1)).alias("version_count"),
                F.count_if(F.col("__changed")).alias("price_change_count"),
                F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")))


def listing_churn(fact: DataFrame) -> DataFrame:
    """Per city and snapshot: listings present, new, continuing, returning and gone.

    A listing is *continuing* when it was present at the city's previous
    snapshot, *returning* when it was seen before but not then, *new* when
    never seen before; *gone* counts listings of the previous snapshot that
    are absent now.  Windows run per listing (bounded by its snapshots) and
    per city over distinct dates; repeated rows count once.
    """
    present = fact.select("city", "snapshot_date", "listing_id").distinct()
    dates = present.select("city", "snapshot_date").distinct()
    by_city = Window.partitionBy("city").orderBy("snapshot_date")
    calendar = dates.withColumns({"city_prev": F.lag("snapshot_date").over(by_city),
                                  "city_next": F.lead("snapshot_date").over(by_city)})
    by_listing = Window.partitionBy("city", "listing_id").orderBy("snapshot_date")
    marked = (present.join(calendar, ["city", "snapshot_date"])
              .withColumns({"own_prev": F.lag("snapshot_date").over(by_listing),
                            "own_next": F.lead("snapshot_date").over(by_listing)}))
    status = (F.when(F.col("own_prev").isNull(), "new")
              .when(F.col("own_prev") == F.col("city_prev"), "continuing").otherwise("returning"))
    leaves = F.col("city_next").isNotNull() & (F.col("own_next").isNull() | (F.col("own_next") != F.col("city_next")))
    counts = marked.withColumn("__status", status).groupBy("city", "snapshot_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("__status") == "new").alias("new_listings"),
        F.count_if(F.col("__status") == "continuing").alias("continuing_listings"),
        F.count_if(F.col("__status") == "returning").alias("returning_listings"),
        F.count_if(leaves).alias("__leaving"))
    gone = (counts.withColumn("gone_listings", F.coalesce(F.lag("__leaving").over(by_city), F.lit(0)).cast("bigint"))
            .drop("__leaving"))
    return gone


def price_change_distribution(history: DataFrame) -> DataFrame:
    """Per district and snapshot: versions whose price rose, fell or stayed since the listing's previous version.

    Works on the version history (one version per listing and snapshot).
    A version without a previous one is not compared; one where either price
    is NULL counts as ``unknown``.  ``rose_share`` is rose / (rose + fell +
    unchanged), NULL when nothing was comparable.  The window runs per
    listing, bounded by its snapshots.
    """
    w = Window.partitionBy("listing_key").orderBy("valid_from")
    prev = F.lag("price_eur").over(w)
    has_prev = F.lag("valid_from").over(w).isNotNull()
    marked = history.withColumns({
        "district": F.coalesce("district", "subdistrict"),
        "__cmp": F.when(~has_prev, F.lit(None))
                  .when(F.col("price_eur").isNull() | prev.isNull(), "unknown")
                  .when(F.col("price_eur") > prev, "rose")
                  .when(F.col("price_eur") < prev, "fell").otherwise("unchanged"),
    })
    out = marked.groupBy("city", "district", "snapshot_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("__cmp").alias("with_previous"),
        F.count_if(F.col("__cmp") == "rose").alias("rose"),
        F.count_if(F.col("__cmp") == "fell").alias("fell"),
        F.count_if(F.col("__cmp") == "unchanged").alias("unchanged"),
        F.count_if(F.col("__cmp") == "unknown").alias("unknown"),
    )
    return out.withColumn("rose_share", safe_divide("rose", F.col("rose") + F.col("fell") + F.col("unchanged")))
