"""Jobs: one function per warehouse table or report, taking ``(spark, data_dir)``.

``data_dir`` holds the landing tables as Parquet: ``listing_rows`` and
``listing_details`` (one row per line of a summary or detail snapshot file,
already split into the file's columns), ``snapshot_files`` (the landing
folder's file listing with each file's header), ``city_slugs``,
``room_types``, ``area_lists`` and ``index_endpoints``.  Every job derives
its result from these tables with Spark, so its work grows with them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import incremental
from panelwise.plans import loads, marts, measures, quality
from panelwise.session import checkpoint_dir, read_table, scratch_dir
from panelwise.sources.versioned import VersionedTable
from panelwise.sources.warehouse import SNAPSHOT_PARTITIONS, Warehouse
from panelwise.sources import discovery, export, lookups, snapshots


class Landing:
    """Lazily built stages of the warehouse over one landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str, price_cap: float = marts.PRICE_CAP):
        self.spark = spark
        self.data_dir = data_dir
        self.price_cap = price_cap
        self.watched = quality.WatchedTables()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def discovered(self) -> DataFrame:
        return discovery.discover_snapshots(self.table("snapshot_files"), self.table("city_slugs"))

    @cached_property
    def raw_listings(self) -> DataFrame:
        return snapshots.load_summary(self.table("listing_rows"), self.discovered, self.table("snapshot_files"))

    @cached_property
    def raw_details(self) -> DataFrame:
        return snapshots.load_detail(self.table("listing_details"), self.discovered, self.table("snapshot_files"))

    @cached_property
    def room_types(self) -> DataFrame:
        return lookups.load_room_types(self.table("room_types"))

    @cached_property
    def area_lists(self) -> DataFrame:
        return lookups.load_area_lists(self.table("area_lists"))

    @cached_property
    def staged(self) -> DataFrame:
        return marts.stage_listings(self.raw_listings, self.room_types)

    @cached_property
    def staged_areas(self) -> DataFrame:
        return marts.stage_areas(self.area_lists)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.listing_fact(self.staged, self.price_cap)

    @cached_property
    def area_dimension(self) -> DataFrame:
        return marts.area_dimension(self.staged_areas, self.staged)

    @cached_property
    def numbered_districts(self) -> DataFrame:
        # One row per district and date: small, and read by three tables, so
        # it is checkpointed to the shared folder once.
        checkpoint_dir(self.spark)
        return marts.numbered_district_aggregates(self.fact).checkpoint()

    @cached_property
    def flat(self) -> DataFrame:
        return marts.flat_listings(self.fact, self.area_dimension)

    @cached_property
    def report(self) -> DataFrame:
        return marts.report_fact(self.fact, self.district_snapshot_dimension, self.area_dimension)

    @cached_property
    def district_kpis(self) -> DataFrame:
        return marts.district_kpis(self.fact)

    @cached_property
    def district_snapshot_dimension(self) -> DataFrame:
        return marts.district_snapshot_dimension(self.fact, self.numbered_districts)

    @cached_property
    def availability_profile(self) -> DataFrame:
        return marts.availability_profile(self.fact, self.numbered_districts)


def _landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, data_dir)


# Loading and staging ---------------------------------------------------------------

def discover_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable snapshot files with city and date from the path or manifest entry."""
    return _landing(spark, data_dir).discovered.select(
        "source_file", "kind", "city", "snapshot_date", "subdistrict_from")


def load_summary_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw summary listings of every discovered summary file."""
    return _landing(spark, data_dir).raw_listings


def load_detail_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw detail listings of every discovered detail file."""
    return _landing(spark, data_dir).raw_details


def load_area_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and subdistrict lists of all cities."""
    return _landing(spark, data_dir).area_lists


def load_room_type_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed room-type lookup."""
    return _landing(spark, data_dir).room_types


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings: analysis district and level, room labels and flags."""
    return _landing(spark, data_dir).staged


def stage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged area lookup with the analysis district."""
    return _landing(spark, data_dir).staged_areas


# Marts -----------------------------------------------------------------------------

def listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing-snapshot fact, computed (not written)."""
    return _landing(spark, data_dir).fact


def area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """District dimension: key, subdistrict count, listing centroid."""
    return _landing(spark, data_dir).area_dimension


def snapshot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-date dimension."""
    return marts.snapshot_dimension(_landing(spark, data_dir).fact)


def district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen KPIs per district and snapshot date."""
    return _landing(spark, data_dir).district_kpis


def district_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median per district over priced snapshots with change to the previous priced one."""
    return marts.price_trend(_landing(spark, data_dir).district_kpis)


def district_snapshot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-snapshot dimension."""
    return _landing(spark, data_dir).district_snapshot_dimension


def availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability profile per district and snapshot."""
    return _landing(spark, data_dir).availability_profile


def flat_listings_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat listing table for reports."""
    land = _landing(spark, data_dir)
    return marts.flat_listings(land.fact, land.area_dimension)


def report_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slim report fact with dense row ids and the district-snapshot foreign key."""
    land = _landing(spark, data_dir)
    return marts.report_fact(land.fact, land.district_snapshot_dimension, land.area_dimension)


# Measures --------------------------------------------------------------------------

def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landing(spark, data_dir).fact


def _price_counts(land: Landing) -> DataFrame:
    """How often each price occurs per district and date, stored by date: the listing rows are read once for all
    dates and groups that a measure compares, and a measure of some months reads only these."""
    counts = measures.price_counts(land.fact).repartition("snapshot_date")
    return Warehouse(land.spark, scratch_dir(land.spark, "price-counts")).write("price_counts", counts, ["snapshot_date"])


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable median per district and date, all room types and entire homes."""
    return measures.median_price(_fact(spark, data_dir))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced share per district and date, outliers counted as priced."""
    return measures.price_coverage(_fact(spark, data_dir))


def city_median_beside_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """District median beside the city median pooled over listings."""
    return measures.parent_median(_fact(spark, data_dir))


def entire_home_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire homes: median free days and mean free days among active listings."""
    return measures.availability_stats(_fact(spark, data_dir))


def change_vs_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """District median against the immediately preceding snapshot."""
    return measures.vs_previous_snapshot(_fact(spark, data_dir))


def first_to_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire-home median at each district's first and last snapshot."""
    return measures.first_to_last(_price_counts(_landing(spark, data_dir)))


def price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First priced snapshot per city, and the median at the pinned start date."""
    land = _landing(spark, data_dir)
    return measures.baseline(_price_counts(land), land.table("index_endpoints"))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire-home median as an index of the first priced snapshot."""
    return measures.price_index(_price_counts(_landing(spark, data_dir)))


def annualized_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth since the first priced snapshot as an index."""
    return measures.annualized_index(_price_counts(_landing(spark, data_dir)))


def price_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound yearly growth from the first to the last priced snapshot."""
    return measures.cagr(_price_counts(_landing(spark, data_dir)))


def price_cagr_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound yearly growth between pinned snapshots."""
    land = _landing(spark, data_dir)
    return measures.cagr_pinned(_price_counts(land), land.table("index_endpoints"))


def change_to_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median over June 2026 against each city's first snapshot."""
    return measures.change_to_range(_price_counts(_landing(spark, data_dir)))


def period_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire-home medians of March and June 2026 per district."""
    return measures.period_gap(_price_counts(_landing(spark, data_dir)))


def latest_snapshot_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median at each city's newest snapshot minus that at its second newest."""
    return measures.latest_gap(_price_counts(_landing(spark, data_dir)))


def latest_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire-home counts and usable share at each city's newest snapshot."""
    return measures.latest_summary(_price_counts(_landing(spark, data_dir)))


def extreme_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dearest and cheapest district per city and snapshot."""
    return measures.extreme_areas(_fact(spark, data_dir))


def district_ranking_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five dearest and five cheapest districts per city and snapshot, with ties."""
    return measures.area_ranking(_price_counts(_landing(spark, data_dir)))


def pooled_vs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled district median against June 2026."""
    return measures.pooled_vs_snapshot(_fact(spark, data_dir))


def estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means against medians, and the spread of district medians."""
    return measures.estimator_comparison(_fact(spark, data_dir))


def city_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire-home medians of two cities per month."""
    return measures.group_gap(_fact(spark, data_dir))


def top_gap_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts whose median moved most between March and June 2026."""
    return measures.top_movers(measures.period_gap(_price_counts(_landing(spark, data_dir))))


def weighted_city_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """City availability shares weighted by district listing counts."""
    return measures.weighted_city_shares(_fact(spark, data_dir))


def trailing_occupancy_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 365-day window per detail snapshot and scrape day."""
    return measures.trailing_window(_landing(spark, data_dir).raw_details)


def median_by_room_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable median per district, date and room category."""
    return measures.median_by_category(_fact(spark, data_dir))


def room_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room-type mix per city and snapshot."""
    return measures.room_type_mix(_fact(spark, data_dir))


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per host and snapshot against the count the source claims."""
    return measures.host_portfolio(_fact(spark, data_dir))


def detail_occupancy_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy, revenue and superhost share per district of each detail snapshot."""
    return measures.detail_occupancy(_landing(spark, data_dir).raw_details)


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, continuing, returning and gone listings per city and snapshot."""
    return measures.listing_churn(_fact(spark, data_dir))


def approx_district_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate usable median per district and snapshot."""
    return measures.approx_median(_fact(spark, data_dir))


def approx_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hosts per city and snapshot."""
    return measures.approx_hosts(_fact(spark, data_dir))


def city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main KPIs per city and snapshot, from listing rows."""
    return measures.city_kpis(_fact(spark, data_dir))


# Quality checks --------------------------------------------------------------------

def duplicate_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that occur more than once in one city and snapshot."""
    return quality.duplicates(_landing(spark, data_dir).staged, ["city", "snapshot_date", "listing_id"])


def price_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative prices and district medians missing despite prices."""
    land = _landing(spark, data_dir)
    return quality.price_plausibility(land.fact, land.district_kpis)


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose row count moved by more than 30 % from the previous one."""
    return quality.volume_drift(_landing(spark, data_dir).staged)


FRESHNESS_NOW = dt.datetime(2026, 10, 10, tzinfo=dt.timezone.utc)


def source_freshness(spark: SparkSession, data_dir: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """Age of the newest delivered snapshot file: pass, warn or error."""
    land = _landing(spark, data_dir)
    return quality.freshness(land.discovered, now)


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-NULL shares, highest price and outliers per snapshot."""
    return quality.coverage_profile(_landing(spark, data_dir).staged)


def detail_summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of each detail snapshot against the summary snapshot of that date."""
    land = _landing(spark, data_dir)
    return quality.reconcile(land.raw_details, land.raw_listings)


ROOM_TYPES_ALLOWED = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]


#: The tables that checks name; each is built only for checks that name it.
CHECK_TABLES: dict[str, Callable[[Landing], DataFrame]] = {
    "load_summary_snapshots": lambda land: land.raw_listings,
    "load_area_lists": lambda land: land.area_lists,
    "stage_listings": lambda land: land.staged,
    "stage_areas": lambda land: land.staged_areas,
    "build_listing_fact": lambda land: land.fact,
    "area_dimension": lambda land: land.area_dimension,
    "district_kpis": lambda land: land.district_kpis,
    "district_price_trend": lambda land: marts.price_trend(land.district_kpis),
    "flat_listings_mart": lambda land: land.flat,
    "district_snapshot_dimension": lambda land: land.district_snapshot_dimension,
    "availability_profile": lambda land: land.availability_profile,
    "report_fact": lambda land: land.report,
}


def _landing_to_check(spark: SparkSession, data_dir: str) -> Landing:
    """A landing whose fact and area dimension are written once; the other tables that checks name derive from them."""
    land, wh = _landing(spark, data_dir), _fresh_warehouse(spark, "checks")
    land.__dict__["fact"] = wh.write("fact", land.fact, SNAPSHOT_PARTITIONS)
    land.__dict__["area_dimension"] = wh.write("area_dimension", land.area_dimension)
    land.__dict__["district_kpis"] = marts.district_kpis(land.fact, land.numbered_districts)
    return land


NOT_NULL_COLUMNS = {
    "load_summary_snapshots": ["listing_id", "city", "snapshot_date"],
    "load_area_lists": ["city", "subdistrict"],
    "stage_listings": ["listing_id", "city", "snapshot_date"],
    "stage_areas": ["city", "subdistrict", "analysis_district"],
    "build_listing_fact": ["listing_snapshot_key", "listing_id", "snapshot_date", "district_key"],
    "area_dimension": ["district_key", "city", "district"],
    "district_kpis": ["district_key", "city", "district", "snapshot_date", "listing_count"],
    "district_price_trend": ["median_price_eur"],
    "flat_listings_mart": ["listing_snapshot_key", "snapshot_year"],
    "district_snapshot_dimension": ["district_snapshot_id", "district_key"],
    "report_fact": ["listing_snapshot_id", "district_snapshot_id", "snapshot_date"],
}

UNIQUE_COLUMNS = [
    ("build_listing_fact", "listing_snapshot_key"),
    ("flat_listings_mart", "listing_snapshot_key"),
    ("area_dimension", "district_key"),
    ("district_snapshot_dimension", "district_snapshot_id"),
    ("availability_profile", "district_snapshot_id"),
    ("report_fact", "listing_snapshot_id"),
]


def not_null_checks(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Required columns of loaded and built tables hold no NULL."""
    land = land or _landing_to_check(spark, data_dir)
    unseen = quality.not_null([(t, CHECK_TABLES[t](land), cols) for t, cols in NOT_NULL_COLUMNS.items() if t not in land.watched.counts])
    return unseen.unionByName(land.watched.not_null(spark)) if land.watched.counts else unseen


def unique_checks(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Key values occurring more than once in tables whose key must be unique."""
    land = land or _landing_to_check(spark, data_dir)
    return quality.unique([(t, CHECK_TABLES[t](land), c) for t, c in UNIQUE_COLUMNS])


def _allowed(spark: SparkSession, values: list[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], "value string")


def accepted_values_checks(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Values outside the allowed lists for city, room type and room category."""
    land = land or _landing(spark, data_dir)
    flat = land.flat
    return quality.accepted_values([
        ("load_summary_snapshots", land.raw_listings, "city", land.table("city_slugs").select("city")),
        ("stage_listings", land.staged, "room_type", _allowed(spark, ROOM_TYPES_ALLOWED)),
        ("flat_listings_mart", flat, "room_category", land.room_types.select("room_category")),
    ])


def relationship_checks(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Foreign keys without a parent."""
    land = land or _landing_to_check(spark, data_dir)
    dsd = land.district_snapshot_dimension
    report = land.report
    return quality.relationships([
        ("build_listing_fact", land.fact, "district_key", land.area_dimension, "district_key"),
        ("district_kpis", land.district_kpis, "district_key", land.area_dimension, "district_key"),
        ("availability_profile", land.availability_profile, "district_snapshot_id", dsd, "district_snapshot_id"),
        ("report_fact", report, "district_snapshot_id", dsd, "district_snapshot_id"),
    ])


def _materialized(spark: SparkSession, data_dir: str, purpose: str) -> Landing:
    """A landing whose built tables are written once to a fresh warehouse folder and read back."""
    from panelwise.plans.warehouse_build import materialize_core
    land = _landing(spark, data_dir)
    materialize_core(land, Warehouse(spark, scratch_dir(spark, purpose)))
    return land


def run_quality_checks(spark: SparkSession, data_dir: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """Every check over the built tables: one line per check with failures, severity, status.

    The tables are built and written once.  Missing values are counted while a
    table is written; the other checks read the written tables.
    """
    return run_quality_checks_on(spark, _materialized(spark, data_dir, "checks"), now)


def run_quality_checks_on(spark: SparkSession, land: Landing, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """:func:`run_quality_checks` over the tables of ``land`` (computed or already written)."""
    data_dir = land.data_dir
    nn = not_null_checks(spark, data_dir, land).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("check_name"),
        F.lit("error").alias("severity"), F.col("failing_rows").alias("failures"))
    configured = [f"unique:{t}.{c}" for t, c in UNIQUE_COLUMNS]
    uq = _count_by_check(spark, unique_checks(spark, data_dir, land), "unique", configured, "table_name")
    av_names = ["accepted_values:load_summary_snapshots.city", "accepted_values:stage_listings.room_type",
                "accepted_values:flat_listings_mart.room_category"]
    av = _count_by_check(spark, accepted_values_checks(spark, data_dir, land), "accepted_values", av_names, "table_name")
    rel_names = ["relationships:build_listing_fact.district_key", "relationships:district_kpis.district_key",
                 "relationships:availability_profile.district_snapshot_id",
                 "relationships:report_fact.district_snapshot_id"]
    rel = _count_by_check(spark, relationship_checks(spark, data_dir, land), "relationships", rel_names, "child_table")
    singular = quality.run_checks([
        quality.Check("duplicate_listing_snapshots",
                      quality.duplicates(land.staged, ["city", "snapshot_date", "listing_id"])),
        quality.Check("price_plausibility", quality.price_plausibility(land.fact, land.district_kpis)),
        quality.Check("volume_drift", quality.volume_drift(land.staged), "warn"),
    ]).drop("status")
    fresh = quality.freshness(land.discovered, now).select(
        F.lit("source_freshness").alias("check_name"),
        F.when(F.col("status") == "error", "error").otherwise("warn").alias("severity"),
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("failures"))
    out = nn.unionByName(uq).unionByName(av).unionByName(rel).unionByName(singular).unionByName(fresh)
    status = (F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return out.withColumn("status", status)


def _count_by_check(spark: SparkSession, rows: DataFrame, kind: str, names: list[str], table_col: str) -> DataFrame:
    counted = rows.groupBy(F.concat(F.lit(f"{kind}:"), F.col(table_col), F.lit("."), F.col("column_name"))
                           .alias("check_name")).agg(F.count(F.lit(1)).alias("failures"))
    listed = spark.createDataFrame([(n,) for n in names], "check_name string")
    return (listed.join(counted, "check_name", "left")
            .select("check_name", F.lit("error").alias("severity"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))


# Warehouse writes, incremental loads and history -----------------------------------

def build_listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the listing fact: written to the warehouse, replacing it, and read back."""
    return loads.build_fact(Warehouse(spark), _landing(spark, data_dir).fact)


def _fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, purpose))


def _fact_of_files(land: Landing, files: list[str]) -> DataFrame:
    return marts.listing_fact(land.staged.filter(F.col("source_file").isin(files)), land.price_cap)


def _replay_landing(spark: SparkSession, data_dir: str) -> Landing:
    """A landing whose staged rows are stored once by file, so each replayed run reads only the files it needs."""
    land = _landing(spark, data_dir)
    land.__dict__["staged"] = _fresh_warehouse(spark, "arrivals").write("staged_listings", land.staged, ["source_file"])
    return land


def incremental_fact_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replay summary arrivals; each run loads the snapshots missing from the fact.

    After the last arrival a second run confirms nothing is left to load.
    """
    land = _replay_landing(spark, data_dir)
    wh = warehouse or _fresh_warehouse(spark, "incremental-fact")
    runs = loads.arrival_runs(land.discovered, land.table("snapshot_files"))
    loads.replay(runs, lambda files: loads.load_missing_snapshots(wh, _fact_of_files(land, files)))
    loads.load_missing_snapshots(wh, land.fact)
    return wh.read(loads.FACT_TABLE, loads.fact_schema(land.fact))


def high_water_fact_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replay summary arrivals with the high-water load: one global newest date as the mark."""
    land = _replay_landing(spark, data_dir)
    wh = warehouse or _fresh_warehouse(spark, "high-water-fact")
    runs = loads.arrival_runs(land.discovered, land.table("snapshot_files"))
    loads.replay(runs, lambda files: loads.load_after_high_water(wh, _fact_of_files(land, files)))
    return wh.read(loads.FACT_TABLE, loads.fact_schema(land.fact))


def fact_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a stored fact with an older column set to the current model's columns.

    The stored fact here is the current one minus ``reviews_ltm`` plus a
    retired column, with ``min_nights`` stored as int; syncing adds the
    column back as NULL, drops the retired one and restores the type, without
    writing a row again.
    """
    land = _landing(spark, data_dir)
    table = VersionedTable(spark, scratch_dir(spark, "schema-sync"))
    old = (land.fact.drop("reviews_ltm").withColumn("retired_flag", F.lit(True))
           .withColumn("min_nights", F.col("min_nights").cast("int")))
    table.load(old)
    table.take_columns(loads.fact_schema(land.fact))
    return table.read()


def listing_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of each listing with validity intervals."""
    return incremental.scd2_build(_landing(spark, data_dir).staged)


def listing_history_apply(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Maintain the history run by run in arrival order; the store persists between runs."""
    land = _replay_landing(spark, data_dir)
    store = incremental.HistoryStore(warehouse or _fresh_warehouse(spark, "history"))
    runs = loads.arrival_runs(land.discovered, land.table("snapshot_files"))
    for files in runs:
        for f in files:
            loads.apply_history(store, land.staged.filter(F.col("source_file") == f))
    return store.read()


def price_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price rose, fell or stayed since their previous version, per district and snapshot."""
    return measures.price_change_distribution(incremental.scd2_build(_landing(spark, data_dir).staged))


def history_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per listing and how often the price changed."""
    return measures.history_stats(incremental.scd2_build(_landing(spark, data_dir).staged))


# Load audits -----------------------------------------------------------------------

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def summary_audit(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Rows per loaded summary file, city and date, stamped with the run's load time."""
    return (raw.groupBy("source_file", "city", "snapshot_date").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
            .orderBy("city", "snapshot_date", "source_file"))


def detail_audit(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The summary audit plus rows with occupancy, scrape days and scrape span."""
    return (raw.groupBy("source_file", "city", "snapshot_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("occupancy_l365d") > 0).alias("occ_positive"),
        F.count_distinct("last_scraped").alias("scrape_days"),
        F.min("last_scraped").alias("scraped_from"), F.max("last_scraped").alias("scraped_to"))
        .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
        .orderBy("city", "snapshot_date", "source_file"))


def run_summary_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> tuple[DataFrame, DataFrame]:
    """Load all summary files: write the raw table and replace the load log."""
    wh = warehouse or Warehouse(spark)
    raw = wh.write("raw_listings_all", _landing(spark, data_dir).raw_listings, ("city", "snapshot_date"))
    log = wh.write("load_log", summary_audit(raw, _now()))
    return raw, log


def run_detail_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> tuple[DataFrame, DataFrame]:
    """Load all detail files: write the raw detail table and replace the detail load log."""
    wh = warehouse or Warehouse(spark)
    raw = wh.write("raw_listings_detail", _landing(spark, data_dir).raw_details, ("city", "snapshot_date"))
    log = wh.write("load_log_detail", detail_audit(raw, _now()))
    return raw, log


def load_summary_snapshots_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load summary files into the warehouse and return the written raw table."""
    return run_summary_load(spark, data_dir)[0]


def load_area_lists_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the area lookup table and return it."""
    return Warehouse(spark).write("area_lists", load_area_lists(spark, data_dir))


def load_room_type_seed_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the room-type lookup table with its declared types and return it."""
    return Warehouse(spark).write("room_type_mapping", load_room_type_seed(spark, data_dir))


def summary_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the summary load, written as the replaced load log."""
    return run_summary_load(spark, data_dir)[1].orderBy("city", "snapshot_date", "source_file")


def load_detail_snapshots_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load detail files into the warehouse and return the written raw detail table."""
    return run_detail_load(spark, data_dir)[0]


def detail_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the detail load, written as the replaced detail load log."""
    return run_detail_load(spark, data_dir)[1].orderBy("city", "snapshot_date", "source_file")


# Export ----------------------------------------------------------------------------

REPORT_TABLE_KEYS = {
    "snapshot_dimension": ["snapshot_key"],
    "district_snapshot_dimension": ["district_snapshot_id"],
    "availability_profile": ["district_snapshot_id"],
    "report_fact": ["listing_snapshot_id"],
}
ALL_TABLE_KEYS = {
    **REPORT_TABLE_KEYS,
    "area_dimension": ["district_key"],
    "district_kpis": ["district_key", "snapshot_date"],
    "flat_listings_mart": ["city", "snapshot_date", "listing_id"],
    "district_price_trend": ["city", "district", "snapshot_date"],
}


def _with_stored_fact(spark: SparkSession, data_dir: str) -> Landing:
    """A landing whose fact is written once; the exported tables are built from it."""
    land = _landing(spark, data_dir)
    land.__dict__["fact"] = loads.build_fact(_fresh_warehouse(spark, "export-tables"), land.fact)
    return land


def _export_sources(land: Landing) -> dict[str, Callable[[], DataFrame]]:
    """How to build each table, so that only those that are exported are built."""
    return {
        "snapshot_dimension": lambda: marts.snapshot_dimension(land.fact),
        "district_snapshot_dimension": lambda: land.district_snapshot_dimension,
        "availability_profile": lambda: land.availability_profile,
        "report_fact": lambda: land.report,
        "area_dimension": lambda: land.area_dimension,
        "district_kpis": lambda: land.district_kpis,
        "flat_listings_mart": lambda: land.flat,
        "district_price_trend": lambda: marts.price_trend(land.district_kpis),
    }


def export_report_csv(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Export the four report tables as German-locale CSV, one file each."""
    sources = _export_sources(_with_stored_fact(spark, data_dir))
    tables = {name: (sources[name](), key) for name, key in REPORT_TABLE_KEYS.items()}
    return export.export_tables(spark, tables, dest or scratch_dir(spark, "export"))


EXPORT_CUTOFF = dt.date(2026, 9, 1)


def export_before_cutoff(spark: SparkSession, data_dir: str, dest: str | None = None,
                         cutoff: dt.date = EXPORT_CUTOFF) -> DataFrame:
    """Export all eight tables, leaving out snapshots on or after ``cutoff``; ids are kept."""
    sources = _export_sources(_with_stored_fact(spark, data_dir))
    tables = {name: (sources[name](), key) for name, key in ALL_TABLE_KEYS.items()}
    return export.export_tables(spark, tables, dest or scratch_dir(spark, "export"), cutoff)


def read_back_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report fact and read the file back into typed columns."""
    land = _landing(spark, data_dir)
    report = marts.report_fact(land.fact, land.district_snapshot_dimension, land.area_dimension)
    dest = scratch_dir(spark, "export")
    export.export_tables(spark, {"report_fact": (report, ["listing_snapshot_id"])}, dest)
    return export.read_locale_csv(spark, f"{dest}/report_fact.csv", report.schema)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole warehouse in dependency order and report each step."""
    from panelwise.plans.warehouse_build import build_warehouse
    return build_warehouse(spark, data_dir)
