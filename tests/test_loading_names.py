"""Which files and columns a load takes (names are made up for the test)."""

from __future__ import annotations

from panelwise.sources import discovery, snapshots


def test_two_slugs_of_one_city_list_each_file_once(spark):
    files = spark.createDataFrame([("detail/Altstein/2026-06-01/listings.csv.gz",), ("vis/alt-2026-06-01-listings.csv",),
                                   ("vis/altstein-2026-05-01-listings.csv",)], "source_file string")
    slugs = spark.createDataFrame([("alt", "Altstein"), ("altstein", "Altstein")], "slug string, city string")
    found = discovery.discover_snapshots(files, slugs).select("source_file", "kind", "city").collect()
    assert sorted(tuple(r) for r in found) == [
        ("detail/Altstein/2026-06-01/listings.csv.gz", "detail", "Altstein"),
        ("vis/alt-2026-06-01-listings.csv", "summary", "Altstein"), ("vis/altstein-2026-05-01-listings.csv", "summary", "Altstein")]


def test_a_subdistrict_comes_from_any_column_the_file_names(spark):
    header = ["id", "neighbourhood", "Quarter Name", "host_id"]
    files = spark.createDataFrame([("a", header, None), ("b", header, "quarter name"), ("c", header, "HOST_ID"), ("d", header[:2], "quarter name"), ("e", header, "absent")],
                                  "source_file string, header array<string>, subdistrict_from string")
    rows = spark.createDataFrame([(f, "Altstein", "2026-01-01", 1, "Kern", "Hafen", 77) for f in "abcde"],
                                 "source_file string, city string, snapshot_date string, listing_id bigint, neighbourhood string, `Quarter Name` string, host_id bigint")
    found = {r.source_file: r.subdistrict for r in snapshots.conform_rows(rows, files, [f for f in snapshots.SUMMARY_SPEC if f.always or f.target in ("subdistrict", "host_id")]).collect()}
    assert found == {"a": "Kern", "b": "Hafen", "c": "77", "d": None, "e": None}
