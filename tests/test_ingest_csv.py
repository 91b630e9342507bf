"""Loading real CSV snapshot files with drifting headers (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from panelwise.sources import discovery, snapshots

CURRENT = ["id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude", "longitude",
           "room_type", "price", "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
           "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm", "license",
           "host_profile_id"]


def _line(values):
    out = []
    for v in values:
        v = "" if v is None else str(v)
        out.append('"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v)
    return ",".join(out)


def _write(path, header, rows, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = "\n".join([_line(header)] + [_line(r) for r in rows]) + "\n"
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def _row(header, values):
    return [values.get(h.lower()) for h in header]


@pytest.fixture()
def landing(tmp_path):
    root = str(tmp_path / "landing")
    big_id = 1234567890123456789
    _write(f"{root}/vis/altstein-2026-03-28-listings.csv", CURRENT, [
        _row(CURRENT, {"id": big_id, "name": 'Flat with "quotes",\nand a line break', "host_id": 7,
                       "neighbourhood_group": " Mitte ", "neighbourhood": "Kern", "room_type": "Entire home/apt",
                       "price": "$1,234.50", "availability_365": "3.0", "last_review": "2026/03/01",
                       "number_of_reviews_ltm": 4, "license": "  "}),
        _row(CURRENT, {"id": 2, "price": "-5", "room_type": " Private room ", "neighbourhood": "Rand"}),
    ])
    reordered = [h.upper() for h in CURRENT[9:]] + [h.upper() for h in CURRENT[:9]]
    _write(f"{root}/vis/brelau-2026-03-30-listings.csv", reordered, [
        _row(reordered, {"id": 3, "price": "85,00 €", "neighbourhood_group": "Nord", "neighbourhood": "Hafen",
                         "minimum_nights": "2"}),
    ])
    old = CURRENT[:16]
    _write(f"{root}/vis/brelau-2015-09-01-listings.csv", old, [_row(old, {"id": 4, "price": "60"})])
    layout2020 = [h for h in CURRENT if h != "neighbourhood_group"][:5] + ["neighbourhood_cleansed"] + \
        [h for h in CURRENT if h != "neighbourhood_group"][5:]
    _write(f"{root}/hist/corvenz-archive-2020/listings.csv", layout2020, [
        _row(layout2020, {"id": 5, "neighbourhood": "Bezirksteil 001", "neighbourhood_cleansed": "Altufer"}),
    ])
    _write(f"{root}/detail/BRELAU/2026-06-29/listings.csv.gz", CURRENT, [_row(CURRENT, {"id": 6})], compress=True)
    _write(f"{root}/vis/Corvenz-2026-06-20-listings.csv", CURRENT, [_row(CURRENT, {"id": 99})])
    _write(f"{root}/vis/dornhaven-2026-6-27-listings.csv", CURRENT, [_row(CURRENT, {"id": 98})])
    _write(f"{root}/vis/README.txt", ["text"], [["not data"]])
    return root


def test_discover_and_read_csv(spark, landing):
    slugs = spark.createDataFrame([("altstein", "Altstein"), ("brelau", "Brelau"), ("corvenz", "Corvenz")],
                                  "slug string, city string")
    manifest = spark.createDataFrame(
        [("hist/corvenz-archive-2020/listings.csv", "Corvenz", dt.date(2020, 5, 24), "neighbourhood_cleansed")],
        "source_file string, manifest_city string, manifest_date date, subdistrict_from string")
    files = discovery.with_manifest(discovery.list_files(spark, landing), manifest)
    found = discovery.discover_snapshots(files, slugs)
    kinds = {r["source_file"]: (r["kind"], r["city"], r["snapshot_date"]) for r in found.collect()}
    assert kinds == {
        "vis/altstein-2026-03-28-listings.csv": ("summary", "Altstein", dt.date(2026, 3, 28)),
        "vis/brelau-2026-03-30-listings.csv": ("summary", "Brelau", dt.date(2026, 3, 30)),
        "vis/brelau-2015-09-01-listings.csv": ("summary", "Brelau", dt.date(2015, 9, 1)),
        "hist/corvenz-archive-2020/listings.csv": ("summary", "Corvenz", dt.date(2020, 5, 24)),
        "detail/BRELAU/2026-06-29/listings.csv.gz": ("detail", "Brelau", dt.date(2026, 6, 29)),
    }
    summary = snapshots.with_headers(spark, found.filter("kind = 'summary'"))
    raw = snapshots.read_snapshot_csv(spark, summary).collect()
    by_id = {r["listing_id"]: r for r in raw}
    assert sorted(by_id) == [2, 3, 4, 5, 1234567890123456789]
    first = by_id[1234567890123456789]
    assert first["listing_name"] == 'Flat with "quotes",\nand a line break'
    assert first["price_eur"] == 1234.5 and first["district"] == "Mitte" and first["license"] is None
    assert first["availability_365"] == 3 and first["last_review_date"] == dt.date(2026, 3, 1)
    assert by_id[2]["price_eur"] == 5.0 and by_id[2]["room_type"] == "Private room"
    assert by_id[3]["price_eur"] == 8500.0 and by_id[3]["district"] == "Nord" and by_id[3]["min_nights"] == 2
    assert by_id[4]["reviews_ltm"] is None and by_id[4]["license"] is None and by_id[4]["price_eur"] == 60.0
    assert by_id[5]["subdistrict"] == "Altufer" and by_id[5]["district"] is None
    detail = snapshots.with_headers(spark, found.filter("kind = 'detail'"))
    rows = snapshots.read_snapshot_csv(spark, detail, snapshots.DETAIL_SPEC).collect()
    assert [(r["listing_id"], r["source_file"], r["city"]) for r in rows] == [(6, "detail/BRELAU/2026-06-29", "Brelau")]


def test_no_loadable_file_fails(spark, tmp_path):
    root = str(tmp_path / "empty")
    _write(f"{root}/vis/README.txt", ["text"], [["nothing"]])
    slugs = spark.createDataFrame([("altstein", "Altstein")], "slug string, city string")
    with pytest.raises(discovery.NoSnapshotFiles):
        discovery.discover_snapshots(discovery.list_files(spark, root), slugs)
