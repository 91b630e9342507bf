"""Builders of small fact tables for tests (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelwise.plans.marts import FACT_COLUMNS, PRICE_CAP

FACT_TYPES = {
    "listing_snapshot_key": "string", "district_key": "string", "listing_id": "bigint", "city": "string",
    "snapshot_date": "date", "district": "string", "subdistrict": "string", "analysis_level": "string",
    "room_type": "string", "room_type_label": "string", "room_category": "string", "is_entire_home": "boolean",
    "is_commercial_host": "boolean", "host_id": "bigint", "host_listings_count": "bigint", "price_eur": "double",
    "has_price": "boolean", "is_price_outlier": "boolean", "min_nights": "bigint", "availability_365": "bigint",
    "review_count": "bigint", "reviews_ltm": "bigint", "reviews_per_month": "double", "last_review_date": "date",
    "latitude": "double", "longitude": "double",
}


def make_fact(spark, rows):
    """Fact rows from dicts giving city, district, snapshot_date, price_eur and optional extras."""
    full = []
    for i, r in enumerate(rows):
        d = {
            "listing_id": r.get("listing_id", i + 1), "city": r.get("city", "Testburg"),
            "snapshot_date": r.get("snapshot_date", dt.date(2026, 1, 1)), "district": r.get("district", "Mitte"),
            "subdistrict": r.get("subdistrict"), "analysis_level": "neighbourhood_group",
            "room_type": r.get("room_type", "Entire home/apt"), "room_type_label": None, "room_category": None,
            "host_id": r.get("host_id", i + 1), "host_listings_count": r.get("host_listings_count", 1),
            "price_eur": r.get("price_eur"), "min_nights": 1, "availability_365": r.get("availability_365", 10),
            "review_count": 0, "reviews_ltm": r.get("reviews_ltm"), "reviews_per_month": None,
            "last_review_date": None, "latitude": 50.0, "longitude": 8.0,
        }
        full.append(d)
    cols = [c for c in FACT_COLUMNS if c not in {"listing_snapshot_key", "district_key", "is_entire_home",
                                                  "is_commercial_host", "has_price", "is_price_outlier"}]
    schema = ", ".join(f"{c} {FACT_TYPES[c]}" for c in cols)
    df = spark.createDataFrame([tuple(d[c] for c in cols) for d in full], schema)
    return df.withColumns({
        "listing_snapshot_key": F.concat_ws("|", "city", F.col("snapshot_date").cast("string"), F.col("listing_id").cast("string")),
        "district_key": F.concat(F.col("city"), F.lit("|"), F.coalesce("district", F.lit("unbekannt"))),
        "is_entire_home": F.col("room_type") == "Entire home/apt",
        "is_commercial_host": F.coalesce("host_listings_count", F.lit(0)) > 1,
        "has_price": F.col("price_eur").isNotNull(),
        "is_price_outlier": F.col("price_eur") > PRICE_CAP,
    }).select(*FACT_COLUMNS)
