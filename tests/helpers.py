"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDING_TABLES = ["listing_rows", "listing_details", "snapshot_files", "city_slugs", "room_types",
                  "area_lists", "index_endpoints"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):
        return round(float(v), 9)
    return v


def normalise(rows, columns):
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    cols = df.columns
    return normalise([r.asDict() for r in df.collect()], cols), cols


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return normalise([tuple(r[i] for i in idx) for r in data], columns)
