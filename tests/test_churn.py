"""Listing churn against a plain-Python walk over made-up snapshots."""

from __future__ import annotations

import datetime as dt

from panelwise.plans import measures

from factory import make_fact

D = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
PRESENT = {  # city -> snapshot index -> listing ids
    "A": {0: [1, 2, 3], 1: [2, 3, 4], 2: [1, 4], 3: [1, 4, 5]},
    "B": {1: [1], 3: [1, 2]},
}


def python_churn():
    out = {}
    for city, snaps in PRESENT.items():
        seen, prev = set(), None
        for i in sorted(snaps):
            now = set(snaps[i])
            cont = now & prev if prev is not None else set()
            new = now - seen
            out[(city, D[i])] = (len(now), len(new), len(cont), len(now - new - cont),
                                 len(prev - now) if prev is not None else 0)
            seen |= now
            prev = now
    return out


def test_listing_churn_matches_python(spark):
    rows = [{"city": c, "snapshot_date": D[i], "listing_id": k, "price_eur": 10.0}
            for c, snaps in PRESENT.items() for i, ids in snaps.items() for k in ids]
    rows.append(dict(rows[0]))  # a repeated row counts once
    got = {(r["city"], r["snapshot_date"]): (r["listings"], r["new_listings"], r["continuing_listings"],
                                             r["returning_listings"], r["gone_listings"])
           for r in measures.listing_churn(make_fact(spark, rows)).collect()}
    assert got == python_churn()
