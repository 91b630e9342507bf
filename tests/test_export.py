"""German-locale CSV export and reading it back (values made up for the test)."""

from __future__ import annotations

import datetime as dt

from panelwise.sources import export


def _table(spark):
    return spark.createDataFrame(
        [(2, "Charlottenburg-Wilm.", 26.0, 26, True, dt.date(2026, 6, 26)),
         (1, "Mitte; Kern", 1e-4, 7, None, None),
         (3, None, None, None, False, dt.date(2026, 1, 1))],
        "id bigint, name string, price double, nights bigint, flag boolean, day date")


def test_export_format(spark, tmp_path):
    counts = export.write_locale_csv(_table(spark), str(tmp_path / "t.csv"), ["id"])
    assert counts == {"row_count": 3, "rewritten_fields": 2}
    data = (tmp_path / "t.csv").read_bytes()
    assert data.startswith("﻿".encode("utf-8") + b"id;name;price;nights;flag;day\n")
    assert b"\r" not in data
    lines = data.decode("utf-8").lstrip("﻿").split("\n")
    assert lines[1] == '1;"Mitte; Kern";0,0001;7;false;'
    assert lines[2] == "2;Charlottenburg-Wilm.;26,0;26;true;2026-06-26"
    assert lines[3] == "3;;;;false;2026-01-01"


def test_read_back_round_trip(spark, tmp_path):
    df = _table(spark)
    export.write_locale_csv(df, str(tmp_path / "t.csv"), ["id"])
    back = export.read_locale_csv(spark, str(tmp_path / "t.csv"), df.schema)
    assert back.schema == df.schema
    want = export.fill_boolean_nulls(df)
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_before_date_leaves_undated_tables(spark):
    df = _table(spark)
    assert export.before_date(df, dt.date(2026, 3, 1), "day").count() == 1
    assert export.before_date(df, dt.date(2026, 3, 1), "missing").count() == 3


def test_export_keeps_spaces_around_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "  Nord "), (2, "Bachgarten ")], "id bigint, name string")
    export.write_locale_csv(df, str(tmp_path / "t.csv"), ["id"])
    assert (tmp_path / "t.csv").read_text(encoding="utf-8-sig") == "id;name\n1;  Nord \n2;Bachgarten \n"
    assert [r.name for r in export.read_locale_csv(spark, str(tmp_path / "t.csv"), df.schema).orderBy("id").collect()] == ["  Nord ", "Bachgarten "]


def test_a_large_table_is_one_sorted_file(spark, tmp_path):
    df = spark.range(5000).repartition(7).selectExpr("5000 - id as id", "concat('a\nb;\"', id, '\"') as `na;me`", "id / 4 as price")
    for _ in range(2):  # the second export replaces the first
        assert export.write_locale_csv(df, str(tmp_path / "out" / "t.csv"), ["id"]) == {"row_count": 5000, "rewritten_fields": 5000}
    number = lambda v: str(v).replace(".", ",")
    lines = [f'{5000 - k};"a\nb;""{k}""";{number(k / 4)}\n' for k in range(4999, -1, -1)]
    assert (tmp_path / "out" / "t.csv").read_bytes() == ("\ufeffid;\"na;me\";price\n" + "".join(lines)).encode()
    assert [p.name for p in (tmp_path / "out").iterdir() if not p.name.startswith(".")] == ["t.csv"]
    back = export.read_locale_csv(spark, str(tmp_path / "out" / "t.csv"), df.schema)
    assert back.exceptAll(df).isEmpty() and back.count() == 5000


def test_an_empty_table_has_a_header_only(spark, tmp_path):
    assert export.write_locale_csv(_table(spark).limit(0), str(tmp_path / "t.csv"), ["id"])["row_count"] == 0
    assert (tmp_path / "t.csv").read_text(encoding="utf-8-sig") == "id;name;price;nights;flag;day\n"


def test_line_breaks_in_text_survive_reading_by_blocks(spark, tmp_path):
    texts = ["plain", 'a "quoted" word', "two\nlines", 'odd " quote\n\nand; more\n"', "  ", None, "end\n"]
    df = spark.createDataFrame([(i, texts[i % 7], i / 4) for i in range(700)], "id bigint, name string, price double")
    export.write_locale_csv(df, str(tmp_path / "t.csv"), ["id"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        back = export.read_locale_csv(spark, str(tmp_path / "t.csv"), df.schema)
        assert back.orderBy("id").collect() == df.orderBy("id").collect()
        export.write_locale_csv(df.drop("name"), str(tmp_path / "plain.csv"), ["id"])
        plain = export.read_locale_csv(spark, str(tmp_path / "plain.csv"), df.drop("name").schema)
        assert plain.rdd.getNumPartitions() > 1
        assert plain.orderBy("id").collect() == df.drop("name").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
