"""Seed-file readers: byte-order marks, bare-CR JSON records, headers,
malformed lines and strict casts. All file contents are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ordermart import schemas
from ordermart.plans import dimensions as dims
from ordermart.sources.files import read_delimited, read_json, read_records, reload_table

BOM = "﻿"


def test_json_with_bom_and_bare_cr_separators(spark, tmp_path):
    path = tmp_path / "carriers.json"
    path.write_text(BOM + '{"delivery_id":"1","delivery_name":"A"}\r{"delivery_id":" 2 ","delivery_name":"B"}\r'
                    '{"delivery_id":"x","delivery_name":"C"}', encoding="utf-8")
    raw = read_json(spark, str(path), schemas.RAW_DELIVERY_TYPES)
    got = sorted(((r.delivery_id, r.delivery_name) for r in dims.dim_delivery_type(raw).collect()), key=str)
    assert got == sorted([(1, "A"), (2, "B"), (None, "C")], key=str)


def test_nested_province_documents(spark, tmp_path):
    path = tmp_path / "provinces.json"
    path.write_text(
        BOM + '{"province_id":"9","province_name":"P","citys":[{"city_id":"91","city_name":"C1"},'
        '{"city_id":" 92 ","city_name":null}]}\n{"province_id":"8","province_name":"Q","citys":[]}\n',
        encoding="utf-8",
    )
    raw = read_json(spark, str(path), schemas.RAW_PROVINCES)
    got = sorted(tuple(r) for r in dims.dim_city(raw).collect())
    assert got == [(9, "P", 91, "C1"), (9, "P", 92, None)]


def test_csv_with_bom_and_tsv_with_header(spark, tmp_path):
    csv = tmp_path / "promotions.csv"
    csv.write_text(BOM + "1,platform,1,first order\n2,merchant,7,shop\n", encoding="utf-8")
    rows = read_delimited(spark, str(csv), schemas.PROMOTION_TYPES).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "platform", 1, "first order"), (2, "merchant", 7, "shop")]
    tsv = tmp_path / "calendar.tsv"
    tsv.write_text("day_id\tweek_id\tmonth_id\n20180401\t20180326-20180401\t201804\n", encoding="utf-8")
    rows = read_delimited(spark, str(tsv), schemas.DIM_CALENDAR, sep="\t", header=True).collect()
    assert [tuple(r) for r in rows] == [("20180401", "20180326-20180401", "201804")]


def test_records_drop_wrong_field_counts_and_fail_on_bad_ids(spark, tmp_path):
    schema = schemas.DIM_TERMINAL
    good = tmp_path / "terminals.txt"
    good.write_text("1 App 1 Android\n1 App 2 iOS  \n2 Web 3 PC old\n\n", encoding="utf-8")
    assert sorted(tuple(r) for r in read_records(spark, str(good), schema).collect()) == [
        (1, "App", 1, "Android"),
        (1, "App", 2, "iOS"),
    ]
    bad = tmp_path / "bad_terminals.txt"
    bad.write_text("x App 1 Android\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_records(spark, str(bad), schema).collect()


def test_terminal_lookup_fails_on_non_integer_id(spark):
    lines = spark.createDataFrame([("1 App one Android",)], schemas.TERMINAL_LINES)
    with pytest.raises(Exception):
        dims.dim_terminal(lines).collect()


def test_reload_replaces_table_contents(spark, tmp_path):
    schema = StructType([StructField("status", IntegerType()), StructField("status_name", StringType())])
    first = tmp_path / "s1.tsv"
    first.write_text(BOM + "0\tplaced\n9\tdone\n", encoding="utf-8")
    second = tmp_path / "s2.tsv"
    second.write_text("7\tcancelled\n", encoding="utf-8")
    reload_table(spark, str(first), "reload_check", schema, sep="\t")
    out = reload_table(spark, str(second), "reload_check", schema, sep="\t")
    assert [tuple(r) for r in out.collect()] == [(7, "cancelled")]
    assert first.exists() and second.exists()


def test_bad_terminal_id_fails_even_without_ansi(spark):
    lines = spark.createDataFrame([("1 App one Android",)], schemas.TERMINAL_LINES)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            dims.dim_terminal(lines).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
