"""Feeds kept as folders, rebuilds after corrections, resumed runs, and database imports."""

from __future__ import annotations

import os

import pytest

from ordermart import schemas
from ordermart.jobs import build, refresh
from ordermart.sources import folders, jdbc
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources
from ordermart.streaming import jobs as streams
from tests.fixtures import ORDERS, write_source


def _warehouse(spark, folder, name) -> Warehouse:
    return Warehouse(spark, name, os.path.join(str(folder), name))


def test_streams_read_feeds_kept_as_folders_and_no_others(spark, tmp_path):
    source = write_source(spark, str(tmp_path / "landing"))
    orders = Sources(spark, source).orders
    orders.repartition(3).write.mode("overwrite").parquet(f"{source}/raw_orders-2.parquet")
    orders.selectExpr("order_id + 100 AS order_id", "* EXCEPT (order_id)").write.parquet(f"{source}/raw_orders_old.parquet")
    landed = streams.orders_stream_landing(spark, source, _warehouse(spark, tmp_path, "folder_stream"))
    assert landed.count() == orders.distinct().count() == len(ORDERS)


def test_a_full_rebuild_drops_days_that_a_corrected_feed_lacks(spark, tmp_path):
    wh = _warehouse(spark, tmp_path, "rebuilt")
    source = write_source(spark, str(tmp_path / "before"))
    assert build.fact_orders_job(spark, source, wh).count() == len(ORDERS)
    build.first_purchases_job(spark, source, wh)
    corrected = write_source(spark, str(tmp_path / "after"))
    kept = [r for r in Sources(spark, source).orders.collect() if r["day_id"] != "20180429"]
    spark.createDataFrame(kept, schemas.RAW_ORDERS).write.mode("overwrite").parquet(f"{corrected}/raw_orders.parquet")
    days = {r["day_id"] for r in build.fact_orders_job(spark, corrected, wh).collect()}
    assert days == {"20180430", "20180501"}
    users = [r["user_id"] for r in build.first_purchases_job(spark, corrected, wh).collect()]
    assert len(users) == len(set(users))


def test_addresses_name_one_database_from_every_folder(spark, tmp_path, monkeypatch):
    before = Warehouse.for_source(spark, "s3a://bucket/landing").database
    monkeypatch.chdir(tmp_path)
    assert Warehouse.for_source(spark, "s3a://bucket/landing/").database == before


def test_import_reads_ranges_and_rejects_undeclared_tables(spark, tmp_path, monkeypatch):
    source = write_source(spark, str(tmp_path / "db"))
    splits, listed = {}, []

    def read(_spark, _url, table, _properties, split=None):
        if "information_schema" in table:
            listed.append(table)
            return spark.createDataFrame([("raw_merchants",), ("notes",)], "table_name string")
        if table.startswith("("):
            return spark.createDataFrame([(101, 102)], "lo long, hi long")
        splits[table] = split.column
        return Sources(spark, source).table(table)

    monkeypatch.setattr(jdbc, "read_jdbc", read)
    wh = _warehouse(spark, tmp_path, "imported")
    with pytest.raises(ValueError, match="notes"):
        jdbc.import_database(spark, "jdbc:x", wh, {}, schemas.SOURCES, schema_name="shop")
    counts = jdbc.import_database(spark, "jdbc:x", wh, {}, schemas.SOURCES, exclude=["notes"], schema_name="shop")
    assert splits == {"raw_merchants": "poi_id"} and "table_schema = 'shop'" in listed[0]
    assert sum(r["row_count"] for r in counts.collect()) == Sources(spark, source).merchants.count()
