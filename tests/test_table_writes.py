"""Replacing, re-attaching and packing stored tables without disturbing readers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import LongType, StringType, StructType

from ordermart.sources import sinks
from ordermart.sources.sinks import Warehouse

SCHEMA = StructType().add("id", LongType()).add("day_id", StringType())


def _wh(spark, scratch, name):
    return Warehouse(spark, name, os.path.join(scratch, "warehouses", name))


def _rows(df):
    return sorted(map(tuple, df.select("id", "day_id").collect()), key=str)


def _frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_reader_planned_before_a_rebuild_finishes(spark, scratch):
    wh = _wh(spark, scratch, "readers")
    wh.overwrite_days(_frame(spark, (1, "20180429"), (2, "20180430")), "t", SCHEMA)
    reader = wh.read("t").rdd  # planned here: its files are fixed
    assert reader.getNumPartitions() > 0
    wh.overwrite_days(_frame(spark, (3, "20180430")), "t", SCHEMA, whole_table=True)
    assert sorted(r.id for r in reader.collect()) == [1, 2]
    assert _rows(wh.read("t")) == [(3, "20180430")]


def test_a_table_may_be_replaced_from_its_own_rows(spark, scratch):
    wh = _wh(spark, scratch, "own_rows")
    wh.overwrite_days(_frame(spark, (1, "20180429"), (None, None)), "t", SCHEMA)
    stored = wh.read("t")
    wh.overwrite_days(stored.union(stored), "t", SCHEMA)
    assert _rows(wh.read("t")) == [(1, "20180429")] * 2 + [(None, None)] * 2


def test_a_new_catalog_finds_the_latest_complete_writes(spark, scratch):
    wh = _wh(spark, scratch, "attached")
    wh.overwrite_days(_frame(spark, (1, "20180429"), (2, "20180430"), (3, "20180501")), "t", SCHEMA)
    wh.overwrite_days(_frame(spark, (4, "20180429")), "t", SCHEMA, ["20180429", "20180430"])
    wh.replace(_frame(spark, (7, "a")), "lookup", SCHEMA)
    wh.replace(_frame(spark, (8, "b")), "lookup", SCHEMA)
    # A write that stopped before it was complete.
    _frame(spark, (9, "20180501")).write.partitionBy("day_id").orc(wh._new_write("t"))
    for table, partitioned in (("t", True), ("lookup", False)):
        spark.sql(f"DROP TABLE {wh.name(table)}")
        wh.ensure_table(table, SCHEMA, partitioned)
    assert _rows(wh.read("t")) == [(3, "20180501"), (4, "20180429")]
    assert _rows(wh.read("lookup")) == [(8, "b")]


def test_packing_keeps_rows_and_settles(spark, scratch):
    wh = _wh(spark, scratch, "packed")
    wh.ensure_table("t", SCHEMA)
    for i in (1, 1, 2):
        _frame(spark, (i, "20180429")).write.insertInto(wh.name("t"))
    wh.overwrite_days(_frame(spark, (5, "20180430")), "t", SCHEMA, ["20180430"])
    before = _rows(wh.read("t"))
    assert wh.pack_days("t", SCHEMA, 10**6) == ["20180429"]
    assert _rows(wh.read("t")) == before
    assert len(wh.read("t").inputFiles()) == 2
    assert wh.pack_days("t", SCHEMA, 10**6) == []


def test_packing_merges_days_where_they_are_read(spark, scratch, monkeypatch):
    wh = _wh(spark, scratch, "packed_in_place")
    wh.ensure_table("t", SCHEMA)
    for i in range(4):
        _frame(spark, (i, "20180429"), (i, "20180430"), (i, "20180501")).coalesce(1).write.insertInto(wh.name("t"))
    before, plans, tasks, write = _rows(wh.read("t")), [], [], Warehouse._replace_partitions

    def watched(self, df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        tasks.append(df.rdd.getNumPartitions())
        write(self, df, *args, **options)

    monkeypatch.setattr(Warehouse, "_replace_partitions", watched)
    monkeypatch.setattr(sinks, "DAYS_PACKED_AT_ONCE", 2)
    assert wh.pack_days("t", SCHEMA, 10**6) == ["20180429", "20180430", "20180501"]
    assert tasks == [2, 1]  # one for each day
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
    assert _rows(wh.read("t")) == before and len(wh.read("t").inputFiles()) == 3


def test_replaced_folders_wait_for_the_retention_time(spark, scratch):
    wh = _wh(spark, scratch, "retention")
    for i in (1, 2):
        wh.overwrite_days(_frame(spark, (i, "20180429")), "t", SCHEMA)
    assert wh.replaced_folders("t", dt.timedelta(hours=1)) == []
    expired = wh.replaced_folders("t", dt.timedelta(seconds=-5))
    used = wh.read("t").inputFiles()
    assert len(expired) == 1 and not any(expired[0] in path for path in used)
