"""Operators against brute-force Python versions on small random frames that
include NULLs, ties and repeated keys (all values made up by the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.operators.aggregates import order_subsidies
from ordermart.operators.joins import with_snapshot, with_snapshot_by_day
from ordermart.operators.sets import dedupe
from ordermart.operators.windows import first_per_key
from ordermart.plans import reports

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 3))
small = st.one_of(st.none(), st.integers(0, 4))


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(st.lists(st.tuples(keys, small, small, st.integers(0, 1000)), min_size=1, max_size=40))
def test_first_per_key_matches_sorted_first(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int, c int")
    got = {r.k: (r.a, r.b, r.c) for r in first_per_key(df, ["k"], ["a", "b", "c"]).collect()}
    expected = {}
    for k, a, b, c in rows:
        cand = (a, b, c)
        best = expected.get(k)
        if best is None or tuple(map(_nulls_first, cand)) < tuple(map(_nulls_first, best)):
            expected[k] = cand
    assert got == expected


days = st.integers(0, 40).map(lambda i: (dt.date(2023, 10, 1) + dt.timedelta(days=i)).strftime("%Y%m%d"))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b"]), days, st.integers(0, 9)),
                min_size=1, max_size=30))
def test_running_counts_match_brute_force(spark, rows):
    # One completed order per generated row; name variants split groups.
    detail = spark.createDataFrame(
        [
            (i, poi, name, None, None, day, 9, u, Decimal("10.00"), Decimal("1.00"), Decimal("0.00"))
            for i, (poi, name, day, u) in enumerate(rows)
        ],
        "order_id bigint, poi_id bigint, poi_name string, phone string, address string, day_id string, "
        "status int, user_id bigint, fee decimal(18,2), shipping_fee decimal(18,2), poi_charge_fee decimal(18,2)",
    )
    report = {(r.poi_id, r.poi_name, r.day_id): r for r in reports.merchant_report(detail).collect()}

    def week(d):
        x = dt.datetime.strptime(d, "%Y%m%d").date()
        return x - dt.timedelta(days=x.weekday())

    for (poi, name, day), r in report.items():
        mine = [x for x in rows if x[0] == poi and x[2] <= day]
        assert r.order_num_all == len(mine)
        assert r.order_num_w == len([x for x in mine if week(x[2]) == week(day)])
        assert r.order_num_m == len([x for x in mine if x[2][:6] == day[:6]])
        assert r.order_num_d == len([x for x in rows if x[0] == poi and x[1] == name and x[2] == day])
        assert r.user_num == len({x[3] for x in rows if x[0] == poi and x[1] == name and x[2] == day})


money = st.one_of(st.none(), st.integers(0, 500).map(lambda c: Decimal(c) / 100))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3)), money),
                min_size=1, max_size=30))
def test_subsidy_split_matches_brute_force(spark, rows):
    uses = spark.createDataFrame(
        [(o, "20231001", t, f) for o, t, f in rows],
        "order_id bigint, day_id string, act_type_id int, charge_fee decimal(18,2)",
    )
    got = {r.order_id: (r.plat_charge_fee, r.poi_charge_fee) for r in order_subsidies(uses).collect()}

    def split(order, funder):
        terms = [f if t == funder else Decimal("0") for o, t, f in rows if o == order]
        terms = [x for x in terms if x is not None]
        return sum(terms, Decimal("0")) if terms else None

    assert got == {o: (split(o, 1), split(o, 2)) for o in {r[0] for r in rows}}


def test_dedupe_by_keys_drops_copies_only(spark):
    rows = [(1, "d1", None), (1, "d1", None), (1, "d1", "x"), (1, "d2", "x"), (2, "d1", "x"), (2, "d1", "x")]
    df = spark.createDataFrame(rows, "id int, day string, note string")
    found = dedupe(df, ["id", "day"])
    assert found.columns == df.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)


def test_snapshot_joined_by_day_equals_the_plain_join(spark):
    orders = spark.createDataFrame(
        [(n, n % 5 if n % 7 else None, f"d{n % 3}") for n in range(60)], "order_id long, poi_id long, day_id string"
    )
    shops = spark.createDataFrame(
        [(p, f"d{d}", f"{p}-{d}-{k}") for p in range(4) for d in range(2) for k in range(1 + (p == 1))],
        "poi_id long, day_id string, name string",
    )
    plain = with_snapshot(orders, shops, "poi_id", ["name"]).select("order_id", "name").collect()
    by_day = with_snapshot_by_day(orders, shops, "poi_id", ["name"], 3)
    assert sorted(by_day.select("order_id", "name").collect(), key=str) == sorted(plain, key=str)
    assert set(by_day.columns) == {"order_id", "poi_id", "day_id", "name"}


def test_columns_brought_by_ids_reach_each_order(spark):
    orders = spark.createDataFrame(
        [(1, 5, 7, "d1", "a"), (1, 5, 7, "d1", "a"), (1, 5, 7, "d1", "b"), (5, None, 7, "d1", "c"), (5, 5, None, "d1", "d")],
        "order_id long, poi_id long, user_id long, day_id string, note string",
    )
    own = spark.createDataFrame(  # one row for each match, equal ones too
        [(1, 5, 7, "d1", "x"), (1, 5, 7, "d1", "x"), (5, None, 7, "d1", "y"), (5, 5, None, "d1", None)],
        "order_id long, poi_id long, user_id long, day_id string, label string",
    )
    shops = spark.createDataFrame([(5, "d1", "shop")], "poi_id long, day_id string, name string")

    def found(distinct: bool) -> list:
        rows = with_snapshot_by_day(orders, shops, "poi_id", ["name"], 3, distinct, own)
        return sorted(tuple(r) for r in rows.select("note", F.coalesce("label", F.lit("-")), F.coalesce("name", F.lit("-"))).collect())

    rest = [("b", "x", "shop")] * 2 + [("c", "y", "-"), ("d", "-", "shop")]
    assert found(True) == [("a", "x", "shop")] * 2 + rest
    assert found(False) == [("a", "x", "shop")] * 4 + rest
