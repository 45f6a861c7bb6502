"""New-merchant recommendations against a brute-force version, and the analysts' pseudonyms."""

from __future__ import annotations

import hashlib
import hmac
import random

import pytest

from ordermart import schemas
from ordermart.jobs import build
from ordermart.plans.recommendations import merchant_appeal, recommend_merchants
from ordermart.sources.sinks import Warehouse


def test_places_are_chosen_before_merchants_are_looked_up(spark):
    rows = [(user, poi, 1, 9) for user in range(1, 90) for poi in range(user)]
    rows += [(100, poi, 1, 9) for poi in range(70)]  # knows more than one block of the best merchants
    orders = spark.createDataFrame(rows, "user_id long, poi_id long, city_id int, status int")
    found = recommend_merchants(orders, merchant_appeal(orders))
    assert [r["poi_id"] for r in found.where("user_id = 100").orderBy("rank").collect()] == list(range(70, 80))
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(sequence" not in text  # no row for each known merchant


def test_export_hides_ids_behind_stable_keys(spark, odd, tmp_path):
    wh = Warehouse(spark, f"export_{random.randrange(10**9)}", str(tmp_path / "wh"))
    secret = "made up for the test"
    rows = build.analyst_orders_job(spark, odd, secret, wh)
    detail = build.order_detail_frame(spark, odd).toPandas()
    got = rows.toPandas()
    assert len(got) == len(detail)
    for key, column in {"order_key": "order_id", "user_key": "user_id", "rider_key": "rider"}.items():
        known = detail[column].dropna()
        values = known if column == "rider" else known.astype("int64").astype(str)
        keys = [hmac.new(secret.encode(), f"{column}:{v}".encode(), hashlib.sha256).hexdigest() for v in values]
        assert sorted(got[key].dropna()) == sorted(keys)
    hidden = {"order_id", "user_id", "user_name", "gender", "phone", "address", "rider", "remark"}
    assert set(got.columns[3:]) == set(schemas.ORDER_DETAIL.fieldNames()) - hidden


def test_export_needs_a_secret(spark, odd):
    with pytest.raises(ValueError, match="secret"):
        build.analyst_orders_job(spark, odd, "")
