"""Each building block against its reference SQL, on tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ordermart.jobs import blocks, blocks_sql
from tests.oracle import assert_same

BLOCKS = [
    blocks.conform_schema, blocks.history_before_day, blocks.completed_orders, blocks.malformed_record_filter,
    blocks.flatten_hierarchy, blocks.join_geography, blocks.join_delivery_type, blocks.join_order_delivery,
    blocks.join_terminal_defaults, blocks.join_promotion_type, blocks.join_daily_snapshots, blocks.join_order_subsidies,
    blocks.new_customer_flag, blocks.customer_type_label, blocks.join_calendar, blocks.unseen_users_anti_join,
    blocks.merchant_daily_figures, blocks.union_promotions, blocks.dedupe_promotions, blocks.day_partition_scan,
    blocks.running_totals,
]


@pytest.mark.parametrize("block", BLOCKS, ids=lambda b: b.__name__)
def test_block_equals_its_sql(spark, odd, block):
    assert_same(block(spark, odd), getattr(blocks_sql, f"{block.__name__.upper()}_SQL"), odd)
