"""Jobs on the order tables match their plain-SQL statements (DuckDB),
on the smallest scale and on the copy with NULLs, repeats and odd keys."""

from __future__ import annotations

import pytest
from compare import diff

from pawprint import jobs
from pawprint.plans import orders

CASES = {
    "rank_parts_by_size": (jobs.rank_parts_by_size, orders.RANK_PARTS_BY_SIZE_SQL),
    "rank_orders_by_price": (jobs.rank_orders_by_price, orders.RANK_ORDERS_BY_PRICE_SQL),
    "orders_without_lines": (jobs.orders_without_lines, orders.ORDERS_WITHOUT_LINES_SQL),
    "lineitem_duplicate_keys": (jobs.lineitem_duplicate_keys, orders.LINEITEM_DUPLICATE_KEYS_SQL),
    "latest_events_day": (jobs.latest_events_day, orders.LATEST_EVENTS_DAY_SQL),
    "quantity_price_fit": (jobs.quantity_price_fit, orders.QUANTITY_PRICE_FIT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    source = f"{data_dir}/{scale}"
    assert diff(job(spark, source), sql, source) is None
