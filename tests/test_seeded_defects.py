"""Each check finds a defect that was put there for it."""

import pytest

from helpers import logs, orders
from tidewater import schemas
from tidewater.operators.contract import ContractViolation
from tidewater.plans import layers, quality
from tidewater.plans.layers import Warehouse


def test_a_text_beyond_its_declared_length_stops_the_load(spark, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    layers.load_silver(wh, orders(spark, {}), logs(spark, {}))
    before = wh.store.published()
    long = "x" * (schemas.MAX_LENGTHS["order_city"] + 1)
    with pytest.raises(ContractViolation, match="fact_sales.order_city max_length: 1"):
        layers.load_silver(Warehouse.open(spark, f"{scratch}/wh"), orders(spark, {}, {"order_item_id": "2", "order_city": long}), logs(spark, {}))
    assert wh.store.published() == before


def test_product_and_url_checks_find_their_rows(spark):
    products = spark.createDataFrame(
        [(1, 7, "Tent", True), (2, None, "Rope", True), (3, None, "Card ", False)],
        "product_key int, product_card_id int, product_name string, is_in_catalog boolean",
    )
    assert [r.product_key for r in quality.dq_product_whitespace(products).collect()] == [3]
    assert [r.product_key for r in quality.dq_catalog_card_id(products).collect()] == [2]
    views = spark.createDataFrame([(1, "/a"), (2, "/b "), (3, None)], "log_id long, url string")
    assert [r.log_id for r in quality.dq_url_whitespace(views).collect()] == [2]
