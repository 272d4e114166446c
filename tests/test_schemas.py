"""Built tables have exactly their declared column names and types, in order."""

import pytest

from tidewater import schemas
from tidewater.jobs import _Silver
from tidewater.operators.audit import RunStamp
from tidewater.plans import gold
from tidewater.sources import tables
from tidewater.sources.registry import source_registry

DECLARED = {
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_department": schemas.DIM_DEPARTMENT,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_date": schemas.DIM_DATE,
    "fact_sales": schemas.FACT_SALES,
    "fact_access_log": schemas.FACT_ACCESS_LOG,
}


def shape(struct):
    return [(f.name, f.dataType.simpleString()) for f in struct.fields]


@pytest.fixture(scope="module")
def built(spark, small):
    return _Silver(spark, small)


@pytest.mark.parametrize("name", sorted(DECLARED))
def test_silver_table_matches_declared_schema(built, name):
    assert shape(getattr(built, name).schema) == shape(DECLARED[name])


def test_registry_matches_declared_schema(spark, small):
    reg = source_registry(tables.source_specs(spark, small), RunStamp())
    assert shape(reg.schema) == shape(schemas.SOURCE_METADATA)


def test_gold_views_have_declared_widths(built):
    views = gold.Gold.from_silver(built.tables())
    widths = {v.name: v.column_count for v in gold.GOLD_VIEWS}
    assert widths == {
        "dim_customers": 11,
        "dim_products": 10,
        "dim_departments": 2,
        "dim_dates": 11,
        "fact_sales": 28,
        "fact_access_logs": 7,
    }
    assert views.fact_sales.columns[:3] == ["order_number", "line_item_number", "customer_key"]
    assert views.dim_products.columns[-1] == "product_description"
