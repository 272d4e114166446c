"""Every job that has a reference SQL statement returns the same rows as DuckDB does."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tidewater import jobs
from tidewater.plans import customers as c
from tidewater.plans import deliveries_sql as d
from tidewater.plans import profile as p
from tidewater.plans import reports_sql as r
from tidewater.plans import silver_sql as s
from tidewater.sources import extracts_sql as x

REFERENCE = {
    "ingest_orders_csv": x.INGEST_ORDERS_CSV_SQL,
    "ingest_access_log_csv": x.INGEST_ACCESS_LOG_CSV_SQL,
    "ingest_field_dictionary": x.INGEST_FIELD_DICTIONARY_SQL,
    "ingest_rejects": x.INGEST_REJECTS_SQL,
    "dictionary_coverage": x.DICTIONARY_COVERAGE_SQL,
    "load_bronze": x.LOAD_BRONZE_SQL,
    "full_refresh": s.FULL_REFRESH_SQL,
    "catalog_products": s.CATALOG_PRODUCTS_SQL,
    "log_only_products": s.LOG_ONLY_PRODUCTS_SQL,
    "dim_date": s.DIM_DATE_SQL,
    "mask_email": s.MASK_EMAIL_SQL,
    "gold_dim_customers": s.GOLD_DIM_CUSTOMERS_SQL,
    "gold_dim_departments": s.GOLD_DIM_DEPARTMENTS_SQL,
    "gold_dim_dates": s.GOLD_DIM_DATES_SQL,
    "table_contract": s.TABLE_CONTRACT_SQL,
    "load_silver": s.LOAD_SILVER_SQL,
    "publish_gold": s.PUBLISH_GOLD_SQL,
    "quality_report": s.QUALITY_REPORT_SQL,
    "hourly_product_views_stream": s.HOURLY_PRODUCT_VIEWS_SQL,
    "dq_customer_key": s.DQ_CUSTOMER_KEY_SQL,
    "dq_customer_whitespace": s.DQ_CUSTOMER_WHITESPACE_SQL,
    "dq_customer_countries": s.DQ_CUSTOMER_COUNTRIES_SQL,
    "dq_product_key": s.DQ_PRODUCT_KEY_SQL,
    "dq_catalog_split": s.DQ_CATALOG_SPLIT_SQL,
    "dq_product_name_conflicts": s.DQ_PRODUCT_NAME_CONFLICTS_SQL,
    "dq_department_key": s.DQ_DEPARTMENT_KEY_SQL,
    "dq_department_whitespace": s.DQ_DEPARTMENT_WHITESPACE_SQL,
    "dq_date_key": s.DQ_DATE_KEY_SQL,
    "dq_date_range": s.DQ_DATE_RANGE_SQL,
    "dq_sales_key": s.DQ_SALES_KEY_SQL,
    "dq_unmatched_products": s.DQ_UNMATCHED_PRODUCTS_SQL,
    "dq_unmatched_customers": s.DQ_UNMATCHED_CUSTOMERS_SQL,
    "dq_ship_before_order": s.DQ_SHIP_BEFORE_ORDER_SQL,
    "dq_sales_formula": s.DQ_SALES_FORMULA_SQL,
    "dq_item_total_formula": s.DQ_ITEM_TOTAL_FORMULA_SQL,
    "dq_delivery_statuses": s.DQ_DELIVERY_STATUSES_SQL,
    "dq_order_statuses": s.DQ_ORDER_STATUSES_SQL,
    "dq_log_key": s.DQ_LOG_KEY_SQL,
    "dq_unmatched_log_products": s.DQ_UNMATCHED_LOG_PRODUCTS_SQL,
    "dq_invalid_ips": s.DQ_INVALID_IPS_SQL,
    "dq_invalid_ips_strict": s.DQ_INVALID_IPS_STRICT_SQL,
    "dq_sales_row_counts": s.DQ_SALES_ROW_COUNTS_SQL,
    "dq_log_row_counts": s.DQ_LOG_ROW_COUNTS_SQL,
    "headline_kpis": r.HEADLINE_KPIS_SQL,
    "kpi_slices": r.KPI_SLICES_SQL,
    "kpi_matrix": r.KPI_MATRIX_SQL,
    "executive_trend": r.EXECUTIVE_TREND_SQL,
    "financial_summary": r.FINANCIAL_SUMMARY_SQL,
    "sales_by_category": r.SALES_BY_CATEGORY_SQL,
    "customer_segments": r.CUSTOMER_SEGMENTS_SQL,
    "digital_traffic": r.DIGITAL_TRAFFIC_SQL,
    "shipping_performance": r.SHIPPING_PERFORMANCE_SQL,
    "geo_summary": r.GEO_SUMMARY_SQL,
    "order_line_changes": d.ORDER_LINE_CHANGES_SQL,
    "near_matching_products": d.NEAR_MATCHING_PRODUCTS_SQL,
    "views_before_order": d.VIEWS_BEFORE_ORDER_SQL,
    "sales_by_address_at_order_time": d.SALES_BY_ADDRESS_AT_ORDER_TIME_SQL,
    "customer_retention": c.CUSTOMER_RETENTION_SQL,
    "customer_value_scores": c.CUSTOMER_VALUE_SCORES_SQL,
    "profile_bronze": p.PROFILE_BRONZE_SQL,
}

TABLES = ["order_lines", "order_lines_next", "access_logs", "extract_lines", "dictionary_lines", "source_specs"]


def normalise(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(records):
    return Counter(tuple(normalise(v) for v in row) for row in records)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, small, duck, name):
    got = getattr(jobs, name)(spark, small)
    expected = duck.sql(REFERENCE[name]).fetchall()
    actual = [tuple(row) for row in got.collect()]
    assert rows_of(actual) == rows_of(expected)
