"""Gold layer: six views, each a select-and-rename of one silver table.

Each view is declared once as a list of SQL select expressions.  The same list
builds the DataFrame form (``selectExpr``) and the catalog view
(``CREATE OR REPLACE VIEW gold.x AS SELECT ... FROM silver.y``), so the two can
never drift apart.  A view adds no join, filter or aggregate: Catalyst collapses
it into the scan of its silver table and prunes the columns a query does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class GoldView:
    name: str
    source: str
    expressions: tuple[str, ...]

    @property
    def column_count(self) -> int:
        return len(self.expressions)

    def apply(self, silver_table: DataFrame) -> DataFrame:
        return silver_table.selectExpr(*self.expressions)

    def create_sql(self, gold_schema: str = "gold", silver_schema: str = "silver") -> str:
        select_list = ",\n    ".join(self.expressions)
        return (
            f"CREATE OR REPLACE VIEW {gold_schema}.{self.name} AS\n"
            f"SELECT\n    {select_list}\nFROM {silver_schema}.{self.source}"
        )


DIM_CUSTOMERS = GoldView(
    "dim_customers",
    "dim_customer",
    (
        "customer_id AS customer_key",
        "first_name",
        "last_name",
        "concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS customer_name",
        "customer_segment",
        "customer_city AS city",
        "customer_state AS state",
        "customer_country AS country",
        "customer_zipcode AS zipcode",
        "latitude",
        "longitude",
    ),
)

DIM_PRODUCTS = GoldView(
    "dim_products",
    "dim_product",
    (
        "product_key",
        "product_card_id AS product_id",
        "product_name",
        "product_price",
        "category_id",
        "category_name",
        "department_id",
        "department_name",
        "is_in_catalog",
        "product_desc AS product_description",
    ),
)

DIM_DEPARTMENTS = GoldView(
    "dim_departments",
    "dim_department",
    ("department_id AS department_key", "department_name"),
)

DIM_DATES = GoldView(
    "dim_dates",
    "dim_date",
    (
        "date_key",
        "full_date AS date",
        "year",
        "quarter",
        "month",
        "month_name",
        "week_of_year",
        "day_of_month",
        "day_of_week",
        "day_name",
        "is_weekend",
    ),
)

FACT_SALES = GoldView(
    "fact_sales",
    "fact_sales",
    (
        "order_id AS order_number",
        "order_item_id AS line_item_number",
        "customer_id AS customer_key",
        "product_key",
        "order_date_key",
        "shipping_date_key",
        "days_for_shipping_real",
        "days_for_shipping_scheduled",
        "late_delivery_risk",
        "delivery_status",
        "order_status",
        "shipping_mode",
        "market",
        "order_region",
        "order_state",
        "order_city",
        "order_country",
        "order_zipcode",
        "benefit_per_order",
        "sales_per_customer",
        "product_price",
        "quantity",
        "discount_amount",
        "discount_rate",
        "sales_amount",
        "item_total",
        "profit_per_order",
        "profit_ratio",
    ),
)

FACT_ACCESS_LOGS = GoldView(
    "fact_access_logs",
    "fact_access_log",
    ("log_id", "product_key", "event_timestamp", "date_key", "hour", "ip", "url"),
)

GOLD_VIEWS = [DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DEPARTMENTS, DIM_DATES, FACT_SALES, FACT_ACCESS_LOGS]


def gold_dim_customers(dim_customer: DataFrame) -> DataFrame:
    """Customers keyed by ``customer_key`` with a full name; NULL name parts count as empty."""
    return DIM_CUSTOMERS.apply(dim_customer)


def gold_dim_products(dim_product: DataFrame) -> DataFrame:
    """Products with ``product_id`` and the description last."""
    return DIM_PRODUCTS.apply(dim_product)


def gold_dim_departments(dim_department: DataFrame) -> DataFrame:
    return DIM_DEPARTMENTS.apply(dim_department)


def gold_dim_dates(dim_date: DataFrame) -> DataFrame:
    return DIM_DATES.apply(dim_date)


def gold_fact_sales(fact_sales: DataFrame) -> DataFrame:
    """Sales lines without the generated id and load time, ids renamed for reporting."""
    return FACT_SALES.apply(fact_sales)


def gold_fact_access_logs(fact_access_log: DataFrame) -> DataFrame:
    return FACT_ACCESS_LOGS.apply(fact_access_log)


def create_gold_views(spark: SparkSession, gold_schema: str = "gold", silver_schema: str = "silver") -> list[GoldView]:
    """Create or replace the six catalog views over the silver tables."""
    for view in GOLD_VIEWS:
        create_gold_view(spark, view, gold_schema, silver_schema)
    return GOLD_VIEWS


def create_gold_view(spark: SparkSession, view: GoldView, gold_schema: str = "gold", silver_schema: str = "silver") -> DataFrame:
    """Create or replace one catalog view over its silver table and return it as read by name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {gold_schema}")
    spark.sql(view.create_sql(gold_schema, silver_schema))
    return spark.table(f"{gold_schema}.{view.name}")


@dataclass
class Gold:
    """The gold layer as DataFrames, the input of every report."""

    dim_customers: DataFrame
    dim_products: DataFrame
    dim_departments: DataFrame
    dim_dates: DataFrame
    fact_sales: DataFrame
    fact_access_logs: DataFrame

    @classmethod
    def from_silver(cls, silver: dict[str, DataFrame]) -> "Gold":
        return cls(
            dim_customers=gold_dim_customers(silver["dim_customer"]),
            dim_products=gold_dim_products(silver["dim_product"]),
            dim_departments=gold_dim_departments(silver["dim_department"]),
            dim_dates=gold_dim_dates(silver["dim_date"]),
            fact_sales=gold_fact_sales(silver["fact_sales"]),
            fact_access_logs=gold_fact_access_logs(silver["fact_access_log"]),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, gold_schema: str = "gold") -> "Gold":
        return cls(*[spark.table(f"{gold_schema}.{v.name}") for v in GOLD_VIEWS])
