"""Declared schemas of every warehouse table.

Raw (bronze) tables are all nullable strings bound by position; silver tables are
typed.  Nothing is ever inferred: readers always pass one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header names of the 53 fields of an order-line extract, in file order.
ORDER_FILE_HEADERS = [
    "Type",
    "Days for shipping (real)",
    "Days for shipment (scheduled)",
    "Benefit per order",
    "Sales per customer",
    "Delivery Status",
    "Late_delivery_risk",
    "Category Id",
    "Category Name",
    "Customer City",
    "Customer Country",
    "Customer Email",
    "Customer Fname",
    "Customer Id",
    "Customer Lname",
    "Customer Password",
    "Customer Segment",
    "Customer State",
    "Customer Street",
    "Customer Zipcode",
    "Department Id",
    "Department Name",
    "Latitude",
    "Longitude",
    "Market",
    "Order City",
    "Order Country",
    "Order Customer Id",
    "order date (DateOrders)",
    "Order Id",
    "Order Item Cardprod Id",
    "Order Item Discount",
    "Order Item Discount Rate",
    "Order Item Id",
    "Order Item Product Price",
    "Order Item Profit Ratio",
    "Order Item Quantity",
    "Sales",
    "Order Item Total",
    "Order Profit Per Order",
    "Order Region",
    "Order State",
    "Order Status",
    "Order Zipcode",
    "Product Card Id",
    "Product Category Id",
    "Product Description",
    "Product Image",
    "Product Name",
    "Product Price",
    "Product Status",
    "shipping date (DateOrders)",
    "Shipping Mode",
]

# Bronze column names of the order-line table, in the same order as the headers.
ORDER_COLUMNS = [
    "type",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "benefit_per_order",
    "sales_per_customer",
    "delivery_status",
    "late_delivery_risk",
    "category_id",
    "category_name",
    "customer_city",
    "customer_country",
    "customer_email",
    "customer_fname",
    "customer_id",
    "customer_lname",
    "customer_password",
    "customer_segment",
    "customer_state",
    "customer_street",
    "customer_zipcode",
    "department_id",
    "department_name",
    "latitude",
    "longitude",
    "market",
    "order_city",
    "order_country",
    "order_customer_id",
    "order_date",
    "order_id",
    "order_item_cardprod_id",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_id",
    "order_item_product_price",
    "order_item_profit_ratio",
    "order_item_quantity",
    "sales",
    "order_item_total",
    "order_profit_per_order",
    "order_region",
    "order_state",
    "order_status",
    "order_zipcode",
    "product_card_id",
    "product_category_id",
    "product_description",
    "product_image",
    "product_name",
    "product_price",
    "product_status",
    "shipping_date",
    "shipping_mode",
]

# Bronze column names of the product page-view log, in file order.
ACCESS_LOG_COLUMNS = ["product", "category", "date", "month", "hour", "department", "ip", "url"]


def all_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


ORDER_LINES = all_strings(ORDER_COLUMNS)
ACCESS_LOGS = all_strings(ACCESS_LOG_COLUMNS)
FIELD_DICTIONARY = all_strings(["field_name", "field_description"])

EXTRACT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.BinaryType(), True),
    ]
)

DICTIONARY_LINES = T.StructType(
    [
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.BinaryType(), True),
    ]
)

SOURCE_SPECS = T.StructType(
    [
        T.StructField("source_name", T.StringType(), True),
        T.StructField("source_description", T.StringType(), True),
        T.StructField("source_file_name", T.StringType(), True),
        T.StructField("source_folder", T.StringType(), True),
        T.StructField("file_extension", T.StringType(), True),
        T.StructField("destination_schema", T.StringType(), True),
        T.StructField("destination_table", T.StringType(), True),
        T.StructField("field_terminator", T.StringType(), True),
        T.StructField("row_terminator", T.StringType(), True),
        T.StructField("first_row", T.IntegerType(), True),
        T.StructField("text_qualifier", T.StringType(), True),
        T.StructField("file_encoding", T.StringType(), True),
        T.StructField("load_type", T.StringType(), True),
        T.StructField("is_header_present", T.BooleanType(), True),
        T.StructField("is_active", T.BooleanType(), True),
    ]
)

SOURCE_METADATA = T.StructType(
    [T.StructField("source_id", T.IntegerType(), True)]
    + list(SOURCE_SPECS.fields)
    + [
        T.StructField("created_date", T.TimestampNTZType(), True),
        T.StructField("created_by", T.StringType(), True),
    ]
)

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 4)
COORDINATE = T.DecimalType(9, 6)
STAMP = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_CUSTOMER = _struct(
    [
        ("customer_id", T.IntegerType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("customer_segment", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
        ("customer_country", T.StringType()),
        ("customer_zipcode", T.StringType()),
        ("latitude", COORDINATE),
        ("longitude", COORDINATE),
        ("dwh_create_date", STAMP),
    ]
)

DIM_DEPARTMENT = _struct(
    [
        ("department_id", T.IntegerType()),
        ("department_name", T.StringType()),
        ("dwh_create_date", STAMP),
    ]
)

PRODUCT_COLUMNS = _struct(
    [
        ("product_card_id", T.IntegerType()),
        ("product_name", T.StringType()),
        ("product_price", MONEY),
        ("product_desc", T.StringType()),
        ("category_id", T.IntegerType()),
        ("category_name", T.StringType()),
        ("department_id", T.IntegerType()),
        ("department_name", T.StringType()),
        ("is_in_catalog", T.BooleanType()),
    ]
)

DIM_PRODUCT = _struct(
    [("product_key", T.IntegerType())]
    + [(f.name, f.dataType) for f in PRODUCT_COLUMNS.fields]
    + [("dwh_create_date", STAMP)]
)

DIM_DATE = _struct(
    [
        ("date_key", T.IntegerType()),
        ("full_date", T.DateType()),
        ("year", T.ShortType()),
        ("quarter", T.ShortType()),
        ("month", T.ShortType()),
        ("month_name", T.StringType()),
        ("week_of_year", T.ShortType()),
        ("day_of_month", T.ShortType()),
        ("day_of_week", T.ShortType()),
        ("day_name", T.StringType()),
        ("is_weekend", T.BooleanType()),
    ]
)

FACT_SALES = _struct(
    [
        ("sales_id", T.LongType()),
        ("order_id", T.IntegerType()),
        ("order_item_id", T.IntegerType()),
        ("customer_id", T.IntegerType()),
        ("product_key", T.IntegerType()),
        ("order_date_key", T.IntegerType()),
        ("shipping_date_key", T.IntegerType()),
        ("days_for_shipping_real", T.IntegerType()),
        ("days_for_shipping_scheduled", T.IntegerType()),
        ("late_delivery_risk", T.BooleanType()),
        ("delivery_status", T.StringType()),
        ("order_status", T.StringType()),
        ("shipping_mode", T.StringType()),
        ("market", T.StringType()),
        ("order_region", T.StringType()),
        ("order_state", T.StringType()),
        ("order_city", T.StringType()),
        ("order_country", T.StringType()),
        ("order_zipcode", T.StringType()),
        ("benefit_per_order", MONEY),
        ("sales_per_customer", MONEY),
        ("product_price", MONEY),
        ("quantity", T.IntegerType()),
        ("discount_amount", MONEY),
        ("discount_rate", RATE),
        ("sales_amount", MONEY),
        ("item_total", MONEY),
        ("profit_per_order", MONEY),
        ("profit_ratio", RATE),
        ("dwh_create_date", STAMP),
    ]
)

FACT_ACCESS_LOG = _struct(
    [
        ("log_id", T.LongType()),
        ("product_key", T.IntegerType()),
        ("event_timestamp", STAMP),
        ("date_key", T.IntegerType()),
        ("hour", T.ShortType()),
        ("ip", T.StringType()),
        ("url", T.StringType()),
        ("dwh_create_date", STAMP),
    ]
)

# Every table of the warehouse: (layer, name) -> schema.
TABLES: dict[tuple[str, str], T.StructType] = {
    ("bronze", "supply_chain_data"): ORDER_LINES,
    ("bronze", "tokenized_access_logs"): ACCESS_LOGS,
    ("etl", "field_dictionary"): FIELD_DICTIONARY,
    ("etl", "source_metadata"): SOURCE_METADATA,
    ("silver", "dim_customer"): DIM_CUSTOMER,
    ("silver", "dim_department"): DIM_DEPARTMENT,
    ("silver", "dim_product"): DIM_PRODUCT,
    ("silver", "dim_date"): DIM_DATE,
    ("silver", "fact_sales"): FACT_SALES,
    ("silver", "fact_access_log"): FACT_ACCESS_LOG,
}

SILVER_TABLES = ["dim_department", "dim_customer", "dim_product", "dim_date", "fact_sales", "fact_access_log"]

# Declared primary keys of the silver tables.
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_department": "department_id",
    "dim_product": "product_key",
    "dim_date": "date_key",
    "fact_sales": "sales_id",
    "fact_access_log": "log_id",
}

# Declared NOT NULL columns (besides the keys) of the silver tables.
NOT_NULL_COLUMNS = {
    "dim_product": ["is_in_catalog"],
    "dim_date": ["full_date"],
}

# Declared maximum text lengths, in characters, of silver columns.
MAX_LENGTHS = {
    "product_name": 500,
    "first_name": 200,
    "last_name": 200,
    "customer_city": 200,
    "department_name": 200,
    "category_name": 200,
    "order_region": 200,
    "order_state": 200,
    "order_city": 200,
    "customer_segment": 100,
    "customer_country": 100,
    "delivery_status": 100,
    "order_status": 100,
    "shipping_mode": 100,
    "market": 100,
    "order_country": 100,
    "ip": 100,
    "customer_state": 50,
    "customer_zipcode": 50,
    "order_zipcode": 50,
    "month_name": 20,
    "day_name": 20,
}

# Documented value lists of the order-line extract.
CUSTOMER_COUNTRIES = ["EE.UU.", "Puerto Rico"]
DELIVERY_STATUSES = ["Advance shipping", "Late delivery", "Shipping canceled", "Shipping on time"]
ORDER_STATUSES = [
    "COMPLETE",
    "PENDING",
    "CLOSED",
    "PENDING_PAYMENT",
    "CANCELED",
    "PROCESSING",
    "SUSPECTED_FRAUD",
    "ON_HOLD",
    "PAYMENT_REVIEW",
]
