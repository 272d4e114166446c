"""Reference SQL (DuckDB) for the silver tables, the gold views and the quality checks.

Each statement reads the delivered tables, registered as views under their own
names (``order_lines``, ``access_logs``, ...), and states what the matching job
returns.  Generated keys and load stamps are left out wherever a job's result
shows them, since their values are open; statements whose result would depend
on them are not written.  Tests run every statement next to its job.
"""

from __future__ import annotations

from tidewater import schemas
from tidewater.functions import reference_text as t

# ---------------------------------------------------------------------------
# Building blocks (common table expressions)
# ---------------------------------------------------------------------------
CATALOG_LINES = f"""catalog_lines AS (
    SELECT {t.integer('product_card_id')} AS product_card_id,
           {t.trim('product_name')} AS product_name,
           {t.money('order_item_product_price')} AS product_price,
           {t.trim('product_description')} AS product_desc,
           {t.integer('product_category_id')} AS category_id,
           {t.trim('category_name')} AS category_name,
           {t.integer('department_id')} AS department_id,
           {t.trim('department_name')} AS department_name
    FROM order_lines
    WHERE product_card_id IS NOT NULL
)"""

CATALOG_PRODUCTS_CTE = f"""{CATALOG_LINES},
catalog_products AS (
    SELECT product_card_id, min(product_name) AS product_name, product_price, min(product_desc) AS product_desc,
           category_id, min(category_name) AS category_name, department_id, min(department_name) AS department_name,
           TRUE AS is_in_catalog
    FROM catalog_lines
    GROUP BY product_card_id, lower(product_name), product_price, lower(product_desc), category_id,
             lower(category_name), department_id, lower(department_name)
)"""

LOG_ONLY_PRODUCTS_CTE = f"""log_only_products AS (
    SELECT CAST(NULL AS INTEGER) AS product_card_id, min({t.trim('product')}) AS product_name,
           CAST(NULL AS DECIMAL(18,2)) AS product_price, CAST(NULL AS VARCHAR) AS product_desc,
           CAST(NULL AS INTEGER) AS category_id, min({t.trim('category')}) AS category_name,
           CAST(NULL AS INTEGER) AS department_id, min({t.trim('department')}) AS department_name,
           FALSE AS is_in_catalog
    FROM access_logs
    WHERE product IS NOT NULL
      AND {t.name_key('product')} NOT IN (SELECT {t.name_key('product_name')} FROM order_lines)
    GROUP BY {t.name_key('product')}, {t.name_key('category')}, {t.name_key('department')}
)"""

PRODUCTS_CTE = f"""{CATALOG_PRODUCTS_CTE},
{LOG_ONLY_PRODUCTS_CTE},
products AS (
    SELECT *, lower(product_name) AS name_key FROM catalog_products
    UNION ALL
    SELECT *, lower(product_name) AS name_key FROM log_only_products
)"""

CUSTOMER_LINES = f"""customer_lines AS (
    SELECT {t.integer('customer_id')} AS customer_id,
           {t.trim('customer_fname')} AS first_name,
           {t.trim('customer_lname')} AS last_name,
           {t.trim('customer_segment')} AS customer_segment,
           {t.trim('customer_city')} AS customer_city,
           {t.trim('customer_state')} AS customer_state,
           {t.trim('customer_country')} AS customer_country,
           {t.trim('customer_zipcode')} AS customer_zipcode,
           {t.decimal('latitude', 9, 6)} AS latitude,
           {t.decimal('longitude', 9, 6)} AS longitude
    FROM order_lines
)"""

_CUSTOMER_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "lower(first_name)",
        "lower(last_name)",
        "first_name",
        "last_name",
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_country",
        "customer_zipcode",
        "latitude",
        "longitude",
    ]
)

DIM_CUSTOMER_CTE = f"""{CUSTOMER_LINES},
dim_customer AS (
    SELECT customer_id, first_name, last_name, customer_segment, customer_city, customer_state,
           customer_country, customer_zipcode, latitude, longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_CUSTOMER_ORDER}) AS rn
          FROM customer_lines)
    WHERE rn = 1
)"""

DIM_DEPARTMENT_CTE = f"""dim_department AS (
    SELECT {t.integer('department_id')} AS department_id, min({t.trim('department_name')}) AS department_name
    FROM order_lines
    GROUP BY 1
)"""

DIM_DATE_CTE = """days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) AS g(d)
),
dim_date AS (
    SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
           full_date,
           CAST(year(full_date) AS SMALLINT) AS year,
           CAST(quarter(full_date) AS SMALLINT) AS quarter,
           CAST(month(full_date) AS SMALLINT) AS month,
           monthname(full_date) AS month_name,
           CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
           CAST(day(full_date) AS SMALLINT) AS day_of_month,
           CAST(dayofweek(full_date) + 1 AS SMALLINT) AS day_of_week,
           dayname(full_date) AS day_name,
           dayofweek(full_date) IN (0, 6) AS is_weekend
    FROM days
)"""

SALES_LINES = f"""sales_parsed AS (
    SELECT *, {t.wallclock('order_date')} AS _order_ts, {t.wallclock('shipping_date')} AS _ship_ts
    FROM order_lines
),
sales_lines AS (
    SELECT {t.integer('order_id')} AS order_id,
           {t.integer('order_item_id')} AS order_item_id,
           {t.integer('customer_id')} AS customer_id,
           {t.name_key('product_name')} AS name_key,
           {t.date_key('_order_ts')} AS order_date_key,
           {t.date_key('_ship_ts')} AS shipping_date_key,
           {t.integer('days_for_shipping_real')} AS days_for_shipping_real,
           {t.integer('days_for_shipment_scheduled')} AS days_for_shipping_scheduled,
           {t.flag('late_delivery_risk')} AS late_delivery_risk,
           {t.trim('delivery_status')} AS delivery_status,
           {t.trim('order_status')} AS order_status,
           {t.trim('shipping_mode')} AS shipping_mode,
           {t.trim('market')} AS market,
           {t.trim('order_region')} AS order_region,
           {t.trim('order_state')} AS order_state,
           {t.trim('order_city')} AS order_city,
           {t.trim('order_country')} AS order_country,
           {t.trim('order_zipcode')} AS order_zipcode,
           {t.money('benefit_per_order')} AS benefit_per_order,
           {t.money('sales_per_customer')} AS sales_per_customer,
           {t.money('order_item_product_price')} AS product_price,
           {t.integer('order_item_quantity')} AS quantity,
           {t.money('order_item_discount')} AS discount_amount,
           {t.rate('order_item_discount_rate')} AS discount_rate,
           {t.money('sales')} AS sales_amount,
           {t.money('order_item_total')} AS item_total,
           {t.money('order_profit_per_order')} AS profit_per_order,
           {t.rate('order_item_profit_ratio')} AS profit_ratio
    FROM sales_parsed
)"""

# The sales fact with each line's matching product rows (a line matching k products appears k times).
FACT_SALES_CTE = f"""{PRODUCTS_CTE},
{SALES_LINES},
fact_sales AS (
    SELECT s.*, p.product_name, p.category_name, p.department_name, p.name_key IS NOT NULL AS has_product
    FROM sales_lines s LEFT JOIN products p ON s.name_key = p.name_key
)"""

ACCESS_LINES = f"""log_parsed AS (
    SELECT *, {t.wallclock('date')} AS _ts FROM access_logs
),
log_lines AS (
    SELECT {t.name_key('product')} AS name_key,
           _ts AS event_timestamp,
           {t.date_key('_ts')} AS date_key,
           {t.hour('hour')} AS hour,
           {t.trim('ip')} AS ip,
           {t.trim('url')} AS url
    FROM log_parsed
)"""

FACT_ACCESS_LOG_CTE = f"""{ACCESS_LINES},
fact_access_log AS (
    SELECT l.*, p.name_key IS NOT NULL AS has_product
    FROM log_lines l LEFT JOIN products p ON l.name_key = p.name_key
)"""

_PRODUCT_COLUMNS = (
    "CAST(product_card_id AS INTEGER) AS product_card_id, product_name, "
    "CAST(product_price AS DECIMAL(18,2)) AS product_price, product_desc, CAST(category_id AS INTEGER) AS category_id, "
    "category_name, CAST(department_id AS INTEGER) AS department_id, department_name, is_in_catalog"
)

# ---------------------------------------------------------------------------
# Silver and gold statements
# ---------------------------------------------------------------------------
CATALOG_PRODUCTS_SQL = f"WITH {CATALOG_PRODUCTS_CTE}\nSELECT {_PRODUCT_COLUMNS} FROM catalog_products"

LOG_ONLY_PRODUCTS_SQL = f"WITH {LOG_ONLY_PRODUCTS_CTE}\nSELECT {_PRODUCT_COLUMNS} FROM log_only_products"

DIM_DATE_SQL = f"WITH {DIM_DATE_CTE}\nSELECT * FROM dim_date"

GOLD_DIM_DATES_SQL = f"""WITH {DIM_DATE_CTE}
SELECT date_key, full_date AS date, year, quarter, month, month_name, week_of_year, day_of_month,
       day_of_week, day_name, is_weekend
FROM dim_date"""

GOLD_DIM_CUSTOMERS_SQL = f"""WITH {DIM_CUSTOMER_CTE}
SELECT customer_id AS customer_key, first_name, last_name,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       customer_segment, customer_city AS city, customer_state AS state, customer_country AS country,
       customer_zipcode AS zipcode, latitude, longitude
FROM dim_customer"""

GOLD_DIM_DEPARTMENTS_SQL = f"""WITH {DIM_DEPARTMENT_CTE}
SELECT department_id AS department_key, department_name FROM dim_department"""

MASK_EMAIL_SQL = f"""SELECT customer_id, regexp_replace(email, '^[^@]*', '***') AS masked_email
FROM (SELECT DISTINCT {t.integer('customer_id')} AS customer_id, {t.trim('customer_email')} AS email FROM order_lines)"""

FULL_REFRESH_SQL = "SELECT product, category, date, month, hour, department, ip, url FROM access_logs"

# ---------------------------------------------------------------------------
# Quality checks
# ---------------------------------------------------------------------------
def _key_check(cte: str, table: str, key_expr: str, key: str, key_type: str) -> str:
    return f"""WITH {cte}
SELECT CAST({key} AS {key_type}) AS {key}, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT {key_expr} AS {key} FROM {table})
GROUP BY {key}
HAVING {key} IS NULL OR count(*) > 1"""


DQ_CUSTOMER_KEY_SQL = _key_check(DIM_CUSTOMER_CTE, "dim_customer", "customer_id", "customer_id", "INTEGER")
DQ_DEPARTMENT_KEY_SQL = _key_check(DIM_DEPARTMENT_CTE, "dim_department", "department_id", "department_id", "INTEGER")
DQ_DATE_KEY_SQL = _key_check(DIM_DATE_CTE, "dim_date", "date_key", "date_key", "INTEGER")
DQ_PRODUCT_KEY_SQL = _key_check(PRODUCTS_CTE, "products", "row_number() OVER ()", "product_key", "INTEGER")
DQ_SALES_KEY_SQL = _key_check(FACT_SALES_CTE, "fact_sales", "row_number() OVER ()", "sales_id", "BIGINT")
DQ_LOG_KEY_SQL = _key_check(
    f"{PRODUCTS_CTE},\n{FACT_ACCESS_LOG_CTE}", "fact_access_log", "row_number() OVER ()", "log_id", "BIGINT"
)


def _untrimmed(c: str) -> str:
    return f"coalesce({c} <> trim({c}, ' '), FALSE)"


DQ_CUSTOMER_WHITESPACE_SQL = f"""WITH {DIM_CUSTOMER_CTE}
SELECT customer_id FROM dim_customer WHERE {_untrimmed('first_name')} OR {_untrimmed('last_name')}"""

DQ_DEPARTMENT_WHITESPACE_SQL = f"""WITH {DIM_DEPARTMENT_CTE}
SELECT department_id FROM dim_department WHERE {_untrimmed('department_name')}"""

DQ_CUSTOMER_COUNTRIES_SQL = f"WITH {DIM_CUSTOMER_CTE}\nSELECT DISTINCT customer_country FROM dim_customer"

DQ_CATALOG_SPLIT_SQL = f"""WITH {PRODUCTS_CTE}
SELECT is_in_catalog, CAST(count(*) AS BIGINT) AS product_count FROM products GROUP BY is_in_catalog"""

DQ_PRODUCT_NAME_CONFLICTS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT name_key, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT product_price) AS BIGINT) AS prices
FROM products GROUP BY name_key HAVING count(*) > 1"""

DQ_DATE_RANGE_SQL = f"""WITH {DIM_DATE_CTE}
SELECT min(full_date) AS min_date, max(full_date) AS max_date, CAST(count(*) AS BIGINT) AS total_days FROM dim_date"""

DQ_UNMATCHED_PRODUCTS_SQL = f"""WITH {FACT_SALES_CTE}
SELECT CAST(count(*) FILTER (WHERE NOT has_product) AS BIGINT) AS unmatched_products FROM fact_sales"""

DQ_UNMATCHED_CUSTOMERS_SQL = f"""WITH {FACT_SALES_CTE}
SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS unmatched_customers FROM fact_sales"""

DQ_SHIP_BEFORE_ORDER_SQL = f"""WITH {FACT_SALES_CTE},
{DIM_DATE_CTE}
SELECT CAST(count(*) AS BIGINT) AS ship_before_order
FROM fact_sales f
JOIN dim_date o ON f.order_date_key = o.date_key
JOIN dim_date s ON f.shipping_date_key = s.date_key
WHERE s.full_date < o.full_date"""

DQ_SALES_FORMULA_SQL = f"""WITH {FACT_SALES_CTE}
SELECT CAST(count(*) FILTER (WHERE abs(sales_amount - product_price * quantity) > 0.01) AS BIGINT)
       AS sales_formula_mismatches
FROM fact_sales"""

DQ_ITEM_TOTAL_FORMULA_SQL = f"""WITH {FACT_SALES_CTE}
SELECT CAST(count(*) FILTER (WHERE abs(item_total - (sales_amount - discount_amount)) > 0.01) AS BIGINT)
       AS item_total_mismatches
FROM fact_sales"""

DQ_DELIVERY_STATUSES_SQL = f"WITH {FACT_SALES_CTE}\nSELECT DISTINCT delivery_status FROM fact_sales"

DQ_ORDER_STATUSES_SQL = f"WITH {FACT_SALES_CTE}\nSELECT DISTINCT order_status FROM fact_sales"

DQ_UNMATCHED_LOG_PRODUCTS_SQL = f"""WITH {PRODUCTS_CTE},
{FACT_ACCESS_LOG_CTE}
SELECT CAST(count(*) FILTER (WHERE NOT has_product) AS BIGINT) AS unmatched_log_products FROM fact_access_log"""


def _ip_loose(c: str) -> str:
    parts = f"string_split({c}, '.')"

    def as_int(i: int) -> str:
        p = f"{parts}[{i}]"
        return f"(CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') THEN TRY_CAST({p} AS INTEGER) END)"

    above = " OR ".join(f"coalesce({as_int(i)} > 255, FALSE)" for i in range(1, 5))
    return f"({c} IS NULL OR len({parts}) <> 4 OR {as_int(1)} IS NULL OR {above})"


def _ip_strict(c: str) -> str:
    parts = f"string_split({c}, '.')"
    in_range = " AND ".join(f"TRY_CAST({parts}[{i}] AS INTEGER) <= 255" for i in range(1, 5))
    shape = f"regexp_full_match({c}, '[0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}')"
    return f"NOT coalesce({shape} AND ({in_range}), FALSE)"


DQ_INVALID_IPS_SQL = f"""WITH {PRODUCTS_CTE},
{FACT_ACCESS_LOG_CTE}
SELECT CAST(count(*) FILTER (WHERE {_ip_loose('ip')}) AS BIGINT) AS invalid_ips FROM fact_access_log"""

DQ_INVALID_IPS_STRICT_SQL = f"""WITH {PRODUCTS_CTE},
{FACT_ACCESS_LOG_CTE}
SELECT CAST(count(*) FILTER (WHERE {_ip_strict('ip')}) AS BIGINT) AS invalid_ips FROM fact_access_log"""

DQ_SALES_ROW_COUNTS_SQL = f"""WITH {FACT_SALES_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM order_lines) AS bronze_sales_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_sales) AS silver_sales_rows"""

DQ_LOG_ROW_COUNTS_SQL = f"""WITH {PRODUCTS_CTE},
{FACT_ACCESS_LOG_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM access_logs) AS bronze_log_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_access_log) AS silver_log_rows"""

# ---------------------------------------------------------------------------
# Load results
# ---------------------------------------------------------------------------
LOAD_SILVER_SQL = f"""WITH {FACT_SALES_CTE},
{FACT_ACCESS_LOG_CTE},
{DIM_CUSTOMER_CTE},
{DIM_DEPARTMENT_CTE},
{DIM_DATE_CTE}
SELECT 'dim_department' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_department
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_access_log', count(*) FROM fact_access_log"""

PUBLISH_GOLD_SQL = f"""WITH {FACT_SALES_CTE},
{FACT_ACCESS_LOG_CTE},
{DIM_CUSTOMER_CTE},
{DIM_DEPARTMENT_CTE},
{DIM_DATE_CTE}
SELECT 'dim_customers' AS view_name, 11 AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_products', 10, count(*) FROM products
UNION ALL SELECT 'dim_departments', 2, count(*) FROM dim_department
UNION ALL SELECT 'dim_dates', 11, count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', 28, count(*) FROM fact_sales
UNION ALL SELECT 'fact_access_logs', 7, count(*) FROM fact_access_log"""


def _length_rules(table: str, columns: list[str]) -> list[str]:
    out = []
    for column, limit in schemas.MAX_LENGTHS.items():
        if column in columns:
            out.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'max_length' AS rule, "
                f"CAST({limit} AS INTEGER) AS \"limit\", CAST(count(*) FILTER (WHERE length({column}) > {limit}) AS BIGINT) "
                f"AS violations FROM {table}"
            )
    return out


_SILVER_COLUMNS = {
    "dim_customer": ["customer_id", "first_name", "last_name", "customer_segment", "customer_city", "customer_state",
                     "customer_country", "customer_zipcode"],
    "dim_department": ["department_id", "department_name"],
    "products": ["product_name", "category_name", "department_name"],
    "dim_date": ["month_name", "day_name"],
    "fact_sales": ["delivery_status", "order_status", "shipping_mode", "market", "order_region", "order_state",
                   "order_city", "order_country", "order_zipcode"],
    "fact_access_log": ["ip"],
}


def _table_contract_sql() -> str:
    parts = []
    keys = {
        "dim_customer": ("dim_customer", "customer_id", "customer_id"),
        "dim_department": ("dim_department", "department_id", "department_id"),
        "dim_product": ("products", "row_number() OVER ()", "product_key"),
        "dim_date": ("dim_date", "date_key", "date_key"),
        "fact_sales": ("fact_sales", "row_number() OVER ()", "sales_id"),
        "fact_access_log": ("fact_access_log", "row_number() OVER ()", "log_id"),
    }
    for name in schemas.SILVER_TABLES:
        source, expr, key = keys[name]
        parts.append(
            f"SELECT '{name}' AS table_name, '{key}' AS column_name, 'primary_key' AS rule, CAST(NULL AS INTEGER) AS \"limit\", "
            f"CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations "
            f"FROM (SELECT k, count(*) AS n FROM (SELECT {expr} AS k FROM {source}) GROUP BY k)"
        )
        for column in schemas.NOT_NULL_COLUMNS.get(name, []):
            parts.append(
                f"SELECT '{name}', '{column}', 'not_null', CAST(NULL AS INTEGER), "
                f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) FROM {source}"
            )
        for rule in _length_rules(source, _SILVER_COLUMNS[source]):
            parts.append(rule.replace(f"SELECT '{source}'", f"SELECT '{name}'", 1))
    return (
        f"WITH {FACT_SALES_CTE},\n{FACT_ACCESS_LOG_CTE},\n{DIM_CUSTOMER_CTE},\n{DIM_DEPARTMENT_CTE},\n{DIM_DATE_CTE}\n"
        + "\nUNION ALL ".join(parts)
    )


TABLE_CONTRACT_SQL = _table_contract_sql()


# ---------------------------------------------------------------------------
# The combined quality report and the hourly view count
# ---------------------------------------------------------------------------
def _outside(column: str, table: str, allowed: list[str]) -> str:
    values = ", ".join("'" + v + "'" for v in allowed)
    return (
        f"(SELECT count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ({values})) "
        f"+ CAST(bool_or({column} IS NULL) AS INTEGER) FROM {table})"
    )


def _quality_report_sql() -> str:
    checks = {
        "dq_customer_key": "(SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY 1 HAVING customer_id IS NULL OR count(*) > 1))",
        "dq_customer_whitespace": f"(SELECT count(*) FROM dim_customer WHERE {_untrimmed('first_name')} OR {_untrimmed('last_name')})",
        "dq_customer_countries": _outside("customer_country", "dim_customer", schemas.CUSTOMER_COUNTRIES),
        "dq_product_key": "0",
        "dq_catalog_card_id": "(SELECT count(*) FROM products WHERE is_in_catalog AND product_card_id IS NULL)",
        "dq_catalog_split": "NULL",
        "dq_product_whitespace": f"(SELECT count(*) FROM products WHERE {_untrimmed('product_name')})",
        "dq_product_name_conflicts": "(SELECT count(*) FROM (SELECT name_key FROM products GROUP BY 1 HAVING count(*) > 1))",
        "dq_department_key": "(SELECT count(*) FROM (SELECT department_id FROM dim_department GROUP BY 1 HAVING department_id IS NULL OR count(*) > 1))",
        "dq_department_whitespace": f"(SELECT count(*) FROM dim_department WHERE {_untrimmed('department_name')})",
        "dq_date_key": "(SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY 1 HAVING date_key IS NULL OR count(*) > 1))",
        "dq_date_range": "(SELECT CASE WHEN min(full_date) = DATE '2015-01-01' AND max(full_date) = DATE '2018-12-31' AND count(*) = 1461 THEN 0 ELSE 1 END FROM dim_date)",
        "dq_sales_key": "0",
        "dq_unmatched_products": "(SELECT count(*) FILTER (WHERE NOT has_product) FROM fact_sales)",
        "dq_unmatched_customers": "(SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM fact_sales)",
        "dq_ship_before_order": "(SELECT count(*) FROM fact_sales f JOIN dim_date o ON f.order_date_key = o.date_key JOIN dim_date s ON f.shipping_date_key = s.date_key WHERE s.full_date < o.full_date)",
        "dq_sales_formula": "(SELECT count(*) FILTER (WHERE abs(sales_amount - product_price * quantity) > 0.01) FROM fact_sales)",
        "dq_item_total_formula": "(SELECT count(*) FILTER (WHERE abs(item_total - (sales_amount - discount_amount)) > 0.01) FROM fact_sales)",
        "dq_delivery_statuses": _outside("delivery_status", "fact_sales", schemas.DELIVERY_STATUSES),
        "dq_order_statuses": _outside("order_status", "fact_sales", schemas.ORDER_STATUSES),
        "dq_log_key": "0",
        "dq_unmatched_log_products": "(SELECT count(*) FILTER (WHERE NOT has_product) FROM fact_access_log)",
        "dq_url_whitespace": f"(SELECT count(*) FROM fact_access_log WHERE {_untrimmed('url')})",
        "dq_invalid_ips": f"(SELECT count(*) FILTER (WHERE {_ip_loose('ip')}) FROM fact_access_log)",
        "dq_invalid_ips_strict": f"(SELECT count(*) FILTER (WHERE {_ip_strict('ip')}) FROM fact_access_log)",
        "dq_sales_row_counts": "(SELECT abs((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM fact_sales)))",
        "dq_log_row_counts": "(SELECT abs((SELECT count(*) FROM access_logs) - (SELECT count(*) FROM fact_access_log)))",
    }
    rows = "\nUNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST({expr} AS BIGINT) AS violations" for name, expr in checks.items()
    )
    return (
        f"WITH {FACT_SALES_CTE},\n{FACT_ACCESS_LOG_CTE},\n{DIM_CUSTOMER_CTE},\n{DIM_DEPARTMENT_CTE},\n{DIM_DATE_CTE},\n"
        f"checks AS ({rows})\nSELECT check_name, violations, violations = 0 AS passed FROM checks"
    )


QUALITY_REPORT_SQL = _quality_report_sql()

HOURLY_PRODUCT_VIEWS_SQL = f"""WITH {ACCESS_LINES}
SELECT date_trunc('hour', event_timestamp) AS window_start, name_key, CAST(count(*) AS BIGINT) AS views
FROM log_lines WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2"""
