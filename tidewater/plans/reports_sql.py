"""Reference SQL (DuckDB) for the dashboard reports whose results can be stated exactly.

Built on the sales and page-view facts of :mod:`tidewater.plans.silver_sql`.  A
line's product attributes come from its matching product rows, which is what
joining the gold product view on the product key gives.  Reports that show
generated product keys or approximate values have no statement here.
"""

from __future__ import annotations

from tidewater.plans.silver_sql import (
    DIM_CUSTOMER_CTE,
    DIM_DATE_CTE,
    FACT_ACCESS_LOG_CTE,
    FACT_SALES_CTE,
    PRODUCTS_CTE,
)

_MONEY = "DECIMAL(28,2)"

_SALES_WITH_SEGMENT = f"""{FACT_SALES_CTE},
{DIM_CUSTOMER_CTE},
sales AS (
    SELECT f.*, c.customer_segment, CAST(f.order_date_key // 10000 AS INTEGER) AS year
    FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
)"""

HEADLINE_KPIS_SQL = f"""WITH {FACT_SALES_CTE}
SELECT CAST(sum(sales_amount) AS {_MONEY}) AS revenue,
       CAST(sum(profit_per_order) AS {_MONEY}) AS profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       (SELECT CAST(count(*) AS BIGINT) FROM products WHERE is_in_catalog) AS catalog_products
FROM fact_sales"""

KPI_SLICES_SQL = f"""WITH {_SALES_WITH_SEGMENT}
SELECT market, year, customer_segment, shipping_mode,
       CAST(GROUPING(market, year, customer_segment, shipping_mode) AS INTEGER) AS grouping_id,
       CAST(sum(sales_amount) AS {_MONEY}) AS revenue,
       CAST(sum(profit_per_order) AS {_MONEY}) AS profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM sales
GROUP BY CUBE (market, year, customer_segment, shipping_mode)"""

KPI_MATRIX_SQL = f"""WITH {FACT_SALES_CTE},
lines AS (SELECT market, order_date_key // 10000 AS year, sales_amount FROM fact_sales)
SELECT market,
       CAST(sum(sales_amount) FILTER (WHERE year = 2015) AS {_MONEY}) AS revenue_2015,
       CAST(sum(sales_amount) FILTER (WHERE year = 2016) AS {_MONEY}) AS revenue_2016,
       CAST(sum(sales_amount) FILTER (WHERE year = 2017) AS {_MONEY}) AS revenue_2017,
       CAST(sum(sales_amount) FILTER (WHERE year = 2018) AS {_MONEY}) AS revenue_2018
FROM lines
WHERE year IN (2015, 2016, 2017, 2018)
GROUP BY market"""

EXECUTIVE_TREND_SQL = f"""WITH {FACT_SALES_CTE},
yearly AS (
    SELECT CAST(order_date_key // 10000 AS INTEGER) AS year,
           CAST(sum(sales_amount) AS {_MONEY}) AS revenue,
           CAST(sum(profit_per_order) AS {_MONEY}) AS profit,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders
    FROM fact_sales WHERE order_date_key IS NOT NULL GROUP BY 1
)
SELECT c.year, c.revenue, c.profit, c.orders,
       CASE WHEN p.revenue <> 0 THEN CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
           AS revenue_growth
FROM yearly c LEFT JOIN yearly p ON p.year = c.year - 1"""

FINANCIAL_SUMMARY_SQL = f"""WITH {FACT_SALES_CTE},
monthly AS (
    SELECT CAST(order_date_key // 10000 AS INTEGER) AS year,
           CAST((order_date_key // 100) % 100 AS INTEGER) AS month,
           CAST(sum(sales_amount) AS {_MONEY}) AS gross,
           CAST(sum(discount_amount) AS {_MONEY}) AS discount,
           CAST(sum(item_total) AS {_MONEY}) AS net,
           CAST(sum(profit_per_order) AS {_MONEY}) AS profit
    FROM fact_sales WHERE order_date_key IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN net <> 0 THEN CAST(profit AS DOUBLE) / CAST(net AS DOUBLE) END AS margin FROM monthly"""

SALES_BY_CATEGORY_SQL = f"""WITH {FACT_SALES_CTE}
SELECT department_name, category_name,
       CAST(sum(sales_amount) AS {_MONEY}) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact_sales
GROUP BY department_name, category_name"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {_SALES_WITH_SEGMENT},
seg AS (
    SELECT customer_segment,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(sum(sales_amount) AS {_MONEY}) AS revenue
    FROM sales GROUP BY customer_segment
)
SELECT *, CASE WHEN orders <> 0 THEN CAST(revenue AS DOUBLE) / orders END AS avg_order_value FROM seg"""

DIGITAL_TRAFFIC_SQL = f"""WITH {PRODUCTS_CTE},
{FACT_ACCESS_LOG_CTE},
{DIM_DATE_CTE}
SELECT d.day_of_week, f.hour, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT f.ip) AS BIGINT) AS distinct_ips
FROM fact_access_log f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.day_of_week, f.hour"""

SHIPPING_PERFORMANCE_SQL = f"""WITH {FACT_SALES_CTE}
SELECT shipping_mode,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE late_delivery_risk) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE late_delivery_risk) AS DOUBLE) / count(*) AS late_rate,
       avg(days_for_shipping_real) AS avg_real_days,
       avg(days_for_shipping_scheduled) AS avg_scheduled_days
FROM fact_sales GROUP BY shipping_mode"""

GEO_SUMMARY_SQL = f"""WITH {FACT_SALES_CTE}
SELECT CAST(bit_count(CAST(GROUPING(market, order_region, order_country) AS TINYINT)) AS INTEGER) AS level,
       market, order_region, order_country,
       CAST(sum(sales_amount) AS {_MONEY}) AS revenue,
       CAST(sum(profit_per_order) AS {_MONEY}) AS profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact_sales
GROUP BY ROLLUP (market, order_region, order_country)"""
