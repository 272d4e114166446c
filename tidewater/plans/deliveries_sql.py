"""Reference SQL (DuckDB) for comparisons of deliveries and for views, addresses and names around orders."""

from __future__ import annotations

from tidewater import schemas
from tidewater.functions import reference_text as t

_COLUMNS = ", ".join(f'"{c}"' for c in schemas.ORDER_COLUMNS)
_NEWER = ", ".join(f'CASE WHEN n.found THEN n."{c}" ELSE o."{c}" END AS "{c}"' for c in schemas.ORDER_COLUMNS)
_CHANGED = ", ".join(f"CASE WHEN o.\"{c}\" IS DISTINCT FROM n.\"{c}\" THEN '{c}' END" for c in schemas.ORDER_COLUMNS)

ORDER_LINE_CHANGES_SQL = f"""WITH
o AS (SELECT DISTINCT {_COLUMNS}, TRUE AS found FROM order_lines),
n AS (SELECT DISTINCT {_COLUMNS}, TRUE AS found FROM order_lines_next),
compared AS (
    SELECT CASE WHEN o.found IS NULL THEN 'added' WHEN n.found IS NULL THEN 'removed' ELSE 'changed' END AS change,
           list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_columns, {_NEWER}
    FROM o FULL JOIN n ON o.order_item_id = n.order_item_id
)
SELECT change, CASE WHEN change = 'changed' THEN changed_columns END AS changed_columns, {_COLUMNS}
FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0"""

NEAR_MATCHING_PRODUCTS_SQL = f"""WITH
sold AS (SELECT DISTINCT {t.name_key('product_name')} AS sold_name FROM order_lines_next WHERE product_name IS NOT NULL),
viewed AS (
    SELECT {t.name_key('product')} AS viewed_name, count(*) AS views FROM access_logs
    WHERE {t.name_key('product')} NOT IN (SELECT sold_name FROM sold) GROUP BY 1
)
SELECT viewed_name, sold_name, CAST(levenshtein(viewed_name, sold_name) AS INTEGER) AS edits, views
FROM viewed, sold WHERE levenshtein(viewed_name, sold_name) BETWEEN 1 AND 2"""

VIEWS_BEFORE_ORDER_SQL = f"""WITH
lines AS (
    SELECT DISTINCT order_item_id, {t.name_key('product_name')} AS product, {t.wallclock('order_date')} AS order_time FROM order_lines
),
viewed AS (SELECT {t.name_key('product')} AS product, {t.wallclock('date')} AS seen FROM access_logs)
SELECT order_item_id, order_time, count(seen) AS views, max(seen) AS last_view
FROM lines l LEFT JOIN viewed v ON v.product = l.product AND seen < order_time AND seen >= order_time - INTERVAL 7 DAY
WHERE order_time IS NOT NULL GROUP BY 1, 2"""


SALES_BY_ADDRESS_AT_ORDER_TIME_SQL = f"""WITH
parsed AS (SELECT *, {t.wallclock('order_date')} AS ts FROM order_lines),
dated AS (
    SELECT {t.integer('customer_id')} AS customer_id, {t.date_key('ts')} AS day, {t.integer('order_id')} AS order_id,
           {t.money('sales')} AS sales, {t.money('order_profit_per_order')} AS profit,
           {t.trim('customer_segment')} AS a, {t.trim('customer_city')} AS city, {t.trim('customer_state')} AS state,
           {t.trim('customer_country')} AS country, {t.trim('customer_zipcode')} AS z
    FROM parsed
),
lived AS (
    SELECT DISTINCT ON (customer_id, day) customer_id, day, city, state, country
    FROM dated WHERE customer_id IS NOT NULL AND day IS NOT NULL
    ORDER BY customer_id, day, a NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, z NULLS FIRST
)
SELECT CAST(d.day // 10000 AS INTEGER) AS order_year, l.country, l.state, l.city, count(*) AS lines,
       count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue, CAST(sum(profit) AS DECIMAL(28,2)) AS profit
FROM dated d LEFT JOIN lived l USING (customer_id, day) GROUP BY ALL"""
