"""Reference SQL for the report family, used to cross-check the Spark plans.

Each statement runs in DuckDB over views named after the landed tables
(``purchase_orders``, ``order_items``, ``deliveries``, ``customers``,
``customer_companies``) and states the same result as the Spark job of
the same name.
"""

#: Shared building blocks: valid orders, distinct children, per-item and
#: per-order amounts, and one customer and company document per key.
BASE = r"""
WITH orders_v AS (
  SELECT DISTINCT id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at, order_name, customer_id
  FROM purchase_orders
  WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z')
    AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
),
items AS (SELECT DISTINCT id, order_id, price_per_unit, quantity, product FROM order_items),
deliv AS (SELECT DISTINCT id, order_item_id, delivered_quantity FROM deliveries),
dtot AS (
  SELECT order_item_id, count(*) AS delivery_count, sum(delivered_quantity) AS delivered_quantity
  FROM deliv GROUP BY order_item_id
),
item_tot AS (
  SELECT i.id AS item_id, i.order_id, i.price_per_unit, i.quantity,
         coalesce(d.delivery_count, 0) AS delivery_count,
         coalesce(d.delivered_quantity, 0) AS delivered_quantity
  FROM items i LEFT JOIN dtot d ON d.order_item_id = i.id
),
order_amt AS (
  SELECT order_id, count(*) AS item_count,
         sum(coalesce(price_per_unit * quantity, 0)) AS total_amount,
         sum(coalesce(price_per_unit * delivered_quantity, 0)) AS delivered_amount,
         sum(coalesce(price_per_unit * quantity * greatest(delivery_count, 1), 0)) AS total_amount_compat
  FROM item_tot GROUP BY order_id
),
totals AS (
  SELECT o.id, o.created_at, o.order_name, o.customer_id,
         coalesce(a.item_count, 0) AS item_count,
         CAST(coalesce(a.total_amount, 0) AS DECIMAL(38,4)) AS total_amount,
         CAST(coalesce(a.delivered_amount, 0) AS DECIMAL(38,4)) AS delivered_amount,
         CAST(coalesce(a.total_amount_compat, 0) AS DECIMAL(38,4)) AS total_amount_compat
  FROM orders_v o LEFT JOIN order_amt a ON a.order_id = o.id
),
cust AS (
  SELECT user_id, name, company_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY name ASC NULLS LAST, company_id ASC NULLS LAST) AS rn
    FROM customers WHERE user_id IS NOT NULL) WHERE rn = 1
),
comp AS (
  SELECT company_id, company_name FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY company_name ASC NULLS LAST) AS rn
    FROM customer_companies WHERE company_id IS NOT NULL) WHERE rn = 1
)
"""


def _labels(zone: str, total: str, delivered: str) -> str:
    return f"""
  strftime(timezone('{zone}', timezone('UTC', t.created_at)), '%b %-d, %-I:%M %p') AS order_date,
  CASE WHEN t.{delivered} > 0 THEN '$' || CAST(round(t.{delivered}, 2) AS VARCHAR) ELSE '-' END AS delivered_amount,
  '$' || CAST(round(t.{total}, 2) AS VARCHAR) AS total_amount,
  CAST(t.{delivered} AS DOUBLE) AS delivered_amount_float,
  CAST(t.{total} AS DOUBLE) AS total_amount_float"""


#: Every valid order with exact totals, names and Melbourne labels.
ORDER_REPORT_SQL = BASE + f"""
SELECT t.id AS order_id, t.created_at, t.customer_id, t.order_name,
  comp.company_name AS customer_company, cust.name AS customer_name,{_labels('Australia/Melbourne', 'total_amount', 'delivered_amount')}
FROM totals t
LEFT JOIN cust ON cust.user_id = t.customer_id
LEFT JOIN comp ON comp.company_id = cust.company_id
"""

#: The same report, whatever its tables are stored in.
STORED_ORDER_REPORT_SQL = ORDER_REPORT_SQL

#: Orders sharing name, time and customer merged; lines counted per delivery; Brisbane labels.
ORDER_REPORT_COMPAT_SQL = BASE + f""",
merged AS (
  SELECT min(id) AS id, created_at, order_name, customer_id,
         sum(total_amount_compat) AS total_amount_compat, sum(delivered_amount) AS delivered_amount
  FROM totals GROUP BY order_name, created_at, customer_id
)
SELECT t.id AS order_id, t.created_at, t.customer_id, t.order_name,
  comp.company_name AS customer_company, cust.name AS customer_name,{_labels('Australia/Brisbane', 'total_amount_compat', 'delivered_amount')}
FROM merged t
LEFT JOIN cust ON cust.user_id = t.customer_id
LEFT JOIN comp ON comp.company_id = cust.company_id
"""

#: Page 1 of 5 rows of the report, newest first, ties by ascending id.
ORDER_PAGE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, order_id ASC) AS INTEGER) AS position
FROM ({ORDER_REPORT_SQL}) r
ORDER BY created_at DESC, order_id ASC
LIMIT 5
"""

#: The last page: what is left after all full pages before it.
LAST_ORDER_PAGE_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, order_id ASC) - 1 AS newer, count(*) OVER () AS total
                FROM ({ORDER_REPORT_SQL}) r)
SELECT * EXCLUDE (newer, total), CAST(newer % 5 + 1 AS INTEGER) AS position FROM ranked WHERE newer // 5 = (total - 1) // 5
"""

#: Page 1 as coded: five newest valid orders first, then merged and totalled.
ORDER_PAGE_COMPAT_SQL = BASE + f""",
page AS (SELECT * FROM totals ORDER BY created_at DESC, id ASC LIMIT 5),
merged AS (
  SELECT min(id) AS id, created_at, order_name, customer_id,
         sum(total_amount_compat) AS total_amount_compat, sum(delivered_amount) AS delivered_amount
  FROM page GROUP BY order_name, created_at, customer_id
)
SELECT t.id AS order_id, t.created_at, t.customer_id, t.order_name,
  comp.company_name AS customer_company, cust.name AS customer_name,{_labels('Australia/Brisbane', 'total_amount_compat', 'delivered_amount')},
  CAST(row_number() OVER (ORDER BY t.created_at DESC, t.id ASC) AS INTEGER) AS position
FROM merged t
LEFT JOIN cust ON cust.user_id = t.customer_id
LEFT JOIN comp ON comp.company_id = cust.company_id
"""

#: Exact per-order amounts, each item counted once.
ORDER_TOTALS_SQL = BASE + """
SELECT id AS order_id, CAST(item_count AS BIGINT) AS item_count, total_amount, delivered_amount FROM totals
"""

#: Per-order amounts as coded: merged orders, lines counted per delivery.
ORDER_TOTALS_COMPAT_SQL = BASE + """
SELECT min(id) AS order_id, CAST(sum(total_amount_compat) AS DECIMAL(38,4)) AS total_amount,
       CAST(sum(delivered_amount) AS DECIMAL(38,4)) AS delivered_amount
FROM totals GROUP BY order_name, created_at, customer_id
"""

#: Report rows per Melbourne month with exact sums, as doubles.
REPORT_EXPORT_BY_MONTH_SQL = BASE + """
SELECT strftime(timezone('Australia/Melbourne', timezone('UTC', created_at)), '%Y-%m') AS month, count(*) AS orders,
       CAST(sum(total_amount) AS DOUBLE) AS total_amount_float, CAST(sum(delivered_amount) AS DOUBLE) AS delivered_amount_float
FROM totals GROUP BY 1
"""
