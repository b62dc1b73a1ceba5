"""Reference SQL for the load, source and export jobs (DuckDB)."""

from orderdesk.operators.checks_sql import CONSTRAINT_CHECK_SQL, _table_rules
from orderdesk.plans.report_sql import BASE, ORDER_REPORT_SQL

_PARSE = ("CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z') "
          "THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END")

#: Raw orders typed: creation time parsed, null unless exact UTC text.
INGEST_ORDERS_SQL = f"SELECT id, {_PARSE} AS created_at, order_name, customer_id FROM purchase_orders"

#: Incoming batch merged into the orders by id, batch rows winning.
ORDER_UPSERT_SQL = """
SELECT DISTINCT * FROM purchase_orders WHERE id NOT IN (SELECT id FROM incoming_orders WHERE id IS NOT NULL)
UNION
SELECT DISTINCT * FROM incoming_orders
"""

#: Breaches of the incoming batch, checked as one table, plus ids already loaded.
INCREMENTAL_ORDER_LOAD_SQL = "SELECT DISTINCT id, column_name, rule FROM (\n" + "\nUNION ALL\n".join(
    _table_rules("incoming_orders")
    + ["SELECT 'incoming_orders', id, 'id', 'exists' FROM incoming_orders "
       "WHERE id IN (SELECT id FROM purchase_orders)"]) + "\n)"

#: Rows read, breaches and rows written per relational table (nothing written on any breach).
LOAD_ORDER_TABLES_SQL = f"""
WITH v AS (SELECT table_name, count(*) AS n FROM ({CONSTRAINT_CHECK_SQL}) GROUP BY 1),
r AS (
  SELECT 'purchase_orders' AS table_name, count(*) AS rows_read FROM purchase_orders
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'deliveries', count(*) FROM deliveries
)
SELECT r.table_name, r.rows_read, coalesce(v.n, 0) AS violations,
       CASE WHEN (SELECT count(*) FROM v) = 0 THEN r.rows_read ELSE 0 END AS rows_written
FROM r LEFT JOIN v ON v.table_name = r.table_name
"""

#: Documents appended per collection.
LOAD_CUSTOMER_DOCUMENTS_SQL = """
SELECT 'customers' AS collection, count(*) AS documents_written FROM customers
UNION ALL SELECT 'customer_companies', count(*) FROM customer_companies
"""

#: The report cut into pages of five, newest first.
ALL_PAGES_EXPORT_SQL = f"""
SELECT r.*, CAST(ceil(rk / 5) AS INTEGER) AS page, CAST(rk - 5 * (ceil(rk / 5) - 1) AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, order_id ASC) AS rk FROM ({ORDER_REPORT_SQL})) r
"""
ALL_PAGES_EXPORT_SQL = f"SELECT * EXCLUDE (rk) FROM ({ALL_PAGES_EXPORT_SQL})"

#: The report once the incoming orders that break no rule are merged into the orders.
NIGHTLY_ORDER_REFRESH_SQL = f"""
WITH accepted AS (
  SELECT DISTINCT * FROM incoming_orders
  WHERE id IS NOT NULL AND length(order_name) <= 128 AND length(customer_id) <= 128 AND {_PARSE} IS NOT NULL),
purchase_orders AS (
  SELECT * FROM main.purchase_orders WHERE id NOT IN (SELECT id FROM accepted) UNION ALL SELECT * FROM accepted)
SELECT * FROM ({ORDER_REPORT_SQL})
"""

#: Rows of each table that belong to orders from before 2021 in Melbourne, and the others.
ARCHIVE_OLD_ORDERS_SQL = BASE + """,
old_orders AS (SELECT id FROM orders_v WHERE timezone('Australia/Melbourne', timezone('UTC', created_at)) < DATE '2021-01-01'),
old_items AS (SELECT id FROM order_items WHERE order_id IN (FROM old_orders)),
placed AS (
  SELECT 'purchase_orders' AS table_name, coalesce(id IN (FROM old_orders), false) AS archived FROM main.purchase_orders
  UNION ALL SELECT 'order_items', coalesce(order_id IN (FROM old_orders), false) FROM order_items
  UNION ALL SELECT 'deliveries', coalesce(order_item_id IN (FROM old_items), false) FROM deliveries
)
SELECT table_name, count(*) FILTER (archived) AS archived_rows, count(*) FILTER (NOT archived) AS live_rows FROM placed GROUP BY 1
"""

#: Rows that name each of three customers, whatever the id's case and surrounding white space.
CUSTOMER_ERASURE_SQL = r"""
WITH named AS (
  SELECT 'customers' AS table_name, user_id AS value FROM customers
  UNION ALL SELECT 'purchase_orders', customer_id FROM purchase_orders
  UNION ALL SELECT 'incoming_orders', customer_id FROM incoming_orders
)
SELECT u.user_id, t.table_name, count(n.value) AS affected_rows
FROM (VALUES ('cu000000000'), ('cu000000007'), ('cu000000042')) u(user_id)
CROSS JOIN (VALUES ('customers'), ('purchase_orders'), ('incoming_orders')) t(table_name)
LEFT JOIN named n ON n.table_name = t.table_name AND lower(regexp_replace(n.value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = u.user_id
GROUP BY 1, 2
"""
