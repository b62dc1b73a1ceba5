"""Reference SQL for the streaming jobs' final results (DuckDB)."""

from orderdesk.plans.report_sql import BASE, ORDER_REPORT_SQL

#: Each delivery id once.
STREAMING_DELIVERY_DEDUP_SQL = "SELECT DISTINCT id, order_item_id, delivered_quantity FROM deliveries"

#: Distinct valid orders per non-null customer.
STREAMING_CUSTOMER_TOTALS_SQL = BASE + """
SELECT customer_id, count(*) AS orders FROM orders_v WHERE customer_id IS NOT NULL GROUP BY 1
"""

#: Delivered value of each valid order with at least one delivery.
STREAMING_DELIVERY_PROGRESS_SQL = BASE + """
SELECT t.id AS order_id, t.delivered_amount FROM totals t
WHERE t.id IN (SELECT i.order_id FROM items i JOIN deliv d ON d.order_item_id = i.id)
"""

#: The report over the complete tables.
STREAMING_REPORT_REFRESH_SQL = ORDER_REPORT_SQL

#: The customer documents as a multiset.
DOCUMENT_RELOAD_AFTER_STOP_SQL = "SELECT user_id, login, password, name, company_id, credit_cards FROM customers"

#: The orders with the incoming batch merged in by id.
STREAMING_INCOMING_UPSERT_SQL = """
SELECT DISTINCT * FROM purchase_orders WHERE id NOT IN (SELECT id FROM incoming_orders WHERE id IS NOT NULL)
UNION
SELECT DISTINCT * FROM incoming_orders
"""
