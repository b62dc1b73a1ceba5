"""Reference SQL for the summaries, searches and customer views (DuckDB).

Each statement runs over views named after the landed tables and states
the same result as the Spark job of the same name.
"""

from orderdesk.plans.report_sql import BASE, ORDER_REPORT_COMPAT_SQL, ORDER_REPORT_SQL

_MEL = "timezone('Australia/Melbourne', timezone('UTC', {c}))"


def _local(c: str = "created_at") -> str:
    return _MEL.format(c=c)


#: Orders, items and exact amounts per Melbourne day.
DAILY_ORDER_SUMMARY_SQL = BASE + f"""
SELECT CAST({_local()} AS DATE) AS day, count(*) AS orders, CAST(sum(item_count) AS BIGINT) AS items,
       CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_amount,
       CAST(sum(delivered_amount) AS DECIMAL(38,4)) AS delivered_amount
FROM totals GROUP BY 1
"""

#: Exact amounts per Melbourne month and company.
MONTHLY_COMPANY_REVENUE_SQL = BASE + f"""
SELECT strftime({_local('t.created_at')}, '%Y-%m') AS month, comp.company_name AS customer_company,
       count(*) AS orders, CAST(sum(t.total_amount) AS DECIMAL(38,4)) AS total_amount,
       CAST(sum(t.delivered_amount) AS DECIMAL(38,4)) AS delivered_amount
FROM totals t LEFT JOIN cust ON cust.user_id = t.customer_id LEFT JOIN comp ON comp.company_id = cust.company_id
GROUP BY 1, 2
"""

#: Top 100 customers by exact ordered value.
CUSTOMER_VALUE_RANKING_SQL = BASE + """,
per AS (
  SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_amount
  FROM totals WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id ASC) AS INTEGER) AS rank,
       per.customer_id, cust.name AS customer_name, orders, total_amount
FROM per LEFT JOIN cust ON cust.user_id = per.customer_id
ORDER BY total_amount DESC, per.customer_id ASC LIMIT 100
"""

#: Top 50 products by ordered quantity over distinct items of valid orders.
TOP_PRODUCTS_SQL = BASE + """,
per AS (
  SELECT i.product, CAST(sum(i.quantity) AS BIGINT) AS quantity,
         CAST(sum(coalesce(i.price_per_unit * i.quantity, 0)) AS DECIMAL(38,4)) AS revenue
  FROM items i WHERE i.product IS NOT NULL AND i.order_id IN (SELECT id FROM orders_v) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product ASC) AS INTEGER) AS rank, product, quantity, revenue
FROM per ORDER BY quantity DESC, product ASC LIMIT 50
"""

#: Per customer: orders, amounts and fully delivered orders.
FULFILMENT_BY_CUSTOMER_SQL = BASE + """,
short AS (
  SELECT order_id, count(*) FILTER (WHERE delivered_quantity < quantity) AS short_items FROM item_tot GROUP BY 1
)
SELECT t.customer_id, count(*) AS orders, CAST(sum(t.total_amount) AS DECIMAL(38,4)) AS total_amount,
       CAST(sum(t.delivered_amount) AS DECIMAL(38,4)) AS delivered_amount,
       count(*) FILTER (WHERE t.item_count > 0 AND coalesce(s.short_items, 0) = 0) AS complete_orders
FROM totals t LEFT JOIN short s ON s.order_id = t.id
WHERE t.customer_id IS NOT NULL GROUP BY 1
"""

#: Items per number of distinct deliveries.
DELIVERY_SPLIT_PROFILE_SQL = BASE + """
SELECT CAST(delivery_count AS BIGINT) AS delivery_count, count(*) AS items FROM item_tot GROUP BY 1
"""

#: Valid orders per number of distinct items.
BASKET_SIZE_PROFILE_SQL = BASE + """
SELECT CAST(item_count AS BIGINT) AS item_count, count(*) AS orders FROM totals GROUP BY 1
"""

#: Unit price range per product over distinct priced items.
PRODUCT_PRICE_RANGE_SQL = BASE + """
SELECT product, count(*) AS items, min(price_per_unit) AS min_price, max(price_per_unit) AS max_price,
       CAST(avg(price_per_unit) AS DOUBLE) AS avg_price
FROM items WHERE product IS NOT NULL AND price_per_unit IS NOT NULL GROUP BY 1
"""

#: Valid orders per UTC month and those whose Melbourne day differs.
LOCAL_DAY_SHIFT_BY_MONTH_SQL = BASE + f"""
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE CAST({_local()} AS DATE) <> CAST(created_at AS DATE)) AS shifted
FROM orders_v GROUP BY 1
"""

#: Orders with items and nothing delivered.
UNDELIVERED_ORDERS_SQL = BASE + """
SELECT id AS order_id, created_at, total_amount FROM totals WHERE item_count > 0 AND delivered_amount <= 0
"""

#: Ordered value per customer, per company and in total.
REVENUE_ROLLUP_SQL = BASE + """,
named AS (
  SELECT comp.company_name AS customer_company, cust.name AS customer_name, t.total_amount
  FROM totals t LEFT JOIN cust ON cust.user_id = t.customer_id LEFT JOIN comp ON comp.company_id = cust.company_id
)
SELECT CASE grouping(customer_company, customer_name) WHEN 0 THEN 'customer' WHEN 1 THEN 'company' ELSE 'all' END AS level,
       customer_company, customer_name, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_amount
FROM named GROUP BY ROLLUP (customer_company, customer_name)
"""

#: Report rows restricted by name-or-product search and Melbourne days.
ORDER_REPORT_SEARCH_SQL = f"""
SELECT r.* FROM ({ORDER_REPORT_SQL}) r
WHERE CAST({_local('r.created_at')} AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'
  AND (contains(lower(r.order_name), 'kraft mailer')
       OR r.order_id IN (SELECT order_id FROM order_items WHERE contains(lower(product), 'kraft mailer')))
"""

#: Number of valid orders the report search matches.
MATCH_COUNT_SQL = f"SELECT count(*) AS total FROM ({ORDER_REPORT_SEARCH_SQL})"

#: Pager numbers for page 3 of 5 over the report search.
PAGE_SUMMARY_SQL = f"""
SELECT CAST(3 AS INTEGER) AS current_page, total,
       CASE WHEN 11 <= total THEN CAST(11 AS BIGINT) END AS "from",
       CASE WHEN 11 <= total THEN CAST(least(15, total) AS BIGINT) END AS "to",
       CAST(5 AS INTEGER) AS per_page, CAST(ceil(total / 5) AS BIGINT) AS last_page
FROM ({MATCH_COUNT_SQL})
"""

#: Pager numbers as coded for page 3 of 5 over all valid orders.
PAGE_SUMMARY_COMPAT_SQL = BASE + """
SELECT CAST(3 AS INTEGER) AS current_page, count(*) AS total, CAST(11 AS BIGINT) AS "from",
       CAST(15 AS BIGINT) AS "to", CAST(5 AS INTEGER) AS per_page, CAST(count(*) // 5 AS BIGINT) AS last_page
FROM orders_v
"""

#: Every valid order's rank, newest first, ties by ascending id.
NEWEST_FIRST_SQL = BASE + """
SELECT id AS order_id, created_at, row_number() OVER (ORDER BY created_at DESC, id ASC) AS position FROM orders_v
"""

#: Ranks 996 to 1000 of the newest-first ranking.
PAGE_SLICE_SQL = f"SELECT * FROM ({NEWEST_FIRST_SQL}) WHERE position BETWEEN 996 AND 1000"

#: Literal, case-insensitive name search for k\o.
NAME_SEARCH_SQL = BASE + r"""
SELECT id AS order_id, order_name FROM orders_v WHERE contains(lower(order_name), lower('k\o'))
"""

#: Pattern name search for %_2%.
NAME_SEARCH_COMPAT_SQL = BASE + r"""
SELECT id AS order_id, order_name FROM orders_v WHERE order_name ILIKE '%_2%' ESCAPE '\'
"""

#: Name-or-product search for 'bubble wrap'.
PRODUCT_SEARCH_SQL = BASE + """,
hits AS (SELECT DISTINCT order_id FROM order_items WHERE contains(lower(product), 'bubble wrap'))
SELECT id AS order_id, order_name, CASE
  WHEN contains(lower(order_name), 'bubble wrap') AND id IN (SELECT order_id FROM hits) THEN 'both'
  WHEN contains(lower(order_name), 'bubble wrap') THEN 'name' ELSE 'product' END AS matched_by
FROM orders_v WHERE coalesce(contains(lower(order_name), 'bubble wrap'), false) OR id IN (SELECT order_id FROM hits)
"""

#: The same search with the orders' times.
INDEXED_ORDER_SEARCH_SQL = f"""
SELECT order_id, o.created_at, order_name, matched_by FROM ({PRODUCT_SEARCH_SQL}) JOIN ({NEWEST_FIRST_SQL}) o USING (order_id)
"""

#: Orders on UTC days 2020-04-04 to 2020-04-05.
UTC_DATE_RANGE_SQL = BASE + """
SELECT id AS order_id, created_at FROM orders_v
WHERE CAST(created_at AS DATE) BETWEEN DATE '2020-04-04' AND DATE '2020-04-05'
"""

#: Orders on Melbourne days 2020-04-05 to 2020-10-04.
LOCAL_DATE_RANGE_SQL = BASE + """
SELECT id AS order_id, created_at FROM orders_v
WHERE created_at >= timezone('UTC', timezone('Australia/Melbourne', TIMESTAMP '2020-04-05 00:00:00'))
  AND created_at < timezone('UTC', timezone('Australia/Melbourne', TIMESTAMP '2020-10-05 00:00:00'))
"""

#: Pattern '-b' and UTC days 2021-01-01 to 2021-06-30.
COMBINED_FILTER_SQL = BASE + r"""
SELECT id AS order_id, created_at FROM orders_v
WHERE order_name ILIKE '%-b%' ESCAPE '\'
  AND CAST(created_at AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
"""

#: Each item's distinct deliveries.
ITEM_DELIVERY_TOTALS_SQL = BASE + """
SELECT item_id, quantity, CAST(delivery_count AS BIGINT) AS delivery_count,
       CAST(delivered_quantity AS BIGINT) AS delivered_quantity FROM item_tot
"""

#: Valid orders with their distinct items; itemless orders once with nulls.
ORDER_LINES_JOIN_SQL = BASE + """
SELECT o.id AS order_id, i.id AS item_id, i.price_per_unit, i.quantity, i.product
FROM orders_v o LEFT JOIN items i ON i.order_id = o.id
"""

#: Each valid order with its customer document's name and company id.
CUSTOMER_LOOKUP_SQL = BASE + """
SELECT o.id AS order_id, o.customer_id, cust.name AS customer_name, cust.company_id
FROM orders_v o LEFT JOIN cust ON cust.user_id = o.customer_id
"""

#: Each customer with its company name.
COMPANY_LOOKUP_SQL = BASE + """
SELECT cust.user_id, cust.company_id, comp.company_name FROM cust LEFT JOIN comp ON comp.company_id = cust.company_id
"""

#: Each valid order's days and labels.
ORDER_DATE_LABELS_SQL = BASE + f"""
SELECT id AS order_id, CAST(created_at AS DATE) AS utc_day, {_local()} AS local_time,
       CAST({_local()} AS DATE) AS local_day,
       strftime({_local()}, '%b %-d, %-I:%M %p') AS order_date,
       strftime(timezone('Australia/Brisbane', timezone('UTC', created_at)), '%b %-d, %-I:%M %p') AS order_date_compat
FROM orders_v
"""

#: Each valid order's amounts as money text.
AMOUNT_LABELS_SQL = BASE + """
SELECT id AS order_id, '$' || CAST(round(total_amount, 2) AS VARCHAR) AS total_amount,
       CASE WHEN delivered_amount > 0 THEN '$' || CAST(round(delivered_amount, 2) AS VARCHAR) ELSE '-' END
         AS delivered_amount
FROM totals
"""

#: Items delivered beyond the ordered quantity.
OVER_DELIVERY_AUDIT_SQL = BASE + """
SELECT item_id, order_id, quantity, CAST(delivered_quantity AS BIGINT) AS delivered_quantity,
       CAST(delivered_quantity - quantity AS BIGINT) AS excess
FROM item_tot WHERE delivered_quantity > quantity
"""

#: Items without an order and deliveries without an item.
ORPHAN_AUDIT_SQL = """
SELECT DISTINCT 'order_items' AS table_name, id, order_id AS missing_id FROM order_items
WHERE order_id NOT IN (SELECT id FROM purchase_orders WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'deliveries', id, order_item_id FROM deliveries
WHERE order_item_id NOT IN (SELECT id FROM order_items WHERE id IS NOT NULL)
"""

#: Valid orders created more than a day before an order with a smaller id.
LATE_ARRIVAL_AUDIT_SQL = BASE + """,
prior AS (
  SELECT id, created_at, max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM orders_v
)
SELECT id AS order_id, created_at, CAST(epoch(latest) - epoch(created_at) AS BIGINT) AS lateness_seconds
FROM prior WHERE epoch(latest) - epoch(created_at) > 86400
"""

#: Trimmed, lower-cased order names shared by several valid orders.
DUPLICATE_ORDER_NAMES_SQL = BASE + r"""
SELECT lower(regexp_replace(order_name, '^\s+|\s+$', '', 'g')) AS name_key, count(*) AS orders,
       count(DISTINCT customer_id) AS customers
FROM orders_v WHERE order_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

#: Products spelled several ways differing only in case or spacing.
PRODUCT_NAME_VARIANTS_SQL = BASE + r"""
SELECT lower(regexp_replace(regexp_replace(product, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS name_key,
       list_sort(list(DISTINCT product)) AS spellings, count(*) AS items
FROM items WHERE product IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product) >= 2
"""

#: Sets of valid orders sharing name, time and customer.
MERGED_ORDER_GROUPS_SQL = BASE + """
SELECT list_sort(list(id)) AS order_ids, order_name, created_at, customer_id
FROM orders_v GROUP BY order_name, created_at, customer_id HAVING count(*) >= 2
"""

#: One record per customer.
CUSTOMER_MASTER_SQL = """
SELECT user_id, first(name ORDER BY name ASC NULLS LAST, company_id ASC NULLS LAST) AS name,
       first(company_id ORDER BY name ASC NULLS LAST, company_id ASC NULLS LAST) AS company_id,
       count(*) AS documents, count(DISTINCT (name, company_id)) > 1 AS conflicting
FROM customers WHERE user_id IS NOT NULL GROUP BY user_id
"""

#: One record per company.
COMPANY_MASTER_SQL = """
SELECT company_id, first(company_name ORDER BY company_name ASC NULLS LAST) AS company_name,
       count(*) AS documents, count(DISTINCT company_name) AS names
FROM customer_companies WHERE company_id IS NOT NULL GROUP BY company_id
"""

#: Customer directory without secrets.
CUSTOMER_PUBLIC_VIEW_SQL = BASE + """
SELECT cust.user_id, cust.name, comp.company_name FROM cust LEFT JOIN comp ON comp.company_id = cust.company_id
"""

#: Each customer's first and most recent valid order.
FIRST_LAST_ORDER_PER_CUSTOMER_SQL = BASE + """
SELECT customer_id,
       first(id ORDER BY created_at ASC, id ASC) AS first_order_id, min(created_at) AS first_at,
       first(id ORDER BY created_at DESC, id ASC) AS last_order_id, max(created_at) AS last_at
FROM orders_v WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

#: Each customer's valid orders as one list by time, then id.
CUSTOMER_ORDER_HISTORY_SQL = BASE + """
SELECT customer_id, list({'order_id': id, 'created_at': created_at} ORDER BY created_at, id) AS orders
FROM orders_v WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

#: Per-month count of distinct products (exact; the job estimates it).
DISTINCT_PRODUCTS_BY_MONTH_SQL = BASE + f"""
SELECT strftime({_local('o.created_at')}, '%Y-%m') AS month, count(DISTINCT i.product) AS products
FROM items i JOIN orders_v o ON o.id = i.order_id WHERE i.product IS NOT NULL GROUP BY 1
"""

#: Ordered, delivered and short quantity per product over distinct items of valid orders.
ITEM_FULFILMENT_BY_PRODUCT_SQL = BASE + """
SELECT i.product, count(*) AS items, CAST(sum(t.quantity) AS BIGINT) AS ordered_quantity,
       CAST(sum(t.delivered_quantity) AS BIGINT) AS delivered_quantity,
       CAST(sum(greatest(t.quantity - t.delivered_quantity, 0)) AS BIGINT) AS short_quantity
FROM item_tot t JOIN items i ON i.id = t.item_id
WHERE i.product IS NOT NULL AND t.order_id IN (SELECT id FROM orders_v)
GROUP BY i.product
"""

#: Page 1 of five rows of the report search, newest first.
ORDER_SEARCH_PAGE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, order_id ASC) AS INTEGER) AS position
FROM ({ORDER_REPORT_SEARCH_SQL}) r
ORDER BY created_at DESC, order_id ASC
LIMIT 5
"""

#: Each customer's valid orders numbered by time, then id.
CUSTOMER_ORDER_POSITIONS_SQL = BASE + """
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, id) AS position,
       id AS order_id, created_at
FROM orders_v WHERE customer_id IS NOT NULL
"""


#: Pager numbers for page 1 of 5 over the report search.
ORDER_SEARCH_PAGE_SUMMARY_SQL = f"""
SELECT CAST(1 AS INTEGER) AS current_page, total, CASE WHEN 1 <= total THEN CAST(1 AS BIGINT) END AS "from",
       CASE WHEN 1 <= total THEN CAST(least(5, total) AS BIGINT) END AS "to",
       CAST(5 AS INTEGER) AS per_page, CAST(ceil(total / 5) AS BIGINT) AS last_page
FROM ({MATCH_COUNT_SQL})
"""

#: Customers of each first-order month who order again, by months since.
CUSTOMER_RETENTION_SQL = BASE + f""",
months AS (SELECT DISTINCT customer_id, date_trunc('month', {_local()}) AS month FROM orders_v WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later,
       count(*) AS customers, any_value(size) AS cohort_customers
FROM months JOIN firsts USING (customer_id)
JOIN (SELECT cohort, count(*) AS size FROM firsts GROUP BY 1) USING (cohort)
GROUP BY firsts.cohort, month
"""

#: Orders of unknown customers and the one customer equal but for case and outer spaces.
UNKNOWN_CUSTOMER_REPAIR_SQL = BASE + """,
meant AS (
  SELECT lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')) AS key, min(user_id) AS user_id
  FROM customers GROUP BY 1 HAVING count(DISTINCT user_id) = 1
)
SELECT o.id AS order_id, o.customer_id, m.user_id AS suggested_user_id, cust.name AS suggested_name
FROM orders_v o LEFT JOIN meant m ON m.key = lower(regexp_replace(o.customer_id, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN cust ON cust.user_id = m.user_id
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT user_id FROM customers)
"""

#: Texts that differ between an order's documented and coded report rows.
CODED_REPORT_DIFFERENCES_SQL = f"""
WITH d AS ({ORDER_REPORT_SQL}), c AS ({ORDER_REPORT_COMPAT_SQL}),
both_reports AS (SELECT d, c FROM d JOIN c ON d.order_name IS NOT DISTINCT FROM c.order_name
  AND d.created_at = c.created_at AND d.customer_id IS NOT DISTINCT FROM c.customer_id)
""" + " UNION ALL ".join(
    f"SELECT d.order_id AS order_id, '{f}' AS field, CAST(d.{f} AS VARCHAR) AS documented, CAST(c.{f} AS VARCHAR) AS coded "
    f"FROM both_reports WHERE CAST(d.{f} AS VARCHAR) IS DISTINCT FROM CAST(c.{f} AS VARCHAR)"
    for f in ("order_id", "order_date", "delivered_amount", "total_amount"))

#: The hundred pairs of products in most orders together.
PRODUCTS_ORDERED_TOGETHER_SQL = BASE + r"""
, baskets AS (
  SELECT DISTINCT order_id, lower(regexp_replace(regexp_replace(product, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS product
  FROM items WHERE product IS NOT NULL AND order_id IN (SELECT id FROM orders_v)),
sizes AS (SELECT product, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY p.orders DESC, product_a, product_b) AS INTEGER) AS rank, product_a, product_b, p.orders,
       a.orders AS orders_a, b.orders AS orders_b
FROM pairs p JOIN sizes a ON a.product = product_a JOIN sizes b ON b.product = product_b
ORDER BY p.orders DESC, product_a, product_b LIMIT 100
"""

#: Customers who ordered in the 30 Melbourne days up to each day, and those whose first order lies in them.
ACTIVE_CUSTOMERS_SQL = BASE + f""",
seen AS (SELECT DISTINCT customer_id, CAST({_local()} AS DATE) AS day FROM orders_v WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(day) AS first FROM seen GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM seen), (SELECT max(day) FROM seen), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, count(DISTINCT s.customer_id) AS active_customers,
       count(DISTINCT CASE WHEN f.first > d.day - 30 THEN s.customer_id END) AS new_customers
FROM days d JOIN seen s ON s.day <= d.day AND s.day > d.day - 30 JOIN firsts f ON f.customer_id = s.customer_id
GROUP BY 1
"""

_NAME_KEY = r"lower(regexp_replace(regexp_replace(product, '\s+', ' ', 'g'), '^ | $', '', 'g'))"

#: Orders with the products and quantities of an earlier order of the same customer.
REPEATED_ORDERS_SQL = BASE + f""",
lines AS (SELECT order_id, {_NAME_KEY} AS product, sum(quantity) AS quantity FROM items GROUP BY ALL),
contents AS (SELECT order_id, list((product, quantity) ORDER BY product) AS content FROM lines GROUP BY 1),
paired AS (
  SELECT o.id, o.created_at, lag(o.id) OVER w AS earlier, lag(o.created_at) OVER w AS earlier_at
  FROM orders_v o JOIN contents c ON c.order_id = o.id WHERE o.customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY o.customer_id, c.content ORDER BY o.created_at, o.id)
)
SELECT id AS order_id, earlier AS repeats_order_id, date_diff('second', earlier_at, created_at) AS seconds_between
FROM paired WHERE earlier IS NOT NULL
"""

#: Items priced ten times above or below their product's median price.
PRICE_SLIP_AUDIT_SQL = BASE + f""",
priced AS (SELECT *, {_NAME_KEY} AS name FROM items WHERE product IS NOT NULL AND price_per_unit IS NOT NULL),
placed AS (SELECT name, price_per_unit, row_number() OVER (PARTITION BY name ORDER BY price_per_unit) AS place,
                  count(*) OVER (PARTITION BY name) AS n FROM priced),
usual AS (SELECT name, price_per_unit AS usual_price FROM placed WHERE place = (n + 1) // 2 AND price_per_unit > 0)
SELECT id AS item_id, order_id, product, price_per_unit, usual_price FROM priced JOIN usual USING (name)
WHERE price_per_unit >= 10 * usual_price OR 10 * price_per_unit <= usual_price
"""
