"""Reference SQL for the load checks and the card-list audit (DuckDB)."""

from orderdesk.schemas import BOUNDED_TEXT, MAX_TEXT, SCHEMAS

_VALID_TIME = (r"(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z') "
               r"AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)")


def _table_rules(table: str) -> list[str]:
    parts = [f"SELECT '{table}' AS table_name, id, 'id' AS column_name, 'duplicate' AS rule "
             f"FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"]
    for field in SCHEMAS[table].fieldNames():
        parts.append(f"SELECT '{table}', id, '{field}', 'null' FROM {table} WHERE {field} IS NULL")
    for field in BOUNDED_TEXT[table]:
        parts.append(f"SELECT '{table}', id, '{field}', 'too_long' FROM {table} WHERE length({field}) > {MAX_TEXT}")
    if "created_at" in SCHEMAS[table].fieldNames():
        parts.append(f"SELECT '{table}', id, 'created_at', 'bad_time' FROM {table} "
                     f"WHERE created_at IS NOT NULL AND NOT coalesce({_VALID_TIME}, false)")
    return parts


#: Every broken rule in the three relational tables.
CONSTRAINT_CHECK_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    p for t in ("purchase_orders", "order_items", "deliveries") for p in _table_rules(t)) + "\n)"

#: Per distinct (customer, card list): JSON array of strings or not, and its size.
CARD_LIST_AUDIT_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, credit_cards FROM customers),
checked AS (
  SELECT user_id, credit_cards,
    CASE WHEN json_valid(credit_cards) AND json_type(credit_cards) = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(json_extract(credit_cards, '$[*]'),
                                                    lambda x: json_type(x) = 'VARCHAR')), true)
         ELSE false END AS valid
  FROM pairs
)
SELECT user_id, coalesce(valid, false) AS valid,
       CASE WHEN valid THEN CAST(json_array_length(credit_cards) AS INTEGER) END AS cards
FROM checked
"""
