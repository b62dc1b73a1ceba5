"""Readers for seed-style CSV and JSON-lines documents, on files written here."""

import json
from decimal import Decimal

from orderdesk import schemas
from orderdesk.plans.loads import compare_csv_tables, scan_customer_documents
from orderdesk.sources.tables import OrderTables


def _write_csv(folder, name, header, lines):
    path = folder / name
    path.mkdir()
    (path / "part-0.csv").write_bytes(("\r\n".join([header] + lines)).encode())


def test_csv_tables_compare_as_multisets(spark, tmp_path):
    df = spark.createDataFrame
    # Invented rows, with a comma, doubled quotes, a line break, padding and an empty name.
    tables = OrderTables(
        purchase_orders=df([(1, "2021-01-01T00:00:00Z", 'O"Neil, Ltd', "c"), (1, "2021-01-01T00:00:00Z", 'O"Neil, Ltd', "c")],
                           schemas.PURCHASE_ORDERS),
        order_items=df([(10, 1, Decimal("1.5000"), 2, "two\nlines")], schemas.ORDER_ITEMS),
        deliveries=df([(100, 10, 2)], schemas.DELIVERIES),
        customers=df([("c", "l", "p", "  padded ", 3, '["*"]')], schemas.CUSTOMERS),
        customer_companies=df([(3, "")], schemas.CUSTOMER_COMPANIES),
        incoming_orders=df([], schemas.PURCHASE_ORDERS),
    )
    _write_csv(tmp_path, "purchase_orders", "id,created_at,order_name,customer_id",
               ['1,2021-01-01T00:00:00Z,"O""Neil, Ltd",c', '1,2021-01-01T00:00:00Z,"O""Neil, Ltd",c'])
    _write_csv(tmp_path, "order_items", "id,order_id,price_per_unit,quantity,product", ['10,1,1.5000,2,"two\nlines"'])
    _write_csv(tmp_path, "deliveries", "id,order_item_id,delivered_quantity", ["100,10,2"])
    _write_csv(tmp_path, "customers", "user_id,login,password,name,company_id,credit_cards",
               ['c,l,p,  padded ,3,"[""*""]"'])
    _write_csv(tmp_path, "customer_companies", "company_id,company_name", ["3,"])
    result = {r.table_name: (r.rows, r.matching) for r in compare_csv_tables(spark, tables, str(tmp_path)).collect()}
    assert result == {"purchase_orders": (2, True), "order_items": (1, True), "deliveries": (1, True),
                      "customers": (1, True), "customer_companies": (1, True)}


def test_csv_mismatch_is_reported(spark, tmp_path):
    df = spark.createDataFrame
    tables = OrderTables(
        purchase_orders=df([(1, "t", "a", "c"), (1, "t", "a", "c")], schemas.PURCHASE_ORDERS),
        order_items=df([], schemas.ORDER_ITEMS), deliveries=df([], schemas.DELIVERIES),
        customers=df([], schemas.CUSTOMERS), customer_companies=df([], schemas.CUSTOMER_COMPANIES),
        incoming_orders=df([], schemas.PURCHASE_ORDERS))
    _write_csv(tmp_path, "purchase_orders", "id,created_at,order_name,customer_id", ["1,t,a,c"])
    _write_csv(tmp_path, "order_items", "id,order_id,price_per_unit,quantity,product", [])
    _write_csv(tmp_path, "deliveries", "id,order_item_id,delivered_quantity", [])
    _write_csv(tmp_path, "customers", "user_id,login,password,name,company_id,credit_cards", [])
    _write_csv(tmp_path, "customer_companies", "company_id,company_name", [])
    result = {r.table_name: r.matching for r in compare_csv_tables(spark, tables, str(tmp_path)).collect()}
    assert result["purchase_orders"] is False and result["deliveries"] is True


def test_documents_read_into_fixed_fields(spark, tmp_path):
    # Invented documents: an unknown field, a missing field, and a text company id.
    docs = [{"user_id": "u1", "login": "l", "password": "p", "name": "A", "company_id": 1, "credit_cards": "[]",
             "_source": "seed"},
            {"user_id": "u2", "name": "B"},
            {"user_id": "u3", "company_id": "x"}]
    (tmp_path / "docs.json").write_text("\n".join(json.dumps(d) for d in docs))
    rows = {r.user_id: r for r in scan_customer_documents(spark, str(tmp_path)).collect()}
    assert set(rows) == {"u1", "u2", "u3"}
    assert rows["u1"].company_id == 1 and rows["u2"].login is None and rows["u2"].company_id is None
    assert rows["u3"].company_id is None
    assert list(rows["u1"].asDict()) == ["user_id", "login", "password", "name", "company_id", "credit_cards"]
