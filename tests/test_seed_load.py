"""Loads from seed files: one unreadable field anywhere stops the load of all tables. All rows are made up."""

import csv
import io
import os
import random
import re

import pytest

from orderdesk.plans.loads import kept_violations, load_seed_files
from orderdesk.schemas import DELIVERIES, LOADED_ORDERS, ORDER_ITEMS
from orderdesk.sources.seed_csv import read_seed_text, seed_violations
from orderdesk.sources.sinks import read_written_table

FILES = {
    "purchase_orders": 'id,created_at,order_name,customer_id\r\n1,2020-01-02T15:34:12Z,"PO, ""first""\r\nline",cu1\r\n2,2020-01-03T00:00:00Z,,cu1',
    "order_items": "id,order_id,price_per_unit,quantity,product\r\n10,1,1.5000,2,Box\r\n11,1,-0.25,3, Tape \r\n",
    "deliveries": "id,order_item_id,delivered_quantity\r\n100,10,2\r\n",
}


def written(tmp_path, **changed):
    for name, text in (FILES | changed).items():
        os.makedirs(tmp_path / "csv" / name)
        (tmp_path / "csv" / name / "part.csv").write_bytes(text.encode())
    return str(tmp_path / "csv"), str(tmp_path / "tables")


def test_clean_files_are_loaded_as_they_are(spark, tmp_path):
    folder, target = written(tmp_path)
    got = {r.table_name: tuple(r)[1:] for r in load_seed_files(spark, folder, target).collect()}
    assert got == {"purchase_orders": (2, 0, 2), "order_items": (2, 0, 2), "deliveries": (1, 0, 1)}
    orders = read_written_table(spark, target, "purchase_orders", LOADED_ORDERS).orderBy("id").collect()
    assert [(r.order_name, str(r.created_at)) for r in orders] == [('PO, "first"\r\nline', "2020-01-02 15:34:12"), ("", "2020-01-03 00:00:00")]


@pytest.mark.parametrize("table, text, expected", [
    ("deliveries", "id,order_item_id,delivered_quantity\r\n100,10,two\r\n100,10,\r\n",
     {("deliveries", 100, "delivered_quantity", "bad_number"), ("deliveries", 100, "id", "duplicate")}),
    ("order_items", f"id,order_id,price_per_unit,quantity,product\r\nx,1,1,99999999999,{'é' * 129}\r\n",
     {("order_items", None, "id", "bad_number"), ("order_items", None, "quantity", "bad_number"), ("order_items", None, "product", "too_long")}),
    ("purchase_orders", "id,created_at,order_name,customer_id\r\n1,2020-02-30T00:00:00Z,a,b\r\n2,,a,b\r\n",
     {("purchase_orders", 1, "created_at", "bad_time"), ("purchase_orders", 2, "created_at", "bad_time")}),
])
def test_one_bad_field_stops_the_whole_load(spark, tmp_path, table, text, expected):
    folder, target = written(tmp_path, **{table: text})
    got = {r.table_name: r for r in load_seed_files(spark, folder, target).collect()}
    assert all(r.rows_written == 0 for r in got.values()) and got[table].violations == len(expected)
    assert not os.path.exists(target)
    assert {(r.table_name, r.id, r.column_name, r.rule) for r in kept_violations(spark, target).collect()} == expected


@pytest.mark.parametrize("block", [40, 300, 1 << 20])
def test_one_file_is_read_in_blocks_whatever_its_quoted_line_breaks(spark, tmp_path, block):
    """Against Python's own reader; some fields hold more line breaks than a block has bytes."""
    chance = random.Random(block)
    rows = [["".join(chance.choices('ab,"\n\r é', k=chance.choice([0, 1, 5, 20, 120]))) for _ in range(5)] for _ in range(300)]
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\r\n")
    writer.writerow(ORDER_ITEMS.names)
    writer.writerows(rows)
    for i in range(2):
        (tmp_path / f"{i}.csv").write_bytes(text.getvalue().encode().removesuffix(b"\r\n" if i else b""))
    settings = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        read = read_seed_text(spark, str(tmp_path), ORDER_ITEMS)
        assert read.rdd.getNumPartitions() > (20 if block < 1000 else 0)
        got = sorted([c or "" for c in r] for r in read.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted(rows + rows)


def test_the_check_shuffles_one_number_for_all_rules(spark, tmp_path):
    """So what a load shuffles per id does not grow with the rules."""
    folder, _ = written(tmp_path)
    found = seed_violations(read_seed_text(spark, f"{folder}/order_items", ORDER_ITEMS).na.fill(""), ORDER_ITEMS, "order_items")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"partial_\w+", plan) == ["partial_count", "partial_bit_or"]


def test_records_with_and_without_quotes_are_split_alike(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(b'id,order_item_id,delivered_quantity\r\n1,,3\r\n"1","",3\r\n1,2\r\n1,2,3,4\r\n1,"2",3,"4"\r\n1,2,\r\r\n')
    got = [tuple(r) for r in read_seed_text(spark, str(tmp_path), DELIVERIES).collect()]
    assert got == [("1", None, "3"), ("1", "", "3"), ("1", "2", None), ("1", "2", "3"), ("1", "2", "3"), ("1", "2", "\r")]
