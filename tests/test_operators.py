"""Operators on small rows built here, including awkward ones."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderdesk.functions.money import delivered_label, money_label
from orderdesk.functions.text import compat_like_pattern, contains_ignore_case, json_string_array_size, spacing_key
from orderdesk.functions.timefmt import date_label, local_time, parse_utc_time
from orderdesk.operators.audits import late_arrival_audit
from orderdesk.operators.ranking import global_rank, ranked_slice
from orderdesk.operators.skew import lookup_join


def test_parse_utc_time_accepts_only_the_exact_layout(spark):
    texts = ["2020-01-02T15:34:12Z", " 2020-01-02T15:34:12Z", "2020-01-02T15:34:12Z ", "2020-01-02T15:34:12+10:00",
             "2020-01-02T15:34:12.250Z", "2020-01-02", "2020-02-30T01:00:00Z", "2020-01-01T24:00:00Z",
             "2020-01-01T00:00:60Z", "not a date", "", None, "2020-03-08T02:30:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_utc_time("t").alias("p")).collect()]
    ok = [g is not None for g in got]
    assert ok == [True] + [False] * 11 + [True]
    assert str(got[-1]) == "2020-03-08 02:30:00"


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2020-03-08T02:30:00Z",)], "t string")
        assert str(df.select(parse_utc_time("t")).first()[0]) == "2020-03-08 02:30:00"
        label = df.select(date_label(parse_utc_time("t"))).first()[0]
        assert label == "Mar 8, 2:30 AM"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("text, melbourne", [
    ("2021-01-02T13:30:00Z", "Jan 3, 12:30 AM"),
    ("2021-07-02T13:30:00Z", "Jul 2, 11:30 PM"),
    ("2020-01-02T15:34:12Z", "Jan 3, 2:34 AM"),
])
def test_local_labels(spark, text, melbourne):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(date_label(local_time(parse_utc_time("t")))).first()[0] == melbourne


def test_money_labels(spark):
    values = ["1.005", "-3.5", "0", "123456789012345.6750", "0.0049", "-0.0001"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "x decimal(38,4)")
    rows = df.select(money_label("x").alias("m"), delivered_label("x").alias("d")).collect()
    assert [r.m for r in rows] == ["$1.01", "$-3.50", "$0.00", "$123456789012345.68", "$0.00", "$0.00"]
    assert [r.d for r in rows] == ["$1.01", "-", "-", "$123456789012345.68", "$0.00", "-"]


def test_compat_pattern():
    assert compat_like_pattern("00_-I") == "%00_-I%"
    assert compat_like_pattern("a\\b") == "%ab%"
    assert compat_like_pattern("50\\%") == "%50\\%%"
    assert compat_like_pattern("x\\") == "%x\\%"


def test_literal_search_treats_wildcards_as_text(spark):
    # Invented order names for the test.
    names = ["PO 100% done", "po_1", "K\\O-1", "plain", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    hits = lambda t: [r.n for r in df.where(contains_ignore_case("n", t)).collect()]
    assert hits("0%") == ["PO 100% done"]
    assert hits("_") == ["po_1"]
    assert hits("k\\o") == ["K\\O-1"]
    assert hits("") == names[:4]


def test_card_lists(spark):
    # Invented masked card lists for the test.
    texts = ['["*****-1", "*****-2"]', "[]", "[null]", '["a", 1]', "*****-4411", "", None, '[ "x" ]',
             '{"a": 1}', '["a",]', '[["a"]]', '["a", null]', '["a"] x', '["a"]["b"]', '["a"],', '[]]',
             '["\\u00e9\\n", "b"]\n']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(json_string_array_size("t").alias("n")).collect()]
    assert got == [2, 0, None, None, None, None, None, 1, None, None, None, None,
                   None, None, None, None, 2]


def test_spacing_key(spark):
    df = spark.createDataFrame([("  Bubble   Wrap\tRoll ",)], "p string")
    assert df.select(spacing_key("p")).first()[0] == "bubble wrap roll"


def test_salted_lookup_equals_plain_join(spark):
    facts = spark.range(0, 3000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"))
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 50, 2)], "key string, val string")
    salted = lookup_join(facts, dim, "key", "left", min_rows=100)
    plain = facts.join(dim, "key", "left")
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.select(*salted.columns).collect()))
    inner = lookup_join(facts, dim, "key", "inner", min_rows=100)
    assert inner.count() == facts.join(dim, "key").count()


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 613).alias("t"))
    order = [F.col("t").desc(), F.col("id").asc()]
    ranked = {r.id: r.position for r in global_rank(df, order, "position", partitions=7).collect()}
    expected = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert ranked == expected


def test_deep_slice_uses_global_rank(spark, monkeypatch):
    from orderdesk.operators import ranking
    df = spark.range(0, 400).select(F.col("id"), (F.col("id") % 17).alias("t"))
    order = [F.col("t").desc(), F.col("id").asc()]
    shallow = [tuple(r) for r in ranked_slice(df, order, 101, 110).collect()]
    monkeypatch.setattr(ranking, "TOP_K_DEPTH", 10)
    deep = [tuple(r) for r in ranked_slice(df, order, 101, 110).collect()]
    assert sorted(shallow) == sorted(deep) and len(deep) == 10


def test_late_arrival_buckets_match_brute_force(spark):
    rows = [(1, "2020-01-10T00:00:00Z", "a", "c"), (2, "2020-01-12T00:00:00Z", "b", "c"),
            (3, "2020-01-11T00:00:00Z", "c", "c"), (4, "2020-01-05T00:00:00Z", "d", "c"),
            (5, "bad", "e", "c"), (6, "2020-01-12T00:00:01Z", "f", "c"), (7, "2020-01-10T23:59:59Z", "g", "c"),
            (7, "2020-01-10T23:59:59Z", "g", "c")]
    df = spark.createDataFrame(rows, "id long, created_at string, order_name string, customer_id string")
    got = {r.order_id: r.lateness_seconds for r in late_arrival_audit(df, bucket=2).collect()}
    assert got == {4: 7 * 86400, 7: 86402}


def test_coded_totals_match_the_literal_line_expansion(spark, small_folder):
    from orderdesk.operators.amounts import line_deliveries
    from orderdesk.plans.lines import order_lines
    from orderdesk.plans.summaries import order_totals
    from orderdesk.sources.tables import OrderTables
    tables = OrderTables.read(spark, small_folder)
    expanded = line_deliveries(order_lines(tables), tables.deliveries)
    brute = (expanded.groupBy("order_id")
             .agg(F.sum(F.coalesce(F.col("price_per_unit") * F.col("quantity"), F.lit(0))).alias("coded"),
                  F.sum(F.coalesce(F.col("price_per_unit") * F.col("delivered_quantity"), F.lit(0))).alias("delivered")))
    fast = order_totals(tables).select(F.col("id").alias("order_id"), "total_amount_compat", "delivered_amount")
    joined = fast.join(brute, "order_id", "full")
    bad = joined.where(~(F.coalesce("coded", F.lit(0)) == F.col("total_amount_compat"))
                       | ~(F.coalesce("delivered", F.lit(0)) == F.col("delivered_amount")))
    assert bad.count() == 0


def test_seed_text_typing_reports_bad_values(spark, tmp_path):
    from orderdesk import schemas
    from orderdesk.sources.seed_csv import cast_failures, read_seed_text, typed
    # Invented seed file: CRLF line ends, no final newline, quoted fields; one price and one
    # quantity are not numbers.
    text = ('id,order_id,price_per_unit,quantity,product\r\n'
            '1,7,1.2500,3,"Box, large"\r\n'
            '2,7,abc,4,Tape\r\n'
            '3,7,2,x,"Say ""hi"""')
    folder = tmp_path / "items"
    folder.mkdir()
    (folder / "part-0.csv").write_bytes(text.encode())
    back = read_seed_text(spark, str(folder), schemas.ORDER_ITEMS)
    rows = {r.id: r for r in typed(back, schemas.ORDER_ITEMS).collect()}
    assert rows[1].price_per_unit == Decimal("1.2500") and rows[1].product == "Box, large"
    assert rows[2].price_per_unit is None and rows[3].quantity is None and rows[3].product == 'Say "hi"'
    failures = {(r.id, r.column_name) for r in cast_failures(back, schemas.ORDER_ITEMS).collect()}
    assert failures == {(2, "price_per_unit"), (3, "quantity")}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Australia/Melbourne", "UTC"])
def test_date_range_bounds_do_not_depend_on_session_zone(spark, zone):
    from orderdesk.operators.filters import in_local_days, local_day_bounds
    from orderdesk.operators.orders import valid_orders
    # Melbourne midnight starting 2020-03-08 is 2020-03-07T13:00:00Z; and a UTC wall time that falls in a
    # Los Angeles daylight-saving gap (02:30 on 2020-03-08) must not move either.
    rows = [(1, "2020-03-07T12:59:59Z", "a", "c"), (2, "2020-03-07T13:00:00Z", "b", "c"),
            (3, "2020-03-08T02:30:00Z", "c", "c"), (4, "2020-03-08T12:59:59Z", "d", "c"),
            (5, "2020-03-08T13:00:00Z", "e", "c")]
    df = spark.createDataFrame(rows, "id long, created_at string, order_name string, customer_id string")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = in_local_days(valid_orders(local_day_bounds(df, "2020-03-08", "2020-03-08")), "2020-03-08", "2020-03-08")
        assert sorted(r.id for r in found.collect()) == [2, 3, 4]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
