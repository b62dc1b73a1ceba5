"""Properties of the report over small generated tables."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderdesk import schemas
from orderdesk.plans import report
from orderdesk.plans.summaries import order_totals
from orderdesk.sources.tables import OrderTables

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def order_data(draw):
    """Invented orders with items and deliveries; times repeat so ties occur."""
    n = draw(st.integers(min_value=1, max_value=9))
    times = ["2020-03-01T10:00:00Z", "2020-03-01T10:00:00Z", "2020-10-04T15:59:59Z", "2021-01-02T13:30:00Z"]
    orders = [(i, draw(st.sampled_from(times)), f"PO #{i}", draw(st.sampled_from(["a", "b", None])))
              for i in range(1, n + 1)]
    items, deliveries = [], []
    for i in range(1, n + 1):
        for j in range(draw(st.integers(min_value=0, max_value=3))):
            item_id = i * 10 + j
            qty = draw(st.integers(min_value=-1, max_value=9))
            price = draw(st.sampled_from([None, Decimal("0.0050"), Decimal("1.2500"), Decimal("99.9999")]))
            items.append((item_id, i, price, qty, "Box"))
            for k in range(draw(st.integers(min_value=0, max_value=2))):
                deliveries.append((item_id * 10 + k, item_id, draw(st.integers(min_value=0, max_value=9))))
    return orders, items, deliveries


def tables_of(spark, orders, items, deliveries, partitions=None):
    df = spark.createDataFrame
    frames = dict(purchase_orders=df(orders, schemas.PURCHASE_ORDERS), order_items=df(items, schemas.ORDER_ITEMS),
                  deliveries=df(deliveries, schemas.DELIVERIES))
    if partitions:
        frames = {k: v.repartition(partitions) for k, v in frames.items()}
    # Invented customer document; login and password are placeholders.
    return OrderTables(**frames,
                       customers=df([("a", "l", "p", "Ann", 1, "[]")], schemas.CUSTOMERS),
                       customer_companies=df([(1, "Acme")], schemas.CUSTOMER_COMPANIES),
                       incoming_orders=df([], schemas.PURCHASE_ORDERS))


def rows(df, drop=()):
    return sorted(repr(tuple(v for k, v in r.asDict().items() if k not in drop)) for r in df.collect())


@SETTINGS
@given(data=order_data(), per_page=st.integers(min_value=1, max_value=4))
def test_pages_together_are_the_report(spark, data, per_page):
    tables = tables_of(spark, *data)
    full = report.order_report(tables)
    n = full.count()
    pages = []
    for page in range(1, -(-n // per_page) + 1):
        pages += report.order_page(tables, page, per_page).drop("position").collect()
    assert sorted(map(repr, pages)) == sorted(map(repr, full.collect()))


@SETTINGS
@given(data=order_data())
def test_splitting_a_delivery_changes_no_default_amount(spark, data):
    orders, items, deliveries = data
    if not deliveries:
        return
    did, item, qty = deliveries[0]
    split = [(did, item, qty // 2), (10_000_000 + did, item, qty - qty // 2)] + deliveries[1:]
    before = order_totals(tables_of(spark, orders, items, deliveries))
    after = order_totals(tables_of(spark, orders, items, split))
    keep = ["id", "item_count", "total_amount", "delivered_amount"]
    assert rows(before.select(*keep)) == rows(after.select(*keep))


@SETTINGS
@given(data=order_data(), partitions=st.integers(min_value=1, max_value=5))
def test_partitioning_changes_nothing(spark, data, partitions):
    plain = report.order_report(tables_of(spark, *data))
    spread = report.order_report(tables_of(spark, *data, partitions=partitions))
    assert rows(plain) == rows(spread)
