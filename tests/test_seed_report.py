"""The dashboard's seed scenario: ten orders of two customers, in both modes.

Expected values were derived by hand: totals are price × quantity per item,
delivered values price × delivered quantity, dates shown in Melbourne
(default) or Brisbane (compat).
"""

from decimal import Decimal

import pytest

from orderdesk import schemas
from orderdesk.plans import paging, report
from orderdesk.sources.tables import OrderTables

# The ten seed orders with their items and deliveries, as the expected totals below assume them.
ORDERS = [
    (1, "2020-01-02T15:34:12Z", "PO #001-I", "ivan"),
    (2, "2020-01-15T17:34:12Z", "PO #002-I", "ivan"),
    (3, "2020-01-05T05:34:12Z", "PO #003-I", "ivan"),
    (4, "2020-02-02T15:34:12Z", "PO #004-I", "ivan"),
    (5, "2020-01-03T10:34:12Z", "PO #005-I", "ivan"),
    (6, "2020-01-02T15:34:12Z", "PO #001-P", "petr"),
    (7, "2020-01-15T17:34:12Z", "PO #002-P", "petr"),
    (8, "2020-01-05T05:34:12Z", "PO #003-P", "petr"),
    (9, "2020-02-02T15:34:12Z", "PO #004-P", "petr"),
    (10, "2020-01-03T10:34:12Z", "PO #005-P", "petr"),
]
#: id, order, price, quantity, product
ITEMS = [
    (1, 1, "1.3454", 10, "Corrugated Box"),
    (2, 2, "23.14", 11, "Corrugated Box"),
    (3, 3, "123.0345", 12, "Corrugated Box"),
    (4, 4, "123.0345", 13, "Corrugated Box"),
    (5, 5, "100", 14, "Corrugated Box"),
    (6, 6, "1.5454", 15, "Corrugated Box"),
    (7, 7, "25.14", 16, "Corrugated Box"),
    (8, 8, "133.0345", 17, "Corrugated Box"),
    (9, 9, "13.456", 18, "Corrugated Box"),
    (10, 10, "110", 19, "Corrugated Box"),
    (11, 1, "45.2334", 20, "Hand sanitizer"),
    (12, 2, "45.2334", 21, "Hand sanitizer"),
    (13, 3, "273.1234", 22, "Hand sanitiZER"),
    (14, 4, "11.45", 23, "Hand sanitizer"),
    (15, 5, "12.467", 24, "Hand sanitizer"),
    (16, 6, "11", 25, "Hand sanitizer"),
    (17, 7, "123", 26, "Hand sanitizer"),
    (18, 8, "173.1234", 27, "Hand sanitizer"),
    (19, 9, "23.876", 28, "Hand sanitizer"),
    (20, 10, "120", 29, "Hand sanitizer"),
]
#: id, item, quantity
DELIVERIES = [
    (1, 1, 5),
    (2, 2, 11),
    (3, 3, 12),
    (4, 4, 3),
    (5, 4, 5),
    (6, 6, 15),
    (7, 16, 25),
    (8, 7, 8),
    (9, 17, 26),
    (10, 8, 3),
    (11, 8, 8),
    (12, 8, 6),
    (13, 18, 27),
    (14, 19, 28),
    (15, 20, 29),
]


def seed_tables(spark):
    items = [(i, order, Decimal(price), quantity, product) for i, order, price, quantity, product in ITEMS]
    # Placeholder logins, passwords and cards.
    customers = [("ivan", "login-a", "secret-a", "Ivan Ivanovich", 1, '["*****-0001"]'),
                 ("petr", "login-b", "secret-b", "Petr Petrovich", 2, '["*****-0002"]')]
    companies = [(1, "Roga & Kopyta"), (2, "Pupkin & Co")]
    df = spark.createDataFrame
    return OrderTables(
        purchase_orders=df(ORDERS, schemas.PURCHASE_ORDERS),
        order_items=df(items, schemas.ORDER_ITEMS),
        deliveries=df(DELIVERIES, schemas.DELIVERIES),
        customers=df(customers, schemas.CUSTOMERS),
        customer_companies=df(companies, schemas.CUSTOMER_COMPANIES),
        incoming_orders=df([], schemas.PURCHASE_ORDERS),
    )


# id: (date default, date compat, delivered, total default, total compat)
EXPECTED = {
    4: ("Feb 3, 2:34 AM", "Feb 3, 1:34 AM", "$984.28", "$1862.80", "$3462.25"),
    9: ("Feb 3, 2:34 AM", "Feb 3, 1:34 AM", "$668.53", "$910.74", "$910.74"),
    2: ("Jan 16, 4:34 AM", "Jan 16, 3:34 AM", "$254.54", "$1204.44", "$1204.44"),
    7: ("Jan 16, 4:34 AM", "Jan 16, 3:34 AM", "$3399.12", "$3600.24", "$3600.24"),
    3: ("Jan 5, 4:34 PM", "Jan 5, 3:34 PM", "$1476.41", "$7485.13", "$7485.13"),
    8: ("Jan 5, 4:34 PM", "Jan 5, 3:34 PM", "$6935.92", "$6935.92", "$11459.09"),
    5: ("Jan 3, 9:34 PM", "Jan 3, 8:34 PM", "-", "$1699.21", "$1699.21"),
    10: ("Jan 3, 9:34 PM", "Jan 3, 8:34 PM", "$3480.00", "$5570.00", "$5570.00"),
    1: ("Jan 3, 2:34 AM", "Jan 3, 1:34 AM", "$6.73", "$918.12", "$918.12"),
    6: ("Jan 3, 2:34 AM", "Jan 3, 1:34 AM", "$298.18", "$298.18", "$298.18"),
}
REPORT_ORDER = [4, 9, 2, 7, 3, 8, 5, 10, 1, 6]


@pytest.fixture(scope="module")
def seed(spark):
    return seed_tables(spark)


@pytest.mark.parametrize("compat", [False, True])
def test_full_report(seed, compat):
    rows = report.order_report(seed, compat=compat).orderBy(*report.report_order()).collect()
    assert [r.order_id for r in rows] == REPORT_ORDER
    for r in rows:
        date_d, date_c, delivered, total_d, total_c = EXPECTED[r.order_id]
        assert r.order_date == (date_c if compat else date_d)
        assert r.delivered_amount == delivered
        assert r.total_amount == (total_c if compat else total_d)
        assert r.customer_name == ("Ivan Ivanovich" if r.order_id <= 5 else "Petr Petrovich")
        assert r.customer_company == ("Roga & Kopyta" if r.order_id <= 5 else "Pupkin & Co")


@pytest.mark.parametrize("compat", [False, True])
def test_first_page(seed, compat):
    rows = report.order_page(seed, 1, 5, compat=compat).orderBy("position").collect()
    assert [r.order_id for r in rows] == REPORT_ORDER[:5]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]


def _request(seed, compat, **kw):
    rows, summary = paging.dashboard_request(seed, compat=compat, **kw)
    return [r.order_id for r in rows.orderBy("position").collect()], summary.collect()[0]


@pytest.mark.parametrize("text, default, coded", [
    ("-p", [9, 7, 8, 10, 6], [9, 7, 8, 10, 6]),
    ("001", [1, 6], [1, 6]),
    ("sanitizer", REPORT_ORDER[:5], []),
    ("00_-I", [], [4, 2, 3, 5, 1]),
])
def test_search(seed, text, default, coded):
    assert _request(seed, False, text=text)[0] == default
    assert _request(seed, True, text=text)[0] == coded


def test_search_counts_all_matches(seed):
    _, summary = _request(seed, False, text="sanitizer")
    assert summary.total == 10 and summary.last_page == 2


def test_pager_numbers(seed):
    _, default = _request(seed, False, text="001")
    _, coded = _request(seed, True, text="001")
    assert (default.last_page, default.to) == (1, 2)
    assert (coded.last_page, coded.to) == (0, 5)


@pytest.mark.parametrize("day, default, coded", [
    ("2020-01-03", [5, 10, 1, 6], [5, 10]),
    ("2020-01-02", [], [1, 6]),
])
def test_single_day(seed, day, default, coded):
    assert _request(seed, False, start=day, end=day)[0] == default
    assert _request(seed, True, start=day, end=day)[0] == coded


def test_page_past_first(seed):
    ids, summary = _request(seed, False, page=4, per_page=3)
    assert ids == [6]
    assert (summary["from"], summary["to"], summary.last_page) == (10, 10, 4)
    ids, summary = _request(seed, True, page=4, per_page=3)
    assert ids == [6]
    assert (summary["from"], summary["to"], summary.last_page) == (10, 12, 3)


def test_page_beyond_end_is_empty_with_summary(seed):
    ids, summary = _request(seed, False, page=9, per_page=5)
    assert ids == []
    assert summary.total == 10 and summary["from"] is None and summary["to"] is None


def test_reversed_range_matches_nothing(seed):
    ids, summary = _request(seed, False, start="2020-02-01", end="2020-01-01")
    assert ids == [] and summary.total == 0 and summary.last_page == 0


@pytest.mark.parametrize("page, per_page", [(0, 5), (1, 0)])
def test_bad_paging_arguments(seed, page, per_page):
    with pytest.raises(ValueError):
        paging.dashboard_request(seed, page=page, per_page=per_page)


def test_json_page_keeps_zeros_by_default(seed, spark):
    import json
    doc = json.loads(paging.page_json(seed, 1, 5).collect()[0].page)
    assert doc["total"] == 10 and doc["last_page"] == 2 and doc["to"] == 5
    assert [d["order_id"] for d in doc["data"]] == REPORT_ORDER[:5]
    assert all("customer_id" in d for d in doc["data"])


def test_json_page_compat_drops_empty_fields(seed):
    import json
    doc = json.loads(paging.page_json(seed, 1, 5, compat=True).collect()[0].page)
    assert doc["last_page"] == 2
    assert all(d["ID"] == "" and "order_id" not in d and "CustomerID" in d for d in doc["data"])
    assert all("secret" not in json.dumps(d) for d in doc["data"])


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_session_zone_changes_nothing(spark, seed, zone):
    before = sorted(map(repr, report.order_report(seed).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = sorted(map(repr, report.order_report(seed).collect()))
        rows, _ = paging.dashboard_request(seed, start="2020-01-03", end="2020-01-03")
        assert sorted(r.order_id for r in rows.collect()) == [1, 5, 6, 10]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert before == after


def test_json_answers_a_search(seed):
    import json
    doc = json.loads(paging.page_json(seed, 1, 5, text="001").collect()[0].page)
    assert doc["total"] == 2 and doc["to"] == 2 and [d["order_id"] for d in doc["data"]] == [1, 6]
    coded = json.loads(paging.page_json(seed, 1, 5, compat=True, text="001").collect()[0].page)
    assert coded["to"] == 5 and "last_page" not in coded and len(coded["data"]) == 2
