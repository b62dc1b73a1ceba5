"""Pages and searches from stored layouts against the plain ones, and how much they read."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from orderdesk.operators import ranking
from orderdesk.operators.filters import product_search
from orderdesk.operators.orders import valid_orders
from orderdesk.plans import page_store, search_index
from orderdesk.plans.nightly import published_folder
from orderdesk.plans.paging import newest_first
from orderdesk.plans.report import order_page
from orderdesk.schemas import ORDER_ITEMS, PURCHASE_ORDERS
from orderdesk.sources.tables import OrderTables


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return OrderTables.read(spark, odd_folder)


@pytest.fixture(scope="module")
def pages(spark, odd, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("pages"))
    page_store.store_pages(spark, odd, target)
    return target


@pytest.fixture(scope="module")
def index(spark, odd, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("index"))
    search_index.store_search_index(spark, odd, target, block_rows=200)
    return target


def test_every_stored_page_is_its_part_of_the_ranking(spark, odd, pages):
    ranked = [(r.position, r.order_id) for r in newest_first(odd).orderBy("position").collect()]
    size = 97
    count = page_store.stored_page_count(spark, pages, size)
    assert count == -(-len(ranked) // size)
    for page in {1, 2, count // 2, count}:
        got = sorted((r.position, r.id) for r in page_store.stored_slice(spark, pages, page, size).collect())
        assert got == ranked[(page - 1) * size:page * size]
    assert page_store.stored_slice(spark, pages, count + 1, size).count() == 0


def spoil(folder, keep):
    """Makes every data file below ``folder`` unreadable, for the test only, but those in the folders ``keep``."""
    for file in folder.glob("*/*.parquet"):
        if file.parent.name not in keep:
            file.write_bytes(b"not a table")


def test_the_last_page_opens_only_its_own_months(spark, odd, tmp_path, monkeypatch):
    page_store.store_pages(spark, odd, str(tmp_path))
    count = page_store.stored_page_count(spark, str(tmp_path))
    want = page_store.stored_slice(spark, str(tmp_path), count).collect()
    spoil(Path(published_folder(spark, str(tmp_path))) / "orders", {f"month={r.created_at:%Y-%m}" for r in want})
    monkeypatch.setattr(ranking, "TOP_K_DEPTH", 100)
    monkeypatch.setattr(ranking, "global_rank", lambda *_: pytest.fail("ranked the table"))
    assert want and page_store.stored_slice(spark, str(tmp_path), count).collect() == want
    with pytest.raises(Exception, match="parquet|Parquet"):
        page_store.stored_slice(spark, str(tmp_path), count // 2).collect()


def test_a_stored_page_shows_what_the_report_page_shows(spark, odd, pages):
    assert page_store.stored_page(spark, odd, pages, 3).collect() == order_page(odd, 3).collect()


def test_orders_of_one_second_fill_pages_by_id(spark, odd, tmp_path):
    # Invented orders: many share a second across a page's edge.
    rows = [(i, "2020-02-29T23:59:59Z" if i < 8 else "2020-03-01T00:00:00Z", "n", "c") for i in range(12)] + [(3, "2020-02-29T23:59:59Z", "n", "c")]
    tables = replace(odd, purchase_orders=spark.createDataFrame(rows, PURCHASE_ORDERS))
    page_store.store_pages(spark, tables, str(tmp_path))
    got = [[r.id for r in page_store.stored_slice(spark, str(tmp_path), p).orderBy("position").collect()] for p in (1, 2, 3, 4)]
    assert got == [[8, 9, 10, 11, 0], [1, 2, 3, 4, 5], [6, 7], []]


@pytest.mark.parametrize("text", ["bubble wrap", "BUBBLE", "po #00", "k\\o", "%", "wrap ", "é", "no such text", "", None])
def test_indexed_search_finds_the_same_orders(spark, odd, index, text):
    want = product_search(valid_orders(odd.purchase_orders), odd.order_items, text).select("id", "created_at", "order_name", "matched_by")
    assert Counter(map(tuple, search_index.indexed_search(spark, index, text).collect())) == Counter(map(tuple, want.collect()))


def test_a_search_opens_less_than_half_of_the_texts(spark, odd, tmp_path):
    search_index.store_search_index(spark, odd, str(tmp_path), block_rows=200)
    want = Counter(map(tuple, search_index.indexed_search(spark, str(tmp_path), "bubble wrap").collect()))
    every, some = (search_index.candidate_texts(spark, str(tmp_path), text) for text in ("", "bubble wrap"))
    assert 0 < some.count() < every.count() / 2
    blocks = {f"block={r.block}" for r in some.select("block").distinct().collect()}
    spoil(Path(published_folder(spark, str(tmp_path))) / "texts", blocks)
    assert Counter(map(tuple, search_index.indexed_search(spark, str(tmp_path), "bubble wrap").collect())) == want
    assert search_index.indexed_search(spark, str(tmp_path), "no such text").count() == 0


def test_many_blocks_are_joined_with_the_same_result(spark, index, monkeypatch):
    listed = Counter(map(tuple, search_index.indexed_search(spark, index, "tape").collect()))
    monkeypatch.setattr(search_index, "LISTED_BLOCKS", 0)
    assert Counter(map(tuple, search_index.indexed_search(spark, index, "tape").collect())) == listed


def test_empty_tables(spark, odd, tmp_path):
    empty = replace(odd, purchase_orders=spark.createDataFrame([], PURCHASE_ORDERS), order_items=spark.createDataFrame([], ORDER_ITEMS))
    assert page_store.last_order_page(spark, empty, str(tmp_path / "pages")).count() == 0
    search_index.store_search_index(spark, empty, str(tmp_path / "index"))
    assert search_index.indexed_search(spark, str(tmp_path / "index"), "tape").count() == 0
