"""Product pairs against brute force, with orders larger than a block. All orders are made up."""

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from orderdesk.plans import baskets
from orderdesk.schemas import ORDER_ITEMS, PURCHASE_ORDERS
from orderdesk.sources.tables import OrderTables


@pytest.mark.parametrize("first, block", [(3, 4), (100, 256)])
def test_pairs_equal_brute_force(spark, small_folder, monkeypatch, first, block):
    monkeypatch.setattr(baskets, "FIRST_PRODUCTS", first)
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", block)
    chance = random.Random(8)
    names = [f"Part {i}" for i in range(30)] + ["éclair", " part  3 ", None]
    lines = [(o, chance.choices(names, [1 / (i + 1) for i in range(len(names))])[0]) for o in range(60) for _ in range(chance.randrange(6))]
    lines += [(7, n) for n in names] + [(99, "Part 0"), (99, "Part 1"), (61, "Part 0"), (61, "Part 1")]
    orders = [(i, "2020-01-01T00:00:00Z" if i != 61 else "?", "n", "c") for i in range(62)]
    items = [(i, o, Decimal(1), 1, n) for i, (o, n) in enumerate(lines)]
    tables = replace(OrderTables.read(spark, small_folder), purchase_orders=spark.createDataFrame(orders, PURCHASE_ORDERS),
                     order_items=spark.createDataFrame(items, ORDER_ITEMS))
    held = defaultdict(set)
    for o, n in lines:
        if n is not None and o < 61:
            held[o].add(" ".join(n.split()).lower())
    single = Counter(p for products in held.values() for p in products)
    pairs = Counter(pair for products in held.values() for pair in itertools.combinations(sorted(products), 2))
    want = [(rank, a, b, n, single[a], single[b]) for rank, ((a, b), n) in enumerate(
        sorted(pairs.items(), key=lambda p: (-p[1], p[0]))[:100], 1)]
    assert sorted(tuple(r) for r in baskets.products_ordered_together(tables).collect()) == want


def test_few_pairs(spark, small_folder):
    none = OrderTables.read(spark, small_folder)
    assert baskets.products_ordered_together(replace(none, order_items=none.order_items.limit(0))).count() == 0
