"""Test market basket analysis against brute-force counts of the product pairs in each order."""

import random
from collections import Counter
from itertools import permutations

import pytest

from starloom.plans.shop import baskets, queries
from starloom.sources.scratch import stage
from tests.support import collect_multiset, count_shuffled_rows, write_tables


def write_orders(data_dir, orders, cancelled=()):
    lines = [
        (order, product)
        for order, products in enumerate(orders)
        for product in products
    ]
    headers = [
        dict(order_id=i, order_status="cancel" if i in cancelled else "done")
        for i in range(len(orders))
    ]
    return write_tables(
        data_dir,
        shop_products=[
            dict(product_id=product) for product in {product for _, product in lines}
        ],
        shop_orders=headers,
        shop_order_items=[
            dict(order_item_id=i, order_id=o, product_id=p)
            for i, (o, p) in enumerate(lines)
        ],
    )


def test_counts_single_product_orders_but_not_repeated_lines_or_cancelled_orders(
    spark, tmp_path
):
    data_dir = write_orders(
        tmp_path, [[1, 2, 2], [1, 2, 3], [1], [3], [1, 3]], cancelled=[4]
    )
    assert collect_multiset(
        queries.shop_bought_together(spark, data_dir, min_orders=2)
    ) == {
        (1, 2, 1, 2, 3, 2, 0.666666667, 1.333333333): 1,
        (2, 1, 1, 2, 2, 3, 1.0, 1.333333333): 1,
    }


@pytest.mark.parametrize("min_orders", [1, 4])
def test_bulk_orders_are_counted_exactly(spark, tmp_path, monkeypatch, min_orders):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_BLOCK", 4)
    rng = random.Random(3)
    orders = [
        rng.sample(range(40), size)
        for size in [40, 25, 25, 25, 25, 12] + [1, 2, 3, 5] * 10
    ]
    pair_counts = Counter(
        pair for products in orders for pair in permutations(products, 2)
    )
    expected, ranks = [], Counter()
    for (product, partner), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        if count >= min_orders:
            ranks[product] += 1
            expected.append((product, partner, ranks[product], count))
    result_df = queries.shop_bought_together(
        spark, write_orders(tmp_path, orders), min_orders
    )
    assert collect_multiset(
        result_df, "product_id", "partner_id", "partner_no", "pair_orders"
    ) == Counter(expected)


def test_task_count_scales_with_pairs_and_infrequent_pairs_are_not_joined(
    spark, tmp_path, monkeypatch, configure
):
    def stage_spy(df, label):
        if label == "frequent_pairs":
            metrics.update(
                tasks=df.rdd.getNumPartitions(),
                joined=count_shuffled_rows(df, "product"),
            )
        return stage(df, label)

    metrics = {}
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 100)
    monkeypatch.setattr(baskets, "stage", stage_spy)
    row_baskets = [range(i * 10, i * 10 + 10) for i in range(10)]
    column_baskets = [range(i, 100, 10) for i in range(10)]
    result_df = queries.shop_bought_together(
        spark,
        write_orders(tmp_path, [*row_baskets, *column_baskets, [0, 1]]),
        min_orders=2,
    )
    assert collect_multiset(result_df, "product_id", "partner_id", "pair_orders") == {
        (0, 1, 2): 1,
        (1, 0, 2): 1,
    }
    assert metrics == {
        "tasks": max(11, spark.sparkContext.defaultParallelism),
        "joined": 100 + 1,
    }
