"""Market basket analysis: association rules for products bought in the same order."""

from math import ceil

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, with_columns, explode_variants, project
from starloom.operators.joins import skew_aware_join
from starloom.operators.numbering import add_sequential_id
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import Sales
from starloom.session import configured
from starloom.sources.scratch import stage

# Larger orders are split into blocks of roughly this many products; each pair of blocks is expanded separately.
PRODUCTS_PER_BLOCK = 128
# Target number of product pairs per task, for both pair generation and counting.
PAIRS_PER_TASK = 500_000

_PAIR_KEY = ["product_id", "partner_id"]


def mine_association_rules(sales: Sales, min_orders: int = 5) -> DataFrame:
    """Return rules in both directions, with confidence and lift, for product pairs in at least `min_orders` sold orders.

    Counts are exact. Any frequent pair must also occur outside the `min_orders - 1` largest orders,
    so those are never exploded into pairs: they only add to the counts of candidates from other orders.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    sold_lines = sales.rows("order_id", "product_id", "order_status").filter(IS_SOLD)
    basket_items = stage(
        sold_lines.select("order_id", "product_id").distinct(), "baskets"
    )
    orders = stage(
        aggregate(basket_items, ["order_id"], products="count(*)"), "basket_sizes"
    )
    largest_orders = orders.orderBy("products", "order_id", ascending=False).limit(
        min_orders - 1
    )
    products = aggregate(
        skew_aware_join(
            basket_items,
            project(largest_orders, "order_id", large_order="order_id"),
            "order_id",
        ),
        ["product_id"],
        orders="count(*)",
        large_orders="collect_list(large_order)",
    )
    products = stage(products.filter(f"orders >= {min_orders:d}"), "frequent_products")

    remaining_orders = orders.filter("products > 1").join(
        largest_orders, "order_id", "left_anti"
    )
    frequent_items = skew_aware_join(
        basket_items,
        project(products, "product_id", in_large="size(large_orders)"),
        "product_id",
        "inner",
    )
    pairs = _count_pairs(
        skew_aware_join(frequent_items, remaining_orders, "order_id", "inner")
    )
    pairs = pairs.filter(f"pair_orders + most_in_large >= {min_orders:d}")
    for side in ("product", "partner"):
        product_stats = project(
            products,
            **{f"{side}_id": "product_id", side: "struct(orders, large_orders)"},
        )
        pairs = skew_aware_join(pairs, product_stats, f"{side}_id", "inner")
    pairs = project(
        pairs,
        *_PAIR_KEY,
        pair_orders="pair_orders + size(array_intersect(product.large_orders, partner.large_orders))",
        product_orders="product.orders",
        partner_orders="partner.orders",
    )
    with configured(
        basket_items.sparkSession, _pair_partition_options(remaining_orders)
    ):
        pairs = stage(pairs.filter(f"pair_orders >= {min_orders:d}"), "frequent_pairs")
    return _rank_association_rules(pairs, orders.count())


def _pair_partition_options(orders: DataFrame) -> dict[str, str]:
    """Return options that size shuffle partitions by estimated pair count. AQE would use the pre-explode byte size."""
    (estimated_pairs,) = aggregate(
        orders, pairs="coalesce(sum(products * (products + 1) / 2), 0)"
    ).first()
    num_partitions = max(
        ceil(estimated_pairs / PAIRS_PER_TASK),
        orders.sparkSession.sparkContext.defaultParallelism,
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _count_pairs(held: DataFrame) -> DataFrame:
    """Count orders per product pair (lower id first), with an upper bound on its count in the largest orders.

    Bulk orders are split into block pairs to distribute the work across tasks.
    """
    num_blocks_expr = f"ceil(products / {PRODUCTS_PER_BLOCK})"
    block_expr = f"pmod(xxhash64(product_id), {num_blocks_expr})"
    item_expr = "struct(product_id, in_large)"
    replicated_items = project(
        held,
        "order_id",
        item=item_expr,
        block=block_expr,
        other=f"explode(sequence(0L, {num_blocks_expr} - 1))",
    )
    block_pairs = aggregate(
        with_columns(
            replicated_items, low="least(block, other)", high="greatest(block, other)"
        ),
        ["order_id", "low", "high"],
        ones="collect_list(item) FILTER (WHERE block = low)",
        others="collect_list(item) FILTER (WHERE block = high)",
    )
    item_pairs = project(
        project(block_pairs, "*", one="explode(ones)"), "*", other="explode(others)"
    )
    pairs = project(
        item_pairs.filter("low < high OR one.product_id < other.product_id"),
        product_id="least(one.product_id, other.product_id)",
        partner_id="greatest(one.product_id, other.product_id)",
        most_in_large="least(one.in_large, other.in_large)",
    )
    return aggregate(pairs, [*_PAIR_KEY, "most_in_large"], pair_orders="count(*)")


def _rank_association_rules(pairs: DataFrame, order_count: int) -> DataFrame:
    """Score and rank each product's rules. Distributed global numbering avoids sorting a hot product in one task."""
    columns = (*_PAIR_KEY, "product_orders", "partner_orders")
    swapped_columns = ("partner_id", "product_id", "partner_orders", "product_orders")
    rules = explode_variants(
        pairs,
        [dict(zip(columns, columns)), dict(zip(columns, swapped_columns))],
        ["pair_orders"],
    )
    rules = add_sequential_id(
        with_columns(rules, rarity="-pair_orders"),
        ["product_id", "rarity", "partner_id"],
        "rule_no",
    )
    return project(
        skew_aware_join(
            rules,
            aggregate(rules, ["product_id"], first_rule_no="min(rule_no)"),
            "product_id",
        ),
        *_PAIR_KEY,
        "int(rule_no - first_rule_no + 1) AS partner_no",
        *("pair_orders", "product_orders", "partner_orders"),
        confidence="pair_orders / product_orders",
        lift=f"double(pair_orders) * {order_count:d} / (double(product_orders) * partner_orders)",
    )
