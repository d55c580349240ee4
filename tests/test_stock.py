"""Test stock allocation against a sequential reference with multiple lanes, slices and passes."""

import random
from collections import Counter
from itertools import groupby

from tests.support import create_df, table, collect_sorted_tuples
from tillbook.operators import stock
from tillbook.operators.lanes import LaneAllocator, is_short
from tillbook.operators.shelves import StockSegmentTree, prune_stock_rows

DEMANDS_SCHEMA = "seq long, item_no int, sku string, requested int"


def allocate_sequentially(
    demands: list, stock_rows: list, whole_sales: bool
) -> tuple[list, list]:
    """Return sales with insufficient stock, and each demand's available quantity and stock ID."""
    levels = {
        stock_id: quantity or 0 for stock_id, _, _, quantity in sorted(stock_rows)
    }
    sku_by_stock_id = {stock_id: sku for stock_id, sku, _, _ in stock_rows}
    short_sales, allocations = [], []
    for seq, items in groupby(sorted(demands), key=lambda demand: demand[0]):
        levels_before_sale = dict(levels)
        for _, item_no, sku, quantity in items:
            stock_ids = [
                stock_id for stock_id in levels if sku_by_stock_id[stock_id] == sku
            ]
            available = sum(levels[stock_id] for stock_id in stock_ids)
            source_id = next(
                (n for n in stock_ids if min(levels[n], available) >= quantity), None
            )
            allocations.append((seq, item_no, available, source_id))
            if source_id is not None:
                levels[source_id] -= quantity
            elif quantity > available and (seq,) not in short_sales:
                short_sales.append((seq,))
        if whole_sales and (seq,) in short_sales:
            levels = levels_before_sale
    return short_sales, allocations


def check(spark, demands: list, stock_rows: list, whole_sales: bool):
    inputs = create_df(spark, DEMANDS_SCHEMA, demands), table(
        spark, "shop_product_supplier", stock_rows
    )
    short_sales, allocations = allocate_sequentially(demands, stock_rows, whole_sales)
    if whole_sales:
        settlement = stock.settle_in_order(*inputs)
        assert collect_sorted_tuples(settlement.short) == short_sales
        actual = collect_sorted_tuples(
            settlement.take_stock(), "seq", "item_no", "available", "stock_id"
        )
        assert actual == [
            demand for demand in allocations if demand[:1] not in short_sales
        ]
    else:
        assert (
            collect_sorted_tuples(
                stock.allocate(*inputs), "seq", "item_no", "available", "stock_id"
            )
            == allocations
        )


def test_segment_tree_finds_first_row_with_enough_stock():
    rng = random.Random(1)
    for size in range(20):
        levels = [rng.randint(1, 9) for _ in range(size)]
        tree = StockSegmentTree(range(size), levels, sum(levels))
        for quantity in rng.choices(range(1, 8), k=40):
            row = next((n for n, level in enumerate(levels) if level >= quantity), None)
            assert tree.first_fit(quantity) == row
            if row is not None:
                tree.take(row, quantity)
                levels[row] -= quantity
        assert tree.levels() == levels


def test_unfulfilled_demand_does_not_consume_stock(spark):
    demands_df = create_df(
        spark, DEMANDS_SCHEMA, [(seq, 1, "K", n) for seq, n in enumerate([4, 3, 3, 2])]
    )
    stock_df = table(spark, "shop_product_supplier", [(1, "K", 1, 2), (2, "K", 2, 3)])
    assert collect_sorted_tuples(
        stock.allocate(demands_df, stock_df), "seq", "available", "outcome", "stock_id"
    ) == [
        (0, 5, "unallocated", None),
        (1, 5, "allocated", 2),
        (2, 2, "rejected", None),
        (3, 2, "allocated", 1),
    ]


def test_hot_sku_sells_out_mid_batch(cramped):
    rng = random.Random(4)
    demands = [
        (seq, item_no, rng.choice("HHHabcde"), rng.choice([1, 2, 2, 3, 7]))
        for seq in range(150)
        for item_no in range(1, rng.randint(2, 4))
    ]
    stock_rows = [(1, "H", 1, 31), (2, "H", 1, -4), (3, "H", 1, 120), (4, "H", 1, None)]
    stock_rows += [(10 + n, sku, 1, 60) for n, sku in enumerate("abcd")]
    check(cramped, demands, stock_rows, whole_sales=True)


def test_sales_larger_than_a_lane_are_allocated_atomically(cramped):
    sale_sizes = {1: 3, 2: 120, 3: 2, 4: 70, 5: 80, 6: 20, 7: 15}
    demands = [
        (seq, n, "H", 1) for seq, size in sale_sizes.items() for n in range(1, size + 1)
    ]
    check(
        cramped,
        [*demands, (4, 71, "absent", 1)],
        [(1, "H", 1, 40), (2, "H", 1, 60)],
        True,
    )


def test_rejected_sales_release_allocations_of_well_stocked_hot_sku(cramped):
    sale_sizes = [1, 2, 40, 3, 1, 25] + [1, 2] * 20
    demands = [
        (seq, n, "H", 1 + seq % 3)
        for seq, size in enumerate(sale_sizes)
        for n in range(size)
    ]
    demands += [(seq, 99, "rare", 1) for seq in range(0, len(sale_sizes), 2)]
    stock_rows = [(1, "H", 1, 50), (2, "H", 1, 7), (3, "H", 1, 900), (4, "rare", 1, 1)]
    check(cramped, demands, stock_rows, whole_sales=True)


def test_allocates_sku_with_many_stock_rows(cramped):
    rng = random.Random(6)
    stock_rows = [
        (n, "deep", 1, rng.choice([-1, 0, 1, 1, 1, 2, 2, 3, 9])) for n in range(400)
    ]
    demands = [(seq, 1, "deep", rng.choice([1, 3, 6, 10])) for seq in range(14)]
    check(cramped, demands, stock_rows, whole_sales=False)


def test_bulk_drop_can_reject_a_fulfillable_sale(spark):
    demands_df = create_df(
        spark, DEMANDS_SCHEMA, [(1, 1, "a", 1), (1, 2, "absent", 1), (2, 1, "a", 1)]
    )
    stock_df = table(spark, "shop_product_supplier", [(1, "a", 1, 1)])
    assert collect_sorted_tuples(stock.short_sales(demands_df, stock_df)) == [(1,)]
    assert collect_sorted_tuples(stock.find_dropped_sales(demands_df, stock_df)) == [
        (1, 1),
        (2, 1),
    ]


def create_lanes(
    spark, demands: list, stock_rows: list, whole_sales: bool
) -> LaneAllocator:
    inputs = create_df(spark, DEMANDS_SCHEMA, demands), table(
        spark, "shop_product_supplier", stock_rows
    )
    return LaneAllocator(*inputs, whole_sales)


def test_lanes_respect_size_limit_with_many_equally_hot_skus(cramped):
    demands = [(seq, 1, f"K{seq % 16}", 1 + seq % 3) for seq in range(16 * 40)]
    demands += [(1000 + seq, 1, f"rare{seq % 23}", 1) for seq in range(150)]
    stock_rows = [(n, f"K{n % 16}", 1, 30) for n in range(32)]
    allocations_df = create_lanes(
        cramped, demands, stock_rows, whole_sales=False
    ).serve()
    assert max(Counter(collect_sorted_tuples(allocations_df, "lane")).values()) == 16
    expected = allocate_sequentially(demands, stock_rows, whole_sales=False)[1]
    assert (
        collect_sorted_tuples(allocations_df, "seq", "item_no", "available", "stock_id")
        == expected
    )


def test_pruning_drops_most_stock_rows_without_changing_allocations():
    rng = random.Random(7)
    levels = [rng.randint(1, 1000) for _ in range(400_000)]
    pruned_stock = prune_stock_rows(enumerate(levels), demands=1000, largest=1000)
    assert len(pruned_stock["ids"]) < 10_000
    full_tree = StockSegmentTree(range(len(levels)), levels, sum(levels))
    pruned_tree = StockSegmentTree(
        pruned_stock["ids"], pruned_stock["levels"], sum(levels)
    )
    for quantity in rng.choices([1, 500, 990, 1000], k=1000):
        full_index = full_tree.first_fit(quantity)
        pruned_index = pruned_tree.first_fit(quantity)
        assert pruned_tree.ids[pruned_index] == full_index
        full_tree.take(full_index, quantity)
        pruned_tree.take(pruned_index, quantity)


def test_cascading_rejections_converge_quickly_and_skip_settled_lanes(cramped):
    chained = [
        (seq, 1 + step, f"K{seq + step}", 1) for seq in range(40) for step in (0, 1)
    ]
    # Add contention on K0 too, so that every lane boundary splits a rejected sale.
    chained.append((50, 1, "K0", 1))
    independent = [
        (100 + seq, 1 + step, f"L{step}", 1) for seq in range(5) for step in (0, 1)
    ]
    stock_rows = [(n, f"K{n}", 1, 1) for n in range(41)] + [
        (50, "L0", 1, 9),
        (51, "L1", 1, 2),
    ]
    allocations_df = create_lanes(
        cramped, chained + independent, stock_rows, whole_sales=True
    ).serve()
    short_sales = allocate_sequentially(
        chained + independent, stock_rows, whole_sales=True
    )[0]
    assert (
        collect_sorted_tuples(
            allocations_df.filter(is_short()).select("seq").distinct()
        )
        == short_sales
    )
    last_pass = dict(collect_sorted_tuples(allocations_df, "sku", "pass_no"))
    assert 1 < max(last_pass.values()) <= 7
    assert last_pass["L0"] == last_pass["L1"] == 1


def test_linked_skus_share_a_lane_and_independent_skus_run_in_parallel(spark):
    demands = [
        (seq, 1 + step, f"{seq % 8}/{step}", 1) for seq in range(32) for step in (0, 1)
    ]
    allocations_df = create_lanes(spark, demands, [], whole_sales=True).serve()
    assert len(set(collect_sorted_tuples(allocations_df, "seq", "lane"))) == 32
    assert Counter(collect_sorted_tuples(allocations_df, "pass_no", "lane")) == {
        (1, lane): 8 for lane in range(8)
    }
