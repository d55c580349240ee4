"""Task-local stock allocation for a single bounded lane of demands.

This module is serialized to executors by value, so it imports nothing from the package.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappush, heapreplace
from itertools import chain, groupby

import pyarrow as pa

_STOCK_ARROW_TYPES = {"ids": pa.list_(pa.int64()), "levels": pa.list_(pa.int32())}
_PRUNED_STOCK_SCHEMA = pa.schema({"sku": pa.string()} | _STOCK_ARROW_TYPES)
_OPENING_STOCK_SCHEMA = pa.schema(_STOCK_ARROW_TYPES | {"available": pa.int64()})


class StockSegmentTree:
    """Max segment tree for first-fit lookups over one SKU's non-empty stock rows, in id order."""

    def __init__(self, ids=(), levels=(), available=0):
        self.ids = ids
        self.available = available
        self._leaves = 1 << max(len(ids) - 1, 0).bit_length()
        self._peaks = (
            [0] * self._leaves + list(levels) + [0] * (self._leaves - len(ids))
        )
        for node in range(self._leaves - 1, 0, -1):
            self._peaks[node] = max(self._peaks[2 * node], self._peaks[2 * node + 1])

    def level(self, index: int) -> int:
        return self._peaks[self._leaves + index]

    def levels(self) -> list[int]:
        return self._peaks[self._leaves : self._leaves + len(self.ids)]

    def first_fit(self, quantity: int) -> int | None:
        """Return the index of the first row with at least `quantity` units.

        Returns None if there is no such row or `quantity` exceeds the total available.
        """
        if quantity > self.available or quantity > self._peaks[1]:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._peaks[2 * node] < quantity)
        return node - self._leaves

    def take(self, index: int, quantity: int) -> None:
        self.available -= quantity
        node = self._leaves + index
        self._peaks[node] -= quantity
        while node := node // 2:
            self._peaks[node] = max(self._peaks[2 * node], self._peaks[2 * node + 1])


def _iter_rows(table: pa.Table, *columns: str):
    return zip(*[table[name].to_pylist() for name in columns])


def prune_stock_rows(
    rows: Iterable[tuple[int, int]], demands: int, largest: int
) -> dict[str, list[int]]:
    """Return the `ids` and `levels`, in id order, of the stock rows that first-fit could select.

    `demands` is the number of demands and `largest` their maximum quantity. A row is pruned if
    `demands` earlier rows can each satisfy any demand it can, as one of them is always untouched.
    """
    candidates = {"ids": [], "levels": []}
    min_heap = []
    for stock_id, level in rows:
        capacity = min(level, largest)
        is_heap_full = len(min_heap) == demands
        if capacity > (min_heap[0] if is_heap_full else 0):
            (heapreplace if is_heap_full else heappush)(min_heap, capacity)
            candidates["ids"].append(stock_id)
            candidates["levels"].append(level)
        elif is_heap_full and min_heap[0] == largest:
            break
    return candidates


def thin_stock(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pruned stock rows of each SKU. Input must be sorted by SKU and id."""
    columns = ("sku", "demands", "largest", "id", "quantity")
    rows = chain.from_iterable(_iter_rows(batch, *columns) for batch in batches)
    for (sku, *demand_stats), sku_rows in groupby(rows, key=lambda row: row[:3]):
        candidates = prune_stock_rows((row[3:] for row in sku_rows), *demand_stats)
        yield pa.RecordBatch.from_pylist(
            [{"sku": sku} | candidates], _PRUNED_STOCK_SCHEMA
        )


def serve_lane(demands: pa.Table, openings: pa.Table) -> pa.Table:
    """Allocate stock to a lane's demands in order, adding `available`, `stock_id` and `undone`.

    An `atomic` sale is rolled back and marked `undone` if it is `blocked` or stock is insufficient.
    """
    trees_by_sku = defaultdict(StockSegmentTree)
    for sku, *opening_stock in _iter_rows(
        openings, "sku", "ids", "levels", "available"
    ):
        trees_by_sku[sku] = StockSegmentTree(*opening_stock)
    demands = demands.sort_by([("seq", "ascending"), ("item_no", "ascending")])
    demand_rows = _iter_rows(demands, "seq", "atomic", "blocked", "sku", "requested")
    available, stock_ids, rolled_back = [], [], []
    for (_, is_atomic, is_rejected), items in groupby(
        demand_rows, key=lambda demand: demand[:3]
    ):
        allocations = []
        for *_, sku, quantity in items:
            tree = trees_by_sku[sku]
            index = tree.first_fit(quantity)
            available.append(tree.available)
            stock_ids.append(None if index is None else tree.ids[index])
            is_rejected = is_rejected or quantity > tree.available
            if index is not None:
                tree.take(index, quantity)
                allocations.append((tree, index, quantity))
        if is_atomic and is_rejected:
            for tree, index, quantity in allocations:
                tree.take(index, -quantity)
        rolled_back += [is_atomic and is_rejected] * (len(available) - len(rolled_back))
    return (
        demands.append_column("available", pa.array(available, pa.int64()))
        .append_column("stock_id", pa.array(stock_ids, pa.int64()))
        .append_column("undone", pa.array(rolled_back, pa.bool_()))
    )


def _allocate_in_bulk(tree: StockSegmentTree, wanted: list[dict]) -> None:
    """Allocate aggregated demands, largest first. Exact unless a stock row is depleted midway."""
    for size_class in reversed(wanted):
        min_quantity = size_class["smallest"]
        remaining = size_class["units"]
        while remaining and (index := tree.first_fit(min_quantity)) is not None:
            capacity = min(tree.level(index), tree.available)
            allocated = (
                remaining
                if remaining <= capacity
                else capacity - capacity % min_quantity
            )
            tree.take(index, allocated)
            remaining -= allocated


def forecast_openings(slices: pa.Table, stock: pa.Table) -> pa.Table:
    """Estimate the pruned opening stock of each slice from one SKU's slice summaries.

    If a slice's opening stock and demand match its last run, its previous allocations are replayed.
    """
    slices = slices.sort_by("slice")
    tree = StockSegmentTree(*next(_iter_rows(stock, "ids", "levels", "available")))
    index_by_id = {stock_id: index for index, stock_id in enumerate(tree.ids)}
    summaries = (slices.slice(n, 1).to_pylist()[0] for n in range(len(slices)))
    openings = []
    for rolled_back_sale, group in groupby(
        summaries, key=lambda summary: summary["undone_sale"]
    ):
        snapshot = None if rolled_back_sale is None else (tree.levels(), tree.available)
        for summary in group:
            rows = zip(tree.ids, map(tree.level, range(len(tree.ids))))
            opening_stock = prune_stock_rows(
                rows, summary["demands"], summary["largest"]
            )
            openings.append(opening_stock | {"available": tree.available})
            if summary.get("last") == openings[-1] | {"wanted": summary["wanted"]}:
                for allocation in summary["taken"] or []:
                    tree.take(index_by_id[allocation["stock_id"]], allocation["units"])
            else:
                _allocate_in_bulk(tree, summary["wanted"])
        if snapshot is not None:
            tree = StockSegmentTree(tree.ids, *snapshot)
    slice_metadata = slices.select(["lane", "sku", "slice", "wanted"])
    openings_table = pa.Table.from_pylist(openings, _OPENING_STOCK_SCHEMA)
    return pa.table(
        slice_metadata.columns + openings_table.columns,
        slice_metadata.column_names + _OPENING_STOCK_SCHEMA.names,
    )
