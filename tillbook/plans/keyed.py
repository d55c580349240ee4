"""Key-based lookups on large tables, so that a job's cost scales with its batch size.

Each shop table is bucketed by its lookup key. Lookups by a secondary key use a derived table: an
ordinary table that is published together with its sources. Jobs that modify a source update the
derived table to match. If a job does not, such as a full load, the derived table becomes stale and
is rebuilt by the next job that needs it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillbook.operators import histories
from tillbook.operators.joins import join_aggregated
from tillbook.operators.ordering import highest_id
from tillbook.schemas import SHOP_TABLES, primary_key
from tillbook.session import run_concurrently
from tillbook.shop import (
    CATEGORIES,
    CUSTOMERS,
    LINES,
    PRODUCTS,
    REFERENCING_COLUMNS,
    SALES,
    STOCK,
    SUPPLIERS,
    Shop,
)
from tillbook.sources.store import Draft, Snapshot

KEYS = {name: primary_key(name) for name in SHOP_TABLES} | {
    STOCK: "product_sku",
    LINES: "sale",
}


@dataclass(frozen=True)
class DerivedState:
    """Stored state that remains valid until one of its source tables is modified."""

    name: str
    sources: tuple[str, ...]

    def is_current(self, draft: Draft) -> bool:
        return draft.marks.get(f"basis of {self.name}") == draft.edits(*self.sources)

    def confirm(self, draft: Draft) -> None:
        draft.marks[f"basis of {self.name}"] = draft.edits(*self.sources)

    @contextmanager
    def kept(self, draft: Draft) -> Iterator[bool]:
        """Wrap source edits: yield whether the state is current and, if so, confirm it on exit."""
        was_current = self.is_current(draft)
        yield was_current
        if was_current:
            self.confirm(draft)


@dataclass(frozen=True)
class DerivedTable(DerivedState):
    """A derived table. Unless `is_summary`, its bucket count is based on its sources' size."""

    key: str
    build: Callable[[Shop], DataFrame]
    is_summary: bool = False


def _select_supplier_emails(shop: Shop) -> DataFrame:
    return shop.supplier.select("supplier_id", "supplier_email").dropna()


def _select_line_sales(shop: Shop) -> DataFrame:
    return shop.line.select("line_id", "sale")


def _define_count_table(name: str, source: str, key: str) -> DerivedTable:
    """Define a table of row counts by `key`. Each batch appends positive or negative deltas."""

    def build(shop: Shop) -> DataFrame:
        return shop[source].dropna(subset=key).groupBy(key).count()

    return DerivedTable(name, (source,), key, build, is_summary=True)


# All customers and their purchased lines, keyed by lowercase email.
ACCOUNTS = DerivedTable(
    "accounts_by_email", (CUSTOMERS,), "email_key", histories.accounts
)
PURCHASES = DerivedTable(
    "purchases_by_email", (CUSTOMERS, SALES, LINES), "email_key", histories.purchases
)
SUPPLIER_IDS = DerivedTable(
    "suppliers_by_email", (SUPPLIERS,), "supplier_email", _select_supplier_emails
)
# Reference counts that block the deletion of a customer or a product.
SALE_COUNTS = _define_count_table("sales_by_customer", SALES, "customer")
LINE_COUNTS = _define_count_table("lines_by_sku", LINES, "product_sku")
# The index to query instead of each source table when applying request logs.
INDEXES = {
    index.sources[0]: index
    for index in (ACCOUNTS, SUPPLIER_IDS, SALE_COUNTS, LINE_COUNTS)
}
# Lets a change locate its line by id, since lines are bucketed by sale.
LINE_SALES = DerivedTable("sales_by_line", (LINES,), "line_id", _select_line_sales)
# Derived tables that only need an append when rows are added to their source.
_ADDITIVE_TABLES = (*INDEXES.values(), LINE_SALES)

# Store metadata that caches `Shop.id_ceiling`. Values do not decrease when a row is deleted.
ID_HIGH_WATER_MARKS = {
    name: DerivedState(f"id ceiling of {name}", (name, *referencing_tables))
    for name, referencing_tables in REFERENCING_COLUMNS.items()
}
LINE_ID_HIGH_WATER_MARK = ID_HIGH_WATER_MARKS[LINES]

CATALOGUE_TABLES = (PRODUCTS, CATEGORIES, STOCK, SUPPLIERS)


def lay_out(draft: Draft, *layout: str | DerivedState) -> Snapshot:
    """Bucket the tables in `layout` and refresh its stale derived tables and high-water marks.

    Only a store's first job pays this cost, or one that finds a table stale or doubled in size.
    """
    shop, stale_marks = draft.write().shop, []
    for item in dict.fromkeys(layout):
        if isinstance(item, str):
            draft.key_by(item, KEYS[item])
        elif isinstance(item, DerivedTable):
            if not item.is_current(draft):
                item.confirm(draft.replace(item.name, item.build(shop)))
            draft.key_by(
                item.name, item.key, 0 if item.is_summary else draft.size(*item.sources)
            )
        elif not item.is_current(draft):
            stale_marks.append(item)
    scans = [partial(shop.id_ceiling, mark.sources[0]) for mark in stale_marks]
    for mark, max_id in zip(stale_marks, run_concurrently(draft.base.spark, *scans)):
        draft.marks[mark.name] = max_id
        mark.confirm(draft)
    return draft.write()


def _current(draft: Draft) -> set[DerivedState]:
    return {
        state
        for state in (*_ADDITIVE_TABLES, *ID_HIGH_WATER_MARKS.values())
        if state.is_current(draft)
    }


class KeyedShop(Shop):
    """A snapshot of a draft's shop tables, taken after `lay_out`.

    Also uses up-to-date indexes and high-water marks from earlier jobs, falling back to scans.
    """

    def __init__(self, draft: Draft, *layout: str | DerivedState):
        self._snapshot = lay_out(draft, *layout)
        self._current = _current(draft)
        super().__init__(self._snapshot.shop.__getitem__)

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        return self._snapshot.read(name, SHOP_TABLES.get(name), keys)

    def customers_near(self, email_keys: DataFrame) -> DataFrame:
        if ACCOUNTS in self._current:
            return self.near(ACCOUNTS.name, email_keys)
        return super().customers_near(email_keys)

    def suppliers_near(self, emails: DataFrame) -> DataFrame:
        if SUPPLIER_IDS in self._current:
            return self.near(SUPPLIER_IDS.name, emails)
        return super().suppliers_near(emails)

    def counts_near(self, name: str, keys: DataFrame) -> DataFrame:
        for count_table in self._current & {SALE_COUNTS, LINE_COUNTS}:
            if count_table.sources == (name,) and keys.columns == [count_table.key]:
                return self.near(count_table.name, keys)
        return super().counts_near(name, keys)

    def id_ceiling(self, name: str) -> int | None:
        if ID_HIGH_WATER_MARKS[name] in self._current:
            return self._snapshot.marks[ID_HIGH_WATER_MARKS[name].name]
        return super().id_ceiling(name)


@contextmanager
def growing(draft: Draft, added: dict[str, DataFrame]) -> Iterator[None]:
    """Keep indexes and high-water marks current while a block adds these rows to the shop tables.

    The block must not change the id, email or foreign keys of a stored row, and the caller must
    advance the high-water marks to cover all ids that the added rows contain or reference.
    """
    current_states = _current(draft)
    yield
    for index in _ADDITIVE_TABLES:
        if index.sources[0] in added and index in current_states:
            draft.append(index.name, index.build(Shop(added.__getitem__)))
    for state in current_states:
        state.confirm(draft)


def advance_id_high_water_marks(draft: Draft, added: dict[str, DataFrame]) -> None:
    """Advance each up-to-date high-water mark to cover the ids added to its table."""
    names = [
        name
        for name, mark in ID_HIGH_WATER_MARKS.items()
        if name in added and mark.is_current(draft)
    ]
    scans = [
        partial(highest_id, added[name].select(primary_key(name))) for name in names
    ]
    for name, max_id in zip(names, run_concurrently(draft.base.spark, *scans)):
        mark = ID_HIGH_WATER_MARKS[name].name
        draft.marks[mark] = max({draft.marks[mark], max_id} - {None}, default=None)


def stage_line_id_high_water_mark(draft: Draft, max_id: int) -> None:
    draft.marks[LINE_ID_HIGH_WATER_MARK.name] = max_id
    LINE_ID_HIGH_WATER_MARK.confirm(draft)


def stage_derived_upsert(
    draft: Draft,
    shop: Shop,
    table: DerivedTable,
    keys: DataFrame,
    old_ids: DataFrame,
    new_rows: DataFrame,
) -> None:
    """For these keys of a derived table, replace the rows matching `old_ids` with `new_rows`."""
    unchanged = join_aggregated(
        shop.rows_with(table.name, keys), old_ids, old_ids.columns[0], how="left_anti"
    )
    draft.upsert(table.name, unchanged.unionByName(new_rows), table.key, removed=keys)


def stage_stock(draft: Draft, rows: DataFrame) -> Draft:
    """Upsert stock quantities and values. `rows` must include all stock rows of each SKU in it."""
    with ID_HIGH_WATER_MARKS[STOCK].kept(draft), ID_HIGH_WATER_MARKS[SUPPLIERS].kept(
        draft
    ):
        return draft.upsert(STOCK, rows, KEYS[STOCK])
