"""Unified access to the eight shop tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregated
from tillbook.operators.ordering import highest_id
from tillbook.schemas import primary_key

CITIES = "shop_city"
CATEGORIES = "shop_category"
SUPPLIERS = "shop_supplier"
PRODUCTS = "shop_product"
STOCK = "shop_product_supplier"
CUSTOMERS = "shop_customer"
SALES = "shop_sale"
LINES = "shop_sale_product"

# Maps each table with a surrogate key to the foreign keys that reference it, as {table: column}.
REFERENCING_COLUMNS: dict[str, dict[str, str]] = {
    CITIES: {CUSTOMERS: "city"},
    CATEGORIES: {PRODUCTS: "product_category"},
    SUPPLIERS: {STOCK: "supplier_id"},
    CUSTOMERS: {SALES: "customer"},
    STOCK: {},
    LINES: {},
}

# Foreign keys at or above this value are sentinels for "unknown". Generated ids never reach them.
_PLACEHOLDER_IDS = 2**63 - 2**40


def get_referenced_ids(child_df: DataFrame, column: str) -> DataFrame:
    """Return the foreign key values that a newly generated id could collide with."""
    return child_df.select(column).filter(F.col(column) < _PLACEHOLDER_IDS)


def _table_property(name: str) -> property:
    return property(lambda shop: shop[name], doc=f"The `{name}` table.")


class Shop:
    """Storage-independent access to the shop tables, loaded lazily by name with `load_table`.

    Operators pass the keys they need so that a bucketed implementation can prune buckets. This
    base class does no pruning.
    """

    city = _table_property(CITIES)
    category = _table_property(CATEGORIES)
    supplier = _table_property(SUPPLIERS)
    product = _table_property(PRODUCTS)
    stock = _table_property(STOCK)
    customer = _table_property(CUSTOMERS)
    sale = _table_property(SALES)
    line = _table_property(LINES)

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._read = load_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def replacing(self, **tables: DataFrame) -> "Shop":
        """Return a shop with the given tables overridden, e.g. `shop_sale=recent_sales`."""
        return Shop(lambda name: tables[name] if name in tables else self[name])

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the table's rows matching the single-column DataFrame `keys`."""
        return self[name]

    def rows_with(self, name: str, keys: DataFrame) -> DataFrame:
        """Like `near`, but return only the rows matching `keys`."""
        return join_aggregated(
            self.near(name, keys), keys.distinct(), *keys.columns, how="left_semi"
        )

    def customers_near(self, email_keys: DataFrame) -> DataFrame:
        """Return id, email and name for a superset of the customers with these lowercase emails."""
        return self.customer

    def suppliers_near(self, emails: DataFrame) -> DataFrame:
        """Return id and email for a superset of the suppliers matching on `supplier_email`."""
        return self.supplier

    def counts_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Return partial counts by key. For each of `keys`, `count` sums to its row count."""
        return self.near(name, keys).select(*keys.columns, F.lit(1).alias("count"))

    def id_ceiling(self, name: str) -> int | None:
        """Return an upper bound on the table's ids and foreign keys to it, or None if none exist.

        New ids start above this bound, so they never match an orphaned foreign key.
        """
        references = [
            get_referenced_ids(self[table], column)
            for table, column in REFERENCING_COLUMNS[name].items()
        ]
        return highest_id(self[name].select(primary_key(name)), *references)

    def line_id_ceiling(self) -> int:
        """Return an upper bound on the sale line ids."""
        return self.id_ceiling(LINES) or 0
