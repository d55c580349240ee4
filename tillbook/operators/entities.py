"""Entity definitions and CRUD rules for customers, products and suppliers."""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import empty_as_null
from tillbook.operators import validation
from tillbook.operators.joins import join_aggregated, union_all
from tillbook.operators.validation import is_valid, is_verb
from tillbook.schemas import columns_of, primary_key
from tillbook.shop import LINES, SALES, STOCK, Shop


class ChangeResult(NamedTuple):
    """The result of applying requests to one table.

    `steps` has one row per request, with its `errors` and `outcome`. `changed` holds the upserted
    rows, and `removed` the primary keys of deleted rows, if the operation supports deletes.
    """

    steps: DataFrame
    changed: DataFrame
    removed: DataFrame | None = None


class Entity(ABC):
    """A table whose rows are identified in requests by a natural key."""

    name: str
    table: str
    name_column: str
    # The natural key's name in the table and in a create request's body.
    key_column: str
    create_key: str
    # Maps each updatable request field to its table column.
    patch_fields: dict[str, str]
    # The outcome of a create whose key already exists.
    clash = "exists"
    # Foreign keys that block a delete, as count name -> (table, column).
    guards: dict[str, tuple[str, str]] = {}

    @property
    def columns(self) -> list[str]:
        return columns_of(self.table)

    @property
    def id_column(self) -> str:
        return primary_key(self.table)

    @property
    def has_generated_ids(self) -> bool:
        return self.id_column != self.key_column

    @abstractmethod
    def validate(self, requests: DataFrame, shop: Shop) -> DataFrame:
        """Add `errors` to the requests."""

    def match_key(self, raw_key: Column) -> Column:
        """Normalize a natural key for comparison."""
        return raw_key

    def holders_near(self, shop: Shop, keys: DataFrame) -> DataFrame:
        """Look up primary and natural keys of stored rows matching `keys`; may be a superset."""
        return shop.near(self.table, keys.toDF(self.key_column))

    def _holders(self, shop: Shop, keys: DataFrame) -> DataFrame:
        key = self.match_key(F.col(self.key_column))
        return self.holders_near(shop, keys).select(self.id_column, key.alias("key"))

    def stored_keys(self, shop: Shop, keys: DataFrame) -> DataFrame:
        """Return the given keys that exist in the table, possibly with other stored keys."""
        return self._holders(shop, keys).select("key").distinct()

    def ids_of(self, shop: Shop, keys: DataFrame) -> DataFrame:
        """Look up primary keys of stored rows matching the distinct `keys`; may be a superset."""
        if not self.has_generated_ids:
            return keys.toDF(self.id_column)
        return join_aggregated(
            self._holders(shop, keys), keys, "key", how="left_semi"
        ).drop("key")

    def usage(self, shop: Shop, ids: DataFrame) -> DataFrame:
        """Return the referenced primary keys in `ids`, with reference counts in struct `usage`."""
        foreign_keys, key = self.guards, self.id_column
        if not foreign_keys:
            return (
                ids.toDF(key)
                .withColumn("usage", F.struct(F.lit(0).alias("rows")))
                .limit(0)
            )
        reference_counts = union_all(
            shop.counts_near(table, ids.toDF(column))
            .toDF(key, "count")
            .withColumn("guard", F.lit(name))
            for name, (table, column) in foreign_keys.items()
        )
        count_exprs = [
            F.sum(F.when(F.col("guard") == name, F.col("count")).otherwise(0)).alias(
                name
            )
            for name in foreign_keys
        ]
        matched = join_aggregated(reference_counts, ids.toDF(key), key, how="left_semi")
        totals = matched.groupBy(key).agg(
            F.struct(*count_exprs).alias("usage"), F.sum("count").alias("n")
        )
        return totals.filter(F.col("n") > 0).drop("n")

    def new_values(self) -> dict[str, Column]:
        """Return the column values of the row that a create inserts, excluding any generated id."""
        column_by_field = {self.create_key: self.key_column} | self.patch_fields
        return {column: F.col(field) for field, column in column_by_field.items()}

    def keyed_requests(self, requests: DataFrame, shop: Shop) -> DataFrame:
        """Validate requests and add their target `key`, which is null for invalid requests."""
        raw_key = F.when(is_verb("create"), F.col(self.create_key)).otherwise(
            F.col("path_key")
        )
        key = F.when(is_valid(), self.match_key(raw_key))
        return self.validate(requests, shop).withColumn("key", key)

    def keyed_rows(self, shop: Shop, keys: DataFrame | None = None) -> DataFrame:
        """Return stored rows with their `key`. Given distinct `keys`, other rows may be pruned."""
        rows = (
            shop[self.table]
            if keys is None
            else shop.near(self.table, self.ids_of(shop, keys))
        )
        return rows.withColumn("key", self.match_key(F.col(self.key_column)))

    def update_outcome(self) -> Column:
        """Return a matched update's outcome: 'unchanged' if it sets no fields, else 'updated'."""
        has_values = F.greatest(
            *[F.col(field).isNotNull() for field in self.patch_fields]
        )
        return F.when(has_values, "updated").otherwise("unchanged")

    def row(self, values: dict[str, Column]) -> Column:
        """Build a table row as a struct."""
        return F.struct(*[values[column].alias(column) for column in self.columns])

    def patched(self, row: Column) -> Column:
        """Return the row struct updated with the request's non-null fields."""
        values = {column: row[column] for column in self.columns}
        for field, column in self.patch_fields.items():
            values[column] = F.coalesce(field, row[column])
        return self.row(values)


class CustomerEntity(Entity):
    name = "customer"
    table = "shop_customer"
    name_column = "customer_name"
    key_column = create_key = "customer_email"
    patch_fields = {
        "customer_name": "customer_name",
        "customer_phone": "customer_phone",
        "customer_address": "customer_address",
        "city": "city",
    }
    clash = "duplicate"
    guards = {"sale_count": (SALES, "customer")}

    def validate(self, requests: DataFrame, shop: Shop) -> DataFrame:
        return validation.validate_customers(requests.drop("customer_id"), shop.city)

    def match_key(self, raw_key: Column) -> Column:
        return F.lower(raw_key)

    def holders_near(self, shop: Shop, keys: DataFrame) -> DataFrame:
        return shop.customers_near(keys.toDF("email_key"))

    def new_values(self) -> dict[str, Column]:
        return super().new_values() | {
            "customer_phone": empty_as_null(F.col("customer_phone")),
            "customer_address": empty_as_null(F.col("customer_address")),
            "city": F.when(F.col("city") != 0, F.col("city")),
        }


class ProductEntity(Entity):
    name = "product"
    table = "shop_product"
    name_column = "product_name"
    key_column = "product_sku"
    create_key = "sku"
    patch_fields = {
        "product_name": "product_name",
        "category_id": "product_category",
        "unit_price": "unit_price",
    }
    guards = {
        "line_count": (LINES, "product_sku"),
        "stock_rows": (STOCK, "product_sku"),
    }

    def validate(self, requests: DataFrame, shop: Shop) -> DataFrame:
        return validation.validate_products(requests, shop.category)


class SupplierEntity(Entity):
    name = "supplier"
    table = "shop_supplier"
    name_column = "supplier_name"
    key_column = create_key = "supplier_email"
    patch_fields = {
        "supplier_email": "supplier_email",
        "supplier_name": "supplier_name",
    }

    def validate(self, requests: DataFrame, shop: Shop) -> DataFrame:
        return validation.validate_suppliers(requests)

    def holders_near(self, shop: Shop, keys: DataFrame) -> DataFrame:
        return shop.suppliers_near(keys.toDF("supplier_email"))


CUSTOMER = CustomerEntity()
PRODUCT = ProductEntity()
SUPPLIER = SupplierEntity()
