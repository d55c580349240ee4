"""Extract requests and their items from the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_VERBS = ("create", "update", "delete")

_ENVELOPE_COLUMNS = ("seq", "entity", "verb", "received_at", "performed_by", "path_key")
BODY_FIELDS = {
    "customer": (
        "customer_id",
        "customer_email",
        "customer_name",
        "customer_phone",
        "customer_address",
        "city",
    ),
    "product": ("sku", "product_name", "category_id", "unit_price"),
    "supplier": ("supplier_email", "supplier_name"),
    "sale": ("customer_email", "products"),
    "cart": ("customer_email", "sku", "quantity"),
    "history": (),
}


def get_entity_requests(request_log: DataFrame, entity: str, *verbs: str) -> DataFrame:
    """Filter requests by entity and verb, deduplicating redelivered records on `seq`."""
    filtered = request_log.filter(
        (F.col("entity") == entity) & F.col("verb").isin(*verbs)
    )
    return filtered.select(*_ENVELOPE_COLUMNS, *BODY_FIELDS[entity]).dropDuplicates(
        ["seq"]
    )


def explode_request_items(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per sale request item, with `seq`, 1-based `item_no`, `sku`, `requested`."""
    return requests.select("seq", *extra_columns, F.posexplode("products")).select(
        "seq",
        *extra_columns,
        (F.col("pos") + 1).alias("item_no"),
        "col.sku",
        F.col("col.quantity").alias("requested"),
    )


def get_item_skus(items: DataFrame) -> DataFrame:
    """Return the items' SKUs as lookup keys for the product and stock tables."""
    return items.select(F.col("sku").alias("product_sku"))


def extract_demands(requests: DataFrame) -> DataFrame:
    """Return items with a SKU and a positive quantity, including those of invalid requests."""
    return explode_request_items(requests).filter(
        F.col("sku").isNotNull() & (F.col("requested") > 0)
    )
