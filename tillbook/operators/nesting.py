"""Convert between numbered item rows and nested documents.

A document is always exactly one row with one ordered array. Its items are sorted in slices and
collected into bounded parts, so even for a heavily skewed key only the final array is large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero
from tillbook.operators.ordering import SLICE_COLUMN, OrderedGroups
from tillbook.session import task_rows

DOCUMENT_BYTES_SETTING = "spark.tillbook.maxDocumentBytes"
# No Spark row can exceed 2 GiB.
DEFAULT_DOCUMENT_BYTES = 1 << 30


def collect_ordered_list(order_column: str, value: Column) -> Column:
    """Collect a bounded group's values sorted by `order_column`, skipping rows where it is null."""
    entry = F.when(
        F.col(order_column).isNotNull(), F.struct(order_column, value.alias("value"))
    )
    return F.sort_array(F.collect_list(entry))["value"]


def _enforce_size_limit(
    parts: DataFrame, key: str, name: str, strict: bool
) -> DataFrame:
    """Check the total JSON size of each key's parts, excluding the first, against the limit.

    If it is exceeded, fail with an error naming the key when `strict`, otherwise null the parts.
    """
    max_bytes = int(
        parts.sparkSession.conf.get(DOCUMENT_BYTES_SETTING, str(DEFAULT_DOCUMENT_BYTES))
    )
    extra_part_bytes = F.when(F.col("_offset") > 0, F.octet_length(F.to_json(name)))
    sized_parts = parts.withColumn(
        "_bytes", F.sum(extra_part_bytes).over(Window.partitionBy(key))
    )
    within_limit = or_zero("_bytes") <= max_bytes
    if not strict:
        return sized_parts.withColumn(name, F.when(within_limit, F.col(name)))
    error_message = (
        f"the document of %s is too large for one row: see {DOCUMENT_BYTES_SETTING}"
    )
    return sized_parts.filter(
        F.assert_true(within_limit, F.format_string(error_message, key)).isNull()
    )


def _union_items_and_headers(
    items: DataFrame, headers: DataFrame, key: str
) -> DataFrame:
    """Union the item rows with one row per header, packed into a `_header` struct."""
    header_structs = headers.select(key, F.struct("*").alias("_header"))
    return items.unionByName(header_structs, allowMissingColumns=True)


def _nest_under_headers(
    rows: DataFrame, keys: list[str], array_agg: Column, name: str
) -> DataFrame:
    header = F.first("_header", ignorenulls=True).alias("_header")
    documents = rows.groupBy(keys).agg(header, array_agg.alias(name))
    return documents.filter(F.col("_header").isNotNull()).select("_header.*", name)


def find_oversized_keys(items: DataFrame, key: str) -> DataFrame:
    """Return the keys with more items than fit in one part."""
    item_counts = items.groupBy(key).count()
    return item_counts.filter(F.col("count") > task_rows(items.sparkSession)).select(
        key
    )


def all_keys_fit_one_part(items: DataFrame, key: str) -> bool:
    """Return whether every key's items fit in one part."""
    return find_oversized_keys(items, key).isEmpty()


def nest_short(
    headers: DataFrame,
    items: DataFrame,
    key: str,
    order: Sequence[Column | str],
    item: Column,
    name: str,
    share: Column | None = None,
) -> DataFrame:
    """Nest items in one aggregation, without slicing. Matches `nest` if `all_keys_fit_one_part`.

    `share` is a partitioning expression derived from the key: documents with the same value end
    up in the same partition.
    """
    sortable_items = items.select(
        key, F.struct(*order).alias("_place"), item.alias("_item")
    )
    share = F.hash(key) if share is None else share
    rows = (
        _union_items_and_headers(sortable_items, headers, key)
        .withColumn("_share", share)
        .repartition("_share")
    )
    return _nest_under_headers(
        rows, ["_share", key], collect_ordered_list("_place", F.col("_item")), name
    )


def nest(
    headers: DataFrame,
    items: DataFrame,
    key: str,
    order: Sequence[Column | str],
    item: Column,
    name: str,
    strict: bool = True,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add to each header an array column `name` of its items sorted by `order`, empty if none.

    Headers have null sort keys, so they sort first in their group, and one shuffle is enough unless
    a key had to be sliced. Items without a header are dropped. A document too large for one row
    raises an error, or gets a null array if `strict` is false. It is never split or truncated.

    Pass `outline` to sample slice boundaries from a cheaper DataFrame with roughly the same keys
    and order.
    """
    groups = OrderedGroups(items if outline is None else outline, key, order)
    rows = _union_items_and_headers(items, headers, key)
    is_item = F.col("_header").isNull()
    indexed = groups.look_back(rows, counts={"_before": is_item}, keep_slice=True)
    part_index = F.floor(F.col("_before") / task_rows(items.sparkSession))
    parts = (
        indexed.withColumn("_place", F.when(is_item, F.col("_before")))
        .groupBy(key, SLICE_COLUMN, part_index)
        .agg(
            F.first("_header", ignorenulls=True).alias("_header"),
            F.min("_before").alias("_offset"),
            collect_ordered_list("_place", item).alias(name),
        )
    )
    flattened = F.flatten(collect_ordered_list("_offset", F.col(name)))
    return _nest_under_headers(
        _enforce_size_limit(parts, key, name, strict), [key], flattened, name
    )


def unnest(documents: DataFrame, name: str, item: str = "item") -> DataFrame:
    """Explode the array `name` into one row per `item`, with a 1-based `<item>_no`.

    An empty array produces a single row numbered 0.
    """
    header_columns = documents.drop(name).columns
    exploded = documents.select(
        *header_columns, F.posexplode_outer(name).alias("n", item)
    )
    return exploded.select(
        *header_columns, or_zero(F.col("n") + 1).alias(f"{item}_no"), item
    )
