"""Build audit entries for updates and deletions, and format JSON audit logs for display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_instant
from tillbook.functions.json_values import (
    as_string,
    json_type_of,
    get_field,
    to_json_text,
)
from tillbook.functions.text import join_matching_names, text_or_default
from tillbook.operators.entities import Entity
from tillbook.operators.ordering import number_rows
from tillbook.operators.validation import is_verb

DEFAULT_LIMIT = 100

# Display defaults for missing values.
SYSTEM_USER = "system"
UNKNOWN = "UNKNOWN"
NO_KEY = "N/A"
NO_CHANGES = "{}"
# Payloads treated as missing, as serialized by Spark.
_EMPTY_PAYLOADS = ("null", "false", "0", "0.0", "-0.0", '""')


def build_audit_entries(entity: Entity, steps: DataFrame) -> DataFrame:
    """Build one audit entry per matched update or deletion from steps with a `before` image.

    An update's payload contains the previous row and the fields set by the update. A deletion's
    payload is the deleted row.
    """
    before = F.col("before")
    is_update = is_verb("update")
    is_set_by_field = {field: F.col(field).isNotNull() for field in entity.patch_fields}
    update_payload = F.format_string(
        '{"before":%s,"after":%s}',
        to_json_text(before),
        F.to_json(F.struct(*is_set_by_field)),
    )
    return steps.filter(
        F.col("outcome").isin("updated", "unchanged", "deleted")
    ).select(
        "seq",
        F.col("verb").alias("audit_action"),
        F.lit(entity.name.capitalize()).alias("entity"),
        F.col("path_key").alias("entity_key"),
        text_or_default(F.col("performed_by"), SYSTEM_USER).alias("performed_by"),
        F.col("received_at").alias("created_at"),
        before[entity.key_column].alias("row_key"),
        before[entity.name_column].alias("row_name"),
        F.when(is_update, join_matching_names(is_set_by_field)).alias("fields_set"),
        F.when(is_update, update_payload)
        .otherwise(to_json_text(before))
        .alias("payload"),
    )


def format_for_display(documents: DataFrame) -> DataFrame:
    """Map parsed JSON audit entries to display columns, filling in defaults for missing values."""

    def get_string_field(name: str) -> Column:
        return as_string(get_field(F.col("document"), name))

    payload = get_field(F.col("document"), "payload")
    has_changes = ~F.to_json(payload).isin(*_EMPTY_PAYLOADS)
    return documents.select(
        "line_no",
        text_or_default(F.upper(get_string_field("action")), UNKNOWN).alias(
            "entry_type"
        ),
        text_or_default(get_string_field("entity"), UNKNOWN).alias("entity_type"),
        text_or_default(get_string_field("entity_key"), NO_KEY).alias("entity_id"),
        text_or_default(get_string_field("performed_by"), SYSTEM_USER).alias(
            "user_email"
        ),
        F.when(has_changes, F.to_json(payload)).otherwise(NO_CHANGES).alias("changes"),
        F.when(has_changes, json_type_of(payload))
        .otherwise("object")
        .alias("changes_kind"),
        iso_instant(get_string_field("created_at")).alias("created_at"),
    )


def get_latest_entries(
    entries: DataFrame, limit: int = DEFAULT_LIMIT, tie_breaker: str = "line_no"
) -> DataFrame:
    """Return the latest entries, ranked by `rank_no`. Each task keeps only its top `limit` rows."""
    newest_first = [F.desc_nulls_last("created_at"), F.desc(tie_breaker)]
    return number_rows(
        entries.orderBy(*newest_first).limit(limit), newest_first, "rank_no"
    )
