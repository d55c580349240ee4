"""Strict parsing of the ledger's CSV format.

Spark's CSV reader repairs stray quotes instead of reporting them, reads empty fields as null, and
validates only the columns that a query selects. Ingestion must not depend on that behavior, so
records are validated and split with regular expressions, one line at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import once
from tillbook.functions.text import trim_cell
from tillbook.schemas import LEDGER_FIELDS

HEADER_START = ("transaction_id", "date")

_FIELD_PATTERN = r'[ \t]*+(?:"(?:[^"]++|"")*+"[ \t]*+|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add `fields`: the raw values with padding and quotes, or null if the quoting is malformed."""
    line = F.col("line_text")
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
    )
    return lines_df.withColumn("fields", once(fields))


def _cell(index: int) -> Column:
    field = trim_cell(F.get("fields", index))
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _is_header() -> Column:
    return F.array(_cell(0), _cell(1)) == F.lit(list(HEADER_START))


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines into `line_no` and 14 string columns, skipping headers and blank lines.

    The `malformed` struct describes the parse error, and is null for well-formed records.
    """
    field_count = F.array_size("fields")
    expected_count = len(LEDGER_FIELDS)
    reason = (
        F.when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .otherwise("bad_quote")
    )
    error = F.struct(
        "file_name",
        reason.alias("reason"),
        field_count.alias("field_count"),
        "line_text",
    )
    is_well_formed = field_count.eqNullSafe(expected_count)
    return (
        _with_fields(lines_df)
        .filter(
            F.when(is_well_formed, ~_is_header()).otherwise(
                trim_cell(F.col("line_text")) != ""
            )
        )
        .select(
            "line_no",
            *[_cell(index).alias(name) for index, name in enumerate(LEDGER_FIELDS)],
            F.when(~is_well_formed, error).alias("malformed"),
        )
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("malformed").isNull()).drop("malformed")


def malformed(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("malformed").isNotNull()).select(
        "line_no", "malformed.*"
    )
