"""Column expressions shared by the document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching Python's `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return a 128-bit hash of the text, used as a join key to avoid shuffling the text itself."""
    return F.substring(F.unhex(F.sha2(text_bytes(column), 256)), 1, 16)


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct("*")


def cast_to_original_type(original_df: DataFrame, column: str) -> Column:
    """Cast a column back to its original type. IDs pass through Python as nullable strings."""
    return F.col(column).cast(original_df.select(column).schema[0].dataType)


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False for null IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
