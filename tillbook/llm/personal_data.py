"""Detect and redact personal data (PII): emails, addresses, phones, cards, accounts and secrets.

Each text is scanned independently (see `anchors`), so nothing is shuffled, staged or broadcast.
Four kinds are detected by format alone:

* `email`: a local part, an at-sign and at least two domain labels.
* `ip`: four dot-separated numbers, none above 255.
* `card`: 12 to 19 digits, optionally with single spaces or hyphens, that pass the Luhn check.
* `phone`: a plus sign and 9 to 15 digits, optionally with spaces, brackets, dots or hyphens.

The other `KINDS` require a scheme or a nearby context keyword, or have an even stricter format.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.anchors import KINDS, Scanner
from tillbook.llm.columns import text_bytes

STRUCTURED_KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = tuple(KINDS)


def _scan_text_column(
    kinds: Sequence[str], scan_fn: Callable[[Scanner, str], object], ddl: str
) -> Column:
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"kinds must be some of {ALL_KINDS}, not {kinds!r}")
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    @F.arrow_udf(ddl)
    def scan_texts(texts: pa.Array) -> pa.Array:
        scanner = Scanner(kinds)
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array([scan_fn(scanner, text) for text in decoded], result_type)

    return scan_texts(text_bytes())


def find_personal_data(docs: DataFrame, kinds: Sequence[str] = ALL_KINDS) -> DataFrame:
    """Return each document's PII `spans` as (`kind`, `start`, `end`).

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, with ties in
    `ALL_KINDS` order. A candidate that fails validation is discarded without retrying its
    substrings. Null and empty texts have no spans, texts are never truncated, duplicate rows are
    preserved, and empty input returns no rows.
    """
    spans = _scan_text_column(
        kinds, Scanner.spans, "array<struct<kind:string,start:long,end:long>>"
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as <EMAIL>.

    All rows and columns are preserved, and null texts stay null.
    """
    redacted = _scan_text_column(kinds, Scanner.redacted, "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
