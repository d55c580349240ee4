"""Detect and collapse periodic runs in text, such as repetition loops in generated output.

A run is a maximal periodic sequence of words that spans its smallest period at least twice. Periods
of any length are detected (see `run_search`). Runs never cross document boundaries, so nothing is
shuffled, staged or broadcast.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.columns import text_bytes
from tillbook.llm.run_search import Run, find_runs
from tillbook.llm.tasks import batch_texts_by_size

MIN_RUN_WORDS = 12

_BLOCK_BYTES = 1 << 18
_RESULT_SCHEMA = (
    "struct<runs:array<struct<start:long,length:long,period:long>>,kept:binary>"
)


def _collapse_runs(words: list[bytes], runs: Sequence[Run]) -> Iterator[bytes]:
    cursor = 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        yield from words[cursor:start]
        cursor = max(cursor, end)
    yield from words[cursor:]


def _detect_runs(min_words: int) -> Column:
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_and_collapse_runs(texts: pa.Array) -> pa.Array:
        results = []
        for block in batch_texts_by_size(texts, _BLOCK_BYTES):
            tokenized = [text.split() for text in block]
            for words, runs in zip(tokenized, find_runs(tokenized, min_words)):
                results.append(
                    (runs, b" ".join(_collapse_runs(words, runs) if runs else words))
                )
        return pa.array(results, result_type)

    return find_and_collapse_runs(text_bytes())


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return each document's `runs` of at least `min_words` words and its `collapsed` text.

    Each run has a 0-based `start`, a `length` and a `period`, all in words. Runs are sorted by
    start, then period, and may overlap or nest. `collapsed` drops the words after each run's first
    period and joins the remaining words with single spaces.

    Null and empty texts have no runs and collapse to an empty string. Texts are never truncated,
    duplicate rows are preserved, and empty input returns no rows.
    """
    results = docs.select("doc_id", _detect_runs(min_words).alias("found"))
    collapsed = F.col("found.kept").cast("string")
    return results.select("doc_id", "found.runs", collapsed.alias("collapsed"))


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Collapse runs in `text`, keeping all rows and columns. Texts without runs are unchanged."""
    result = _detect_runs(min_words)
    collapsed = F.when(F.size(result["runs"]) > 0, result["kept"].cast("string"))
    return docs.withColumn("text", F.coalesce(collapsed, "text"))


def longest_run(runs: Column) -> Column:
    """Return a document's longest run (the first on a tie), or null if it has none."""
    return F.get(
        runs, (F.array_position(runs["length"], F.array_max(runs["length"])) - 1)
    )
