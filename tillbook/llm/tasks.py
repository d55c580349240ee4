"""Python functions over rows and bounded groups, fed and drained in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 512


def _to_python_values(column: pa.Array) -> list:
    """Python values, with NumPy arrays for array columns. NumPy would turn null integers to NaN."""
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from zip(
                *map(_to_python_values, batch.slice(start, _BATCH_ROWS).columns)
            )


def batch_texts_by_size(texts: pa.Array, block_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive whole texts in lists that are closed at this many bytes."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Stream each partition through `function`. Lower `batch_rows` where results are large."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches):
        results = iter(function(_iter_row_tuples(batches)))
        while chunk := list(islice(results, batch_rows)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), fields)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return rows.mapInArrow(run, struct)


def flat_map(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """All rows that `function` yields when it is called with each row's columns."""
    return map_partitions(
        rows,
        lambda tuples: chain.from_iterable(starmap(function, tuples)),
        schema,
        batch_rows,
    )


def map_groups(
    rows: DataFrame, function: Callable[[list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `function` with the other columns of all rows that share their first column.

    The caller bounds the groups. Unlike `applyInPandas`, this stays cheap with very many of them.
    """

    def each_group(tuples):
        for _, members in groupby(tuples, itemgetter(0)):
            yield from function([member[1:] for member in members])

    key = rows.columns[0]
    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key), each_group, schema
    )
