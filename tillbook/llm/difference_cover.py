"""DC3 suffix sorting (difference cover {1, 2} modulo 3), implemented with Spark sorts and joins.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006). The triples
at positions 1 and 2 modulo 3 are sorted and assigned order-preserving IDs. The IDs form strings a
third as long, whose suffixes are ranked recursively. Any two suffixes both reach sampled positions
at a common offset of at most two, which allows the unsampled suffixes to be merged in.

A suffix is keyed by `string` and `pos` at every level. At a level with stride s, the positions of a
string that are congruent modulo s form one reduced string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.staging import compute_running_totals, stage, stage_with_row_ids

_SUFFIX_KEY = ["string", "pos"]
_TRIPLE_COLUMNS = ["symbol", "second", "third"]
# Padding past the end of a string. Sorts before every symbol, triple ID and rank.
_END_SENTINEL = -1


def _lead_or_sentinel(column: str, offset: int, stride: int) -> Column:
    window = Window.partitionBy("string", F.col("pos") % stride).orderBy("pos")
    return F.coalesce(F.lead(column, offset).over(window), F.lit(_END_SENTINEL))


def _encode_triples(sample: DataFrame) -> DataFrame:
    """Encode each triple as an order-preserving `symbol`, deduplicating before the sort."""
    distinct = sample.select(_TRIPLE_COLUMNS).distinct()
    sorted_triples = distinct.repartitionByRange(*_TRIPLE_COLUMNS).sortWithinPartitions(
        *_TRIPLE_COLUMNS
    )
    encoded = sample.join(stage_with_row_ids(sorted_triples, "name"), _TRIPLE_COLUMNS)
    return encoded.select(*_SUFFIX_KEY, F.col("name").alias("symbol"))


def _rank_by_triple(sample: DataFrame) -> DataFrame:
    """Rank suffixes by their leading triple only (the base case of the recursion)."""
    totals = compute_running_totals(
        sample.withColumn("n", F.lit(1)),
        _TRIPLE_COLUMNS + _SUFFIX_KEY,
        ["n"],
        _SUFFIX_KEY,
    )
    return totals.select(*_SUFFIX_KEY, F.col("n_before").alias("rank"))


def _merge_suffix_ranks(suffixes: DataFrame, phase_counts: dict[int, int]) -> DataFrame:
    """Rank all suffixes, given the `rank` of the sampled suffixes at offsets 0, 1 and 2.

    No single sort key covers all three phases, but phase 0 shares one with each sampled phase.
    Unsampled suffixes therefore take part in two sorts, and each suffix counts the preceding
    suffixes that it has not already counted.
    """
    phase = F.col("phase")
    is_second_sort = F.col("partner") == 2
    sort_ids = F.when(phase == 0, F.lit([1, 2])).otherwise(F.array(phase))
    # Run both sorts as one by shifting the first sort's symbols into the negative range.
    sort_keys = {
        "key_0": F.col("symbol") + F.when(is_second_sort, 0).otherwise(-(2**63)),
        "key_1": F.when(is_second_sort, F.col("second")).otherwise(F.col("rank_1")),
        "key_2": F.when(is_second_sort, F.col("rank_2")),
    }
    flags = {"rest": (phase == 0).cast("byte"), "sampled": (phase > 0).cast("byte")}
    exploded = suffixes.withColumn("partner", F.explode(sort_ids)).withColumns(
        sort_keys | flags
    )
    totals = compute_running_totals(
        exploded,
        [*sort_keys, *_SUFFIX_KEY],
        list(flags),
        [*_SUFFIX_KEY, "partner", "rank"],
    )
    n_unsampled = F.col("rest_before") - F.when(
        is_second_sort, phase_counts.get(0, 0)
    ).otherwise(0)
    n_sampled = F.col("sampled_before") - F.when(
        is_second_sort, phase_counts.get(1, 0)
    ).otherwise(0)
    partial_rank = F.coalesce(
        F.col("rank") + n_unsampled,
        F.when(is_second_sort, n_sampled),
        n_sampled + n_unsampled,
    )
    return totals.select(*_SUFFIX_KEY, partial_rank.alias("rank"))


def _rank_parts(symbols: DataFrame, depth: int, stride: int) -> DataFrame:
    """Return partial ranks. Summing `rank` per suffix gives its final rank."""
    triples = stage(
        symbols.select(
            *_SUFFIX_KEY,
            "symbol",
            _lead_or_sentinel("symbol", 1, stride).alias("second"),
            _lead_or_sentinel("symbol", 2, stride).alias("third"),
            (F.floor(F.col("pos") / stride) % 3).cast("int").alias("phase"),
        )
    )
    sample = triples.filter(F.col("phase") > 0)
    if 3 * stride < depth:
        sample_ranks = _rank_parts(_encode_triples(sample), depth, 3 * stride)
    else:
        sample_ranks = _rank_by_triple(sample)
    # Repartition by string so the rank aggregation and the lead windows share one shuffle.
    ranked = (
        triples.drop("third")
        .unionByName(sample_ranks, allowMissingColumns=True)
        .repartition("string")
        .groupBy(*_SUFFIX_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("symbol", "second", "phase", "rank")]
        )
        .withColumn("phase", F.col("phase").cast("int"))
        .withColumns(
            {
                f"rank_{offset}": _lead_or_sentinel("rank", offset, stride)
                for offset in (1, 2)
            }
        )
    )
    return _merge_suffix_ranks(ranked, dict(triples.groupBy("phase").count().collect()))


def suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Return one (`string`, `pos`, `rank`) row per suffix, given (`string`, `pos`, `symbol`) rows.

    Positions must be contiguous from 0, and symbols must be non-negative longs. Ranks follow the
    lexicographic order of the first `depth` symbols; suffixes that share this prefix get adjacent
    ranks. Setting `depth` to the length of the longest string gives the full suffix array.
    """
    partial_ranks = _rank_parts(symbols.select(*_SUFFIX_KEY, "symbol"), depth, 1)
    return partial_ranks.groupBy(*_SUFFIX_KEY).agg(F.sum("rank").alias("rank"))
