"""Rule-based quality filtering of documents and their hosts.

If most of a host's documents fail the rules, the entire host is rejected, since its remaining
documents are rarely better. Failure rates are first shrunk towards a beta prior fitted to all
hosts, so one bad page does not get a small host rejected. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import once
from tillbook.llm.columns import WORD_PATTERN, text_or_empty, row_struct, words
from tillbook.llm.staging import stage

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 32
# Minimum and maximum strength of the prior, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document and host quality thresholds. Percentages are relative to the word or line count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 30
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, given a sorted array of (`words`, `at`)."""

    def is_repeated(window: Column, index: Column) -> Column:
        before, after = (F.get(windows, index + offset)["words"] for offset in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    def get_positions(window: Column) -> Column:
        return F.sequence(window["at"], window["at"] + (_WINDOW_WORDS - 1))

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(windows, is_repeated), get_positions))
        )
    )


def _window_hashes(tokens: Column) -> Column:
    """Encode each window as a long, with its hash in the high 32 bits and position in the low."""

    def encode_window(word: Column, position: Column) -> Column:
        next_words = [tokens[position + offset] for offset in range(1, _WINDOW_WORDS)]
        return F.shiftleft(F.xxhash64(word, *next_words), _POSITION_BITS).bitwiseOR(
            position
        )

    n_windows = F.greatest(F.size(tokens) - (_WINDOW_WORDS - 1), F.lit(0))
    return F.transform(F.slice(tokens, 1, n_windows), encode_window)


def _find_colliding_windows(tokens: Column, hashes: Column) -> Column:
    """Return sorted (`words`, `at`) for windows that share a hash. Only these can be duplicates."""

    def has_collision(encoded: Column, index: Column) -> Column:
        before, after = (
            encoded.bitwiseXOR(F.get(hashes, index + offset)) for offset in (-1, 1)
        )
        return (F.shiftright(before, _POSITION_BITS) == 0) | (
            F.shiftright(after, _POSITION_BITS) == 0
        )

    def decode_window(encoded: Column) -> Column:
        position = encoded.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram = F.concat_ws(
            " ", *[tokens[position + offset] for offset in range(_WINDOW_WORDS)]
        )
        return F.struct(ngram.alias("words"), position.alias("at"))

    return F.sort_array(F.transform(F.filter(hashes, has_collision), decode_window))


def _compute_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace `text` with its quality metrics and rule failure flags, without a shuffle."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = (
        df.withColumn("lines", once(lines))
        .withColumn("words", once(words(F.col("text"))))
        .withColumn("hashes", once(_window_hashes(F.col("words"))))
        # Keep this sort separate from the lambdas so it uses codegen on a primitive array.
        .withColumn("hashes", once(F.sort_array("hashes")))
        .withColumn(
            "windows", once(_find_colliding_windows(F.col("words"), F.col("hashes")))
        )
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
    }

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    is_short = F.col("n_words") < rules.min_words
    is_repetitive = exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    has_excess_symbols = exceeds_percent(
        "n_symbols", rules.max_symbol_percent, "n_words"
    )
    has_dup_lines = exceeds_percent(
        "n_dup_lines", rules.max_dup_line_percent, "n_lines"
    )
    return (
        parsed.withColumns(
            {name: metric.cast("long") for name, metric in metrics.items()}
        )
        .drop("text", "lines", "words", "hashes", "windows")
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn(
            "rule_failed", F.col("base_failed") | has_excess_symbols | has_dup_lines
        )
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength from per-host `failures` out of `documents`.

    Uses the method of moments for the beta-binomial: between-host variance in excess of binomial
    noise is attributed to the prior.
    """
    n = F.col("documents").cast("double")
    k = F.col("failures").cast("double")
    n_hosts, n_docs, n_failed, sum_n2, sum_k2_over_n = hosts.agg(
        F.count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not n_hosts:
        return 0.0, min_strength
    mean = n_failed / n_docs
    denominator = n_docs - sum_n2 / n_docs - (n_hosts - 1)
    if not 0 < mean < 1 or denominator < 1e-9:
        return mean, min_strength
    correlation = (
        (sum_k2_over_n - n_failed * mean) / (mean * (1 - mean)) - (n_hosts - 1)
    ) / denominator
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def _evaluate_rules(
    docs: DataFrame, doc_col: Column, host: Column | str, rules: QualityRules
) -> DataFrame:
    host = F.col(host) if isinstance(host, str) else host
    df = docs.select(
        doc_col.alias("doc"),
        host.cast("string").alias("host"),
        text_or_empty().alias("text"),
    )
    doc_metrics = stage(_compute_metrics(df, rules))
    hosts = stage(
        doc_metrics.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("rule_failed").alias("failures")
        )
    )
    mean, strength = fit_beta_prior(hosts)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    is_rejected = F.coalesce(rate > rules.max_host_failure_rate, F.lit(False))
    # Both sides are staged: Spark broadcasts `hosts` if small, and otherwise splits skewed hosts.
    return (
        doc_metrics.join(hosts, "host", "left")
        .withColumns({"host_failure_rate": rate, "host_rejected": is_rejected})
        .withColumn("kept", ~F.col("rule_failed") & ~F.col("host_rejected"))
    )


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's metrics, document and host failure flags, and whether it is `kept`.

    `base_failed` means too few words, or too many in repeated three-word windows; `rule_failed`
    also covers the symbol and line rules. Null and empty texts have all-zero metrics and therefore
    fail. Documents with a null host skip the host check. Duplicate rows each count towards their
    host, and a metric or rate exactly at its threshold passes. Texts are never truncated, and empty
    input returns no rows.
    """
    return _evaluate_rules(docs, F.col("doc_id"), host, rules).select(
        F.col("doc").alias("doc_id"),
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *[
            "base_failed",
            "kept",
            "rule_failed",
            "host",
            "host_failure_rate",
            "host_rejected",
        ],
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_document_quality`, with all their columns."""
    return (
        _evaluate_rules(docs, row_struct(), host, rules).filter("kept").select("doc.*")
    )
