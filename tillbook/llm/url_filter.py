"""Filter URLs with allow/block rules, falling back to a classifier trained on rule-labeled URLs.

One character-level Markov model is trained on allowed URLs and another on blocked URLs. Witten-Bell
smoothing interpolates all context lengths, weighting each by its observed counts. A URL's score is
its per-character log-likelihood ratio, calibrated to a probability on held-out labeled URLs. Only
built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import ascii_lower, text_digest, text_or_empty, row_struct
from tillbook.llm.staging import join_document_results, stage
from tillbook.operators.joins import join_aggregated

ALLOW, BLOCK = VERDICTS = ("allow", "block")
CONTEXT_CHARS = 3

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# One fold of the labeled URLs is held out from training to calibrate the scores.
_NUM_FOLDS = 5
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a (`rule`, `ruled`) struct. Block rules win ties."""
    host, candidates = F.col("host"), []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict == ALLOW, r)
    ):
        if rule.verdict not in VERDICTS:
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        candidates.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(*candidates, F.lit(None)).cast("struct<rule:string,ruled:string>")


def _extract_char_ngrams(urls: DataFrame, context_chars: int) -> DataFrame:
    """Explode each URL into n-grams, one ending at each character and one at the end marker."""
    padded = F.concat(
        F.lit(_START * context_chars), ascii_lower(F.col("url")), F.lit(_END)
    )
    ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{context_chars + 1}}}))."), 1
    )
    return urls.select("key", "ruled", "calibrates", F.explode(ngrams).alias("gram"))


def _witten_bell_probability(verdict: str) -> Column:
    """Apply Witten-Bell interpolation over an n-gram's `levels`, from empty to longest context."""

    def interpolate(backoff: Column, level: Column) -> Column:
        count, total, n_types = (
            level[f"{verdict}{suffix}"] for suffix in ("", "_total", "_kinds")
        )
        return F.when(
            total > 0, (count + n_types * backoff) / (total + n_types)
        ).otherwise(backoff)

    return F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _compute_log_likelihood_ratios(ngrams: DataFrame, context_chars: int) -> DataFrame:
    """Compute the block/allow log-likelihood ratio of each distinct n-gram's last character."""
    train_label = F.when(~F.col("calibrates"), F.col("ruled"))
    class_counts = [
        F.count_if(train_label == verdict).alias(verdict) for verdict in VERDICTS
    ]
    ngram_counts = stage(ngrams.groupBy("gram").agg(*class_counts))
    suffixes = ngram_counts.withColumn(
        "order", F.explode(F.lit(list(range(context_chars + 1))))
    )
    suffixes = suffixes.withColumn("piece", F.right("gram", F.col("order") + 1))
    suffix_counts = suffixes.groupBy("piece").agg(
        *[F.sum(v).alias(v) for v in VERDICTS]
    )
    suffix_counts = suffix_counts.withColumn(
        "context", F.left("piece", F.length("piece") - 1)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *[F.sum(v).alias(f"{v}_total") for v in VERDICTS],
        *[F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS],
    )
    suffix_stats = join_aggregated(suffix_counts, context_counts, "context").drop(
        "context"
    )
    level = F.struct("order", *suffix_stats.drop("piece").columns)
    return (
        join_aggregated(
            suffixes.select("gram", "order", "piece"), suffix_stats, "piece"
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(level)).alias("levels"))
        .select(
            "gram",
            F.log(
                _witten_bell_probability(BLOCK) / _witten_bell_probability(ALLOW)
            ).alias("log_ratio"),
        )
    )


def _block_probability(scores: DataFrame) -> Column:
    """Return the block posterior from two equal-variance Gaussians fitted to the calibration set.

    If the calibration set does not separate the classes, the raw score is used as the log-odds.
    """
    score_stats = (
        scores.filter(F.col("ruled").isNotNull())
        .groupBy("ruled", "calibrates")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("var"),
        )
    )
    class_stats = {(row.ruled, row.calibrates): row for row in score_stats.collect()}
    if any((verdict, False) not in class_stats for verdict in VERDICTS):
        return F.lit(None).cast("double")
    allowed, blocked = (class_stats.get((verdict, True)) for verdict in VERDICTS)
    log_odds = F.col("score")
    if allowed and blocked and blocked.mean > allowed.mean:
        variance = (allowed.n * allowed.var + blocked.n * blocked.var) / (
            allowed.n + blocked.n
        )
        slope = (blocked.mean - allowed.mean) / max(variance, _MIN_VARIANCE)
        midpoint = (blocked.mean + allowed.mean) / 2
        log_odds = slope * (log_odds - midpoint) + math.log(blocked.n / allowed.n)
    return 1 / (1 + F.exp(-log_odds))


def _with_url_verdicts(
    pages: DataFrame,
    passthrough_col: Column,
    rules: Sequence[UrlRule],
    threshold: float,
    context_chars: int,
) -> DataFrame:
    url = text_or_empty("url")
    parsed = pages.select(
        passthrough_col.alias("page"),
        url.alias("url"),
        text_digest("url").alias("key"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    with_rules = stage(
        parsed.withColumn("fit", _longest_matching_rule(rules)).select(
            *parsed.columns, "fit.*"
        )
    )
    urls = with_rules.select("key", "url", "ruled").distinct()
    urls = urls.withColumn(
        "calibrates", F.crc32(F.col("url").cast("binary")) % _NUM_FOLDS == 0
    )
    ngrams = _extract_char_ngrams(stage(urls), context_chars)
    # Stage the ratios so Spark can broadcast them if small, or otherwise split skewed join keys.
    scores = stage(
        ngrams.join(
            stage(_compute_log_likelihood_ratios(ngrams, context_chars)), "gram"
        )
        .groupBy("key", "ruled", "calibrates")
        .agg(F.avg("log_ratio").alias("score"))
    )
    predictions = scores.select(
        "key", "score", _block_probability(scores).alias("block_probability")
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return join_document_results(with_rules, predictions, "key").withColumn(
        "verdict", F.coalesce("ruled", model_verdict)
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.5,
    context_chars: int = CONTEXT_CHARS,
) -> DataFrame:
    """Return the host, path, matching rule, verdict and scores for each (`page_id`, `url`) row.

    A URL with no matching rule is blocked if its `block_probability` exceeds `threshold`. Unless
    the rules provide training examples for both verdicts, the probability is null and unmatched
    URLs are allowed. Null URLs are treated as empty, and URLs without `://` have an empty host and
    path. URLs are deduplicated before training, and rows with the same URL get the same verdict.
    URLs are never truncated, and empty input returns no rows.
    """
    return _with_url_verdicts(
        pages, F.col("page_id"), rules, threshold, context_chars
    ).select(
        F.col("page").alias("page_id"),
        *["host", "path", "rule", "verdict", "score", "block_probability"],
    )


def drop_blocked_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.5,
    context_chars: int = CONTEXT_CHARS,
) -> DataFrame:
    """Return the pages that `classify_urls` allows, preserving all input columns."""
    classified = _with_url_verdicts(
        pages, row_struct(), rules, threshold, context_chars
    )
    return classified.filter(F.col("verdict") == ALLOW).select("page.*")
