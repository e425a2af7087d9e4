"""Document-level quality rules and host-level filtering by failure rate.

Each host's failure rate is shrunk towards the global rate using an empirical Bayes beta prior,
whose mean and strength are estimated from all hosts. Two bad pages therefore do not fail a small
host, while a large host's own data dominates the prior. Counts are pre-aggregated before the
shuffle and the results are joined back with a size-aware lookup, so any host skew is tolerated.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    try_parse_url,
)

from riskframe.llm.tasks import apply_text_udf, pin
from riskframe.llm.words import TokenizedTexts, struct_array
from riskframe.operators.lookup import Lookup

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_NGRAM_SIZE = 5
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (4.0, 10_000.0)


class BetaPrior(NamedTuple):
    """Pseudo-counts of failed and passed documents added to every host."""

    failed: float
    passed: float


def extract_host(source: Column) -> Column:
    """Return the URL's host, or the source name as a fallback, lowercased and without "www."."""
    host = coalesce(try_parse_url(source, lit("HOST")), trim(source))
    return nullif(regexp_replace(lower(host), r"^www\.", ""), lit(""))


def check_rules(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add full-text metrics as ``measures``, and flag short or repetitive text as ``base_failed``.

    The metrics count words, code points in words, symbols, duplicate lines, and words in repeated
    5-grams. Null and empty texts get all-zero metrics and fail.
    """
    ddl = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    metrics_df = docs.withColumn(
        "measures", apply_text_udf(docs.sparkSession, _compute_text_metrics, ddl)
    )
    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    has_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    return metrics_df.withColumn("base_failed", has_failed)


def _compute_text_metrics(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts, lower=False)
    return struct_array(
        n_words=words.counts,
        word_chars=np.array(
            [len(t.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)) for t in texts]
        ),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in texts]),
        n_repeat_words=words.n_repeated(_REPEAT_NGRAM_SIZE),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to per-host ``n_docs`` and ``n_failed`` by the method of moments.

    Greater overdispersion gives a weaker prior. With no overdispersion, or only one host, the
    prior has the maximum strength.
    """
    n_hosts, n_docs, n_failed, sizes_squared, rates_squared = host_counts.agg(
        count("*"),
        F.sum("n_docs"),
        F.sum("n_failed"),
        F.sum(F.pow("n_docs", 2)),
        F.sum(F.pow("n_failed", 2) / col("n_docs")),
    ).first()
    min_strength, strength = _PRIOR_STRENGTH_BOUNDS
    mean = n_failed / n_docs if n_hosts else 0.0
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        chi_squared = (rates_squared - n_failed * mean) / (mean * (1 - mean))
        excess = chi_squared - (n_hosts - 1)
        if excess > 0:
            max_excess = n_docs - sizes_squared / n_docs - (n_hosts - 1)
            strength = min(max(max_excess / excess - 1, min_strength), strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(checked_df: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Return counts, the smoothed ``host_failure_rate`` and ``host_failed`` for each ``host``.

    The prior can only help a host: one whose raw rate is within the threshold passes, regardless
    of the failure rate in the rest of the corpus.
    """
    count_aggs = count("*").alias("n_docs"), count_if("base_failed").alias("n_failed")
    host_counts = pin(
        checked_df.filter(col("host").isNotNull()).groupBy("host").agg(*count_aggs)
    )
    prior = fit_prior(host_counts)
    smoothed_rate = (col("n_failed") + prior.failed) / (col("n_docs") + sum(prior))
    has_failed = (
        least(smoothed_rate, col("n_failed") / col("n_docs")) > max_failure_rate
    )
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_failed": has_failed}
    )


def apply_host_rules(
    docs: DataFrame, source: str = "source", max_failure_rate: float = 0.5, **rules: int
) -> DataFrame:
    """Return doc_id, the text metrics, base_failed, kept and the host results for each row.

    A document is kept if both it and its host pass; a rate exactly at the threshold passes.
    Documents without a source are only checked against the document rules. Duplicate rows are
    counted separately. Other columns are ignored, and empty input gives an empty result.
    """
    docs_with_host = docs.select(
        "doc_id", "text", extract_host(col(source).cast("string")).alias("host")
    )
    checked_df = pin(
        check_rules(docs_with_host, **rules).select(
            "doc_id", "host", "measures.*", "base_failed"
        )
    )
    host_results = evaluate_hosts(checked_df, max_failure_rate).drop(
        "n_docs", "n_failed"
    )
    joined_df = (
        Lookup.pin(host_results)
        .attach(checked_df, ["host"])
        .fillna(False, "host_failed")
    )
    is_kept = (~col("base_failed") & ~col("host_failed")).alias("kept")
    return joined_df.select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        is_kept,
        "host",
        "host_failure_rate",
        "host_failed",
    )
