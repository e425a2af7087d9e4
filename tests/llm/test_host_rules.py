import re
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import jobs
from riskframe.llm.host_rules import apply_host_rules, fit_prior
from riskframe.sources.local import create_local_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCS,
    WHITESPACE_TOKEN_PATTERN,
    assert_rows,
    with_doc_ids,
    generate_text,
    write_documents,
    read_pairs,
)


def reference_host_rules(doc_id, text):
    words = WHITESPACE_TOKEN_PATTERN.findall(text or "")
    lines = list(filter(WHITESPACE_TOKEN_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
    )
    return doc_id, *metrics, failed, not failed


def test_quality_metrics_match_reference(spark, tiny_dir, tmp_path):
    text_at_threshold = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    texts = [
        "a\n\n \na\n \na\r\na <#>",
        "a " * 6,
        "a b c d e A b c d e",
        text_at_threshold,
    ]
    docs = read_pairs(tiny_dir) + EDGE_CASE_DOCS + with_doc_ids(texts, 5_000)
    result_df = jobs.check_quality_rules(spark, write_documents(spark, tmp_path, docs))
    assert_rows(result_df, (reference_host_rules(*doc) for doc in docs))


def test_rejects_passing_pages_of_failing_host_unless_host_is_small(
    spark, at_both_sizes
):
    counts_by_source = {f"good{n}.example": (n % 5, 30) for n in range(20)}
    counts_by_source |= {
        "https://www.Spam.example/a": (30, 2),
        "spam.example": (20, 3),
        "tiny": (2, 1),
    }
    counts_by_source[None] = (40, 1)
    rows = [
        dict(text=text, source=source)
        for source, (n_failing, n_passing) in counts_by_source.items()
        for text in ["too short"] * n_failing + [generate_text(0, 30)] * n_passing
    ]
    passing_df = apply_host_rules(
        create_local_table(spark, rows, DOCUMENTS_SCHEMA)
    ).filter("NOT base_failed")
    assert Counter(row.host for row in passing_df.filter("NOT kept").collect()) == {
        "spam.example": 5
    }
    assert passing_df.count() == 607


def test_keeps_small_clean_host_in_low_quality_corpus(spark):
    rows = [dict(text="too short", source=f"spam{n % 10}.example") for n in range(300)]
    rows += [
        dict(text=generate_text(n, 30), source=host)
        for n, host in enumerate(("spam0.example", "ok"))
    ]
    retained_rows = (
        apply_host_rules(create_local_table(spark, rows, DOCUMENTS_SCHEMA))
        .filter("kept")
        .collect()
    )
    assert [(row.host, row.host_failure_rate > 0.5) for row in retained_rows] == [
        ("ok", True)
    ]


def test_fit_prior_recovers_simulated_beta_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 4_000)
    counts = np.column_stack(
        [n_docs, rng.binomial(n_docs, rng.beta(3, 17, len(n_docs)))]
    )
    prior = fit_prior(spark.createDataFrame(counts, ["n_docs", "n_failed"]))
    assert prior == pytest.approx((3, 17), rel=0.1)
