"""Jobs that run each operator on a full table and return one summary row per document or page.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Large outputs are reported as
SHA-256 digests so runs are cheap to compare; the operators themselves return spans, ids and texts.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from riskframe.llm import bpe, decontamination, licenses, quality, repeats, secrets
from riskframe.llm.host_rules import apply_host_rules
from riskframe.llm.html_text import BlockLabeller
from riskframe.llm.language_model import LanguageModel
from riskframe.llm.near_duplicates import find_near_duplicates
from riskframe.llm.secret_samples import generate_labelled_samples
from riskframe.llm.tasks import pin
from riskframe.llm.word_counts import WordCounts
from riskframe.sources.tables import read_raw, read_table


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts, a digest of pattern matches and all spans."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    model = secrets.RandomnessModel.fit(generate_labelled_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, secrets.PATTERN_KINDS),
        sha2(format_spans(filter_spans(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_spans("random"),
    )


def tokenize_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    ranks = bpe.load_ranks(spark, ranks_path)

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [hashlib.sha256(ids[a:b]).hexdigest() for a, b in pairwise(offsets)]
        )

    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, ranks).drop("text"), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the doc_id string modulo ``n_folds`` is ``fold``. False for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_quality_examples(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.Examples:
    """Load training examples for the quality ranker, holding out a quarter of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_ranking_holdout())
    return quality.Examples.draw(docs, labels)


def _is_ranking_holdout() -> Column:
    return in_fold(4, 2)


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    examples = load_quality_examples(spark, docs, data_dir)
    ranker = quality.Ranker.fit(examples.preferences())
    ranked = pin(ranker.rank(docs).drop("text"))
    cutoff = quality.select_cutoff_by_examples(
        quality.compute_quantile_cutoffs(ranked), ranker, examples
    )
    held_out = _is_ranking_holdout().alias("held_out")
    return quality.classify(ranked, cutoff).select(
        "doc_id", held_out, "score", "predicted"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (4-word shingles, Jaccard threshold 0.8) and flag which to keep."""
    return find_near_duplicates(read_raw(spark, data_dir, "documents"), shingle_words=4)


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    pages = read_raw(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = BlockLabeller.for_corpus(pages).extract(pages)
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def score_by_language_model(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline.

    Both models are trained on 80% of the documents; ``held_out`` flags the rest.
    """
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 1)
    word_counts = WordCounts.of(docs.filter(~held_out))
    model = LanguageModel.fit(
        docs.filter(~held_out), word_counts, bpe.load_ranks(spark, ranks_path)
    )
    return word_counts.score(docs, "doc_id", model.score(spark)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(word_counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document counts and a digest of the kept text."""
    lengths = transform("removed", lambda span: span.end - span.start)
    return repeats.remove_repeats(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        aggregate(lengths, lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document by exact phrase (the baseline) and by template matching.

    The score is 1 for an exact match, otherwise the highest template containment, or 0 if none.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    exact_score = when(size("places") > 0, 1.0)
    return licenses.find_licenses(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        coalesce(exact_score, array_max("notices.containment"), lit(0.0)).alias(
            "score"
        ),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram word overlap with the benchmark and the items it matches."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return overlaps.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        decontamination.count_covered_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        array_max("matches.length").alias("longest_match"),
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether both it and its source pass."""
    return apply_host_rules(read_raw(spark, data_dir, "documents"))


JOBS = (
    extract_main_text,
    check_quality_rules,
    rank_quality,
    score_by_language_model,
    group_near_duplicates,
    remove_repeated_spans,
    find_benchmark_leaks,
    scan_licenses,
    scan_secrets,
    tokenize_round_trip,
)
