"""Corpus pipeline from raw documents to token IDs: filter, dedupe, decontaminate, redact, tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from riskframe.llm import bpe, quality, secrets
from riskframe.llm.decontamination import remove_contaminated
from riskframe.llm.jobs import load_quality_examples
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.secret_samples import generate_labelled_samples
from riskframe.llm.tasks import bytes_of
from riskframe.session import output_folder
from riskframe.sources.tables import read_raw, read_table, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality ranker. Keep all of them if either label class is missing."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    examples = load_quality_examples(spark, packed_df, sf_dir)
    ranker = quality.Ranker.fit(examples.preferences())
    ranked_df = ranker.rank(packed_df)
    cutoff = quality.select_cutoff_by_examples(
        quality.compute_quantile_cutoffs(ranked_df), ranker, examples
    )
    return quality.classify(ranked_df, cutoff).filter("predicted = 1").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (lowest doc_id), plus all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Other rows are unchanged."""
    packed_df = docs.select("text", struct("*").alias("row"))
    model = secrets.RandomnessModel.fit(generate_labelled_samples(packed_df))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("secrets") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    redacted_df = secrets.redact(secrets.find_secrets(packed_df, model))
    return redacted_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and a decode round-trip flag. Null text has no tokens."""
    ranks = bpe.load_ranks(spark)
    return bpe.decode(bpe.encode(docs.select("doc_id", "text"), ranks), ranks).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == bytes_of()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage.

    Tables are written to ``out_dir``, or by default a new directory under ``spark.checkpoint.dir``.
    """
    output_path = output_folder(spark, out_dir)
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write_table(stage(spark, docs, sf_dir), output_path, name)
        docs = read_raw(spark, output_path, name)
    return docs
