"""Batch scoring jobs that use a stored model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from riskframe.catalog import SCHEMAS
from riskframe.models import examples
from riskframe.models.trained import load_model
from riskframe.operators import metrics
from riskframe.operators.splitting import filter_valid_labels
from riskframe.plans.inputs import (
    read_raw_applications,
    read_raw_records,
    read_uploaded_files,
)
from riskframe.plans.intake import read_case_files
from riskframe.schema import LABEL, OK, PREDICTION, PROBABILITIES
from riskframe.session import checkpoint, output_folder
from riskframe.sources import files, uploads
from riskframe.sources.local import create_local_table
from riskframe.sources.tables import table_path, write_table

logger = logging.getLogger(__name__)


def score_applications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write every application with its predicted class, confidence and class probabilities.

    Applications are scored even if all inputs are missing. Overwrites ``scored_applications`` and
    returns the application IDs with their predictions.
    """
    scored = load_model(spark, model_dir or data_dir).score(
        read_raw_applications(spark, data_dir)
    )
    written = write_table(scored, output_folder(spark, out_dir), "scored_applications")
    logger.info("Scored %d applications", written.count())
    return written.select("application_id", *PREDICTION)


def score_upload_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score uploaded CSV files of any layout and write each with predicted class and confidence.

    Returns one row per accepted line. Writes the files under ``scored_uploads``, and the tables
    ``upload_results``, ``rejected_lines`` and ``rows_scored_per_upload``.
    """
    out_dir = output_folder(spark, out_dir)
    model = load_model(spark, model_dir or data_dir)
    lines, headers = read_uploaded_files(spark, data_dir)
    passthrough_cols = ["upload_id", "line_no", "cells", "status", "line_text"]
    results = model.score_accepted(
        uploads.parse_lines(lines, headers), passthrough_cols, "line_text"
    )
    written = write_table(results.drop(*PROBABILITIES), out_dir, "upload_results")
    write_table(uploads.get_rejected_lines(written), out_dir, "rejected_lines")

    is_scored = col("status") == OK
    scored = written.filter(is_scored).drop("status", "line_text")
    scored_dir = uploads.write_scored_uploads(
        scored, headers, f"{out_dir}/scored_uploads"
    )
    statuses = written.unionByName(
        headers.select("upload_id"), allowMissingColumns=True
    )
    counts_per_upload = statuses.groupBy("upload_id").agg(
        count_if(is_scored).alias("n_scored")
    )
    write_table(counts_per_upload, out_dir, "rows_scored_per_upload")
    logger.info(
        "Wrote the scored uploads to %s, and their row counts to %s",
        scored_dir,
        out_dir,
    )
    return scored


def evaluate_labelled_uploads(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate a model on each labelled upload to check its performance on new data.

    Returns accuracy and macro metrics, one row per upload that has at least one valid label.
    """
    model = load_model(spark, model_dir or data_dir)
    records = filter_valid_labels(
        uploads.parse_lines(*read_uploaded_files(spark, data_dir))
    )
    predictions = metrics.add_class_codes(
        model.score(records, keep=["upload_id", LABEL])
    )
    return metrics.compute_rounded_metrics(
        metrics.confusion_counts(predictions, ["upload_id"])
    )


def extract_class_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the highest-confidence correctly classified record of each class to an example file.

    Real records with high confidence make good deployment test cases. The file is written under
    ``examples``. If the export is missing, writes synthetic records and returns an empty DataFrame.
    """
    path = f"{output_folder(spark, out_dir)}/examples"
    if not files.exists(spark, table_path(data_dir, "credit_records")):
        examples.save_illustrative_examples(spark, path)
        return examples.join_record_fields(
            [], create_local_table(spark, [], SCHEMAS["credit_records"])
        )
    model = load_model(spark, model_dir or data_dir)
    class_examples = checkpoint(
        examples.find_examples(read_raw_records(spark, data_dir), model)
    )
    examples.save_examples(class_examples, path)
    return class_examples


def replay_class_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write and reload the example file, then check its predictions after a form round trip.

    The form replaces missing values and unsupported options with defaults, which may change a
    prediction.
    """
    path = f"{output_folder(spark, out_dir)}/examples"
    model = load_model(spark, model_dir or data_dir)
    class_examples = checkpoint(
        examples.find_examples(read_raw_records(spark, data_dir), model)
    )
    examples.save_examples(class_examples, path)
    replayed = examples.replay(examples.read_examples(spark, path), model)
    original_scores = class_examples.selectExpr(
        "class_name AS case_name", "row_id", "confidence AS raw_confidence"
    )
    return original_scores.join(replayed.drop("file_id", "source_tag"), "case_name")


def replay_case_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every saved example and append the predictions to ``replay_history``.

    Each case is processed as a user's form submission. ``as_expected`` indicates whether the
    predicted class matches the case name.
    """
    out_dir = output_folder(spark, out_dir)
    model = load_model(spark, model_dir or data_dir)
    replayed = checkpoint(
        examples.replay(read_case_files(spark, data_dir, out_dir), model)
    )
    history = replayed.selectExpr(
        "now() AS replayed_at", "file_id", "case_name AS trigger_name", *PREDICTION
    )
    history.write.mode("append").parquet(table_path(out_dir, "replay_history"))
    return replayed


def evaluate_stored_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a classification report for a stored model on the current labelled export.

    Metrics well below those logged during training indicate that the model is stale.
    """
    model = load_model(spark, model_dir or data_dir)
    scored = model.score(
        filter_valid_labels(read_raw_records(spark, data_dir)), keep=[LABEL]
    )
    return metrics.classification_report(
        metrics.confusion_counts(metrics.add_class_codes(scored))
    )
