"""One example record per class, for smoke testing a deployment."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.catalog import SCHEMAS
from riskframe.models.scorer import Scorer
from riskframe.models.trained import load_model
from riskframe.operators import forms
from riskframe.operators.cleaning import align_inputs, clean_for_display
from riskframe.operators.holdout import select_top_correct_predictions
from riskframe.operators.metrics import add_class_codes
from riskframe.operators.splitting import filter_valid_labels
from riskframe.schema import CLASSES, INPUT_FIELDS, INPUT_HEADERS, LABEL, ROW_ID
from riskframe.sources import files, versions
from riskframe.sources.exports import read_export
from riskframe.sources.json_records import parse_case_files
from riskframe.sources.local import create_local_table

logger = logging.getLogger(__name__)

EXAMPLE_FILE = "examples.json"

# Synthetic records for a Good, a Poor and a Standard customer, used until real data is available.
_ILLUSTRATIVE_VALUES = {
    "Age": (47, 26, 34),
    "Occupation": ("Pharmacist", None, "Carpenter"),
    "Annual_Income": (84000, 21600, 42000),
    "Monthly_Inhand_Salary": (6600, 1700, 3300),
    "Num_Bank_Accounts": (2, 8, 5),
    "Num_Credit_Card": (2, 9, 5),
    "Interest_Rate": (5, 30, 15),
    "Num_of_Loan": (1, 4, 2),
    "Type_of_Loan": (
        "Mortgage Loan",
        "Payday Loan, Payday Loan, Debt Consolidation Loan, Student Loan",
        "Auto Loan, Home Equity Loan",
    ),
    "Delay_from_due_date": (0, 48, 17),
    "Num_of_Delayed_Payment": (1, 21, 10),
    "Changed_Credit_Limit": (3.5, 17.0, 9.0),
    "Num_Credit_Inquiries": (0, 12, 5),
    "Credit_Mix": ("Good", "Bad", "Standard"),
    "Outstanding_Debt": (240, 3900, 1300),
    "Credit_Utilization_Ratio": (24.0, 41.0, 31.5),
    "Credit_History_Age": (
        "26 Years and 9 Months",
        "3 Years and 5 Months",
        "13 Years and 2 Months",
    ),
    "Payment_of_Min_Amount": ("No", "Yes", "Yes"),
    "Total_EMI_per_month": (70, 190, 105),
    "Amount_invested_monthly": (520, 15, 140),
    "Payment_Behaviour": (
        "High_spent_Large_value_payments",
        "Low_spent_Small_value_payments",
        "Low_spent_Medium_value_payments",
    ),
    "Monthly_Balance": (1250, 160, 470),
}
ILLUSTRATIVE_EXAMPLES = {
    "source": "illustrative",
    "cases": {
        name: {
            header: values[class_idx] for header, values in _ILLUSTRATIVE_VALUES.items()
        }
        for class_idx, name in enumerate(CLASSES)
    },
}


def find_examples(records_df: DataFrame, model: Scorer) -> DataFrame:
    """Return the most confident correctly predicted record per class, cleaned for display.

    Classes with no correct predictions are skipped with a warning.
    """
    classes = model.classes
    predictions_df = add_class_codes(
        model.score(filter_valid_labels(records_df, classes), keep=[ROW_ID, LABEL]),
        classes,
    )
    top_predictions = [
        row.asDict()
        for row in select_top_correct_predictions(
            predictions_df, names=classes
        ).collect()
    ]
    for name in sorted(set(classes) - {row["class_name"] for row in top_predictions}):
        logger.warning(
            "No record of class %s is predicted correctly; it gets no example", name
        )
    return join_record_fields(top_predictions, records_df)


def join_record_fields(
    predictions: Sequence[Mapping], records_df: DataFrame
) -> DataFrame:
    """Join a few predictions (class_name, row_id, confidence) to their cleaned input fields."""
    predictions_df = create_local_table(
        records_df.sparkSession,
        predictions,
        f"class_name string, {ROW_ID} bigint, confidence double",
    )
    matched_df = records_df.filter(
        col(ROW_ID).isin([row[ROW_ID] for row in predictions])
    )
    fields_df = clean_for_display(align_inputs(matched_df, [ROW_ID]))
    return predictions_df.join(fields_df, ROW_ID).select(
        *predictions_df.columns, *INPUT_FIELDS
    )


def save_examples(examples_df: DataFrame, path: str) -> str:
    """Write the examples as a new version under ``path`` and return the file path."""
    cases = {
        row.class_name: {
            header: row[name] for header, name in zip(INPUT_HEADERS, INPUT_FIELDS)
        }
        for row in sorted(examples_df.collect(), key=lambda row: row.class_name)
    }
    return _write_example_file(
        examples_df.sparkSession, path, {"source": "real_data", "cases": cases}
    )


def save_illustrative_examples(spark: SparkSession, path: str) -> str:
    """Write the synthetic examples as a new version, for use when there is no labelled data."""
    logger.warning(
        "There is no labelled data; writing illustrative examples to %s", path
    )
    return _write_example_file(spark, path, ILLUSTRATIVE_EXAMPLES)


def export_examples(
    spark: SparkSession, data_path: str, model_dir: str, out_path: str
) -> str:
    """Write an example file from a labelled export, or from synthetic records if it is missing."""
    if not files.exists(spark, data_path):
        return save_illustrative_examples(spark, out_path)
    examples_df = find_examples(
        read_export(spark, data_path), load_model(spark, model_dir)
    )
    return save_examples(examples_df, out_path)


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read cases from the current example file under ``path``, or from any JSON files there.

    Falls back to the illustrative examples if the path does not exist.
    """
    if files.exists(spark, path):
        text_df = spark.read.text(
            versions.resolve_current_folder(spark, path), wholetext=True
        )
        files_df = text_df.selectExpr(
            "xxhash64(_metadata.file_path) AS file_id", "value AS file_text"
        )
        return parse_case_files(files_df)
    logger.warning(
        "There are no example files at %s; using illustrative examples", path
    )
    fallback_row = {"file_id": 0, "file_text": json.dumps(ILLUSTRATIVE_EXAMPLES)}
    return parse_case_files(
        create_local_table(spark, [fallback_row], SCHEMAS["case_files"])
    )


def replay(cases_df: DataFrame, model: Scorer) -> DataFrame:
    """Prefill a new form from each case, score it and flag whether the expected class is predicted."""
    records_df = forms.to_records(forms.prefill(cases_df))
    scored_df = model.score(records_df, keep=["file_id", "case_name", "source_tag"])
    return scored_df.withColumn(
        "as_expected", col("predicted_class") == col("case_name")
    )


def _write_example_file(spark: SparkSession, path: str, document: dict) -> str:
    version_dir = versions.next_version_folder(spark, path)
    files.write_json(spark, f"{version_dir}/{EXAMPLE_FILE}", document)
    versions.mark_complete(spark, version_dir)
    return f"{version_dir}/{EXAMPLE_FILE}"
