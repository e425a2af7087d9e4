"""Test fitted statistics, features and encoding in cases that cannot be expressed in SQL."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskframe.models.preprocessing import Cleaner, Preprocessor
from riskframe.operators.cleaning import clean
from riskframe.operators.features import build_features
from riskframe.operators.statistics import Statistics
from riskframe.plans import features_sql, statistics_sql
from riskframe.schema import FEATURES
from riskframe.sources.local import create_local_table
from riskframe.sources.tables import read_table
from tests.support import append_rows, run_sql, make_table


def compute_features_with_sql(data_dir, training_records, scoring_records):
    """Compute features for scoring_records in DuckDB using statistics from training_records."""
    append_rows(data_dir, "credit_records", training_records)
    append_rows(
        data_dir,
        "applications",
        [{**record, "application_id": record["row_id"]} for record in scoring_records],
    )
    append_rows(
        data_dir,
        "model_stats",
        run_sql(statistics_sql.LEARNED_STATISTICS, data_dir).to_pylist(),
    )
    features = run_sql(features_sql.FEATURES_BY_STORED_STATISTICS, data_dir)
    return features.rename_columns({"application_id": "row_id"}).to_pylist()


def select_features(rows):
    return [{name: row[name] for name in ("row_id", *FEATURES)} for row in rows]


def test_empty_statistics_skip_capping_and_imputation(spark):
    record = {"num_credit_card": 900.0, "annual_income": "-1", "outstanding_debt": "5"}
    row = build_features(
        clean(make_table(spark, "credit_records", [record])), Statistics()
    ).first()
    assert (row.num_credit_card, row.monthly_balance, row.credit_mix_ordinal) == (
        900,
        0,
        1,
    )
    assert (
        row.debt_to_income_ratio
        is row.credit_hunger_score
        is row.creditmix_x_interest
        is None
    )


def test_saved_pipeline_outputs_numeric_then_one_hot_features(
    spark, tmp_path, at_both_sizes
):
    def make_records_df(*pairs):
        rows = [
            {"no": i, "Age": age, "Occupation": occupation}
            for i, (age, occupation) in enumerate(pairs)
        ]
        return create_local_table(spark, rows, "no int, Age string, Occupation string")

    preprocessor = Preprocessor(
        ["age", "interest_rate"], ["occupation", "payment_behaviour"]
    )
    training_df = make_records_df(("20", "b"), ("20", " b"), ("40", "a"), ("4_0", None))
    Pipeline(stages=[Cleaner(), preprocessor]).fit(training_df).save(
        str(tmp_path / "pipeline")
    )
    model = PipelineModel.load(str(tmp_path / "pipeline"))
    encoded_df = model.transform(
        make_records_df(("50", "a"), (None, None), ("20", "unseen"))
    )
    vectors = [
        row.features.toArray().tolist() for row in encoded_df.orderBy("no").collect()
    ]
    assert vectors == [[2, 0, 1, 0], [0, 0, 0, 1], [-1, 0, 0, 0]]
