"""Test the physical plan properties needed to scale to large tables."""

import re

import pytest

from riskframe.operators.cleaning import clean
from riskframe.plans import evaluation
from riskframe.sources.tables import read_table, repartition_for_parsing
from tests.support import get_query_plan, session_settings


@pytest.fixture
def records(spark, tiny_dir):
    return read_table(spark, tiny_dir, "credit_records")


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def test_cleaning_prunes_unused_columns(records):
    plan = get_query_plan(clean(records).select("monthly_inhand_salary"))
    assert (
        "ReadSchema: struct<annual_income:string,monthly_inhand_salary:string>" in plan
    )


def test_scoring_avoids_python_udfs_and_shuffles(records, deployed):
    scored_df = deployed.score(records, keep=["row_id"])
    assert count_shuffles(scored_df) == 0
    assert not re.search("Python|Arrow|ssn", get_query_plan(scored_df))


def test_scoring_codegen_stays_within_jit_method_size_limit(records, deployed):
    with session_settings(
        records.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        code = get_query_plan(deployed.score(records), "codegen")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8_000


def test_filters_are_pushed_down_without_duplicating_model_expressions(
    records, deployed
):
    scored_df = deployed.score(records, keep=["row_id"])
    plan = get_query_plan(
        scored_df.filter("row_id = 5 AND predicted_class = 'Poor' AND confidence > 0.9")
    )
    assert "EqualTo(row_id,5)" in plan
    assert plan.count("regexp_extract_all") == get_query_plan(scored_df).count(
        "regexp_extract_all"
    )


@pytest.mark.parametrize(
    ("n_rows", "n_files", "expected"), [(100, 1, 0), (200_000, 1, 1), (200_000, 8, 0)]
)
def test_only_large_single_file_input_is_repartitioned(
    spark, tmp_path, n_rows, n_files, expected
):
    path = str(tmp_path / "hashes")
    spark.range(0, n_rows, numPartitions=n_files).selectExpr(
        "xxhash64(id)"
    ).write.parquet(path)
    assert (
        count_shuffles(repartition_for_parsing(spark.read.parquet(path), path))
        == expected
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (evaluation.ranked_class_probabilities, 1),
    ],
)
def test_ranking_jobs_avoid_windows_and_extra_shuffles(spark, tiny_dir, job, most):
    result_df = job(spark, tiny_dir)
    assert count_shuffles(result_df) <= most
    assert not re.search(
        "Window|Cartesian|NestedLoop|SinglePartition", get_query_plan(result_df)
    )
