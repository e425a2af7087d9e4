"""Brute-force scoring in DuckDB SQL: evaluates every term of the deployed model for each record."""

from riskframe.plans import intake_sql
from riskframe.plans.cleaning_sql import INPUTS, clean_sql, clean_for_display_sql
from riskframe.plans.evaluation_sql import CLASS_METRICS_CTES
from riskframe.plans.statistics_sql import build_features_sql
from riskframe.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

PREDICTION = "predicted_class, confidence, p_good, p_poor, p_standard"

_TERM_VALUE = " ".join(
    [
        "CASE WHEN t.term_name = 'intercept' THEN 1",
        *(
            f"WHEN t.term_name = '{name}' THEN coalesce({name}, t.fill_value)"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"""WHEN starts_with(t.term_name, '{name}=')
                THEN coalesce((t.term_name = '{name}=' || {name})::INTEGER, t.fill_value)"""
            for name in CATEGORICAL_FEATURES
        ),
        "END",
    ]
)


def score_sql(records: str) -> str:
    """Build a subquery scoring raw records with the deployed model, keeping non-input columns."""
    return f"""(
        WITH record_features AS MATERIALIZED {build_features_sql(clean_sql(records), "model_stats")},
        valued AS (
            SELECT * EXCLUDE (terms), [
                struct_insert(t, x := ({_TERM_VALUE} - t.centre) / if(t.spread = 0, 1, t.spread))
                FOR t IN terms] AS terms
            FROM (
                SELECT *, (
                    SELECT list(model_terms) FROM model_terms
                    WHERE isfinite(COLUMNS(* EXCLUDE term_name))) AS terms
                FROM record_features)),
        summed AS MATERIALIZED (
            SELECT * EXCLUDE (terms),
                coalesce(list_sum([t.x * t.w_good FOR t IN terms]), 0) AS good,
                coalesce(list_sum([t.x * t.w_poor FOR t IN terms]), 0) AS poor,
                coalesce(list_sum([t.x * t.w_standard FOR t IN terms]), 0) AS standard
            FROM valued)
        SELECT *, greatest(good, poor, standard) AS top,
            exp(good - top) + exp(poor - top) + exp(standard - top) AS total,
            CASE top WHEN good THEN 'Good' WHEN poor THEN 'Poor' ELSE 'Standard' END
                AS predicted_class,
            round(1 / total, 4) AS confidence,
            round(exp(good - top) / total, 4) AS p_good,
            round(exp(poor - top) / total, 4) AS p_poor,
            round(exp(standard - top) / total, 4) AS p_standard
        FROM summed)"""


APPLICATION_SCORES = (
    f"SELECT application_id, {PREDICTION} FROM {score_sql('applications')}"
)

UPLOAD_SCORES = f"""{intake_sql.WITH_UPLOADS}
    SELECT upload_id, line_no, cells, predicted_class, confidence
    FROM {score_sql("data_lines")} WHERE status = 'ok'"""

CLASS_EXAMPLES = f"""
    WITH best AS (
        SELECT credit_score AS class_name, row_id, confidence FROM {score_sql("credit_records")}
        WHERE credit_score = predicted_class
        QUALIFY row_number() OVER (PARTITION BY credit_score ORDER BY confidence DESC, row_id) = 1)
    SELECT best.*, {INPUTS} FROM best JOIN {clean_for_display_sql("credit_records")} USING (row_id)"""

REPLAYED_CASES = f"""
    SELECT file_id, case_name, source_tag, {PREDICTION}, predicted_class = case_name AS as_expected
    FROM {score_sql(intake_sql.forms_to_records_sql(intake_sql.prefill_forms_sql(f"({intake_sql.EXAMPLE_CASES})")))}"""

STORED_MODEL_REPORT = f"""
    WITH pairs AS (
        SELECT 0 AS run_id, credit_score AS truth, predicted_class AS predicted
        FROM {score_sql("credit_records")} WHERE credit_score IN ('Good', 'Poor', 'Standard')),
    {CLASS_METRICS_CTES}
    SELECT * EXCLUDE (run_id) FROM reports"""

_EXAMPLE_FORMS = intake_sql.prefill_forms_sql(
    "(SELECT * RENAME (class_name AS case_name, confidence AS raw_confidence) FROM examples)"
)
REPLAYED_EXAMPLES = f"""
    WITH examples AS MATERIALIZED ({CLASS_EXAMPLES})
    SELECT case_name, row_id, raw_confidence, {PREDICTION},
        predicted_class = case_name AS as_expected
    FROM {score_sql(intake_sql.forms_to_records_sql(_EXAMPLE_FORMS))}"""

UPLOAD_METRICS = f"""{intake_sql.WITH_UPLOADS},
    pairs AS (
        SELECT upload_id AS run_id, predicted_class AS predicted,
            cells[list_position(headings, 'Credit_Score')] AS truth
        FROM {score_sql("data_lines")} JOIN headers USING (upload_id)
        WHERE truth IN ('Good', 'Poor', 'Standard')),
    {CLASS_METRICS_CTES}
    SELECT * RENAME (run_id AS upload_id) FROM metrics"""
