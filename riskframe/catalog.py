"""Schemas of the jobs' input and output tables, and primary keys of the mutable tables."""

from collections.abc import Mapping

from riskframe.schema import INPUT_TYPES, METRICS, RECORD_TYPES


def _ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


_METRICS_DDL = _ddl(dict.fromkeys(METRICS, "double"))
_FORM_FIELDS_DDL = """
    age int, occupation string, annual_income double, monthly_inhand_salary double,
    num_bank_accounts int, num_credit_card int, interest_rate double, num_of_loan int,
    type_of_loan array<string>, delay_from_due_date int, num_of_delayed_payment int,
    changed_credit_limit double, num_credit_inquiries int, credit_mix string,
    outstanding_debt double, credit_utilization_ratio double, credit_history_years int,
    credit_history_months int, payment_of_min_amount string, total_emi_per_month double,
    amount_invested_monthly double, payment_behaviour string, monthly_balance double
"""
_TRIAL_PARAMS_DDL = """
    n_estimators int, max_depth int, learning_rate double, subsample double,
    colsample_bytree double, colsample_bylevel double, colsample_bynode double,
    min_child_weight int, gamma double, reg_alpha double, reg_lambda double, max_delta_step int
"""
SCHEMAS = {
    "credit_records": _ddl(RECORD_TYPES),
    "applications": f"""
        application_id bigint, customer_id bigint, submitted_at timestamp, {_ddl(INPUT_TYPES)}""",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "form_events": f"""
        event_id bigint, session_id bigint, event_at timestamp, event_kind string,
        case_name string, form struct<{_FORM_FIELDS_DDL}>""",
    "record_messages": "message_id bigint, sent_at timestamp, payload string",
    "case_files": "file_id bigint, file_text string",
    "experiment_runs": f"""
        run_id bigint, attempt_id bigint, experiment_name string, run_name string,
        started_at timestamp, params array<struct<param_name string, param_value string>>,
        {_METRICS_DDL}, model_uri string""",
    "holdout_scores": """
        run_id bigint, row_id bigint, p_good double, p_poor double, p_standard double""",
    "tuning_trials": f"""
        run_id bigint, trial_no int, fold_no int, finished_at timestamp,
        params struct<{_TRIAL_PARAMS_DDL}>, fold_f1 double""",
    "model_versions": """
        version_id bigint, model_name string, version_no bigint, run_id bigint, alias_name string,
        registered_at timestamp""",
    "model_stats": "stat_name string, stat_value double",
    "model_terms": """
        term_name string, fill_value double, centre double, spread double,
        w_good double, w_poor double, w_standard double""",
    "model_aliases": "model_name string, alias_name string, version_no bigint, run_id bigint",
    "customer_scores": """
        customer_id bigint, application_id bigint, submitted_at timestamp, predicted_class string,
        confidence double, n_applications bigint""",
    "run_metrics": f"run_id bigint, n_rows bigint, {_METRICS_DDL}",
    "session_clears": "session_id bigint, last_clear struct<event_at timestamp, event_id bigint>",
    "session_entries": """
        event_id bigint, session_id bigint, event_at timestamp, trigger_name string,
        predicted_class string, confidence double,
        p_good double, p_poor double, p_standard double""",
    "received_lines": "upload_id bigint, line_no bigint, line_text string",
    "upload_accounts": """
        upload_id bigint, header_line_no bigint, header_text string, n_rejected bigint,
        n_good bigint, n_poor bigint, n_standard bigint, confidence_total decimal(28, 4)""",
}

# Primary key columns of the tables that receive row-level updates.
TABLE_KEYS = {
    "experiment_runs": ("run_id",),
    "tuning_trials": ("run_id", "trial_no", "fold_no"),
    "model_versions": ("version_id",),
    "model_aliases": ("model_name", "alias_name"),
    "customer_scores": ("customer_id",),
    "run_metrics": ("run_id",),
    "session_clears": ("session_id",),
    "session_entries": ("event_id",),
    "received_lines": ("upload_id", "line_no"),
    "upload_accounts": ("upload_id",),
}
