"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from riskframe.plans.intake_sql import (
    MESSAGES,
    SUBMITTED_FORMS,
    WITH_UPLOADS,
    forms_to_records_sql,
)
from riskframe.plans.scoring_sql import PREDICTION, score_sql

APPLICATION_LOG = f"SELECT application_id, submitted_at, {PREDICTION} FROM {score_sql('applications')}"

FORM_HISTORY = f"""
    SELECT event_id, session_id, event_at, trigger_name, {PREDICTION}
    FROM {score_sql(forms_to_records_sql(SUBMITTED_FORMS))}"""

MESSAGE_RESULTS = f"""
    SELECT message_id, sent_at, status, {PREDICTION} FROM {score_sql(MESSAGES)} WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT message_id, sent_at, status FROM {MESSAGES} WHERE status = 'rejected'"""

LATEST_CUSTOMER_SCORES = f"""
    SELECT customer_id, application_id, submitted_at, predicted_class, confidence,
        count(*) OVER (PARTITION BY customer_id) AS n_applications
    FROM {score_sql("applications")} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY submitted_at DESC NULLS LAST, application_id DESC) = 1"""

SESSION_HISTORY = f"""
    SELECT session_id,
        row_number() OVER (PARTITION BY session_id ORDER BY event_at, event_id) AS entry_no,
        event_id, trigger_name, {PREDICTION}
    FROM ({FORM_HISTORY}) entry
    WHERE NOT EXISTS (
        SELECT 1 FROM form_events later
        WHERE later.event_kind = 'clear' AND later.session_id = entry.session_id
            AND (later.event_at, later.event_id) > (entry.event_at, entry.event_id))"""

UPLOAD_SUMMARIES = f"""{WITH_UPLOADS}
    SELECT upload_id, count(*) FILTER (status = 'ok') AS n_scored,
        count(*) FILTER (status = 'rejected') AS n_rejected,
        count(*) FILTER (status = 'ok' AND predicted_class = 'Good') AS n_good,
        count(*) FILTER (status = 'ok' AND predicted_class = 'Poor') AS n_poor,
        count(*) FILTER (status = 'ok' AND predicted_class = 'Standard') AS n_standard,
        avg(confidence) FILTER (status = 'ok') AS mean_confidence
    FROM headers LEFT JOIN {score_sql("data_lines")} USING (upload_id) GROUP BY upload_id"""
