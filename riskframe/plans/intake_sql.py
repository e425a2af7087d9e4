"""DuckDB SQL for parsing uploads, messages, example files and forms."""

from riskframe.plans.cleaning_sql import (
    INPUTS,
    clean_for_display_sql,
    finite,
    number,
    strip_whitespace,
)
from riskframe.schema import INPUT_HEADERS, NUMERIC_FIELDS

_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_LOAN = "(Auto|Credit-Builder|Personal|Home Equity|Payday|Mortgage|Student|Debt Consolidation) Loan"
_CHOICES = {
    "credit_mix": ("Good|Standard|Bad", "Standard"),
    "payment_of_min_amount": ("No|Yes", "No"),
    "payment_behaviour": (
        "(Low|High)_spent_(Small|Medium|Large)_value_payments",
        "Low_spent_Small_value_payments",
    ),
}

# Numeric form fields, mapped to (default, minimum, maximum).
_FORM_NUMBERS = {
    "age": (30, 18, 100),
    "annual_income": (50000, 0, "NULL"),
    "monthly_inhand_salary": (4000, 0, "NULL"),
    "num_bank_accounts": (3, 0, "NULL"),
    "num_credit_card": (3, 0, "NULL"),
    "interest_rate": (15, 0, "NULL"),
    "num_of_loan": (2, 0, "NULL"),
    "delay_from_due_date": (5, "NULL", "NULL"),
    "num_of_delayed_payment": (3, 0, "NULL"),
    "changed_credit_limit": (5, "NULL", "NULL"),
    "num_credit_inquiries": (3, 0, "NULL"),
    "outstanding_debt": (1000, 0, "NULL"),
    "credit_utilization_ratio": (30, 0, 100),
    "credit_history_years": (5, 0, 60),
    "credit_history_months": (0, 0, 11),
    "total_emi_per_month": (150, 0, "NULL"),
    "amount_invested_monthly": (200, 0, "NULL"),
    "monthly_balance": (800, "NULL", "NULL"),
}

_CELLS_BY_HEADER = ", ".join(
    f"cells[list_position(headings, '{header}')] AS {header.lower()}"
    for header in INPUT_HEADERS
)

# WITH clause that defines CTEs for each upload's header and parsed data lines.
WITH_UPLOADS = f"""
    WITH split AS (
        SELECT upload_id, line_no, line_text,
            line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
            if(is_header, regexp_replace(line_text, '^\\x{{FEFF}}', ''), line_text) AS line,
            [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS pieces
        FROM upload_lines WHERE line_text != ''),
    headers AS (SELECT upload_id, pieces AS headings FROM split WHERE is_header),
    data_lines AS MATERIALIZED (
        SELECT upload_id, line_no, status, cells, {_CELLS_BY_HEADER}
        FROM (
            SELECT *,
                if(len(string_split(line_text, '"')) % 2 = 0 OR len(pieces) > len(headings),
                    'rejected', 'ok') AS status,
                CASE WHEN status = 'ok' THEN list_resize(
                    [if(piece IN {_MISSING}, NULL, piece) FOR piece IN pieces], len(headings))
                END AS cells
            FROM split JOIN headers USING (upload_id) WHERE NOT is_header))"""

UPLOADED_RECORDS = f"{WITH_UPLOADS} SELECT * EXCLUDE (cells) FROM data_lines"

UPLOAD_HEADERS = f"""{WITH_UPLOADS}
    SELECT upload_id, len(headings)::INTEGER AS n_columns,
        [h FOR h IN {list(INPUT_HEADERS)} IF NOT list_contains(headings, h)] AS missing_columns,
        [h FOR h IN headings IF h NOT IN {INPUT_HEADERS}] AS other_columns,
        list_contains(headings, 'Credit_Score') AS has_label,
        count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'rejected') AS n_rejected
    FROM headers LEFT JOIN data_lines USING (upload_id) GROUP BY upload_id, headings"""


def _json_object(text_expr: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text_expr} AS JSON)) = 'OBJECT' THEN {text_expr}::JSON END"


def _json_field(header: str) -> str:
    text_expr = f"(record ->> '$.{header}')"
    return f"{number(text_expr) if header.lower() in NUMERIC_FIELDS else text_expr} AS {header.lower()}"


_JSON_FIELDS = ", ".join(map(_json_field, INPUT_HEADERS))

MESSAGES = f"""(
    SELECT message_id, sent_at, if(record IS NULL, 'rejected', 'ok') AS status, {_JSON_FIELDS}
    FROM (SELECT DISTINCT *, {_json_object("payload")} AS record FROM record_messages))"""

MESSAGE_RECORDS = f"SELECT * EXCLUDE (sent_at) FROM {MESSAGES}"

EXAMPLE_CASES = f"""
    SELECT file_id, case_name, source_tag, {_JSON_FIELDS}
    FROM (
        SELECT file_id, coalesce(content ->> '$.source', 'unknown') AS source_tag,
            unnest(json_keys(content, '$.cases')) AS case_name,
            unnest(content -> '$.cases.*') AS record
        FROM (SELECT file_id, {_json_object("file_text")} AS content FROM case_files))
    WHERE json_type(record) = 'OBJECT'"""


def prefill_forms_sql(records: str) -> str:
    """Build a subquery that prefills forms from display-cleaned records, keeping other columns."""
    history_pattern = "'^([0-9]{1,9}) Years and ([0-9]{1,9}) Months$'"
    numeric_exprs = (
        f"coalesce({name}, {spec[0]}) AS {name}" for name, spec in _FORM_NUMBERS.items()
    )
    choice_exprs = (
        f"if(regexp_full_match({name}, '{allowed_pattern}'), {name}, '{default}') AS {name}"
        for name, (allowed_pattern, default) in _CHOICES.items()
    )
    return f"""(
        SELECT * REPLACE (
            {", ".join(numeric_exprs)}, {", ".join(choice_exprs)}, coalesce(occupation, '') AS occupation,
            [{strip_whitespace("kind")} FOR kind IN string_split(coalesce(type_of_loan, ''), ',')
                IF regexp_full_match({strip_whitespace("kind")}, '{_LOAN}')] AS type_of_loan)
        FROM (
            SELECT * EXCLUDE (credit_history_age),
                TRY_CAST(regexp_extract(credit_history_age, {history_pattern}, 1) AS INTEGER)
                    AS credit_history_years,
                TRY_CAST(regexp_extract(credit_history_age, {history_pattern}, 2) AS INTEGER)
                    AS credit_history_months
            FROM {records}))"""


def forms_to_records_sql(forms: str) -> str:
    """Build a subquery that converts forms to raw records, keeping other columns."""
    numeric_exprs = ", ".join(
        f"{finite(f'{name}::DOUBLE')} AS {name}" for name in NUMERIC_FIELDS
    )
    return f"""(
        SELECT * REPLACE (
                nullif(occupation, '') AS occupation,
                nullif(monthly_inhand_salary, 0) AS monthly_inhand_salary,
                CASE WHEN type_of_loan IS NOT NULL
                    THEN coalesce(array_to_string(type_of_loan, ', '), '') END AS type_of_loan),
            credit_history_years || ' Years and ' || credit_history_months || ' Months'
                AS credit_history_age
        FROM (SELECT * REPLACE ({numeric_exprs}) FROM {forms}))"""


PREFILLED_FORMS = f"""
    SELECT row_id,
        {INPUTS.replace("credit_history_age", "credit_history_years, credit_history_months")}
    FROM {prefill_forms_sql(clean_for_display_sql("credit_records"))}"""

SUBMITTED_FORMS = """(
    SELECT event_id, session_id, event_at,
        coalesce(nullif(case_name, ''), 'manual') AS trigger_name, form.*
    FROM (SELECT DISTINCT * FROM form_events) WHERE event_kind = 'predict' AND form IS NOT NULL)"""

FORM_RECORDS = f"SELECT event_id, {INPUTS} FROM {forms_to_records_sql(SUBMITTED_FORMS)}"

_VALIDATION_RULES = {
    "occupation": "",
    "type_of_loan": f"""
        WHEN len([kind FOR kind IN type_of_loan IF regexp_full_match(kind, '{_LOAN}')])
            < len(type_of_loan) THEN 'not_offered'""",
    **{
        name: f"WHEN NOT regexp_full_match({name}, '{allowed_pattern}') THEN 'not_offered'"
        for name, (allowed_pattern, _) in _CHOICES.items()
    },
    **{
        name: f"""WHEN isnan({name}) THEN 'missing'
            WHEN {name} < {min_value} THEN 'below' WHEN {name} > {max_value} THEN 'above'"""
        for name, (_, min_value, max_value) in _FORM_NUMBERS.items()
    },
}
_VALIDATION_RESULTS = " UNION ALL ".join(
    f"""SELECT event_id, '{name}' AS field_name,
        CASE WHEN {name} IS NULL THEN 'missing' {when_clauses} END AS reason FROM forms"""
    for name, when_clauses in _VALIDATION_RULES.items()
)
FORM_VIOLATIONS = f"""
    WITH forms AS MATERIALIZED {SUBMITTED_FORMS}
    SELECT * FROM ({_VALIDATION_RESULTS}) WHERE reason IS NOT NULL"""
