"""Synthetic edge-case rows for every rule, grouped by table. Malformed values are intentional."""

import json
from datetime import UTC, datetime, timedelta
from math import inf, nan
from riskframe.schema import (
    CATEGORICAL_FIELDS,
    METRICS,
    NUMERIC_STRING_FIELDS,
    DOUBLE_FIELDS,
)

# IDs start above those in the source tables to avoid collisions.
BASE_ID = 10**9


def at(minute):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minute)


def _with_ids(id_column, rows):
    return [{id_column: BASE_ID + index, **row} for index, row in enumerate(rows)]


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


_INPUTS = [
    {},
    *(
        dict.fromkeys(NUMERIC_STRING_FIELDS, text)
        for text in (
            "",
            "-1",
            "0",
            "100",
            "1e999",
            "8d",
            "\xa0_2_0_\n",
            "35",
            "nan",
            "1e12",
        )
    ),
    *(dict.fromkeys(DOUBLE_FIELDS, number) for number in (nan, inf, -inf, -1.0, 0.0)),
    *(
        dict.fromkeys(CATEGORICAL_FIELDS, text)
        for text in (" NM ", "yES", "a=b", "It's", "\u3000")
    ),
    {"occupation": "Caf\u00e9", "monthly_balance": "5"},
    {"occupation": "Cafe\u0301", "annual_income": "1"},
    {"occupation": "\U0001f600", "monthly_balance": "-7"},
    {"occupation": "\uffee"},
    {"type_of_loan": ",", "credit_history_age": "about 2.5\tYEARS and 14 months or so"},
    {
        "type_of_loan": "Auto Loan, " * 2000 + "PAYDAY LOANS",
        "credit_history_age": "7 Years",
    },
]
_LABELS = ("Good", "Poor", "Standard", "Good", None, "good", "Poor ", "")

_PAYLOADS = (
    None,
    "",
    "null",
    "7",
    '[{"Age": 3}]',
    '{"Age": 3',
    " {} ",
    '{"age": 30, "Age": "_41_", "Annual_Income": 1.5e4, "Occupation": "A\\u00e9\\"", "x": [{}]}',
    '{"Num_Credit_Card": "4_", "Monthly_Balance": -0.000000125, "Credit_Mix": null}',
)
_MESSAGES = _with_ids(
    "message_id", [{"sent_at": at(0), "payload": text} for text in _PAYLOADS]
)

_CASE_FILES = (
    None,
    "[]",
    '{"cases": {"Good": ',
    '{"source": "by hand", "cases": {}}',
    json.dumps(
        {"source": None, "cases": {"Good": {}, "good": {"Age": 5}, "Poor": None}},
        indent=1,
    ),
)

_SCORES = _rows(
    "run_id row_id p_good p_poor p_standard",
    (BASE_ID, BASE_ID, 0.4, 0.4, 0.2),
    (BASE_ID, BASE_ID + 1, 0.2, 0.4, 0.4),
    (BASE_ID, BASE_ID + 2, nan, 0.4, 0.4),
    (BASE_ID, BASE_ID + 3, 0.40001, 0.3, 0.3),
    (BASE_ID, BASE_ID + 4, 0.1, 0.1, 0.8),
    (BASE_ID, -1, 0.1, 0.1, 0.8),
    (BASE_ID + 1, BASE_ID, None, inf, 0.0),
    (2 * BASE_ID, BASE_ID, -2.0, -1.0, -3.0),
)


def _make_run_row(
    attempt, minute, score, uri="models/x", params=None, experiment="odd"
):
    return {
        "attempt_id": BASE_ID + attempt,
        "experiment_name": experiment,
        "run_name": "forest",
        "started_at": at(minute),
        "params": params,
        **dict.fromkeys(METRICS, score),
        "model_uri": uri,
    }


def _make_trial_rows(trial_no, scores, params=None):
    trial = {
        "run_id": BASE_ID,
        "trial_no": trial_no,
        "finished_at": at(0),
        "params": params,
    }
    return [
        {**trial, "fold_no": fold_no, "fold_f1": score}
        for fold_no, score in enumerate(scores)
    ]


_TRIALS = [
    *_make_trial_rows(0, [0.9, 0.9, nan, 0.9, 0.9, 0.9]),
    *_make_trial_rows(1, [0.1, 0.2, 0.3, 0.4, 0.7]),
    *_make_trial_rows(2, [0.7, 0.4, 0.3, 0.2, 0.1], {"max_depth": 3}),
    *_make_trial_rows(3, [None]),
]
