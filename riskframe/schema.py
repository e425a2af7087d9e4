"""Column names, roles and data types for credit records."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

ROW_ID = "row_id"
LABEL = "credit_score"
LABEL_HEADER = "Credit_Score"

# Classes in label-code order, which is also the tie-breaking order.
CLASSES = ("Good", "Poor", "Standard")
PROBABILITIES = tuple(f"p_{name.lower()}" for name in CLASSES)
PREDICTION = ("predicted_class", "confidence", *PROBABILITIES)
METRICS = ("accuracy", "macro_f1", "macro_precision", "macro_recall")

# Parse status of an incoming line or message: parsed as a record, or rejected.
OK, REJECTED = "ok", "rejected"

# Columns that identify a person or a record. They are never model inputs.
IDENTIFIERS = ("record_code", "customer_id", "month_name", "customer_name", "ssn")

# The 22 input fields as named in files and messages. Tables use the same names in lower case.
INPUT_HEADERS = (
    "Age",
    "Occupation",
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Type_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Credit_Mix",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Credit_History_Age",
    "Payment_of_Min_Amount",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Payment_Behaviour",
    "Monthly_Balance",
)
INPUT_FIELDS = tuple(header.lower() for header in INPUT_HEADERS)

CATEGORICAL_FIELDS = (
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
)
FREE_TEXT_FIELDS = ("type_of_loan", "credit_history_age")
NUMERIC_FIELDS = tuple(
    name for name in INPUT_FIELDS if name not in CATEGORICAL_FIELDS + FREE_TEXT_FIELDS
)

# Four numeric fields arrive as doubles. The other twelve are strings that may be malformed.
DOUBLE_FIELDS = (
    "num_bank_accounts",
    "num_credit_card",
    "delay_from_due_date",
    "num_credit_inquiries",
)
NUMERIC_STRING_FIELDS = tuple(
    name for name in NUMERIC_FIELDS if name not in DOUBLE_FIELDS
)
INPUT_TYPES = {
    name: "double" if name in DOUBLE_FIELDS else "string" for name in INPUT_FIELDS
}

RECORD_TYPES = {
    ROW_ID: "bigint",
    **{name: "bigint" if name == "customer_id" else "string" for name in IDENTIFIERS},
    **INPUT_TYPES,
    LABEL: "string",
}

CLEAN_FIELDS = (
    *(name for name in INPUT_FIELDS if name not in FREE_TEXT_FIELDS),
    "credit_history_age_months",
    "count_loan_types",
    "has_payday_loan",
)
DERIVED_FEATURES = (
    "debt_to_income_ratio",
    "emi_to_income_ratio",
    "invest_to_income_ratio",
    "financial_stress_index",
    "credit_hunger_score",
    "struggling_flag",
    "high_risk_utilization",
    "credit_start_age",
    "credit_mix_ordinal",
    "creditmix_x_payment",
    "creditmix_x_debt",
    "creditmix_x_interest",
)
FEATURES = (*(name for name in CLEAN_FIELDS if name != "credit_mix"), *DERIVED_FEATURES)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name in CATEGORICAL_FIELDS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FIELDS)


def field_name(header: str) -> str:
    """Normalise a header to a lower-case feature name, replacing special characters with "_"."""
    return re.sub(r"[^a-z0-9_]|^(?=\d)", "_", header.lower())


def probability_columns(classes: Sequence[str]) -> list[str]:
    """Return probability column names, using class names, or label codes if the names collide."""
    columns = [f"p_{field_name(name)}" for name in classes]
    return (
        columns
        if len(set(columns)) == len(columns)
        else [f"p_{i}" for i in range(len(columns))]
    )


def prediction_columns(classes: Sequence[str]) -> list[str]:
    """Return the output column names of a model with the given classes."""
    return ["predicted_class", "confidence", *probability_columns(classes)]


def extra_types(
    numeric_features: Sequence[str], categorical_features: Sequence[str]
) -> dict[str, str]:
    """Map each user-defined feature (one not in ``FEATURES``) to its data type."""
    feature_types = dict.fromkeys(numeric_features, "double") | dict.fromkeys(
        categorical_features, "string"
    )
    return {
        name: dtype for name, dtype in feature_types.items() if name not in FEATURES
    }


def require_features(records: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    """Return ``records``, or raise ValueError listing its columns if any feature is missing."""
    available_cols = set(map(field_name, records.columns))
    if missing := [name for name in feature_names if name not in available_cols]:
        found_cols = ", ".join(records.columns)
        raise ValueError(
            f"The listed features {missing} are missing. Columns found: {found_cols}."
        )
    return records


def require_label(records: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return ``records``, or raise ValueError listing its columns if ``label_col`` is missing."""
    if label_col.lower() not in (name.lower() for name in records.columns):
        found_cols = ", ".join(records.columns)
        raise ValueError(
            f"The label column '{label_col}' is missing. Columns found: {found_cols}."
        )
    return records
