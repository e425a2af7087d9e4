"""Scoring of applications, forms and messages. All functions accept batch or streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from riskframe.models.scorer import Scorer
from riskframe.operators import forms
from riskframe.sources.json_records import parse_messages


def score_forms(events: DataFrame, model: Scorer) -> DataFrame:
    """Return one prediction per submitted form, even with duplicate or late events."""
    records = forms.to_records(forms.submissions(events))
    return model.score(
        records, keep=["event_id", "session_id", "event_at", "trigger_name"]
    )


def score_messages(messages: DataFrame, model: Scorer) -> DataFrame:
    """Deduplicate messages and return each one's prediction, or its payload if it is rejected."""
    records = parse_messages(messages.dropDuplicates(["message_id"]))
    return model.score_accepted(
        records, ["message_id", "sent_at", "status", "payload"], "payload"
    )


def latest_customer_scores(applications: DataFrame, model: Scorer) -> DataFrame:
    """Return the latest scored application and the application count per non-null customer ID.

    State is one row per customer. Partial aggregation combines hot keys before the shuffle.
    """
    with_customer = applications.filter(col("customer_id").isNotNull())
    scored = model.score(
        with_customer, keep=["customer_id", "application_id", "submitted_at"]
    )
    latest = F.max(
        struct("submitted_at", "application_id", "predicted_class", "confidence")
    )
    customers = scored.groupBy("customer_id").agg(
        latest.alias("latest"), count("*").alias("n_applications")
    )
    return customers.select("customer_id", "latest.*", "n_applications")
