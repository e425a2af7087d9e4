"""Prediction history for each form session, updated incrementally from an event stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from riskframe.models.scorer import Scorer
from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import with_row_number
from riskframe.schema import PREDICTION
from riskframe.sources.tables import open_keyed_table
from riskframe.streaming.scoring import score_forms

_EVENT_ORDER = ("event_at", "event_id")


class SessionHistory:
    """Maintains two tables: each session's latest clear event, and the predictions after it.

    Each entry is a separate row keyed by its event, so a session is never held as a single value
    and a redelivered event only upserts its own row. Entries are numbered at read time, because
    one late event would otherwise force a rewrite of all later entries in its session.

    Processing a batch does not read existing entries. Cleared entries are filtered out of ``read``
    immediately and physically removed at the next full compaction.
    """

    def __init__(self, spark: SparkSession, out_dir: str, model: Scorer) -> None:
        self._model = model
        self._clears = open_keyed_table(spark, out_dir, "session_clears")
        self._entries = open_keyed_table(spark, out_dir, "session_entries")

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. Events may arrive out of order."""
        clear_event = when(col("event_kind") == "clear", struct(*_EVENT_ORDER))
        batch_clears = events.groupBy("session_id").agg(
            F.max(clear_event).alias("new_clear")
        )
        latest_clears = Lookup.pin(
            batch_clears.join(
                self._clears.read(batch_id, near=events), "session_id", "left"
            )
            .select("session_id", "new_clear", greatest("new_clear", "last_clear"))
            .toDF("session_id", "new_clear", "last_clear")
            .dropna(subset="last_clear")
        )
        updated_clears = latest_clears.part(col("new_clear") == col("last_clear"), "*")

        visible_events = latest_clears.attach(events, ["session_id"]).filter(
            _is_visible()
        )
        self._clears.commit(updated_clears.table, number=batch_id)
        scored = score_forms(visible_events, self._model)
        self._entries.commit(scored, number=batch_id, purge=self._uncleared)

    def read(self) -> DataFrame:
        """Return the entries that have not been cleared, numbered from 1 within each session."""
        entries = self._uncleared(self._entries.read())
        numbered = with_row_number(entries, "entry_no", ["session_id"], _EVENT_ORDER)
        return numbered.select(
            "session_id", "entry_no", "event_id", "trigger_name", *PREDICTION
        )

    def _uncleared(self, entries: DataFrame) -> DataFrame:
        return (
            Lookup.pin(self._clears.read())
            .attach(entries, ["session_id"])
            .filter(_is_visible())
        )


def _is_visible() -> Column:
    return col("last_clear").isNull() | (struct(*_EVENT_ORDER) > col("last_clear"))
