"""Incrementally maintained per-upload summaries that handle out-of-order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, try_divide, when

from riskframe.models.scorer import Scorer
from riskframe.operators.lookup import Lookup
from riskframe.schema import CLASSES, OK
from riskframe.session import cached
from riskframe.sources import uploads
from riskframe.sources.tables import open_keyed_table

_CLASS_COUNT_COLUMNS = tuple(f"n_{name.lower()}" for name in CLASSES)
_TOTAL_COLUMNS = ("n_rejected", *_CLASS_COUNT_COLUMNS, "confidence_total")


class IncrementalUploadScorer:
    """Scores lines as they arrive and updates each upload's running totals.

    The lowest-numbered line seen so far is treated as the header. If a lower-numbered line arrives
    later, the upload's previous lines were parsed with the wrong header, so only that upload is
    rescored from the stored lines. Each batch reads only the upload id ranges it affects from the
    summary and received-lines tables.
    """

    def __init__(self, spark: SparkSession, out_dir: str, model: Scorer) -> None:
        self._model = model
        self._received = open_keyed_table(spark, out_dir, "received_lines")
        self._accounts = open_keyed_table(spark, out_dir, "upload_accounts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of lines. Idempotent: replaying a batch has no effect."""
        with cached(uploads.drop_empty_lines(batch_df)) as lines_df:
            upload_state = Lookup.pin(self._open_accounts(lines_df, batch_id))
            restarted_uploads = upload_state.part(col("is_restarted"), "upload_id")
            to_score_df = lines_df
            if not restarted_uploads.table.isEmpty():
                to_score_df = lines_df.unionByName(
                    self._earlier_lines(restarted_uploads, batch_id)
                )
            batch_totals_df = self._totals(
                uploads.parse_lines(to_score_df, upload_state.table)
            )
            running_totals = {
                name: expr(f"nvl({name}, 0) + nvl(added.{name}, 0)")
                for name in _TOTAL_COLUMNS
            }
            updated_df = upload_state.table.join(
                batch_totals_df, "upload_id", "left"
            ).withColumns(running_totals)
            self._accounts.commit(updated_df, number=batch_id)
            self._received.commit(lines_df, number=batch_id)

    def read(self) -> DataFrame:
        """Return one summary row per upload."""
        n_scored = expr(" + ".join(_CLASS_COUNT_COLUMNS))
        mean_confidence = try_divide(col("confidence_total").cast("double"), n_scored)
        return self._accounts.read().select(
            "upload_id",
            n_scored.alias("n_scored"),
            "n_rejected",
            *_CLASS_COUNT_COLUMNS,
            mean_confidence.alias("mean_confidence"),
        )

    def _open_accounts(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each affected upload's header and stored totals (null if the header changed)."""
        stored_df = self._accounts.read(batch_id, near=lines_df)
        previous_state_df = stored_df.select("upload_id", struct("*").alias("known"))
        is_header_unchanged = col("known.header_line_no") < col("header_line_no")
        header_columns = (
            when(is_header_unchanged, col(f"known.{name}"))
            .otherwise(col(name))
            .alias(name)
            for name in ("header_line_no", "header_text")
        )
        total_columns = (
            when(is_header_unchanged, col(f"known.{name}")).alias(name)
            for name in _TOTAL_COLUMNS
        )
        affected_df = uploads.find_headers(lines_df).join(
            previous_state_df, "upload_id", "left"
        )
        return affected_df.select(
            "upload_id",
            *header_columns,
            *total_columns,
            (~is_header_unchanged).alias("is_restarted"),
        )

    def _earlier_lines(self, restarted_uploads: Lookup, batch_id: int) -> DataFrame:
        """Return the lines received in previous batches for the given uploads."""
        previous_lines_df = self._received.read(batch_id, near=restarted_uploads.table)
        return restarted_uploads.attach(previous_lines_df, ["upload_id"], "inner")

    def _totals(self, parsed_df: DataFrame) -> DataFrame:
        """Score the parsed lines and aggregate the results per upload.

        Confidences are summed as decimals so that the total does not depend on row order.
        """
        scored_df = self._model.score(parsed_df, keep=["upload_id", "status"])
        is_ok = col("status") == OK
        totals = (
            count_if(~is_ok),
            *(count_if(is_ok & (col("predicted_class") == name)) for name in CLASSES),
            F.sum(when(is_ok, col("confidence").cast("decimal(18, 4)"))),
        )
        totals_struct = struct(
            *(total.alias(name) for name, total in zip(_TOTAL_COLUMNS, totals))
        )
        return scored_df.groupBy("upload_id").agg(totals_struct.alias("added"))
