"""Base class for trained models that score raw records."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskframe.functions.sql import quoted
from riskframe.operators.cleaning import align_inputs, clean, extra_feature_exprs
from riskframe.schema import (
    CLASSES,
    INPUT_FIELDS,
    OK,
    field_name,
    prediction_columns,
    probability_columns,
)
from riskframe.sources.local import create_local_table


class Scorer(ABC):
    """Predicts a class, class probabilities and a confidence for raw records, without fitting."""

    classes: Sequence[str] = CLASSES

    @property
    def extra_types(self) -> Mapping[str, str]:
        """Names and types of the columns the model uses in addition to the 22 standard inputs."""
        return {}

    @property
    @abstractmethod
    def info(self) -> dict:
        """Model metadata: name, test macro-F1 (if available) and classes."""

    @abstractmethod
    def predict(self, clean_records: DataFrame) -> DataFrame:
        """Add the prediction columns to cleaned records. Non-input columns pass through."""

    def score(
        self, records_df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Score a batch or streaming DataFrame.

        Returns the ``keep`` columns (all by default) unchanged, followed by the prediction columns.
        Missing input columns are treated as null.
        """
        prediction_cols = prediction_columns(self.classes)
        if keep is None:
            keep = [name for name in records_df.columns if name not in prediction_cols]
        # Cleaning overwrites the inputs, so preserve the passthrough columns in a struct.
        passthrough_expr = f"struct({', '.join(map(quoted, keep))}) AS _kept"
        inputs_df = align_inputs(
            records_df,
            [passthrough_expr, *extra_feature_exprs(records_df, self.extra_types)],
        )
        return self.predict(clean(inputs_df)).selectExpr("_kept.*", *prediction_cols)

    def score_accepted(
        self, records_df: DataFrame, keep: Sequence[str], source_col: str
    ) -> DataFrame:
        """Score records whose ``status`` is ok. Only rejected records retain their source text."""
        is_ok = col("status") == OK
        output_cols = {
            name: when(is_ok, col(name)) for name in prediction_columns(self.classes)
        }
        output_cols[source_col] = when(~is_ok, col(source_col))
        return self.score(records_df, keep).withColumns(output_cols)

    def score_one(self, spark: SparkSession, record: Mapping[str, object]) -> dict:
        """Score one record keyed by input header or field name. NaN and None are treated as null."""
        if not isinstance(record, Mapping):
            raise TypeError(
                f"A record is a mapping of fields to values, not {type(record)}."
            )
        non_null_items = (
            (name, value)
            for name, value in record.items()
            if pd.isna(value) is not True
        )
        string_values = {field_name(name): str(value) for name, value in non_null_items}
        schema = ", ".join(
            f"{name} string" for name in (*INPUT_FIELDS, *self.extra_types)
        )
        record_df = create_local_table(spark, [string_values], schema)
        row = self.score(record_df, keep=[]).first()
        probabilities = (row[column] for column in probability_columns(self.classes))
        return {
            "predicted_class": row.predicted_class,
            "confidence": row.confidence,
            "probabilities": dict(zip(self.classes, probabilities)),
        }
