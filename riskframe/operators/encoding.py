"""Feature encoding: impute and standardise numeric features, and one-hot encode categoricals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    lit,
    map_from_arrays,
    min_by,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from riskframe.functions.numbers import fill_null
from riskframe.functions.sql import quoted, sql_double, with_sql_columns
from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import with_row_number
from riskframe.operators.quantiles import QuantileMethod, column_quantiles
from riskframe.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskframe.session import checkpoint, max_broadcast_bytes

FEATURES_COL = "features"

# Standardised values are clamped to this magnitude so that their weighted sums cannot overflow.
_MAX_STANDARDISED_VALUE = 1e300

# Spark ML stores a name for every vector slot in the column metadata, which is sent to each task.
_METADATA_BYTES_PER_SLOT = 200


class ScalingParams(NamedTuple):
    """Imputation and scaling parameters for a numeric feature. All None if it was always null."""

    fill_value: float | None
    centre: float | None
    spread: float | None

    def standardised(self, feature: str) -> str:
        """Return a SQL expression for the feature's standardised value, which is never null."""
        if self.fill_value is None:
            return "0D"
        fill, mean, stddev = map(
            sql_double, (self.fill_value, self.centre, self.spread or 1.0)
        )
        limit = sql_double(_MAX_STANDARDISED_VALUE)
        z_score = f"(coalesce({feature}, {fill}) - {mean}) / {stddev}"
        return f"greatest(least(nanvl({z_score}, 0D), {limit}), -{limit})"


class OneHotBlock(NamedTuple):
    """The one-hot block size of a categorical feature, and the category used to impute nulls."""

    size: int = 0
    fill_category: str | None = None


def slot_column(feature: str) -> str:
    """Return the name of the column holding a feature's category index in its one-hot block."""
    return f"{feature}_slot"


def compute_scaling_params(
    df: DataFrame,
    quantile_method: QuantileMethod,
    names: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute each feature's median, and its mean and population stddev after median imputation.

    The post-imputation moments are derived from the original ones, which avoids a second pass.
    """
    profile_df = column_quantiles(
        df, names, {"fill_value": 0.5}, quantile_method, moments=True
    )
    n_filled = col("n_rows") - col("n_values")
    null_fraction = try_divide(n_filled, col("n_rows"))
    delta = col("fill_value") - col("mean")
    mean = col("mean") + null_fraction * delta
    stddev = sqrt(
        (1 - null_fraction) * (col("variance") + null_fraction * delta * delta)
    )
    return profile_df.select(
        "feature_name",
        n_filled.alias("n_filled"),
        "fill_value",
        when(col("is_constant"), col("fill_value")).otherwise(mean).alias("centre"),
        when(col("is_constant"), 1.0).otherwise(stddev).alias("spread"),
    )


def count_categories(
    df: DataFrame, names: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Count the rows for each non-null category of each feature."""
    long_df = df.unpivot([], list(names), "feature_name", "category")
    counts_df = long_df.groupBy("feature_name", "category").agg(
        count("category").alias("n_rows")
    )
    return counts_df.filter(col("n_rows") > 0)


def find_unseen_categories(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the categories in the new data that are not in the training data, with row counts."""
    return count_categories(new_df).join(
        count_categories(train_df), ["feature_name", "category"], "left_anti"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps each category seen in training to its slot index.

    Stored as a table because free-text features have unbounded cardinality.
    """

    slots: Lookup
    blocks: Mapping[str, OneHotBlock]

    @classmethod
    def learn(
        cls, df: DataFrame, names: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "Vocabulary":
        """Index each feature's categories in code point order, and find its mode."""
        counts_df = count_categories(df, names or CATEGORICAL_FEATURES)
        counts_df = checkpoint(counts_df.filter(col("feature_name").isin(*names)))
        indexed_df = with_row_number(
            counts_df, "slot_no", ["feature_name"], ["category"], start=0
        )
        slots = Lookup.pin(indexed_df.withColumn("slot_no", col("slot_no").cast("int")))
        mode = min_by("category", struct(-col("n_rows"), "slot_no"))
        summary = slots.table.groupBy("feature_name").agg(count("*"), mode).collect()
        blocks = {
            name: OneHotBlock(size, fill_category)
            for name, size, fill_category in summary
        }
        return cls(slots, {name: blocks.get(name, OneHotBlock()) for name in names})

    def to_table(self) -> DataFrame:
        """Return one row per feature and category, with ``slot_no``, ``n_rows`` and ``is_fill``."""
        fill_categories = map_from_arrays(
            lit(list(self.blocks)).cast("array<string>"),
            lit([block.fill_category for block in self.blocks.values()]).cast(
                "array<string>"
            ),
        )
        is_fill = (col("category") == fill_categories[col("feature_name")]).alias(
            "is_fill"
        )
        return self.slots.table.select(
            "feature_name", "category", "slot_no", "n_rows", is_fill
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each category with its slot index. Unseen categories get a null index."""
        for name, block in self.blocks.items():
            slots = self.slots.part(
                col("feature_name") == name,
                col("category").alias(name),
                col("slot_no").alias(slot_column(name)),
            )
            imputed_df = df.withColumn(name, fill_null(name, block.fill_category))
            df = slots.attach(imputed_df, [name]).drop(name)
        return df


@dataclass(frozen=True)
class Encoder:
    """Fitted encoder for a model's input features."""

    scales: Mapping[str, ScalingParams]
    vocabulary: Vocabulary

    @property
    def slot_columns(self) -> list[str]:
        return [slot_column(name) for name in self.vocabulary.blocks]

    @property
    def columns(self) -> list[str]:
        """The encoded column names: numeric features, then category slots."""
        return [*self.scales, *self.slot_columns]

    @property
    def block_starts(self) -> dict[str, int]:
        """The offset of each categorical feature's one-hot block in the feature vector."""
        blocks = self.vocabulary.blocks
        offsets = accumulate(
            (block.size for block in blocks.values()), initial=len(self.scales)
        )
        return dict(zip(blocks, offsets))

    @property
    def vector_size(self) -> int:
        return len(self.scales) + sum(
            block.size for block in self.vocabulary.blocks.values()
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace all features with encoded columns. Other columns pass through and come first."""
        features = {
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            *self.scales,
            *self.vocabulary.blocks,
        }
        passthrough_cols = [quoted(name) for name in df.columns if name not in features]
        scaling_exprs = {
            name: params.standardised(name) for name, params in self.scales.items()
        }
        encoded_df = with_sql_columns(self.vocabulary.encode(df), scaling_exprs)
        return encoded_df.selectExpr(*passthrough_cols, *self.columns)

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add a sparse feature vector to encoded rows: numeric features, then one-hot blocks."""
        if self.vector_size * _METADATA_BYTES_PER_SLOT > max_broadcast_bytes(
            df.sparkSession
        ):
            return df.withColumn(FEATURES_COL, self._nameless_vector())
        sizes = {
            name: block.size
            for name, block in self.vocabulary.blocks.items()
            if block.size
        }
        index_cols = [f"_{name}_level" for name in sizes]
        one_hot_cols = [f"_{name}_one_hot" for name in sizes]
        for index_col, (name, size) in zip(index_cols, sizes.items()):
            # Unseen categories map to an extra index, which the one-hot encoder drops. Setting
            # the cardinality in the metadata saves the encoder a pass over the data.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            column = fill_null(slot_column(name), size).alias(
                index_col, metadata=metadata
            )
            df = df.select("*", column)
        if sizes:
            encoder = OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=[*self.scales, *one_hot_cols], outputCol=FEATURES_COL
        )
        return assembler.transform(df).drop(*index_cols, *one_hot_cols)

    def _nameless_vector(self) -> Column:
        """Build the same feature vector without per-slot metadata.

        Constructs Spark's underlying struct and converts it to ``VectorUDT`` via a JSON round trip.
        """
        n_numeric = len(self.scales)
        offsets = self.block_starts
        index_sql = ", ".join(
            f"{offset} + {slot_column(name)}" for name, offset in offsets.items()
        )
        active_indices = f"array_compact(array({index_sql}))"
        sparse_sql = f"""struct(
            0Y AS type,
            {self.vector_size} AS size,
            sequence(0, {n_numeric - 1}) || {active_indices} AS indices,
            array({", ".join(self.scales)}) || array_repeat(1D, size({active_indices})) AS `values`)"""
        return from_json(to_json(array(expr(sparse_sql))), ArrayType(VectorUDT()))[0]
