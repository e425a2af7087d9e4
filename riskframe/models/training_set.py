"""Labelled records, encoded and weighted for classifier training."""

import math
import threading
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode, when

from riskframe.functions.classes import encode_label
from riskframe.models.preprocessing import PreprocessorModel
from riskframe.operators.encoding import Encoder
from riskframe.operators.quantiles import VALUE, exact_quantiles
from riskframe.operators.splitting import ClassSizes, balanced_weight
from riskframe.schema import LABEL, ROW_ID
from riskframe.session import checkpoint, max_group_rows

LABEL_CODE, WEIGHT = "label_code", "sample_weight"

# Training makes hundreds of passes, so partitions must amortise task overhead yet fit in memory.
# Partition count and size both scale with the square root of the row count, up to the size limit.
_ROWS_PER_SQUARED_TASK = 1_000
_MAX_ROWS_PER_TASK = 1_000_000

# A fit leaves cores idle between passes, so saturating them takes several tasks per core.
_TASKS_PER_CORE = 5

# Each tree-fitting task sends full histograms, so concurrent fits share this per-core task budget.
_TREE_TASKS_PER_CORE = 2


def repartition_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Partition and sort by row ID only, so seeded sampling is reproducible on any cluster."""
    target_partitions = math.sqrt(n_rows / _ROWS_PER_SQUARED_TASK)
    n_partitions = math.ceil(max(2, target_partitions, n_rows / _MAX_ROWS_PER_TASK))
    return df.repartition(n_partitions, ROW_ID).sortWithinPartitions(ROW_ID)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, labelled records shared across classifiers. Held-out rows have a null weight."""

    preprocessor: PreprocessorModel
    rows: DataFrame
    n_fit: int
    classes: tuple[str, ...]
    _quantiles: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False
    )
    _finding: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def encode(
        cls,
        preprocessor: PreprocessorModel,
        clean_df: DataFrame,
        is_train: Column,
        sizes: ClassSizes,
    ) -> "TrainingSet":
        """Encode records and assign balanced class weights to the training rows."""
        n_fit = sum(sizes.values())
        if n_fit == 0:
            raise ValueError("There are no labelled records to learn from.")
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(sizes)}}
        encoded_df = preprocessor.encode(clean_df).select(
            ROW_ID,
            LABEL,
            encode_label(LABEL, sizes).alias(LABEL_CODE, metadata=label_metadata),
            when(is_train, balanced_weight(sizes)).alias(WEIGHT),
            *preprocessor.encoder.columns,
        )
        return cls(preprocessor, checkpoint(encoded_df), n_fit, tuple(sizes))

    @property
    def encoder(self) -> Encoder:
        return self.preprocessor.encoder

    @property
    def n_partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()

    @property
    def n_cores(self) -> int:
        return self.rows.sparkSession.sparkContext.defaultParallelism

    def tasks_per_pass(self, n_fits: int = 1) -> int:
        """Return the task count per concurrent tree fit: at most one per core, if the rows fit."""
        tasks_per_fit = math.ceil(_TREE_TASKS_PER_CORE * self.n_cores / n_fits)
        target_tasks = min(tasks_per_fit, self.n_cores, self.n_partitions)
        return max(2, target_tasks, math.ceil(self.n_fit / _MAX_ROWS_PER_TASK))

    @property
    def fits_at_once(self) -> int:
        """Number of concurrent fits that saturates the cores. More only adds cache pressure."""
        return math.ceil(_TASKS_PER_CORE * self.n_cores / self.n_partitions)

    @property
    def classifiers_at_once(self) -> int:
        """Number of classifiers to train concurrently.

        Large datasets train sequentially, or short passes would queue behind the random forest's.
        """
        return (
            self.fits_at_once
            if self.n_fit <= max_group_rows(self.rows.sparkSession)
            else 1
        )

    @property
    def fit_rows(self) -> DataFrame:
        return self.rows.filter(col(WEIGHT).isNotNull())

    @property
    def held_out_rows(self) -> DataFrame:
        return self.rows.filter(col(WEIGHT).isNull())

    def number_quantiles(self, n_bins: int) -> np.ndarray:
        """Return cached quantile bin edges for the numeric features, indexed as [feature, edge]."""
        with self._finding:
            if n_bins not in self._quantiles:
                numeric_features = array(*self.encoder.scales)
                values_df = self.fit_rows.select(
                    posexplode(numeric_features).alias("no", VALUE)
                )
                probabilities = {f"edge_{i}": i / n_bins for i in range(1, n_bins)}
                edges_df = exact_quantiles(
                    values_df, "no", probabilities, n_rows=self.n_fit
                )
                rows = sorted(edges_df.selectExpr("no", *probabilities).collect())
                self._quantiles[n_bins] = np.array(rows)[:, 1:]
        return self._quantiles[n_bins]
