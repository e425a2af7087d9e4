"""Synthetic binned rows and training sets for the tree model tests."""

import numpy as np
from pyspark.sql.functions import col

from riskframe.models.boosting.histograms import Block
from riskframe.models.boosting.trees import Binning
from riskframe.models.preprocessing import Preprocessor
from riskframe.models.training_set import TrainingSet, repartition_for_training
from riskframe.operators.cleaning import clean
from riskframe.operators.splitting import count_by_class
from riskframe.schema import CLASSES
from tests.support import make_table


def made_up_block(n_rows, cardinalities=(4, 300)):
    """Return a ``Binning`` and a synthetic ``Block``.

    The block has five numeric features with eight bins each, plus categorical features with the
    given cardinalities. Labels depend on both feature types.
    """
    rng = np.random.default_rng(0)
    binning = Binning(np.tile(np.arange(7.0), (5, 1)), np.array(cardinalities, int))
    category_indices = [
        rng.zipf(1.5, n_rows) % (size + 1) - 1 for size in cardinalities
    ]
    bins = binning.bins(
        np.vstack([rng.integers(8, size=(5, n_rows)), *category_indices]).T
    )
    labels = (bins[0] // 3 + (bins[-1] == 1) + (rng.random(n_rows) < 0.3)).astype(
        np.int32
    ) % 3
    keys = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    return binning, Block(
        bins, labels, np.ones(n_rows), keys, rng.normal(size=(3, n_rows))
    )


def make_synthetic_records(spark):
    rows = [
        {
            "row_id": i,
            "age": str(18 + i % 60),
            "occupation": "abcdefg"[i % 7],
            "credit_score": CLASSES[(i % 60 // 20 + (i % 7 == 0)) % 3],
        }
        for i in range(600)
    ]
    return make_table(spark, "credit_records", rows)


def make_synthetic_training_set(spark):
    df = clean(repartition_for_training(make_synthetic_records(spark), 600))
    is_train = col("row_id") < 500
    fitted_preprocessor = Preprocessor(["age"], ["occupation"]).fit(df.filter(is_train))
    return TrainingSet.encode(
        fitted_preprocessor, df, is_train, count_by_class(df.filter(is_train))
    )
