"""Convert encoded rows to blocks of binned features for tree training and scoring."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit

from riskframe.models.boosting.histograms import Block
from riskframe.models.boosting.trees import Binning
from riskframe.models.memory import reuse_freed_memory
from riskframe.models.training_set import LABEL_CODE, WEIGHT, TrainingSet
from riskframe.operators.encoding import Encoder
from riskframe.operators.splitting import shuffle_key
from riskframe.session import ship_package

# Small pieces repartition evenly, and large blocks amortize the fixed cost of their histograms.
_ROWS_PER_PIECE = 512
_PIECES_PER_BLOCK = 256

# Column-at-a-time tree scoring needs batches larger than Spark's default.
_MIN_SCORING_BATCH_ROWS = 50_000


def fit_binning(data: TrainingSet, max_bins: int) -> Binning:
    """Bin numeric features by quantile. A value that fills more than one bin gets its own."""
    quantiles = data.number_quantiles(max_bins)
    is_repeated = np.diff(quantiles, append=np.inf) == 0
    sizes = np.array(
        [block.size for block in data.encoder.vocabulary.blocks.values()], int
    )
    return Binning(
        np.where(is_repeated, np.nextafter(quantiles, -np.inf), quantiles), sizes
    )


def build_cached_blocks(
    rows: DataFrame,
    encoder: Encoder,
    binning: Binning,
    seed: int,
    n_partitions: int,
    n_margins: int = 0,
) -> RDD:
    """Bin the rows once and cache them in ``n_partitions`` partitions of roughly equal size."""
    ship_package(rows.sparkSession)
    weight = coalesce(WEIGHT, lit(0.0))
    key = shuffle_key("subsample", seed)
    df = rows.select(_build_input_column(encoder), LABEL_CODE, weight, key)
    df = df.toDF("inputs", "label", "weight", "key")
    pack = partial(_pack, binning)
    if n_partitions == 1:
        pieces = df.coalesce(1).mapInArrow(pack, "piece binary")
    else:
        pieces = df.mapInArrow(pack, "piece binary").repartition(n_partitions)
    blocks = pieces.rdd.mapPartitions(partial(_unpack, n_margins))
    # Other storage levels would decompress the blocks on every pass.
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def probabilities_from_bins(
    encoder: Encoder,
    binning: Binning,
    predict_proba: Callable[[np.ndarray], np.ndarray],
) -> Column:
    """Apply a model that maps bins [feature, row] to probabilities [row, class]."""

    @arrow_udf("array<double>")
    def class_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reuse_freed_memory()
        for bins in _coalesce_batches(_binned(inputs, binning) for inputs in batches):
            probs = predict_proba(bins)
            offsets = np.arange(len(probs) + 1, dtype=np.int32) * probs.shape[1]
            yield pa.ListArray.from_arrays(offsets, probs.ravel())

    return class_probabilities(_build_input_column(encoder))


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge batches of bins [feature, row] into fewer, larger ones, preserving row order."""
    buffer, n_rows = [], 0
    for bins in batches:
        buffer.append(bins)
        n_rows += bins.shape[1]
        if n_rows >= _MIN_SCORING_BATCH_ROWS:
            yield np.hstack(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def _build_input_column(encoder: Encoder) -> Column:
    """Build an array of numeric features, then each one-hot block's active index (-1 if none)."""
    slots = (f"double(nvl({name}, -1))" for name in encoder.slot_columns)
    return expr(f"array({', '.join([*encoder.scales, *slots])})")


def _binned(inputs: pa.Array, binning: Binning) -> np.ndarray:
    return binning.bins(
        inputs.flatten().to_numpy().reshape(len(inputs), binning.n_features)
    )


def _pack(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for inputs, *other_columns in (batch.columns for batch in batches):
        labels, weights, keys = (column.to_numpy() for column in other_columns)
        fields = _binned(inputs, binning), labels, weights, keys.view(np.uint64)
        pieces = [
            pickle.dumps(
                [field[..., start : start + _ROWS_PER_PIECE] for field in fields]
            )
            for start in range(0, len(inputs), _ROWS_PER_PIECE)
        ]
        yield pa.record_batch({"piece": pa.array(pieces, pa.binary())})


def _unpack(n_margins: int, rows: Iterable[Row]) -> Iterator[Block]:
    for pieces in batched((pickle.loads(row.piece) for row in rows), _PIECES_PER_BLOCK):
        bins, *other_fields = (np.concatenate(parts, axis=-1) for parts in zip(*pieces))
        yield Block(bins, *other_fields, np.zeros((n_margins, bins.shape[1])))
