"""A small attention language model that trains on the full corpus and scores every token.

Each text is lowercased, split into words, tokenized with a public subword vocabulary and terminated
with an end-of-sequence (EOS) token. The network predicts the class of the next subword from a
context window. The most frequent subwords each have their own class; within the other classes,
probability is distributed by corpus frequency. Probabilities therefore sum to 1 over the vocabulary
without a full-vocabulary softmax.

Training runs for one epoch, split into a few rounds of parameter averaging: each partition trains a
local replica of the weights, and Spark averages the replicas. The weights therefore depend slightly
on how the corpus is partitioned. A failed task is retried from the round's initial weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from riskframe.llm.attention import Architecture, AttentionNetwork
from riskframe.llm.optimiser import Adam
from riskframe.llm.subwords import Classes, Lexicon, count_subwords
from riskframe.llm.tasks import blocks, bytes_of, apply_text_udf, iter_texts
from riskframe.llm.word_counts import WordCounts
from riskframe.llm.words import sizes_to_segment_ids, concat_ranges, is_run_start

# Each round trains on the texts whose hash bucket lies between two consecutive bounds. Early rounds
# are short because replicas that drift far from a random initialisation do not average well.
_ROUND_BOUNDS = (0, 1, 4, 16, 64)
_BLOCK_BYTES = 2**19
_WINDOW_BATCH_SIZE = 48
_LEARNING_RATE = 0.01
_LR_HALVING_STEPS = 1_000


class _Windows(NamedTuple):
    """Inputs, target classes and mask, shaped [window, position], and each window's text index."""

    inputs: np.ndarray
    targets: np.ndarray
    counts: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The vocabulary, subword classes and network weights, all of bounded size."""

    lexicon: Broadcast
    classes: Classes
    architecture: Architecture
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        word_counts: WordCounts,
        ranks: Broadcast,
        architecture: Architecture = Architecture(),
    ) -> "LanguageModel":
        """Train on all texts counted in ``word_counts``. An empty corpus gives a uniform model."""
        counts = count_subwords(word_counts, ranks)
        classes = Classes.of(counts, architecture.n_classes, architecture.n_inputs)
        lexicon = docs.sparkSession.sparkContext.broadcast(
            Lexicon.of(word_counts, ranks)
        )
        model = cls(
            lexicon, classes, architecture, architecture.initial_weights(classes.totals)
        )
        texts = docs.select(bytes_of().alias("text"))
        bucket = pmod(xxhash64("text"), lit(_ROUND_BOUNDS[-1]))
        for start, end in pairwise(_ROUND_BOUNDS):
            model = model._after_round(texts.filter(bucket.between(start, end - 1)))
        return model

    def score(self, spark: SparkSession, min_context: int = 8) -> Column:
        """Return a ``score`` column with the log10 probability of each ``text``, including EOS.

        Windows overlap by ``min_context`` subwords, which provide context but are not scored twice.
        Null and empty texts are scored as a single EOS token. Identical texts get the same score,
        and empty input produces empty output.
        """
        if not 0 <= min_context < self.architecture.window:
            raise ValueError("min_context must be at least 0 and less than the window.")

        def score_texts(texts: list[bytes]) -> pa.Array:
            return pa.array(self.log_probabilities(texts, min_context) / math.log(10))

        return apply_text_udf(
            spark, score_texts, "double", block_bytes=_BLOCK_BYTES
        ).alias("score")

    def log_probabilities(self, texts: list[bytes], min_context: int) -> np.ndarray:
        """Return the natural log probability of each text in a task's batch."""
        ids, offsets = self.lexicon.value.ids_of(texts)
        inputs, targets, mask, text_ids = self._windows(ids, offsets, min_context)
        network = AttentionNetwork(self.architecture, self.weights)
        log_probs = np.zeros(targets.shape, np.float32)
        is_first_window = is_run_start(text_ids)
        for selected, start in ((is_first_window, 0), (~is_first_window, min_context)):
            for batch in _iter_batches(np.flatnonzero(selected)):
                log_probs[batch, start:] = network.log_probabilities(
                    inputs[batch], targets[batch, start:]
                )
        in_class_log_probs = np.add.reduceat(self.classes.log_share[ids], offsets[:-1])
        return (
            np.bincount(text_ids, (log_probs * mask).sum(axis=1)) + in_class_log_probs
        )

    def _windows(self, ids: np.ndarray, offsets: np.ndarray, overlap: int) -> _Windows:
        """Split each text into overlapping windows, masking positions past its end."""
        width = self.architecture.window
        sizes = np.diff(offsets)
        n_windows = np.maximum(-((overlap - sizes) // (width - overlap)), 1)
        text_ids = sizes_to_segment_ids(n_windows)
        starts = concat_ranges(0, n_windows) * (width - overlap)

        def to_windows(values: np.ndarray) -> np.ndarray:
            return sliding_window_view(np.pad(values, (0, width)), width)[
                offsets[text_ids] + starts
            ]

        mask = np.arange(width) < (sizes[text_ids] - starts)[:, None]
        # Shifting right puts an EOS token before each text, which doubles as its start token.
        inputs = np.roll(self.classes.input_of[ids], 1)
        return _Windows(
            to_windows(inputs), to_windows(self.classes.class_of[ids]), mask, text_ids
        )

    def _after_round(self, texts: DataFrame) -> "LanguageModel":
        replicas = texts.mapInArrow(
            self._train_copy, "place bigint, weight float, n_steps bigint"
        )
        weighted_mean = F.sum(col("weight").cast("double") * col("n_steps")) / F.sum(
            "n_steps"
        )
        means = (
            replicas.groupBy("place")
            .agg(weighted_mean)
            .toArrow()
            .sort_by("place")
            .column(1)
        )
        return (
            replace(self, weights=means.to_numpy().astype(np.float32))
            if len(means)
            else self
        )

    def _train_copy(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weights, n_steps = self.weights.copy(), 0
        network = AttentionNetwork(self.architecture, weights)
        optimiser = Adam(weights)
        for texts in blocks(iter_texts(record_batches), _BLOCK_BYTES):
            *arrays, text_ids = self._windows(*self.lexicon.value.ids_of(texts), 0)
            for batch in _iter_batches(
                np.random.default_rng(n_steps).permutation(len(text_ids))
            ):
                learning_rate = _LEARNING_RATE / math.sqrt(
                    1 + 3 * n_steps / _LR_HALVING_STEPS
                )
                optimiser.step(
                    network.gradient(*(array[batch] for array in arrays)), learning_rate
                )
                n_steps += 1
        if n_steps:
            indices = np.arange(len(weights))
            step_counts = np.full(len(weights), n_steps)
            yield pa.record_batch(
                {"place": indices, "weight": weights, "n_steps": step_counts}
            )


def _iter_batches(window_indices: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(window_indices), _WINDOW_BATCH_SIZE):
        yield window_indices[start : start + _WINDOW_BATCH_SIZE]
