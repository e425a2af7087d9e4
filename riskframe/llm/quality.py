"""Document quality ranking learned from pairwise preferences and thresholded at a quantile.

In the Bradley-Terry model each document has a strength, here a linear function of its text
features. The probability of preferring one document to another is the sigmoid of their strength
difference. The weights minimise the logistic loss on a bounded sample of pairs. Strengths and their
quantiles are computed over all documents.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, xxhash64

from riskframe.llm.tasks import apply_text_udf
from riskframe.llm.words import TokenizedTexts, list_array, is_run_start

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    " \t",
    ".,;:'\"()-",
    "!?",
    "#$%&*",
    "|<>[]{}\\/^~`_=+@",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], int
)
_N_WORD_BUCKETS = 128
_N_FEATURES = 2 * (len(_BYTE_CLASSES) + 9) + 2 + _N_WORD_BUCKETS

# Pseudocounts smooth the ratios, so one unusual byte, word or line cannot dominate a short text.
_IMAGINED_BYTES = 20
_IMAGINED_WORDS = 4
_IMAGINED_LINES = 2

_PAIRS_PER_DOCUMENT = 4
_PAIR_BATCH_SIZE = 2_000
_PENALTY = 1e-6
_MAX_NEWTON_STEPS = 30
# Strengths are quantised to this step so that their exact distribution fits in a small table.
_STRENGTH_STEP = 2.0**-8


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row per text of character, line, length and word features, roughly in [0, 1]."""
    words = TokenizedTexts(texts)
    n_texts = len(texts)
    n_words = words.counts[:, None] + _IMAGINED_WORDS
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    char_ratios = (
        histograms
        @ _BYTE_CLASS_MATRIX
        / (histograms.sum(axis=1)[:, None] + _IMAGINED_BYTES)
    )
    word_counts = (
        words.total(~is_run_start(words.hashes + words.owners.view(np.uint64))),
        words.total(words.lengths <= 3),
        words.total(words.lengths > 15),
        *(words.n_repeated(ngram_size) for ngram_size in (1, 2, 5)),
    )
    line_ratios = list(map(_compute_line_ratios, texts))
    ratios = np.hstack(
        [char_ratios, np.column_stack(word_counts) / n_words, line_ratios]
    )
    bins = words.owners * _N_WORD_BUCKETS + (words.hashes % _N_WORD_BUCKETS).view(
        np.int64
    )
    term_freqs = (
        np.bincount(bins, minlength=n_texts * _N_WORD_BUCKETS).reshape(n_texts, -1)
        / n_words
    )
    return np.hstack(
        [ratios, np.sqrt(ratios), np.log(n_words) / 10, n_words**-0.5, term_freqs]
    )


def _compute_line_ratios(text: bytes) -> list[float]:
    """Return the fractions of lines that are first repeats, later repeats or lack end punctuation."""
    counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    n_lines = counts.total()
    n_repeated = sum(count > 1 for count in counts.values())
    n_unterminated = sum(
        count for line, count in counts.items() if line[-1] not in b'.!?"'
    )
    line_counts = n_repeated, n_lines - len(counts) - n_repeated, n_unterminated
    return [count / (n_lines + _IMAGINED_LINES) for count in line_counts]


class Examples(NamedTuple):
    """Features and binary quality labels for a bounded sample of documents."""

    features: np.ndarray
    is_good: np.ndarray

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 10_000
    ) -> "Examples":
        """Sample at most ``max_rows`` labels (doc_id, quality) deterministically by id hash.

        Labels that are null, not 0 or 1, conflicting or without a matching document are dropped.
        """
        valid_df = labels.select("doc_id", col("quality").cast("int")).filter(
            "quality IN (0, 1)"
        )
        averaged_df = (
            valid_df.dropna().groupBy("doc_id").agg(avg("quality").alias("quality"))
        )
        matched_df = averaged_df.filter("quality IN (0, 1)").join(
            docs.select("doc_id"), "doc_id", "semi"
        )
        sample = (
            matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows).toArrow()
        )
        ids = sample["doc_id"].to_numpy()
        return cls(
            _collect_features_by_id(docs, ids), sample["quality"].to_numpy() == 1
        )

    def preferences(self, seed: int = 0) -> np.ndarray:
        """Return feature differences (good minus bad) for a few random pairs per example."""
        good = self.features[self.is_good]
        bad = self.features[~self.is_good]
        n_pairs = (
            _PAIRS_PER_DOCUMENT * len(self.features) if len(good) and len(bad) else 0
        )
        rng = np.random.default_rng(seed)
        good_idx, bad_idx = (
            rng.permutation(n_pairs) % max(len(group), 1) for group in (good, bad)
        )
        return good[good_idx] - bad[bad_idx]


def _collect_features_by_id(docs: DataFrame, ids: np.ndarray) -> np.ndarray:
    """Collect features for a bounded list of existing ids, deduplicating to one text per id."""

    def compute_features(texts: list[bytes]) -> pa.Array:
        values = extract_text_features(texts).astype(np.float32).ravel()
        return list_array(np.arange(len(texts) + 1) * _N_FEATURES, values)

    spark = docs.sparkSession
    ids_df = broadcast(spark.createDataFrame(pa.table({"doc_id": np.unique(ids)})))
    texts_df = docs.select("doc_id", "text").join(ids_df, "doc_id", "semi")
    features_df = texts_df.withColumn(
        "features", apply_text_udf(spark, compute_features, "array<float>")
    )
    table = (
        features_df.groupBy("doc_id").agg(F.min("features")).toArrow().sort_by("doc_id")
    )
    matrix = (
        table.column(1).combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    return matrix[table["doc_id"].to_numpy().searchsorted(ids)]


@dataclass(frozen=True)
class Ranker:
    """A linear model that maps text features to a Bradley-Terry strength."""

    weights: np.ndarray

    @classmethod
    def fit(cls, differences: np.ndarray) -> "Ranker":
        """Minimise logistic loss on better-minus-worse features. Empty input gives zero weights."""
        n_pairs = max(len(differences), 1)
        batches = np.array_split(differences, n_pairs // _PAIR_BATCH_SIZE + 1)

        def compute_loss(trial_weights: np.ndarray) -> float:
            total = sum(
                np.logaddexp(0, -(batch @ trial_weights)).sum() for batch in batches
            )
            return total / n_pairs + _PENALTY * (trial_weights @ trial_weights) / 2

        weights = np.zeros(_N_FEATURES)
        for _ in range(_MAX_NEWTON_STEPS):
            gradient = _PENALTY * weights
            hessian = _PENALTY * np.eye(_N_FEATURES)
            for batch in batches:
                error_probs = (1 - np.tanh(batch @ weights / 2)) / 2
                gradient -= error_probs @ batch / n_pairs
                hessian += (
                    (batch.T * (error_probs * (1 - error_probs))) @ batch / n_pairs
                )
            step = np.linalg.solve(hessian, gradient)
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-3:
                break
        return cls(weights)

    @classmethod
    def from_pairs(
        cls, docs: DataFrame, pairs: DataFrame, max_pairs: int = 20_000
    ) -> "Ranker":
        """Fit on at most ``max_pairs`` rows (better_id, worse_id) whose documents both exist."""
        id_cols = ["better_id", "worse_id"]
        ids_df = docs.select("doc_id")
        matched_df = pairs.select(*id_cols)
        for id_col in id_cols:
            matched_df = matched_df.join(ids_df.toDF(id_col), id_col, "semi")
        sample = (
            matched_df.orderBy(xxhash64(*id_cols), *id_cols).limit(max_pairs).toArrow()
        )
        features = _collect_features_by_id(
            docs, np.concatenate([sample[c].to_numpy() for c in id_cols])
        )
        return cls.fit(features[: len(sample)] - features[len(sample) :])

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (
            np.rint((features * self.weights).sum(axis=1) / _STRENGTH_STEP)
            * _STRENGTH_STEP
        )

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add a ``strength`` column, computed from the full text and no other column."""

        def compute_strengths(texts: list[bytes]) -> pa.Array:
            return pa.array(self.strengths(extract_text_features(texts)))

        return docs.withColumn(
            "strength", apply_text_udf(docs.sparkSession, compute_strengths, "double")
        )


class Cutoff(NamedTuple):
    """A corpus quantile: ``share`` is the fraction of documents below ``strength``."""

    share: float
    strength: float

    def score(self, threshold: float) -> Column:
        """Return a preference probability, calibrated so that the cutoff scores ``threshold``."""
        logit = col("strength") - self.strength + math.log(threshold / (1 - threshold))
        return 1 / (1 + exp(-logit))


def compute_quantile_cutoffs(ranked_df: DataFrame) -> list[Cutoff]:
    """Return every cutoff that keeps ties together, from rejecting no documents to rejecting all.

    Bounded features and quantised strengths keep this list short for any corpus.
    """
    histogram = sorted(ranked_df.groupBy("strength").count().collect()) or [(0.0, 1)]
    strengths, counts = np.array(histogram).T
    edges = np.r_[
        strengths[0] - 1, (strengths[1:] + strengths[:-1]) / 2, strengths[-1] + 1
    ]
    return list(
        map(Cutoff, (np.r_[0, counts.cumsum()] / counts.sum()).tolist(), edges.tolist())
    )


def select_cutoff_by_fraction(cutoffs: list[Cutoff], reject_fraction: float) -> Cutoff:
    """Return the highest cutoff rejecting at most ``reject_fraction``. Boundary ties are kept."""
    return max(cutoff for cutoff in cutoffs if cutoff.share <= reject_fraction)


def select_cutoff_by_examples(
    cutoffs: list[Cutoff], ranker: Ranker, examples: Examples
) -> Cutoff:
    """Return the cutoff that misclassifies the fewest examples, breaking ties by widest margin.

    If either class has no examples, the model has learned nothing and no documents are rejected.
    """
    strengths = ranker.strengths(examples.features)
    good = np.sort(strengths[examples.is_good])
    bad = np.sort(strengths[~examples.is_good])
    if not (len(good) and len(bad)):
        return cutoffs[0]
    edges = np.array([cutoff.strength for cutoff in cutoffs])
    errors = good.searchsorted(edges) + len(bad) - bad.searchsorted(edges)
    return cutoffs[np.lexsort((-np.gradient(edges), errors))[0]]


def classify(ranked_df: DataFrame, cutoff: Cutoff, threshold: float = 0.7) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label that is 1 when score >= ``threshold``.

    The threshold corresponds to the cutoff. Null texts are scored as empty texts. Identical texts
    and duplicate rows always get the same prediction, and empty input gives an empty result.
    """
    scored_df = ranked_df.withColumn("score", cutoff.score(threshold))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
