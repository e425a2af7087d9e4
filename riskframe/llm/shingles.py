"""Word shingle sets, MinHash signatures, and exact Jaccard comparison of a few hundred sets."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from riskframe.llm.tasks import blocks
from riskframe.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64,
    is_run_start,
)

N_TOKENS = 128

_PERMUTATION_MULTIPLIERS = splitmix64(np.arange(N_TOKENS)) | np.uint64(1)
_CELL_BATCH_SIZE = 2**21


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of lower-cased ``width``-word shingles.

    A text with fewer words yields one shingle of all its words. A text with no words yields none.
    """
    shingle_sets = []
    for block in blocks(texts):
        words = TokenizedTexts(block)
        _, hashes = words.windows(width)
        bounds = pairwise(
            sizes_to_offsets(np.maximum(words.counts - width + 1, 0)).tolist()
        )
        for text, n_words, (start, end) in zip(block, words.counts.tolist(), bounds):
            is_short = 0 < n_words < width
            shingles = (
                TokenizedTexts([text]).windows(n_words)[1]
                if is_short
                else np.sort(hashes[start:end])
            )
            shingle_sets.append(shingles[is_run_start(shingles)])
    return shingle_sets


def compute_minhash_signatures(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return MinHash signatures of shape [set, permutation]. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    permuted = np.empty_like(hashes)
    signatures = np.zeros((N_TOKENS, len(shingle_sets)), np.uint64)
    for min_hashes, multiplier in zip(signatures, _PERMUTATION_MULTIPLIERS):
        min_hashes[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(signatures.T)


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets whose Jaccard similarity is at least ``min_percent`` percent.

    Intersection sizes come from the Gram matrix of the incidence matrix of shared shingles.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    order = hashes.argsort()
    is_first = is_run_start(hashes[order])
    is_shared = ~(is_first & np.r_[is_first[1:], True])
    shingle_ids = is_first[is_shared].cumsum() - 1
    set_ids = sizes_to_segment_ids(sizes)[order[is_shared]]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    batch_size = max(_CELL_BATCH_SIZE // len(shingle_sets), 1)
    for start in range(0, shingle_ids.max(initial=-1) + 1, batch_size):
        batch = slice(*shingle_ids.searchsorted([start, start + batch_size]))
        incidence = np.zeros(
            (shingle_ids[batch][-1] - start + 1, len(shingle_sets)), np.float32
        )
        incidence[shingle_ids[batch] - start, set_ids[batch]] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    unions = sizes[:, None] + sizes - intersections
    return np.nonzero(np.triu(100 * intersections >= min_percent * unions, 1))
