"""Content-defined anchors (minimizers) that route identical byte windows to the same partition.

A window's anchor is its n-gram with the smallest hash, the leftmost on a tie. It depends only on
the window's bytes, so identical windows have the same anchor at the same offset. Adjacent windows
usually share an anchor; the byte range they span is the anchor's context.
"""

import numpy as np
import pyarrow as pa

from riskframe.llm.tasks import blocks
from riskframe.llm.words import (
    ODD_MULTIPLIER,
    sliding_uint64_view,
    list_array,
    sizes_to_offsets,
    splitmix64,
    is_run_start,
    struct_array,
)

# A context begins at ``start``, has its anchor at relative byte offset ``lead``, and spans
# ``n_windows`` windows. Periodic text is run-length encoded: the context occurs ``weight``
# consecutive times with a stride of ``n_windows`` bytes.
ANCHORS_DDL = (
    "array<struct<bucket bigint, start int, lead int, n_windows int, weight int>>"
)

_SLICE_BYTES = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


def anchors_of(min_length: int, texts: list[bytes]) -> pa.Array:
    """Return each text's anchor contexts, covering every ``min_length``-byte window exactly once."""
    slice_origins = [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(0, len(text) - min_length + 1, _SLICE_BYTES)
    ]
    slices = (
        texts[i][start : start + _SLICE_BYTES + min_length - 1]
        for i, start in slice_origins
    )
    contexts = [np.empty((6, 0), np.int64)]
    n_processed = 0
    for block in blocks(slices, _SLICE_BYTES):
        contexts.append(_compute_anchor_contexts(block, min_length))
        contexts[-1][0] += n_processed
        n_processed += len(block)
    slice_idx, bucket, start, lead, n_windows, weight = np.hstack(contexts)
    text_idx, slice_start = (
        np.array(slice_origins, np.int64).reshape(-1, 2)[slice_idx].T
    )
    raw_fields = dict(
        start=start + slice_start, lead=lead, n_windows=n_windows, weight=weight
    )
    fields = {name: values.astype(np.int32) for name, values in raw_fields.items()}
    offsets = text_idx.searchsorted(np.arange(len(texts) + 1))
    return list_array(offsets, struct_array(bucket=bucket, **fields))


def _compute_anchor_contexts(slices: list[bytes], min_length: int) -> np.ndarray:
    """Return an array with a row of slice indices followed by one row per ``ANCHORS_DDL`` field.

    Each slice must contain at least one full window.
    """
    ngram_size = max(8, 2 ** ((min_length // 3).bit_length() - 1))
    hashes = _hash_ngrams(b"".join(slices), ngram_size)
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(keys, min_length - ngram_size + 1)

    bounds = sizes_to_offsets([len(text_slice) for text_slice in slices])
    window_ends = bounds[1:] - min_length + 1
    is_context_start = is_run_start(minimizers)
    is_context_start[bounds[:-1]] = is_context_start[window_ends[:-1]] = True
    starts = np.flatnonzero(is_context_start)
    sizes = np.diff(starts, append=len(minimizers))
    slice_idx = bounds.searchsorted(starts, "right") - 1
    in_bounds = starts < window_ends[slice_idx]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    slice_idx = slice_idx[in_bounds]

    repeats = np.flatnonzero(~is_run_start(sizes) & ~is_run_start(slice_idx))
    for offset in range(0, 2 * min_length, ngram_size):
        pos = starts[repeats] + np.minimum(
            offset, sizes[repeats] - 1 + min_length - ngram_size
        )
        repeats = repeats[hashes[pos] == hashes[pos - sizes[repeats]]]
    run_starts = np.delete(np.arange(len(starts)), repeats)
    weights = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    sizes = sizes[run_starts]
    slice_idx = slice_idx[run_starts]
    anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    buckets = hashes[anchors].view(np.int64)
    anchor_offsets = anchors - starts
    return np.array(
        [slice_idx, buckets, starts - bounds[slice_idx], anchor_offsets, sizes, weights]
    )


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at each position. ``ngram_size`` must be a power of two, at least 8."""
    hashes = splitmix64(sliding_uint64_view(data))
    width = 8
    while width < ngram_size:
        left = hashes[:-width] * ODD_MULTIPLIER
        left ^= left >> 29
        left += hashes[width:]
        hashes, width = left, 2 * width
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
