"""Vectorized word tokenization of text blocks into flat arrays, and helpers for those arrays."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

# Word-byte lookup tables: all but ASCII whitespace, or all but non-alphanumeric ASCII.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit mix in which each input bit affects all output bits."""
    values = values.astype(np.uint64) + ODD_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts:
    """A batch of texts split into words. Text i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(
        self, texts: Sequence[bytes], alphabet: bytes = NOT_SPACE, lower: bool = True
    ) -> None:
        joined = b" ".join([b"", *texts, b" " * 8])
        self._data = joined.lower() if lower else joined
        in_word = np.frombuffer(self._data.translate(alphabet), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = self._edges[::2]
        self.lengths = self._edges[1::2] - self._starts
        self.offsets = self._starts.searchsorted(
            sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed as the sum of its hashed 8-byte chunks."""
        uint64_view = sliding_uint64_view(self._data)
        prefixes = uint64_view[self._starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]
        hashes = splitmix64(prefixes + self.lengths.view(np.uint64) * ODD_MULTIPLIER)
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        byte_offsets = 8 * concat_ranges(1, n_chunks)
        chunks = uint64_view[self._starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTES[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        np.add.at(hashes, word_indices, splitmix64(chunks ^ splitmix64(byte_offsets)))
        return hashes

    def to_arrow(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return all words, or only those at ``indices``, as an Arrow array."""
        buffers = [None, pa.py_buffer(np.r_[0, self._edges]), pa.py_buffer(self._data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return gaps_and_words.take(
            2 * (np.arange(len(self)) if indices is None else indices) + 1
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each ``width``-word n-gram within a text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        n_windows = max(len(self) - width + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            hashes *= ODD_MULTIPLIER
            hashes += self.hashes[offset : offset + n_windows]
        return starts, splitmix64(hashes[starts])

    def n_repeated(self, width: int) -> np.ndarray:
        """Count each text's words that are covered by a ``width``-word n-gram it repeats."""
        starts, hashes = self.windows(width)
        keys = hashes + self.owners[starts].view(np.uint64)
        order = keys.argsort()
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeated_starts = starts[order[np.r_[duplicates, duplicates + 1]]]
        is_covered = np.zeros(len(self), bool)
        for offset in range(width):
            is_covered[repeated_starts + offset] = True
        return self.total(is_covered)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])
