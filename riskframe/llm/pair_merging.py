"""Byte pair encoding (BPE) merges, using a segment tree to select each merge.

The adjacent tokens whose concatenated bytes have the lowest rank are merged, leftmost first, until
no ranked pair remains. A segment tree over the byte positions keeps that pair at its root. A merge
updates only the leaves of the adjacent active tokens, so a piece of n bytes takes O(n log n) time.

Short pieces are common, so their trees are packed into one array and updated in vectorised batches.
Long pieces are processed individually, each with its own tree.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.words import list_array, sizes_to_offsets

_NO_PAIR = 1 << 62
_NO_TOKEN = -1
_BUCKET_WIDTHS = (4, 8, 16, 32, 64)
_LEAF_BATCH_SIZE = 2**16


class MinSegmentTree:
    """A segment tree whose root holds the minimum leaf value."""

    def __init__(self, leaves: list[int]) -> None:
        self._n_leaves = len(leaves)
        self._nodes = nodes = leaves + leaves
        for node in range(len(leaves) - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def least(self) -> int:
        return self._nodes[1]

    def update(self, leaf: int, value: int) -> None:
        nodes, node = self._nodes, leaf + self._n_leaves
        while node and nodes[node] != value:
            nodes[node] = value
            if nodes[node ^ 1] < value:
                value = nodes[node ^ 1]
            node >>= 1


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece of any length and return its token ids."""
    size = len(piece)
    # Active tokens form a doubly linked list, indexed by their starting byte offset.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_pair_key(start: int) -> int:
        """Pack rank and position into one key, so the minimum is the leftmost lowest-rank pair."""
        middle = next_pos[start]
        rank = ranks.get(piece[start : next_pos[middle]]) if middle < size else None
        return _NO_PAIR if rank is None else rank * size + start

    tree = MinSegmentTree([get_pair_key(start) for start in range(size)])
    while (min_key := tree.least()) != _NO_PAIR:
        left = min_key % size
        right = next_pos[left]
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        tree.update(right, _NO_PAIR)
        tree.update(left, get_pair_key(left))
        if left:
            tree.update(prev_pos[left], get_pair_key(prev_pos[left]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class PairMerger:
    """Applies BPE merges to batches of pieces using a shared rank table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_TOKEN])

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return a list of token ids for each piece. Pieces must be non-empty."""
        sizes = pc.binary_length(pieces).to_numpy()
        buckets = np.searchsorted(_BUCKET_WIDTHS, sizes, "right").astype(np.int8)
        order, merged = buckets.argsort(kind="stable"), []
        *short, long = np.split(
            order, buckets[order].searchsorted(range(1, len(_BUCKET_WIDTHS) + 1))
        )
        for width, indices in zip(_BUCKET_WIDTHS, short):
            for batch in np.array_split(
                indices, len(indices) * width // _LEAF_BATCH_SIZE + 1
            ):
                data = np.frombuffer(
                    b"".join(pieces.take(batch).to_numpy(False)), np.uint8
                )
                tokens = np.full((len(batch), width), _NO_TOKEN)
                tokens[np.arange(width) < sizes[batch, None]] = self._byte_ids[data]
                self._merge_together(tokens.ravel(), width)
                is_active = tokens != _NO_TOKEN
                ids = tokens[is_active].astype(np.int32)
                merged.append(list_array(sizes_to_offsets(is_active.sum(axis=1)), ids))
        long_ids = [
            merge_piece(piece, self._ranks) for piece in pieces.take(long).to_pylist()
        ]
        return pa.concat_arrays([*merged, pa.array(long_ids, merged[0].type)]).take(
            order.argsort()
        )

    def _merge_together(self, tokens: np.ndarray, width: int) -> None:
        """Merge a batch in place. Each piece has ``width`` slots; the last must be padding."""
        n_levels = width.bit_length() - 1
        slots = np.arange(len(tokens))
        next_pos, prev_pos = slots + 1, slots - 1
        trees = np.full((len(tokens) // width, 2 * width), _NO_PAIR)
        nodes = trees.ravel()

        def set_leaves(idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Write the pair keys at ``idx`` and return their tree offsets and leaf indices."""
            ranks = self._pair_ranks[
                self._pairs.get_indexer(tokens[idx] << 32 | tokens[next_pos[idx]])
            ]
            positions = idx & (width - 1)
            offsets = 2 * (idx - positions)
            leaves = width + positions
            nodes[offsets + leaves] = np.where(
                ranks < 0, _NO_PAIR, ranks * width + positions
            )
            return offsets, leaves

        set_leaves(np.flatnonzero(tokens != _NO_TOKEN))
        for level_start in width >> np.arange(1, n_levels + 1):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        while len(active_trees := np.flatnonzero(trees[:, 1] != _NO_PAIR)):
            ranks, positions = np.divmod(trees[active_trees, 1], width)
            left = active_trees * width + positions
            right = next_pos[left]
            tokens[left], tokens[right] = ranks, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            offsets, node = set_leaves(
                np.concatenate([right, left, prev_pos[left[positions > 0]]])
            )
            for _ in range(n_levels):
                child, node = offsets + node, node >> 1
                nodes[offsets + node] = np.minimum(nodes[child], nodes[child ^ 1])
