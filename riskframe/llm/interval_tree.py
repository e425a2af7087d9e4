"""Find maximal repeats in the contexts of a single anchor using an enhanced suffix array.

The suffix array and its longest common prefix (LCP) array define an LCP interval tree, where each
interval holds all occurrences of one right-maximal substring. The tree is traversed bottom-up with
a stack (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval is a maximal repeat if it is also
left-diverse, i.e. its occurrences differ in the preceding byte. A context boundary always counts
as a mismatch.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

_DIVERSE = -1


class Context(NamedTuple):
    """A byte string with an anchor at offset ``lead``, occurring ``weight`` times in the corpus."""

    data: bytes
    lead: int
    weight: int


class Repeat(NamedTuple):
    """A repeated substring, its (context index, offset) positions and their total weight."""

    data: bytes
    places: list[tuple[int, int]]
    n_occurrences: int


def find_maximal_repeats(
    contexts: Sequence[Context], min_length: int
) -> Iterator[Repeat]:
    """Yield all maximal repeats of at least ``min_length`` bytes among distinct contexts.

    Every occurrence of such a repeat has the same offset relative to the anchor, so the suffix
    array can be partitioned by distance from the anchor. Only partitions where contexts diverge to
    the left can contain a left-diverse interval. These are sorted and scanned one at a time.
    """
    for distance in _find_divergence_distances(contexts):
        entries = []
        for context_id, (data, anchor_offset, weight) in enumerate(contexts):
            start = anchor_offset - distance
            if 0 <= start <= len(data) - min_length:
                left_byte = data[start - 1] if start else _DIVERSE
                # Two entries are enough to represent any number of duplicates.
                entries += [(data[start:], left_byte, context_id, start)] * min(
                    weight, 2
                )
        if len(entries) < 2:
            continue
        suffixes, left_bytes, context_ids, starts = zip(*sorted(entries))
        lcp = [common_prefix(*pair) for pair in pairwise(suffixes)]
        for length, first, end in find_left_diverse_intervals(lcp, left_bytes):
            if length >= min_length:
                positions = dict(zip(context_ids[first:end], starts[first:end]))
                n_occurrences = sum(
                    contexts[context_id].weight for context_id in positions
                )
                yield Repeat(
                    suffixes[first][:length], list(positions.items()), n_occurrences
                )


def find_left_diverse_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first, end) for each LCP interval whose suffixes differ in the preceding byte.

    ``lcp[i]`` is the length of the longest common prefix of sorted suffixes i and i + 1.
    """
    stack = [[0, 0, _DIVERSE]]
    for i, depth in enumerate([*lcp, 0]):
        first, left_byte = i, left_bytes[i]
        while True:
            top = stack[-1]
            if depth > top[0]:
                stack.append([depth, first, left_byte])
                break
            if top[2] != left_byte:
                top[2] = _DIVERSE
            if depth == top[0]:
                break
            length, first, left_byte = stack.pop()
            if left_byte == _DIVERSE:
                yield length, first, i + 1


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(one), len(other))
    difference = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (difference.bit_length() + 7) // 8


def _find_divergence_distances(contexts: Sequence[Context]) -> set[int]:
    """Return the distances left of the anchor at which a context ends or diverges from another."""
    reversed_prefixes = sorted(
        data[:anchor_offset][::-1] for data, anchor_offset, _ in contexts
    )
    return {
        *map(len, reversed_prefixes),
        *map(common_prefix, reversed_prefixes, reversed_prefixes[1:]),
    }
