"""Set similarity search with chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples 1 / similarity of the MinHash tokens on average, and assigns each of its
sets to one child per sampled token, keyed by the token's value. A pair at the threshold therefore
shares one child in expectation at any depth, while less similar pairs are quickly separated.
Small nodes are compared by brute force using sketches of one byte per token. Enough independent
trees are built to find a pair at the threshold with the target recall.

Spark splits nodes that are too large for one task, and the rest are processed locally. The result
is a spanning set of edges between candidates rather than all pairs; exact verification happens
downstream.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, struct

from riskframe.llm.components import find_local_roots
from riskframe.llm.shingles import N_TOKENS
from riskframe.llm.tasks import per_group, pin
from riskframe.llm.words import (
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64,
    is_run_start,
)

# Splitting barely shrinks a node whose members all match a pivot in at least this many tokens.
_DENSE_MATCH_THRESHOLD = N_TOKENS // 2
_PAIR_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class ChosenPathForest:
    """A configurable forest of chosen-path trees for finding candidate pairs.

    ``recall`` applies to a pair exactly at the threshold that stays in oversized nodes down to
    ``recall_depth``. Most pairs are compared at the first level or are more similar, so they are
    almost certain to be found.
    """

    min_percent: int = 80
    recall: float = 0.999
    recall_depth: int = 4
    max_leaf_size: int = 64
    max_task_size: int = 8_192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (50 <= self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must be from 50 to 100, and recall between 0 and 1."
            )

    @property
    def _second_token_chance(self) -> float:
        return 100 / self.min_percent - 1

    @cached_property
    def _agreement_chances(self) -> list[float]:
        """Binomial probabilities that a pair at the threshold matches in 0, 1, 2, ... tokens."""
        p, n = self.min_percent / 100, N_TOKENS
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]

    @cached_property
    def min_agreement(self) -> int:
        """Token matches required of a candidate pair, using up to 10% of the miss budget."""
        return sum(
            cdf <= (1 - self.recall) / 10 for cdf in accumulate(self._agreement_chances)
        )

    @cached_property
    def n_trees(self) -> int:
        """Minimum number of trees for the target recall, modelled as a branching process."""
        similarity, survival = np.arange(N_TOKENS + 1) / N_TOKENS, 1.0
        for _ in range(self.recall_depth):
            miss_prob = 1 - similarity * survival
            survival = 1 - miss_prob * (1 - self._second_token_chance * (1 - miss_prob))
        miss_budget = 0.9 * (1 - self.recall)
        return next(
            n
            for n in count(1)
            if (1 - survival) ** n @ self._agreement_chances <= miss_budget
        )

    def branch(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign members to child nodes, given their current nodes and rows in ``tokens``."""
        node_hashes = splitmix64(nodes)
        has_second = (node_hashes >> 40) < self._second_token_chance * 2**24
        selections = np.r_[node_hashes, splitmix64(node_hashes[has_second])]
        rows = np.r_[rows, rows[has_second]]
        values = tokens[rows, (selections % N_TOKENS).view(np.int64)]
        return splitmix64(selections ^ splitmix64(values)).view(np.int64), rows

    def first_nodes(self, tokens: np.ndarray) -> pa.Array:
        """Return each set's first-level nodes. Full tokens avoid collisions in large corpora."""
        roots = splitmix64(
            splitmix64(np.array([self.seed])) + np.arange(self.n_trees, dtype="u8")
        )
        rows = np.repeat(np.arange(len(tokens)), self.n_trees)
        return self._children_by_row(np.tile(roots, len(tokens)), rows, tokens)

    def _children_by_row(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> pa.Array:
        children, rows = self.branch(nodes, rows, tokens)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(tokens)))
        return list_array(offsets, children[rows.argsort(kind="stable")])

    def suspect_links(self, sets_df: DataFrame) -> DataFrame:
        """Return edges connecting all candidate pairs among (vertex, sketch, nodes) rows."""

        @arrow_udf("array<bigint>")
        def get_children(nodes: pa.Array, sketches: pa.Array) -> pa.Array:
            return self._children_by_row(
                nodes.to_numpy(), np.arange(len(nodes)), _sketches_to_matrix(sketches)
            )

        @arrow_udf("boolean")
        def is_dissimilar(sketches: pa.Array, pivots: pa.Array) -> pa.Array:
            return pa.array(
                _count_sketch_matches(
                    _sketches_to_matrix(sketches), _sketches_to_matrix(pivots)
                )
                < _DENSE_MATCH_THRESHOLD
            )

        # Most sets only appear in singleton nodes; filter them out to avoid shuffling sketches.
        assignments = sets_df.select("vertex", explode("nodes").alias("node"))
        node_sizes = pin(assignments.groupBy("node").count().filter("count > 1"))
        members = assignments.join(node_sizes, "node").join(
            sets_df.select("vertex", "sketch"), "vertex"
        )
        is_oversized = col("count") > self.max_task_size
        edge_dfs = []
        while True:
            local_members = members.filter(~is_oversized).select(
                "node", "vertex", "sketch"
            )
            edge_dfs.append(
                per_group(
                    local_members, "node", self._finish, "vertex bigint, other bigint"
                )
            )
            if not node_sizes.filter(is_oversized).count():
                return reduce(DataFrame.union, edge_dfs)
            oversized = pin(members.filter(is_oversized))
            pivot = F.min(struct("vertex", "sketch")).alias("pivot")
            oversized = pin(
                oversized.join(oversized.groupBy("node").agg(pivot), "node")
            )
            nodes_to_split = pin(
                oversized.filter(is_dissimilar("sketch", "pivot.sketch"))
                .select("node")
                .distinct()
            )
            edge_dfs.append(
                oversized.join(nodes_to_split, "node", "anti").select(
                    "vertex", "pivot.vertex"
                )
            )
            child = explode(get_children("node", "sketch")).alias("node")
            assignments = pin(
                oversized.join(nodes_to_split, "node", "semi").select(
                    "vertex", "sketch", child
                )
            )
            node_sizes = pin(assignments.groupBy("node").count().filter("count > 1"))
            members = assignments.join(node_sizes, "node")

    def _finish(self, members: pa.RecordBatch, _: np.ndarray) -> pa.RecordBatch:
        """Traverse a batch of subtrees locally and link each candidate to its component root."""
        vertices = members["vertex"].to_numpy()
        roots = indices = np.arange(len(members))
        for left, right in self._suspects(
            members["node"].to_numpy(), _sketches_to_matrix(members["sketch"])
        ):
            if len(left):
                roots = find_local_roots(len(members), roots[left], roots[right])[roots]
        is_linked = roots != indices
        return pa.record_batch(
            {"vertex": vertices[is_linked], "other": vertices[roots[is_linked]]}
        )

    def _suspects(
        self, nodes: np.ndarray, sketches: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(nodes))
        while len(rows):
            order = np.lexsort((splitmix64(nodes + rows), nodes))
            nodes, rows = nodes[order], rows[order]
            starts = np.flatnonzero(is_run_start(nodes))
            sizes = np.diff(starts, append=len(nodes))
            is_large = sizes > self.max_leaf_size
            should_branch = is_large[sizes_to_segment_ids(sizes)]
            yield from self._in_leaves(
                nodes[~should_branch], rows[~should_branch], sketches
            )
            for start, size in zip(starts[is_large], sizes[is_large]):
                node_rows = rows[start : start + size]
                in_core, is_linked = self._dense_core(sketches[node_rows])
                should_branch[start : start + size] = ~in_core
                yield node_rows[is_linked], np.full(is_linked.sum(), node_rows[0])
            nodes, rows = self.branch(
                nodes[should_branch], rows[should_branch], sketches
            )

    def _in_leaves(
        self, nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidates by comparing all pairs within each leaf, one row offset at a time."""
        indices = np.arange(len(nodes))
        for offset in range(1, self.max_leaf_size):
            indices = indices[indices + offset < len(nodes)]
            indices = indices[nodes[indices] == nodes[indices + offset]]
            left = rows[indices]
            right = rows[indices + offset]
            is_candidate = (
                _count_sketch_matches(sketches[left], sketches[right])
                >= self.min_agreement
            )
            yield left[is_candidate], right[is_candidate]

    def _dense_core(self, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for a node's dense core and for all candidates that match it.

        Core members are compared with the whole node and then excluded from branching. The core
        is the first member, plus its candidates if together they make up at least half the node,
        because branching would never separate them.
        """
        is_linked = _count_sketch_matches(sketches, sketches[0]) >= self.min_agreement
        if 2 * is_linked.sum() < len(sketches):
            return np.arange(len(sketches)) == 0, is_linked
        in_core = is_linked.copy()
        non_core = np.flatnonzero(~is_linked)
        core = sketches[in_core]
        for batch in np.array_split(
            non_core, len(non_core) * len(core) // _PAIR_BATCH_SIZE + 1
        ):
            max_matches = _count_sketch_matches(sketches[batch, None], core).max(axis=1)
            is_linked[batch] = max_matches >= self.min_agreement
        return in_core, is_linked


def build_sketches(tokens: np.ndarray) -> pa.Array:
    """Hash each token to one byte. Collisions only add a few false-positive candidates."""
    return pa.array(
        [row.tobytes() for row in splitmix64(tokens).astype(np.uint8)], pa.binary()
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, N_TOKENS)


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(
        axis=-1, dtype=np.uint8
    )
