"""Repeated passes over the binned rows, which stay cached on the executors.

The rows are stored as an RDD of array blocks because each partition is scanned in full hundreds of
times, and a DataFrame would incur query planning and conversion on every pass.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from riskframe.models.boosting.histograms import (
    Block,
    Outcome,
    HistogramRequest,
    BlockState,
    Sums,
)
from riskframe.models.boosting.trees import BoostingRound
from riskframe.models.memory import reuse_freed_memory

_ROUNDS_PER_CHECKPOINT = 20
_AGGREGATES_PER_REDUCER = 16
_MAX_COLLECTED_BYTES = 128 * 2**20
_BYTES_PER_CELL = 24


class PassesInTask:
    """Runs passes locally over the few blocks held by a single task."""

    def __init__(self, blocks: Iterable[Block]) -> None:
        reuse_freed_memory()
        self._rows = BlockState(
            Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))
        )
        self.n_valid = self._rows.n_valid
        self.outcomes: list[Outcome] = []

    def run(self, finished: Sequence[BoostingRound], request: HistogramRequest) -> Sums:
        """Compute the requested sums and record validation metrics for newly finished rounds."""
        self.outcomes += map(self._rows.advance, finished[len(self.outcomes) :])
        return self._rows.sums(request)


class PassRunner:
    """Runs each pass as one Spark job over any number of partitions.

    The first pass after a round caches a new RDD with updated margins, so each round is scored once.
    The RDD is checkpointed periodically to limit recomputation after an executor is lost.
    The input RDD is left unchanged so that other fits can reuse it.
    """

    def __init__(self, blocks: RDD) -> None:
        reuse_freed_memory()
        self.n_valid = 0
        self.outcomes: list[Outcome] = []
        self._blocks = self._given = blocks
        self._n_partitions = blocks.getNumPartitions()

    def run(self, finished: Sequence[BoostingRound], request: HistogramRequest) -> Sums:
        """Compute the requested sums and record validation metrics if a round just finished."""
        previous_blocks = self._blocks
        ends_round = len(finished) > len(self.outcomes)
        if ends_round:
            self._refresh(finished)
        tallies = self._blocks.mapPartitions(
            partial(_aggregate_partition, request, ends_round)
        )
        try:
            total = self._add_up(tallies, request)
        finally:
            if previous_blocks not in (self._blocks, self._given):
                previous_blocks.unpersist()
        self.n_valid = total.n_valid
        self.outcomes += total.outcomes
        return total.sums

    def close(self) -> None:
        if self._blocks is not self._given:
            self._blocks.unpersist()

    def _add_up(self, tallies: RDD, request: HistogramRequest) -> "_Tally":
        """Tree-reduce partial aggregates on the executors until few and small enough to collect."""
        cells_per_node = (
            request.binning.cuts.size + request.binning.category_sizes.sum()
        )
        bytes_per_partition = request.is_open.sum() * cells_per_node * _BYTES_PER_CELL
        n_partitions = self._n_partitions
        while n_partitions > 1 and (
            n_partitions > _AGGREGATES_PER_REDUCER
            or n_partitions * bytes_per_partition > _MAX_COLLECTED_BYTES
        ):
            n_partitions = math.ceil(n_partitions / _AGGREGATES_PER_REDUCER)
            keyed_rdd = tallies.mapPartitionsWithIndex(_key_by_reducer)
            tallies = keyed_rdd.reduceByKey(_Tally.merge, n_partitions).values()
        return reduce(_Tally.merge, tallies.collect())

    def _refresh(self, finished: Sequence[BoostingRound]) -> None:
        (latest_round,) = finished[len(self.outcomes) :]
        updated_blocks = self._blocks.map(partial(_update_margins, latest_round))
        self._blocks = updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if len(finished) % _ROUNDS_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()


class _Tally(NamedTuple):
    n_valid: int
    outcomes: list[Outcome]
    sums: Sums

    def merge(self, other: "_Tally") -> "_Tally":
        outcomes = list(map(Outcome.merge, self.outcomes, other.outcomes))
        return _Tally(
            self.n_valid + other.n_valid, outcomes, self.sums.merge(other.sums)
        )


def _aggregate_partition(
    request: HistogramRequest, ends_round: bool, blocks: Iterable[Block]
) -> Iterator[_Tally]:
    """Compute a partition's gradient sums, plus validation metrics if a round just finished."""
    _freeze_gc()
    reuse_freed_memory()

    def aggregate_block(state: BlockState) -> _Tally:
        return _Tally(
            state.n_valid, [state.outcome()] if ends_round else [], state.sums(request)
        )

    tallies = map(aggregate_block, map(BlockState, blocks))
    if first := next(tallies, None):
        yield reduce(_Tally.merge, tallies, first)


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Workers run GC after every task, and scanning library objects takes longer than a short pass.
    """
    gc.freeze()


def _update_margins(finished: BoostingRound, block: Block) -> Block:
    return block._replace(margins=block.margins + finished.step(block.bins))


def _key_by_reducer(
    partition: int, tallies: Iterable[_Tally]
) -> Iterator[tuple[int, _Tally]]:
    return ((partition // _AGGREGATES_PER_REDUCER, tally) for tally in tallies)
