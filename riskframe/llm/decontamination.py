"""Detect benchmark contamination in a corpus using per-shard suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item, without a shuffle. Items
are broadcast, in blocks sized by bytes if the benchmark is large. Words are compared by value, not
by hash. A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    length,
    lit,
    md5,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    unhex,
)

from riskframe.llm.tasks import bytes_of, apply_text_udf, pin
from riskframe.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
    struct_array,
)
from riskframe.operators.lookup import Lookup

_SHARD_BYTES = 2 * 2**20
_OCCURRENCE_BATCH_SIZE = 2**20
_MATCH_DDL = "start bigint, length bigint, item_id string, item_start bigint"
_OVERLAP_DDL = f"n_words bigint, matches array<struct<{_MATCH_DDL}>>"

# Sentinel IDs, never assigned to words. _GAP marks a document end or an out-of-vocabulary word.
_GAP, _END_OF_ITEM = -1, -2


def build_suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Return word positions sorted by their first ``depth`` IDs, stopping at the next gap.

    Uses prefix doubling, re-sorting only tied suffixes in each round. ``ids`` must end with a gap.
    """
    positions = np.flatnonzero(ids != _GAP)
    # Gaps get unique ranks below all words, so ties never extend past a gap.
    ranks = np.arange(len(ids))
    slots = np.arange(len(positions))
    keys = ids[positions]
    width = 1
    while len(slots):
        order = keys.argsort()
        positions[slots] = tied = positions[slots][order]
        is_first = is_run_start(keys[order])
        ranks[tied] = len(ids) + np.maximum.accumulate(slots * is_first)
        if width >= depth:
            break
        still_tied = ~(is_first & np.r_[is_first[1:], True])
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * (2 * len(ids)) + ranks[tied + width]
        width *= 2
    return positions


def _concat_with_separators(
    words: TokenizedTexts, ids: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs with a separator after each text, and each text's start offset."""
    sequence = np.full(len(words) + len(words.counts), separator, np.int64)
    sequence[np.arange(len(words)) + words.owners] = ids
    return sequence, sizes_to_offsets(words.counts + 1)


class BenchmarkBlock:
    """A block of benchmark items encoded as word IDs, with the suffixes long enough to match."""

    def __init__(self, item_ids: pa.Array, texts: list[bytes], window: int) -> None:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        self.item_ids = item_ids
        self.vocabulary = encoded.dictionary
        self.window = window
        self.ids, self.starts = _concat_with_separators(
            words, encoded.indices.to_numpy(), _END_OF_ITEM
        )
        min_lengths = np.clip(words.counts, 1, window)
        self.suffixes = concat_ranges(self.starts[:-1], words.counts - min_lengths + 1)
        self.needed = np.repeat(min_lengths, words.counts - min_lengths + 1)


class DocumentShard:
    """A batch of documents and their suffix array, encoded with a benchmark block's vocabulary."""

    def __init__(self, texts: list[bytes], items: BenchmarkBlock) -> None:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.to_arrow(), items.vocabulary).fill_null(_GAP).to_numpy()
        )
        self._items, self._n_words = items, words.counts
        self._ids, self._starts = _concat_with_separators(words, word_ids, _GAP)
        self._suffixes = build_suffix_array(self._ids, items.window)

    def overlaps(self) -> pa.Array:
        """Return each document's word count and its matches, sorted by start position."""
        raw_matches = np.hstack([np.empty((3, 0), np.int64), *self._longest_matches()])
        shard_pos, item_pos, lengths = raw_matches[:, np.lexsort(raw_matches[::-1])]
        doc_idx = self._starts.searchsorted(shard_pos, "right") - 1
        item_idx = self._items.starts.searchsorted(item_pos, "right") - 1
        matches = struct_array(
            start=shard_pos - self._starts[doc_idx],
            length=lengths,
            item_id=self._items.item_ids.take(item_idx),
            item_start=item_pos - self._items.starts[item_idx],
        )
        matches_by_doc = list_array(shard_pos.searchsorted(self._starts), matches)
        return struct_array(n_words=self._n_words, matches=matches_by_doc)

    def _intervals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches the required prefix of each item suffix."""
        items = self._items
        low = np.zeros(len(items.suffixes), np.int64)
        high = low + len(self._suffixes)
        for depth in range(items.window):
            active = np.flatnonzero((low < high) & (depth < items.needed))
            target_ids = items.ids[items.suffixes[active] + depth]
            low[active] = self._first_from(target_ids, depth, low[active], high[active])
            high[active] = self._first_from(
                target_ids + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_from(
        self, target_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose ID at ``depth`` is >= its target."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._ids[self._suffixes[middle] + depth] < target_ids[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low

    def _longest_matches(self) -> Iterator[np.ndarray]:
        """Yield batches of maximal matches as (shard positions, item positions, lengths)."""
        items = self._items
        low, high = self._intervals()
        hits = np.flatnonzero(low < high)
        batch_ids = (high - low)[hits].cumsum() // _OCCURRENCE_BATCH_SIZE
        for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            sizes = high[batch] - low[batch]
            shard_pos = self._suffixes[concat_ranges(low[batch], sizes)]
            query = np.repeat(batch, sizes)
            is_match_start = (
                self._ids[shard_pos - 1] != items.ids[items.suffixes[query] - 1]
            )
            shard_pos = shard_pos[is_match_start]
            query = query[is_match_start]
            item_pos = items.suffixes[query]
            lengths = items.needed[query]
            active = np.arange(len(shard_pos))
            while len(active):
                offsets = lengths[active]
                active = active[
                    self._ids[shard_pos[active] + offsets]
                    == items.ids[item_pos[active] + offsets]
                ]
                lengths[active] += 1
            yield np.array([shard_pos, item_pos, lengths])


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add an ``overlap`` struct with the full text's ``n_words`` and its benchmark ``matches``.

    A match (start, length, item_id, item_start) is a maximal exact match of at least ``window``
    words, or of an entire shorter item. Null and empty documents or items match nothing. Items are
    deduplicated, and those with a null ID are matched normally. Duplicate documents get the same
    result, and either input may be empty.

    Documents are scanned once per ``max_block_bytes`` of benchmark data. All passes but one
    materialize only their matches, which are then joined back with a size-aware lookup.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), bytes_of().alias("text")
    ).distinct()
    row_bytes = length("text") + coalesce(length("item_id"), lit(0)) + 1
    n_blocks = math.ceil(
        (items.agg(F.sum(row_bytes)).first()[0] or 1) / max_block_bytes
    )

    def build_overlap_column(block_id: int) -> Column:
        block_df = items.filter(
            pmod(F.hash("item_id", "text"), lit(n_blocks)) == block_id
        )
        rows = block_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        block = BenchmarkBlock(
            rows["item_id"].combine_chunks(), rows["text"].to_pylist(), window
        )
        search = partial(_search_shard, spark.sparkContext.broadcast(block))
        return apply_text_udf(spark, search, _OVERLAP_DDL, block_bytes=_SHARD_BYTES)

    overlaps_df = docs.withColumn("overlap", build_overlap_column(0))
    match_dfs = [
        _get_matched_texts(docs, build_overlap_column(block_id))
        for block_id in range(1, n_blocks)
    ]
    return (
        _merge_matches(overlaps_df, reduce(DataFrame.union, match_dfs))
        if match_dfs
        else overlaps_df
    )


def _text_key() -> Column:
    return unhex(md5(bytes_of())).alias("text_key")


def _get_matched_texts(docs: DataFrame, overlap: Column) -> DataFrame:
    """Return (text_key, matches) for each distinct text with at least one match."""
    matches_df = docs.select(_text_key(), overlap.alias("overlap")).select(
        "text_key", "overlap.matches"
    )
    return pin(matches_df.filter(size("matches") > 0).dropDuplicates(["text_key"]))


def _merge_matches(overlaps_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Join additional matches on ``text_key`` and merge them into each row's ``overlap``."""
    by_text = matches_df.groupBy("text_key").agg(
        flatten(collect_list("matches")).alias("matches")
    )
    keyed_df = overlaps_df.select(_text_key(), struct("*").alias("row"))
    all_matches = sort_array(
        concat("row.overlap.matches", coalesce("matches", array()))
    )
    merged_row = col("row").withField("overlap.matches", all_matches).alias("row")
    return (
        Lookup.pin(by_text)
        .attach(keyed_df, ["text_key"])
        .select(merged_row)
        .select("row.*")
    )


def _search_shard(items: Broadcast, texts: list[bytes]) -> pa.Array:
    return DocumentShard(texts, items.value).overlaps()


def count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one of a document's matches."""

    def add_match(acc: Column, match: Column) -> Column:
        covered_end = greatest(acc[1], match.start + match.length)
        return array(acc[0] + covered_end - greatest(acc[1], match.start), covered_end)

    return aggregate(matches, lit([0, 0]).cast("array<bigint>"), add_match)[0]


def get_longest_matches(overlaps_df: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and its location, breaking ties by lowest doc_id."""
    matches = overlaps_df.select("doc_id", inline("overlap.matches"))
    location_cols = ("doc_id", "start", "item_start")
    longest = min_by(
        struct("length", *location_cols), struct(-col("length"), *location_cols)
    )
    return (
        matches.groupBy("item_id")
        .agg(longest.alias("match"))
        .select("item_id", "match.*")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all input columns."""
    nested_df = docs.select("text", struct("*").alias("row"))
    overlaps_df = find_overlaps(nested_df, benchmark, window)
    return overlaps_df.filter(size("overlap.matches") == 0).select("row.*")
