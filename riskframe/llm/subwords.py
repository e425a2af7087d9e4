"""Subword tokenization with a public vocabulary, and subword classes based on corpus frequency."""

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, length

from riskframe.llm.bpe import parse_ranks
from riskframe.llm.word_counts import WordCounts
from riskframe.llm.words import (
    TokenizedTexts,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)

# BPE runs on each word separately, with a leading space. Words over 100 characters are chunked.
_WORD_PART_PATTERN = " ?[^ ]{1,100}"
_SMOOTHING = 0.01
_MAX_LISTED_BYTES = 24


class SubwordTokenizer:
    """Splits words into subwords. ``end`` is the end-of-text id, one past the vocabulary's last."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = parse_ranks(rank_file)
        self.end = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_WORD_PART_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._opens_word = np.zeros(self.end, bool)
        self._opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning a flat array of subword ids and each word's offset into it."""
        text = b" ".join([b"", *words.to_numpy(False)]).decode(errors="replace")
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        return ids, np.r_[np.flatnonzero(self._opens_word[ids]), len(ids)]


@lru_cache(maxsize=1)
def _get_tokenizer(rank_file: bytes) -> SubwordTokenizer:
    """Return a cached tokenizer, so the rank file is parsed once per Python worker."""
    return SubwordTokenizer(rank_file)


def _subword_ids(ranks: Broadcast) -> Column:
    @arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        ids, offsets = _get_tokenizer(ranks.value).of_words(words)
        return list_array(offsets, ids)

    return encode_words("word")


class Lexicon(NamedTuple):
    """A vocabulary plus cached subword ids for a corpus's common short words, keyed by word hash.

    The cache only avoids repeated tokenization. All other words are tokenized on demand.
    """

    rank_file: bytes
    hashes: pd.Index
    bounds: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, word_counts: WordCounts, ranks: Broadcast) -> "Lexicon":
        common_df = word_counts.table.where(
            word_counts.is_common & (length("word") <= _MAX_LISTED_BYTES)
        )
        rows = common_df.select(
            "word_hash", "count", _subword_ids(ranks).alias("ids")
        ).toArrow()
        # Store the most frequent words together for CPU cache locality.
        rows = rows.sort_by([("count", "descending")])
        rows = rows.filter(~pd.Index(rows["word_hash"].to_numpy()).duplicated())
        id_lists = rows["ids"].combine_chunks()
        hashes = pd.Index(rows["word_hash"].to_numpy())
        ids = id_lists.flatten().to_numpy()
        bounds = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        id_dtype = np.min_scalar_type(_get_tokenizer(ranks.value).end)
        return cls(ranks.value, hashes, bounds.astype(np.int32), ids.astype(id_dtype))

    def ids_of(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode lower-cased texts, each with an end-of-text id. Return ids and text offsets."""
        tokenizer = _get_tokenizer(self.rank_file)
        words = TokenizedTexts(texts)
        indices = self.hashes.get_indexer(words.hashes.view(np.int64))
        misses = np.flatnonzero(indices < 0)
        starts = self.bounds[indices]
        miss_ids, miss_offsets = tokenizer.of_words(words.to_arrow(misses))
        sizes = self.bounds[indices + 1] - starts
        sizes[misses] = 0
        cached_ids = self.ids[concat_ranges(starts, sizes)]
        sizes[misses] = np.diff(miss_offsets)

        word_offsets = sizes_to_offsets(sizes)
        offsets = word_offsets[words.offsets] + np.arange(len(texts) + 1)
        miss_positions = concat_ranges(
            word_offsets[misses] + words.owners[misses], sizes[misses]
        )
        ids = np.full(offsets[-1], tokenizer.end)
        is_cached = np.ones(offsets[-1], bool)
        is_cached[miss_positions] = is_cached[offsets[1:] - 1] = False
        ids[is_cached], ids[miss_positions] = cached_ids, miss_ids
        return ids, offsets


def count_subwords(word_counts: WordCounts, ranks: Broadcast) -> np.ndarray:
    """Return the corpus frequency of each subword id, tokenizing each distinct word only once."""
    exploded_df = word_counts.table.select(
        explode(_subword_ids(ranks)).alias("id"), "count"
    )
    totals = exploded_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_get_tokenizer(ranks.value).end + 1)
    counts[totals["id"].to_numpy()], counts[-1] = (
        totals["count"].to_numpy(),
        word_counts.n_texts,
    )
    return counts


class Classes(NamedTuple):
    """Maps each subword id to its network input, class, and log probability within that class."""

    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, n_classes: int, n_inputs: int) -> "Classes":
        """Bucket ids by descending frequency into classes of roughly equal total count.

        The most frequent ids also get a dedicated input. The rest share their class's input.
        """
        counts = counts + _SMOOTHING
        order = np.argsort(-counts, kind="stable")
        cumulative = np.r_[0, counts[order].cumsum()]
        class_of = np.zeros(len(counts), np.int16)
        start = 0
        for class_id in range(n_classes):
            class_of[order[start:]] = class_id
            target = cumulative[start] + (cumulative[-1] - cumulative[start]) / (
                n_classes - class_id
            )
            start = min(
                max(cumulative.searchsorted(target, "right") - 1, start + 1),
                len(counts),
            )
        input_of = class_of.copy()
        common_ids = order[: n_inputs - n_classes]
        input_of[common_ids] = n_classes + np.arange(len(common_ids))
        totals = np.bincount(class_of, counts, n_classes)
        return cls(input_of, class_of, np.log(counts / totals[class_of]), totals)
