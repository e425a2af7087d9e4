"""Corpus word counts and smoothed unigram scoring.

Texts are split on ASCII whitespace, A to Z are lower-cased, and each text also has one end token.
Tasks pre-aggregate counts before the shuffle, so frequent words do not become hot keys. Scoring
broadcasts a bounded number of the most frequent words and looks up the rest with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    struct,
)

from riskframe.llm.tasks import (
    blocks,
    bytes_of,
    apply_text_udf,
    pin,
    prepare_session,
    iter_texts,
)
from riskframe.llm.words import (
    TokenizedTexts,
    list_array,
    sizes_to_offsets,
    struct_array,
)

_SMOOTHING = 0.5
_COUNTED_BYTES = 8 * 2**20
_LOOKUP_DDL = "n_words bigint, n_common bigint, log_counts double, rare array<bigint>"


@dataclass(frozen=True)
class WordCounts:
    """A (word, word_hash, count) table, plus corpus totals that include end-of-text tokens.

    Words that occur at least ``common_count`` times are few enough to broadcast.
    """

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    common_count: int

    @classmethod
    def of(cls, docs: DataFrame, max_common: int = 2**20) -> "WordCounts":
        """Count the words in all rows, including duplicates. A null text adds only an end token.

        ``max_common`` limits the number of broadcast words and does not affect results.
        """
        prepare_session(docs.sparkSession)
        schema = "word binary, word_hash bigint, count bigint"
        partial_counts = docs.select(bytes_of()).mapInArrow(_count, schema)
        table = pin(
            partial_counts.groupBy("word_hash", "word").agg(
                F.sum("count").alias("count")
            )
        )
        n_words, n_distinct = table.agg(F.sum("count"), count("*")).first()
        n_texts = docs.count()
        totals = (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
        return cls(
            table, n_texts, *totals, _find_common_count_threshold(table, max_common)
        )

    @property
    def is_common(self) -> Column:
        return col("count") >= self.common_count

    def score(self, docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
        """Return each row's passthrough columns, n_tokens, n_known and base_score.

        ``base_score`` is the log10 probability of the text.
        """
        spark = docs.sparkSession
        counts = self.table.select("word_hash", "count")
        common_counts = counts.where(self.is_common).toArrow().to_pandas()
        lookup = spark.sparkContext.broadcast(
            common_counts.groupby("word_hash")["count"].sum()
        )
        lookup_result = apply_text_udf(
            spark, partial(_lookup_word_counts, lookup), _LOOKUP_DDL
        )
        df = docs.select(
            struct(*passthrough_cols).alias("carried"), lookup_result.alias("found")
        )
        df = pin(
            df.select("carried", "found.*", monotonically_increasing_id().alias("row"))
        )

        unmatched_df = df.select("row", explode("rare").alias("word_hash"))
        gain = log10(col("count") / _SMOOTHING + 1)
        rare_df = unmatched_df.join(counts.where(~self.is_common), "word_hash").groupBy(
            "row"
        )
        rare_df = rare_df.agg(
            count("*").alias("n_rare"), F.sum(gain).alias("rare_gain")
        )
        n_tokens = col("n_words") + 1
        n_known = col("n_common") + col("n_rare") + int(self.n_texts > 0)
        log_total = float(np.log10(self.n_tokens + _SMOOTHING * (self.n_distinct + 1)))
        log_end = float(np.log10(self.n_texts + _SMOOTHING))
        score = col("log_counts") + col("rare_gain") + log_end - n_tokens * log_total
        joined_df = df.join(rare_df, "row", "left").fillna(0, ["n_rare", "rare_gain"])
        score_cols = (
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            score.alias("base_score"),
        )
        return joined_df.select("carried.*", *score_cols)


def _find_common_count_threshold(table: DataFrame, max_common: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``max_common`` words."""
    bit_length = length(F.bin("count")).alias("n_bits")
    n_words = 0
    for n_bits, bucket_size in sorted(
        table.groupBy(bit_length).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > max_common:
            return 2**n_bits
    return 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in blocks(iter_texts(batches), _COUNTED_BYTES):
        value_counts = pa.chunked_array(
            [TokenizedTexts(block).to_arrow() for block in blocks(texts)]
        ).value_counts()
        words = value_counts.field("values").cast(pa.binary())
        hashes = TokenizedTexts([b" ".join(words.to_numpy(False))]).hashes.view(
            np.int64
        )
        counts = value_counts.field("counts")
        yield pa.record_batch({"word": words, "word_hash": hashes, "count": counts})


def _lookup_word_counts(lookup: Broadcast, texts: list[bytes]) -> pa.Array:
    """Score words from the broadcast counts. Misses count as unseen until the rare-word join."""
    words = TokenizedTexts(texts)
    common_counts = lookup.value
    hashes = words.hashes.view(np.int64)
    indices = common_counts.index.get_indexer(hashes)
    is_common = indices >= 0
    counts = np.full(len(words), _SMOOTHING)
    counts[is_common] += common_counts.to_numpy()[indices[is_common]]
    n_common = words.total(is_common)
    return struct_array(
        n_words=words.counts,
        n_common=n_common,
        log_counts=np.bincount(words.owners, np.log10(counts), len(texts)).astype(
            float
        ),
        rare=list_array(sizes_to_offsets(words.counts - n_common), hashes[~is_common]),
    )
