"""Exact substring deduplication: find and remove long byte strings repeated in a corpus.

The corpus's suffix array would not fit in one task, so it is built in small independent partitions:

1. ``anchors`` covers every window with a context. Only one fingerprint per context is shuffled, and
   a context whose anchor is unique in the corpus cannot contain a repeat.
2. The remaining contexts are extracted from their texts. Duplicates are aggregated before the
   shuffle, so a passage in millions of documents becomes one weighted row.
3. ``interval_tree`` finds the exact maximal repeats among the contexts of each anchor. A skewed
   anchor, one with too many distinct contexts, is first split using more of their bytes.

A repeat longer than its context is found as a chain of overlapping fragments, which are merged as
long as they have the same occurrences. Where a substring of it has additional occurrences, only
that larger group is reported for that span. This keeps the output linear in the corpus size;
listing every nested repeat in a cluster of near-duplicates would be cubic in the cluster size.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from riskframe.llm.anchors import ANCHORS_DDL, anchors_of
from riskframe.llm.expressions import element_or_zero
from riskframe.llm.interval_tree import Context, find_maximal_repeats
from riskframe.llm.tasks import bytes_of, per_group, apply_text_udf, pin, row_key
from riskframe.llm.words import list_array, struct_array

_GROUPS_DDL = (
    "array<struct<offset bigint, length bigint, group_id bigint, n_occurrences bigint>>"
)

# Skewed anchors are split into progressively narrower strips. A single window cannot be skewed.
_STRIP_WIDTHS = (16, 4, 1)


def find_repeats(
    docs: DataFrame, min_length: int = 200, max_contexts: int = 4_096
) -> DataFrame:
    """Return one row per repeat occurrence: group_id, n_occurrences, length, doc_id and start.

    Positions are zero-based UTF-8 byte offsets. Edge cases are handled as in ``remove_repeats``.
    """
    copy_index = explode(sequence(lit(0), col("weight") - 1)).alias("copy")
    occurrences_df = _find_repeat_contexts(docs, min_length, max_contexts).select(
        "*", copy_index
    )
    start = col("start") + col("copy") * col("n_windows") + col("offset")
    fragments_df = occurrences_df.select("*", inline("groups")).select(
        "group_id", "n_occurrences", "length", "row_key", "doc_id", start.alias("start")
    )
    return _merge_chained_groups(pin(fragments_df))


def _merge_chained_groups(fragments_df: DataFrame) -> DataFrame:
    """Merge groups that overlap identically at every occurrence into the earliest group."""
    first_start = F.min(struct("row_key", "start")).start.alias("first")
    with_first_df = fragments_df.join(
        pin(fragments_df.groupBy("group_id").agg(first_start)), "group_id"
    )
    # Groups whose occurrences differ only by a constant offset get the same signature.
    pos_hash = xxhash64("row_key", col("start") - col("first")).cast("decimal(20)")
    groups_df = with_first_df.groupBy("group_id", "first", "length").agg(
        F.sum(pos_hash).alias("signature")
    )
    spans_df = groups_df.withColumns(
        {"start": col("first"), "end": expr("first + length")}
    )
    chains = _assign_run_ids(spans_df, "signature").groupBy("signature", "run")
    length = (F.max("end") - F.min("start")).alias("length")
    merged_df = chains.agg(
        F.min(struct("start", "group_id")).group_id.alias("group_id"), length
    )
    joined_df = fragments_df.drop("length").join(pin(merged_df), "group_id")
    return joined_df.select("group_id", "n_occurrences", "length", "doc_id", "start")


def remove_repeats(
    docs: DataFrame, min_length: int = 200, max_contexts: int = 4_096
) -> DataFrame:
    """Return doc_id, n_bytes, the ``removed`` spans (start, end) and the ``kept`` bytes per row.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another
    position, in any row, overlapping or not. No copy is retained, so duplicate rows all lose their
    text. Matches never cross documents; nothing is removed from null, empty or shorter texts. Spans
    are maximal and may split a multi-byte character. Ids may be null, other columns are ignored,
    and empty input gives an empty result. ``max_contexts`` limits how much one task sorts and does
    not affect the result.
    """
    occurrences_df = _find_repeat_contexts(
        docs, min_length, max_contexts, outermost=True
    )
    # A context with consecutive copies repeats in full, so extend the span over all of them.
    start = col("start") + col("offset")
    extension = (col("weight") - 1) * col("n_windows")
    spans_df = occurrences_df.select("*", inline("groups")).select(
        "row_key",
        start.alias("start"),
        (start + col("length") + extension).alias("end"),
    )
    merged_df = pin(_merge_overlapping_spans(spans_df)).hint("shuffle_hash")
    joined_df = _select_keyed_texts(docs).join(merged_df, "row_key", "left")
    joined_df = joined_df.withColumn("removed", coalesce("removed", array()))
    text, removed = col("text"), col("removed")

    def get_segment_before(span: Column, index: Column) -> Column:
        prev_end = coalesce(get(removed, index - 1).end, lit(0))
        return substring(text, prev_end + 1, span.start - prev_end)

    suffix = substring(
        text, element_or_zero(removed.end, F.size(removed) - 1) + 1, F.length(text)
    )
    segments = array_append(transform(removed, get_segment_before), suffix).cast(
        "array<string>"
    )
    kept = array_join(segments, "").cast("binary").alias("kept")
    return joined_df.select(
        "doc_id", F.length(text).cast("long").alias("n_bytes"), removed, kept
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), "doc_id", bytes_of().alias("text"))


def _find_repeat_contexts(
    docs: DataFrame, min_length: int, max_contexts: int, outermost: bool = False
) -> DataFrame:
    """Return the occurrences of contexts that contain repeats, each with its ``groups``.

    With ``outermost``, groups nested inside another group of the same context are omitted.
    """
    if min_length < 8 or max_contexts < 1:
        raise ValueError("min_length must be at least 8, and max_contexts at least 1.")
    anchors = apply_text_udf(
        docs.sparkSession, partial(anchors_of, min_length), ANCHORS_DDL
    )
    anchors_df = docs.select(row_key(), anchors.alias("anchors"))
    anchors_df = pin(anchors_df.withColumn("row", monotonically_increasing_id()))
    exploded_df = anchors_df.select("row", inline("anchors"))
    shared_df = pin(
        exploded_df.groupBy("bucket").agg(F.sum("weight").alias("n")).filter("n > 1")
    )
    anchor_list = collect_list(struct(*exploded_df.columns[1:])).alias("anchors")
    by_row_df = (
        exploded_df.join(shared_df.hint("shuffle_hash"), "bucket", "semi")
        .groupBy("row")
        .agg(anchor_list)
    )
    by_key_df = by_row_df.join(
        anchors_df.select("row", "row_key"), "row"
    ).dropDuplicates(["row_key"])

    texts_df = _select_keyed_texts(docs).join(
        pin(by_key_df).hint("shuffle_hash"), "row_key"
    )

    def with_context(anchor: Column) -> Column:
        size = anchor.n_windows + min_length - 1
        return anchor.withField("context", substring("text", anchor.start + 1, size))

    occurrences_df = texts_df.select(
        "row_key", "doc_id", inline(transform("anchors", with_context))
    )
    scan_fn = partial(_scan_buckets, min_length, outermost)
    return _add_repeat_groups(
        occurrences_df, scan_fn, min_length, max_contexts, _STRIP_WIDTHS
    )


def _add_repeat_groups(
    df: DataFrame,
    scan_fn: partial,
    min_length: int,
    max_contexts: int,
    widths: Sequence[int],
) -> DataFrame:
    """Keep the (bucket, context, lead, weight) rows that contain repeats and add ``groups``."""
    composite_key = concat(format_string("%d:", "bucket").cast("binary"), "context")
    df = pin(df.withColumn("context_key", unhex(md5(composite_key))))
    by_context = df.groupBy("context_key", "bucket", "context", "lead")
    contexts_df = by_context.agg(F.sum("weight").alias("weight"))
    bucket_sizes_df = df.groupBy("bucket").agg(count_distinct("context_key").alias("n"))
    skewed_df = pin(bucket_sizes_df.filter(col("n") > max_contexts))

    def scan_contexts(unskewed_df: DataFrame) -> DataFrame:
        return per_group(
            unskewed_df, "bucket", scan_fn, f"context_key binary, groups {_GROUPS_DDL}"
        )

    if widths and skewed_df.count():
        contexts_df = pin(contexts_df.join(skewed_df, "bucket", "left"))
        strips_df = _split_into_strips(
            contexts_df.filter("n IS NOT NULL"), min_length, widths[0]
        )
        repeats_df = _add_repeat_groups(
            strips_df, scan_fn, min_length, max_contexts, widths[1:]
        )
        shifted = transform(
            "groups", lambda g: g.withField("offset", g.offset + col("skipped"))
        )
        merged_df = repeats_df.groupBy("whole").agg(flatten(collect_list(shifted)))
        groups_df = scan_contexts(contexts_df.filter("n IS NULL")).union(merged_df)
    else:
        groups_df = scan_contexts(contexts_df)
    return df.drop("context").join(pin(groups_df), "context_key")


def _split_into_strips(
    contexts_df: DataFrame, min_length: int, width: int
) -> DataFrame:
    """Split contexts into strips of up to ``width`` windows, at fixed offsets from the anchor.

    The new bucket key hashes the bytes common to every window in the strip. Identical windows still
    share a bucket, while contexts that differ within those bytes are separated.
    """
    width = min(width, min_length)
    lead = col("lead")
    last_window = F.length("context") - min_length
    strip = explode(sequence(floor((lead - last_window) / width), floor(lead / width)))
    rightmost = lead - col("strip") * width
    first = greatest(rightmost - width + 1, lit(0))
    last = least(rightmost, last_window)
    shared_bytes = substring("context", rightmost + 1, lit(min_length - width + 1))
    return contexts_df.withColumn("strip", strip).select(
        col("context_key").alias("whole"),
        first.alias("skipped"),
        xxhash64("bucket", "strip", shared_bytes).alias("bucket"),
        substring("context", first + 1, last - first + min_length).alias("context"),
        (lead - first).alias("lead"),
        "weight",
    )


def _scan_buckets(
    min_length: int, outermost: bool, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Find the repeats in each bucket and group them by the context that contains them."""
    columns = (
        rows[name].to_numpy(False).tolist() for name in ("context", "lead", "weight")
    )
    contexts = list(map(Context, *columns))
    buckets = rows["bucket"].to_numpy()
    match_arrays = [np.empty((0, 5), np.int64)]
    for start, end in pairwise(offsets.tolist()):
        for repeat in find_maximal_repeats(contexts[start:end], min_length):
            digest = blake2b(
                buckets[start].tobytes() + repeat.data, digest_size=8
            ).digest()
            group = (
                len(repeat.data),
                int.from_bytes(digest, signed=True),
                repeat.n_occurrences,
            )
            match_arrays.append(
                np.array([(start + i, offset, *group) for i, offset in repeat.places])
            )
    matches = np.vstack(match_arrays)
    matches = matches[np.lexsort((-matches[:, 2], matches[:, 1], matches[:, 0]))]
    if outermost:
        max_end = np.maximum.accumulate(
            matches[:, 0] * 2 * min_length + matches[:, 1] + matches[:, 2]
        )
        matches = matches[np.diff(max_end, prepend=-1) > 0]
    context_idx, starts = np.unique(matches[:, 0], return_index=True)
    field_names = ("offset", "length", "group_id", "n_occurrences")
    groups = struct_array(
        **dict(zip(field_names, np.ascontiguousarray(matches[:, 1:].T)))
    )
    group_lists = list_array(np.r_[starts, len(matches)], groups)
    return pa.record_batch(
        {"context_key": rows["context_key"].take(context_idx), "groups": group_lists}
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as a sorted array per row_key."""
    extent = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "extent"
    )
    merged_df = (
        _assign_run_ids(spans_df.distinct(), "row_key")
        .groupBy("row_key", "run")
        .agg(extent)
    )
    return merged_df.groupBy("row_key").agg(
        sort_array(collect_list("extent")).alias("removed")
    )


def _assign_run_ids(spans_df: DataFrame, partition_key: str) -> DataFrame:
    """Give overlapping or adjacent spans the same ``run`` id. Each key's spans are in one text."""
    window_spec = Window.partitionBy(partition_key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn("opens", col("start") > prev_max_end)
    return flagged_df.withColumn("run", count_if("opens").over(window_spec))
