import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.decontamination import (
    find_overlaps,
    get_longest_matches,
    remove_contaminated,
    build_suffix_array,
)
from riskframe.sources.local import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WORD_PATTERN,
    assert_rows,
    make_documents_df,
    ascii_lower,
    with_doc_ids,
    sha256,
    write_documents,
    write_pairs,
    read_pairs,
)


def make_benchmark_df(spark, texts):
    rows = [dict(item_id=item_id, text=text) for item_id, text in enumerate(texts)]
    return create_local_table(spark, rows, "item_id bigint, text string")


def reference_contamination(docs, benchmark_items):
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = WORD_PATTERN.findall(ascii_lower(text))
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = WORD_PATTERN.findall(ascii_lower(text))
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(words), len(matched_positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids))
        ), bool(matched_positions)


@given(st.lists(st.integers(-1, 2), max_size=60))
def test_suffix_array_is_sorted_up_to_separator(values):
    ids = [*values, -1]
    suffix_array = build_suffix_array(np.array(ids), depth=64).tolist()
    assert sorted(suffix_array) == [i for i, value in enumerate(ids) if value >= 0]
    suffixes = [ids[start : ids.index(-1, start)] for start in suffix_array]
    assert suffixes == sorted(suffixes)


def test_contamination_matches_brute_force(spark, tiny_dir, tmp_path):
    rng = random.Random(0)
    random_texts = [
        " ".join(rng.choices(("p0", "P1"), k=rng.randint(3, 40))) for _ in range(120)
    ]
    edge_case_items = [
        (300, None),
        (301, "?!"),
        (302, "One"),
        (302, "One"),
        (None, "alone here"),
    ]
    benchmark_items = (
        read_pairs(tiny_dir, "benchmark")
        + with_doc_ids(random_texts[:20], 90)
        + edge_case_items
    )
    texts = [*random_texts[20:], "alone, HERE", "alone", "here", "p0 " * 5_000]
    docs = read_pairs(tiny_dir) + EDGE_CASE_DOCS + with_doc_ids(texts, 5_000)
    write_pairs(
        tmp_path, "benchmark", benchmark_items, item_id=pa.int64(), text=pa.string()
    )
    result_df = jobs.find_benchmark_leaks(spark, write_documents(spark, tmp_path, docs))
    assert_rows(result_df, reference_contamination(docs, benchmark_items))


@pytest.mark.parametrize("max_block_bytes", [8, 2**20])
def test_finds_maximal_matches(spark, max_block_bytes):
    docs_df = make_documents_df(
        spark, with_doc_ids(["x b c d y c d e f", "c d e f", "u v w", "a b"])
    )
    overlaps_df = find_overlaps(
        docs_df, make_benchmark_df(spark, ["a b c d e f", "u v w"]), 3, max_block_bytes
    )
    matches = overlaps_df.filter("doc_id = 0").first().overlap.matches
    assert list(map(tuple, matches)) == [(1, 3, "0", 1), (5, 4, "0", 2)]
    assert_rows(
        get_longest_matches(overlaps_df), [("0", 4, 0, 5, 2), ("1", 3, 2, 0, 0)]
    )


def test_splitting_benchmark_into_blocks_preserves_rows_and_columns(
    spark, at_both_sizes
):
    docs = EDGE_CASE_DOCS + with_doc_ids(["x b c d u v w", "u v w", "c d e"] * 5, 5_000)
    docs_df = make_documents_df(spark, docs).selectExpr(
        "*", "1 AS text_key", "2 AS matches"
    )
    benchmark_df = make_benchmark_df(spark, ["a b c d e f", "u v w", "d u v", "x b c"])
    single_block_df, multi_block_df = (
        find_overlaps(docs_df, benchmark_df, 3, size) for size in (2**20, 12)
    )
    assert multi_block_df.columns == single_block_df.columns
    assert sorted(map(repr, multi_block_df.collect())) == sorted(
        map(repr, single_block_df.collect())
    )


def test_empty_benchmark_removes_no_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    assert_rows(
        remove_contaminated(docs_df, make_benchmark_df(spark, [])),
        map(tuple, docs_df.collect()),
    )
