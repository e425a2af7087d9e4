import random
from itertools import combinations

import numpy as np
import pytest

from riskframe.llm import components, jobs, near_duplicates
from riskframe.llm.chosen_paths import ChosenPathForest
from riskframe.llm.components import connected_components, find_local_roots
from riskframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from riskframe.llm.tasks import per_group
from riskframe.session import MAX_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WHITESPACE_TOKEN_PATTERN,
    assert_rows,
    make_documents_df,
    replace_random_words,
    ascii_lower,
    with_doc_ids,
    generate_text,
    read_pairs,
)
from tests.support import session_settings


def reference_near_duplicates(docs, shingle_size):
    def get_shingles(text):
        words = WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text))
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        if n_common and 100 * n_common >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        ):
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    for (doc_id, _), shingles, cluster in zip(docs, shingle_sets, clusters):
        component_id = min({docs[i][0] for i in cluster} - {None}, default=None)
        yield doc_id, len(
            shingles
        ), component_id, doc_id is not None and doc_id == component_id


def make_near_duplicate_corpus():
    """Build a shuffled corpus for the deduplication tests.

    It contains clear near-duplicates, variants on either side of the similarity threshold, a chain
    of successive edits, and distinct documents that share a passage.
    """
    similar_texts = [
        replace_random_words(generate_text("close", 300), n, 1) for n in range(150)
    ] + [generate_text("close", 300)] * 20
    borderline_texts = [
        replace_random_words(generate_text("borderline", 200), n, 2 + n % 4)
        for n in range(120)
    ]
    edit_chain = [generate_text("chain", 200)]
    for n in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], n, 4))
    shared_passage_texts = [
        f"{generate_text(n, 25)} {generate_text('passage', 50)}" for n in range(120)
    ]
    texts = similar_texts + borderline_texts + edit_chain + shared_passage_texts
    random.Random(0).shuffle(texts)
    return with_doc_ids(texts)


def test_sample_corpus_clusters_match_brute_force(spark, tiny_dir):
    assert_rows(
        jobs.group_near_duplicates(spark, tiny_dir),
        reference_near_duplicates(read_pairs(tiny_dir), 4),
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        dict(forest=ChosenPathForest(max_leaf_size=8, max_task_size=60), block_size=32),
    ],
)
def test_large_clusters_and_edge_cases_match_brute_force(spark, limits):
    docs = make_near_duplicate_corpus() + EDGE_CASE_DOCS
    assert_rows(
        find_near_duplicates(make_documents_df(spark, docs), **limits),
        reference_near_duplicates(docs, 5),
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_per_group(df, *args):
        row_counts.append(df.count())
        return per_group(df, *args)

    row_counts = []
    monkeypatch.setattr(near_duplicates, "per_group", spy_per_group)
    # Each page is a near-duplicate of the template itself, but not of any other page.
    template = generate_text("template", 200)
    docs = with_doc_ids(
        [*(f"{template} {generate_text(n, 35)}" for n in range(400)), template]
    )
    clustered_df = find_near_duplicates(make_documents_df(spark, docs), block_size=16)
    assert {row.component_id for row in clustered_df.collect()} == {0}
    assert len(row_counts) == 2 and max(row_counts) < 3 * len(docs)


def test_finds_pairs_at_similarity_threshold_but_not_below(spark):
    def make_text_pair(pair_id, n_common):
        words = [f"{pair_id}-{i}" for i in range(100)]
        return " ".join(words), " ".join(words[:n_common])

    texts = [
        text
        for pair_id in range(2_000)
        for text in make_text_pair(pair_id, 80 - pair_id % 2)
    ]
    clustered_df = find_near_duplicates(
        make_documents_df(spark, with_doc_ids(texts)), shingle_words=1
    )
    dropped_ids = [row.doc_id for row in clustered_df.filter("NOT kept").collect()]
    assert {doc_id % 4 for doc_id in dropped_ids} == {1}
    assert len(dropped_ids) >= 999


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text("kept", 200)
    docs = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 0, 1)),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs_df = make_documents_df(
        spark, [*docs, (None, "without an id"), (None, "without an id")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df, [(3, text), (5, None), (6, None), (None, "without an id")]
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = np.random.default_rng(0)
    chain = rng.permutation(300)
    src = np.r_[chain[:-1], np.full(100, 350), rng.integers(400, 900, 300)]
    dst = np.r_[chain[1:], np.arange(300, 400), rng.integers(400, 900, 300)]
    roots = find_local_roots(900, src, dst)
    assert set(roots[:400]) == {0, 300}
    edges_df = spark.createDataFrame(np.column_stack([src, dst]))
    connected_vertices = np.unique(np.r_[src[src != dst], dst[src != dst]]).tolist()
    assert_rows(
        connected_components(edges_df),
        ((vertex, int(roots[vertex])) for vertex in connected_vertices),
    )


def test_small_star_step_salts_high_degree_vertices(spark, monkeypatch):
    def spy_small_stars(edges, n_salts):
        salt_counts.append(n_salts)
        return original_small_stars(edges, n_salts)

    salt_counts = []
    original_small_stars = components._small_stars
    monkeypatch.setattr(components, "_small_stars", spy_small_stars)
    edges_df = spark.range(1_000).selectExpr("id", "1000 + id % 2 AS hub")
    with session_settings(spark, {MAX_GROUP_ROWS: "50"}):
        assert_rows(
            connected_components(edges_df),
            ((vertex, vertex % 2) for vertex in range(1_002)),
        )
    assert salt_counts[0] == 10
