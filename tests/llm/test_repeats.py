import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.interval_tree import common_prefix, find_left_diverse_intervals
from riskframe.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_rows,
    make_documents_df,
    replace_random_words,
    with_doc_ids,
    generate_text,
    sha256,
    write_documents,
    read_pairs,
)


def windows(data, length):
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def reference_repeated_spans(docs, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(window for _, data in encoded for window in windows(data, length))
    for doc_id, data in encoded:
        spans = []
        for start, window in enumerate(windows(data, length)):
            if counts[window] > 1:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + length))
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(data), spans, retained_bytes


def make_repetitive_corpus():
    """Build a corpus of small-alphabet texts, periodic texts and one passage in many contexts."""
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("abé", (9, 3, 1), k=rng.randint(0, 300))) for _ in range(60)
    ]
    periodic_texts = [unit * n for unit in ("z", "xy", "uvw ") for n in (7, 25, 90)]
    shared_passage_texts = [
        f"{generate_text(n, 5)}{generate_text('passage', 6)}{generate_text(-n, 5)}"
        for n in range(1, 80)
    ]
    return with_doc_ids(random_texts + periodic_texts + shared_passage_texts)


def test_repeated_span_removal_matches_brute_force(spark, tiny_dir, tmp_path):
    passage = "".join(random.Random(0).choices("abcdefgh", k=399))
    boundary_texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[200:]}>",
        f"[{passage[200:]}]",
    ]
    repetitive_texts = [
        replace_random_words(generate_text("long", 12_000), n, 9) for n in range(3)
    ] + ["q" * 200, "r" * 201]
    docs = (
        read_pairs(tiny_dir)
        + EDGE_CASE_DOCS
        + with_doc_ids(boundary_texts + repetitive_texts, 5_000)
    )
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_repeated_spans(
            docs, 200
        )
    )
    data_dir = write_documents(spark, tmp_path, docs)
    assert_rows(jobs.remove_repeated_spans(spark, data_dir), expected)


@pytest.mark.parametrize("length, max_contexts", [(24, 4_096), (24, 2), (13, 5)])
def test_splitting_skewed_anchors_preserves_results(spark, length, max_contexts):
    rows = remove_repeats(
        make_documents_df(spark, make_repetitive_corpus()), length, max_contexts
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    ]
    assert sorted(actual) == list(
        reference_repeated_spans(make_repetitive_corpus(), length)
    )


def test_repeat_group_lists_all_occurrences(spark):
    texts = [text.encode() for _, text in make_repetitive_corpus()]
    groups = defaultdict(list)
    for row in find_repeats(
        make_documents_df(spark, make_repetitive_corpus()), 24
    ).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert max(map(len, groups.values())) >= 79
    for (_, length, n_occurrences), occurrences in groups.items():
        substring = texts[occurrences[0][0]][occurrences[0][1] :][:length]
        matching_docs = (
            (doc_id, text) for doc_id, text in enumerate(texts) if substring in text
        )
        expected = [
            (doc_id, pos)
            for doc_id, text in matching_docs
            for pos in range(len(text))
            if text.startswith(substring, pos)
        ]
        assert (sorted(occurrences), n_occurrences) == (expected, len(expected))


def test_long_repeated_passage_forms_single_group(spark):
    passage = generate_text("passage", 600)
    docs_df = make_documents_df(
        spark, with_doc_ids(f"{'x' * n}{n}{passage}{n}" for n in range(4))
    )
    repeats_df = find_repeats(docs_df)
    assert repeats_df.select("group_id").distinct().count() == 1
    assert_rows(
        repeats_df.drop("group_id"),
        ((4, len(passage.encode()), n, n + 1) for n in range(4)),
    )


@given(st.text("ab", min_size=1, max_size=25))
def test_left_diverse_intervals_match_maximal_repeats(text):
    data = text.encode()
    suffix_array = sorted(range(len(data)), key=lambda start: data[start:])
    lcp_array = [
        common_prefix(data[left:], data[right:])
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    intervals = find_left_diverse_intervals(
        lcp_array, [(b"^" + data)[start] for start in suffix_array]
    )
    actual = {
        (length, frozenset(suffix_array[start:end])) for length, start, end in intervals
    }

    padded, expected = f"^{text}$", set()
    for substring in {
        text[start:end] for end in range(len(text) + 1) for start in range(end)
    }:
        positions = frozenset(
            pos for pos in range(len(text)) if text.startswith(substring, pos)
        )
        if all(
            len({padded[pos + offset] for pos in positions}) > 1
            for offset in (0, len(substring) + 1)
        ):
            expected.add((len(substring), positions))
    assert actual == expected
