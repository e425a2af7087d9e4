import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import jobs
from riskframe.llm.attention import Architecture, AttentionNetwork
from riskframe.llm.bpe import parse_ranks
from riskframe.llm.language_model import LanguageModel
from riskframe.llm.optimiser import count_weights
from riskframe.llm.subwords import Lexicon
from riskframe.llm.word_counts import WordCounts
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WHITESPACE_TOKEN_PATTERN,
    make_documents_df,
    ascii_lower,
    with_doc_ids,
    generate_text,
    write_documents,
)
from tests.llm.gradients import numeric_gradient

TINY_ARCHITECTURE = Architecture(n_inputs=6, n_classes=4, window=5, width=4, hidden=3)


def tokenize(text):
    return [*WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text)), None]


def assert_base_scores(rows, docs, train_docs):
    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = {}
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )
        expected.setdefault(
            (doc_id, len(token_counts), sum(map(bool, token_counts))), []
        ).append(score)
    assert len(rows) == len(docs)
    assert all(
        row.base_score in expected[row.doc_id, row.n_tokens, row.n_known]
        for row in rows
    )
    return counts.total()


def generate_copy_task_text(seed, is_faithful=True):
    """Generate sentences whose last word copies the first, so predicting it requires context.

    If ``is_faithful`` is false, the last words are shuffled to break the dependency.
    """
    rng = random.Random(seed)
    animals = "cat dog fox hen owl pig".split()
    first_words = rng.choices(animals, k=100)
    last_words = (
        first_words if is_faithful else rng.sample(first_words, len(first_words))
    )
    return " ".join(
        f"{first} and {last} ." for first, last in zip(first_words, last_words)
    )


@pytest.fixture(scope="module")
def model(spark, ranks):
    docs_df = make_documents_df(
        spark, with_doc_ids(generate_copy_task_text(seed) for seed in range(4_000))
    )
    return LanguageModel.fit(docs_df, WordCounts.of(docs_df), ranks)


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.7, count_weights(TINY_ARCHITECTURE.shapes))
    network = AttentionNetwork(TINY_ARCHITECTURE, weights)
    loss_mask = rng.random((3, 5)) < 0.8
    inputs = rng.integers(6, size=(3, 5))
    targets = rng.integers(4, size=(3, 5))

    def compute_loss():
        return -network.log_probabilities(inputs, targets)[loss_mask].mean()

    expected = numeric_gradient(compute_loss, weights)
    np.testing.assert_allclose(
        network.gradient(inputs, targets, loss_mask), expected, atol=1e-6
    )


def test_attention_is_causal():
    network = AttentionNetwork(
        TINY_ARCHITECTURE,
        np.random.default_rng(1).normal(size=count_weights(TINY_ARCHITECTURE.shapes)),
    )
    inputs = np.array([[0, 1, 2, 3, 4], [0, 1, 5, 3, 4]])
    original, perturbed = network.log_probabilities(inputs, np.ones_like(inputs))
    assert (original == perturbed).tolist() == [True, True, False, False, False]


def test_probabilities_sum_to_one_over_vocabulary(model):
    network = AttentionNetwork(model.architecture, model.weights)
    classes = model.classes
    targets = np.repeat(np.arange(model.architecture.n_classes)[:, None], 32, axis=1)
    class_log_probs = network.log_probabilities(np.full_like(targets, 70), targets)[
        :, -1
    ]
    assert np.exp(
        class_log_probs[classes.class_of] + classes.log_share
    ).sum() == pytest.approx(1, 1e-5)


def test_model_learns_copy_task(model):
    texts = [
        generate_copy_task_text("unseen").encode(),
        generate_copy_task_text("unseen", is_faithful=False).encode(),
    ]
    copied_score, shuffled_score = model.log_probabilities(texts, 8) / 100
    assert copied_score > -1.5 * math.log(6)
    assert shuffled_score < -2 * math.log(6)


@pytest.mark.parametrize("n_words", [0, 1, 7, 8, 31, 32, 55, 56, 200])
def test_overlapping_windows_score_each_token_once(model, n_words):
    text = " ".join(generate_copy_task_text(0).split()[:n_words]).encode()
    token_ids = model.lexicon.value.ids_of([text])[0]
    classes = model.classes
    network = AttentionNetwork(model.architecture, model.weights)
    expected = 0
    for i, token_id in enumerate(token_ids):
        start = max(i - 8, 0) // 24 * 24
        context = np.resize(
            classes.input_of[np.r_[token_ids[-1], token_ids][start : i + 1]], (1, 32)
        )
        log_probs = network.log_probabilities(
            context, np.full((1, 32), classes.class_of[token_id])
        )
        expected += log_probs[0, i - start] + classes.log_share[token_id]
    scores = model.log_probabilities([b"before it", text, b"after it"], 8)
    assert scores[1] == pytest.approx(expected, rel=1e-4)


def test_job_excludes_held_out_documents_from_counts(spark, tmp_path):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1

    docs = with_doc_ids(generate_text(seed, 150) for seed in range(60)) + EDGE_CASE_DOCS
    rows = jobs.score_by_language_model(
        spark, write_documents(spark, tmp_path, docs)
    ).collect()
    n_tokens = assert_base_scores(
        rows, docs, [doc for doc in docs if not is_held_out(doc[0])]
    )
    assert {row.train_tokens for row in rows} == {n_tokens}
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("max_common", [0, 50])
def test_words_over_broadcast_limit_fall_back_to_join(spark, max_common):
    train_docs = with_doc_ids(generate_text(seed, 300) for seed in range(20))
    counts = WordCounts.of(make_documents_df(spark, train_docs), max_common)
    rows = counts.score(make_documents_df(spark, EDGE_CASE_DOCS), "doc_id").collect()
    assert_base_scores(rows, EDGE_CASE_DOCS, train_docs)


def test_lexicon_round_trips_known_and_unknown_words(spark, ranks):
    lexicon = Lexicon.of(
        WordCounts.of(make_documents_df(spark, [(0, generate_text(0, 500))])), ranks
    )
    token_ids, offsets = lexicon.ids_of(
        [(text or "").encode() for _, text in EDGE_CASE_DOCS]
    )
    tokens_by_id = {rank: token for token, rank in parse_ranks(ranks.value).items()} | {
        50_256: b"$"
    }
    decoded = [
        b"".join(map(tokens_by_id.get, ids)).decode()
        for ids in np.split(token_ids, offsets[1:-1])
    ]
    assert decoded == [
        "".join(f" {word}" for word in tokenize(text)[:-1]) + "$"
        for _, text in EDGE_CASE_DOCS
    ]


def test_empty_training_set_gives_uniform_subword_probabilities(spark, ranks):
    empty_df = make_documents_df(spark, [])
    untrained_model = LanguageModel.fit(empty_df, WordCounts.of(empty_df), ranks)
    score = (
        make_documents_df(spark, [(0, "the")])
        .select(untrained_model.score(spark))
        .first()
        .score
    )
    assert score == pytest.approx(-2 * math.log10(50_257), rel=1e-4)
