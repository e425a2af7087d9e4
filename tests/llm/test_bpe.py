import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import bpe, jobs
from riskframe.llm.pair_merging import MinSegmentTree, PairMerger, merge_piece
from riskframe.sources.local import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_rows,
    with_doc_ids,
    sha256,
    write_documents,
    read_pairs,
)
from tests.support import collect_column


@pytest.fixture(scope="module")
def standard(rank_file):
    ranks = bpe.parse_ranks(rank_file)
    options = dict(pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return tiktoken.Encoding("standard", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return bpe.Vocabulary(rank_file)


@given(
    st.lists(st.integers(0, 9), min_size=1),
    st.lists(st.tuples(st.integers(0), st.integers(0))),
)
def test_segment_tree_returns_minimum_after_updates(leaves, updates):
    tree = MinSegmentTree(list(leaves))
    for index, value in updates:
        leaves[index % len(leaves)] = value % 10
        tree.update(index % len(leaves), value % 10)
        assert tree.least() == min(leaves)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=70), max_size=5),
)
def test_batch_merge_matches_per_piece_merge_for_any_ranks(tokens, texts):
    all_tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    pieces = list(map(str.encode, texts))
    batch_result = PairMerger(ranks).merge(pa.array(pieces, pa.binary()))
    assert batch_result.to_pylist() == [merge_piece(piece, ranks) for piece in pieces]


@settings(max_examples=500, deadline=None)
@given(text=st.text("ab 's\n\t\x1c\x85\u00a0é1٣!😀"))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, standard, text):
    token_ids = vocabulary.ids_of_texts([text.encode()])
    assert token_ids.to_pylist() == [standard(text)]
    assert vocabulary.bytes_of(token_ids).to_pylist() == [text.encode()]


def test_document_tokenization_matches_tiktoken(spark, standard, tiny_dir, tmp_path):
    def make_expected_row(doc_id, text):
        token_ids = standard(text or "")
        return (
            doc_id,
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text or ""),
        )

    docs = (
        read_pairs(tiny_dir)
        + EDGE_CASE_DOCS
        + with_doc_ids(["<|endoftext|>", "ab" * 30_000], 5_000)
    )
    result_df = jobs.tokenize_round_trip(spark, write_documents(spark, tmp_path, docs))
    assert_rows(result_df, (make_expected_row(*doc) for doc in docs))


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [[64, 65], [], None, [64, None], [10**6], [-1]]
    df = create_local_table(
        spark, [{"token_ids": ids} for ids in token_id_lists], "token_ids array<int>"
    )
    assert collect_column(bpe.decode(df, ranks), "decoded") == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.parse_ranks(b"YQ== 0\n")
