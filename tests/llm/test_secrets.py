import base64
import hashlib
import re

import pytest

from riskframe.llm import jobs, secrets
from riskframe.llm.secret_samples import generate_labelled_samples
from riskframe.sources.local import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_rows,
    make_documents_df,
    with_doc_ids,
    generate_text,
    sha256,
    write_documents,
)
from tests.support import get_query_plan

# All credentials in this file are fake test values.
KEYS = [
    base64.b64encode(hashlib.sha256(bytes([n])).digest()).decode()[:36]
    for n in range(100)
]
TEXTS = [
    f'😀é token = "{"0a" * 16}" and AKIA{"Z9" * 8}, not AKIASHORT or {"f" * 23}',
    "PassWord:'hunter-two' api_key=short APIKEY = a/b+c.d=",
    "secret: token = abcdefgh, where the dropped match hides the next",
    "paſſword=abcdefgh to\u212aen=abcdefgh",
    f"see {KEYS[0]} and secret={KEYS[1]}",
    "passwd=123456 " * 3_000,
]
NON_SECRETS = """AbstractSingletonProxyFactoryBean get_user_account_by_email_address
    4111111111111111111111
    MAXIMUM_NUMBER_OF_CONNECTIONS internationalizations /usr/local/share/applications/editor
    2024-01-15-release-notes-draft ------------------------------ kalominesutariveonelarisum"""


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, with_doc_ids(generate_text(seed, 200) for seed in range(30))
    )
    return secrets.RandomnessModel.fit(generate_labelled_samples(docs_df))


def reference_secret_spans(text):
    prefix_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignments = re.finditer(
        f"{prefix_pattern}([A-Za-z0-9+/_.=-]+)", text, re.IGNORECASE | re.ASCII
    )
    return [
        [match.span() for match in assignments if len(match[2]) >= 6],
        [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    ]


def test_pattern_spans_match_reference_without_python_udfs(spark, tmp_path):
    def build_expected_row(doc_id, text):
        spans_by_kind = reference_secret_spans(text or "")
        spans = sorted(
            (start, kind_idx, end)
            for kind_idx, kind_spans in enumerate(spans_by_kind)
            for start, end in kind_spans
        )
        serialized_spans = ",".join(
            f"{secrets.KINDS[kind_idx]}:{start}:{end}" for start, kind_idx, end in spans
        )
        return doc_id, *map(len, spans_by_kind), sha256(serialized_spans)

    docs = with_doc_ids(TEXTS) + EDGE_CASE_DOCS
    result_df = jobs.scan_secrets(spark, write_documents(spark, tmp_path, docs))
    assert_rows(result_df, (build_expected_row(*doc) for doc in docs))
    assert result_df.filter("doc_id = 4").first().spans == "random:4:40,assign:45:88"
    assert "Python" not in get_query_plan(result_df)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    docs_df = make_documents_df(spark, [(0, " ".join(KEYS)), (1, NON_SECRETS)])
    secrets_by_doc = dict(
        secrets.find_secrets(docs_df, model).select("doc_id", "secrets").collect()
    )
    assert len(secrets_by_doc[0]) >= 97
    assert secrets_by_doc[1] == []


def test_model_without_labelled_samples_adds_no_spans(spark):
    samples_df = create_local_table(
        spark, [{"sample": "abc"}, {}], "sample string, is_random boolean"
    )
    empty_model = secrets.RandomnessModel.fit(samples_df)
    assert (
        secrets.find_secrets(make_documents_df(spark, [(0, KEYS[0])]), empty_model)
        .first()
        .secrets
        == []
    )


def test_redaction_replaces_overlapping_spans_once(spark, model):
    docs = [(0, TEXTS[0]), (1, TEXTS[4]), (2, TEXTS[5]), (3, None), (4, NON_SECRETS)]
    redacted_df = secrets.redact(
        secrets.find_secrets(make_documents_df(spark, docs), model), "#"
    )
    expected = [
        f'😀é #" and #, not AKIASHORT or {"f" * 23}',
        "see # and #",
        "# " * 3_000,
    ]
    assert_rows(redacted_df, with_doc_ids([*expected, None, NON_SECRETS]))
