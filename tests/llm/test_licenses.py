import random
from itertools import pairwise

import pytest

from riskframe.llm import jobs
from riskframe.llm.license_texts import PHRASES
from riskframe.llm.licenses import find_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WORD_PATTERN,
    assert_rows,
    make_documents_df,
    ascii_lower,
    with_doc_ids,
    generate_text,
    write_documents,
    read_pairs,
)

LICENSE_NOTICES = {
    "UNDER the MIT-License, CC BY-NC cc by nc; Apache License,\nVersion 2": "apache-2,cc-by-nc,mit",
    "thunder the mit license, under the mit licenseé, cc by": "",
    f"{generate_text(1, 50)} GNU General Public License. All rights reserved": "all-rights-reserved,gpl",
    "Permission is hereby granted, free of\n * cost, to any person obtaining a copy of\n"
    " * this software and associated documentation files": "mit",
    "the GNU Lesser General Public License": "lgpl",
}


def test_phrase_positions_match_linear_scan_and_templates_add_labels(
    spark, tiny_dir, tmp_path
):
    def make_expected_row(doc_id, text):
        words = WORD_PATTERN.findall(ascii_lower(text))
        matches = [
            (start, label)
            for label, (phrase,) in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_range = min(starts, default=None), max(starts, default=None)
        return doc_id, len(words), len(matches), *start_range, labels

    docs = (
        read_pairs(tiny_dir)
        + EDGE_CASE_DOCS
        + with_doc_ids(LICENSE_NOTICES, -len(LICENSE_NOTICES))
    )
    result_df = jobs.scan_licenses(spark, write_documents(spark, tmp_path, docs))
    assert_rows(result_df, (make_expected_row(*doc) for doc in docs))
    notice_rows = result_df.filter("doc_id < 0").orderBy("doc_id").collect()
    assert [row.labels for row in notice_rows] == list(LICENSE_NOTICES.values())
    assert [row.score for row in notice_rows] == [1, 0, 1, 17 / 19, 1]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)

    def make_random_text(n_words):
        return " ".join(rng.choices("abcdefghij", range(1, 11), k=n_words))

    def find_expected_notices(words):
        for label, (template,) in sorted(templates.items()):
            bigrams = set(pairwise(template.split()))
            blocks = (
                (set(pairwise(words[start : start + 65])), start)
                for start in range(0, len(words), 32)
            )
            containment, negated_start = max(
                (len(bigrams & block) / len(bigrams), -start) for block, start in blocks
            )
            if containment >= threshold:
                yield label, containment, -negated_start

    templates = {
        f"label {n}": [make_random_text(rng.randint(2, 20))] for n in range(25)
    }
    docs = with_doc_ids(make_random_text(rng.randint(1, 150)) for _ in range(100))
    rows = find_licenses(
        make_documents_df(spark, docs), templates, {}, threshold
    ).collect()
    expected = {
        doc_id: list(find_expected_notices(text.split())) for doc_id, text in docs
    }
    assert {row.doc_id: list(map(tuple, row.notices)) for row in rows} == expected
    assert 100 < sum(map(len, expected.values())) < 2_000
