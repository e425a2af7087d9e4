from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from riskframe.llm import jobs
from riskframe.llm.__main__ import main
from riskframe.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    replace_random_words,
    with_doc_ids,
    generate_text,
    write_documents,
    write_pairs,
)


def write_corpus(spark, data_dir, docs=(), labels=(), benchmark_items=()):
    write_pairs(data_dir, "labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write_pairs(
        data_dir, "benchmark", benchmark_items, item_id=pa.int64(), text=pa.string()
    )
    write_pairs(
        data_dir, "pages", [], page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return write_documents(spark, data_dir, docs)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # The low-quality texts and the password are synthetic test data.
    clean_docs = with_doc_ids(generate_text(seed, 1 + seed * 2) for seed in range(100))
    low_quality_docs = with_doc_ids(
        (generate_text(-n, 90).upper().replace(" ", "!! ") for n in range(30)), 100
    )
    duplicate_docs = with_doc_ids(
        [clean_docs[99][1], replace_random_words(clean_docs[99][1], 0, 1)], 200
    )
    contaminated_doc = (
        300,
        f"{generate_text('before', 40)} {generate_text('item', 20)} {generate_text('after', 40)}",
    )
    secret_doc = 400, f"{generate_text('secret', 150)} password=opensesame"
    docs = (
        clean_docs
        + low_quality_docs
        + duplicate_docs
        + [contaminated_doc, secret_doc]
        + EDGE_CASE_DOCS
    )
    high_quality_docs = clean_docs + [doc for doc in EDGE_CASE_DOCS if doc[0] != 9005]
    labels = [(doc_id, 1) for doc_id, _ in high_quality_docs] + [
        (doc_id, 0) for doc_id, _ in low_quality_docs
    ]
    data_dir = write_corpus(
        spark, tmp_path, docs, labels, [(0, generate_text("item", 20))]
    )

    token_rows = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    stage_dfs = [
        read_table(spark, f"{data_dir}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_by_stage = [{doc_id for doc_id, _ in docs}] + [
        {row[0] for row in df.collect()} for df in stage_dfs
    ]
    dropped_ids = [
        before - after - {9005} for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(100, 130)), {200, 201}, {300}, set()]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )

    final_rows = stage_dfs[-1].collect()
    assert {row[name] for row in final_rows for name in CONFLICTING_COLUMNS} == {
        "extra"
    }
    changed = [
        (row.text, row.n_chars)
        for row in final_rows
        if (row.doc_id, row.text) not in docs
    ]
    redacted = secret_doc[1].replace("password=opensesame", "[REDACTED]")
    assert changed == [(redacted, len(redacted))]
    assert [row.doc_id for row in final_rows].count(9007) == 1
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row.doc_id for row in final_rows
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in token_rows
    )


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).collect() == []


def test_job_runs_from_cli(spark, tmp_path, capsys):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_DOCS)
    main(["check_quality_rules", "--data", data_dir, "--out", data_dir])
    assert read_table(spark, data_dir, "check_quality_rules").count() == len(
        EDGE_CASE_DOCS
    )
    assert f"{len(EDGE_CASE_DOCS)} rows" in capsys.readouterr().out
