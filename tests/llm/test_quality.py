import zlib

import numpy as np
import pyarrow as pa

from riskframe.llm import jobs, quality
from riskframe.sources.local import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    with_doc_ids,
    generate_text,
    write_documents,
    write_pairs,
    read_pairs,
)

# Every fifth text is deliberately corrupted to serve as a low-quality example.
TEXTS = [
    generate_text(n, 80) if n % 5 else generate_text(n, 80).upper().replace(" ", "!! ")
    for n in range(200)
]
LABELS = [(n, int(n % 5 > 0)) for n in range(200)]


def run_quality_ranking(spark, data_dir, labels):
    data_dir.mkdir()
    write_pairs(data_dir, "labels", labels, doc_id=pa.int64(), quality=pa.int32())
    return jobs.rank_quality(
        spark, write_documents(spark, data_dir, with_doc_ids(TEXTS) + EDGE_CASE_DOCS)
    ).collect()


def test_predicts_held_out_labels(spark, sample_dir):
    labels = dict(read_pairs(sample_dir, "labels"))
    rows = jobs.rank_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.98


def test_held_out_and_invalid_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (n, label ^ (zlib.crc32(b"%d" % n) % 4 == 2)) for n, label in LABELS
    ]
    invalid_labels = [
        (None, 1),
        (9004, None),
        (9005, 7),
        (9006, 0),
        (9006, 1),
        (777_777, 0),
        LABELS[1],
    ]
    baseline_rows = run_quality_ranking(spark, tmp_path / "plain", LABELS)
    perturbed_rows = run_quality_ranking(
        spark, tmp_path / "other", flipped_labels + invalid_labels
    )
    assert sorted(baseline_rows, key=repr) == sorted(perturbed_rows, key=repr)
    assert len(baseline_rows) == len(TEXTS) + len(EDGE_CASE_DOCS)
    assert all(0 <= row.score <= 1 for row in baseline_rows)
    assert set(LABELS) <= {(row.doc_id, row.predicted) for row in baseline_rows}


def test_single_class_labels_reject_no_documents(spark, tmp_path):
    rows = run_quality_ranking(spark, tmp_path / "good", [(n, 1) for n in range(20)])
    assert {row.predicted for row in rows} == {1}


def test_ranker_fits_explicit_pairs_and_rejects_requested_fraction(spark):
    docs_df = make_documents_df(spark, with_doc_ids(TEXTS))
    pairs = [dict(better_id=n + 1, worse_id=n) for n in range(0, 100, 5)] + [
        dict(better_id=1)
    ]
    pairs = create_local_table(spark, pairs, "better_id bigint, worse_id bigint")
    ranked_df = quality.Ranker.from_pairs(docs_df, pairs).rank(docs_df)
    cutoff = quality.select_cutoff_by_fraction(
        quality.compute_quantile_cutoffs(ranked_df), 0.2
    )
    assert (
        sorted(
            quality.classify(ranked_df, cutoff).select("doc_id", "predicted").collect()
        )
        == LABELS
    )


def test_keeps_all_documents_tied_at_quantile_cutoff(spark):
    ranked_df = create_local_table(
        spark, [dict(strength=s) for s in (0.0, 1.0, 1.0, 2.0)], "strength double"
    )
    assert quality.select_cutoff_by_fraction(
        quality.compute_quantile_cutoffs(ranked_df), 0.5
    ) == (0.25, 0.5)
