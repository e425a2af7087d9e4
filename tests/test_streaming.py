"""Test that streaming results are consistent across arrival orders, batching and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from riskframe.operators.holdout import join_labels
from riskframe.session import STREAM_INTERVAL
from riskframe.sources import keyed_table
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import bucketed, read_labels, read_stream, read_table
from riskframe.streaming.scoring import score_forms, score_messages
from riskframe.streaming.sessions import SessionHistory
from riskframe.streaming.sinks import append_to_log
from riskframe.streaming.uploads import IncrementalUploadScorer
from tests.support import (
    collect_column,
    append_rows,
    get_query_plan,
    session_settings,
    read_rows,
    make_table,
)


def split_into_out_of_order_batches(data_dir, table_name):
    """Shuffle rows into three batches so duplicates span batches and headers and clear events arrive late."""
    rows = read_rows(data_dir, table_name)
    random.Random(5).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def test_stream_scoring_with_deployed_model_avoids_python_udfs(
    spark, tiny_dir, deployed
):
    for score_fn, table_name in (
        (score_forms, "form_events"),
        (score_messages, "record_messages"),
    ):
        plan = get_query_plan(
            score_fn(read_stream(spark, tiny_dir, table_name), deployed)
        )
        assert "StreamingDeduplicate" in plan and not re.search(
            "Python|Arrow|Pandas", plan
        )


def test_bucketed_labels_are_not_shuffled(spark, tiny_dir, as_if_large):
    scores_df = read_stream(spark, tiny_dir, "holdout_scores")
    labels_df = read_labels(spark, tiny_dir)
    with bucketed(labels_df, "row_id") as bucketed_df:
        plans = [
            get_query_plan(join_labels(scores_df, df), "simple")
            for df in (labels_df, bucketed_df)
        ]
    assert [plan.count("Exchange") for plan in plans] == [3, 2]


@pytest.fixture
def rows_scanned(spark, monkeypatch):
    """Return a list that records the number of rows scanned by each `KeyedTable.read` call."""
    counts, original_read = [], KeyedTable.read

    def read_and_count(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            probe_df = df.select("*")
            probe_df.collect()
        leaves = probe_df._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = (
            leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
        )
        counts.append(
            sum(metric.get().value() for metric in metrics if metric.isDefined())
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", read_and_count)
    return counts


def session_events(spark, batch_no):
    """Build two clear/predict pairs for each of ten new sessions and one clear for each of the previous ten."""
    steps = [(0, "clear"), (0, "predict"), (0, "clear"), (0, "predict"), (-10, "clear")]
    events = [
        {
            "event_id": 100 * batch_no + 10 * step_index + i,
            "session_id": 10 * batch_no + id_offset + i,
            "event_at": datetime(2025, 1, 1, tzinfo=UTC),
            "event_kind": kind,
            "form": {},
        }
        for step_index, (id_offset, kind) in enumerate(steps)
        for i in range(10)
    ]
    return make_table(spark, "form_events", events)


def upload_lines(spark, batch_no):
    """Build two data lines for each of ten new uploads and a late header for each of the previous ten."""
    lines = [
        {
            "upload_id": 10 * batch_no + id_offset + i,
            "line_no": line_no,
            "line_text": text,
        }
        for id_offset, line_no, text in [(0, 1, "30"), (0, 2, "40"), (-10, 0, "Age")]
        for i in range(10)
    ]
    return make_table(spark, "upload_lines", lines)


@pytest.mark.parametrize(
    ("keeper", "batch"),
    [(SessionHistory, session_events), (IncrementalUploadScorer, upload_lines)],
)
def test_rows_scanned_per_batch_do_not_grow_with_history(
    spark, deployed, tmp_path, rows_scanned, keeper, batch
):
    processor = keeper(spark, str(tmp_path), deployed)
    scanned_per_batch = []
    for batch_no in range(7):
        rows_scanned.clear()
        processor.apply(batch(spark, batch_no), batch_no)
        scanned_per_batch.append(sum(rows_scanned))
    assert 0 < scanned_per_batch[-1] <= scanned_per_batch[2]


def test_compaction_removes_cleared_entries_from_files(
    spark, deployed, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_VERSIONS_PER_MERGE", 2)
    history = SessionHistory(spark, str(tmp_path), deployed)
    for batch_no in range(2):
        history.apply(session_events(spark, batch_no), batch_no)
    entries_df = read_table(spark, str(tmp_path), "session_entries")
    assert sorted(collect_column(entries_df, "event_id")) == list(range(130, 140))


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    append_rows(tmp_path, "case_files", [{"file_id": 1}])
    stream_df = read_stream(spark, str(tmp_path), "case_files")
    with session_settings(
        spark, {STREAM_INTERVAL: "1 second"}
    ), ThreadPoolExecutor() as pool:
        log_future = pool.submit(append_to_log, stream_df, str(tmp_path / "out"), "log")
        while not (spark.streams.active or log_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_rows(tmp_path, "case_files", [{"file_id": 2}])
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(collect_column(log_future.result(), "file_id")) == [1, 2]
