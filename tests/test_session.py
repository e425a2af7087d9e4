"""Test shared folder configuration, checkpointing and concurrent execution."""

from types import SimpleNamespace

import pytest

from riskframe import session
from tests.support import collect_column


def make_fake_cluster_session(conf):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_requires_shared_folder_config():
    configured_session = make_fake_cluster_session(
        {session.SHARED_FOLDER: "hdfs:///shared/"}
    )
    assert session.output_folder(configured_session).startswith(
        "hdfs:///shared/output-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_fake_cluster_session({}))


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("before\n")
    checkpointed_df = session.checkpoint(spark.read.text(str(source_path)))
    source_path.write_text("after!\n")
    assert collect_column(checkpointed_df, "value") == ["before"]


def test_concurrent_execution_preserves_order_and_propagates_errors(spark):
    assert session.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
