import os

import pytest

from riskframe.models.deployed import DeployedModel
from riskframe.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests.support import session_settings

_LOW_THRESHOLD_CONF = {
    MAX_GROUP_ROWS: "3",
    MAX_BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def deployed(spark, tiny_dir):
    return DeployedModel.load(spark, tiny_dir)


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds to force large-table query plans on small test data."""
    with session_settings(spark, _LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(spark, request):
    """Run a test once with small-table query plans and once with large-table plans."""
    with session_settings(
        spark, _LOW_THRESHOLD_CONF if request.param == "large" else {}
    ):
        yield
