import os

import pytest
from pyspark.sql import SparkSession

from casario.operators.hot_keys import HOT_KEY_ROWS_SETTING
from casario.session import build_session, session_settings
from tests import odd_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, so the C2 JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.minPartitionNum": "8",
        # Recovery tests drop shuffle output, causing more stage retries than the default allows.
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("casario-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    """Return the path of an archive large enough to measure model and sketch accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def dirty_archive(spark, tmp_path_factory) -> str:
    return odd_archive.write(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture
def low_hot_key_limit(spark):
    """Lower the hot key threshold so that small inputs exercise the skew-handling paths."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: 8}):
        yield
