import os

import pytest

from flightbook.session import start_session
from tests import books

# Test runtime is dominated by planning, compilation and memory allocation, not row processing.
TEST_SPARK_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-whole-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            **TEST_SPARK_SETTINGS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return books.write(tmp_path_factory.mktemp("awkward"), books.make_dirty_book())


@pytest.fixture(scope="session")
def clean_folder(tmp_path_factory):
    return books.write(tmp_path_factory.mktemp("clean"), books.make_clean_book())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return books.write(tmp_path_factory.mktemp("empty"), {})
