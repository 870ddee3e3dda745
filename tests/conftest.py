import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loglake.layout import Lake
from loglake.sources.topics import FolderTopic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in an unusual time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample captures sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "the lake"))


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    folder = tmp_path / "topics" / "logs"
    folder.mkdir(parents=True)
    return FolderTopic(str(folder))
