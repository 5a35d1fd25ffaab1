import os
import time

import pytest
from pyspark.sql import DataFrameWriter

from docketry.runtime import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts timestamps using the process time zone, and the test timestamps are in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory. Set ``TEST_DATA_SET`` to use another subdirectory of ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scattered(configure):
    """Simulate large inputs: disable partition coalescing and auto-broadcast joins, and use tiny Arrow batches."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the DataFrames written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or original_parquet(self, path),
    )
    return written_dfs


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def any_data_dir(request, spark, tmp_path_factory):
    """Return a data directory, parametrized over the sample, edge-case and empty tables."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    return write_data_folder(
        tmp_path_factory.mktemp(request.param),
        **(generate_edge_case_tables() if request.param == "odd" else {})
    )
