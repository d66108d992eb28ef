import inspect
import os
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from meterlab.catalog import JOBS
from meterlab.frames import create_small_df
from meterlab.models.trees import BoostingSettings
from meterlab.session import local_session
from meterlab.storage.store import TableStore

pytest.register_assert_rewrite("tests.helpers")

# Lightweight hyperparameters for jobs that fit many models. boosted_holdout_predictions runs with its defaults.
SMALL_BOOSTING_SETTINGS = BoostingSettings(round_limit=4, max_depth=6, patience=2)
SMALL_BOOSTING_PRESETS = {
    "boost_a": SMALL_BOOSTING_SETTINGS,
    "boost_b": replace(
        SMALL_BOOSTING_SETTINGS, learning_rate=0.3, max_depth=5, row_fraction=0.8
    ),
}


@pytest.fixture(scope="session", autouse=True)
def sample_periods() -> Iterator[None]:
    """Set the history and forecast periods to match the sample data and SQL specifications."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("METERLAB_HISTORY", "2016-01-01T00:00/2016-02-29T23:00")
        patch.setenv("METERLAB_FORECAST", "2017-01-01T00:00/2017-01-14T23:00")
        yield


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample folders sf0.001 and sf0.01",
            4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving time to expose time zone dependencies."""
    session = local_session(
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the 20-site dataset, which covers donor sites, rare labels and every type of dirty data."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Return the path to the two-site dataset."""
    return data_folder("sf0.001")


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


class JobRun(NamedTuple):
    """A job's result on the sample data and the store containing its output tables."""

    table: pa.Table
    store: TableStore

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()
