"""Shared pytest fixtures for the Spark session, data directories and configuration."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from tests.awkward_data import write_tables
from tests.running import TINY_SLICE_CONF, override_conf
from touchline.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the data directory for the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Create a directory of synthetic tables with edge-case values and skewed keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir, Path(data_dir, "saved_models.parquet"))
    return str(output_dir)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    with override_conf(spark, TINY_SLICE_CONF):
        yield


@pytest.fixture
def partitions_read(monkeypatch) -> Callable[[str], set[int]]:
    """Return a function that reports which partitions of a keyed table have been read so far."""
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths, **options):
        read_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    return lambda table: {
        int(n) for n in re.findall(rf"/{table}/\w+/partition=(\d+)", str(read_paths))
    }
