"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors. It is deleted on application exit."""
    return str(_create_unique_dir(spark))


def write_scratch_table(rows: DataFrame) -> str:
    """Write rows to a scratch Parquet table and return its path."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back, to avoid recomputation or truncate a long lineage.

    Unlike a cache, the written table survives executor loss, allows column pruning on each read
    and gives the optimizer accurate size statistics.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch_table(rows))


@contextmanager
def share_with_session(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``rows`` bound to another session and its configuration."""
    scratch_dir = _create_unique_dir(spark)
    try:
        rows.write.parquet(f"{scratch_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    finally:
        scratch_dir.discard()


class ScratchTableManager:
    """Manages scratch tables for iterative jobs, keeping storage use bounded across iterations."""

    def __init__(self):
        self._folders: dict[str, Location] = {}

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize rows, then delete the table previously stored under ``name``."""
        spark = rows.sparkSession
        scratch_dir = _create_unique_dir(spark)
        rows.write.parquet(f"{scratch_dir}/rows")
        if name in self._folders:
            self._folders[name].discard()
        self._folders[name] = scratch_dir
        return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def _create_unique_dir(spark: SparkSession) -> Location:
    scratch_dir = Location(
        spark, f"{_get_scratch_root(spark)}/touchline-{uuid.uuid4().hex}"
    )
    scratch_dir.create_until_exit()
    return scratch_dir


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()
