"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.app.name": "touchline",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen for them is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Season files are small but expensive to parse, so input splits should reflect actual file sizes.
    "spark.sql.files.openCostInBytes": "256k",
    # The streaming jobs never expire state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, preserving any SQL config set by the cluster or the caller."""
    spark = SparkSession.builder.config(
        map={**_STARTUP_CONFIG, **(overrides or {})}
    ).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
