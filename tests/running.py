"""Helpers for running queries and overriding Spark configuration in tests."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from touchline import settings

# Treat even 100-row groups as skewed, and disable automatic broadcast joins.
TINY_SLICE_CONF = {
    settings.MIN_SLICE_ROWS: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def parametrize_queries(*queries: Callable):
    """Run a test once for each ``query``."""
    return pytest.mark.parametrize("query", queries)


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Run the ``query`` of every selected test that uses the requesting fixture.

    Queries run concurrently because Spark scheduling overhead dominates on small tables. Each
    future resolves to an Arrow table, so a query error fails only the corresponding test.
    """
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]

    def run_query(query: Callable):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}
