"""Tuning settings read from the Spark session. They affect query plans, never results."""

from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.touchline.minSliceRows"
MAX_TASK_ROWS = "spark.touchline.maxTaskRows"
ROWS_PER_SORT = "spark.touchline.rowsPerSort"

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 32_768
_MIN_TASKS = 5
_TINY_TABLE_ROWS = 10_000


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a slice of a skewed group to justify its own task."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "4000"))


def get_max_slices(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the maximum total number of slices across all skewed groups in a table."""
    return min(_SLICES_PER_PARTITION * get_num_sort_tasks(spark, n_rows), _MAX_SLICES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's default number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def n_tasks(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the shuffle partition count, raised so tasks average at most ``rows_per_task`` rows."""
    return max(get_shuffle_partitions(spark), -(-n_rows // rows_per_task))


def get_num_sort_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return ``n_tasks`` for a sort, scaling up only as far as the bypass merge threshold.

    Above that partition count, every map task buffers its shuffle output in memory.
    """
    rows_per_task = int(spark.conf.get(ROWS_PER_SORT, "250000"))
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return n_tasks(spark, min(n_rows, bypass_threshold * rows_per_task), rows_per_task)


def get_max_task_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row limit for in-memory processing in one task; larger inputs run distributed.

    Besides bounding memory use, the limit stops a task with a large share of the table from
    becoming a straggler. Stragglers are not a concern for very small tables.
    """
    straggler_threshold = max(total_rows // _MIN_TASKS, _TINY_TABLE_ROWS)
    return min(int(spark.conf.get(MAX_TASK_ROWS, "1000000")), straggler_threshold)
