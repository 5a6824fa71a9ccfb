"""Helpers for capturing Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Shuffle and I/O metrics aggregated across stages.

    ``largest_shuffle`` is the most shuffle rows written by any stage, and ``largest_share`` is the
    highest per-stage average of shuffle rows read per task. All other fields are totals.
    """

    rows_shuffled: int = 0
    largest_shuffle: int = 0
    largest_share: float = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    rows_read: int = 0


@contextmanager
def capture_stage_metrics(spark: SparkSession) -> Iterator[StageMetrics]:
    """Capture metrics for stages run inside the block. The yielded object is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    start_stage_id = _probe_stage_id(spark)
    yield metrics
    end_stage_id = _probe_stage_id(spark)
    jvm_context.listenerBus().waitUntilEmpty()
    # In long sessions Spark evicts skipped stages immediately. They ran no tasks, so ignore them.
    for stage_id in filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, end_stage_id),
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        n_tasks = max(stage.numTasks(), 1)
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.largest_shuffle = max(
            metrics.largest_shuffle, stage.shuffleWriteRecords()
        )
        metrics.largest_share = max(
            metrics.largest_share, stage.shuffleReadRecords() / n_tasks
        )
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_written += stage.outputRecords()
        metrics.rows_read += stage.inputRecords()


def _probe_stage_id(spark: SparkSession) -> int:
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .sum()
    )
