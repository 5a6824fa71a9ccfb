"""Streaming sources and shared helpers for starting streaming queries."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from touchline.sources.files import Location
from touchline.sources.season_files import is_archive, relative_file_name

UPDATE_SCHEMA = """
    update_id bigint, published_at timestamp, withdrawn boolean, file_name string, league string,
    match_date string, home_team string, away_team string, fthg int, ftag int, ftr string,
    avgh double, avgd double, avga double
"""

MAX_FILES_PER_BATCH = 10_000

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_update_stream(
    spark: SparkSession, folder: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream match updates from a folder of Parquet files."""
    Location(spark, folder).require("updates")
    return _build_stream_reader(spark, max_files).schema(UPDATE_SCHEMA).parquet(folder)


def read_season_file_stream(
    spark: SparkSession, folder: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_name`` and ``csv_text`` for new files in a folder or ``.parquet`` archive."""
    location = Location(spark, folder).require("season files")
    reader = _build_stream_reader(spark, max_files)
    if is_archive(folder):
        return reader.schema("file_name string, csv_text string").parquet(folder)
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        relative_file_name(location, col("_metadata.file_path")),
        col("value").alias("csv_text"),
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, regardless of how late a duplicate arrives.

    Spark's stateful deduplication sends all rows with the same ID to one task. Each Arrow batch is
    deduplicated before that shuffle so that a hot key cannot stall the stream.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["update_id"], return_index=True)
            yield batch.take(first_indices)

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def append_to_table(df: DataFrame, path: str, interval: str | None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table exactly once."""
    return _start_query(
        df.writeStream.format("parquet").option("path", path), path, interval
    )


def apply_changes(
    aggregated_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with the aggregate rows that changed in each micro-batch.

    The last batch can be replayed on restart, so ``batch_handler`` must be idempotent. It should
    read the rows only once, because every read recomputes the stateful aggregation.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_handler(batch_df)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(writer, path, interval)


def _build_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    )


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or if unset, processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{path.rstrip('/')}.checkpoint"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
