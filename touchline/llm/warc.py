"""Read and write folders of WARC files. Tasks stream the files through Arrow filesystems, so the
folder must be accessible to all executors, and no file is ever fully loaded into memory.
"""

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.text import text_or_empty
from touchline.llm.warc_format import (
    build_resource_record,
    scan_spans,
    compute_span_digest,
)
from touchline.sources.files import Location
from touchline.sources.scratch import materialize

_ROWS_PER_BATCH = 256
_CONTENT_BYTES_PER_BATCH = 1 << 24
_BUFFER_BYTES = 1 << 20
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema({"page_id": pa.int64(), **_LOCATION_FIELDS})
_SPAN_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "digest": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "content": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame, folder: str, date: str, file_bytes: int = 1 << 28
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new or empty folder, with the ISO timestamp
    ``date`` as the capture time. Return each page's ``file``, ``offset`` and ``length``.

    Each partition writes its own files, rolling over once a file reaches ``file_bytes``. Every row,
    including duplicates, becomes a record with a unique id. Null HTML is written as empty, a null
    URL as ``about:blank``, and other columns are ignored. A retried task overwrites its own files,
    so it must receive the same rows, as it does when the pages are read from a table.
    """
    target = Location(pages_df.sparkSession, folder)
    if target.count("*"):
        raise FileExistsError(f"{target} is not empty")
    root_uri = resolve_folder_uri(pages_df.sparkSession, folder)

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        record_counter = count()
        for file_index, first_row in enumerate(rows):
            file_name = f"part-{partition_id:05}-{file_index:05}.warc.gz"
            with create_file_atomically(f"{root_uri}/{file_name}") as file:
                for page in chain([first_row], rows):
                    key = f"{page['page_id']} {partition_id} {next(record_counter)}"
                    offset = file.tell()
                    length = file.write(
                        build_resource_record(key, page["url"], page["html"], date)
                    )
                    yield dict(
                        page_id=page["page_id"],
                        file=file_name,
                        offset=offset,
                        length=length,
                    )
                    if offset + length >= file_bytes:
                        break

    html = text_or_empty("html").cast("binary").alias("html")
    records_df = pages_df.select(
        col("page_id").cast("long"), text_or_empty("url").alias("url"), html
    )
    index_df = materialize(_map_partitions(records_df, write_partition, _INDEX_SCHEMA))
    Location(pages_df.sparkSession, f"{target}/_SUCCESS").write_text("")
    return index_df


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``.warc`` and ``.warc.gz`` files under a folder as ``file`` (the relative path) and
    ``uri``. Files are assigned to partitions by size. Spark does not list empty files.
    """
    root = Location(spark, folder).require("WARC folder")
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files_df = spark.read.load(str(root), "binaryFile", **options)
    relative_path = substring("path", len(str(root)) + 2, 1 << 30).alias("file")
    return files_df.select(relative_path, col("_metadata.file_path").alias("uri"))


def read_warc(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Return one row per record: ``file``, ``offset``, ``length``, the SHA-256 ``digest`` of its
    stored bytes, its ``headers`` keyed by lowercase name and, optionally, its ``content``.

    Every byte of a file belongs to exactly one row. A byte range with no readable record has null
    headers, and the records after it are read as usual.
    """

    def read_partition(file_rows: Iterator[dict]) -> Iterator[dict]:
        for file_row in file_rows:
            with open_file(file_row["uri"]) as file:
                for span in scan_spans(
                    file, file_row["file"].endswith(".gz"), with_content
                ):
                    yield dict(
                        vars(span),
                        file=file_row["file"],
                        digest=compute_span_digest(file, span),
                    )

    return _map_partitions(list_warc_files(spark, folder), read_partition, _SPAN_SCHEMA)


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder URI that tasks use with ``open_file`` and ``create_file_atomically``."""
    return quote(str(Location(spark, folder)), safe=":/@")


def open_file(uri: str) -> BinaryIO:
    """Open a file for reading inside a task."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def create_file_atomically(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file inside a task and rename it to ``uri`` on success."""
    filesystem, path = _resolve_filesystem(uri)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/_unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's filesystem and path, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return fs.FileSystem.from_uri(f"s3{uri[3:]}" if uri.startswith("s3a:") else uri)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through ``func`` in small batches."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _ROWS_PER_BATCH).to_pylist()
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in _batch_rows(func(chain.from_iterable(slices))):
            yield pa.RecordBatch.from_pylist(results, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Group rows into batches, flushing early once a batch's ``content`` reaches the byte limit."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row.get("content") or b"")
        if len(batch) == _ROWS_PER_BATCH or n_bytes >= _CONTENT_BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
