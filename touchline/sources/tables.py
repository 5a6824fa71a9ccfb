"""Read and write match tables as Parquet or CSV, and write small documents as JSON."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.csv_text import ends_within_quotes
from touchline.operators.layout import (
    normalize_column_names,
    parse_numbers,
    get_existing_columns,
)
from touchline.schema import (
    ALL_FEATURES,
    GOAL_COLUMNS,
    POSITION_COLUMNS,
    PROBABILITY_COLUMNS,
)
from touchline.sources.files import Location

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a sentinel that matches no real value, empty fields read as null and "" as an empty string.
_NULL_SENTINEL = "\uffff"

# CSV part files up to Spark's default split size are read by one task each.
MAX_WHOLE_PART_BYTES = 128 * 1024 * 1024

# Part files with multiline fields are not splittable, so keep every output file small.
_MAX_ROWS_PER_PART = 500_000

_ID_COLUMNS = ("row_id", "fixture_id", "request_id", "update_id")
_INTEGER_COLUMNS = (*GOAL_COLUMNS, "round_no")
_DOUBLE_COLUMNS = (
    *ALL_FEATURES,
    *PROBABILITY_COLUMNS,
    "pred_confidence",
    "pred_margin",
)
_OTHER_COLUMN_TYPES = {
    **dict.fromkeys(_ID_COLUMNS, "bigint"),
    "unplayed_only": "boolean",
    "withdrawn": "boolean",
    "published_at": "timestamp",
}


def read_table(
    spark: SparkSession,
    path: str,
    description: str = "table",
    positioned: bool = False,
    max_whole_bytes: int = MAX_WHOLE_PART_BYTES,
) -> DataFrame:
    """Read a Parquet or CSV table from a file or folder and normalize its column names.

    CSV columns are typed by name, never by position or schema inference. A missing path raises an
    error that refers to the table by ``description``. Spark reads a single file in order, but
    assigns a folder's part files to tasks by size. ``positioned`` adds ``POSITION_COLUMNS``, which
    record the stored row order.

    A single CSV file, or a folder with a part file above ``max_whole_bytes``, is split across
    tasks unless a quoted field spans lines. The rows are the same either way.
    """
    location = Location(spark, path).require(description)
    position_exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    position_columns = (
        dict(zip(POSITION_COLUMNS, map(expr, position_exprs), strict=True))
        if positioned
        else {}
    )
    if not is_csv_table(spark, path):
        return normalize_column_names(
            spark.read.parquet(path).withColumns(position_columns)
        )
    raw_df = spark.read.csv(
        path,
        enforceSchema=False,
        nullValue=_NULL_SENTINEL,
        multiLine=not _should_split_csv(spark, location, max_whole_bytes),
        **_CSV_DIALECT,
    )
    raw_df = normalize_column_names(raw_df.withColumns(position_columns))
    casts = {
        name: col(name).try_cast(_OTHER_COLUMN_TYPES[name])
        for name in get_existing_columns(raw_df, _OTHER_COLUMN_TYPES)
    }
    return parse_numbers(raw_df.withColumns(casts), _INTEGER_COLUMNS, _DOUBLE_COLUMNS)


def is_csv_table(spark: SparkSession, path: str) -> bool:
    """Return whether the table at a path is stored as CSV rather than Parquet."""
    return is_csv_path(path) or Location(spark, path).count("*.csv") > 0


def is_csv_path(path: str) -> bool:
    """Return whether a path has a ``.csv`` extension."""
    return path.rstrip("/").endswith(".csv")


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite a folder of CSV part files, using headers, ISO dates and empty fields for nulls.

    With ``order_by``, rows are globally sorted when the part files are read in name order.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    writer = _get_overwrite_writer(ordered_df, path).option(
        "maxRecordsPerFile", _MAX_ROWS_PER_PART
    )
    writer.csv(path, **_CSV_DIALECT)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    _get_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json(spark: SparkSession, document: Mapping[str, Any], path: str) -> None:
    """Overwrite a single JSON file, preserving null values."""
    Location(spark, path).write_text(json.dumps(document, indent=2) + "\n")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _should_split_csv(
    spark: SparkSession, location: Location, max_whole_bytes: int
) -> bool:
    """Return whether the CSV input needs splitting and is splittable.

    Folders containing only small part files are not scanned.
    """
    lines = spark.read.text(str(location))
    large_part_lines = lines.where(col("_metadata.file_size") > max_whole_bytes)
    if location.is_folder() and large_part_lines.isEmpty():
        return False
    return lines.where(ends_within_quotes("value")).isEmpty()


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path holds anything but previous output."""
    target = Location(df.sparkSession, path)
    if target.exists():
        is_spark_output = target.count("*") == target.count(
            "{part-*,*=*,_SUCCESS,_temporary,.spark-*}"
        )
        if not (target.is_folder() and is_spark_output):
            raise FileExistsError(
                f"{target} is not the output of an earlier run; not replacing it"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
