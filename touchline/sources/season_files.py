"""Read season CSV files, mapping columns by each file's own header.

Files come from a download folder or from an archive: a Parquet table of ``file_name`` and
``csv_text``, which avoids the overhead of millions of small files. Either way, normal-sized files
are parsed in one scan with no shuffle, regardless of the number of header layouts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    struct,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from touchline.functions.columns import prevent_filter_pushdown
from touchline.functions.csv_text import (
    nullify_missing,
    first_line,
    split_fields,
    split_lines,
)
from touchline.operators.layout import parse_numbers
from touchline.operators.skew import salted_join
from touchline.schema import (
    FIXTURE_HEADERS,
    GOAL_COLUMNS,
    HEADER_COLUMNS,
    LINE_ID,
    MATCH_KEY,
    ODDS_COLUMNS,
    ODDS_HEADERS,
    RESULT_HEADERS,
)
from touchline.sources.files import Location
from touchline.sources.scratch import materialize
from touchline.sources.tables import is_csv_table, read_table

# Files above this threshold, about 100 times the typical size, are parsed by multiple tasks.
MAX_WHOLE_FILE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class SeasonFiles:
    """A set of season files.

    ``headers`` has one row per file and ``records`` one typed row per data line. Both include the
    file's ``layout``: the 1-based position of each known header name, or 0 if it is missing.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
    ) -> "SeasonFiles":
        """Read a folder, a single CSV file or a ``.parquet`` archive.

        The text is read once into a scratch table shared by ``check`` and ``rows``. Raises
        ``FileNotFoundError`` if the path contains no CSV file.
        """
        location = Location(spark, path).require("season files")
        if is_archive(path):
            texts = read_table(spark, path)
            if not texts.filter(_is_season_file()).isEmpty():
                return cls._stored(_split_texts_into_lines(texts, max_whole_bytes))
        elif is_csv_table(spark, path):
            return cls._stored(_read_folder_lines(spark, location, max_whole_bytes))
        raise FileNotFoundError(f"no CSV file in {location}")

    @classmethod
    def from_texts(
        cls, texts: DataFrame, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
    ) -> "SeasonFiles":
        """Lazily parse a batch or streaming DataFrame of ``file_name`` and ``csv_text``.

        Only lines from files above ``max_whole_bytes`` are shuffled, to parse them in parallel.
        """

        def get_data_lines(condition: Column) -> DataFrame:
            return _split_texts_into_lines(
                texts.filter(condition), max_whole_bytes
            ).filter("NOT is_header")

        is_large = _is_large_file(max_whole_bytes)
        lines = get_data_lines(~is_large).union(
            get_data_lines(is_large).repartition(*LINE_ID)
        )
        return cls(
            headers=_with_layout(texts, first_line("csv_text")).select(
                "file_name", "layout"
            ),
            records=_parse_lines(lines),
        )

    @classmethod
    def _stored(cls, lines: DataFrame) -> "SeasonFiles":
        """Parse and materialize lines, deferring large-file parsing until after a repartition."""
        is_large, line = col("is_bulky"), col("line")
        line_columns = {"line": when(~is_large, line), "put_off": when(is_large, line)}
        materialized = materialize(
            _parse_lines(lines.withColumns(line_columns), "is_header", "put_off")
        )
        data = (
            materialized.filter("NOT is_header")
            .drop("is_header")
            .withColumnRenamed("put_off", "line")
        )
        records = data.filter(line.isNull()).drop("line")
        deferred_lines = data.filter(line.isNotNull())
        if not deferred_lines.isEmpty():
            records = records.union(_parse_lines(deferred_lines.repartition(*LINE_ID)))
        return cls(
            materialized.filter("is_header").select("file_name", "layout"), records
        )

    def check(self, required_headers: Sequence[str] = RESULT_HEADERS) -> DataFrame:
        """Return one row per file with its validation status and any missing required columns.

        ``status`` is ``ignored`` (in a subfolder, or not ``.csv``), ``empty``, ``missing_columns``
        or ``ok``. ``has_odds`` and ``serves_fixtures`` indicate whether the header contains the
        odds and fixture columns, respectively.
        """
        is_readable = _is_season_file() & col("layout").isNotNull()
        missing_columns = concat_ws(
            ",", *(when(~_has_headers([name]), name) for name in required_headers)
        )
        status = (
            when(~_is_season_file(), "ignored")
            .when(~is_readable, "empty")
            .when(missing_columns != "", "missing_columns")
            .otherwise("ok")
        )
        return self.headers.select(
            "file_name",
            status.alias("status"),
            when(is_readable & (missing_columns != ""), missing_columns).alias(
                "missing_columns"
            ),
            (is_readable & _has_headers(ODDS_HEADERS)).alias("has_odds"),
            (is_readable & _has_headers(FIXTURE_HEADERS)).alias("serves_fixtures"),
        )

    def refused(self, required_headers: Sequence[str] = RESULT_HEADERS) -> DataFrame:
        """Return the files rejected for missing required columns, along with those columns."""
        return (
            self.check(required_headers).select("file_name", "missing_columns").dropna()
        )

    def rows(self, required_headers: Sequence[str] = RESULT_HEADERS) -> DataFrame:
        """Return one typed row per data line from the files that have the required columns.

        Columns are aligned by name. Missing columns, short lines and invalid numbers produce
        nulls; dates stay unparsed. The ``LINE_ID`` columns identify a line and follow file order.
        """
        return self.records.filter(
            _is_season_file() & _has_headers(required_headers)
        ).drop("layout")


def check_files(spark: SparkSession, path: str) -> DataFrame:
    """Run ``SeasonFiles.check`` on every file at a path, including zero-byte files."""
    files = SeasonFiles.open(spark, path)
    if is_archive(path):
        return files.check()
    location = Location(spark, path)
    file_names = location.listing().select(relative_file_name(location, col("uri")))
    return replace(
        files, headers=file_names.join(files.headers, "file_name", "left")
    ).check()


def is_archive(path: str) -> bool:
    """Return whether a path refers to a Parquet archive rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def relative_file_name(location: Location, file_uri: Column) -> Column:
    """Return ``file_name``: the path relative to the folder, or the base name for a single file."""
    if location.is_folder():
        scheme_and_host = r"\A[^/]*(?://[^/]*)?"
        name = regexp_replace(
            file_uri, f"{scheme_and_host}(?:/[^/]+){{{location.depth()}}}/", ""
        )
    else:
        name = substring_index(file_uri, "/", -1)
    # URIs encode spaces as %20 but leave + as is. Escape it so url_decode won't make it a space.
    return url_decode(F.replace(name, lit("+"), lit("%2B"))).alias("file_name")


def _is_large_file(max_whole_bytes: int) -> Column:
    return octet_length("csv_text") > max_whole_bytes


def _split_texts_into_lines(texts: DataFrame, max_whole_bytes: int) -> DataFrame:
    """Explode each file's text into lines with its layout. Empty files still get a header row."""
    is_large = _is_large_file(max_whole_bytes).alias("is_bulky")
    split_text = prevent_filter_pushdown(
        struct(is_large, split_lines("csv_text").alias("lines"))
    )
    files = texts.select("file_name", split_text.alias("split")).select(
        "file_name", "split.*"
    )
    numbered_lines = posexplode_outer("lines").alias("line_no", "line")
    lines = (
        _with_layout(files, get("lines", 0)).select("*", numbered_lines).drop("lines")
    )
    return lines.withColumns({"block": lit(0), "is_header": zeroifnull("line_no") == 0})


def _read_folder_lines(
    spark: SparkSession, location: Location, max_whole_bytes: int
) -> DataFrame:
    """Read small files whole. Read large files in blocks and join their lines to their headers."""
    is_large = col("_metadata.file_size") > max_whole_bytes
    file_name = relative_file_name(location, col("_metadata.file_path"))
    whole_files = spark.read.text(
        str(location), wholetext=True, recursiveFileLookup=True
    )
    texts = whole_files.filter(~is_large).select(
        file_name, col("value").alias("csv_text")
    )
    small_file_lines = _split_texts_into_lines(texts, max_whole_bytes)
    raw_lines = spark.read.text(
        str(location), lineSep="\n", recursiveFileLookup=True
    ).filter(is_large)
    if raw_lines.isEmpty():
        return small_file_lines

    lines = raw_lines.select(
        file_name,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines = materialize(lines.filter("line != ''"))
    position = struct("block", "line_no")
    first_lines = lines.groupBy("file_name").agg(
        F.min(position).alias("start"), min_by("line", position).alias("line")
    )
    headers = _with_layout(first_lines, col("line")).drop("line")
    flag_columns = {"is_header": position == col("start"), "is_bulky": lit(False)}
    large_file_lines = salted_join(lines, headers, ["file_name"], LINE_ID).withColumns(
        flag_columns
    )
    return small_file_lines.unionByName(large_file_lines.drop("start"))


def _parse_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each ``line`` into typed columns using its file's layout."""
    passthrough_columns = (*LINE_ID, "layout", *passthrough_columns)
    tokenized = lines.select(
        *passthrough_columns,
        prevent_filter_pushdown(split_fields("line")).alias("fields"),
    )
    fields = (
        get("fields", col(f"layout.{header}") - 1).alias(name)
        for header, name in HEADER_COLUMNS.items()
    )
    raw_records = tokenized.select(*passthrough_columns, *fields).withColumns(
        {name: nullify_missing(col(name)) for name in (*MATCH_KEY, "ftr")}
    )
    return parse_numbers(raw_records, GOAL_COLUMNS, ODDS_COLUMNS)


def _with_layout(files: DataFrame, header_line: Column) -> DataFrame:
    header_names = prevent_filter_pushdown(split_fields(header_line))
    positions = (
        array_position("names", name).cast("int").alias(name) for name in HEADER_COLUMNS
    )
    layout = prevent_filter_pushdown(when(col("names").isNotNull(), struct(*positions)))
    return (
        files.withColumn("names", header_names)
        .withColumn("layout", layout)
        .drop("names")
    )


def _is_season_file() -> Column:
    name = col("file_name")
    return name.endswith(".csv") & ~name.contains("/")


def _has_headers(headers: Sequence[str]) -> Column:
    return expr(" AND ".join(f"layout.{header} > 0" for header in headers))
