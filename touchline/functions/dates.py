"""Expressions for parsing match dates and deriving seasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    overlay,
    regexp_extract_all,
    substring_index,
    trim,
    when,
)

from touchline.functions.columns import ColumnOrName, as_column

# Seasons start on 1 July.
SEASON_START_MONTH = 7

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE = r"\A\d\d?/\d\d?/(?:(?!0000)\d{4}|\d\d)\z"
_FIRST_SHORT_YEAR_OF_1900S = "69"


def parse_date(text: ColumnOrName) -> Column:
    """Parse dates like ``3/8/2024``, ``03/08/24`` or ``2024-08-03``, returning null if invalid.

    Leading and trailing spaces are ignored. Two-digit years 69 to 99 map to 19xx, others to 20xx.
    """
    text = trim(text)
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    century = (
        when(length(year) == 4, "")
        .when(year >= _FIRST_SHORT_YEAR_OF_1900S, "19")
        .otherwise("20")
    )
    year_first = concat_ws("-", concat(century, year), month, day)
    return (
        when(text.rlike(_DAY_FIRST_DATE), year_first)
        .when(text.rlike(_ISO_DATE), text)
        .try_cast("date")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-mm-dd`` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text).try_cast("date")


def format_iso_date(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-mm-dd``."""
    return as_column(date).cast("string")


def month_index(date: ColumnOrName = "match_date") -> Column:
    """Return a sequential index for a date's calendar month, continuous across years."""
    return 12 * F.year(date) + F.month(date)


def season_from_filename(path: ColumnOrName) -> Column:
    """Extract season ``20aa/20bb`` from the first four digits ``aabb`` in a file stem, if any."""
    file_name = substring_index(path, "/", -1)
    name_with_dot = when(file_name.contains("."), file_name).otherwise(
        concat(file_name, lit("."))
    )
    digits = get(regexp_extract_all(name_with_dot, lit(r"(?s)\d{4}(?=.*\.)"), 0), 0)
    return concat(lit("20"), overlay(digits, lit("/20"), 3, 0))


def season_start_year(
    date: ColumnOrName, start_month: int = SEASON_START_MONTH
) -> Column:
    """Return the start year of the season containing a date."""
    return F.year(date) - (F.month(date) < start_month).cast("int")


def season_name(start_year: ColumnOrName) -> Column:
    """Format a start year as a season name, e.g. 2024 as ``2024/2025``."""
    year = as_column(start_year)
    return concat(year.cast("string"), lit("/"), (year + 1).cast("string"))


def season_from_date(
    date: ColumnOrName, start_month: int = SEASON_START_MONTH
) -> Column:
    """Return the season containing a date. Seasons begin on the first day of ``start_month``."""
    return season_name(season_start_year(date, start_month))


def resolve_season(path: ColumnOrName, date: ColumnOrName) -> Column:
    """Derive the season from the file name, falling back to the match date."""
    return coalesce(season_from_filename(path), season_from_date(date))
