"""Expressions for parsing CSV text whose schema can vary from row to row.

Spark's CSV reader applies one positional schema to all files in a scan. These expressions allow
each file to be parsed using its own header, in a single scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from touchline.functions.columns import ColumnOrName, as_column

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "#N/A", "NaN", "NULL")

_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE = r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_LAST_FIELD_OPEN = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF into non-empty lines, stripping any byte order mark.

    The last line may be unterminated or end in a lone CR.
    """
    text = as_column(text)
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    terminated = concat(content, lit("\n"))
    return array_remove(split(replace(terminated, lit("\r\n"), lit("\n")), "\n"), "")


def first_line(text: ColumnOrName) -> Column:
    """Return the first line of ``split_lines``, or null if none, without splitting all the text."""
    return nullif(regexp_extract(text, _FIRST_LINE, 1), lit(""))


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, preserving whitespace."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def ends_within_quotes(line: ColumnOrName) -> Column:
    """Check whether a line ends in an unclosed quoted field that continues on the next line."""
    line = as_column(line)
    return line.contains('"') & line.rlike(_LAST_FIELD_OPEN)


def nullify_missing(field: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return when(~field.isin(*NULL_TOKENS), field)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
