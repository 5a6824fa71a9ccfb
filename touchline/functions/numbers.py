"""Numeric expressions that represent all missing or invalid values as null."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from touchline.functions.columns import ColumnOrName, as_column

# Validate before casting, because Spark also accepts Java literals such as 2d and 0x1p3.
_NUMBER = r"\A[-+.\deE\s]+\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_NUMBER), text).try_cast("double")


def int_or_null(number: ColumnOrName) -> Column:
    """Cast a number to int, returning null if it has a fractional part or overflows."""
    number = as_column(number)
    return when(number == rint(number), number).try_cast("int")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)
