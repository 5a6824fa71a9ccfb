"""Small helpers for building column expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a nested literal that is sent to Spark in one call and parsed once during planning."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters reuse its value.

    Spark pushes a filter through a projection by inlining the projected expression, which would
    reparse the same text for every predicate. Generator output is never inlined, while filters
    on other columns are still pushed down to the scan.
    """
    return explode(array(column))
