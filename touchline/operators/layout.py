"""Schema validation and column normalization helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.functions.numbers import finite_or_null, parse_number, int_or_null
from touchline.schema import HEADER_COLUMNS

# Maps source column names to canonical names. The _x suffixes come from pandas merges.
COLUMN_ALIASES = {
    **HEADER_COLUMNS,
    "date": "match_date",
    "Date_x": "match_date",
    "HomeTeam_x": "home_team",
    "AwayTeam_x": "away_team",
    "true_FTR": "true_ftr",
    "pred_FTR": "pred_ftr",
    "pred_proba_A": "pred_proba_a",
    "pred_proba_D": "pred_proba_d",
    "pred_proba_H": "pred_proba_h",
}

# Result columns that must be excluded from model input to prevent label leakage.
LABEL_COLUMNS = ("ftr", "true_ftr", "result", "label")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename known aliases to their canonical names, such as ``HomeTeam`` to ``home_team``."""
    alias_by_name = {
        name: alias
        for alias, name in COLUMN_ALIASES.items()
        if alias in df.columns and name not in df.columns
    }
    return df.withColumnsRenamed({alias: name for name, alias in alias_by_name.items()})


def require_columns(
    df: DataFrame, required: Sequence[str], dataset_name: str
) -> DataFrame:
    """Fail fast with a ``ValueError`` listing any missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from {dataset_name}: {', '.join(missing)}")
    return df


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Raise ``ValueError`` with ``message`` if the DataFrame is empty."""
    if df.isEmpty():
        raise ValueError(message)
    return df


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in the DataFrame, in the given order."""
    return [name for name in columns if name in df.columns]


def ensure_columns(
    df: DataFrame, columns: Sequence[str], data_type: str = "double"
) -> DataFrame:
    """Add any missing ``columns`` as nulls of type ``data_type``."""
    return df.withColumns(
        {name: lit(None).cast(data_type) for name in columns if name not in df.columns}
    )


def parse_numbers(
    df: DataFrame, int_cols: Sequence[str], double_cols: Sequence[str]
) -> DataFrame:
    """Parse string columns as numbers, if present. Invalid and non-finite values become null."""
    int_cols, double_cols = get_existing_columns(df, int_cols), get_existing_columns(
        df, double_cols
    )
    return df.withColumns(
        {name: parse_number(name) for name in int_cols + double_cols}
    ).withColumns(
        {name: int_or_null(name) for name in int_cols}
        | {name: finite_or_null(name) for name in double_cols}
    )


def drop_label_columns(df: DataFrame) -> DataFrame:
    """Drop label columns from a fixture list, matching names case-insensitively."""
    return df.drop(*(name for name in df.columns if name.lower() in LABEL_COLUMNS))
