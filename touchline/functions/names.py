"""Normalisation, fuzzy matching and encoding of team names."""

import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    overlay,
    pandas_udf,
    sequence,
    transform,
    xxhash64,
)

from touchline.functions.columns import ColumnOrName, as_column

# Unicode whitespace only. Excludes the four ASCII separators that Python's \s also matches.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def normalise_name(name: ColumnOrName) -> Column:
    """Uppercase a name, strip its accents, and collapse and trim its whitespace.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names.
    """

    def normalise(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return _WHITE_SPACE.sub(" ", unaccented.upper()).strip(" ")

    @pandas_udf("string")
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(normalise, na_action="ignore")

    return normalise_udf(name)


def fuzzy_match_keys(name: ColumnOrName) -> Column:
    """Return hashes of a name and all its single-character deletions, for use as join keys.

    Two names share a key if they differ by one insertion, deletion, substitution or adjacent
    transposition, so misspellings can be matched with an equi-join.
    """
    name = as_column(name)

    def hash_without_char(position: Column) -> Column:
        return xxhash64(overlay(name, lit(""), position, lit(1)))

    return array_distinct(
        transform(sequence(lit(1), length(name) + 1), hash_without_char)
    )


def factorize_names(*columns: pd.Series | np.ndarray) -> tuple[np.ndarray, int]:
    """Return one row of zero-based codes per column of names, and the distinct name count.

    Runs inside a task. Uses Arrow dictionary encoding because pandas compares names only up to
    a NUL character.
    """
    encoded = pa.array(np.concatenate(columns)).dictionary_encode()
    return encoded.indices.to_numpy().reshape(len(columns), -1), len(encoded.dictionary)
