"""Tests for pairwise correlations over rows where both columns are non-null."""

import numpy as np
import pandas as pd
import pytest

from touchline.operators.feature_profile import correlations
from touchline.sources.tables import create_small_dataframe


def collect_correlations(
    spark, columns: dict[str, list]
) -> dict[str, tuple[int, float | None]]:
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_small_dataframe(
        spark, zip(*columns.values(), strict=True), schema
    ).repartition(3)
    return {a + b: (n, r) for a, b, n, r in correlations(df, list(columns)).collect()}


def test_correlations_match_pandas_with_nonrandom_nulls_and_large_offset(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(600, 3)) @ rng.normal(size=(3, 3))
    values[(values > 0.5)[:, ::-1] & (rng.random(values.shape) < 0.7)] = np.nan
    pdf = pd.DataFrame(values, columns=["a", "b", "n"])
    shifted_pdf = (pdf + [1e8, 0, 0]).astype(object).where(pdf.notna(), None)

    actual = collect_correlations(spark, shifted_pdf.to_dict("list"))
    assert sorted(actual) == ["ab", "an", "bn"]
    for (a, b), (n_pairs, correlation) in actual.items():
        assert n_pairs == len(pdf[[a, b]].dropna())
        assert correlation == pytest.approx(pdf[a].corr(pdf[b]), abs=1e-6)


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    columns = {
        "a": [0.1] * 49 + [7.0],
        "b": [*map(float, range(49)), None],
        "c": [None] * 50,
    }
    assert collect_correlations(spark, columns) == {
        "ab": (49, None),
        "ac": (0, None),
        "bc": (0, None),
    }


def test_empty_input_returns_every_column_pair(spark):
    assert collect_correlations(spark, {"a": [], "b": []}) == {"ab": (0, None)}
