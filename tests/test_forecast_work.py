"""Tests that forecasting does not recompute its input."""

from tests.leagues import generate_disjoint_leagues
from tests.tables import match, season_rows, collect_sorted_tuples
from touchline.operators.cleaning import clean_matches, unplayed_matches
from touchline.operators.forecasts import forecast_goals


def test_forecast_computes_cleaned_matches_once(spark):
    rows = generate_disjoint_leagues()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    matches = clean_matches(season_rows(spark, rows))
    fixtures = unplayed_matches(
        season_rows(spark, [match("1/3/25", "Club 0-0", "Club 0-1")])
    )
    forecast = forecast_goals(fixtures, matches.mapInArrow(count_rows, matches.schema))
    assert collect_sorted_tuples(forecast, "home_goals")[0][0] > 0
    assert rows_read.value == len(rows)
