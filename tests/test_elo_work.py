"""Query plan tests for Elo ratings."""

from tests.tables import match, season_rows, collect_sorted_tuples
from touchline.operators.cleaning import clean_matches
from touchline.operators.elo import elo_ratings


def test_ratings_are_never_broadcast(spark, monkeypatch, capsys):
    rows = [match(f"1/{month}/24", "Ash", "Elm", 1, 0, "H") for month in (8, 9, 10)]
    matches = clean_matches(season_rows(spark, rows))
    get_writer = type(matches).write.fget

    def explain_and_get_writer(df):
        df.explain()
        return get_writer(df)

    monkeypatch.setattr(type(matches), "write", property(explain_and_get_writer))
    assert len(collect_sorted_tuples(elo_ratings(matches))) == len(rows)
    assert "Broadcast" not in capsys.readouterr().out
