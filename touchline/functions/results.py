"""Column expressions for full-time result codes."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from touchline.functions.columns import ColumnOrName, as_column
from touchline.schema import CLASSES

# League points for a win, a draw and a loss.
WIN, DRAW, LOSS = 3, 1, 0


def is_labelled(result: ColumnOrName = "ftr") -> Column:
    """Check whether the code is exactly H, D or A, and so usable for training or evaluation."""
    return as_column(result).isin(*CLASSES)


def is_unplayed(result: ColumnOrName = "ftr") -> Column:
    """Check whether the code is null, empty or only Unicode whitespace."""
    result = as_column(result)
    return result.isNull() | ~result.rlike(r"\P{IsWhite_Space}")


def points_for_side(result: ColumnOrName, is_home: Column) -> Column:
    """Return the league points earned by the home or away side, or null for an unknown code."""
    result = as_column(result)
    return (
        when(result == "D", DRAW)
        .when(result == "H", when(is_home, WIN).otherwise(LOSS))
        .when(result == "A", when(is_home, LOSS).otherwise(WIN))
    )


def home_result(result: ColumnOrName = "ftr") -> Column:
    """Encode a home win as 1, a draw as 0, an away win as -1 and an unknown code as null."""
    result = as_column(result)
    return when(result == "H", 1).when(result == "D", 0).when(result == "A", -1)


def result_from_goals(home_goals: ColumnOrName, away_goals: ColumnOrName) -> Column:
    """Derive the result code from the score. Returns null if either goal count is null."""
    home = as_column(home_goals)
    away = as_column(away_goals)
    return when(home > away, "H").when(home == away, "D").when(home < away, "A")


def form_letter(points: ColumnOrName) -> Column:
    """Map a side's points to W, D or L, or to ? if they are unknown."""
    points = as_column(points)
    return (
        when(points == WIN, "W")
        .when(points == DRAW, "D")
        .when(points == LOSS, "L")
        .otherwise("?")
    )
