"""Helpers for building and reading small test tables."""

import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchline.models.outcome_model import OutcomeModel, Term
from touchline.sources.tables import create_small_dataframe

MATCH_SCHEMA = """file_name string, league string, match_date string, home_team string,
                  away_team string, fthg int, ftag int, ftr string,
                  avgh double, avgd double, avga double"""

HEADER = "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,AvgH,AvgD,AvgA\n"

ODDS_MODEL = OutcomeModel(
    "fixed",
    ["A", "D", "H"],
    [-0.1, -0.1, 0.2],
    [
        Term("avgh", 2.9, 3.0, 0.75, [0.5, -0.1, -0.4]),
        Term("avgd", 3.5, 3.5, 0.5, [0.0, -0.2, 0.2]),
        Term("avga", 3.7, 4.0, 1.0, [-0.4, -0.1, 0.5]),
    ],
)


def iso_to_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def match(
    date, home, away, fthg=None, ftag=None, ftr=None, *, odds=(None,) * 3, **source
) -> tuple:
    """Build a raw match row. ``file`` and ``league`` are optional keyword arguments."""
    source_fields = source.get("file", "all.csv"), source.get("league", "NORTH1")
    return *source_fields, date, home, away, fthg, ftag, ftr, *odds


# Two teams play each other twice a month. Another pair plays once, in May of the first year.
THREE_YEAR_MATCHES = [
    match(f"{day}/{month}/{year}", "Ash", "Elm", month, 0, "H")
    for year in (22, 23, 24)
    for month in range(1, 13)
    for day in (1, 15)
] + [match("9/5/22", "Yew", "Fir", 0, 0, "D")]


def season_rows(spark: SparkSession, matches: list[tuple]) -> DataFrame:
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(matches)]
    return create_small_dataframe(
        spark, rows_with_ids, f"row_id bigint, {MATCH_SCHEMA}"
    )


def update(
    update_id: int, published_at: str, match_row: tuple, withdrawn: bool = False
) -> tuple:
    timestamp = datetime.datetime.fromisoformat(published_at).replace(
        tzinfo=datetime.UTC
    )
    return update_id, timestamp, withdrawn, *match_row


def create_updates_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = (
        f"update_id bigint, published_at timestamp, withdrawn boolean, {MATCH_SCHEMA}"
    )
    return create_small_dataframe(spark, rows, schema)


def write_files(base_dir: Path, contents_by_name: dict[str, str]) -> str:
    for name, text in contents_by_name.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def read_csv_lines(table_dir: str) -> list[str]:
    """Return the lines of all CSV part files, keeping only the first header."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(table_dir).glob("part-*.csv"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
