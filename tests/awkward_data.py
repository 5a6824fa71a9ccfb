"""Small synthetic tables covering edge-case values and skewed keys.

One away team, one duplicated match, one file, one league and one date each account for a large
share of the rows. Names, dates, codes and numbers include deliberately corrupted values.
"""

import csv
import datetime
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.schema import HEADER_COLUMNS

TEAM_NAMES = [
    "Ash",
    "Birch",
    "Cedar",
    "Dune",
    "Elm",
    "Fir",
    "Gorse",
    "Hazel",
    "Ivy",
    "Juniper",
]
EDGE_CASE_TEAM_NAMES = ["ash", "Ash ", "Cédar", "Ce\u0301dar", 'Elm "B"', "Fir, Old"]
EDGE_CASE_TEAM_NAMES += ["Ωmega", "\U0001d400", "Ａ"]
EDGE_CASE_DATES = [
    *(
        "31/02/2024",
        "13/13/13",
        "TBD",
        " ",
        "",
        "2024-8-3",
        "1/1/202",
        "03/08/2024x",
        "00/00/00",
    ),
    *(
        "01/01/70",
        "31/12/68",
        " 3/8/2024 ",
        "29/02/2024",
        "30/06/2024",
        "1/7/24",
        "05/10/1582",
    ),
]
EDGE_CASE_RESULT_CODES = ["h", " H", "X", "", " ", "\t", "\u00a0"]
EDGE_CASE_ODDS = [0.0, 1.0, -2.0, 45.0, math.nan, math.inf]
HEADER_LAYOUTS = [
    list(HEADER_COLUMNS),
    [
        "Div",
        "AvgA",
        "AvgH",
        "FTR",
        "AwayTeam",
        "HomeTeam",
        "Date",
        "FTAG",
        "FTHG",
        "",
        "",
    ],
    [
        "Date",
        "HomeTeam",
        "AwayTeam",
        "FTHG",
        "FTAG",
        "FTR",
        "Notes",
        "AvgH",
        "AvgD",
        "AvgA",
    ],
]
COLUMN_TYPES = {
    **dict.fromkeys(("fthg", "ftag", "round_no"), pa.int32()),
    **dict.fromkeys(
        ("published_at", "received_at", "arrived_at"), pa.timestamp("us", "UTC")
    ),
}
FEED_START = datetime.datetime(2025, 8, 1, tzinfo=datetime.UTC)


def write_tables(output_dir: Path, saved_models_path: Path) -> None:
    """Write the six input tables to a data directory as Parquet."""
    rng = random.Random(7)
    rows = _generate_season_rows(rng)
    tables = {
        "season_rows": rows,
        "season_files": _generate_season_files(rng, rows),
        "match_updates": _generate_updates(rng, rows),
        "upcoming_matches": _generate_upcoming_fixtures(rng),
        "fixture_requests": _generate_requests(rng, rows),
    }
    for name, records in tables.items():
        columns = {
            key: pa.array([r[key] for r in records], COLUMN_TYPES.get(key))
            for key in records[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    pq.write_table(
        pq.read_table(saved_models_path), output_dir / "saved_models.parquet"
    )


def _generate_match(rng: random.Random, year: int) -> dict:
    def maybe_corrupt(value, edge_cases):
        return rng.choice([*edge_cases, None]) if rng.random() < 0.07 else value

    match_date = datetime.date(year, 8, 1) + datetime.timedelta(
        rng.choice([9, 4 * rng.randrange(60)])
    )
    date_str = match_date.strftime(rng.choice(["%d/%m/%Y", "%d/%m/%y", "%Y-%m-%d"]))
    home = rng.randrange(len(TEAM_NAMES))
    away = rng.randrange(len(TEAM_NAMES))
    goals = rng.randrange(2 + home // 3), rng.randrange(2 + away // 4)
    league = rng.choice(["NORTH1", "NORTH1", "NORTH2", "SOUTH1"])
    season_file = f"{league}_{year % 100}{year % 100 + 1}.csv"
    return {
        "file_name": rng.choice([season_file, season_file, "NORTH1_all.csv"]),
        "league": maybe_corrupt(league, ["north1", ""]),
        "match_date": maybe_corrupt(date_str, EDGE_CASE_DATES),
        "home_team": maybe_corrupt(TEAM_NAMES[home], EDGE_CASE_TEAM_NAMES),
        "away_team": maybe_corrupt(
            rng.choice([TEAM_NAMES[away], "Guest XI"]), [*EDGE_CASE_TEAM_NAMES, ""]
        ),
        "fthg": maybe_corrupt(goals[0], [-1, 40]),
        "ftag": maybe_corrupt(goals[1], [9]),
        "ftr": maybe_corrupt(
            "DHA"[(goals[0] > goals[1]) - (goals[0] < goals[1])], EDGE_CASE_RESULT_CODES
        ),
        "avgh": maybe_corrupt(round(3.5 - home / 5 + rng.random(), 1), EDGE_CASE_ODDS),
        "avgd": maybe_corrupt(round(3 + rng.random(), 1), EDGE_CASE_ODDS),
        "avga": maybe_corrupt(round(4 - away / 5 + rng.random(), 1), EDGE_CASE_ODDS),
    }


def _generate_season_rows(rng: random.Random) -> list[dict]:
    rows = [
        _generate_match(rng, year) for year in range(2021, 2026) for _ in range(180)
    ]
    for row in rows:
        if row["match_date"] == "31/12/68":
            row["file_name"] = "old/9999/cup_2021.v2.csv"
    unplayed = {"ftr": None, "fthg": None, "ftag": None}
    rows += [_generate_match(rng, 2025) | unplayed for _ in range(80)]
    duplicate_key = {
        "match_date": "10/08/2024",
        "home_team": "Ash",
        "away_team": "Guest XI",
    }
    rows += [_generate_match(rng, 2024) | duplicate_key for _ in range(350)]
    rows += [_generate_match(rng, 2025) | duplicate_key | unplayed for _ in range(120)]
    rng.shuffle(rows)
    return [{"row_id": 3 * index, **row} for index, row in enumerate(rows)]


def _generate_season_files(rng: random.Random, rows: list[dict]) -> list[dict]:
    file_contents = {
        "empty.csv": "\ufeff\r\n\n",
        "header_only.csv": "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR",
        "semicolons.csv": "Date;HomeTeam;AwayTeam;FTHG;FTAG;FTR\n01/08/24;Ash;Elm;1;0;H\n",
        "fixtures_2526.csv": "Date,HomeTeam,AwayTeam\n" + "01/05/26,Ash,Elm\n" * 140,
        "notes.txt": "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\n01/08/24,Ash,Elm,1,0,H\n",
        "ragged_2425.csv": (
            '\ufeff\n"Date",HomeTeam,AwayTeam,FTHG,FTAG,FTR,AvgH,FTR\r\n\r\n'
            '2/8/24,Ash,"Elm ""B""",2.0,1.5,H,"2,35",A,surplus\r\n'
            '3/8/24, Ash ,N/A,NA,-,"D",1e1\n4/8/24,Ash,Elm\n,,,\n5/8/24,Ash,Elm,1,1,#N/A,inf'
        ),
    }
    for name in sorted({row["file_name"] for row in rows}):
        header, buffer = rng.choice(HEADER_LAYOUTS), io.StringIO()
        columns = [HEADER_COLUMNS.get(header_name) for header_name in header]
        csv_rows = [
            list(map(row.get, columns)) for row in rows if row["file_name"] == name
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [header, *csv_rows]
        )
        file_contents[name] = buffer.getvalue()
    return [
        {"file_name": name, "arrived_at": _random_timestamp(rng), "csv_text": text}
        for name, text in file_contents.items()
    ]


def _generate_updates(rng: random.Random, rows: list[dict]) -> list[dict]:
    target_matches = rng.sample(rows, 60) + [
        _generate_match(rng, 2025) for _ in range(40)
    ]
    updates = []
    for update_id in range(400):
        target, payload = rng.choice(target_matches), _generate_match(rng, 2025)
        payload |= {
            name: target[name] for name in ("match_date", "home_team", "away_team")
        }
        timestamps = {
            "published_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
        }
        outcome = {
            "withdrawn": rng.random() < 0.15,
            "ftr": rng.choice([None, payload["ftr"]]),
        }
        updates.append({"update_id": update_id, **timestamps, **payload, **outcome})
    return updates + rng.sample(updates, 30) + updates[:1] * 100


def _generate_upcoming_fixtures(rng: random.Random) -> list[dict]:
    fixtures = [
        _generate_match(rng, rng.choice([2021, 2024, 2025, 2026, 2026]))
        for _ in range(300)
    ]
    fixtures += [
        fixtures[0] | {"match_date": "2024-08-11", "home_team": "Newcomers"}
    ] * 150
    fixtures += [fixtures[1] | {"avgh": 1e308}, fixtures[2] | {"avga": 1e12}]
    columns = ("match_date", "home_team", "away_team", "avgh", "avgd", "avga", "ftr")
    return [
        {"fixture_id": fixture_id, "season": rng.choice([None, "2025/2026"])}
        | {name: fixture[name] for name in columns}
        for fixture_id, fixture in enumerate(fixtures)
    ]


def _generate_requests(rng: random.Random, rows: list[dict]) -> list[dict]:
    dates = [
        "2024-08-10",
        "2025-08-10",
        "2025-12-31",
        "0001-01-01",
        "9999-12-31",
        "2025-02-30",
        " ",
    ]
    selectors = [
        *({"round_no": round_no} for round_no in (-1, 0, 1, 2, 3, 9, 2**31 - 1)),
        *(
            {"date_from": rng.choice(dates), "date_to": rng.choice(dates)}
            for _ in range(12)
        ),
        {"date_from": "2025-8-1", "date_to": "2025-12-31"},
        {"date_from": "2025-08-01"},
        {"date_to": "2025-08-01", "round_no": 2},
        {"unplayed_only": True},
        {"unplayed_only": True, "round_no": 1},
        {},
    ]
    defaults = {
        "round_no": None,
        "date_from": None,
        "date_to": None,
        "unplayed_only": False,
    }
    file_names = [row["file_name"] for row in rng.sample(rows, 6)] + ["north1_all.csv"]
    requests = [
        {"file_name": name, **defaults, **selector}
        for name in file_names
        for selector in selectors
    ]
    requests += [{"file_name": "NORTH1_all.csv", **defaults, "round_no": 4}] * 120
    return [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests)
    ]


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return FEED_START + datetime.timedelta(hours=12 * rng.randrange(60))
