"""Column names and column groups shared across the library."""

# Class labels in model order: away win, draw, home win. Ties resolve to the earlier label.
CLASSES = ("A", "D", "H")

# Natural key of a match. Not unique in raw data, which may contain any number of duplicates.
MATCH_KEY = ("match_date", "home_team", "away_team")

# Tiebreakers that identify and order duplicate matches, in loaded rows and season files respectively.
ROW_ID = ("row_id",)
LINE_ID = ("file_name", "block", "line_no")

# A row's position within a table whose files are sorted by name.
POSITION_COLUMNS = ("_file", "_block", "_line")

GOAL_COLUMNS = ("fthg", "ftag")
ODDS_COLUMNS = ("avgh", "avgd", "avga")
ODDS_BY_CLASS = {"A": "avga", "D": "avgd", "H": "avgh"}

FORM_COLUMNS = ("points_last5", "gf_last5", "ga_last5", "rest_days")
FORM_FEATURES = tuple(
    f"{side}_{name}" for side in ("home", "away") for name in FORM_COLUMNS
)
ALL_FEATURES = (*FORM_FEATURES, *ODDS_COLUMNS)

FEATURE_SETS = {
    "none": (),
    "rest": tuple(name for name in FORM_FEATURES if name.endswith("rest_days")),
    "form": tuple(name for name in FORM_FEATURES if name.endswith("last5")),
    "odds": ODDS_COLUMNS,
    "full": ALL_FEATURES,
}

HISTORY_COLUMNS = (
    "match_date",
    "season",
    "home_team",
    "away_team",
    "ftr",
    *ODDS_COLUMNS,
    *FORM_FEATURES,
)

PROBABILITY_BY_CLASS = {label: f"pred_proba_{label.lower()}" for label in CLASSES}
PROBABILITY_COLUMNS = tuple(PROBABILITY_BY_CLASS.values())
PREDICTION_COLUMNS = (
    "pred_ftr",
    *PROBABILITY_COLUMNS,
    "pred_confidence",
    "pred_margin",
)

# Mapping from season file headers to column names.
HEADER_COLUMNS = {
    "Date": "match_date",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "fthg",
    "FTAG": "ftag",
    "FTR": "ftr",
    "AvgH": "avgh",
    "AvgD": "avgd",
    "AvgA": "avga",
}
FIXTURE_HEADERS = ("Date", "HomeTeam", "AwayTeam")
RESULT_HEADERS = (*FIXTURE_HEADERS, "FTHG", "FTAG", "FTR")
ODDS_HEADERS = ("AvgH", "AvgD", "AvgA")
