"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.jobs import (
    end_to_end,
    evaluation,
    fixtures,
    history,
    intake,
    prediction,
    training,
    updates,
)
from touchline.operators.fixtures import MATCHES_PER_ROUND, Selection
from touchline.schema import FEATURE_SETS
from touchline.session import build_session
from touchline.sources.tables import read_table
from touchline.streaming.feeds import read_season_file_stream, read_update_stream
from touchline.streaming.latest_matches import start_latest_matches
from touchline.streaming.model_monitor import start_model_monitor
from touchline.streaming.predictions import start_predictions
from touchline.streaming.season_files import start_season_file_load
from touchline.streaming.team_form import start_team_form

# Help text for the required path options. Each option is passed to the job as <name>_path.
_PATH_HELP = {
    "files": "season files: a folder, one CSV file or a .parquet archive",
    "rows": "table of loaded season rows",
    "history": "stored match history",
    "fixtures": "fixture list, CSV or Parquet",
    "requests": "table of fixture requests",
    "updates": "match updates",
    "model": "saved model",
    "models": "table of saved models",
    "metrics": "metrics JSON file to write",
    "predictions": "test predictions CSV to write",
    "table": "table that the job maintains",
    "store": "folder of tables that the job maintains",
    "output": "where to write the result",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, exiting with an error message if its input is invalid or missing."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        job(SparkSession.getActiveSession() or build_session(), **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"touchline: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        description = job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(
                f"--{option}",
                dest=f"{option}_path",
                metavar="PATH",
                required=True,
                help=_PATH_HELP[option],
            )
        return subparser

    _add_strict_arg(
        add_command("run", end_to_end.season_files_to_predictions, "files", "output")
    )
    _add_strict_arg(
        add_command("history", history.history_from_files, "files", "output")
    )
    add_command("history-from-rows", history.history_from_rows, "rows", "output")
    add_command("check-files", intake.check_season_files, "files", "output")
    add_command("quarantine", intake.quarantine_rejected_rows, "rows", "output")

    _add_strict_arg(
        _add_selection_args(
            add_command("fixtures", _fixtures_from_files, "files", "output")
        )
    )
    _add_selection_args(
        add_command("fixtures-from-rows", _fixtures_from_rows, "rows", "output")
    )
    add_command(
        "serve-requests", fixtures.fixtures_for_requests, "requests", "rows", "output"
    )

    train_parser = _add_features_arg(
        add_command("train", training.train_model, "history", "model", "metrics")
    )
    train_parser.add_argument(
        "--c", type=float, default=1.0, help="inverse strength of the penalty"
    )
    train_parser.add_argument(
        "--balanced", action="store_true", help="weigh all results equally"
    )
    _add_features_arg(
        add_command(
            "train-per-league", training.train_per_league, "history", "models", "output"
        )
    )
    _add_model_name_arg(
        add_command(
            "evaluate",
            evaluation.evaluate_model,
            "history",
            "model",
            "metrics",
            "predictions",
        )
    )
    predict_parser = add_command(
        "predict", prediction.predict_fixtures, "model", "fixtures", "output"
    )
    _add_model_name_arg(predict_parser).add_argument(
        "--rows",
        dest="rows_path",
        metavar="PATH",
        help="season rows to take the teams' form from",
    )
    per_league_options = "models", "model", "fixtures", "rows", "output"
    _add_features_arg(
        add_command(
            "predict-per-league", prediction.predict_per_league, *per_league_options
        )
    )
    _add_model_name_arg(
        add_command(
            "replay",
            prediction.replay_predictions,
            "model",
            "rows",
            "updates",
            "output",
        )
    )
    add_command("forecast", prediction.forecast_unplayed, "rows", "output")

    add_command("load-matches", updates.load_match_table, "rows", "table")
    add_command("merge-updates", updates.merge_match_updates, "updates", "table")
    add_command("load-history", updates.load_history_store, "rows", "store")
    add_command("refresh-history", updates.refresh_history, "updates", "store")

    for stream_parser in (
        add_command("stream-files", _stream_files, "files", "table"),
        add_command("stream-matches", _stream_matches, "updates", "table"),
        add_command("stream-form", _stream_form, "rows", "updates", "store"),
        _add_model_name_arg(
            add_command("stream-predict", _stream_predict, "updates", "model", "table")
        ),
        _add_model_name_arg(
            add_command("stream-monitor", _stream_monitor, "updates", "model", "store")
        ),
    ):
        stream_parser.add_argument(
            "--interval", help="keep running, with a batch every e.g. '1 minute'"
        )
    return parser


def _add_strict_arg(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--strict", action="store_true", help="stop if a file lacks columns"
    )
    return parser


def _add_model_name_arg(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--model-name", help="which model to use, if the path holds several"
    )
    return parser


def _add_features_arg(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--features",
        type=lambda value: FEATURE_SETS.get(value, tuple(value.split(","))),
        default="odds",
        help=f"one of {', '.join(FEATURE_SETS)}, or column names joined by commas",
    )
    return parser


def _add_selection_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    selectors = parser.add_mutually_exclusive_group(required=True)
    selectors.add_argument(
        "--round", dest="round_no", type=int, help="round to select, from 1"
    )
    selectors.add_argument("--date-from", help="first day to select, yyyy-mm-dd")
    selectors.add_argument(
        "--unplayed-only", action="store_true", help="matches with no result"
    )
    parser.add_argument("--date-to", help="last day to select, yyyy-mm-dd")
    parser.add_argument(
        "--per-round", type=int, default=MATCHES_PER_ROUND, help="round size"
    )
    return parser


def _fixtures_from_files(spark, files_path, output_path, strict, **selection) -> None:
    """Select fixtures from season CSV files and write them as CSV."""
    fixtures.fixtures_from_files(
        spark, files_path, output_path, Selection(**selection), strict
    )


def _fixtures_from_rows(spark, rows_path, output_path, **selection) -> None:
    """Select fixtures from loaded season rows and write them as CSV."""
    fixtures.fixtures_from_rows(spark, rows_path, output_path, Selection(**selection))


def _stream_files(spark, files_path, **options) -> None:
    """Load season files as they land."""
    _await_termination(
        *start_season_file_load(read_season_file_stream(spark, files_path), **options)
    )


def _stream_matches(spark, updates_path, **options) -> None:
    """Keep the current state of every match as updates arrive."""
    _await_termination(
        start_latest_matches(read_update_stream(spark, updates_path), **options)
    )


def _stream_form(spark, rows_path, updates_path, **options) -> None:
    """Keep every team's form current as updates arrive."""
    raw_df = read_table(spark, rows_path, "season rows")
    _await_termination(
        start_team_form(raw_df, read_update_stream(spark, updates_path), **options)
    )


def _stream_predict(spark, updates_path, **options) -> None:
    """Score open fixtures as fresh odds arrive."""
    _await_termination(
        start_predictions(read_update_stream(spark, updates_path), **options)
    )


def _stream_monitor(spark, updates_path, **options) -> None:
    """Track an odds model's weekly accuracy and log loss as results arrive."""
    _await_termination(
        start_model_monitor(read_update_stream(spark, updates_path), **options)
    )


def _await_termination(*queries: StreamingQuery) -> None:
    """Block until all streaming queries terminate, raising as soon as any of them fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
