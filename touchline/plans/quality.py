"""Data profiling and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.intake import quarantine_rejected_rows
from touchline.operators import quality, summaries, team_names
from touchline.operators.cleaning import listed_matches
from touchline.plans import inputs
from touchline.sources.scratch import create_scratch_dir
from touchline.sources.season_files import SeasonFiles


def check_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each season file can be loaded and report any missing required columns."""
    return SeasonFiles.from_texts(
        inputs.load_table(spark, data_dir, "season_files")
    ).check()


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of season rows dropped during cleaning, with rejection reasons."""
    output_path = f"{create_scratch_dir(spark)}/quarantine"
    return quarantine_rejected_rows(
        spark, inputs.get_table_path(data_dir, "season_rows"), output_path
    )


def season_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected rows and the quality issues that remain after cleaning, per season file."""
    return quality.file_quality(inputs.load_table(spark, data_dir, "season_rows"))


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches in the history and flag those with conflicting values."""
    return quality.duplicate_matches(inputs.load_matches(spark, data_dir))


def round_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounds inferred from row position in each season file, flagging invalid ones."""
    return quality.round_integrity(
        listed_matches(inputs.load_table(spark, data_dir, "season_rows"))
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that differ only in case, accents or spacing, with their most frequent variant."""
    return team_names.find_name_variants(inputs.load_matches(spark, data_dir))


def link_renamed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name to its canonical club name, resolving variants, misspellings and renames."""
    return team_names.link_teams(inputs.load_matches(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and date ranges per season, flagging the holdout season."""
    return summaries.season_summary(inputs.load_matches(spark, data_dir))


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct team, pairing and match counts per season and overall."""
    return summaries.approx_season_coverage(inputs.load_matches(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of home wins, draws and away wins per league and season."""
    labelled_matches = inputs.load_labelled_matches(spark, data_dir)
    return summaries.class_distribution(labelled_matches, ["league", "season"])
