"""Entity resolution for team names that refer to the same club.

Teams have no ID, so each name variant starts with an empty form history. All steps use
aggregations and equi-joins over distinct names, avoiding pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log1p,
    max_by,
    min_by,
    regexp_replace,
    rtrim,
    sequence,
    split,
    struct,
    when,
)

from touchline.functions.dates import season_start_year
from touchline.functions.names import normalise_name, fuzzy_match_keys
from touchline.operators.form import to_sides
from touchline.operators.skew import salted_join
from touchline.schema import ROW_ID
from touchline.sources.scratch import materialize

# Minimum ratio of a correct name's peak-season appearances to those of its misspelling.
_MISSPELLING_RARITY = 4

# Seasons in which a name has fewer appearances are treated as noise when detecting renames.
_MIN_SEASON_MATCHES = 4


def find_name_variants(matches: DataFrame) -> DataFrame:
    """Return names that differ only in case, accents or spacing, with their most frequent variant."""
    name_counts = materialize(
        to_sides(matches)
        .groupBy("team")
        .agg(count("*").alias("n_appearances"))
        .withColumn("folded", normalise_name("team"))
    )
    variant_groups = (
        name_counts.groupBy("folded")
        .agg(_most_frequent("team").alias("usual_name"), count("*").alias("n_variants"))
        .filter(col("n_variants") > 1)
    )
    return salted_join(name_counts, variant_groups, ["folded"], ["team"]).select(
        "team", "usual_name", "n_appearances", "n_variants"
    )


def link_teams(matches: DataFrame) -> DataFrame:
    """Map each ``team`` to its canonical ``club``: the most frequent spelling of its latest name.

    ``link`` records the type of mapping:

    - ``same``: the name is already canonical.
    - ``variant``: it differs only in case, accents or spacing.
    - ``misspelling``: it is one edit away from a much more frequent name in the same league pyramid.
    - ``renamed``: its corrected spelling shares its most distinctive token with the club in the same
      league pyramid, and no two names with that token were active in the same season.
    """
    usage = materialize(_count_name_usage(matches))
    corrected_usage = materialize(
        salted_join(
            usage, _find_misspellings(usage), ["folded"], usage.columns, "left"
        ).withColumn("spelling", coalesce("spelling", "folded"))
    )
    name_counts = corrected_usage.groupBy("team", "folded", "spelling").agg(
        F.sum("n_appearances").alias("n_appearances")
    )
    canonical_names = (
        name_counts.filter(col("folded") == col("spelling"))
        .groupBy("spelling")
        .agg(_most_frequent("team").alias("club"))
    )
    club_lookup = (
        canonical_names.select("spelling")
        .join(_find_renames(corrected_usage), "spelling", "left")
        .withColumn("latest", coalesce("latest", "spelling"))
        .join(canonical_names.withColumnRenamed("spelling", "latest"), "latest")
    )
    link_type = (
        when(col("latest") != col("spelling"), "renamed")
        .when(col("spelling") != col("folded"), "misspelling")
        .when(col("club") != col("team"), "variant")
        .otherwise("same")
    )
    return name_counts.join(club_lookup, "spelling").select(
        "team", "club", link_type.alias("link"), "n_appearances"
    )


def with_club_names(matches: DataFrame, links: DataFrame) -> DataFrame:
    """Replace team names with canonical club names so form and rest features span all aliases."""
    aliases = materialize(
        links.filter(col("team") != col("club")).select("team", "club")
    )
    renamed = matches
    for team_col in ("home_team", "away_team"):
        joined = salted_join(
            renamed, aliases.toDF(team_col, "club"), [team_col], ROW_ID, "left"
        )
        renamed = joined.withColumn(team_col, coalesce("club", team_col)).select(
            *matches.columns
        )
    return renamed


def _most_frequent(value_col: str, count_col: str = "n_appearances") -> Column:
    """Return the value with the highest count, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))


def _count_name_usage(matches: DataFrame) -> DataFrame:
    """Count appearances by team name, league pyramid and season start year."""
    # Strip the tier suffix from league codes, since clubs move between tiers within a pyramid.
    pyramid = coalesce(rtrim("league", lit("0123456789")), lit("")).alias("pyramid")
    return (
        to_sides(matches.withColumn("pyramid", pyramid))
        .groupBy("team", "pyramid", season_start_year("match_date").alias("year"))
        .agg(count("*").alias("n_appearances"))
        .withColumn("folded", normalise_name("team"))
    )


def _find_misspellings(usage: DataFrame) -> DataFrame:
    """Map each normalised name (``folded``) that is a rare typo to its correct ``spelling``."""
    peak_counts = (
        usage.groupBy("pyramid", "folded", "year")
        .agg(F.sum("n_appearances").alias("n"))
        .groupBy("pyramid", "folded")
        .agg(F.max("n").alias("peak"))
    )
    # Block on digits so names with different numbers, such as two youth teams, never match.
    blocking_keys = ["pyramid", "digits", "key"]
    keyed_names = peak_counts.withColumn(
        "digits", regexp_replace("folded", r"\D", "")
    ).withColumn("key", explode(fuzzy_match_keys("folded")))
    top_spellings = keyed_names.groupBy(*blocking_keys).agg(
        _most_frequent("folded", "peak").alias("spelling"),
        F.max("peak").alias("top_peak"),
    )
    candidates = (
        keyed_names.join(top_spellings, blocking_keys)
        .groupBy("folded")
        .agg(
            _most_frequent("spelling", "top_peak").alias("spelling"),
            (F.max("top_peak") >= _MISSPELLING_RARITY * F.max("peak")).alias("is_slip"),
        )
    )
    typos = materialize(candidates.filter("is_slip").drop("is_slip"))
    return typos.join(
        typos.select(col("folded").alias("spelling")), "spelling", "left_anti"
    )


def _find_renames(usage: DataFrame) -> DataFrame:
    """Map each ``spelling`` in a rename chain to the ``latest`` one."""
    year_ranges = materialize(
        usage.groupBy("spelling", "pyramid", "year")
        .agg(F.sum("n_appearances").alias("n_appearances"))
        .filter(col("n_appearances") >= _MIN_SEASON_MATCHES)
        .groupBy("spelling")
        .agg(
            _most_frequent("pyramid").alias("pyramid"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    blocking_keys = ["pyramid", "word"]
    keyed_names = materialize(_with_distinctive_word(year_ranges))
    rename_chains = (
        keyed_names.withColumn("year", explode(sequence("first_year", "last_year")))
        .groupBy(*blocking_keys, "year")
        .agg(count("*").alias("n_names"), F.max("spelling").alias("spelling"))
        .groupBy(*blocking_keys)
        .agg(
            F.max("n_names").alias("n_at_once"),
            max_by("spelling", "year").alias("latest"),
        )
        .filter(col("n_at_once") == 1)
    )
    return salted_join(keyed_names, rename_chains, blocking_keys, ["spelling"]).select(
        "spelling", "latest"
    )


def _with_distinctive_word(names: DataFrame) -> DataFrame:
    """Add each spelling's top token as ``word``, scored by length times inverse document frequency."""
    tokens = array_remove(array_distinct(split("spelling", r"[^\p{L}\p{N}]+")), "")
    name_tokens = names.withColumn("word", explode(tokens))
    idf = log1p(names.count() / col("count"))
    return (
        salted_join(
            name_tokens, name_tokens.groupBy("word").count(), ["word"], ["spelling"]
        )
        .withColumn("weight", length("word") * idf)
        .groupBy(*names.columns)
        .agg(_most_frequent("word", "weight").alias("word"))
    )
