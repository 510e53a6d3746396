"""Build episode-level features from script lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, when

from statloom.functions.numbers import is_finite, to_number
from statloom.functions.strings import normalize_key
from statloom.operators.columns import across
from statloom.operators.counting import count_by
from statloom.operators.joins import attach
from statloom.operators.reshape import (
    FilledMatrix,
    count_matrix,
    fill_missing_cells,
    pivot_filled,
    separate_longer,
)
from statloom.recipes import Design, Outcome

# Punctuation, digits and stop words that vary between spellings of the same title.
TITLE_NOISE_PATTERN = r"\p{P}|\p{Nd}|parts |part |the |and"

JOIN_KEY = ["episode_key"]
EPISODE_COLUMNS = ["season", "episode", *JOIN_KEY]
RATING = Outcome("imdb_rating")


def episode_key(title_column: str) -> Column:
    """Normalize the title, which is the only join key between scripts and ratings."""
    return normalize_key(title_column, TITLE_NOISE_PATTERN).alias("episode_key")


def extract_script_headers(lines: DataFrame) -> DataFrame:
    """Extract each script's season, episode number, join key and creators.

    Deduplicates first so titles are normalized once per script rather than once per line.
    """
    headers = lines.select(
        "season", "episode", "episode_name", "director", "writer"
    ).distinct()
    keyed_df = headers.select(
        "season", "episode", episode_key("episode_name"), "director", "writer"
    )
    return across(keyed_df, ["season", "episode"], to_number)


def extract_credits(headers: DataFrame) -> DataFrame:
    """Return one row per episode key, ``person`` and role. A writer-director gets two rows."""
    creators = headers.select(*JOIN_KEY, "director", "writer").distinct()
    roles = creators.unpivot(JOIN_KEY, ["director", "writer"], "role", "person")
    return separate_longer(roles, "person", ";").select(*JOIN_KEY, "person")


def find_frequent_values(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Return the non-null values of ``column`` that occur in more than ``threshold`` rows."""
    return (
        count_by(df.dropna(subset=column), [column])
        .where(col("n") > threshold)
        .select(column)
    )


def count_speaker_lines(lines: DataFrame, speakers: DataFrame) -> DataFrame:
    """Compute ``n_lines`` for each given speaker in every episode where any of them speaks."""
    speaker_lines = attach(lines, speakers, ["speaker"], "left_semi")
    counts_by_title = count_by(speaker_lines, ["episode_name", "speaker"])
    keyed_df = counts_by_title.select(episode_key("episode_name"), "speaker", "n")
    return fill_missing_cells(
        count_by(keyed_df, [*JOIN_KEY, "speaker"], "n", "n_lines"),
        JOIN_KEY,
        "speaker",
        "n_lines",
    )


def creator_flags(headers: DataFrame, creators: DataFrame) -> DataFrame:
    """Flag whether each given creator is ``credited`` in every episode that credits any of them."""
    flags = attach(_build_credit_flags(headers), creators, ["person"], "left_semi")
    return fill_missing_cells(flags, JOIN_KEY, "person", "credited")


def build_speaker_matrix(lines: DataFrame, speakers: list[str]) -> FilledMatrix:
    """Return `count_speaker_lines` values as one ``speaker_lines`` array per episode."""
    counts_by_title = count_matrix(
        lines, ["episode_name"], "speaker", speakers, "speaker_lines"
    )
    return counts_by_title.added_up(episode_key("episode_name"))


def build_creator_matrix(headers: DataFrame, creators: list[str]) -> FilledMatrix:
    """Return `creator_flags` values as one ``creator_flags`` array per episode."""
    return pivot_filled(
        _build_credit_flags(headers),
        JOIN_KEY,
        "person",
        "credited",
        creators,
        "creator_flags",
    )


def design(
    df: DataFrame, id_columns: list[str], speakers: list[str], creators: list[str]
) -> Design:
    """Assemble all predictors into one array. The episode key is only a passthrough column."""
    terms = [
        "season",
        "episode",
        *(f"speaker={name}" for name in speakers),
        *(f"creator={name}" for name in creators),
    ]
    values = concat(array("season", "episode"), "speaker_lines", "creator_flags")
    new_columns = {"terms": when(is_finite("season") & is_finite("episode"), values)}
    if RATING.name not in df.columns:
        new_columns[RATING.name] = lit(None)
    features_df = df.withColumns(new_columns).drop("speaker_lines", "creator_flags")
    return Design.of_matrix(
        FilledMatrix(features_df, "terms", terms), RATING, id_columns
    )


def _build_credit_flags(headers: DataFrame) -> DataFrame:
    return extract_credits(headers).distinct().withColumn("credited", lit(1))
