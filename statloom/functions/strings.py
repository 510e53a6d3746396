"""Unicode-aware string expressions. Spark's `trim` and ``\\s`` handle only ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from statloom.functions.expressions import ColumnOrName, column

# Runs of letters, marks, numbers and underscores, optionally joined by single apostrophes.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]++(?:['’][\p{L}\p{M}\p{N}_]++)*+"

_WHITESPACE = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(
        column(text), rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def squish(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(column(text), f"{_WHITESPACE}+", " "))


def normalize_key(text: ColumnOrName, noise_pattern: str) -> Column:
    """Normalize a join key: lowercase it, remove ``noise_pattern`` matches and trim whitespace."""
    return strip(regexp_replace(lower(column(text)), noise_pattern, ""))


def snake_case(text: ColumnOrName) -> Column:
    """Convert text to snake case: ``Hops (dry)`` becomes ``hops_dry``."""
    return btrim(regexp_replace(lower(column(text)), "[^a-z0-9]+", "_"), lit("_"))


def words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an ordered array of lowercase words."""
    return regexp_extract_all(lower(column(text)), lit(pattern), 0)
