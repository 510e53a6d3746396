"""Helpers for column references, literals and conditional expressions."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, escaping dots and backticks. A Column is returned unchanged."""
    return (
        col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def constant(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def case_when(*branches: tuple[Column, Any], default: Any = None) -> Column:
    """Return the value of the first true branch, or ``default``. Null conditions count as false."""
    (condition, value), *rest = branches
    result = when(condition, value)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(default)


def if_else(condition: Column, if_true: Any, if_false: Any) -> Column:
    """Return ``if_true`` or ``if_false``. Unlike `case_when`, a null condition yields null."""
    return when(condition, if_true).when(~condition, if_false)


def is_in(value: ColumnOrName, choices: Iterable) -> Column:
    """Null-safe ``isin``. Never returns null, so filtering on its negation keeps null values."""
    return coalesce(column(value).isin(*choices), lit(False))
