"""Tests for bucketed window operations and exact quantiles against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from statloom.operators import ordering
from statloom.operators.counting import add_count, add_share, count_by, rank_by_count
from statloom.operators.factors import (
    as_level,
    level_number,
    collect_levels,
    order_levels,
    pool_rare_levels,
)
from statloom.operators.quantiles import compute_quantiles
from statloom.storage import TooLargeError
from tests.helpers import collect_sorted_rows, session_settings

SCHEMA = "g string, position int, x int"
ROWS = [
    (["hot", "hot", None, "b"][n % 4], n - 50, None if n % 97 else n)
    for n in range(1, 400)
]


@pytest.fixture
def frame():
    return pd.DataFrame(ROWS, columns=["g", "position", "x"])


@pytest.mark.parametrize("by_position", [False, True])
def test_window_operations_carry_state_across_buckets(
    table, frame, any_size, by_position
):
    df = table(SCHEMA, ROWS[::-1])
    if by_position:
        df = ordering.bucket_by_position(df, "position", ["g"])
    df = ordering.add_running_totals(df, ["x"], ["position"], ["g"])
    df = ordering.add_row_numbers(df, ["position"], ["g"])
    actual = (
        ordering.forward_fill(df, "x", ["position"], ["g"])
        .toPandas()
        .sort_values("position")
    )

    groups = frame.g.fillna("null")
    assert actual.row_no.tolist() == (frame.groupby(groups).cumcount() + 1).tolist()
    assert (
        actual.x_running.tolist() == frame.x.fillna(0).groupby(groups).cumsum().tolist()
    )
    assert actual.x_total.tolist() == frame.x.groupby(groups).transform("sum").tolist()
    np.testing.assert_array_equal(actual.x, frame.x.groupby(groups).ffill())


def test_slice_rows_is_one_based_and_respects_sort_order(table, any_size):
    sliced_df = ordering.slice_rows(table(SCHEMA, ROWS), 2, 4, [desc("position")])
    assert collect_sorted_rows(sliced_df, "position") == [(346,), (347,), (348,)]


def test_top_rows_optionally_keeps_ties(table):
    df = table("g int, x int", [(1, 5), (1, 4), (1, 4), (1, 3), (2, 1)])
    assert ordering.top_rows(df, 2, [desc("x")], ["g"]).count() == 3
    assert ordering.top_rows(df, 2, [desc("x")], ["g"], keep_ties=True).count() == 4


def test_quantiles_are_exact_with_ties_nulls_and_non_finite_values(table, any_size):
    rng = np.random.default_rng(0)
    groups = {
        "tied": rng.integers(0, 4, 500) * 1.0,
        None: rng.normal(size=301),
        "one": [7.0],
    }
    invalid_rows = [
        (g, x) for g in ("tied", "none") for x in (None, math.nan, math.inf)
    ]
    df = table(
        "g string, x double",
        [(g, x) for g, xs in groups.items() for x in xs] + invalid_rows,
    )
    probabilities = {"a": 0, "b": 0.025, "c": 0.5, "d": 0.975, "e": 1}
    actual = {
        g: stats
        for g, *stats in compute_quantiles(df, "x", probabilities, ["g"]).collect()
    }
    assert actual.keys() == groups.keys()
    for g, values in groups.items():
        assert actual[g] == pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))]
        )


def test_quantiles_are_null_for_empty_input(table):
    assert collect_sorted_rows(
        compute_quantiles(table("x double", []), "x", {"median": 0.5})
    ) == [(0, None)]


def test_counts_and_shares_treat_null_as_a_group(table, any_size):
    df = table("g string, w int", [("a", 1), ("a", 3), (None, None), ("b", 0)])
    assert collect_sorted_rows(count_by(df, ["g"], "w")) == [
        (None, 0),
        ("a", 4),
        ("b", 0),
    ]
    assert collect_sorted_rows(add_count(df, ["g"]), "g", "n") == [
        (None, 1),
        ("a", 2),
        ("a", 2),
        ("b", 1),
    ]
    assert [row[2] for row in collect_sorted_rows(add_share(df, "w", ["g"]))] == [
        None,
        0.25,
        0.75,
        None,
    ]
    assert collect_sorted_rows(rank_by_count(df, "g")) == [
        (None, 1, 3),
        ("a", 2, 1),
        ("b", 1, 2),
    ]


def test_factor_level_collection_encoding_and_ordering(spark, table):
    df = table("f string, x int", [("b", 1), ("b", 2), ("a", 9), ("B", 0), (None, 0)])
    assert collect_levels(df, ["f"]) == {"f": ["B", "a", "b"]}
    encoded_df = df.select(
        as_level("f", ["b", "a"]), level_number("f", ["b", "a"])
    ).distinct()
    assert collect_sorted_rows(encoded_df) == [(None, None), ("a", 2), ("b", 1)]
    assert collect_sorted_rows(order_levels(df, "f", "x"), "level_no", "f") == [
        (1, "B"),
        (2, "b"),
        (3, "a"),
    ]
    with session_settings(spark, {"spark.statloom.maxLevels": "2"}), pytest.raises(
        TooLargeError
    ):
        collect_levels(df, ["f"])


def test_level_at_threshold_is_not_pooled(table):
    counts_df = table("f string, n int", [("at", 7), ("below", 6), ("big", 87)])
    assert collect_sorted_rows(pool_rare_levels(counts_df, "f", 0.07, [])) == [
        ("at", 7),
        ("big", 87),
        ("other", 6),
    ]
