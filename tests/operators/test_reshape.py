"""Tests for column operators and pivots."""

import math

from pyspark.sql.functions import col, upper
from pyspark.sql.types import StringType

from statloom.operators import columns, reshape
from tests.helpers import collect_sorted_rows

CELLS_SCHEMA = "id int, name string, x double"


def test_selectors_and_across(table):
    df = table("a string, b int, c string, d int", [("x", 1, "y", 2)])
    assert columns.columns_between(df, "b", "d") == ["b", "c", "d"]
    string_columns = columns.columns_of_type(df, StringType)
    assert collect_sorted_rows(columns.across(df, string_columns, upper)) == [
        ("X", 1, "Y", 2)
    ]


def test_mutate_applies_expressions_in_order_and_positions_new_columns(table):
    expressions = {"c": col("b") + 1, "d": col("c") * 2}
    result_df = columns.mutate(
        table("a int, b int", [(1, 2)]), expressions, drop=["b"], before="a"
    )
    assert list(result_df.first().asDict().items()) == [("c", 3), ("d", 6), ("a", 1)]


def test_drop_incomplete_keeps_empty_strings(table):
    df = table(
        CELLS_SCHEMA,
        [(1, "", 0.0), (2, None, 1.0), (3, "a", math.nan), (4, "a", -math.inf)],
    )
    assert collect_sorted_rows(columns.drop_incomplete(df), "id") == [(1,)]
    assert collect_sorted_rows(columns.drop_incomplete(df, ["x"]), "id") == [(1,), (2,)]


def test_clean_names_are_unique(table):
    df = table("`Hops (dry)` int, `hops.dry` int", [(1, 2)])
    assert columns.clean_names(df).columns == ["hops_dry", "hops_dry_2"]


def test_pivot_wider_deduplicates_and_sets_conflicts_to_null(table):
    duplicates = [(1, "A b", 0.0), (1, "A b", 0.0), (1, "A b", None)]
    conflicts = [(1, "id", 1.0), (1, "id", 2.0)]
    df = table(
        CELLS_SCHEMA, [*duplicates, *conflicts, (None, "id", 3.0), (2, None, 4.0)]
    )
    wide_df = reshape.pivot_wider(df, ["id"], "name", "x")
    assert wide_df.columns == ["id", "a_b", "id_2"]
    assert collect_sorted_rows(wide_df) == [
        (None, None, 3.0),
        (1, 0.0, None),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        reshape.find_pivot_conflicts(df, ["id"], "name", "x")
    ) == [(1, "id", 2, 1.0, 2.0)]


def test_pivot_filled_fills_only_absent_cells(table):
    df = table(CELLS_SCHEMA, [(1, "a", 5.0), (2, "A", None), (3, "unlisted", 1.0)])
    matrix = reshape.pivot_filled(df, ["id"], "name", "x", ["A", "a"], "cells")
    assert matrix.wide().columns == ["id", "a", "a_2"]
    assert collect_sorted_rows(matrix.wide()) == [(1, 0, 5), (2, None, 0)]
    cells = collect_sorted_rows(matrix.long("name", "x"))
    assert cells == [(1, "A", 0), (1, "a", 5), (2, "A", None), (2, "a", 0)]
    assert (
        reshape.pivot_filled(df, ["id"], "name", "x", [], "cells")
        .long("name", "x")
        .isEmpty()
    )


def test_count_matrix_aggregates_by_coarser_key(table):
    df = table(
        "id int, name string", [(1, "a"), (1, "a"), (3, "b"), (2, "b"), (4, None)]
    )
    matrix = reshape.count_matrix(df, ["id"], "name", ["a", "b"], "cells")
    assert collect_sorted_rows(matrix.rows) == [(1, [2, 0]), (2, [0, 1]), (3, [0, 1])]
    assert collect_sorted_rows(matrix.added_up(col("id") % 2).rows) == [
        (0, [0, 1]),
        (1, [2, 1]),
    ]


def test_separate_longer_splits_on_literal_delimiter_and_keeps_all_values(table):
    df = table("id int, names string", [(1, "a| b|"), (2, None)])
    exploded_df = reshape.separate_longer(df, "names", "|")
    assert collect_sorted_rows(exploded_df) == [(1, ""), (1, " b"), (1, "a"), (2, None)]


def test_bind_rows_matches_columns_by_name(table):
    tables = {"one": table("a int, b int", [(1, 2)]), "two": table("b int", [[3]])}
    assert collect_sorted_rows(reshape.bind_rows(tables, "from")) == [
        ("one", 1, 2),
        ("two", None, 3),
    ]


def test_complete_adds_missing_keys(table):
    df = table("key string, n int", [("a", 1)])
    assert collect_sorted_rows(reshape.complete(df, ["key"], [["a"], ["b"]])) == [
        ("a", 1),
        ("b", None),
    ]
