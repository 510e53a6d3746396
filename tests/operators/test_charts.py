"""Tests for column profiles and chart statistics, using NumPy as the reference."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from statloom.operators import charts, profile
from statloom.operators.pairs import build_pair_panels
from tests.helpers import collect_sorted_rows

VALUES_SCHEMA = "g string, x double"


def test_histogram_shares_bins_across_groups_and_includes_empty_bins(table, any_size):
    df = table(VALUES_SCHEMA, [("a", 0.0), ("a", 1.0), (None, 3.0), (None, math.nan)])
    assert collect_sorted_rows(charts.histogram(df, "x", ["g"], bins=3)) == [
        (None, 1, 0, 1, 0),
        (None, 2, 1, 2, 0),
        (None, 3, 2, 3, 1),
        ("a", 1, 0, 1, 1),
        ("a", 2, 1, 2, 1),
        ("a", 3, 2, 3, 0),
    ]


def test_constant_column_falls_in_first_bin(table):
    df = table("x double, y double", [(5.0, 0.0), (5.0, 4.0)])
    assert collect_sorted_rows(charts.histogram(df, "x", bins=2), "bin", "n") == [
        (1, 2),
        (2, 0),
    ]
    assert collect_sorted_rows(charts.bin_scatter_points(df, "x", "y", cells=2)) == [
        (1, 1, 5, 1, 1),
        (1, 2, 5, 3, 1),
    ]


def test_whiskers_include_value_on_iqr_fence(table, any_size):
    df = table(
        VALUES_SCHEMA, [("a", x) for x in (-9.0, 2.0, 3.0, 4.0, 7.0)] + [(None, 1.0)]
    )
    stats_df = charts.box_stats(df, "x", ["g"])
    assert collect_sorted_rows(stats_df) == [
        (None, 1, 1, 1, 1, 1, 1, 0),
        ("a", 5, 2, 3, 4, 2, 7, 1),
    ]


@pytest.mark.parametrize("outlier", [9.0, 1e6])
def test_density_curves_approximate_exact_kde(table, outlier):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": np.r_[rng.normal(size=2000), outlier],
        "tied": np.r_[np.zeros(50), 1, 2],
    }
    records = [(g, x) for g, values in groups.items() for x in values] + [
        ("constant", 1.0)
    ] * 3
    curves = charts.density_curves(table(VALUES_SCHEMA, records), "x", ["g"]).toPandas()
    assert set(curves.g) == set(groups)

    grid = np.linspace(groups["smooth"].min(), outlier, 512)
    for g, values in groups.items():
        sd = values.std(ddof=1)
        iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
        bandwidth = 0.9 * min(sd, iqr / 1.34 or sd) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        curve = curves[curves.g == g].sort_values("point_no")
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(
            curve.density, expected, atol=max(1e-3 * expected.max(), 1e-13)
        )


def test_correlations_use_pairwise_complete_rows(table):
    records = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 9.0, None), (None, 5.0, 0.1)]
    df = table("a double, b double, c double", records)
    correlations_df = charts.pair_correlations(df, df.columns)
    r = pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 9])[0, 1])
    assert collect_sorted_rows(correlations_df) == [
        ("a", "b", 3, r),
        ("a", "c", 2, None),
        ("b", "c", 3, None),
    ]


def test_pair_panels_select_statistics_by_column_type(table):
    records = [("ab"[n % 2], "xyz"[n % 3], float(n), float(n * n)) for n in range(60)]
    df = table("g string, kind string, u double, v double", records)
    panels = build_pair_panels(df, df.columns, "g").toPandas()
    panel_types = panels.groupby(["column_a", "column_b"]).panel.agg(set)
    assert panel_types["u", "u"] == {"density"}
    assert panel_types["u", "v"] == {"correlation", "scatter"}
    assert panel_types["kind", "v"] == {"box", "histogram"}
    assert panel_types["g", "kind"] == panel_types["kind", "kind"] == {"counts"}
    group_counts = panels[(panels.statistic == "n") & (panels.subset != "all")]
    assert (
        group_counts.groupby(["panel", "column_a", "column_b"]).value.sum() == 60
    ).all()


def test_numeric_profile_handles_date_constant_and_all_null_columns(table):
    records = [
        (1.0, 7, date(1970, 1, 2), None),
        (3.0, 7, None, None),
        (math.inf, 7, None, None),
    ]
    df = table("x double, flat int, day date, none int", records)
    assert collect_sorted_rows(profile.numeric_profile(df)) == [
        ("day", 2, 1 / 3, 1, None, 1, 1, 1, 1, 1),
        ("flat", 0, 1, 7, 0, 7, 7, 7, 7, 7),
        ("none", 3, 0, *[None] * 7),
        ("x", 1, 2 / 3, 2, pytest.approx(2**0.5), 1, 1.5, 2, 2.5, 3),
    ]
    assert profile.numeric_profile(df.limit(0)).count() == 4


def test_text_profile_counts_code_points_and_breaks_ties_by_value(table):
    df = table(
        "t string, none string",
        [(t, None) for t in ("b", "b", "", "𝔳𝔳", "B", "a", None)],
    )
    assert collect_sorted_rows(profile.text_profile(df)) == [
        ("none", 7, 0, 0, 0, None, None, [], []),
        ("t", 1, 6 / 7, 1, 5, 0, 2, ["b", "", "B", "a"], [2, 1, 1, 1]),
    ]


def test_approximate_profile_is_within_error_bounds(spark):
    df = spark.range(100_000).select("id", lit(None).cast("double").alias("none"))
    id_stats, null_stats = profile.approximate_profile(df).collect()
    assert (id_stats.n, id_stats.minimum, id_stats.maximum) == (100_000, 0, 99_999)
    assert (id_stats.p25, id_stats.p50, id_stats.p75) == pytest.approx(
        (25_000, 50_000, 75_000), abs=25
    )
    assert id_stats.n_distinct == pytest.approx(100_000, rel=0.02)
    assert tuple(null_stats) == ("none", 0, 100_000, *[None] * 5, 0)
