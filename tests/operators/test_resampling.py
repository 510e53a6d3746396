"""Tests that splits, folds and bootstraps are exactly sized, unbiased and partition-independent."""

import numpy as np
import pytest

from statloom.operators import resampling
from statloom.operators.resampling import Resamples
from tests.helpers import get_physical_plan, collect_sorted_rows, session_settings

ID_COLUMNS = ["id", "part"]
STRATUM_SIZES = {"big": 701, "small": 100, "null": 9, "lone": 1}


@pytest.fixture
def rows(table):
    labels = [
        None if g == "null" else g
        for g, size in STRATUM_SIZES.items()
        for _ in range(size)
    ]
    records = [(n // 2, n % 2 or None, g) for n, g in enumerate(labels)]
    return table("id int, part int, g string", records)


def to_pandas_filled(df):
    return df.fillna({"g": "null", "part": 0}).toPandas()


@pytest.mark.parametrize("percent", [0, 29, 75, 100])
def test_split_has_exact_sizes_per_stratum(rows, percent):
    split = to_pandas_filled(
        resampling.train_test_split(rows, ID_COLUMNS, 1, percent / 100, ["g"])
    )
    assert split.groupby("g").size().to_dict() == STRATUM_SIZES
    train_counts = (split.subset == "train").groupby(split.g).sum()
    assert train_counts.to_dict() == {
        g: size * percent // 100 for g, size in STRATUM_SIZES.items()
    }


def test_split_varies_by_seed_and_is_uncorrelated_with_ids(rows):
    first, second = (
        to_pandas_filled(resampling.train_test_split(rows, ID_COLUMNS, seed))
        for seed in (1, 2)
    )
    assert abs(np.corrcoef(first.id, first.subset == "train")[0, 1]) < 0.12
    assert 0.5 < (first.subset == second.subset).mean() < 0.75


def test_large_split_is_exact_without_shuffle(spark, any_size):
    split_df = resampling.train_test_split(spark.range(100_001), ["id"], 1)
    assert resampling.subset(split_df, "train").count() == 75_000
    assert "hashpartitioning" not in get_physical_plan(split_df)


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: resampling.sample_rows(df, 10, ID_COLUMNS, 1),
        lambda df: resampling.train_test_split(df, ID_COLUMNS, 1, strata=["g"]),
        lambda df: resampling.assign_folds(df, ID_COLUMNS, 1, strata=["g"]),
        lambda df: resampling.monte_carlo_splits(df, ID_COLUMNS, 1, 3, strata=["g"]),
        lambda df: resampling.balance_classes(df, ID_COLUMNS, "g", 1),
        lambda df: resampling.add_bootstrap_draws(df, ID_COLUMNS, 1, 3, ["g"]),
        lambda df: resampling.poisson_bootstraps(df, ID_COLUMNS, 1, range(3)),
    ],
    ids=["sample", "split", "folds", "monte carlo", "balance", "bootstrap", "poisson"],
)
def test_sampling_is_independent_of_partitioning_and_size_limits(
    spark, rows, request, choose
):
    expected = collect_sorted_rows(choose(rows))
    request.getfixturevalue("as_if_large")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(choose(rows.repartition(5))) == expected


def test_sample_has_distinct_numbered_rows(rows):
    sample = to_pandas_filled(resampling.sample_rows(rows, 10, ID_COLUMNS, 1))
    assert sorted(sample.draw_no) == list(range(1, 11))
    assert not sample.duplicated(ID_COLUMNS).any()
    assert (
        resampling.sample_rows(rows.where("g = 'lone'"), 10, ID_COLUMNS, 1).count() == 1
    )


def test_stable_split_preserves_assignments_when_rows_are_removed(rows):
    full_split = collect_sorted_rows(resampling.stable_split(rows, ID_COLUMNS, 1))
    assert set(
        collect_sorted_rows(
            resampling.stable_split(rows.where("id > 99"), ID_COLUMNS, 1)
        )
    ) < set(full_split)
    train_count = sum(row[-1] == "train" for row in full_split)
    assert abs(train_count - 0.75 * len(full_split)) < 2.5 * len(full_split) ** 0.5


def test_quartile_boundary_value_is_assigned_to_lower_stratum(table):
    df = table("x int", [[1], [2], [3], [4], [5], [None]])
    strata_df = resampling.assign_quartile_strata(df, "x")
    assert collect_sorted_rows(strata_df) == [
        (None, 0),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def test_folds_are_balanced_and_each_row_is_held_out_once(rows):
    folds_df = resampling.assign_folds(rows, ID_COLUMNS, 1, 10, ["g"])
    sizes = (
        to_pandas_filled(folds_df).groupby(["g", "fold"]).size().unstack(fill_value=0)
    )
    assert list(sizes.columns) == list(range(1, 11))
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()

    resamples = Resamples.from_folds(folds_df, 10)
    assert (
        resamples.analysis.count()
        == 9 * resamples.assessment.count()
        == 9 * rows.count()
    )
    assert resamples.analysis.intersect(resamples.assessment).isEmpty()


def test_monte_carlo_splits_are_distinct_with_exact_sizes(rows):
    splits = to_pandas_filled(
        resampling.monte_carlo_splits(rows, ID_COLUMNS, 1, 5, 0.9, ["g"])
    )
    analysis_rows = splits[splits.subset == "analysis"]
    for _, resample_rows in analysis_rows.groupby("resample"):
        assert resample_rows.groupby("g").size().to_dict() == {
            "big": 630,
            "small": 90,
            "null": 8,
        }
    assert analysis_rows.groupby("resample").id.sum().nunique() == 5


def test_balance_classes_downsamples_to_minority_class_size(rows):
    flagged = to_pandas_filled(
        resampling.balance_classes(rows.where("not g <=> 'lone'"), ID_COLUMNS, "g", 1)
    )
    assert flagged.groupby("g").kept.sum().to_dict() == {
        "big": 9,
        "small": 9,
        "null": 9,
    }
    assert to_pandas_filled(
        resampling.balance_classes(rows.where("g = 'big'"), ID_COLUMNS, "g", 1)
    ).kept.all()


def test_bootstraps_preserve_stratum_sizes(rows):
    bootstrap_df = resampling.add_bootstrap_draws(rows, ID_COLUMNS, 1, 20, ["g"])
    draws = to_pandas_filled(resampling.explode_bootstrap_draws(bootstrap_df))
    for _, resample_rows in draws.groupby("resample"):
        assert resample_rows.groupby("g").draws.sum().to_dict() == STRATUM_SIZES
    assert (draws.subset == "assessment").mean() == pytest.approx(0.368, abs=0.015)
    draws_by_resample = draws.pivot(
        index=ID_COLUMNS, columns="resample", values="draws"
    )
    assert np.abs(draws_by_resample.corr().values - np.identity(20)).max() < 0.15

    resamples = Resamples.from_draws(bootstrap_df, 20)
    assert resamples.analysis.count() == 20 * sum(STRATUM_SIZES.values())
    assert resamples.analysis.intersect(resamples.assessment).isEmpty()


def test_apparent_resample_contains_each_row_once(rows):
    draws = to_pandas_filled(
        resampling.poisson_bootstraps(rows, ID_COLUMNS, 1, range(41))
    )
    assert (draws[draws["resample"] == 0].draws == 1).all()
    poisson_draws = draws[draws["resample"] > 0].draws
    assert (poisson_draws.mean(), poisson_draws.var()) == pytest.approx(
        (1, 1), abs=0.04
    )
