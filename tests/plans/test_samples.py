"""Check that sampling queries produce exact per-stratum sizes on clean and dirty data."""

import numpy as np
import pandas as pd
import pytest
from statloom.plans.colleges.queries import college_folds
from statloom.plans.episodes.queries import episode_season_split
from statloom.plans.hotels import queries as hotels
from tests.helpers import assert_same_rows, run_sql


def assert_matches_sql(df, folder: str, sql: str) -> pd.DataFrame:
    """Assert that df matches the SQL result on the selected columns, and return df as pandas."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def assert_stratified_split(
    rows: pd.DataFrame, strata: list[str], subset: str, percent: int
) -> None:
    groups = (rows.subset == subset).groupby(
        [rows[name] for name in strata], dropna=False
    )
    assert (groups.sum() == groups.size() * percent // 100).all()


def test_exact_and_stable_hotel_splits_have_expected_proportions(spark, folder):
    stays_sql = "SELECT booking_id FROM hotel_stays"
    exact = assert_matches_sql(
        hotels.hotel_train_test_split(spark, folder), folder, stays_sql
    )
    stable = assert_matches_sql(
        hotels.approx_stable_split(spark, folder), folder, stays_sql
    )
    assert (exact.subset == "train").sum() == len(exact) * 3 // 4
    for rows in (exact, stable):
        for half in np.array_split(
            (rows.sort_values("booking_id").subset == "train").values, 2
        ):
            assert half.mean() == pytest.approx(0.75, abs=2 / len(half) ** 0.5)


def test_booking_sample_returns_ten_distinct_source_rows(spark, folder):
    rows = hotels.booking_sample(spark, folder).collect()
    bookings = run_sql(
        folder, "SELECT booking_id, children, babies FROM hotel_bookings"
    )
    assert sorted(row.draw_no for row in rows) == list(range(1, 11))
    assert (
        len({row[1:] for row in rows} & set(zip(*bookings.to_pydict().values()))) == 10
    )


def test_monte_carlo_splits_are_distinct_and_stratified(spark, folder):
    stays_sql = "SELECT range::INT AS resample, booking_id, children FROM hotel_stays, range(1, 26)"
    rows = assert_matches_sql(
        hotels.hotel_monte_carlo_splits(spark, folder), folder, stays_sql
    )
    assert_stratified_split(rows, ["resample", "children"], "analysis", 90)
    assessment_ids = rows[rows.subset == "assessment"].groupby("resample").booking_id
    assert assessment_ids.apply(frozenset).nunique() == 25


def test_downsampling_balances_to_minority_class_size(spark, folder):
    stays_sql = "SELECT booking_id, children FROM hotel_stays"
    classes = assert_matches_sql(
        hotels.hotel_downsample(spark, folder), folder, stays_sql
    ).groupby("children")
    assert classes.kept.sum().tolist() == [classes.size().min()] * 2


def test_college_folds_are_balanced_within_each_class(spark, folder):
    colleges_sql = "SELECT diversity_id, school_id, diversity FROM college_table"
    rows = assert_matches_sql(college_folds(spark, folder), folder, colleges_sql)
    sizes = pd.crosstab(rows.fold, rows.diversity)
    assert (
        sizes.index.tolist() == list(range(1, 11))
        and (sizes.max() - sizes.min() <= 1).all()
    )


def test_episode_split_is_stratified_by_season_quartile(spark, folder):
    episodes_sql = "SELECT rating_id, season, episode FROM episode_feature_table"
    rows = assert_matches_sql(episode_season_split(spark, folder), folder, episodes_sql)
    quartile_index = sum(
        rows.season > cutoff for cutoff in rows.season.quantile([0.25, 0.5, 0.75])
    )
    assert (rows.stratum == np.where(rows.season.isna(), 0, quartile_index + 1)).all()
    assert_stratified_split(rows, ["stratum"], "train", 75)
