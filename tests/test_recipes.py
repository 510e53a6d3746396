"""Tests for recipe steps, with and without resampling."""

import json
import math
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from statloom import recipes
from statloom.recipes import FittedRecipe, Outcome, Recipe
from tests.helpers import collect_sorted_rows, session_settings

LEVELS_SCHEMA = "id int, y double, f string"


def collect_features_by_id(design):
    """Return a mapping from row id to a dict of feature values by name."""
    return {
        row.id: dict(zip(design.names, row.features)) for row in design.rows.collect()
    }


def prep(df, *steps):
    return Recipe(Outcome("y"), df.drop("id", "y").columns, ["id"], steps).prep(df)


def test_dummy_encoding_drops_first_level_and_is_case_sensitive(table):
    train_df = table(LEVELS_SCHEMA, [(1, 0.0, "A"), (2, 0.0, "b.c"), (3, 0.0, "B.c")])
    test_df = table("id int, f string", [(1, "b.c"), (2, "unseen"), (3, None)])
    assert collect_features_by_id(prep(train_df, recipes.Dummy()).bake(test_df)) == {
        1: {"f=B.c": 0, "f=b.c": 1},
        2: {"f=B.c": 0, "f=b.c": 0},
        3: {"f=B.c": None, "f=b.c": None},
    }
    assert prep(train_df, recipes.Dummy(one_hot=True)).juice().names == [
        "f=A",
        "f=B.c",
        "f=b.c",
    ]


def test_unseen_is_missing_applies_without_indicator_columns(table):
    fitted = prep(
        table(LEVELS_SCHEMA, [(1, 0.0, "only")]), recipes.Dummy(unseen_is_missing=True)
    )
    design = fitted.bake(table("id int, f string", [(1, "only"), (2, "unseen")]))
    assert collect_sorted_rows(design.rows, "id", "features", "complete") == [
        (1, [], True),
        (2, [], False),
    ]


def test_pool_rare_groups_rare_and_unseen_levels_and_preserves_nulls(table):
    train_df = table(LEVELS_SCHEMA, [(n, 0.0, f) for n, f in enumerate("aaaaaaabbc")])
    test_df = table("id int, f string", enumerate(["a", "b", "c", "unseen", None]))
    pooled = prep(train_df, recipes.PoolRare(threshold=0.2)).table(test_df)
    assert [f for _, f in collect_sorted_rows(pooled)] == [
        "a",
        "b",
        "other",
        "other",
        None,
    ]


def test_levels_are_ranked_by_mean_outcome(table):
    train_df = table(LEVELS_SCHEMA, [(1, 5.0, "a"), (2, 9.0, "b"), (3, 1.0, "c")])
    test_df = table("id int, f string", enumerate(["a", "b", "c", "unseen", None]))
    ranked = prep(train_df, recipes.RankLevels()).table(test_df)
    assert [rank for _, rank in collect_sorted_rows(ranked)] == [2, 3, 1, 2, None]


def test_scaling_uses_training_statistics_and_constant_features_are_dropped(table):
    schema = "id int, y double, x double, flat double"
    train_df = table(
        schema, [(n, 0.0, x, 0.1) for n, x in enumerate([1.0, 2.0, 3.0, math.nan])]
    )
    fitted = prep(train_df, recipes.DropConstant(), recipes.Normalize())
    test_df = table(schema, [(1, 0.0, 12.0, None), (2, 0.0, math.inf, 5.0)])
    assert collect_sorted_rows(
        fitted.bake(test_df).rows, "id", "features", "complete"
    ) == [
        (1, [10], True),
        (2, [None], False),
    ]
    findings = fitted.findings[recipes.DropConstant]
    assert collect_sorted_rows(findings, "feature", "n", "kept") == [
        ("flat", 4, False),
        ("x", 3, True),
    ]


def test_correlation_filter_drops_later_of_two_collinear_features(table):
    x, other = np.random.default_rng(0).normal(size=(2, 50))
    records = [(n, 0.0, x[n], other[n], -2 * x[n], 1.0) for n in range(50)]
    df = table(
        "id int, y double, x double, other double, copy double, flat double", records
    )
    assert prep(df, recipes.DropCorrelated()).juice().names == ["x", "other", "flat"]


def test_year_of_extracts_year_from_date(table):
    df = table("id int, y double, day date", [(1, 0.0, date(1999, 12, 31))])
    with pytest.raises(ValueError, match="day"):
        prep(df, recipes.YearOf("day")).juice()
    fitted = prep(df, recipes.YearOf("day"), recipes.Remove(["day"]))
    assert collect_features_by_id(fitted.juice()) == {1: {"day_year": 1999}}


def test_downsampling_applies_only_to_training_data_before_later_steps(table):
    df = table(
        "id int, y string, x int",
        [(n, "ab"[n >= 10], int(n >= 10)) for n in range(100)],
    )
    steps = [recipes.Downsample(seed=1), recipes.Normalize()]
    fitted = Recipe(Outcome("y", "a", "b"), ["x"], ["id"], steps).prep(df)
    assert collect_sorted_rows(fitted.juice().rows.groupBy("truth").count()) == [
        (0, 10),
        (1, 10),
    ]
    assert sum(
        f["x"] for f in collect_features_by_id(fitted.juice()).values()
    ) == pytest.approx(0)
    assert fitted.bake(df).rows.count() == 100


def test_rejects_invalid_features_and_roles(table):
    with pytest.raises(ValueError, match="numeric features named"):
        prep(table(LEVELS_SCHEMA, []), recipes.Normalize(["f"]))
    with pytest.raises(ValueError, match="outcome"):
        Recipe(Outcome("y"), ["y"], ["id"])


@pytest.fixture
def stacked(table):
    """Return three stacked resamples with different levels, constant features and correlations."""
    rng = np.random.default_rng(0)
    records = []
    for resample, levels in enumerate(["aaabbbccd", "bbbbccccd", "aaaaaaaaa"], start=1):
        x, z = rng.normal(size=(2, 18))
        z = {1: z, 2: 3 * x, 3: 0 * z}[resample]
        records += [(resample, n, 0.0, levels[n % 9], x[n], z[n]) for n in range(18)]
    return table(
        "resample int, id int, y double, f string, x double, z double", records
    )


FULL_RECIPE = Recipe(
    Outcome("y"),
    ["f", "x", "z"],
    ["id"],
    [
        recipes.DropCorrelated(),
        recipes.PoolRare(threshold=0.2),
        recipes.Dummy(),
        recipes.DropConstant(),
        recipes.Normalize(),
    ],
)


def test_joint_resample_fit_matches_individual_fits(stacked):
    joint_fit = FULL_RECIPE.prep(stacked, range(1, 4))
    for resample in range(1, 4):
        resample_df = stacked.where(col("resample") == resample)
        individual = FULL_RECIPE.prep(resample_df).juice()
        joint = joint_fit.bake(resample_df)
        assert (
            np.array(joint.names)[joint.present()[resample]].tolist()
            == individual.names
        )
        expected = collect_features_by_id(individual)
        for row_id, features in collect_features_by_id(joint).items():
            assert features == pytest.approx(
                dict.fromkeys(joint.names, 0) | expected[row_id]
            )


def test_fitted_recipe_json_round_trip(stacked):
    fitted = FULL_RECIPE.prep(stacked, range(1, 4))
    restored = FittedRecipe.from_dict(json.loads(json.dumps(fitted.to_dict())))
    assert collect_sorted_rows(restored.bake(stacked).rows) == collect_sorted_rows(
        fitted.bake(stacked).rows
    )


def test_rejects_undeclared_outcome_class(table):
    with pytest.raises(ValueError, match="both classes"):
        Outcome("y", event="a")
    label = Outcome("y", "a", "b").number()
    assert collect_sorted_rows(table("y string", ["a", "b", [None]]).select(label)) == [
        (None,),
        (0,),
        (1,),
    ]
    with pytest.raises(Exception, match="undeclared class of y: c"):
        table("y string", ["a", "b", "c"]).select(label).collect()


def test_by_class_returns_probability_and_interval_per_class(table):
    df = table("pred double, lower double, upper double", [(0.25, 0.125, 0.5)])
    assert Outcome("y", "Yes!", "no").by_class(df).first().asDict() == {
        "pred_class": "no",
        "pred_yes": 0.25,
        "pred_no": 0.75,
        "lower_yes": 0.125,
        "lower_no": 0.5,
        "upper_yes": 0.5,
        "upper_no": 0.875,
    }


def test_wide_recipe_codegen_stays_within_jit_method_size_limit(spark, capsys):
    df = spark.range(200).selectExpr("id", "double(id) AS y", "string(id % 60) AS f")
    settings = {
        "spark.sql.codegen.hugeMethodLimit": "65535",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        prep(df, recipes.Dummy(), recipes.Normalize()).juice().rows.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
