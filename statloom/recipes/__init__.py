"""Feature recipes: preprocessing steps fitted on training data only, then applied to any data."""

from statloom.recipes.design import Design, Outcome
from statloom.recipes.recipe import FittedRecipe, Recipe
from statloom.recipes.steps import (
    Downsample,
    DropConstant,
    DropCorrelated,
    Dummy,
    Normalize,
    PoolRare,
    RankLevels,
    Remove,
    SortFeatures,
    YearOf,
)

__all__ = [
    "Design",
    "Downsample",
    "DropConstant",
    "DropCorrelated",
    "Dummy",
    "FittedRecipe",
    "Normalize",
    "Outcome",
    "PoolRare",
    "RankLevels",
    "Recipe",
    "Remove",
    "SortFeatures",
    "YearOf",
]
