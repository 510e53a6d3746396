"""Workflows that combine a recipe and a model for fitting, resampling and grid search."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from statloom.concurrency import run_concurrently
from statloom.models.base import FittedModel, Model
from statloom.operators.metrics import Metric, evaluate, summarise_resamples
from statloom.operators.resampling import RESAMPLE, Resamples, subset
from statloom.operators.reshape import bind_rows, complete
from statloom.recipes import Design, FittedRecipe, Recipe
from statloom.storage import materialize


@dataclass(frozen=True)
class Workflow:
    """A preprocessing recipe followed by a model."""

    recipe: Recipe
    model: Model

    def fit(self, train: DataFrame) -> "FittedWorkflow":
        recipe = self.recipe.prep(train)
        return FittedWorkflow(recipe, self.model.fit(recipe.juice()))

    def fit_predict(
        self, train: DataFrame, df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Fit and predict like `FittedWorkflow.predict`, without the cost of keeping the model."""
        recipe = self.recipe.prep(train)
        return self.model.fit_predict(recipe.juice(), recipe.bake(df, keep)).drop(
            RESAMPLE
        )

    def last_fit(self, split: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
        """Fit on a split's full training set and evaluate once on its test set."""
        predictions = self.fit_predict(subset(split, "train"), subset(split, "test"))
        return evaluate(materialize(predictions), metrics)


@dataclass(frozen=True)
class FittedWorkflow:
    """A fitted recipe and model for scoring raw data."""

    recipe: FittedRecipe
    model: FittedModel

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each row's IDs, ``keep`` columns, numeric outcome ``truth`` and ``pred``."""
        return self.model.predict(self.recipe.bake(df, keep)).drop(RESAMPLE)


@dataclass(frozen=True)
class ResampledDesign:
    """The preprocessed analysis and assessment sets of all resamples.

    Each resample's recipe is fitted on its analysis set only. The result is computed once and
    reused across models and candidates.
    """

    analysis: Design
    assessment: Design

    @classmethod
    def prepare(
        cls, recipe: Recipe, resamples: Resamples, keep: Sequence[str] = ()
    ) -> "ResampledDesign":
        fitted = recipe.prep(resamples.analysis, resamples.numbers)
        return cls(
            fitted.juice(), fitted.bake(resamples.assessment, keep).materialized()
        )

    def predict(
        self, models: Mapping[str, Model], final: str | None = None
    ) -> DataFrame:
        """Return materialized held-out predictions, labeled by ``model`` and ``resample``.

        If ``final`` is given, only that model is fitted for the holdout (resample 0).
        """

        def predict_held_out(name: str) -> DataFrame:
            designs = self.analysis, self.assessment
            if final not in (None, name):
                designs = (design.without_holdout() for design in designs)
            return materialize(models[name].fit_predict(*designs))

        results = run_concurrently(
            self.analysis.rows.sparkSession, predict_held_out, models
        )
        return bind_rows(dict(zip(models, results)), "model")

    def tune(self, candidates: Sequence[Model], metrics: Sequence[Metric]) -> DataFrame:
        """Compute metrics per ``resample`` and ``candidate``, for candidates of one model type."""
        predictions = candidates[0].predict_grid(
            candidates, self.analysis, self.assessment
        )
        group_cols = ["candidate", RESAMPLE]
        scored = materialize(predictions.select(*group_cols, "truth", "pred"))
        return materialize(evaluate(scored, metrics, by=group_cols))


def summarise_with_holdout(
    estimates: DataFrame, keys: Iterable[Sequence[str]]
) -> DataFrame:
    """Summarise metrics over `Resamples.with_holdout` for the (model, subset, metric) ``keys``.

    The subset is ``test`` for the final fit and ``cv`` for the summary of the other resamples.
    """
    label = when(col(RESAMPLE) == 0, "test").otherwise("cv")
    summary = summarise_resamples(
        estimates.withColumn("subset", label), ["model", "subset"]
    )
    return complete(summary, ["model", "subset", "metric"], keys).fillna({"n": 0})
