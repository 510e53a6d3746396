"""Fit a model once and persist it for reuse across stream restarts."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from statloom.models.coefficients import LinearPredictor
from statloom.models.workflow import FittedWorkflow
from statloom.recipes import FittedRecipe
from statloom.storage import exists, create_small_table


def load_or_fit_linear_model(
    spark: SparkSession, path: str, fit: Callable[[], FittedWorkflow]
) -> FittedWorkflow:
    """Load the recipe and linear model from ``path``, fitting and saving them first if missing."""
    row = spark.read.text(path).first() if exists(spark, path) else None
    if row is None:
        fitted = fit()
        payload = {
            "recipe": fitted.recipe.to_dict(),
            "estimates": fitted.model.estimates.tolist(),
        }
        row = (json.dumps(payload),)
        create_small_table(spark, [row], "value string").write.mode("append").text(path)
    payload = json.loads(row[0])
    model = LinearPredictor(np.array(payload["estimates"]))
    return FittedWorkflow(FittedRecipe.from_dict(payload["recipe"]), model)
