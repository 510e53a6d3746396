"""Save, load and apply a fitted rating model, including to unrated scripts."""

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, lit

from statloom.models.coefficients import LinearPredictor
from statloom.operators.joins import attach
from statloom.plans.episodes import features
from statloom.plans.episodes.features import EPISODE_COLUMNS, JOIN_KEY
from statloom.storage import materialize, create_small_table

_SCHEMA = "speakers array<string>, creators array<string>, estimates array<double>"


@dataclass(frozen=True)
class RatingModel:
    """A fitted model's speaker and creator predictors, intercept and coefficients.

    The estimates incorporate the training means and standard deviations, so they apply to
    unscaled counts and flags. They are all missing if there was no usable training data.
    """

    speakers: list[str]
    creators: list[str]
    estimates: list[float | None]

    def save(self, spark: SparkSession, path: str) -> None:
        create_small_table(spark, [astuple(self)], _SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        return cls(*spark.read.parquet(path).first())

    def forecast(self, lines: DataFrame) -> DataFrame:
        """Predict a rating (``pred``) for each season, episode and key in the script lines."""
        headers = materialize(features.extract_script_headers(lines))
        episodes = headers.select(*EPISODE_COLUMNS).distinct()
        for matrix in (
            features.build_speaker_matrix(lines, self.speakers),
            features.build_creator_matrix(headers, self.creators),
        ):
            zeros = array_repeat(lit(0), len(matrix.levels))
            episodes = attach(episodes, matrix.rows, JOIN_KEY)
            episodes = episodes.withColumn(matrix.cells, coalesce(matrix.cells, zeros))
        design = features.design(
            episodes, EPISODE_COLUMNS, self.speakers, self.creators
        )
        predictor = LinearPredictor(np.array([self.estimates], dtype=float))
        return predictor.predict(design).select(*EPISODE_COLUMNS, "pred")
