"""Fixtures for building Design objects from NumPy arrays."""

import numpy as np
import pytest

from statloom.recipes import Design, Outcome, Recipe


@pytest.fixture
def design(table):
    """Return a Design factory with features x0, x1, ... and sequential ids; NaN means missing."""

    def build(points, outcome, resample=None) -> Design:
        points = np.asarray(points, dtype=float)
        points = points[:, None] if points.ndim == 1 else points
        feature_cols = [f"x{j}" for j in range(points.shape[1])]
        resample_ids = (
            np.zeros(len(points), dtype=int)
            if resample is None
            else np.asarray(resample)
        )
        df = table(
            ", ".join(
                [
                    "id int",
                    "resample int",
                    "y double",
                    *(f"{col} double" for col in feature_cols),
                ]
            ),
            [
                (i, resample_ids[i], float(outcome[i]), *points[i])
                for i in range(len(points))
            ],
        )
        resamples = range(int(resample_ids.max(initial=0)) + 1)
        return Recipe(Outcome("y"), feature_cols, ["id"]).prep(df, resamples).juice()

    return build


@pytest.fixture
def rng():
    return np.random.default_rng(0)
