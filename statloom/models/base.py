"""Base interfaces for all models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol, Self

from pyspark.sql import DataFrame

from statloom.operators.reshape import bind_rows
from statloom.recipes import Design


class FittedModel(Protocol):
    def predict(self, design: Design) -> DataFrame:
        """Return each row's passthrough columns and ``pred``, using the model for its resample.

        ``pred`` is the expected outcome, or the event probability for classification. It is null
        if the row has a missing feature or its resample had no training data.
        """


class Model(ABC):
    """Base class for an unfitted model and its hyperparameters."""

    @abstractmethod
    def fit(self, train: Design) -> FittedModel:
        """Fit one model per resample, excluding rows with a missing feature or outcome."""

    def fit_predict(self, train: Design, test: Design) -> DataFrame:
        """Fit on ``train`` and predict on ``test`` without retaining the fitted model."""
        return self.fit(train).predict(test)

    @classmethod
    def predict_grid(
        cls, candidates: Sequence[Self], train: Design, test: Design
    ) -> DataFrame:
        """Return predictions per ``candidate`` (1-based). Subclasses may share work across them."""
        numbered = enumerate(candidates, start=1)
        return bind_rows(
            {n: model.fit_predict(train, test) for n, model in numbered}, "candidate"
        )
