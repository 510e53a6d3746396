"""Train k-NN and decision tree models on bookings to predict whether a stay includes children."""

from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from statloom.functions.dates import MONTH_NAMES
from statloom.functions.expressions import case_when
from statloom.models.neighbours import NearestNeighbours
from statloom.models.tree import DecisionTree
from statloom.models.workflow import ResampledDesign, summarise_with_holdout
from statloom.operators.columns import drop_incomplete
from statloom.operators.counting import add_share, count_by
from statloom.operators.factors import as_level, level_number, collect_levels
from statloom.operators.joins import attach
from statloom.operators.metrics import (
    ACCURACY,
    ROC_AUC,
    confusion_matrix,
    evaluate,
    roc_curve,
)
from statloom.operators.pairs import build_pair_panels
from statloom.operators.profile import profile
from statloom.operators.resampling import (
    Resamples,
    balance_classes,
    monte_carlo_splits,
    subset,
    train_test_split,
)
from statloom.plans.job import Job, report, cached_step
from statloom.recipes import (
    DropConstant,
    Dummy,
    FittedRecipe,
    Normalize,
    Outcome,
    Recipe,
)
from statloom.storage import materialize, spread

ID_COLUMNS = ["booking_id"]
CHILDREN = Outcome("children", event="children", other="none")
CATEGORICAL_COLUMNS = ["hotel", "arrival_date_month", "meal", "parking"]
NUMERIC_COLUMNS = [
    "adr",
    "adults",
    "total_of_special_requests",
    "stays_in_week_nights",
    "stays_in_weekend_nights",
]
PREDICTORS = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]

RECIPE = Recipe(
    CHILDREN, PREDICTORS, ID_COLUMNS, [Dummy(), DropConstant(), Normalize()]
)
MODELS = {"knn": NearestNeighbours(), "tree": DecisionTree()}

# Stays from this year onward are unseen data for the recipe fitted on earlier stays.
FIRST_NEW_YEAR = 2019


def drop_cancelled(bookings: DataFrame) -> DataFrame:
    return bookings.where(col("is_canceled") == 0)


def prepare_stays(bookings: DataFrame) -> DataFrame:
    """Drop cancelled bookings and add children and parking labels (batch or streaming)."""
    n_children = col("children").cast("long") + col("babies")
    labels = {
        "children": case_when((n_children > 0, "children"), default="none"),
        "parking": case_when(
            (col("required_car_parking_spaces") > 0, "parking"), default="none"
        ),
    }
    stays = drop_cancelled(bookings).withColumns(labels)
    return stays.select(*ID_COLUMNS, "arrival_date_year", "children", *PREDICTORS)


def count_stays_by_parking(stays: DataFrame) -> DataFrame:
    return count_by(stays, ["hotel", "children", "parking"])


def shares_by_class(counts: DataFrame) -> DataFrame:
    """Add each count's ``proportion`` of the total for its hotel and class."""
    return add_share(materialize(counts), "n", ["hotel", "children"])


@dataclass
class HotelJob(Job):
    """Predict whether a stay includes children. Reads ``hotel_bookings``."""

    splits: int = 25
    seed: int = 1234

    @cached_step
    def stays(self) -> DataFrame:
        return prepare_stays(self.tables["hotel_bookings"])

    @cached_step
    def earlier_recipe(self) -> FittedRecipe:
        """Fit the recipe on stays before ``FIRST_NEW_YEAR``, for use on any stay.

        Categorical levels come from all stays, so a level seen only in new stays yields a
        constant feature during fitting.
        """
        steps = [
            Dummy(levels=collect_levels(self.stays, CATEGORICAL_COLUMNS)),
            DropConstant(),
            Normalize(),
        ]
        earlier_stays = self.stays.where(col("arrival_date_year") < FIRST_NEW_YEAR)
        return replace(RECIPE, steps=steps).prep(earlier_stays)

    @cached_step
    def split(self) -> DataFrame:
        """Assign stays with no missing values to the ``test``, ``fit`` or ``unused`` subset.

        Training rows are ``fit`` if retained by downsampling and ``unused`` otherwise.
        """
        complete_df = drop_incomplete(self.stays.drop("arrival_date_year"))
        split_df = materialize(train_test_split(complete_df, ID_COLUMNS, self.seed))
        flagged_df = balance_classes(
            split_df, ID_COLUMNS, "children", self.seed, by=["subset"]
        )
        subset_label = when(col("subset") == "test", "test").when(col("kept"), "fit")
        return materialize(
            flagged_df.withColumn("subset", subset_label.otherwise("unused")).drop(
                "kept"
            )
        )

    def validation_splits(self, df: DataFrame) -> DataFrame:
        """Create independent 90/10 Monte Carlo splits, stratified by class."""
        return monte_carlo_splits(
            spread(df), ID_COLUMNS, self.seed, self.splits, 0.9, ["children"]
        )

    @cached_step
    def resamples(self) -> Resamples:
        splits = self.validation_splits(subset(self.split, "fit"))
        return Resamples.from_subsets(materialize(splits), self.splits)

    @cached_step
    def held_out(self) -> DataFrame:
        """Return both models' validation predictions, plus k-NN test predictions as resample 0."""
        train_df = subset(self.split, "fit")
        test_df = subset(self.split, "test")
        design = ResampledDesign.prepare(
            RECIPE, self.resamples.with_holdout(train_df, test_df)
        )
        return design.predict(MODELS, final="knn")

    def confusion(self, predictions: DataFrame) -> DataFrame:
        """Build a confusion matrix with each true class's row count in the ``fit`` subset."""
        train_df = subset(self.split, "fit").withColumnRenamed(CHILDREN.name, "truth")
        confusion_df = confusion_matrix(predictions, [CHILDREN.event, CHILDREN.other])
        with_class_sizes = attach(
            confusion_df, count_by(train_df, ["truth"], name="class_size"), ["truth"]
        )
        return with_class_sizes.select("truth", "pred_class", "class_size", "n").fillna(
            {"class_size": 0}
        )

    @report
    def cancellations(self) -> DataFrame:
        """Count bookings by cancellation status."""
        return count_by(self.tables["hotel_bookings"], ["is_canceled"])

    @report
    def stay_profile(self) -> DataFrame:
        """Profile every non-ID column of the stays."""
        return profile(self.stays.drop(*ID_COLUMNS))

    @report
    def month_shares(self) -> DataFrame:
        """Compute the monthly distribution of each hotel's stays with and without children."""
        month = as_level("arrival_date_month", MONTH_NAMES).alias("arrival_month")
        keys_df = self.stays.select("hotel", "children", month)
        keys_df = keys_df.withColumn(
            "month_no", level_number("arrival_month", MONTH_NAMES)
        )
        return shares_by_class(count_by(keys_df, keys_df.columns))

    @report
    def parking_shares(self) -> DataFrame:
        """Compute the count and share of stays by parking need within each hotel and class."""
        return shares_by_class(count_stays_by_parking(self.stays))

    @report
    def pairs(self) -> DataFrame:
        """Compute pairwise statistics for class, daily rate, parking and special requests."""
        columns = ["children", "adr", "parking", "total_of_special_requests"]
        return build_pair_panels(self.stays, columns, colour="children")

    @report
    def class_counts(self) -> DataFrame:
        """Count stays by subset and class. ``fit`` is balanced; ``test`` is not downsampled."""
        return count_by(self.split, ["subset", "children"])

    @report
    def split_predictions(self) -> DataFrame:
        """Return both models' held-out predictions for each validation split."""
        return CHILDREN.labelled(self.held_out.where(col("resample") > 0))

    @report
    def roc_curves(self) -> DataFrame:
        """Compute each model's ROC curve from its held-out predictions."""
        is_event = col("truth") == CHILDREN.event
        return roc_curve(self.split_predictions, is_event, "pred_children", ["model"])

    @report
    def neighbour_confusion(self) -> DataFrame:
        """Build the confusion matrix of the held-out k-NN predictions."""
        return self.confusion(self.split_predictions.where(col("model") == "knn"))

    @report
    def comparison(self) -> DataFrame:
        """Summarise both models' validation accuracy and ROC AUC, and the k-NN test ROC AUC."""
        metrics_df = evaluate(
            self.held_out, [ACCURACY, ROC_AUC], by=["model", "resample"]
        )
        metric_keys = [
            *product(MODELS, ["cv"], ["accuracy", "roc_auc"]),
            ("knn", "test", "roc_auc"),
        ]
        return summarise_with_holdout(metrics_df, metric_keys)

    @report
    def stay_predictions(self) -> DataFrame:
        """Return both final models' probability of children for stays with no missing values."""
        final_resample = Resamples.holdout(subset(self.split, "fit"), self.split)
        predictions = ResampledDesign.prepare(
            RECIPE, final_resample, keep=["subset"]
        ).predict(MODELS)
        return CHILDREN.labelled(
            predictions.select(*ID_COLUMNS, "model", "subset", "truth", "pred")
        )
