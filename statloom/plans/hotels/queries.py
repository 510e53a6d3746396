"""Standalone queries on hotel bookings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from statloom.models.neighbours import NearestNeighbours
from statloom.models.tree import DecisionTree
from statloom.models.workflow import ResampledDesign, Workflow
from statloom.operators import resampling
from statloom.operators.charts import density_curves
from statloom.operators.columns import drop_incomplete
from statloom.operators.metrics import roc_auc, roc_curve
from statloom.operators.profile import numeric_profile
from statloom.plans.hotels.job import (
    CHILDREN,
    FIRST_NEW_YEAR,
    ID_COLUMNS,
    MODELS,
    PREDICTORS,
    RECIPE,
    HotelJob,
    drop_cancelled,
)
from statloom.recipes import DropConstant, Dummy
from statloom.sources.catalog import read_table
from statloom.storage import materialize, spread


def hotel_children_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and test k-NN and decision tree classifiers of stays with children."""
    return HotelJob.from_folder(spark, folder).comparison


def hotel_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-cancelled bookings, labelled by whether they include children."""
    return HotelJob.from_folder(spark, folder).stays


def booking_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of ten bookings with their child and baby counts."""
    bookings = read_table(spark, folder, "hotel_bookings").select(
        *ID_COLUMNS, "children", "babies"
    )
    return resampling.sample_rows(bookings, 10, ID_COLUMNS, HotelJob.seed)


def hotel_month_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly distribution of each hotel's stays with and without children."""
    return HotelJob.from_folder(spark, folder).month_shares


def hotel_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the stays' numeric and date columns.

    Reports missing values, mean, standard deviation and exact quartiles.
    """
    return numeric_profile(
        drop_cancelled(read_table(spark, folder, "hotel_bookings")).drop(*ID_COLUMNS)
    )


def hotel_rate_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate density curves of the daily rate for stays with and without children."""
    curves = density_curves(hotel_stays(spark, folder), "adr", ["children"])
    return curves.withColumnRenamed("x", "adr")


def hotel_pairs_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pair plot statistics for class, daily rate, parking and special requests."""
    return HotelJob.from_folder(spark, folder).pairs


def hotel_roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hotel's ROC curve for daily rate as the sole predictor of children."""
    return roc_curve(hotel_stays(spark, folder), CHILDREN.number(), "adr", ["hotel"])


def hotel_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of daily rate as a predictor of children, per hotel and year."""
    group_columns = ["hotel", "arrival_date_year"]
    return roc_auc(hotel_stays(spark, folder), CHILDREN.number(), "adr", group_columns)


def hotel_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Create an exact 75/25 train/test split of the stays."""
    return resampling.train_test_split(
        hotel_stays(spark, folder).select(*ID_COLUMNS), ID_COLUMNS, HotelJob.seed
    )


def approx_stable_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split stays roughly 75/25, keeping assignments stable as bookings are added or removed."""
    return resampling.stable_split(
        hotel_stays(spark, folder).select(*ID_COLUMNS), ID_COLUMNS, HotelJob.seed
    )


def hotel_monte_carlo_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Create 25 independent 90/10 splits of the stays, each stratified by class."""
    job = HotelJob.from_folder(spark, folder)
    splits = job.validation_splits(job.stays.select(*ID_COLUMNS, "children"))
    return splits.select("resample", *ID_COLUMNS, "children", "subset")


def hotel_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the stays retained when downsampling to the minority class size."""
    return _balance_stays(hotel_stays(spark, folder)).select(
        *ID_COLUMNS, "children", "kept"
    )


def hotel_recipe_prep(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's mean, standard deviation and drop status, fitted on earlier stays."""
    recipe = HotelJob.from_folder(spark, folder).earlier_recipe
    return recipe.findings[DropConstant].drop("resample")


def hotel_recipe_bake(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the features of all stays using the recipe fitted on earlier stays."""
    job = HotelJob.from_folder(spark, folder)
    design = job.earlier_recipe.bake(spread(job.stays), keep=["children"])
    return (
        design.matrix()
        .long("feature", "scaled")
        .select(*ID_COLUMNS, "feature", "children", "scaled")
    )


def approx_hotel_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours among earlier stays for each new stay.

    Each is at most 10% farther away than the corresponding exact neighbour.
    """
    job = HotelJob.from_folder(spark, folder)
    recipe = job.earlier_recipe
    query_design = recipe.bake(
        job.stays.where(col("arrival_date_year") >= FIRST_NEW_YEAR)
    )
    neighbours = (
        NearestNeighbours(slack=1.1).fit(recipe.juice()).neighbours(query_design)
    )
    return neighbours.select(
        *ID_COLUMNS, posexplode("neighbours").alias("position", "neighbour")
    ).select(
        *ID_COLUMNS,
        (col("position") + 1).alias("place"),
        col("neighbour.booking_id").alias("neighbour_id"),
        CHILDREN.predicted_class(col("neighbour.truth")).alias("neighbour_class"),
        "neighbour.distance",
    )


def hotel_classifier_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return k-NN and decision tree probabilities of children for stays with no missing values."""
    return HotelJob.from_folder(spark, folder).stay_predictions


def hotel_cv_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the confusion matrix of held-out k-NN predictions across all 25 splits."""
    job = HotelJob.from_folder(spark, folder)
    predictions = ResampledDesign.prepare(RECIPE, job.resamples).predict(
        {"knn": MODELS["knn"]}
    )
    return job.confusion(CHILDREN.labelled(predictions))


def hotel_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a pruned decision tree on class-balanced stays and return one readable rule per node."""
    train_df = drop_incomplete(
        _balance_stays(hotel_stays(spark, folder)).where("kept"), PREDICTORS
    )
    fitted_workflow = Workflow(replace(RECIPE, steps=[Dummy()]), DecisionTree()).fit(
        materialize(train_df)
    )
    majority_class = CHILDREN.predicted_class(col("n_events") / col("n"))
    rules = fitted_workflow.model.rules().withColumn("pred_class", majority_class)
    return rules.withColumnRenamed("n_events", "n_children")


def _balance_stays(stays: DataFrame) -> DataFrame:
    return resampling.balance_classes(stays, ID_COLUMNS, "children", HotelJob.seed)
