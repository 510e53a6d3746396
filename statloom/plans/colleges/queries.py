"""Standalone queries on the college data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statloom.models.logistic import LogisticRegression
from statloom.models.neighbours import NearestNeighbours
from statloom.models.workflow import ResampledDesign, Workflow
from statloom.operators.metrics import evaluate, roc_curve
from statloom.plans.colleges.job import (
    DIVERSITY,
    ID_COLUMNS,
    METRICS,
    MODELS,
    RECIPE,
    CollegeJob,
)
from statloom.recipes import DropCorrelated, Outcome, SortFeatures


def college_diversity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate logistic, k-NN and decision tree classifiers of high minority share."""
    return CollegeJob.from_folder(spark, folder).comparison


def college_table(spark: SparkSession, folder: str) -> DataFrame:
    """Label colleges by high or low minority share and join their costs and regions."""
    return CollegeJob.from_folder(spark, folder).colleges


def school_costs_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each school's cost columns to long format for comparison."""
    return CollegeJob.from_folder(spark, folder).costs


def minority_share_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median minority share across all colleges."""
    return CollegeJob.from_folder(spark, folder).share_median


def college_log_boxplots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of log-scaled enrollment by school type and diversity class."""
    return CollegeJob.from_folder(spark, folder).enrollment_boxes


def college_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign all colleges to ten balanced folds, stratified by diversity class."""
    job = CollegeJob.from_folder(spark, folder)
    return job.deal_folds(job.stored_colleges.select(*ID_COLUMNS, "diversity"))


def college_correlation_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Report highly correlated numeric predictors and which of them are dropped."""
    df = CollegeJob.from_folder(spark, folder).model_rows
    findings = (
        replace(RECIPE, steps=[DropCorrelated()]).prep(df).findings[DropCorrelated]
    )
    return findings.drop("resample").withColumnRenamed("feature", "column_name")


def college_recipe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full preprocessing recipe to colleges with no missing values."""
    design = RECIPE.prep(CollegeJob.from_folder(spark, folder).model_rows).juice(
        ["diversity"]
    )
    return (
        design.matrix()
        .long("feature", "scaled")
        .select(*ID_COLUMNS, "feature", "diversity", "scaled")
    )


def college_logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic coefficients for the log-odds of a low minority share, with Wald tests."""
    low_outcome = Outcome("diversity", event="low", other="high")
    recipe = replace(RECIPE, outcome=low_outcome, steps=[*RECIPE.steps, SortFeatures()])
    df = CollegeJob.from_folder(spark, folder).model_rows
    return Workflow(recipe, LogisticRegression()).fit(df).model.coefficients()


def college_logit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Predict both class probabilities, with intervals, for colleges with no missing values."""
    design = RECIPE.prep(CollegeJob.from_folder(spark, folder).model_rows).juice()
    intervals = LogisticRegression().fit(design).predict_interval(design)
    truth = DIVERSITY.predicted_class(col("truth")).alias("truth")
    bounds = (col(f"pred_{name}").alias(name) for name in ("lower", "upper"))
    return DIVERSITY.by_class(intervals.select(*ID_COLUMNS, truth, "pred", *bounds))


def college_knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify colleges with no missing values using exact leave-one-out k-NN (k=5).

    The result is empty if there are fewer than six such colleges or no features.
    """
    design = (
        RECIPE.prep(CollegeJob.from_folder(spark, folder).model_rows)
        .juice()
        .materialized()
    )
    model = NearestNeighbours()
    can_predict = bool(design.names) and design.rows.count() > model.k
    predictions = (
        model.fit(design).predict(design, skip_self=True).where(lit(can_predict))
    )
    return DIVERSITY.labelled(predictions.drop("resample"))


def college_cv_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return three classifiers' out-of-fold probabilities on the same ten folds of all colleges."""
    job = CollegeJob.from_folder(spark, folder)
    design = ResampledDesign.prepare(RECIPE, job.cross_validation(job.model_rows))
    fold = col("resample").alias("fold")
    return DIVERSITY.labelled(
        design.predict(MODELS).select(*ID_COLUMNS, "model", fold, "truth", "pred")
    )


def college_cv_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROC AUC, sensitivity and specificity per classifier and fold of all colleges."""
    predictions = college_cv_predictions(spark, folder)
    is_high = col("truth") == DIVERSITY.event
    return evaluate(predictions, METRICS, is_high, "pred_high", by=["model", "fold"])


def college_cv_roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's ROC curve from out-of-fold predictions pooled over ten folds."""
    predictions = college_cv_predictions(spark, folder)
    is_high = col("truth") == DIVERSITY.event
    curves = roc_curve(predictions, is_high, "pred_high", ["model"], counts=True)
    return curves.withColumnsRenamed({"n_events": "n_high", "n_non_events": "n_low"})
