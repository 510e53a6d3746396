"""Standalone queries over vaccination coverage."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators import metrics
from statloom.operators.profile import approximate_profile
from statloom.plans.vaccination.job import COVERAGE, VaccinationJob
from statloom.sources.catalog import read_table


def vaccination_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate P(coverage > 95%) for each state, with confidence and credible intervals."""
    return VaccinationJob.from_folder(spark, folder).intervals


def approx_school_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the numeric school columns in one pass, with approximate quartiles and counts."""
    return approximate_profile(read_table(spark, folder, "schools").drop("school_id"))


def state_coverage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by the proportion of schools with coverage above 95%."""
    return VaccinationJob.from_folder(spark, folder).state_rates


def vaccination_logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression of low coverage on state and test each against the baseline."""
    return VaccinationJob.from_folder(spark, folder).coefficients


def vaccination_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's class probabilities and a 95% confidence interval for high coverage."""
    model = VaccinationJob.from_folder(spark, folder).model
    intervals_df = COVERAGE.by_class(model.confidence_intervals())
    return intervals_df.select(
        "state", "pred_above", "pred_below", "lower_above", "upper_above"
    )


def vaccination_school_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return class probabilities and intervals for all schools, including non-reporting ones."""
    return VaccinationJob.from_folder(spark, folder).scored_schools


def vaccination_bayes_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute credible intervals with heavy-tailed priors, even for small or single-class states."""
    job = VaccinationJob.from_folder(spark, folder)
    return job.bayesian_intervals(posterior_mean=False).drop("n_schools")


def vaccination_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the model's accuracy, sensitivity, specificity and Brier score by school type."""
    class_metrics = [
        metrics.ACCURACY,
        metrics.SENSITIVITY,
        metrics.SPECIFICITY,
        metrics.BRIER,
    ]
    predictions_df = VaccinationJob.from_folder(spark, folder).predictions
    return metrics.evaluate(predictions_df, class_metrics, by=["school_type"])


def vaccination_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the state model's confusion matrix by school type, including zero-count cells."""
    labeled_df = COVERAGE.labelled(
        VaccinationJob.from_folder(spark, folder).predictions
    )
    return metrics.confusion_matrix(
        labeled_df, [COVERAGE.event, COVERAGE.other], by=["school_type"]
    )
