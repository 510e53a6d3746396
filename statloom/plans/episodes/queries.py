"""Standalone queries on episodes and their ratings."""

from pyspark.sql import DataFrame, SparkSession

from statloom.models.lasso import lasso_path
from statloom.operators.joins import flag_members
from statloom.plans.episodes.features import (
    JOIN_KEY,
    creator_flags,
    count_speaker_lines,
)
from statloom.plans.episodes.job import (
    ID_COLUMNS,
    PENALTIES,
    EpisodeJob,
    summarise_penalties,
)


def episode_lasso_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return feature importance and test metrics for the tuned lasso rating model."""
    return EpisodeJob.from_folder(spark, folder).importance


def episode_title_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rating's normalized title key and whether it matches a script."""
    job = EpisodeJob.from_folder(spark, folder)
    return flag_members(
        job.ratings.select("rating_id", *JOIN_KEY), job.headers, JOIN_KEY, "has_script"
    )


def episode_speaker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per episode and major speaker, filling missing combinations with zero."""
    job = EpisodeJob.from_folder(spark, folder)
    return count_speaker_lines(job.tables["episode_lines"], job.major_speakers)


def episode_creator_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dense 0/1 matrix of credits by episode and frequent writer or director."""
    job = EpisodeJob.from_folder(spark, folder)
    return creator_flags(job.headers, job.frequent_people)


def episode_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one feature row per rated episode, with speaker counts and creator flags as arrays."""
    return EpisodeJob.from_folder(spark, folder).episodes


def episode_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature table with a unique snake-case column per speaker and creator."""
    return EpisodeJob.from_folder(spark, folder).episode_table


def episode_season_split(spark: SparkSession, folder: str) -> DataFrame:
    """Create a 75/25 train/test split of the episodes, stratified by season quartile."""
    job = EpisodeJob.from_folder(spark, folder)
    return job.season_split(job.episodes.select(*ID_COLUMNS))


def episode_lasso_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-constant predictor's lasso coefficient and importance at penalty 0.1."""
    return (
        EpisodeJob.from_folder(spark, folder)
        .full_fit.coefficients()
        .dropna(subset="estimate")
    )


def episode_rating_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings for all episodes with a script, rated or not, using a reloaded lasso."""
    return EpisodeJob.from_folder(spark, folder).forecasts


def episode_lasso_path(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fit and shrinkage along the regularization path of 50 penalties."""
    job = EpisodeJob.from_folder(spark, folder)
    return lasso_path(job.design(job.model_rows), PENALTIES)


def episode_lasso_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise held-out metrics per penalty over 25 stratified bootstraps and flag the best."""
    job = EpisodeJob.from_folder(spark, folder)
    return summarise_penalties(job.tune(job.model_rows))
