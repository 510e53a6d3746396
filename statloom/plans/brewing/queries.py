"""Standalone queries for brewing materials."""

from pyspark.sql import DataFrame, SparkSession

from statloom.models.lines import augment, fit_through_origin
from statloom.plans.brewing.job import MALT, SUGAR, BrewingJob


def brewing_bootstrap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sugar usage per unit of malt, with a percentile interval from 1,000 bootstraps."""
    return BrewingJob.from_folder(spark, folder).interval


def material_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count and total pounds per material, ranked by descending total."""
    return BrewingJob.from_folder(spark, folder).material_totals


def brewing_monthly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return malt, sugar and hops per brewery and month, excluding invalid reporting periods."""
    return BrewingJob.from_folder(spark, folder).months


def brewing_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the pounds of malt, sugar and hops per month across all breweries."""
    return BrewingJob.from_folder(spark, folder).monthly_series


def brewing_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regression line of sugar on malt with its 95% confidence band."""
    return BrewingJob.from_folder(spark, folder).trend_band


def brewing_origin_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slope and goodness of fit for a no-intercept regression of sugar on malt."""
    return BrewingJob.from_folder(spark, folder).origin_fit


def brewery_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Regress sugar on malt for each brewery and return a single coefficient table."""
    fits = fit_through_origin(
        BrewingJob.from_folder(spark, folder).pairs, MALT, SUGAR, ["brewery_id"]
    )
    return fits.select("brewery_id", "n", "estimate", "std_error", "statistic")


def brewing_bootstrap_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slope for each of 1,000 bootstrap resamples and the full dataset (resample 0)."""
    return BrewingJob.from_folder(spark, folder).bootstrap_fits


def brewing_bootstrap_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return fitted values, residuals and influence of in-bag rows for 200 bootstrap fits."""
    return BrewingJob.from_folder(spark, folder).fitted_lines


def brewing_fit_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brewery-month's fitted sugar, residual, leverage and influence on the slope."""
    pairs = BrewingJob.from_folder(spark, folder).stored_pairs
    return augment(pairs, fit_through_origin(pairs, MALT, SUGAR), MALT, SUGAR).drop(
        MALT, SUGAR
    )
