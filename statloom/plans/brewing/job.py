"""Estimate sugar usage per unit of malt from monthly reports, with a bootstrap interval."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit

from statloom.functions.dates import month_start
from statloom.functions.expressions import is_in
from statloom.functions.numbers import finite
from statloom.models import lines
from statloom.operators.charts import histogram
from statloom.operators.joins import attach
from statloom.operators.metrics import percentile_interval
from statloom.operators.ordering import add_row_numbers
from statloom.operators.resampling import RESAMPLE, poisson_bootstraps, sample_rows
from statloom.operators.reshape import complete, find_pivot_conflicts, pivot_wider
from statloom.plans.job import Job, report, cached_step
from statloom.storage import materialize, spread

# The three materials of interest, as named in the source data.
MATERIALS = ["Malt and malt products", "Sugar and syrups", "Hops (dry)"]
MALT = "malt_and_malt_products"
SUGAR = "sugar_and_syrups"

# Reported amounts are implausibly low in December of these years and in all later years.
INVALID_DECEMBER_YEARS = [2014, 2015]

ID_COLUMNS = ["brewery_id", "month_start"]


@dataclass
class BrewingJob(Job):
    """Estimate sugar usage per unit of malt from the ``brewing_materials`` table."""

    bootstraps: int = 1000
    shown_fits: int = 200
    seed: int = 123

    @cached_step
    def records(self) -> DataFrame:
        """Return dated records for the three materials, excluding invalid reporting periods."""
        year = col("report_year")
        month = col("report_month")
        valid_df = self.tables["brewing_materials"].where(
            col("material").isin(MATERIALS)
            & year.between(1, max(INVALID_DECEMBER_YEARS))
            & ((month != 12) | ~is_in(year, INVALID_DECEMBER_YEARS))
        )
        date = month_start(year, month)
        pounds = finite("month_current")
        dated_df = valid_df.withColumns({"month_start": date, "pounds": pounds})
        return dated_df.select(*ID_COLUMNS, "material", "pounds")

    @cached_step
    def pairs(self) -> DataFrame:
        """Return the brewery-months with non-null malt and sugar amounts."""
        return self.months.dropna(subset=[MALT, SUGAR]).select(*ID_COLUMNS, MALT, SUGAR)

    @cached_step
    def stored_pairs(self) -> DataFrame:
        return materialize(self.pairs)

    def resampled(self, resample_ids: Sequence[int]) -> DataFrame:
        return poisson_bootstraps(
            spread(self.stored_pairs), ID_COLUMNS, self.seed, resample_ids
        )

    @report
    def material_totals(self) -> DataFrame:
        """Return the record count and total pounds per material, ranked by descending total."""
        pounds = coalesce(F.sum(finite("month_current")), lit(0.0)).alias(
            "total_pounds"
        )
        grouped = self.tables["brewing_materials"].groupBy("material")
        totals = grouped.agg(count("*").alias("n_records"), pounds)
        sort_keys = [desc("total_pounds"), asc_nulls_last("material")]
        ranked_df = add_row_numbers(totals, sort_keys, name="place")
        return ranked_df.withColumn("place", col("place").cast("int"))

    @report
    def months(self) -> DataFrame:
        """Pivot to one row per brewery and month, with malt, sugar and hops columns."""
        return pivot_wider(self.records, ID_COLUMNS, "material", "pounds", MATERIALS)

    @report
    def conflicts(self) -> DataFrame:
        """Return the cells of the monthly table that are null because of conflicting records."""
        return find_pivot_conflicts(self.records, ID_COLUMNS, "material", "pounds")

    @report
    def monthly_series(self) -> DataFrame:
        """Sum the pounds of each of the three materials per month across all breweries."""
        long_df = self.months.unpivot(ID_COLUMNS, None, "material", "pounds").dropna()
        aggs = (count("*").alias("n_breweries"), F.sum("pounds").alias("pounds"))
        return long_df.groupBy("month_start", "material").agg(*aggs)

    @report
    def trend_band(self) -> DataFrame:
        """Return the regression line of sugar on malt with its 95% confidence band."""
        return lines.trend_band(self.pairs, MALT, SUGAR).withColumnRenamed("x", "malt")

    @report
    def origin_fit(self) -> DataFrame:
        """Return summary statistics for the regression through the origin."""
        return lines.summarise_origin_fit(self.pairs, MALT, SUGAR)

    @cached_step
    def fits(self) -> DataFrame:
        """Fit all bootstrap resamples and the full dataset in a single aggregation."""
        resampled_df = self.resampled(range(self.bootstraps + 1))
        fits = lines.fit_through_origin(
            resampled_df, MALT, SUGAR, [RESAMPLE], weight="draws"
        )
        expected_keys = ([resample_id] for resample_id in range(self.bootstraps + 1))
        fits = complete(fits, [RESAMPLE], expected_keys).fillna({"n": 0})
        return materialize(fits.withColumn("is_apparent", col(RESAMPLE) == 0))

    @cached_step
    def random_fits(self) -> DataFrame:
        return self.fits.where(~col("is_apparent"))

    @report
    def bootstrap_fits(self) -> DataFrame:
        """Return the slope for each resample and for the full dataset (``is_apparent``)."""
        n_draws = col("n").alias("n_draws")
        return self.fits.select(
            RESAMPLE, "is_apparent", n_draws, "estimate", "std_error"
        )

    @report
    def slope_histogram(self) -> DataFrame:
        """Return a 30-bin histogram of the bootstrap slopes."""
        return histogram(self.random_fits, "estimate")

    @report
    def interval(self) -> DataFrame:
        """Return the slope estimate with its bootstrap mean and 95% percentile interval."""
        bounds = percentile_interval(self.random_fits).withColumnRenamed(
            "mean", "boot_mean"
        )
        return attach(
            self.fits.where("is_apparent").select("n", "estimate"), bounds, []
        )

    @report
    def fitted_lines(self) -> DataFrame:
        """Return fitted values, residuals and influence of in-bag rows for a sample of the fits."""
        sampled_fits = sample_rows(
            self.random_fits, self.shown_fits, [RESAMPLE], self.seed
        )
        resampled_df = self.resampled(
            [fit.resample for fit in sampled_fits.select(RESAMPLE).collect()]
        )
        return lines.augment(
            resampled_df.where(col("draws") > 0), sampled_fits, MALT, SUGAR, [RESAMPLE]
        )
