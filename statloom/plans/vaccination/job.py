"""Estimate each state's probability of high coverage, with confidence and credible intervals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, when

from statloom.functions.expressions import if_else
from statloom.functions.numbers import is_finite
from statloom.models.level_odds import LevelOdds
from statloom.models.logistic import StudentPrior
from statloom.operators.counting import count_by
from statloom.operators.joins import attach, bind_columns, join
from statloom.operators.ordering import add_row_numbers
from statloom.operators.profile import profile
from statloom.operators.reshape import bind_rows
from statloom.plans.job import Job, report, cached_step
from statloom.recipes import Outcome
from statloom.storage import materialize

COVERAGE = Outcome("coverage", event="Above", other="Below")
PRIOR = StudentPrior(degrees=2, scale=2.5)


@dataclass
class VaccinationJob(Job):
    """Model the probability that coverage exceeds ``threshold`` percent. Reads ``schools``."""

    threshold: float = 95.0

    @property
    def coverage(self) -> Column:
        """Label coverage as above or below the threshold, or null if it was not reported."""
        label = if_else(col("mmr") > self.threshold, COVERAGE.event, COVERAGE.other)
        return when(_has_reported_coverage(), label)

    @cached_step
    def schools(self) -> DataFrame:
        """Return the schools that reported coverage, labeled as above or below the threshold."""
        reported_df = self.tables["schools"].where(_has_reported_coverage())
        return reported_df.select(
            "state", "school_type", self.coverage.alias("coverage")
        )

    @cached_step
    def model(self) -> LevelOdds:
        return LevelOdds.fit(self.schools, "state", col("coverage") == COVERAGE.event)

    @cached_step
    def predictions(self) -> DataFrame:
        """Return the ``truth`` label and state probability ``pred`` for schools with a state."""
        scored_df = join(self.schools, self.model.probabilities(), ["state"])
        return scored_df.withColumn("truth", COVERAGE.number())

    def classical_intervals(self) -> DataFrame:
        return _rename_interval_columns(self.model.confidence_intervals())

    def bayesian_intervals(self, posterior_mean: bool) -> DataFrame:
        return _rename_interval_columns(
            self.model.credible_intervals(PRIOR, posterior_mean=posterior_mean)
        )

    @report
    def state_counts(self) -> DataFrame:
        """Count the reporting schools in each state."""
        return count_by(self.schools, ["state"])

    @report
    def school_profile(self) -> DataFrame:
        """Profile the columns of the reporting schools."""
        return profile(self.schools)

    @report
    def state_rates(self) -> DataFrame:
        """Rank states by the observed proportion of schools above the threshold, ascending."""
        n_above = count_if(col("coverage") == COVERAGE.event)
        n_schools = count("*")
        rates_df = self.schools.groupBy("state").agg(
            n_schools.alias("n_schools"),
            n_above.alias("n_above"),
            (n_above / n_schools).alias("rate"),
        )
        ranked_df = add_row_numbers(
            rates_df, ["rate", asc_nulls_last("state")], name="place"
        )
        return ranked_df.withColumn("place", col("place").cast("int")).orderBy("place")

    @report
    def coefficients(self) -> DataFrame:
        """Estimate the log-odds of low coverage by state, testing each against the baseline."""
        below_model = LevelOdds.fit(
            self.schools, "state", col("coverage") == COVERAGE.other
        )
        return below_model.coefficients().withColumn(
            "significant", col("p_value") < 0.05
        )

    @report
    def significant_terms(self) -> DataFrame:
        """Return the coefficients with a p-value below 0.05."""
        return self.coefficients.where("significant")

    @report
    def intervals(self) -> DataFrame:
        """Return each state's probability with 95% confidence and credible intervals."""
        intervals_by_model = {
            "glm": self.classical_intervals(),
            "bayes": self.bayesian_intervals(True),
        }
        columns = [
            "state",
            "model",
            "n_schools",
            "pred_above",
            "lower_above",
            "upper_above",
        ]
        return bind_rows(intervals_by_model, "model").select(*columns)

    @cached_step
    def all_schools(self) -> DataFrame:
        return self.tables["schools"].select(
            "school_id", "state", self.coverage.alias("truth")
        )

    @cached_step
    def school_estimates(self) -> DataFrame:
        return materialize(
            attach(self.all_schools, self.model.confidence_intervals(), ["state"])
        )

    @report
    def school_probabilities(self) -> DataFrame:
        """Return class probabilities for every school, whether or not it reported coverage."""
        return COVERAGE.by_class(self.school_estimates.select("school_id", "pred"))

    @report
    def school_intervals(self) -> DataFrame:
        """Return 95% confidence intervals for each school's class probabilities."""
        return COVERAGE.by_class(
            self.school_estimates.select("school_id", "lower", "upper")
        )

    @report
    def scored_schools(self) -> DataFrame:
        """Join schools, probabilities and intervals by row position; row counts must match."""
        order_by = ["school_id"]
        estimates_df = bind_columns(
            self.school_probabilities, self.school_intervals, order_by, order_by
        )
        scored_df = bind_columns(
            self.all_schools, materialize(estimates_df), order_by, order_by, "row_no"
        )
        pred_cols = ["pred_class", "pred_above", "pred_below"]
        interval_cols = ["lower_above", "upper_above", "lower_below", "upper_below"]
        return scored_df.select(
            "school_id", "row_no", "state", "truth", *pred_cols, *interval_cols
        )


def _has_reported_coverage() -> Column:
    return is_finite("mmr") & (col("mmr") > 0)


def _rename_interval_columns(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.toDF(
        "state", "n_schools", "pred_above", "lower_above", "upper_above"
    )
