"""Cross-validate three college diversity classifiers on cost and enrollment data."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from statloom.functions.expressions import case_when
from statloom.functions.numbers import log_scale, ratio
from statloom.models.logistic import LogisticRegression
from statloom.models.neighbours import NearestNeighbours
from statloom.models.tree import DecisionTree
from statloom.models.workflow import ResampledDesign, summarise_with_holdout
from statloom.operators.charts import box_stats, histogram
from statloom.operators.columns import columns_between, drop_incomplete
from statloom.operators.counting import count_by
from statloom.operators.joins import attach, join
from statloom.operators.metrics import (
    ROC_AUC,
    SENSITIVITY,
    SPECIFICITY,
    evaluate,
    roc_curve,
)
from statloom.operators.profile import profile
from statloom.operators.quantiles import compute_quantiles
from statloom.operators.resampling import (
    Resamples,
    assign_folds,
    subset,
    train_test_split,
)
from statloom.operators.reshape import pivot_longer
from statloom.plans.job import Job, report, cached_step
from statloom.recipes import (
    DropConstant,
    DropCorrelated,
    Dummy,
    Normalize,
    Outcome,
    Recipe,
)
from statloom.sources.catalog import get_lookup_list
from statloom.storage import materialize, spread

ID_COLUMNS = ["diversity_id", "school_id"]
COST_COLUMNS = [
    "in_state_tuition",
    "in_state_total",
    "out_of_state_tuition",
    "out_of_state_total",
]
PREDICTORS = [
    "total_enrollment",
    "school_type",
    "degree_length",
    *COST_COLUMNS,
    "region",
]
DIVERSITY = Outcome("diversity", event="high", other="low")

STEPS = [DropCorrelated(), Dummy(), DropConstant(), Normalize()]
RECIPE = Recipe(DIVERSITY, PREDICTORS, ID_COLUMNS, STEPS)
MODELS = {
    "glm": LogisticRegression(),
    "knn": NearestNeighbours(),
    "tree": DecisionTree(),
}
METRICS = [ROC_AUC, SENSITIVITY, SPECIFICITY]


@dataclass
class CollegeJob(Job):
    """Classify colleges by minority share. Reads ``school_diversity``, ``schools``, ``lookups``."""

    high_share: float = 0.3
    folds: int = 10
    split_seed: int = 1234
    fold_seed: int = 123

    @cached_step
    def minorities(self) -> DataFrame:
        """Return total minority enrollment records with their ``share`` of all students."""
        minority_df = self.tables["school_diversity"].where(
            col("category") == "Total Minority"
        )
        return minority_df.withColumn("share", ratio("enrollment", "total_enrollment"))

    @cached_step
    def colleges(self) -> DataFrame:
        """Join each college's diversity class, costs and region.

        School name is the only join key to ``schools``, so duplicate names fan out.
        """
        diversity = case_when((col("share") > self.high_share, "high"), default="low")
        labelled_df = self.minorities.select(
            "diversity_id",
            "school_name",
            "state",
            "total_enrollment",
            diversity.alias("diversity"),
        )
        school_columns = [
            "school_id",
            "school_name",
            "school_type",
            "degree_length",
            *COST_COLUMNS,
        ]
        regions = get_lookup_list(
            self.tables["lookups"], "state_region", "state", "region"
        )
        regions = regions.groupBy("state").agg(F.min("region").alias("region"))
        schools = self.tables["schools"].select(school_columns)
        joined_df = join(
            attach(labelled_df, regions, ["state"]), schools, ["school_name"]
        )
        return joined_df.select(*ID_COLUMNS, "diversity", *PREDICTORS)

    @cached_step
    def stored_colleges(self) -> DataFrame:
        return materialize(self.colleges)

    @cached_step
    def model_rows(self) -> DataFrame:
        return drop_incomplete(self.stored_colleges)

    def deal_folds(self, df: DataFrame) -> DataFrame:
        return assign_folds(df, ID_COLUMNS, self.fold_seed, self.folds, ["diversity"])

    def cross_validation(self, df: DataFrame) -> Resamples:
        return Resamples.from_folds(
            materialize(spread(self.deal_folds(df))), self.folds
        )

    @cached_step
    def held_out(self) -> DataFrame:
        """Return all out-of-fold predictions, plus logistic test predictions as resample 0."""
        split_df = train_test_split(
            self.model_rows, ID_COLUMNS, self.split_seed, strata=["diversity"]
        )
        split_df = materialize(split_df)
        train_df = subset(split_df, "train")
        test_df = subset(split_df, "test")
        resamples = self.cross_validation(train_df).with_holdout(train_df, test_df)
        return ResampledDesign.prepare(RECIPE, resamples).predict(MODELS, final="glm")

    @report
    def type_counts(self) -> DataFrame:
        """Count schools by type."""
        return count_by(self.tables["schools"], ["school_type"])

    @report
    def category_counts(self) -> DataFrame:
        """Count enrollment records by student category."""
        return count_by(self.tables["school_diversity"], ["category"])

    @report
    def costs(self) -> DataFrame:
        """Unpivot the cost columns to one row per school and cost type."""
        schools = self.tables["schools"]
        cost_columns = columns_between(
            schools, "in_state_tuition", "out_of_state_total"
        )
        school_columns = ["school_id", "school_name", "school_type", "degree_length"]
        return pivot_longer(
            schools, school_columns, cost_columns, "cost_no", "cost_name", "amount"
        )

    @report
    def share_histogram(self) -> DataFrame:
        """Compute a 30-bin histogram of minority shares."""
        return histogram(self.minorities, "share")

    @report
    def share_median(self) -> DataFrame:
        """Compute the exact median minority share, which informs the high/low threshold."""
        null_count = self.minorities.agg(count_if(col("share").isNull())).scalar()
        return compute_quantiles(
            self.minorities, "share", {"median_share": 0.5}
        ).select(
            col("n").alias("n_shares"), null_count.alias("n_undefined"), "median_share"
        )

    @report
    def college_profile(self) -> DataFrame:
        """Profile every non-ID column of the joined table."""
        return profile(self.stored_colleges.drop(*ID_COLUMNS))

    @report
    def tuition_boxes(self) -> DataFrame:
        """Compute box plot statistics of in-state tuition by region, school type and class."""
        group_columns = ["region", "school_type", "diversity"]
        return box_stats(self.stored_colleges, "in_state_tuition", group_columns)

    @report
    def enrollment_boxes(self) -> DataFrame:
        """Compute box plot statistics of log-scaled enrollment by school type and class."""
        group_columns = ["school_type", "diversity"]
        return box_stats(
            self.stored_colleges, log_scale("total_enrollment"), group_columns
        )

    @report
    def fold_predictions(self) -> DataFrame:
        """Return each model's out-of-fold prediction for every training row, with its fold."""
        return DIVERSITY.labelled(_select_fold_predictions(self.held_out))

    @report
    def fold_metrics(self) -> DataFrame:
        """Compute ROC AUC, sensitivity and specificity per model and fold."""
        return evaluate(
            _select_fold_predictions(self.held_out), METRICS, by=["model", "fold"]
        )

    @report
    def roc_curves(self) -> DataFrame:
        """Compute each model's ROC curve from its out-of-fold predictions."""
        return roc_curve(
            _select_fold_predictions(self.held_out), "truth", "pred", ["model"]
        )

    @report
    def comparison(self) -> DataFrame:
        """Summarise each model's cross-validation metrics and the logistic model's test ROC AUC."""
        metrics_df = evaluate(self.held_out, METRICS, by=["model", "resample"])
        cv_metric_keys = product(MODELS, ["cv"], [metric.name for metric in METRICS])
        return summarise_with_holdout(
            metrics_df, [*cv_metric_keys, ("glm", "test", "roc_auc")]
        )


def _select_fold_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(col("resample") > 0).withColumnRenamed("resample", "fold")
