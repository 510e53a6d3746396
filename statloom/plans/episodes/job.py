"""Tune a lasso model that predicts episode ratings from speaker and creator features."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from statloom.concurrency import run_concurrently
from statloom.models.lasso import FittedLasso, Lasso, tune_lasso
from statloom.models.tuning import log_spaced_values, show_best
from statloom.operators import resampling
from statloom.operators.charts import box_stats
from statloom.operators.columns import drop_incomplete
from statloom.operators.factors import collect_levels
from statloom.operators.joins import attach, join
from statloom.operators.metrics import RMSE, RSQ, measure, summarise_resamples
from statloom.operators.reshape import FilledMatrix
from statloom.plans.episodes import features
from statloom.plans.episodes.features import EPISODE_COLUMNS, JOIN_KEY, RATING
from statloom.plans.episodes.forecast import RatingModel
from statloom.plans.job import Job, report, cached_step
from statloom.recipes import Design
from statloom.storage import materialize, new_shared_path

ID_COLUMNS = ["rating_id", "season", "episode"]
PENALTIES = log_spaced_values(-10, 0, levels=50)


@dataclass
class EpisodeJob(Job):
    """Model ratings from speakers and creators. Reads ``episode_lines`` and ``episode_ratings``.

    A speaker needs more than ``speaker_lines`` lines to be a predictor, and a writer or director
    needs more than ``creator_credits`` credits.
    """

    speaker_lines: int = 800
    creator_credits: int = 10
    first_penalty: float = 0.1
    bootstraps: int = 25
    split_seed: int = 42
    bootstrap_seed: int = 1234

    @cached_step
    def headers(self) -> DataFrame:
        return materialize(
            features.extract_script_headers(self.tables["episode_lines"])
        )

    @cached_step
    def major_speakers(self) -> DataFrame:
        return features.find_frequent_values(
            self.tables["episode_lines"], "speaker", self.speaker_lines
        )

    @cached_step
    def frequent_people(self) -> DataFrame:
        return features.find_frequent_values(
            features.extract_credits(self.headers), "person", self.creator_credits
        )

    @cached_step
    def speakers(self) -> FilledMatrix:
        names = collect_levels(self.major_speakers, ["speaker"])["speaker"]
        return features.build_speaker_matrix(self.tables["episode_lines"], names)

    @cached_step
    def creators(self) -> FilledMatrix:
        names = collect_levels(self.frequent_people, ["person"])["person"]
        return features.build_creator_matrix(self.headers, names)

    @cached_step
    def ratings(self) -> DataFrame:
        ratings = self.tables["episode_ratings"]
        return ratings.select("rating_id", features.episode_key("title"), RATING.name)

    @cached_step
    def episodes(self) -> DataFrame:
        """Return one row per rating and episode with a matching key, with both feature arrays."""
        builders = [
            lambda: self.headers.select("season", "episode", *JOIN_KEY).distinct(),
            lambda: self.creators.rows,
            lambda: self.speakers.rows,
        ]
        joined_df = self.ratings
        for features_df in run_concurrently(
            self.spark, lambda build: materialize(build()), builders
        ):
            joined_df = join(joined_df, features_df, JOIN_KEY)
        return materialize(
            joined_df.select(
                *ID_COLUMNS, *JOIN_KEY, RATING.name, "speaker_lines", "creator_flags"
            )
        )

    @cached_step
    def model_rows(self) -> DataFrame:
        return drop_incomplete(self.episodes, ["season", "episode", RATING.name])

    def design(self, df: DataFrame) -> Design:
        return features.design(
            df, ID_COLUMNS, self.speakers.levels, self.creators.levels
        )

    @cached_step
    def full_fit(self) -> FittedLasso:
        """Fit an untuned lasso on all rated episodes."""
        return Lasso(self.first_penalty).fit(self.design(self.model_rows))

    def save_model(self, path: str) -> None:
        """Save everything needed to forecast ratings in a later session."""
        estimates = self.full_fit.estimates[0].tolist()
        RatingModel(self.speakers.levels, self.creators.levels, estimates).save(
            self.spark, path
        )

    def season_split(self, df: DataFrame) -> DataFrame:
        """Create a 75/25 train/test split stratified by season quartile."""
        stratified_df = resampling.assign_quartile_strata(df, "season")
        return resampling.train_test_split(
            stratified_df, ID_COLUMNS, self.split_seed, strata=["stratum"]
        )

    def tune(self, df: DataFrame) -> DataFrame:
        """Compute RMSE and R-squared per penalty on bootstraps stratified by season quartile."""
        stratified_df = resampling.assign_quartile_strata(df, "season")
        seed = self.bootstrap_seed
        n_bootstraps = self.bootstraps
        bootstrap_df = materialize(
            resampling.add_bootstrap_draws(
                stratified_df, ID_COLUMNS, seed, n_bootstraps, ["stratum"]
            )
        )
        return tune_lasso(self.design(bootstrap_df), n_bootstraps, PENALTIES)

    @cached_step
    def split(self) -> DataFrame:
        return materialize(self.season_split(self.model_rows))

    @cached_step
    def train(self) -> DataFrame:
        return resampling.subset(self.split, "train")

    @report
    def speaker_table(self) -> DataFrame:
        """Return line counts per episode, with one column per major speaker."""
        return self.speakers.wide()

    @report
    def creator_table(self) -> DataFrame:
        """Return credits per episode, with one 0/1 column per frequent writer or director."""
        return self.creators.wide()

    @report
    def episode_table(self) -> DataFrame:
        """Return the feature table with a uniquely named column per speaker and creator."""
        with_speakers = replace(self.speakers, rows=self.episodes).wide()
        return replace(self.creators, rows=with_speakers).wide()

    @report
    def boxes_by_season(self) -> DataFrame:
        """Compute box plot statistics of ratings by season."""
        return box_stats(self.episodes, RATING.name, ["season"])

    @report
    def boxes_by_episode(self) -> DataFrame:
        """Compute box plot statistics of ratings by episode number within the season."""
        return box_stats(self.episodes, RATING.name, ["episode"])

    @report
    def first_coefficients(self) -> DataFrame:
        """Return the coefficients of an untuned lasso fitted on the training set."""
        return Lasso(self.first_penalty).fit(self.design(self.train)).coefficients()

    @report
    def resample_metrics(self) -> DataFrame:
        """Compute RMSE and R-squared per penalty and bootstrap sample of the training set."""
        return self.tune(self.train)

    @report
    def penalty_summary(self) -> DataFrame:
        """Return each metric's mean and standard error per penalty, flagging the best penalty."""
        return summarise_penalties(self.resample_metrics)

    @report
    def importance(self) -> DataFrame:
        """Return each term's coefficient at the best penalty, with that model's test metrics."""
        penalty = show_best(self.penalty_summary, RMSE, 1, "penalty_no").first().penalty
        model = Lasso(penalty).fit(self.design(self.train))
        predictions = model.predict(self.design(resampling.subset(self.split, "test")))
        test_metrics = (
            measure(predictions, [RMSE, RSQ]).drop("n").toDF("test_rmse", "test_rsq")
        )
        return attach(
            model.importance().withColumn("penalty", lit(penalty)), test_metrics, []
        )

    @report
    def forecasts(self) -> DataFrame:
        """Save and reload the model, then predict a rating for every episode with a script."""
        path = new_shared_path(self.spark, "rating-model")
        self.save_model(path)
        predictions = RatingModel.load(self.spark, path).forecast(
            self.tables["episode_lines"]
        )
        rating_aggs = count("*").alias("n_ratings"), avg(RATING.name).alias(
            "mean_rating"
        )
        joined_df = attach(
            predictions,
            self.model_rows.groupBy(*EPISODE_COLUMNS).agg(*rating_aggs),
            EPISODE_COLUMNS,
        )
        return joined_df.select(
            *EPISODE_COLUMNS, "n_ratings", "mean_rating", "pred"
        ).fillna({"n_ratings": 0})


def summarise_penalties(metrics_df: DataFrame) -> DataFrame:
    """Aggregate metrics per penalty across resamples; ``is_best`` flags the lowest mean RMSE."""
    summary = materialize(summarise_resamples(metrics_df, ["penalty_no", "penalty"]))
    best_penalty_df = show_best(
        summary.dropna(subset="mean"), RMSE, 1, "penalty_no"
    ).select("penalty_no")
    is_best = col("penalty_no").eqNullSafe(best_penalty_df.scalar()).alias("is_best")
    return summary.select(
        "penalty_no", "metric", "penalty", "n", "mean", "std_err", is_best
    )
