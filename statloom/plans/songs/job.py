"""Aggregate a ranked song list for a log-scale chart of points by year and gender."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor

from statloom.functions.numbers import log_scale
from statloom.plans.job import Job, report


@dataclass
class SongJob(Job):
    """Analyze how song points vary by year and gender. Reads ``songs``."""

    bins_per_decade: int = 10

    @report
    def points_by_year(self) -> DataFrame:
        """Count songs by year, gender and log-points bin; the log scale requires points > 0."""
        songs_df = self.tables["songs"].withColumn("log_points", log_scale("points"))
        log_bin = floor(self.bins_per_decade * col("log_points")).cast("int")
        return (
            songs_df.dropna(subset=["release_year", "log_points"])
            .groupBy("release_year", "gender", log_bin.alias("log_bin"))
            .agg(
                count("*").alias("n_songs"), avg("log_points").alias("mean_log_points")
            )
        )
