"""Standalone queries for weekly attendance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.numbers import is_finite
from statloom.operators.charts import bin_truth_vs_pred
from statloom.operators.factors import order_levels
from statloom.operators.joins import attach
from statloom.operators.metrics import RMSE, RSQ, evaluate, measure, summarise_resamples
from statloom.operators.resampling import train_test_split
from statloom.operators.reshape import complete
from statloom.sources.catalog import read_table
from statloom.storage import materialize


def team_level_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams by median weekly attendance to set the category order for charts."""
    levels = order_levels(
        read_table(spark, folder, "attendance"), "team_name", "weekly_attendance"
    )
    median = col("median").alias("median_attendance")
    level_no = col("level_no").cast("int")
    return levels.select("team_name", "n", median, level_no)
