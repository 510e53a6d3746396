"""Standalone queries on food consumption."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.resampling import add_bootstrap_draws, explode_bootstrap_draws
