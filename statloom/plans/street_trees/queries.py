"""Standalone queries over the street tree inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.expressions import constant
from statloom.operators.profile import text_profile
from statloom.sources.catalog import read_table


def street_tree_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each text column: missing, empty and distinct counts, lengths and top values."""
    return text_profile(read_table(spark, folder, "street_trees"))
