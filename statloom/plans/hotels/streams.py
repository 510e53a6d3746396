"""Streaming aggregation of parking demand from incoming bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.plans.hotels.job import (
    count_stays_by_parking,
    shares_by_class,
    prepare_stays,
)
from statloom.storage import new_shared_path
from statloom.streaming.arrivals import run_available_now, read_table_stream
from statloom.streaming.live_table import LiveTable


def parking_share_table(spark: SparkSession, output: str) -> LiveTable:
    key_schema = "hotel string, children string, parking string"
    return LiveTable(spark, output, key_schema, values="n bigint, proportion double")


def follow_parking_shares(
    spark: SparkSession, folder: str, output: str
) -> DataStreamWriter:
    """Build a stream writer that updates `parking_share_table`. State is one count per group."""
    counts = count_stays_by_parking(
        prepare_stays(read_table_stream(spark, folder, "hotel_bookings"))
    )
    return parking_share_table(spark, output).writer(counts, finish=shares_by_class)


def stream_parking_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available bookings and return each hotel's parking demand by class."""
    output = new_shared_path(spark, "parking-shares")
    run_available_now(follow_parking_shares(spark, folder, output))
    return parking_share_table(spark, output).read()
