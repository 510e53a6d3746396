"""Streaming inference for attendance records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.plans.attendance.job import (
    IDS,
    LINEAR,
    ROLES,
    AttendanceJob,
    with_standings,
)
from statloom.recipes import Dummy
from statloom.storage import new_shared_path
from statloom.streaming.arrivals import (
    build_append_writer,
    run_available_now,
    read_table_stream,
)
from statloom.streaming.frozen_model import load_or_fit_linear_model

# Teams unseen during training get no prediction instead of falling back to the baseline team.
_STRICT_LINEAR = replace(
    LINEAR, recipe=replace(ROLES, steps=[Dummy(unseen_is_missing=True)])
)


def follow_attendance(
    spark: SparkSession, folder: str, output: str
) -> DataStreamWriter:
    """Build a stream writer that appends each record's prediction to ``output/rows`` exactly once.

    The model is fitted on the batch tables on the first run and reused on restarts.
    """
    job = AttendanceJob.from_folder(spark, folder)
    model_path = f"{output}/model"
    model = load_or_fit_linear_model(
        spark, model_path, lambda: _STRICT_LINEAR.fit(job.model_rows)
    )
    stream_df = read_table_stream(spark, folder, "attendance")
    enriched_df = with_standings(
        stream_df, job.tables["standings"], history=job.tables["attendance"]
    )
    return build_append_writer(model.predict(enriched_df).select(*IDS, "pred"), output)


def stream_attendance_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available records through the frozen linear model and return the predictions."""
    output = new_shared_path(spark, "attendance-scores")
    run_available_now(follow_attendance(spark, folder, output))
    schema = "attendance_id bigint, standing_id bigint, pred double"
    return spark.read.schema(schema).parquet(f"{output}/rows")
