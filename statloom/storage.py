"""Fault-tolerant checkpointing, and safe transfer of small tables to and from the driver."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class TooLargeError(ValueError):
    """Raised when data that must stay small, such as a list of levels, exceeds its size limit."""


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="statloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists on the path's Hadoop file system."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that downstream steps do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files immediately."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def reduce_materialized(
    dfs: Iterable[DataFrame], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Apply ``combine`` to the union of each DataFrame and the checkpointed result so far.

    Returns None if ``dfs`` is empty. Each checkpoint replaces the previous one from this call, so
    at most two are on disk at a time.
    """
    acc = None
    for df in dfs:
        previous = acc
        acc = materialize_and_release(
            combine(df if previous is None else df.union(previous))
        )
        if previous is not None:
            sc = previous.sparkSession.sparkContext
            checkpoint_dir = previous._jdf.logicalPlan().rdd().getCheckpointFile().get()
            hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
    return acc


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute an integer aggregate in the same pass (0 if empty)."""
    observation = Observation()
    checkpointed = materialize(df.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"] or 0


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table to one partition per core ahead of compute-heavy work.

    Tables that already have enough partitions, as all large ones do, are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver. Raise instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit} {description}")
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as coefficients or a lookup. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(col, f.type, from_pandas=True) for col, f in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)
