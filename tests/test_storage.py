"""Tests for materializing intermediate tables and size-limited collects."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from statloom import storage


def test_materialization_uses_configured_checkpoint_dir(spark):
    materialized_df, total = storage.materialize_with_metric(
        spark.range(5), F.sum("id")
    )
    assert (materialized_df.count(), total) == (5, 10)
    assert spark.conf.get("spark.checkpoint.dir") in storage.get_shared_folder(spark)
    assert storage.new_shared_path(spark, "a").startswith(
        storage.get_shared_folder(spark)
    )


def test_metric_is_zero_for_empty_table(spark):
    empty_df = spark.range(5).where("id < 0").groupBy("id").count()
    assert storage.materialize_with_metric(empty_df, F.sum("id"))[1] == 0


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(storage.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(storage.TooLargeError, match="more than 3 ids"):
        storage.collect_bounded(spark.range(4), 3, "ids")


def test_materialize_and_release_removes_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for folder in local_dirs
            for path in Path(folder).glob("*/shuffle_*.data")
        }

    before = list_shuffle_files()
    shuffled_df = spark.range(100).repartition(3)
    assert len(shuffled_df.collect()) == 100 and list_shuffle_files() - before
    before = list_shuffle_files()
    materialized_df = storage.materialize_and_release(spark.range(100).repartition(3))
    assert not list_shuffle_files() - before
    assert materialized_df.count() == 100


def test_reduce_materialized_keeps_only_final_result_on_disk(spark):
    part_df = storage.materialize(spark.range(4))
    folder = Path(storage.get_shared_folder(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    total_df = storage.reduce_materialized(
        [part_df] * 5, lambda df: df.agg(F.sum("id").alias("id"))
    )
    assert len(set(folder.iterdir()) - before) == 1
    assert (total_df.first().id, part_df.count()) == (30, 4)
    assert storage.reduce_materialized([], lambda df: df) is None
