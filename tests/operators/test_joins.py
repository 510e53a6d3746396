"""Tests for broadcast and salted joins, using nested-loop joins as the reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from statloom.operators.joins import attach, bind_columns, flag_members, join
from statloom.streaming.arrivals import build_append_writer, run_available_now
from tests.helpers import get_physical_plan, collect_sorted_rows, session_settings

LEFT_ROWS = [(["hot", None, f"k{n % 20}"][n % 3], n) for n in range(300)]
RIGHT_ROWS = [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("absent", "e")]


@pytest.mark.parametrize("nulls_match", [True, False])
def test_join_types_match_nested_loop_reference(table, any_size, nulls_match):
    def find_matches(key):
        return [
            v for k, v in RIGHT_ROWS if k == key and (nulls_match or key is not None)
        ]

    expected = {
        "inner": [(k, n, v) for k, n in LEFT_ROWS for v in find_matches(k)],
        "left": [(k, n, v) for k, n in LEFT_ROWS for v in find_matches(k) or [None]],
        "left_semi": [(k, n) for k, n in LEFT_ROWS if find_matches(k)],
        "left_anti": [(k, n) for k, n in LEFT_ROWS if not find_matches(k)],
    }
    left_df = table("key string, n int", LEFT_ROWS)
    right_df = table("key string, v string", RIGHT_ROWS)
    for how, expected_rows in expected.items():
        joined_df = join(left_df, right_df, how=how, nulls_match=nulls_match)
        assert Counter(collect_sorted_rows(joined_df)) == Counter(expected_rows)


def test_join_broadcasts_only_small_tables(table, request):
    left_df = table("key string, n int", LEFT_ROWS)
    right_df = table("key string, v string", RIGHT_ROWS)
    assert "SortMergeJoin" not in get_physical_plan(join(left_df, right_df))
    request.getfixturevalue("as_if_large")
    assert "SortMergeJoin" in get_physical_plan(join(left_df, right_df))


def test_join_salts_hot_key_across_partitions(table, as_if_large):
    joined_df = join(
        table("key string, n int", LEFT_ROWS), table("key string, v string", RIGHT_ROWS)
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 2
    )


def test_streaming_join_salts_hot_key_detected_in_history(
    spark, table, as_if_large, tmp_path
):
    history_df = table("key string, n int", LEFT_ROWS)
    history_df.write.parquet(f"{tmp_path}/arrivals")
    stream_df = spark.readStream.schema(history_df.schema).parquet(
        f"{tmp_path}/arrivals"
    )
    joined_df = join(
        stream_df,
        table("key string, v string", RIGHT_ROWS),
        how="left",
        history=history_df,
    )
    run_available_now(
        build_append_writer(
            joined_df.withColumn("task", spark_partition_id()), str(tmp_path)
        )
    )
    actual = spark.read.parquet(f"{tmp_path}/rows").collect()
    expected = [
        (k, n, v)
        for k, n in LEFT_ROWS
        for v in [v for key, v in RIGHT_ROWS if key == k] or [None]
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert len({row.task for row in actual if row.key == "hot"}) > 2


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_join_distributes_high_fanout_key_across_partitions(
    spark, table, broadcast_bytes
):
    left_rows = [(key, n) for key in ("hot", None) for n in range(60)] + [
        ("lone", 0),
        ("plain", 0),
    ]
    right_rows = [(key, n) for key in ("hot", None) for n in range(50)] + [("plain", 1)]
    expected = [
        (k, a, b)
        for k, a in left_rows
        for b in [b for key, b in right_rows if key == k] or [None]
    ]
    conf = {
        "spark.statloom.taskRows": "100",
        "spark.statloom.broadcastBytes": broadcast_bytes,
    }
    with session_settings(spark, conf):
        input_dfs = table("key string, a int", left_rows).coalesce(1), table(
            "key string, b int", right_rows
        )
        actual = (
            join(*input_dfs, how="left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert len({row.task for row in actual if row.key == "hot"}) > 2


def test_attach_without_keys_adds_summary_or_nulls_to_every_row(spark):
    df = spark.range(3)
    summary_df = df.agg(F.max("id").alias("top"))
    assert collect_sorted_rows(attach(df, summary_df, [])) == [(0, 2), (1, 2), (2, 2)]
    assert (
        collect_sorted_rows(attach(df, summary_df.where("top > 9"), []), "top")
        == [(None,)] * 3
    )


def test_flag_members_does_not_duplicate_rows(table, any_size):
    df = table("key string", [["hot"], [None], ["new"]])
    flagged_df = flag_members(
        df, table("key string, v string", RIGHT_ROWS), ["key"], "known"
    )
    assert collect_sorted_rows(flagged_df) == [
        (None, True),
        ("hot", True),
        ("new", False),
    ]


def test_bind_columns_aligns_rows_by_position(table):
    left_df = table("a int", [[30], [10], [20]])
    right_df = table("b string", [["x"], ["y"], ["z"]])
    assert collect_sorted_rows(bind_columns(left_df, right_df, ["a"], ["b"])) == [
        (10, "x"),
        (20, "y"),
        (30, "z"),
    ]
    with pytest.raises(ValueError, match="length"):
        bind_columns(left_df, right_df.limit(2), ["a"], ["b"])
