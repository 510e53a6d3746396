"""Tests for LiveTable, which persists streaming aggregates."""

from statloom.streaming.live_table import LiveTable
from tests.helpers import collect_sorted_rows


def test_read_skips_batches_before_latest_snapshot(spark, table, tmp_path):
    live_table = LiveTable(
        spark, str(tmp_path), "key string", "n bigint", snapshot_every=2
    )
    assert live_table.read().isEmpty()
    changes = {0: [("a", 1), (None, 1)], 1: [("a", 2)], 2: [("b", 7)]}
    for batch_id in (0, 1, 1, 2):
        live_table.log(table("key string, n bigint", changes[batch_id]), batch_id)

    for path in (tmp_path / "log" / "batch=0").glob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"no longer Parquet")
    assert collect_sorted_rows(live_table.read()) == [(None, 1), ("a", 2), ("b", 7)]
