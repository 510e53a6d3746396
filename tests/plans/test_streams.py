"""Tests for restarting streams with new input files, including recovery from a lost commit."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from statloom.cli import main
from statloom.plans.hotels.streams import parking_share_table
from statloom.plans.stories.streams import word_count_table
from tests.helpers import assert_same_rows, run_sql


class StreamingInputFolder:
    """An input folder that receives one table in chunks, alongside an optional static table."""

    def __init__(
        self, source: str, root: Path, name: str, fixed: str | None = None
    ) -> None:
        self.input = str(root / "in")
        self.output = str(root / "out")
        self._rows = pq.read_table(f"{source}/{name}.parquet")
        self._arrivals = Path(self.input, f"{name}.parquet")
        self._arrivals.mkdir(parents=True)
        if fixed:
            shutil.copyfile(
                f"{source}/{fixed}.parquet", f"{self.input}/{fixed}.parquet"
            )

    def deliver(self, chunk_id: int) -> None:
        path = self._arrivals / f"{len(list(self._arrivals.iterdir()))}.parquet"
        pq.write_table(self._rows.take(np.arange(chunk_id, len(self._rows), 3)), path)

    def run(self, command: str) -> None:
        main([command, self.input, self.output, "--once"])

    def forget_last_commit(self) -> None:
        """Delete the last commit to simulate a crash between writing and committing a batch."""
        commits_dir = Path(self.output, "checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_with_restarts(self, command: str, chunk_ids: list[int]) -> None:
        for chunk_id in chunk_ids:
            self.deliver(chunk_id)
            self.run(command)
            self.forget_last_commit()
            self.run(command)


def test_word_counts_ignore_late_duplicates_and_replayed_batches(
    spark, dirty, tmp_path
):
    feed = StreamingInputFolder(dirty, tmp_path, "book_lines", fixed="lookups")
    feed.run_with_restarts("follow-word-counts", [2, 0, 2, 1])
    expected = run_sql(dirty, "SELECT * FROM stream_word_counts")
    assert_same_rows(word_count_table(spark, feed.output).read().toArrow(), expected)


def test_parking_shares_update_after_each_new_file(spark, dirty, tmp_path):
    feed = StreamingInputFolder(dirty, tmp_path, "hotel_bookings")
    for chunk_id in range(3):
        feed.run_with_restarts("follow-parking-shares", [chunk_id])
        expected = run_sql(feed.input, "SELECT * FROM stream_parking_shares")
        assert_same_rows(
            parking_share_table(spark, feed.output).read().toArrow(), expected
        )
