"""Tests for the Job base class."""

import time
from dataclasses import dataclass

import pytest

from statloom.plans.job import Job, report, cached_step


@dataclass
class CountingJob(Job):
    runs: int = 0

    @cached_step
    def numbers(self):
        self.runs += 1
        time.sleep(0.2)
        return self.spark.range(4)

    @report
    def even(self):
        """The even numbers."""
        return self.numbers.where("id % 2 = 0")

    @report
    def odd(self):
        """The odd numbers."""
        return self.numbers.where("id % 2 = 1")


def test_cached_step_runs_once_for_concurrent_reports(spark, tmp_path):
    job = CountingJob(spark, {})
    job.write(str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "even.parquet",
        "odd.parquet",
    ]
    assert job.runs == 1


def test_only_reports_can_be_written(spark, tmp_path):
    assert CountingJob.reports() == {
        "even": "The even numbers.",
        "odd": "The odd numbers.",
    }
    with pytest.raises(ValueError, match="numbers"):
        CountingJob(spark, {}).write(str(tmp_path), ["numbers"])
