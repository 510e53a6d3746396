"""Base class for analysis jobs that read named input tables and produce named reports."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from statloom.concurrency import run_concurrently
from statloom.sources.catalog import TableFolder


class cached_step(cached_property):
    """A thread-safe cached property for a job step, evaluated once on first access."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


class report(cached_step):
    """A cached step whose DataFrame is published as a job output."""


@dataclass
class Job:
    """An analysis whose reports are computed on demand and share intermediate tables."""

    spark: SparkSession
    tables: Mapping[str, DataFrame]

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        multiline: bool | None = None,
        **settings: Any,
    ) -> Self:
        """Create a job from a folder of Parquet tables or CSVs with headers; see `read_table`."""
        return cls(spark, TableFolder(spark, folder, multiline), **settings)

    @classmethod
    def reports(cls) -> dict[str, str]:
        """Return a mapping of report names to descriptions, in definition order."""
        report_steps = (
            (name, v) for name, v in vars(cls).items() if isinstance(v, report)
        )
        return {name: step.__doc__.splitlines()[0] for name, step in report_steps}

    def write(self, folder: str, names: Iterable[str] | None = None) -> None:
        """Write the named reports (default: all) concurrently as new Parquet tables."""
        names = dict.fromkeys(self.reports() if names is None else names)
        if unknown := names.keys() - self.reports().keys():
            raise ValueError(
                f"{type(self).__name__} has no reports named {sorted(unknown)}"
            )

        def write_report(name: str) -> None:
            getattr(self, name).write.parquet(f"{folder}/{name}.parquet")

        run_concurrently(self.spark, write_report, names)
