"""Test helpers for creating small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.plans.plain_sql import inline_dependencies

LARGE_DATA_SETTINGS = {
    "spark.statloom.broadcastBytes": "-1",
    "spark.statloom.taskRows": "16",
    "spark.statloom.cellRows": "128",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with exactly these values, preserving NaN."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_predictions(df: DataFrame) -> np.ndarray:
    """Collect the ``pred`` column ordered by ``id``, converting nulls to NaN."""
    return (
        df.select("id", "pred").toPandas().sort_values("id").pred.to_numpy(dtype=float)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the folder's tables and the library's named statements."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(inline_dependencies(sql)).to_arrow_table()


def run_sql_to_pandas(folder: str, sql: str) -> pd.DataFrame:
    return run_sql(folder, sql).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in scalar_fields:
        assert field.type == expected.schema.field(field.name).type, field.name
    for name in actual.column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [
            (i, a, b) for i, (a, b) in enumerate(pairs) if not _values_match(a, b)
        ]
        assert not mismatches, (name, len(mismatches), mismatches[:3])


def reference_roc_auc(is_event: Iterable[bool], score: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked event/non-event pairs; ties count half."""
    is_event = np.asarray(is_event, dtype=bool)
    score = np.asarray(score)
    return (np.sign(score[is_event][:, None] - score[~is_event]).mean() + 1) / 2


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
