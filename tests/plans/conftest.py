"""Fixtures that provide input directories for the job tests."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statloom.sources.catalog import SCHEMAS

STORED_TABLES = [name for name in SCHEMAS if name != "songs"]

# Synthetic edge-case values used to deliberately corrupt otherwise valid data.
EDGE_CASE_VALUES = {
    pa.string(): [None, "", "NA", "other", "a.b`c='d'", "Éa 𝔳"],
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -3.5],
    pa.int32(): [None, 0, -1],
    pa.date32(): [None],
}

# Column to skew in each table by setting a third of the rows to the same value.
SKEWED_COLUMNS = {
    "attendance": "team_name",
    "documents": "source",
    "episode_lines": "speaker",
    "hotel_bookings": "adr",
    "school_diversity": "school_name",
    "street_trees": "species",
}


def make_dirty_table(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    """Return a shuffled copy with a hot key and about 3% edge-case values, where applicable."""
    columns = table.to_pydict()
    for field in table.schema:
        values = columns[field.name]
        edge_cases = EDGE_CASE_VALUES.get(field.type)
        if field.name == SKEWED_COLUMNS.get(table_name):
            values[::3] = [values[0]] * len(values[::3])
        if edge_cases and table_name not in ("lookups", "book_lines"):
            for row_index in np.flatnonzero(rng.random(len(values)) < 0.03):
                values[row_index] = edge_cases[rng.integers(len(edge_cases))]
    return pa.table(columns, schema=table.schema).take(rng.permutation(len(table)))


@pytest.fixture(scope="session")
def dirty(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the small tables with edge-case values and skew injected."""
    output_dir = tmp_path_factory.mktemp("dirty")
    rng = np.random.default_rng(0)
    for name in STORED_TABLES:
        table = pq.read_table(Path(small, f"{name}.parquet"))
        pq.write_table(
            make_dirty_table(name, table, rng), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables with the original schemas."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in STORED_TABLES:
        schema = pq.read_schema(Path(small, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["medium", "dirty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the medium and dirty datasets."""
    return request.getfixturevalue(request.param)
