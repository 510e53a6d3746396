"""Tests for block partitioning, integer packing and bootstrap sampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from statloom.functions.randomness import POISSON_CDF
from statloom.models.blocks import partition_into_blocks, pack, unpack
from statloom.models.growth import Bootstrap, mix_bits


@pytest.mark.parametrize(
    "values", [[], [0, 0], [255, 256, 2**40], [-1, 2**63 - 1, -(2**63)]]
)
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_bootstrap_counts_match_poisson_inverse_cdf():
    row_keys = np.arange(50_000)
    tree_keys = mix_bits(np.arange(3))
    uniform_draws = (
        mix_bits(row_keys.view(np.uint64) ^ tree_keys[:, None]) >> 11
    ) * 2.0**-53
    counts = Bootstrap(row_keys, np.ones_like(row_keys)).counts(tree_keys)
    np.testing.assert_array_equal(
        counts, np.searchsorted(POISSON_CDF, uniform_draws, "right")
    )


def test_partition_size_is_bounded_for_skewed_resamples(spark, monkeypatch):
    monkeypatch.setattr("statloom.models.blocks._BLOCK_ROWS", 500)
    monkeypatch.setattr("statloom.models.blocks._SMALL_BLOCK_ROWS", 100)
    df = spark.range(10_100).selectExpr("id", "if(id < 100, 1, 3) AS resample")
    sizes_df = (
        partition_into_blocks(df, ["id"], {1: 100, 3: 10_000})
        .groupBy(spark_partition_id())
        .count()
    )
    max_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_rows < 600 and total_rows == 10_100
