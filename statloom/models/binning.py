"""Encode training data for tree models as a bin index per feature and an integer outcome.

Bin edges are exact quantiles over all rows of a resample; low-cardinality features get one bin per
value. Integer sums are exact, so splits do not depend on row order or partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from statloom.models.arrays import to_list_array, column_to_matrix, group_indices
from statloom.models.blocks import partition_into_blocks
from statloom.models.splits import between
from statloom.operators.counting import count_by
from statloom.operators.ordering import add_running_totals
from statloom.operators.resampling import RESAMPLE
from statloom.recipes import Design
from statloom.recipes.transforms import lookup_by_resample
from statloom.storage import materialize, spread

MAX_BINS = 256

# Each tree level launches one task per partition, so group blocks to amortise task startup.
_BLOCKS_PER_TASK = 4

# The keys for this many duplicates use less task memory than a single row.
_COPIES_PER_ROW = 4


class OutcomeScale(NamedTuple):
    """A resample's row count, outcome range (mapped to 0..`steps`) and deduplicated row count."""

    n: int = 0
    low: float = 0.0
    high: float = 0.0
    distinct: int = 0

    @property
    def held(self) -> int:
        """Estimated task memory footprint, in rows. Duplicates of a row need only a key."""
        return max(self.distinct, self.n // _COPIES_PER_ROW)

    @property
    def steps(self) -> int:
        """Quantisation steps, capped so sums over all rows or a million trees fit in 64 bits."""
        return 2 ** min(40, 58 - self.n.bit_length())


@dataclass(frozen=True)
class Binned:
    """Materialized ``rows`` of resample, ``key`` (id hash), ``copies``, ``outcome`` and features.

    Rows are partitioned by `partition_into_blocks`. ``cuts`` holds the edges between adjacent
    bins, indexed by resample and feature.
    """

    rows: DataFrame
    cuts: Broadcast
    scales: list[OutcomeScale]
    present: np.ndarray

    @classmethod
    def learn(cls, train: Design, num_bins: int = MAX_BINS) -> "Binned":
        if not 2 <= num_bins <= MAX_BINS:
            raise ValueError(f"a feature may have 2 to {MAX_BINS} bins")
        keyed_df = train.fit_rows().withColumn(
            "key", xxhash64(*train.ids or ["features", "truth"])
        )
        deduped_df = count_by(
            keyed_df, [RESAMPLE, "key", "truth", "features"], name="copies"
        )
        df = materialize(deduped_df.withColumn("_row", monotonically_increasing_id()))
        agg_exprs = F.sum("copies"), F.min("truth"), F.max("truth"), count("*")
        stats_df = df.groupBy(RESAMPLE).agg(*agg_exprs)
        scale_map = {
            resample: OutcomeScale(*stats) for resample, *stats in stats_df.collect()
        }
        scales = [
            scale_map.get(resample, OutcomeScale())
            for resample in range(train.resamples.stop)
        ]
        bin_edges = np.full((len(scales), len(train.features), num_bins - 1), np.inf)
        for index, values in _cuts(spread(df), num_bins):
            bin_edges[index][: len(values)] = values
        bin_edges = df.sparkSession.sparkContext.broadcast(bin_edges)

        low, high, steps = _scale_columns(scales)
        scaled = coalesce(try_divide(col("truth") - low, high - low), lit(0.0))
        df = df.withColumn("outcome", rint(scaled * steps).cast("long")).drop("truth")
        row_counts = {resample: scale.n for resample, scale in scale_map.items()}
        blocks_df = partition_into_blocks(
            _bin_features(df, bin_edges), ["_row"], row_counts, _BLOCKS_PER_TASK
        ).drop("_row")
        return cls(materialize(blocks_df), bin_edges, scales, train.present())

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with bin indices in new rows, which must have no missing features."""
        return _bin_features(df, self.cuts)

    def decode(self, outcome: Column) -> Column:
        """Convert a mean of integer outcomes to the original scale, clamped to the outcome range."""
        low, high, steps = _scale_columns(self.scales)
        return when(
            outcome.isNotNull(), least(low + outcome / steps * (high - low), high)
        )


def _cuts(df: DataFrame, num_bins: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    keys = [RESAMPLE, "feature"]
    exploded_df = df.select(
        RESAMPLE, "copies", posexplode("features").alias("feature", "value")
    )
    counts_df = count_by(exploded_df, [*keys, "value"], "copies").withColumn(
        "values", lit(1)
    )
    cumulative_df = add_running_totals(counts_df, ["n", "values"], ["value"], keys)
    quantile_bin = floor((col("n_running") - col("n") / 2) * num_bins / col("n_total"))
    bin_id = when(col("values_total") <= num_bins, col("values_running")).otherwise(
        quantile_bin
    )
    bounds = struct(F.min("value").alias("low"), F.max("value").alias("high")).alias(
        "ends"
    )
    bins = cumulative_df.groupBy(*keys, bin_id).agg(bounds).groupBy(*keys)
    bins = bins.agg(sort_array(collect_list("ends")).alias("ends"))
    for resample, feature, lows, highs in bins.select(
        *keys, "ends.low", "ends.high"
    ).collect():
        yield (resample, feature), between(np.array(highs[:-1]), np.array(lows[1:]))


def _bin_features(df: DataFrame, bin_edges: Broadcast) -> DataFrame:
    @arrow_udf("array<smallint>")
    def assign_bins(resamples: pa.Array, features: pa.Array) -> pa.Array:
        matrix = column_to_matrix(pa.record_batch({"features": features}))
        bin_ids = np.empty(matrix.shape, np.int16)
        for resample, indices in group_indices(resamples.to_numpy()):
            for feature, edges in enumerate(bin_edges.value[resample]):
                bin_ids[indices, feature] = np.searchsorted(
                    edges, matrix[indices, feature]
                )
        return to_list_array(bin_ids.ravel(), np.full(len(matrix), matrix.shape[1]))

    return df.withColumn("features", assign_bins(RESAMPLE, "features"))


def _scale_columns(scales: list[OutcomeScale]) -> Iterator[Column]:
    for name in ("low", "high", "steps"):
        yield lookup_by_resample(
            [float(getattr(scale, name)) for scale in scales], "double"
        )
