"""Tests for the histograms a task uses to split the nodes of one tree level."""

import cProfile

import numpy as np
import pyarrow as pa
import pytest

from statloom.models.growth import Entries, FeatureOrders, SparseRows, mix_bits


def level(rng, num_nodes, num_nonzero):
    """Build histogram inputs for 2,000 rows, each with ``num_nonzero`` of 12 features above bin 0."""
    points = rng.permuted(
        rng.integers(1, 256, (2000, 12)) * (np.arange(12) < num_nonzero), axis=1
    )
    columns = {
        name: rng.integers(1, 2**40, 2000) for name in ("key", "copies", "outcome")
    }
    rows = SparseRows.of(pa.table({"features": points.tolist()} | columns))
    entries = Entries(
        np.arange(2000), rng.integers(0, num_nodes, 2000), rng.integers(1, 4, 2000)
    )
    keys = mix_bits(np.arange(num_nodes))
    orders = FeatureOrders(np.ones(12, bool), seed=1)
    return rows, entries, keys, orders, rng.integers(4, 7, num_nodes)


@pytest.mark.parametrize("filled", [0, 3, 11])
@pytest.mark.parametrize("nodes", [1, 20, 1500])
def test_histogram_is_exact_for_large_and_small_nodes(rng, nodes, filled):
    rows, entries, keys, orders, mtrys = level(rng, nodes, filled)
    sums = np.zeros((2, nodes * orders.width, 256), np.int64)
    for row, node, weight in zip(*entries):
        for offset, feature in enumerate(
            orders.features[orders.of(keys[node]), : mtrys[node]]
        ):
            increments = weight, weight * rows.outcome[row]
            sums[
                :, node * orders.width + offset, rows.points[row, feature]
            ] += increments
    slots, reversed_bins = np.nonzero(sums[0, :, :0:-1])
    expected = (
        slots,
        255 - reversed_bins,
        *sums[:, slots, 255 - reversed_bins].cumsum(axis=1),
    )
    np.testing.assert_array_equal(
        rows.histogram(entries, keys, orders, mtrys), expected
    )


@pytest.mark.parametrize("filled", [3, 11])
@pytest.mark.parametrize("nodes", [1, 20])
def test_histogram_avoids_sorting_for_large_nodes(rng, nodes, filled):
    rows, *args = level(rng, nodes, filled)
    with cProfile.Profile() as profile:
        rows.histogram(*args)
    builtin_calls = [
        call.code for call in profile.getstats() if isinstance(call.code, str)
    ]
    assert builtin_calls and not [name for name in builtin_calls if "sort" in name]
