"""Test that forest nodes shared across mtry values are processed once when data exceeds one task."""

import numpy as np
import pytest

from statloom.models.binning import Binned
from statloom.models.blocks import map_blocks
from statloom.models.forest import RandomForest
from statloom.models.forest_parts import forest_parts
from tests.helpers import collect_sorted_rows, session_settings


@pytest.fixture
def agreeing(spark, design, rng):
    """Yield binned rows with four identical features, so every mtry grows the same trees."""
    values = rng.normal(size=400)
    with session_settings(spark, {"spark.statloom.cellRows": "150"}):
        yield Binned.learn(design(np.tile(values[:, None], 4), values))


def build_forest_parts(binned, mtrys):
    return list(
        forest_parts([RandomForest(3, mtry) for mtry in mtrys], binned, scored={})
    )


def test_shared_nodes_are_aggregated_once(agreeing, monkeypatch):
    def count_histogram_rows(mtrys):
        counts = []

        def map_blocks_spy(*args):
            histogram_df = map_blocks(*args)
            counts.append(histogram_df.count())
            return histogram_df

        monkeypatch.setattr("statloom.models.level_splits.map_blocks", map_blocks_spy)
        build_forest_parts(agreeing, mtrys)
        _, *level_counts = counts
        return sum(level_counts)

    assert count_histogram_rows([1, 2, 3, 4]) == count_histogram_rows([4]) > 0


def test_shared_node_rows_are_shuffled_once(agreeing):
    def count_shuffled_rows(mtrys):
        (part,) = build_forest_parts(agreeing, mtrys)
        training_count_df = (
            part.deal(agreeing.rows, training=True).groupBy().sum("_rows")
        )
        scoring_count_df = (
            part.cell_sizes(agreeing.rows, training=False).groupBy().sum("n")
        )
        return training_count_df.first()[0], scoring_count_df.first()[0]

    assert count_shuffled_rows([1, 2, 3, 4]) == count_shuffled_rows([4])


@pytest.mark.parametrize("room", [2**25, 4000], ids=["in one part", "in several parts"])
def test_node_sharing_preserves_predictions(spark, design, rng, monkeypatch, room):
    """Constant features stop low-mtry trees early, and duplicate features produce tied splits."""
    informative = np.column_stack([rng.normal(size=(300, 2)), rng.integers(0, 2, 300)])
    points = np.column_stack([informative, informative[:, 2], np.ones((300, 3))])
    train = design(points, informative.sum(axis=1) + rng.normal(size=300))
    param_grid = [(1, 2), (2, 2), (2, 200), (3, 40), (5, 2), (7, 9), (9, 301)]
    candidates = [RandomForest(3, mtry, min_n) for mtry, min_n in param_grid]
    expected = collect_sorted_rows(RandomForest.predict_grid(candidates, train, train))
    entries_per_core = room // spark.sparkContext.defaultParallelism
    monkeypatch.setattr("statloom.models.forest_parts._PART_ENTRIES", entries_per_core)
    with session_settings(spark, {"spark.statloom.cellRows": "100"}):
        assert (
            collect_sorted_rows(RandomForest.predict_grid(candidates, train, train))
            == expected
        )
