"""Test that fitting and scoring collect little more data to the driver than the model itself."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD, cloudpickle

from foldcraft.models import BoostedTrees, ExtraTrees, RandomForest, examples, nodes
from foldcraft.operators import blocks
from tests.support import create_examples_df, predict_probabilities
from tests.test_executor_loss import simulate_executor_loss

BOOSTED = BoostedTrees(max_rounds=2, rate=0.5, max_depth=3, column_share=1.0)


@pytest.fixture
def wide(spark, monkeypatch):
    """Return a synthetic 40-feature DataFrame and lower the row thresholds so it is treated as a large table."""
    monkeypatch.setattr(examples, "FEW_ROWS", 1000)
    monkeypatch.setattr(examples, "_BINNED_ROWS_PER_TASK", 1000)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(9000, 40))
    return create_examples_df(
        spark, x, (x[:, 0] - x[:, 1] > rng.normal(size=len(x))).astype(int)
    )


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    sizes, dataframe_cls = [], type(spark.range(0))

    def track_result_size(collect_fn):
        def wrapper(source):
            sizes.append(len(cloudpickle.dumps(result := collect_fn(source))))
            return result

        return wrapper

    for cls, method_name in [
        (RDD, "collect"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "toArrow"),
    ]:
        monkeypatch.setattr(
            cls, method_name, track_result_size(getattr(cls, method_name))
        )
    return sizes


def test_scoring_collects_deep_forest_in_compact_form(slope, collected_bytes):
    train, test = slope
    model = ExtraTrees(n_trees=20, max_fit_rows=900).fit(train.df)
    trees = model.trees(0, 20)
    collected_bytes.clear()
    model.score(test.df)
    assert 0 < sum(collected_bytes) < sum(tree.nbytes for tree in trees) / 3
    np.testing.assert_array_equal(
        predict_probabilities(model, test.df), nodes.summed_values(trees, test.x) / 20
    )


def test_boosting_collects_trees_but_not_histograms(wide, collected_bytes, monkeypatch):
    model = BOOSTED.fit(wide)
    n_passes = BOOSTED.max_rounds * BOOSTED.max_depth + 1
    root_histogram_bytes = 2 * 40 * BOOSTED.n_bins * 8
    assert sum(collected_bytes[-n_passes:]) < root_histogram_bytes

    monkeypatch.setattr(examples, "FEW_ROWS", 9000)
    small_table_model = BOOSTED.fit(wide)
    assert [tree.tobytes() for tree in model.trees] == [
        tree.tobytes() for tree in small_table_model.trees
    ]
    assert model.choice == small_table_model.choice and list(map(len, model.trees)) == [
        15,
        15,
    ]


def test_boosting_recomputes_earlier_level_histograms_after_executor_loss(
    spark, wide, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    learner = replace(BOOSTED, max_rounds=1, patience=None)
    original_summarise = blocks.CachedBlocks.summarise
    (expected_tree,) = learner.fit(wide).trees

    def summarise_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_summarise(*args)

    monkeypatch.setattr(blocks.CachedBlocks, "summarise", summarise_after_executor_loss)
    assert learner.fit(wide).trees[0].tobytes() == expected_tree.tobytes()


@pytest.mark.parametrize(
    "learner",
    [
        replace(BOOSTED, max_rounds=1, max_depth=1, patience=None),
        RandomForest(n_trees=1, max_depth=1),
    ],
    ids=lambda learner: learner.kind,
)
def test_bin_edges_are_computed_without_collecting_sample(
    wide, collected_bytes, learner
):
    learner.fit(wide)
    assert sum(collected_bytes) < learner.quantile_rows * 40 * 8 / 50


@pytest.mark.parametrize("max_rows", [100, 5000])
def test_executor_sample_matches_driver_sample(spark, slope, max_rows):
    df = create_examples_df(spark, slope[0].x, slope[0].y, fold=np.arange(900) % 3)
    with examples.Examples(df, cache_rows=False) as dataset:
        executor_sample = dataset.summarise_sample(np.ndarray.tolist, max_rows, 1)
        assert sorted(executor_sample) == sorted(
            dataset.sample(max_rows, 1)[0].tolist()
        ) and len(executor_sample) == min(max_rows, 600)


def test_extra_trees_collect_thresholds_and_splits_but_not_ranges_or_counts(
    wide, collected_bytes, monkeypatch
):
    learner = ExtraTrees(n_trees=8, max_depth=4)
    threshold_bytes = 8 * 15 * 40 * 8
    model = learner.fit(wide)
    assert sum(collected_bytes) < 2 * threshold_bytes

    monkeypatch.setattr(examples, "FEW_ROWS", 9000)
    assert [tree.tobytes() for tree in model.trees(0, 8)] == [
        tree.tobytes() for tree in learner.fit(wide).trees(0, 8)
    ]
