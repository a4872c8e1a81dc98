"""Test that each pass over a large table collects one aggregate to the driver, regardless of task count."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from foldcraft.models import BoostedTrees, ExtraTrees, Logistic, Stack, examples
from tests.support import create_examples_df, predict_probabilities

STUMPS = BoostedTrees(max_rounds=2, rate=0.5, max_depth=1, column_share=1.0)


@pytest.fixture
def several_blocks(spark, slope, monkeypatch):
    monkeypatch.setattr(examples, "FEW_ROWS", 1000)
    monkeypatch.setattr(examples, "_BINNED_ROWS_PER_TASK", 1000)
    return create_examples_df(
        spark, np.tile(slope[0].x, (10, 1)), np.tile(slope[0].y, 10)
    )


@pytest.fixture
def n_collected(monkeypatch):
    counts, original_collect = [], RDD.collect

    def collect_spy(rdd):
        counts.append(len(result := original_collect(rdd)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return counts


def test_boosting_collects_one_histogram_per_pass(several_blocks, slope, n_collected):
    model = STUMPS.fit(several_blocks)
    assert n_collected == [1, 1, 1]
    single_task_model = replace(STUMPS, max_fit_rows=9000).fit(several_blocks)
    np.testing.assert_allclose(
        predict_probabilities(model, slope[1].df),
        predict_probabilities(single_task_model, slope[1].df),
    )


def test_extra_trees_stack_collects_one_aggregate_per_pass(several_blocks, n_collected):
    learner = ExtraTrees(n_trees=2, max_depth=1)
    Stack({"extra": learner}, learner, n_folds=2).fit(several_blocks)
    assert set(n_collected) == {1}


def test_boosted_trees_stack_collects_one_aggregate_per_pass(
    several_blocks, n_collected
):
    Stack({"boosted": STUMPS}, STUMPS, n_folds=2).fit(several_blocks)
    assert set(n_collected) == {1}


def test_logistic_stack_collects_one_aggregate_per_pass(several_blocks, n_collected):
    Stack({"linear": Logistic()}, Logistic(), n_folds=2).fit(several_blocks)
    assert set(n_collected) == {1}
