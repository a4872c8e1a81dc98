"""Test that learners that iterate over cached blocks do not also cache the source rows."""

import pytest

from foldcraft.models import Average, Logistic, RandomForest, Stack, examples
from foldcraft.plans import claims
from tests.support import predict_probabilities, read_raw_table, roc_auc


@pytest.fixture(autouse=True)
def no_cached_rows(monkeypatch):
    monkeypatch.setattr(
        examples,
        "cached",
        lambda df: pytest.fail("The rows were cached next to their blocks."),
    )


def test_stack_caches_only_blocks(slope):
    model = Stack({"linear": Logistic()}, Logistic()).fit(slope[0].df)
    assert roc_auc(slope[1].y, predict_probabilities(model, slope[1].df)) > 0.8


def test_out_of_fold_predictions_cache_only_blocks(spark, tiny_dir):
    oof_df = claims.out_of_fold_predictions(
        spark, tiny_dir, members={"forest": RandomForest(n_trees=2, max_depth=2)}
    )
    assert oof_df.filter("p BETWEEN 0 AND 1").count() == len(
        read_raw_table(tiny_dir, "claims_train")
    )


def test_average_caches_only_blocks(slope):
    model = Average({"linear": Logistic()}).fit(slope[0].df)
    assert roc_auc(slope[1].y, predict_probabilities(model, slope[1].df)) > 0.8
