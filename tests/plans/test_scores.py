import numpy as np
import pytest

from foldcraft.models.logistic import LogisticModel
from foldcraft.plans import scores
from foldcraft.sources.project import Project
from tests.support import (
    assert_logistic_optimum,
    to_sorted_pandas,
    read_raw_table,
    roc_auc,
    sigmoid,
)


def test_approx_roc_auc_is_within_tolerance(spark, any_dir):
    labelled = (
        read_raw_table(any_dir, "claim_scores")
        .dropna(subset="p")
        .drop_duplicates()
        .merge(read_raw_table(any_dir, "claims_train"))
    )
    expected = {
        model: [
            len(group),
            group.target.sum(),
            (
                pytest.approx(roc_auc(group.target, group.p), abs=0.005)
                if group.target.nunique() > 1
                else None
            ),
        ]
        for model, group in labelled.groupby("model")
    }
    assert {
        model: metrics
        for model, *metrics in scores.approx_roc_auc(spark, any_dir).collect()
    } == expected


def test_external_score_combiner_reaches_optimum(spark, any_dir, tmp_path):
    actual = to_sorted_pandas(
        scores.outside_scores_stack(spark, any_dir, str(tmp_path)), "id"
    )
    weights = Project.at(spark, str(tmp_path)).read_report("combiner_coefficients")
    intercept = weights.pop("intercept")
    model = LogisticModel(np.array(list(weights.values())), intercept)

    complete_rows = to_sorted_pandas(
        scores.combiner_features(spark, any_dir), "id"
    ).dropna(subset=list(weights))
    train = complete_rows[complete_rows.target.notna()]
    test = complete_rows[complete_rows.target.isna()]
    assert_logistic_optimum(
        model, train[list(weights)].to_numpy(), train.target.to_numpy(), 1, l1=10, l2=0
    )
    assert list(actual.id) == list(test.id)
    np.testing.assert_allclose(
        actual.p, sigmoid(test[list(weights)] @ model.coefficients + intercept)
    )
