import numpy as np
import pytest

from foldcraft.models import Average, ExtraTrees, Logistic, Stack
from foldcraft.models.base import score_out_of_fold
from foldcraft.models.examples import Examples
from tests.support import (
    affine_fit,
    create_examples_df,
    to_sorted_pandas,
    logit,
    roc_auc,
)

MEMBERS = {
    "sound": Logistic(),
    "memoriser": ExtraTrees(n_trees=1, max_depth=25, min_leaf_rows=1),
}


def test_average_applies_member_weights(slope):
    model = Average({"a": Logistic(c=1), "b": Logistic(c=0.001)}, weights={"a": 3}).fit(
        slope[0].df
    )
    scored = to_sorted_pandas(model.score(slope[1].df))
    np.testing.assert_allclose(scored.p, (3 * scored.p_a + scored.p_b) / 4)


@pytest.mark.parametrize(
    "weights", [{"unknown": 1}, {"sound": -1}, {"sound": 0, "memoriser": 0}]
)
def test_average_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights must"):
        Average(MEMBERS, weights)


def test_out_of_fold_scores_have_no_label_leakage(spark, slope):
    x, rng = slope[0].x, np.random.default_rng(0)
    random_labels = rng.integers(2, size=len(x))
    with Examples(
        create_examples_df(spark, x, random_labels, fold=np.arange(len(x)) % 3)
    ) as examples:
        scored = to_sorted_pandas(score_out_of_fold(examples, MEMBERS), "id")
    assert list(scored.id) == list(range(len(x)))
    assert roc_auc(random_labels, scored.memoriser) == pytest.approx(0.5, abs=0.06)


@pytest.mark.parametrize(
    ("in_sample", "favourite"), [(False, "sound"), (True, "memoriser")]
)
def test_only_in_sample_stacking_favours_overfitted_member(slope, in_sample, favourite):
    model = Stack(MEMBERS, Logistic("l1", c=0.1), in_sample=in_sample).fit(slope[0].df)
    assert list(MEMBERS)[np.argmax(model.combiner.coefficients)] == favourite

    scored = to_sorted_pandas(model.score(slope[1].df), "id")
    assert affine_fit(scored[["p_sound", "p_memoriser"]], logit(scored.p))[1] < 1e-9
    np.testing.assert_array_equal(np.stack(scored.features), slope[1].x)
