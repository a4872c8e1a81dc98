from dataclasses import replace

import numpy as np
import pytest

from foldcraft.models import Logistic, Stack
from foldcraft.models.ensembles import fit_each
from tests.support import predict_probabilities

STACK = Stack({"linear": Logistic()}, Logistic(), n_folds=2)


@pytest.mark.parametrize(
    ("change", "n_fits"), [({"combiner": Logistic(c=0.01)}, 1), ({"seed": 2}, 2)]
)
def test_stacks_reuse_base_models_when_only_combiners_differ(
    slope, monkeypatch, change, n_fits
):
    (train, test), modified_stack, calls, original_cross_fit = (
        slope,
        replace(STACK, **change),
        [],
        Logistic.cross_fit,
    )
    expected = predict_probabilities(modified_stack.fit(train.df), test.df)
    monkeypatch.setattr(
        Logistic,
        "cross_fit",
        lambda *args: calls.append(1) or original_cross_fit(*args),
    )
    _, model = fit_each(train.df, [STACK, modified_stack])
    assert len(calls) == n_fits
    np.testing.assert_array_equal(predict_probabilities(model, test.df), expected)
