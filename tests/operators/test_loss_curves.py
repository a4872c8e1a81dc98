import math
import random

import pytest

from foldcraft.operators import loss_curves
from tests.support import rows


def reference_early_stopping(curve, stale_limit):
    best_round = None
    best_loss = None
    rounds_without_improvement = 0
    for round_no, loss in curve:
        rounds_without_improvement += 1
        if (
            loss is not None
            and math.isfinite(loss)
            and (best_loss is None or loss < best_loss)
        ):
            best_round = round_no
            best_loss = loss
            rounds_without_improvement = 0
        if rounds_without_improvement == stale_limit:
            return best_round, best_loss, round_no
    return best_round, best_loss, None


@pytest.mark.parametrize(
    ("stretch_bits", "short"), [(0, False), (2, False), (16, False), (16, True)]
)
@pytest.mark.parametrize("stale_limit", [1, 4])
def test_early_stopping_matches_sequential_reference(
    spark, monkeypatch, stretch_bits, short, stale_limit
):
    monkeypatch.setattr(loss_curves, "STRETCH_BITS", stretch_bits)
    rng = random.Random(1)
    curves = [
        [
            (
                round_no,
                rng.choice(
                    [None, math.nan, *[float(rng.randrange(4) - round_no // 2)] * 8]
                ),
            )
            for round_no in sorted(rng.sample(range(60), rng.randint(1, 40)))
        ]
        for _ in range(150)
    ]
    records = [(run, *point) for run, curve in enumerate(curves) for point in curve]
    losses_df = spark.createDataFrame(records, "run int, round_no int, loss double")
    actual_df = loss_curves.apply_early_stopping(losses_df, ["run"], stale_limit, short)
    assert rows(actual_df) == [
        (run, *reference_early_stopping(curve, stale_limit), curve[-1][0])
        for run, curve in enumerate(curves)
    ]
