import json

import numpy as np
import pytest

from foldcraft.models import (
    Average,
    BoostedTrees,
    ElasticNet,
    ExtraTrees,
    Logistic,
    RandomForest,
    Stack,
    SupportVectors,
    store,
)
from tests.support import predict_probabilities

FEATURE_NAMES = ["a", "b", "c", "d", "e"]
TWO_LEARNERS = {"one": Logistic(), "two": ExtraTrees(n_trees=2, max_depth=2)}


def train_and_save(spark, model_dir, learner, df):
    trained = store.TrainedModel(learner, learner.fit(df), FEATURE_NAMES)
    store.save_model(spark, str(model_dir), trained)
    return trained


@pytest.mark.parametrize(
    "learner",
    [
        Logistic("l1", 0.1, balanced=True),
        ElasticNet(),
        SupportVectors(n_landmarks=10),
        BoostedTrees(max_rounds=3, max_depth=2),
        ExtraTrees(n_trees=3, max_depth=3),
        RandomForest(n_trees=3, max_depth=3),
        Average(TWO_LEARNERS, {"two": 2.0}),
        Stack(TWO_LEARNERS, Logistic()),
    ],
    ids=lambda learner: learner.kind,
)
def test_save_load_round_trip_preserves_predictions(spark, slope, tmp_path, learner):
    trained = train_and_save(spark, tmp_path, learner, slope[0].df)
    loaded = store.load_model(spark, str(tmp_path), FEATURE_NAMES)
    assert loaded.learner == learner
    np.testing.assert_array_equal(
        predict_probabilities(loaded.model, slope[1].df),
        predict_probabilities(trained.model, slope[1].df),
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"dtype": "float32"}, "coefficient type"),
        ({"values": list("abcde")}, "coefficient type"),
        ({"shape": [1, 5]}, "coefficient shape"),
        ({"values": [0.5] * 4}, "coefficient shape"),
        ({"values": [0.5] * 4, "shape": [4]}, "does not fit 5 features"),
    ],
)
def test_load_rejects_corrupt_coefficients(spark, slope, tmp_path, damage, message):
    train_and_save(spark, tmp_path, Logistic(), slope[0].df)
    # The corruption is synthetic, injected for this test.
    model_json = json.loads((tmp_path / "model.json").read_text())
    model_json["state"]["coefficients"] |= damage
    store.files.write_json(spark, str(tmp_path / "model.json"), model_json)
    with pytest.raises(ValueError, match=message):
        store.load_model(spark, str(tmp_path))


def test_rejects_mismatched_features_and_settings(spark, slope, tmp_path):
    trained = train_and_save(spark, tmp_path, Logistic(), slope[0].df)
    with pytest.raises(ValueError, match="other features"):
        store.load_model(spark, str(tmp_path), FEATURE_NAMES[::-1])
    with pytest.raises(ValueError, match="fitted on: b, c, d, e"):
        trained.score_table(spark.range(1).selectExpr("1 AS a"))
    store.save_settings(spark, str(tmp_path), Logistic(c=5))
    with pytest.raises(ValueError, match="settings were changed"):
        store.load_model(spark, str(tmp_path))


def test_loading_stack_raises_when_member_settings_are_missing(spark, tmp_path):
    store.save_settings(spark, str(tmp_path), Stack(TWO_LEARNERS, Logistic()))
    assert store.load_results(spark, str(tmp_path)) is None
    (tmp_path / "parts" / "two" / "settings.json").unlink()
    with pytest.raises(FileNotFoundError, match="parts/two"):
        store.load_settings(spark, str(tmp_path))


def test_loads_manually_edited_settings(spark, tmp_path):
    store.save_settings(spark, str(tmp_path), Logistic(c=0.5))
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(settings_path.read_text().replace("0.5", "0.25"))
    assert store.load_settings(spark, str(tmp_path)) == Logistic(c=0.25)
