import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from foldcraft.models import store
from foldcraft.plans import accounts
from foldcraft.plans.accounts.task import TASK
from foldcraft.sources.project import Project
from foldcraft.sources.tables import ACCOUNT_FEATURES
from tests.support import (
    balanced_weights,
    fit_l2_logistic,
    to_sorted_pandas,
    read_raw_table,
    read_csv_folder,
    roc_auc,
    rows,
    sigmoid,
    read_train_and_test,
    z_scores,
)

FEATURES = list(ACCOUNT_FEATURES)


def scaled_accounts(input_dir):
    source = read_train_and_test(input_dir, "accounts").sort_values(
        "id", ignore_index=True
    )
    return source, z_scores(source, source[FEATURES])


def fit_reference_model(source, scaled):
    y = source.target[source.is_train].to_numpy(int)
    return fit_l2_logistic(
        scaled[source.is_train].to_numpy(), y, balanced_weights(y), c=0.1
    )


def test_principal_components_match_numpy_svd(spark, any_dir):
    _, scaled = scaled_accounts(any_dir)
    axes = np.linalg.svd(scaled, full_matrices=False).Vh[:5]
    axes *= np.sign(axes[np.arange(5), np.abs(axes).round(9).argmax(axis=1)])[:, None]
    actual = to_sorted_pandas(
        accounts.accounts_principal_components(spark, any_dir), "id"
    )
    np.testing.assert_allclose(actual.filter(like="pc"), scaled @ axes.T, atol=1e-8)


def test_mrmr_feature_selection_matches_pandas_reference(spark, any_dir):
    train = read_raw_table(any_dir, "accounts_train")
    remaining = [name for name in FEATURES if train[name].nunique() > 1]
    abs_corr = train[[*remaining, "target"]].corr().abs()
    selected = []
    steps = to_sorted_pandas(accounts.mrmr_feature_selection(spark, any_dir), "step")
    assert len(steps) == 15
    for step in steps.itertuples():
        redundancy = abs_corr.loc[remaining, selected].mean(axis=1).fillna(0)
        scores = abs_corr.target[remaining] - redundancy
        assert step.feature == scores.index[scores >= scores.max() - 1e-9][0]
        assert step.relevance == pytest.approx(abs_corr.target[step.feature])
        assert step.redundancy == pytest.approx(redundancy[step.feature])
        remaining.remove(step.feature)
        selected.append(step.feature)


def test_quantile_bins_approximate_deciles_with_exact_counts(spark, any_dir, tmp_path):
    source, _ = scaled_accounts(any_dir)
    edges = to_sorted_pandas(
        accounts.accounts_quantile_bins(spark, any_dir, str(tmp_path)), "feature", "k"
    )
    bins = pd.read_parquet(tmp_path / "sets" / "account_bins").sort_values("id")
    assert len(edges) == 9 * len(FEATURES)
    for name, group in edges.groupby("feature"):
        values, n = np.sort(source[name]), len(source)
        assert group.edge.is_monotonic_increasing and group.edge.isin(values).all()
        np.testing.assert_array_equal(
            group.n_up_to, values.searchsorted(group.edge, "right")
        )
        assert (values.searchsorted(group.edge) <= (group.k / 10 + 0.001) * n + 1).all()
        assert (group.n_up_to >= (group.k / 10 - 0.001) * n - 1).all()
        np.testing.assert_array_equal(
            bins[name], np.unique(group.edge).searchsorted(source[name])
        )


def test_stratified_folds_preserve_class_proportions(spark, any_dir):
    assignments = to_sorted_pandas(accounts.stratified_folds(spark, any_dir))
    counts = pd.crosstab(assignments.target, assignments.fold)
    assert list(counts) == [0, 1, 2]
    assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()


def test_loaded_coefficients_match_reference_model(spark, any_dir):
    source, scaled = scaled_accounts(any_dir)
    actual = to_sorted_pandas(accounts.logistic_coefficients(spark, any_dir), "feature")
    assert list(actual.feature) == [*scaled, "intercept"]
    np.testing.assert_allclose(
        actual.coef, fit_reference_model(source, scaled), atol=1e-8
    )
    np.testing.assert_allclose(actual.odds_ratio, np.exp(actual.coef))


def test_submission_predictions_match_reference_model(spark, any_dir, tmp_path):
    source, scaled = scaled_accounts(any_dir)
    *coefficients, intercept = fit_reference_model(source, scaled)
    expected = sigmoid(scaled[~source.is_train] @ coefficients + intercept)
    actual = to_sorted_pandas(
        accounts.accounts_submission(spark, any_dir, str(tmp_path)), "id"
    )
    submission = read_csv_folder(
        tmp_path / "submissions" / "submission_logistic.csv"
    ).sort_values("ID")
    np.testing.assert_allclose(actual.predicted_prob, expected, atol=1e-8)
    np.testing.assert_allclose(submission.PredictedProb, expected, atol=1e-8)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (accounts.accounts_logistic_validation, "logistic"),
        (accounts.accounts_boosted_validation, "boosted"),
    ],
)
def test_validation_saves_fold_and_holdout_metrics(
    spark, data_dir, tmp_path, job, name
):
    scored = to_sorted_pandas(job(spark, data_dir, str(tmp_path)))
    project = Project.at(spark, str(tmp_path))
    holdout = scored[scored.fold.isna()]
    assert (
        (holdout.target.value_counts() - 0.3 * scored.target.value_counts()).abs() < 1
    ).all()
    assert np.ptp(scored.fold.value_counts()) <= 1
    assert roc_auc(holdout.target, holdout.p) >= 0.72
    assert store.load_results(spark, project.model_path(name))[
        "roc_auc"
    ] == pytest.approx(roc_auc(holdout.target, holdout.p))

    report = project.read_report(f"{name}_folds")
    aucs = [roc_auc(fold.target, fold.p) for _, fold in scored.groupby("fold")]
    assert [fold["roc_auc"] for fold in report["folds"]] == pytest.approx(aucs)
    assert report["summary"]["roc_auc_spread"] == pytest.approx(2 * np.std(aucs))


def test_submission_uses_best_grid_search_candidate(spark, data_dir, tmp_path):
    trials = to_sorted_pandas(
        accounts.logistic_grid_search(spark, data_dir, str(tmp_path)), "mean_log_loss"
    )
    assert set(zip(trials.penalty, trials.c)) == {
        (penalty, c) for penalty in ("l1", "l2") for c in (0.01, 0.1, 1)
    }
    assert list(trials.chosen) == [True] + [False] * 5
    assert list(trials.at_edge) == [trials.c[0] != 0.1] + [False] * 5

    accounts.accounts_submission(spark, data_dir, str(tmp_path))
    saved_learner = store.load_model(
        spark, str(tmp_path / "models" / "logistic")
    ).learner
    assert (
        (saved_learner.penalty, saved_learner.c)
        == (trials.penalty[0], trials.c[0])
        != ("l2", 0.1)
    )


def test_feature_importance_matches_saved_tree_split_counts(spark, data_dir, tmp_path):
    ranking = to_sorted_pandas(
        accounts.feature_importance_ranking(spark, data_dir, str(tmp_path)), "place"
    )
    trees = (tmp_path / "reports" / "counted_trees.txt").read_text()
    assert {"f02", "f04"} <= set(ranking.feature[:10])
    counts = sorted((-trees.count(f"If ({name} "), name) for name in FEATURES)
    assert (
        list(zip(ranking.feature, ranking.n_splits))
        == [(name, -count) for count, name in counts if count][:50]
    )


def test_staged_run_is_idempotent(spark, tiny_dir, tmp_path):
    source, scaled = scaled_accounts(tiny_dir)
    n_train = source.is_train.sum()
    n_test = (~source.is_train).sum()
    n_features = scaled.shape[1]
    n_holdout = -(-3 * n_train // 10)
    outputs = []
    for _ in range(2):
        assert rows(accounts.accounts_staged_run(spark, tiny_dir, str(tmp_path))) == [
            ("evaluation_testing", n_holdout, n_features),
            ("evaluation_training", n_train - n_holdout, n_features),
            ("submission", n_test, 0),
            ("testing", n_test, n_features),
            ("training", n_train, n_features),
        ]
        holdout = (
            pd.read_parquet(tmp_path / "sets" / "evaluation_testing")
            .set_index("id")
            .sort_index()
        )
        submission = (
            read_csv_folder(tmp_path / "submissions" / "submission_logistic.csv")
            .set_index("ID")
            .sort_index()
        )
        outputs.append((holdout, submission))
    for first, second in zip(*outputs, strict=True):
        pd.testing.assert_frame_equal(first, second, check_exact=True)


def test_model_stage_rejects_partially_written_dataset(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="project folder is required"):
        TASK.run(spark, ["data"], None, tiny_dir)
    TASK.run(spark, ["data"], str(tmp_path), tiny_dir)
    (tmp_path / "sets" / "evaluation_testing" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="evaluation_testing"):
        TASK.run(spark, ["model"], str(tmp_path))


def test_resume_skips_data_stage_only_if_completed(spark, tiny_dir, tmp_path):
    project_dir = str(tmp_path / "project")
    missing_dir = str(tmp_path / "nowhere")
    TASK.run(spark, ["data"], project_dir, tiny_dir)
    TASK.run(spark, ["data"], project_dir, missing_dir, resume=True)
    for resume in (False, True):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            TASK.run(spark, ["data"], project_dir, missing_dir, resume=resume)
    with pytest.raises(FileNotFoundError, match="did not run to its end"):
        TASK.run(spark, ["model"], project_dir)
