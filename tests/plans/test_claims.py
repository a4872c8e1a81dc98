import json

import numpy as np
import pandas as pd
import pytest

from foldcraft.models import store
from foldcraft.operators import lookup
from foldcraft.plans import claims, modelling
from foldcraft.plans.claims.raw import ACTIVE_NUMERIC_COLUMNS, ACTIVE_STRING_COLUMNS
from foldcraft.sources.project import Project
from foldcraft.sources.tables import CLAIM_NUMERIC_COLUMNS, CLAIM_STRING_COLUMNS
from tests.support import (
    affine_fit,
    assert_logistic_optimum,
    assert_same_table,
    fit_l2_logistic,
    to_sorted_pandas,
    reference_linear_groups,
    logit,
    read_raw_table,
    read_csv_folder,
    roc_auc,
    sigmoid,
    read_train_and_test,
    z_scores,
)

BASE_COLUMNS = ["p_linear", "p_boosted", "p_extra", "p_forest"]

# Expected hyperparameters for each model, or for the combiner of each stacked ensemble.
FIXED_SETTINGS = {
    "logistic": {"penalty": "l1", "c": 0.1, "balanced": False},
    "elastic_net": {"strength": 0.001, "l1_share": 0.1, "balanced": False},
    "kernel": {"kernel": "radial", "cost": 0.0001, "balanced": False},
    "boosted": {
        "row_share": 0.96,
        "column_share": 0.45,
        "n_folds": 3,
        "patience": 10,
        "max_fit_rows": None,
    },
    "extra_trees": {"n_candidates": 50, "min_leaf_rows": 2, "max_fit_rows": None},
    "forest": {"n_candidates": 50, "min_leaf_rows": 2},
    "average": {"weights": {}},
    "logistic_stack": {"penalty": "l1", "c": 0.1, "balanced": False},
    "extra_trees_stack": {"n_trees": 1000, "max_depth": 35, "min_leaf_rows": 2},
    "boosted_stack": {
        "max_depth": 9,
        "rate": 0.01,
        "max_rounds": 1500,
        "n_folds": 3,
        "patience": 10,
    },
}


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    project = Project.at(spark, str(tmp_path_factory.mktemp("claims")))
    claims.claims_data_set(spark, data_dir, project.root)
    return project


@pytest.fixture
def project(built, monkeypatch):
    """Return a project whose saved datasets are reused by the model jobs, to avoid rebuilding them for every test."""
    datasets = built.load(modelling.TRAINING), built.load(modelling.TESTING)
    monkeypatch.setattr(claims.models, "build_sets", lambda *_: datasets)
    return built


def test_dataset_matches_pandas_reference(spark, any_dir, tmp_path):
    source = read_train_and_test(any_dir, "claims")
    actual = source[["is_train", "id"]].merge(
        to_sorted_pandas(claims.claims_data_set(spark, any_dir, str(tmp_path))),
        how="left",
    )
    numeric_features = source[list(ACTIVE_NUMERIC_COLUMNS)]
    expected = {
        "codes": source[list(ACTIVE_STRING_COLUMNS)].apply(
            lambda column: pd.factorize(column)[0]
        ),
        "numbers": z_scores(numeric_features, numeric_features)
        .reindex(columns=numeric_features.columns)
        .fillna(-999),
        "v22_chars": pd.DataFrame(
            [map(ord, (code or "").rjust(4, "@")[:4]) for code in source.v22],
            columns=claims.features.CHARACTER_COLUMNS,
        ),
    }
    np.testing.assert_array_equal(actual.target, source.target)
    for family, values in expected.items():
        np.testing.assert_allclose(np.stack(actual[family]), values, atol=1e-9)

    features = pd.concat(expected.values(), axis=1)
    groups = [
        group["members"]
        for group in json.loads(
            (tmp_path / "reports" / "linear_groups.json").read_text()
        )
    ]
    assert len(groups) == 15 and max(map(len, groups)) <= 5
    assert len(set().union(*groups)) == sum(map(len, groups))
    for members, fitted_values in zip(
        groups, np.stack(actual.group_fits).T, strict=True
    ):
        x = features[members].to_numpy(float)
        weights = np.linalg.lstsq(x[source.is_train], source.target[source.is_train])[0]
        np.testing.assert_allclose(fitted_values, x @ weights, atol=1e-7)

    project = Project.at(spark, str(tmp_path))
    assert project.read_report("range_before_filling")["highest"] == pytest.approx(
        expected["numbers"].max().max()
    )
    assert project.read_report("sets")["testing"] == {
        "rows": (~source.is_train).sum(),
        "columns": 120,
    }


def test_dataset_is_unchanged_when_lookup_exceeds_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    expected = claims.claims_data_set(spark, awkward_dir).toArrow()
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 3)
    assert_same_table(claims.claims_data_set(spark, awkward_dir).toArrow(), expected)


def test_build_sets_adds_requested_indicator_columns(spark, tiny_dir, tmp_path):
    _, test_df = claims.data_set.build_sets(
        Project.at(spark, str(tmp_path)), tiny_dir, indicators_of=["v24"]
    )
    source = read_train_and_test(tiny_dir, "claims")
    actual = to_sorted_pandas(test_df, "id").filter(regex="^v24_")
    dummies = pd.get_dummies(source[["v24"]], drop_first=source.v24.notna().all())[
        ~source.is_train
    ]
    assert list(actual) == list(dummies) != []
    np.testing.assert_array_equal(actual, 2 * dummies - 1)


def test_least_squares_matches_numpy(spark, any_dir):
    train = read_raw_table(any_dir, "claims_train")
    expected = np.linalg.lstsq(
        train[list(ACTIVE_NUMERIC_COLUMNS)].fillna(-999), train.target
    )[0]
    actual = dict(claims.least_squares_fit(spark, any_dir).collect())
    np.testing.assert_allclose(
        [actual[name] for name in ACTIVE_NUMERIC_COLUMNS], expected, atol=1e-10
    )


def test_linear_groups_match_sequential_reference(spark, data_dir, tmp_path):
    train = read_raw_table(data_dir, "claims_train")
    expected = reference_linear_groups(
        train[list(ACTIVE_NUMERIC_COLUMNS)].fillna(-999), train.target, 15, 5
    )
    actual = to_sorted_pandas(
        claims.claims_linear_groups(spark, data_dir, str(tmp_path)), "group_no"
    )
    assert list(actual.feature_name) == [
        "_".join(sorted(members)) for members, _ in expected
    ]
    assert list(actual.loss) == pytest.approx([loss for _, loss in expected], rel=1e-9)
    fitted_values = pd.read_parquet(tmp_path / "sets" / "linear_group_fits")
    assert (len(fitted_values), list(fitted_values)) == (
        len(train),
        ["id", *actual.feature_name],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    source = read_train_and_test(any_dir, "claims")
    actual = {
        name: counts
        for name, *counts in claims.approx_level_counts(spark, any_dir).collect()
    }
    assert actual == {
        name: [source[name].count(), pytest.approx(source[name].nunique(), rel=0.05)]
        for name in CLAIM_STRING_COLUMNS
    }


def test_missing_value_check_writes_claims_only_when_complete(
    spark, tiny_dir, tmp_path, caplog
):
    project_dir = tmp_path / "project"
    claims.missing_value_gate(spark, tiny_dir, str(project_dir))
    assert "v1, v2" in caplog.text
    assert not project_dir.exists()

    fill_values = dict.fromkeys(CLAIM_NUMERIC_COLUMNS, 0.0) | dict.fromkeys(
        CLAIM_STRING_COLUMNS, ""
    )
    for name in ("claims_train", "claims_test"):
        read_raw_table(tiny_dir, name).fillna(fill_values).to_parquet(
            tmp_path / f"{name}.parquet"
        )
    assert (
        claims.missing_value_gate(spark, str(tmp_path), str(project_dir))
        .where("blocks")
        .isEmpty()
    )
    assert len(pd.read_parquet(project_dir / "sets" / "complete_claims")) == len(
        read_train_and_test(tiny_dir, "claims")
    )


def test_constant_columns_are_dropped_from_saved_claims(spark, awkward_dir, tmp_path):
    claims.constant_columns(spark, awkward_dir, str(tmp_path))
    saved = pd.read_parquet(tmp_path / "sets" / "varying_claims")
    assert set(read_train_and_test(awkward_dir, "claims")) - set(saved) == {
        "v1",
        "v3",
        "v4",
        "v5",
        "v24",
    }


def test_holdout_split_saves_both_splits_with_all_rows_and_columns(
    spark, any_dir, tmp_path
):
    assignments = to_sorted_pandas(
        claims.claims_holdout_split(spark, any_dir, str(tmp_path))
    )
    by_class = assignments.groupby("target").held_out
    assert ((by_class.sum() - 0.33 * by_class.size()).abs() < 1).all()
    for name, mask in [
        ("raw_evaluation_training", ~assignments.held_out),
        ("raw_evaluation_testing", assignments.held_out),
    ]:
        saved = pd.read_parquet(tmp_path / "sets" / name)
        assert sorted(saved.id) == sorted(assignments.id[mask])
        assert list(saved) == list(read_raw_table(any_dir, "claims_train"))


@pytest.mark.parametrize(
    ("job", "name", "least_auc"),
    [
        (claims.claims_logistic_model, "logistic", 0.65),
        (claims.claims_elastic_net_model, "elastic_net", 0.65),
        (claims.claims_kernel_model, "kernel", 0.55),
        (claims.claims_boosted_model, "boosted", 0.65),
        (claims.claims_extra_trees_model, "extra_trees", 0.65),
        (claims.claims_forest_model, "forest", 0.65),
        (claims.claims_average_ensemble, "average", 0.65),
        (claims.claims_logistic_stack, "logistic_stack", 0.65),
        (claims.claims_extra_trees_stack, "extra_trees_stack", 0.6),
        (claims.claims_boosted_stack, "boosted_stack", 0.6),
    ],
)
def test_models_meet_min_holdout_auc_and_are_saved_with_metrics(
    spark, data_dir, project, job, name, least_auc
):
    scored = to_sorted_pandas(job(spark, data_dir, project.root), "id")
    assert list(scored.id) == sorted(read_raw_table(data_dir, "claims_train").id)
    assert scored.notna().all().all() and scored.p.between(0, 1).all()
    holdout = scored[scored.held_out]
    assert roc_auc(holdout.target, holdout.p) >= least_auc

    metrics = store.load_results(spark, project.model_path(name))
    assert metrics["roc_auc"] == pytest.approx(roc_auc(holdout.target, holdout.p))
    assert metrics["acc_0s"] == pytest.approx(
        (holdout.p[holdout.target == 0] <= 0.5).mean()
    )
    loaded = store.load_model(spark, project.model_path(name))
    assert (
        FIXED_SETTINGS[name].items()
        <= loaded.learner.parts().get("combiner", loaded.learner).parameters().items()
    )
    if name.startswith("boosted"):
        assert loaded.model.parts().get("combiner", loaded.model).choice.stopped_early
    if name == "kernel":
        assert loaded.model.converged
    rescored_df = loaded.score_table(project.load(modelling.TRAINING))
    np.testing.assert_allclose(
        to_sorted_pandas(rescored_df, "id").p, scored.p, atol=1e-12
    )
    if name == "average":
        np.testing.assert_allclose(scored.p, scored[BASE_COLUMNS].mean(axis=1))
    if name == "logistic_stack":
        assert affine_fit(scored[BASE_COLUMNS], logit(scored.p))[1] < 1e-9


@pytest.mark.parametrize("name", ["logistic", "elastic_net"])
def test_logistic_models_reach_optimum_on_imputed_features(project, name):
    train_df = project.load(modelling.TRAINING)
    trained = modelling.train(claims.settings.QUICK_MODELS[name], train_df)
    train_pdf = to_sorted_pandas(train_df)
    penalties = {
        "logistic": (10, 0),
        "elastic_net": (0.0001 * len(train_pdf), 0.0009 * len(train_pdf)),
    }[name]
    x = train_pdf[trained.feature_names].to_numpy(float)
    y = train_pdf.target.to_numpy()
    assert_logistic_optimum(trained.model, x, y, 1, *penalties)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (claims.claims_submission, "elastic_net"),
        (claims.claims_stack_submission, "logistic_stack"),
    ],
)
def test_submissions_are_plausible_and_reproducible(
    spark, data_dir, tmp_path, job, name
):
    first, second = (
        to_sorted_pandas(job(spark, data_dir, str(tmp_path)), "id") for _ in range(2)
    )
    pd.testing.assert_frame_equal(first, second, rtol=1e-9)
    test = read_raw_table(data_dir, "claims_test").sort_values("id", ignore_index=True)
    assert first.predicted_prob.mean() == pytest.approx(
        read_raw_table(data_dir, "claims_train").target.mean(), abs=0.05
    )
    assert first.predicted_prob.corr(test.v50) > 0.3
    submission = read_csv_folder(
        tmp_path / "submissions" / f"submission_{name}.csv"
    ).sort_values("ID")
    assert (list(submission), list(submission.ID)) == (
        ["ID", "PredictedProb"],
        list(test.id),
    )
    np.testing.assert_allclose(submission.PredictedProb, second.predicted_prob)


def test_tree_stack_submissions_are_plausible_and_reproducible(
    spark, data_dir, project
):
    first = to_sorted_pandas(
        claims.claims_tree_stack_submissions(spark, data_dir, project.root), "id"
    )
    test = read_raw_table(data_dir, "claims_test").sort_values("id", ignore_index=True)
    for combiner, name in (
        ("extra", "extra_trees_stack"),
        ("boosted", "boosted_stack"),
    ):
        predictions = first[first.combiner == combiner].reset_index()
        assert predictions.predicted_prob.mean() == pytest.approx(
            read_raw_table(data_dir, "claims_train").target.mean(), abs=0.05
        )
        assert predictions.predicted_prob.corr(test.v50) > 0.3
        submission = read_csv_folder(project.submission_path(name)).sort_values("ID")
        assert (list(submission), list(submission.ID)) == (
            ["ID", "PredictedProb"],
            list(test.id),
        )
        np.testing.assert_allclose(submission.PredictedProb, predictions.predicted_prob)
    second = to_sorted_pandas(
        claims.claims_tree_stack_submissions(spark, data_dir, project.root),
        "combiner",
        "id",
    )
    pd.testing.assert_frame_equal(
        second, first.sort_values(["combiner", "id"], ignore_index=True), rtol=1e-9
    )


@pytest.mark.parametrize("has_nulls", [True, False])
def test_wide_code_model_matches_dense_reference(
    spark, awkward_dir, tmp_path, has_nulls
):
    for name in ("claims_train", "claims_test"):
        read_raw_table(awkward_dir, name).fillna(
            {} if has_nulls else {"v22": "ZZ"}
        ).to_parquet(tmp_path / f"{name}.parquet")
    source = read_train_and_test(str(tmp_path), "claims")
    assert source.v22.isna().any() == has_nulls
    x = pd.get_dummies(source.v22, drop_first=not has_nulls).to_numpy(float)
    *coefficients, intercept = fit_l2_logistic(
        x[source.is_train], source.target[source.is_train].to_numpy(), 1, 0.1
    )
    actual = to_sorted_pandas(
        claims.claims_wide_code_model(spark, str(tmp_path), str(tmp_path / "project")),
        "id",
    )
    np.testing.assert_allclose(
        actual.predicted_prob,
        sigmoid(x[~source.is_train] @ coefficients + intercept),
        atol=1e-9,
    )
    assert (
        len(
            pd.read_parquet(
                tmp_path / "project" / "models" / "wide_code" / "coefficients"
            )
        )
        == x.shape[1]
    )


def test_kernel_grid_search_evaluates_all_candidates(spark, data_dir, project, caplog):
    trials = to_sorted_pandas(
        claims.kernel_grid_search(spark, data_dir, project.root), "mean_log_loss"
    )
    assert (
        len(trials.drop_duplicates(["kernel", "cost", "gamma"])) == len(trials) == 144
    )
    assert (
        set(trials.kernel) == {"linear", "poly", "rbf", "sigmoid"}
        and np.isfinite(trials.mean_log_loss).all()
    )
    assert (
        trials[trials.kernel == "linear"].groupby("cost").mean_log_loss.nunique() == 1
    ).all()
    base_rate = read_raw_table(data_dir, "claims_train").target.mean()
    baseline_log_loss = -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(
        1 - base_rate
    )
    assert 0.6 < trials.mean_log_loss[trials.chosen].item() / baseline_log_loss < 0.95
    assert trials.mean_log_loss[trials.chosen].item() == trials.mean_log_loss[0]
    assert "did not reach" not in caplog.text


def test_out_of_fold_auc_shows_signal_without_leakage(spark, data_dir, project):
    scored = to_sorted_pandas(
        claims.out_of_fold_predictions(spark, data_dir, project.root)
    )
    assert len(scored) == 4 * len(read_raw_table(data_dir, "claims_train"))
    assert (scored.groupby("id").fold.nunique() == 1).all()
    for _, group in scored.groupby("model"):
        assert 0.62 < roc_auc(group.target, group.p) < 0.9


@pytest.mark.parametrize(
    ("job", "name", "n_varied"),
    [
        (claims.boosted_grid_search, "boosted", 6),
        (claims.elastic_net_grid_search, "elastic_net", 2),
    ],
)
def test_grid_search_saves_candidate_with_lowest_loss(
    spark, data_dir, project, job, name, n_varied
):
    trials = to_sorted_pandas(job(spark, data_dir, project.root), "mean_log_loss")
    param_grid = trials.iloc[:, :n_varied]
    assert (param_grid.nunique() > 1).all()
    assert (
        len(trials) == len(param_grid.drop_duplicates()) == param_grid.nunique().prod()
    )
    assert name != "boosted" or trials.stopped_early.all()
    assert trials.chosen.sum() == 1
    assert (
        trials.mean_log_loss[trials.chosen].item() == trials.mean_log_loss.min() < 0.52
    )
    saved_params = store.load_model(
        spark, project.model_path(name)
    ).learner.parameters()
    assert {key: saved_params[key] for key in param_grid} == param_grid[
        trials.chosen
    ].iloc[0].to_dict()
