from dataclasses import replace

import numpy as np
import pytest

from foldcraft.models import (
    BoostedTrees,
    ExtraTrees,
    RandomForest,
    averaged_trees,
    boosting,
    extra_trees,
    forest,
    nodes,
)
from foldcraft.models.examples import Examples
from foldcraft.models.patience import EarlyStopping
from foldcraft.operators import blocks
from foldcraft.plans.claims.settings import FULL_MODELS
from tests.support import (
    create_examples_df,
    logit,
    predict_probabilities,
    roc_auc,
    sigmoid,
)

BOOSTED = BoostedTrees(max_rounds=12, rate=0.3, max_depth=3, column_share=1.0)
EXTRA = ExtraTrees(n_trees=12, max_depth=8, n_candidates=3)
FOREST = RandomForest(n_trees=12, max_depth=30, n_candidates=3)


@pytest.mark.parametrize(
    "learner", [BOOSTED, EXTRA, FOREST], ids=lambda learner: learner.kind
)
def test_trees_learn_ring_boundary_regardless_of_partitioning(ring, learner):
    train, test = ring
    p = predict_probabilities(learner.fit(train.df), test.df)
    assert roc_auc(test.y, p) > 0.9
    np.testing.assert_allclose(
        predict_probabilities(learner.fit(train.df.repartition(13)), test.df),
        p,
        atol=1e-12,
    )


@pytest.mark.parametrize("name", ["boosted", "extra_trees", "forest"])
def test_full_size_learners_learn_ring_boundary_without_reaching_cap(
    ring, caplog, name
):
    train, test = ring
    model = replace(FULL_MODELS[name], max_fit_rows=len(train.y)).fit(train.df)
    assert (
        roc_auc(test.y, predict_probabilities(model, test.df)) > 0.93
        and "reached its cap" not in caplog.text
    )


@pytest.mark.parametrize("order", ["C", "F"])
@pytest.mark.parametrize("depth", [6, 90])
def test_leaf_prediction_handles_any_depth_and_memory_order(order, depth):
    tree = nodes.make_leaves([0.0])
    for level in range(depth):
        tree = nodes.split_leaves(
            tree, np.array([len(tree) - 1]), [1], [level], [level, level + 1]
        )
    x = np.array(np.random.default_rng(0).uniform(-1, 100, (500, 3)), order=order)
    expected = np.ceil(x[:, 1]).clip(0, depth)
    np.testing.assert_array_equal(
        tree["value"][nodes.predict_leaves(tree, x)], expected
    )
    np.testing.assert_array_equal(nodes.summed_values([tree, tree], x), 2 * expected)


def test_early_stopping_ignores_losses_after_stopping():
    early_stopping = EarlyStopping(stale_limit=2)
    assert [early_stopping.see(loss) for loss in (5, 5, 4, float("nan"), 4, 1)] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    assert (
        early_stopping.stopped,
        early_stopping.n_seen,
        early_stopping.best_step,
        early_stopping.best_loss,
    ) == (True, 5, 3, 4)


def test_boosting_stops_early_and_refits_with_best_round_count(slope, monkeypatch):
    learner = BoostedTrees(
        max_rounds=30, rate=0.6, max_depth=3, min_leaf_weight=1, patience=3
    )
    monkeypatch.setattr(boosting, "ROUNDS_PER_CACHE", 3)
    model = learner.fit(slope[0].df)
    loss_curve = np.mean(model.choice.fold_losses, axis=0)
    assert (
        len(model.trees)
        == model.choice.n_rounds
        == np.argmin(loss_curve) + 1
        == len(loss_curve) - 3
    )
    assert 0.3 < model.choice.mean_loss < 0.6 and model.choice.stopped_early

    single_task_model = replace(learner, max_fit_rows=900).fit(slope[0].df)
    np.testing.assert_allclose(
        single_task_model.choice.fold_losses, model.choice.fold_losses
    )
    np.testing.assert_allclose(
        predict_probabilities(single_task_model, slope[1].df),
        predict_probabilities(model, slope[1].df),
    )


def test_boosting_bins_each_row_once_across_rounds(spark, slope, monkeypatch):
    n_binned = spark.sparkContext.accumulator(0)
    original_binned = boosting._binned

    def bin_and_count_rows(seed, edges, features, targets, folds):
        n_binned.add(len(features))
        return original_binned(seed, edges, features, targets, folds)

    monkeypatch.setattr(boosting, "_binned", bin_and_count_rows)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CACHE", 1)
    model = replace(BOOSTED, max_rounds=3, max_depth=1, patience=None).fit(slope[0].df)
    assert len(model.trees) == 3 and n_binned.value == len(slope[0].y)


def test_binned_blocks_are_merged_up_to_cell_limit(slope, monkeypatch):
    monkeypatch.setattr(blocks, "CELLS_PER_JOINED_BLOCK", 400 * 7)
    with Examples(slope[0].df, block_rows=50) as examples, examples.binned(
        lambda x, y, folds: len(x)
    ) as merged_blocks:
        (sizes,) = merged_blocks.summarise(lambda size: ([size],))
    assert sum(sizes) == 900 and len(sizes) == 3 and max(sizes) <= 400


def test_boosted_stumps_match_exhaustive_threshold_search(spark, slope):
    x = np.tile(slope[0].x.clip(-1.4, 1.4).round(), (6, 1))
    y = np.tile(slope[0].y, 6)
    df = create_examples_df(spark, x, y)
    model = replace(
        BOOSTED, max_rounds=4, max_depth=1, row_share=1.0, patience=None
    ).fit(df)
    log_odds = np.full(len(y), logit((y.sum() + 0.5) / (len(y) + 1)))
    for _ in range(4):
        p = sigmoid(log_odds)
        split_masks = np.array(
            [
                [column <= threshold, column > threshold]
                for column in x.T
                for threshold in (-1, 0)
            ]
        )
        gradients = split_masks @ (p - y)
        hessians = split_masks @ (p * (1 - p)) + 1
        best_split = (gradients**2 / hessians).sum(axis=1).argmax()
        log_odds -= 0.3 * (gradients / hessians)[best_split] @ split_masks[best_split]
    np.testing.assert_allclose(predict_probabilities(model, df), sigmoid(log_odds))


@pytest.mark.parametrize(("max_rounds", "stops_early"), [(2, False), (30, True)])
def test_cross_fitted_trees_match_direct_fits_with_selected_round_count(
    spark, slope, max_rounds, stops_early
):
    train, test = slope
    learner = replace(
        BOOSTED, max_rounds=max_rounds, rate=0.6, min_leaf_weight=1, patience=3
    )
    with Examples(
        create_examples_df(spark, train.x, train.y, fold=np.arange(len(train.y)) % 2)
    ) as examples:
        models = learner.cross_fit(examples)
        n_rounds = models[None].choice.n_rounds
        assert (
            (n_rounds < max_rounds) == stops_early == models[None].choice.stopped_early
        )
        for held_out_fold in (None, 1):
            reference = replace(learner, max_rounds=n_rounds, patience=None)
            reference = boosting.fit_boosted_models(
                examples, [reference], [held_out_fold]
            )[0][held_out_fold]
            np.testing.assert_allclose(
                predict_probabilities(models[held_out_fold], test.df),
                predict_probabilities(reference, test.df),
            )


def test_balanced_boosting_increases_minority_class_probability(slope):
    unweighted = replace(BOOSTED, patience=None)
    balanced = replace(unweighted, balanced=True)
    means = [
        predict_probabilities(learner.fit(slope[0].df), slope[1].df).mean()
        for learner in (unweighted, balanced)
    ]
    assert means[0] == pytest.approx(slope[1].y.mean(), abs=0.04)
    assert means[1] > means[0] + 0.04


def test_splits_are_counted_by_feature_name(slope):
    model = replace(BOOSTED, max_rounds=4, max_depth=2, patience=None).fit(slope[0].df)
    counts = model.split_counts("abcde")
    assert counts.total() == (sum(map(len, model.trees)) - 4) / 2
    assert counts.most_common(1)[0][0] == "a"
    assert model.describe("abcde").count("If (b <= ") == counts["b"] > 0


def test_extra_trees_node_values_equal_mean_label_of_their_training_rows(spark, ring):
    x = np.tile(ring[0].x.round(1), (5, 1))
    y = np.tile(ring[0].y, 5)
    folds = np.arange(len(x)) % 7
    with Examples(create_examples_df(spark, x, y, fold=folds)) as examples:
        model = ExtraTrees(
            n_trees=3, max_depth=4, n_candidates=3, min_leaf_rows=40
        ).fit_without(examples, 2)

    def check_and_predict_subtree(tree, node_index, node_mask, depth):
        node = tree[node_index]
        train_mask = node_mask & (folds != 2)
        assert node["value"] == y[train_mask].mean()
        assert train_mask.sum() >= 40 and depth <= 4
        if node["left"] == node_index:
            return node_mask * y[train_mask].mean()
        branches = enumerate(
            [is_left := x[:, node["feature"]] <= node["threshold"], ~is_left]
        )
        return sum(
            check_and_predict_subtree(
                tree, node["left"] + k, node_mask & branch_mask, depth + 1
            )
            for k, branch_mask in branches
        )

    trees = model.trees(0, 3)
    expected = np.mean(
        [
            check_and_predict_subtree(tree, 0, np.full(len(x), True), 0)
            for tree in trees
        ],
        axis=0,
    )
    assert sum(map(len, trees)) > 20
    np.testing.assert_allclose(
        predict_probabilities(model, create_examples_df(spark, x, y)), expected
    )


def test_extra_trees_are_unchanged_by_batch_size_or_in_task_fitting(ring, monkeypatch):
    (train, test), learner = ring, replace(EXTRA, n_trees=3, max_depth=3)
    expected = predict_probabilities(learner.fit(train.df), test.df)
    monkeypatch.setattr(extra_trees, "CANDIDATES_PER_BATCH", 100)
    monkeypatch.setattr(averaged_trees, "BYTES_PER_SCORING_BATCH", 1)
    for variant in (learner, replace(learner, max_fit_rows=900)):
        np.testing.assert_allclose(
            predict_probabilities(variant.fit(train.df), test.df), expected
        )


def test_extra_trees_do_not_depend_on_read_chunk_size(ring, monkeypatch):
    learner = replace(EXTRA, n_trees=2, max_fit_rows=900)
    expected = [tree.tobytes() for tree in learner.fit(ring[0].df).trees(0, 2)]
    monkeypatch.setattr(extra_trees, "VALUES_AT_ONCE", 1)
    assert [tree.tobytes() for tree in learner.fit(ring[0].df).trees(0, 2)] == expected


def test_missing_marker_improves_shallow_extra_trees_on_sentinel_filled_data(
    spark, slope
):
    train, test = slope
    missing_mask = np.random.default_rng(0).random(train.x.shape) < 0.05
    filled_df = create_examples_df(
        spark, np.where(missing_mask, -999, train.x), train.y
    )
    stumps = ExtraTrees(n_trees=30, max_depth=1)
    without_marker, with_marker = (
        replace(stumps, missing_marker=marker).fit(filled_df) for marker in (None, -999)
    )
    assert (
        roc_auc(test.y, predict_probabilities(without_marker, test.df))
        < 0.7
        < 0.8
        < roc_auc(test.y, predict_probabilities(with_marker, test.df))
    )


@pytest.mark.parametrize("learner", [EXTRA, FOREST], ids=lambda learner: learner.kind)
def test_trees_predict_class_prior_for_constant_features(spark, learner):
    df = create_examples_df(spark, np.ones((10, 2)), np.arange(10) // 7)
    np.testing.assert_allclose(predict_probabilities(learner.fit(df), df), 0.3)


@pytest.mark.parametrize("learner", [EXTRA, FOREST], ids=lambda learner: learner.kind)
def test_max_fit_rows_limits_tree_size(ring, monkeypatch, learner):
    monkeypatch.setattr(averaged_trees, "MAX_TREE_NODES", 50)
    with pytest.raises(ValueError, match="could outgrow 50 nodes"):
        learner.fit(ring[0].df)
    assert (
        3
        <= max(map(len, replace(learner, max_fit_rows=49).fit(ring[0].df).trees(0, 12)))
        <= 50
    )


def test_forest_splits_match_exhaustive_threshold_search(spark, ring, monkeypatch):
    monkeypatch.setattr(
        forest._BinnedBlock,
        "times_drawn",
        lambda block, tree_index: 1 + tree_index * block.is_one,
    )
    x = np.tile(ring[0].x.round(), (6, 1))
    y = np.tile(ring[0].y, 6)
    folds = np.arange(len(x)) % 7
    with Examples(create_examples_df(spark, x, y, fold=folds)) as examples:
        model = RandomForest(n_trees=2, max_depth=3, min_leaf_rows=40).fit_without(
            examples, 2
        )

    def compute_split_entropy(weights, is_left):
        class_counts = np.array(
            [
                np.bincount(y, weights * branch_mask, 2)
                for branch_mask in (is_left, ~is_left)
            ]
        )
        if class_counts.sum(axis=1).min() < 40:
            return np.inf
        return -(
            class_counts
            * np.log(
                np.maximum(class_counts, 1) / class_counts.sum(axis=1, keepdims=True)
            )
        ).sum()

    def check_subtree(tree, node_index, weights):
        node = tree[node_index]
        if node_index:
            assert node["value"] == pytest.approx(np.average(y, weights=weights))
        if node["left"] != node_index:
            is_left = x[:, node["feature"]] <= node["threshold"]
            min_entropy = min(
                compute_split_entropy(weights, column <= threshold)
                for column in x.T
                for threshold in np.unique(column)
            )
            assert compute_split_entropy(weights, is_left) == pytest.approx(min_entropy)
            check_subtree(tree, node["left"], weights * is_left)
            check_subtree(tree, node["left"] + 1, weights * ~is_left)

    for tree_index, tree in enumerate(model.trees(0, 2)):
        assert len(tree) >= 7
        check_subtree(tree, 0, (1 + tree_index * y) * (folds != 2))


def test_forest_does_not_depend_on_batch_chunk_or_pass_size(ring, monkeypatch):
    learner = RandomForest(n_trees=3, max_depth=3)
    expected = [tree.tobytes() for tree in learner.fit(ring[0].df).trees(0, 3)]
    assert len(set(expected)) == 3
    for name, limit in {
        "NODES_PER_BATCH": 32,
        "COUNTS_PER_PIECE": 1,
        "COUNTS_PER_PASS": 1000,
    }.items():
        monkeypatch.setattr(forest, name, limit)
    assert [tree.tobytes() for tree in learner.fit(ring[0].df).trees(0, 3)] == expected


def test_forest_grows_to_max_depth(spark):
    # Each indicator covers only a few positive rows, so a tree can separate them only one indicator per split.
    x = np.repeat(np.eye(120, 60), 8, axis=0)
    df = create_examples_df(spark, x, x.sum(axis=1).astype(int))
    (tree,) = (
        RandomForest(n_trees=1, max_depth=45, n_candidates=60, max_fit_rows=len(x))
        .fit(df)
        .trees(0, 1)
    )
    assert len(nodes.split_features(tree)) == 45
