"""Gradient-boosted trees with second-order log loss updates (Chen and Guestrin, 2016) and CV-based early stopping.

MLlib's boosting cannot be resumed or truncated, so early stopping would refit most trees several times. Here the fold
models and the final model train in lockstep, one round at a time, until the mean validation loss stops improving.
One pass per tree level aggregates gradients and Hessians for all models by node, column and bin. Only the sibling with
the smaller Hessian sum is aggregated; the other is derived by histogram subtraction. On large tables, the task that
merges the histograms also selects the splits, so the driver collects only trees and losses, regardless of tree count.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial
from types import SimpleNamespace
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.arrays import map_vectors
from foldcraft.functions.measures import sigmoid
from foldcraft.models import nodes
from foldcraft.models.base import Learner, Model
from foldcraft.models.examples import FEATURES, FOLD, ID, TARGET, Examples, HoldoutFold
from foldcraft.models.patience import EarlyStopping
from foldcraft.operators.blocks import CachedBlocks, IterationState, add_each
from foldcraft.operators.splits import assign_folds
from foldcraft.runtime import compute_on_executors, run_concurrently

log = logging.getLogger(__name__)

# Rounds between refreshes of the cached log odds. In between, each pass reapplies the trees added since the refresh.
ROUNDS_PER_CACHE = 16

_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class RoundSelection:
    """Validation log loss by fold and round, the selected round count, and whether early stopping was triggered."""

    fold_losses: list[list[float]]
    n_rounds: int
    mean_loss: float
    stopped_early: bool


@dataclass(frozen=True, eq=False)
class BoostedModel(Model):
    """Predicts log odds as a base score plus one leaf value per tree. ``choice`` holds the early stopping results."""

    base_log_odds: float
    trees: list[np.ndarray]
    choice: RoundSelection | None = None

    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        leaf_sum = map_vectors(
            F.col(FEATURES), partial(nodes.summed_values, self.trees), "double"
        )
        return df.withColumn(output, sigmoid(leaf_sum + self.base_log_odds))

    def describe(self, feature_names: Sequence[str]) -> str:
        """Format the trees as indented text."""
        tree_texts = (
            "\n".join(nodes.format_tree_lines(tree, feature_names))
            for tree in self.trees
        )
        return "".join(f"Tree {i}:\n{text}\n" for i, text in enumerate(tree_texts))

    def split_counts(self, feature_names: Sequence[str]) -> Counter:
        """Count the splits on each feature, omitting unused features."""
        return Counter(
            feature_names[feature]
            for tree in self.trees
            for feature in nodes.split_features(tree)
        )

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        state = {
            "base_log_odds": self.base_log_odds,
            "trees": [tree.tobytes().hex() for tree in self.trees],
        }
        return state | ({"round_choice": asdict(self.choice)} if self.choice else {})


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees trained on log loss.

    Stratified cross-validation with ``n_folds`` folds selects the round with the lowest mean validation loss, stopping
    after ``patience`` consecutive rounds without improvement. The final model uses that many rounds on all rows.
    Reaching ``max_rounds`` first is logged and saved with the model. Without ``patience``, cross-validation is skipped
    and ``max_rounds`` rounds are fitted.

    ``min_leaf_weight`` is the minimum Hessian sum per leaf; each row contributes its weight times ``p * (1 - p)``.
    ``leaf_penalty`` is the L2 penalty on leaf values, and ``split_penalty`` is the minimum gain required to split.
    Rows and columns are subsampled per tree. Thresholds are the edges of ``n_bins`` quantile bins, estimated from a
    sample of ``quantile_rows`` rows.

    Each level of each tree requires a pass over the table. For thousands of rounds or many candidate models, set
    ``max_fit_rows`` to run the same fit in a single task on a deterministic random sample of at most that many rows.
    """

    kind: ClassVar[str] = "boosted"
    reads_rows: ClassVar[bool] = False

    max_rounds: int = 2000
    rate: float = 0.01
    max_depth: int = 9
    min_leaf_weight: float = 10.0
    split_penalty: float = 0.0
    row_share: float = 0.96
    column_share: float = 0.45
    leaf_penalty: float = 1.0
    n_bins: int = 64
    quantile_rows: int = 8192
    balanced: bool = False
    n_folds: int = 3
    patience: int | None = 10
    max_fit_rows: int | None = None
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 2 <= self.n_bins <= 256
            or min(self.max_rounds, self.max_depth) < 1
            or self.leaf_penalty <= 0
        ):
            raise ValueError(
                "Expected 2 to 256 bins, at least one round and level, and a positive leaf penalty."
            )

    def fit(self, df: DataFrame) -> BoostedModel:
        if self.patience:
            df = assign_folds(
                df.drop(FOLD), ID, self.n_folds, stratify=TARGET, seed=self.seed
            )
        with Examples(df, cache_rows=False, cache_blocks=False) as examples:
            return fit_boosted_models(
                examples, [self], [None, *examples.folds] if self.patience else [None]
            )[0][None]

    def fit_without(
        self, examples: Examples, holdout_fold: HoldoutFold
    ) -> BoostedModel:
        return self.fit(examples.without(holdout_fold))

    def cross_fit(self, examples: Examples) -> dict[HoldoutFold, BoostedModel]:
        """Fit the fold and final models, reusing the folds for early stopping to avoid nested cross-validation."""
        return fit_boosted_models(examples, [self], [None, *examples.folds])[0]

    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> BoostedModel:
        trees = [
            np.frombuffer(bytes.fromhex(tree), nodes.NODE_DTYPE)
            for tree in state["trees"]
        ]
        selection = (
            RoundSelection(**state["round_choice"]) if "round_choice" in state else None
        )
        return BoostedModel(state["base_log_odds"], trees, selection)


def fit_boosted_models(
    examples: Examples,
    learners: Sequence[BoostedTrees],
    holdout_folds: Sequence[HoldoutFold],
) -> list[dict[HoldoutFold, BoostedModel]]:
    """Fit one model per learner and holdout fold, using the same folds to select each learner's round count."""
    get_edges = cache(
        lambda n_bins, n_rows: examples.summarise_sample(
            partial(_compute_bin_edges, n_bins=n_bins), n_rows
        )
    )
    runs = []
    for learner in learners:
        edges = get_edges(learner.n_bins, learner.quantile_rows)
        runs.append(
            _BoostingRun(
                learner.for_tasks(),
                edges,
                [_build_fit_spec(examples, learner, fold) for fold in holdout_folds],
            )
        )

    sampled_runs = [run for run in runs if run.settings.max_fit_rows]
    full_runs = [run for run in runs if not run.settings.max_fit_rows]
    results = dict(
        zip(
            full_runs,
            run_concurrently(
                examples.spark, [partial(run.on_table, examples) for run in full_runs]
            ),
        )
    )
    if sampled_runs:
        sample = examples.sample(max(run.settings.max_fit_rows for run in sampled_runs))
        results_df = compute_on_executors(
            examples.spark,
            len(sampled_runs),
            lambda i: pickle.dumps(sampled_runs[i].on_sample(*sample)),
        )
        results |= {
            sampled_runs[row.item]: pickle.loads(row.result)
            for row in results_df.collect()
        }
    return [run.models(*results[run]) for run in runs]


def _compute_bin_edges(features: np.ndarray, n_bins: int) -> np.ndarray:
    quantiles = np.arange(1, n_bins) / n_bins
    return np.sort(features, axis=0)[(quantiles * len(features)).astype(int)].T


class _FitSpec(NamedTuple):
    left_out: HoldoutFold
    class_weights: tuple[float, float]
    base_log_odds: float


def _build_fit_spec(
    examples: Examples, learner: BoostedTrees, holdout_fold: HoldoutFold
) -> _FitSpec:
    weights = examples.class_weights(holdout_fold, learner.balanced)
    counts = examples.class_sizes(holdout_fold)
    return _FitSpec(
        holdout_fold,
        weights,
        math.log((weights[1] * counts[1] + 0.5) / (weights[0] * counts[0] + 0.5)),
    )


class _LevelPlan(NamedTuple):
    """Inputs to one pass: recently completed rounds, sampled columns, and each fit's tree and nodes to aggregate."""

    n_rounds_done: int
    latest_rounds: list[list[np.ndarray]]
    columns: np.ndarray
    trees: list[np.ndarray]
    summed: list[np.ndarray]


class _TreeState(NamedTuple):
    """A partially built tree, the lower-Hessian node of each frontier sibling pair, and their parents' histogram."""

    tree: np.ndarray
    summed: np.ndarray
    parents: np.ndarray | None = None

    def with_siblings(self, histogram: np.ndarray) -> np.ndarray:
        """Return the histogram of all frontier nodes, deriving the missing siblings by subtraction from the parent."""
        if self.parents is None:
            return histogram
        full_histogram = np.repeat(self.parents - histogram, 2, axis=2)
        full_histogram[:, :, self.summed - len(self.tree)] = histogram
        return full_histogram


class _BoostingRun:
    """Training state for all fits of one learner. Tree thresholds are bin indices until the models are finalised."""

    def __init__(
        self, settings: SimpleNamespace, edges: np.ndarray, fit_specs: list[_FitSpec]
    ):
        self.settings = settings
        self._edges = edges
        self._fits = fit_specs
        self._rounds: list[list[np.ndarray]] = []
        self._losses: list[list[float]] = []
        self._patience = EarlyStopping(settings.patience or settings.max_rounds + 1)
        self._finished = False

    def on_table(self, examples: Examples) -> tuple[list, list]:
        """Train on the full table and return the trees and validation losses, both indexed by round and fit."""
        with examples.binned(
            partial(_binned, self.settings.seed, self._edges)
        ) as binned:
            while not self._finished:
                with binned.mapped(
                    partial(_BinnedBlock, self.settings, self._fits, self._rounds[:])
                ) as blocks:
                    for _ in range(ROUNDS_PER_CACHE):
                        if not self._finished:
                            self._add_round(partial(_run_pass, blocks))
        return self._rounds, self._losses

    def on_sample(self, *sample: np.ndarray) -> tuple[list, list]:
        """Like :meth:`on_table`, but train on the first ``max_fit_rows`` rows of an in-memory sample."""
        truncated = (array[: self.settings.max_fit_rows] for array in sample)
        block = _BinnedBlock(
            self.settings,
            self._fits,
            [],
            _binned(self.settings.seed, self._edges, *truncated),
        )
        while not self._finished:
            self._add_round(lambda level, progress: progress.add(block.sums(level)))
        return self._rounds, self._losses

    def models(
        self, rounds: list[list[np.ndarray]], losses: list[list[float]]
    ) -> dict[HoldoutFold, BoostedModel]:
        """Build the final models, truncated to the best round if early stopping is enabled."""
        settings, selection = self.settings, None
        if settings.patience:
            mean_losses = np.mean(losses, axis=1)
            n_rounds = int(mean_losses.argmin()) + 1
            stopped_early = len(mean_losses) - n_rounds >= settings.patience
            selection = RoundSelection(
                np.transpose(losses).tolist(),
                n_rounds,
                float(mean_losses.min()),
                stopped_early,
            )
            rounds = rounds[:n_rounds]
            if not stopped_early:
                log.warning(
                    "Boosting reached its cap of %d rounds before patience ran out.",
                    settings.max_rounds,
                )
        finalise_tree = partial(nodes.with_real_thresholds, edges=self._edges)
        return {
            spec.left_out: BoostedModel(
                spec.base_log_odds, list(map(finalise_tree, trees)), selection
            )
            for spec, trees in zip(self._fits, zip(*rounds, strict=True), strict=True)
        }

    def _add_round(
        self, run_pass: Callable[[_LevelPlan, IterationState], tuple]
    ) -> None:
        """Run one boosting round. Its first pass also computes the previous round's validation loss."""
        settings = self.settings
        n_completed = len(self._rounds)
        n_features = len(self._edges)
        shuffled_columns = np.random.default_rng(
            [settings.seed, n_completed]
        ).permutation(n_features)
        columns = np.sort(
            shuffled_columns[: math.ceil(settings.column_share * n_features)]
        )
        initial_state = [
            _TreeState(nodes.make_leaves([0.0]), np.zeros(1, int)) for _ in self._fits
        ], ()
        progress = IterationState(
            initial_state, partial(_grow_one_level, settings, columns), _drop_histograms
        )
        trees, node_ids, _ = _drop_histograms(initial_state)
        for depth in range(settings.max_depth):
            level = _LevelPlan(
                n_completed, self._rounds[-ROUNDS_PER_CACHE:], columns, trees, node_ids
            )
            trees, node_ids, metrics = run_pass(level, progress)
            if depth == 0 and n_completed:
                if settings.patience:
                    self._losses.append(
                        [float(loss / weight) for loss, weight in metrics if weight]
                    )
                    self._patience.see(np.mean(self._losses[-1]))
                self._finished = (
                    self._patience.stopped or n_completed == settings.max_rounds
                )
                if self._finished:
                    return
            if not any(map(len, node_ids)):
                break
        self._rounds.append(trees)


def _run_pass(
    blocks: CachedBlocks, level: _LevelPlan, progress: IterationState
) -> tuple:
    return blocks.summarise(lambda rows: rows.sums(level), add_each, progress)


def _grow_one_level(
    settings: SimpleNamespace, columns: np.ndarray, state: tuple, sums: tuple
) -> tuple[list[_TreeState], tuple]:
    """Grow each fit's tree by one level and return the new tree states with this pass's validation metrics."""
    (tree_states, _), (histograms, metrics) = state, sums
    return [
        _split_nodes(settings, *pair, columns)
        for pair in zip(tree_states, histograms, strict=True)
    ], metrics


def _drop_histograms(state: tuple[list[_TreeState], tuple]) -> tuple[list, list, tuple]:
    tree_states, metrics = state
    return (
        [tree_state.tree for tree_state in tree_states],
        [tree_state.summed for tree_state in tree_states],
        metrics,
    )


def _split_nodes(
    settings: SimpleNamespace,
    tree_state: _TreeState,
    histogram: np.ndarray,
    columns: np.ndarray,
) -> _TreeState:
    """Apply the best split to each eligible frontier node.

    ``histogram`` holds the gradient sums followed by the Hessian sums, indexed by column, aggregated node and bin.
    """
    penalty = settings.leaf_penalty
    tree = tree_state.tree
    if not len(tree_state.summed):
        return tree_state
    histogram = tree_state.with_siblings(histogram)
    cumulative = histogram.cumsum(axis=3).transpose(0, 2, 1, 3)
    n_frontier = histogram.shape[2]
    total = cumulative[:, :, :1, -1]
    left = cumulative[..., :-1].reshape(2, n_frontier, -1)
    right = total - left
    gains = left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty)
    gains -= total[0] ** 2 / (total[1] + penalty)
    gains[np.minimum(left[1], right[1]) < settings.min_leaf_weight] = -np.inf
    max_gains = gains.max(axis=1)
    to_split = np.flatnonzero(max_gains > settings.split_penalty + _MIN_GAIN)
    # Treat gains within floating-point tolerance as ties, so the chosen split does not depend on summation order.
    best = (gains[to_split] >= max_gains[to_split, None] * (1 - _MIN_GAIN)).argmax(
        axis=1
    )
    gradients, hessians = np.stack(
        [left[:, to_split, best], right[:, to_split, best]], axis=2
    ).reshape(2, -1)
    column_indices, bins = np.divmod(best, settings.n_bins - 1)
    leaf_values = -settings.rate * gradients / (hessians + penalty)
    new_tree = nodes.split_leaves(
        tree,
        len(tree) - n_frontier + to_split,
        columns[column_indices],
        bins,
        leaf_values,
    )
    smaller_children = (
        len(tree) + 2 * np.arange(len(to_split)) + (hessians[1::2] < hessians[::2])
    )
    return _TreeState(new_tree, smaller_children, histogram[:, :, to_split])


def _binned(
    seed: int,
    edges: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Bin the features and return the column-major bin indices, row hashes, targets and folds."""
    bins = np.empty(features.shape, np.uint8, order="F")
    hashes = np.zeros(len(features), np.uint32)
    for column, multiplier in enumerate(
        np.random.default_rng(seed).integers(1 << 32, size=len(edges), dtype="u4")
    ):
        bins[:, column] = np.searchsorted(edges[column], features[:, column])
        # Rows are sampled by a hash of their bins, so the sample does not depend on which block a row is in.
        hashes += bins[:, column] * multiplier
    return bins, hashes, targets.astype(np.int8), folds.copy()


class _BinnedBlock:
    """A block of binned rows and their current log odds for each fit."""

    def __init__(
        self,
        settings: SimpleNamespace,
        fit_specs: list[_FitSpec],
        rounds: list[list[np.ndarray]],
        binned: tuple[np.ndarray, ...],
    ):
        self._row_share = settings.row_share
        self._seed = settings.seed
        self._n_bins = settings.n_bins
        self._bins, self._hashes, targets, folds = binned
        self._signs = 2 * targets - 1
        self._class_weights = [np.array(spec.class_weights) for spec in fit_specs]
        self._held_out = [folds == spec.left_out for spec in fit_specs]
        self._log_odds = [
            np.full(len(targets), spec.base_log_odds) for spec in fit_specs
        ]
        self._n_rounds, self._sampled = 0, None
        self._catch_up(len(rounds), rounds)

    def sums(self, level: _LevelPlan) -> tuple[tuple, tuple]:
        """Return each fit's histogram for the requested nodes and, at the root, its total holdout loss and weight."""
        self._catch_up(level.n_rounds_done, level.latest_rounds)
        if self._sampled is None:
            self._start_round()
        is_first_pass = all(len(tree) == 1 for tree in level.trees)
        histograms = map(
            partial(self._histogram, level.columns),
            self._sampled,
            level.trees,
            level.summed,
        )
        return tuple(histograms), tuple(self._measures()) if is_first_pass else ()

    def _catch_up(self, n_rounds: int, latest_rounds: list[list[np.ndarray]]) -> None:
        for trees in latest_rounds[len(latest_rounds) - (n_rounds - self._n_rounds) :]:
            deltas = (
                tree["value"].take(nodes.predict_leaves(tree, self._bins))
                for tree in trees
            )
            self._log_odds = [
                np.add(delta, z, out=delta)
                for delta, z in zip(deltas, self._log_odds, strict=True)
            ]
            self._n_rounds, self._sampled = self._n_rounds + 1, None

    def _start_round(self) -> None:
        multiplier, offset = np.random.default_rng(
            [self._seed, self._n_rounds]
        ).integers(1 << 32, size=2, dtype="u4")
        is_sampled = (
            self._hashes * (multiplier | 1) + offset < self._row_share * 2.0**32
        )
        self._sampled = [
            (fit_index, is_sampled & ~is_holdout)
            for fit_index, is_holdout in enumerate(self._held_out)
        ]

    def _margins(
        self, fit_index: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margins, label signs and class weights of the given rows for one fit."""
        signs = self._signs.take(rows)
        return (
            signs * self._log_odds[fit_index].take(rows),
            signs,
            self._class_weights[fit_index].take(signs > 0),
        )

    def _measures(self) -> Iterator[tuple[float, float]]:
        for fit_index, is_holdout in enumerate(self._held_out):
            margins, _, weights = self._margins(fit_index, np.flatnonzero(is_holdout))
            losses = np.maximum(-margins, 0) + np.log1p(np.exp(-np.abs(margins)))
            yield (weights * losses).sum(), weights.sum()

    def _histogram(
        self,
        columns: np.ndarray,
        fit_sample: tuple,
        tree: np.ndarray,
        node_ids: np.ndarray,
    ) -> np.ndarray:
        fit_index, is_sampled = fit_sample
        node_offsets = np.full(len(tree), -1)
        node_offsets[node_ids] = np.arange(len(node_ids)) * self._n_bins
        offsets = node_offsets.take(nodes.predict_leaves(tree, self._bins))
        rows = np.flatnonzero(is_sampled & (offsets >= 0))
        offsets, (margins, signs, weights) = offsets.take(rows), self._margins(
            fit_index, rows
        )
        errors = (1 - np.tanh(margins / 2)) / 2
        # Pack each gradient and Hessian into one complex number so a single scatter-add accumulates both.
        derivatives = np.empty(len(rows), complex)
        derivatives.real, derivatives.imag = (
            weights * errors * -signs,
            weights * errors * (1 - errors),
        )
        histogram = np.zeros((len(columns), len(node_ids) * self._n_bins), complex)
        for sums, column in zip(histogram, columns, strict=True):
            np.add.at(sums, offsets + self._bins[:, column].take(rows), derivatives)
        return np.stack([histogram.real, histogram.imag]).reshape(
            2, len(columns), len(node_ids), self._n_bins
        )
