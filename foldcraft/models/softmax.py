"""Multi-class softmax classifiers, one per fold, trained epoch by epoch with early stopping.

MLlib can neither validate between epochs nor restore earlier weights, and it would scan the data once per fold and
step. Here an epoch is a single pass shared by all folds: every block of rows runs mini-batch gradient descent from the
current weights, and the results are averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010). The same
pass evaluates the current weights on each model's held-out fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldcraft.functions.arrays import map_vectors
from foldcraft.models.examples import FEATURES, FOLD, Examples
from foldcraft.models.patience import EarlyStopping
from foldcraft.operators.metrics import MULTICLASS_EPSILON

# Sentinel fold ID for a model trained with no held-out fold.
NO_FOLD = -1


@dataclass(frozen=True, eq=False)
class FoldModel:
    """A model trained with one fold held out. ``weights`` has one row per feature and a final bias row."""

    fold: int
    weights: np.ndarray
    best_epoch: int
    losses: list[float]

    def to_dict(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        return vars(self) | {"weights": self.weights.tolist()}

    @classmethod
    def from_dict(cls, data: dict) -> FoldModel:
        """Deserialise a model from the output of :meth:`to_dict`."""
        return cls(**data | {"weights": np.array(data["weights"])})


@dataclass(frozen=True)
class Softmax:
    """Hyperparameters and training loop of the softmax classifier.

    Training stops early and restores the best weights when the validation loss fails to improve for more than
    ``patience`` consecutive epochs. If it reaches ``max_epochs`` first, it keeps the last weights.

    In each epoch, every block of about ``block_rows`` rows takes one gradient step per ``batch_size`` rows. Rows are
    assigned to blocks by ID, so the model does not depend on the cluster configuration.

    With ``warm_start``, a single model is trained on the folds sequentially and snapshotted after each. Later snapshots
    have already trained on their held-out fold, so their validation losses are biased by data leakage.
    """

    n_classes: int = 10
    max_epochs: int = 50
    patience: int = 3
    batch_size: int = 64
    block_rows: int = 4096
    rate: float = 0.1
    weight_decay: float = 0.01
    warm_start: bool = False
    seed: int = 1

    def fit_folds(self, examples: Examples) -> list[FoldModel]:
        """Train one model per held-out fold and return them in fold order."""
        weights = self._untrained(examples)
        if not self.warm_start:
            return self._train(examples, examples.folds, weights)
        snapshots = []
        for fold in examples.folds:
            snapshots += self._train(
                examples, [fold], snapshots[-1].weights if snapshots else weights
            )
        return snapshots

    def refit(self, examples: Examples, fold_models: Sequence[FoldModel]) -> FoldModel:
        """Train on all examples for the mean of the fold models' best epoch counts, rounded down."""
        n_epochs = sum(model.best_epoch for model in fold_models) // len(fold_models)
        weights = self._untrained(examples)
        for epoch in range(n_epochs):
            weight_sums, n_train, _, _ = self._pass(
                examples, {NO_FOLD: weights}, [self.seed, epoch]
            )
            weights = weight_sums[0] / n_train[0]
        return FoldModel(NO_FOLD, weights, n_epochs, [])

    def _pass(
        self,
        examples: Examples,
        weights: Mapping[int, np.ndarray],
        shuffle_seed: list[int],
    ) -> tuple:
        """Run one epoch for every model in ``weights``, which is keyed by held-out fold."""
        stacked = np.stack(list(weights.values()))
        left_out = np.array(list(weights))
        step_fn = partial(
            _train_epoch,
            stacked,
            left_out,
            self.batch_size,
            self.rate,
            self.weight_decay,
            shuffle_seed,
        )
        return examples.summarise(step_fn)

    def _untrained(self, examples: Examples) -> np.ndarray:
        if not set(examples.class_sizes()) <= set(range(self.n_classes)):
            raise ValueError(
                f"Targets must be whole numbers from 0 to {self.n_classes - 1}."
            )
        if examples.block_rows != self.block_rows:
            raise ValueError(
                f"The examples must be laid out in blocks of {self.block_rows} rows."
            )
        return np.zeros((examples.width + 1, self.n_classes))

    def _train(
        self, examples: Examples, folds: Sequence[int], init_weights: np.ndarray
    ) -> list[FoldModel]:
        runs = [
            _TrainingRun(
                fold, init_weights, init_weights, EarlyStopping(self.patience + 1)
            )
            for fold in folds
        ]
        for epoch in range(self.max_epochs + 1):
            active_runs = [run for run in runs if not run.patience.stopped]
            if not active_runs:
                break
            weights = {run.fold: run.weights for run in active_runs}
            weight_sums, n_train, loss_sums, n_val = self._pass(
                examples, weights, [self.seed, epoch, folds[0]]
            )
            for k, run in enumerate(active_runs):
                if epoch > 0:
                    run.validate(float(loss_sums[k] / n_val[k]))
                if epoch < self.max_epochs and n_train[k] and not run.patience.stopped:
                    run.weights = weight_sums[k] / n_train[k]
        return [
            FoldModel(run.fold, run.weights, run.patience.best_step, run.losses)
            for run in runs
        ]


def out_of_fold_probabilities(models: Sequence[FoldModel]) -> Column:
    """Return each row's class probabilities from the model that held out its ``fold``."""
    weights = {model.fold: model.weights for model in models}

    def predict(rows: np.ndarray) -> np.ndarray:
        probabilities = np.empty((len(rows), next(iter(weights.values())).shape[1]))
        for fold in np.unique(rows[:, 0]):
            fold_mask = rows[:, 0] == fold
            probabilities[fold_mask] = _predict_probabilities(
                _with_bias(rows[fold_mask, 1:]), weights[int(fold)]
            )
        return probabilities

    return map_vectors(
        F.concat(F.array(F.col(FOLD).cast("double")), FEATURES),
        predict,
        "array<double>",
    )


def mean_probabilities(models: Sequence[FoldModel]) -> Column:
    """Return each row's class probabilities, averaged over the models."""
    weights = np.stack([model.weights for model in models])

    def predict(rows: np.ndarray) -> np.ndarray:
        return _predict_probabilities(_with_bias(rows), weights).mean(axis=0)

    return map_vectors(F.col(FEATURES), predict, "array<double>")


@dataclass
class _TrainingRun:
    """Mutable training state for one fold."""

    fold: int
    weights: np.ndarray
    best_weights: np.ndarray
    patience: EarlyStopping
    losses: list[float] = field(default_factory=list)

    def validate(self, loss: float) -> None:
        self.losses.append(loss)
        if self.patience.see(loss):
            self.best_weights = self.weights
        if self.patience.stopped:
            self.weights = self.best_weights


def _with_bias(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _predict_probabilities(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute class probabilities for one weight matrix, or for several stacked along the first axis."""
    logits = inputs @ weights
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_epoch(
    weights: np.ndarray,
    left_out: np.ndarray,
    batch_size: int,
    rate: float,
    weight_decay: float,
    shuffle_seed: list[int],
    features: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run one epoch of mini-batch gradient descent on a single block.

    Return, per model: the updated weights multiplied by the training row count, the training row count, the summed
    validation loss before the update, and the validation row count.
    """
    inputs = _with_bias(features)
    labels = targets.astype(np.intp)
    train_mask = folds != left_out[:, None]
    losses = np.zeros(len(weights))
    for k, val_mask in enumerate(~train_mask):
        p_true = _predict_probabilities(inputs[val_mask], weights[k])[
            np.arange(val_mask.sum()), labels[val_mask]
        ]
        losses[k] = -np.log(np.maximum(p_true, MULTICLASS_EPSILON)).sum()
    order = np.random.default_rng(shuffle_seed).permutation(len(inputs))
    for start in range(0, len(order), batch_size):
        batch = order[start : start + batch_size]
        errors = _predict_probabilities(inputs[batch], weights)
        errors[:, np.arange(len(batch)), labels[batch]] -= 1
        errors *= train_mask[:, batch, None] * (rate / batch_size)
        weights = (1 - rate * weight_decay) * weights - inputs[batch].T @ errors
    n_train = train_mask.sum(axis=1)
    return weights * n_train[:, None, None], n_train, losses, len(inputs) - n_train
