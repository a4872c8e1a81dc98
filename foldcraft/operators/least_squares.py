"""Least squares without an intercept, and greedy grouping of columns whose fitted values serve as new features."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from foldcraft.functions import sql_text
from foldcraft.functions.measures import PROBABILITY_FLOOR, ROUNDING_TOLERANCE
from foldcraft.operators.blocks import (
    RowBlocks,
    assign_stable_blocks,
    summarise_vectors,
)

# Initial score of a single-member group. It is high enough that these groups are extended first.
STARTING_SCORE = 1e15

# Candidate groups scored per pass over the data. At this size, compute cost roughly matches read cost.
CANDIDATES_PER_PASS = 512

# This many clipped probabilities can be multiplied without underflow, so they need only one logarithm.
_FACTORS_PER_LOG = 16

# Singular values below this fraction of the largest are treated as exact linear dependencies between columns.
_RANK_TOLERANCE = 1e-11

MemberIndices = tuple[int, ...]


@dataclass(frozen=True)
class LinearGroup:
    """A least-squares fit of the label on a few columns, and the log loss of its fitted values."""

    members: list[str]
    coefficients: list[float]
    loss: float

    @property
    def name(self) -> str:
        """The member names, sorted lexicographically and joined with underscores."""
        return "_".join(sorted(self.members))

    def fitted_value(self) -> str:
        """Return the SQL expression for a row's fitted value."""
        return sql_text.weighted_sum(
            map(sql_text.quoted, self.members), self.coefficients
        )


def fit_least_squares(
    df: DataFrame, columns: Sequence[str], label: str
) -> dict[str, float]:
    """Fit coefficients by column in one pass. Rank-deficient problems get the minimum-norm solution."""
    r_factor = summarise_vectors(
        df, sql_text.double_array([*columns, label]), _qr_r_factor, _merge_r_factors
    )
    return dict(
        zip(
            columns,
            _solve_least_squares(r_factor, tuple(range(len(columns)))).tolist(),
            strict=True,
        )
    )


def shuffle_columns(columns: Iterable[str], seed: int) -> list[str]:
    """Return the column names in a pseudo-random order that depends only on the names and the seed."""
    return sorted(
        columns, key=lambda name: hashlib.sha256(f"{seed} {name}".encode()).digest()
    )


def grow_linear_groups(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    row_key: str,
    n_groups: int,
    max_size: int,
) -> list[LinearGroup]:
    """Greedily assign columns to small groups whose linear fits predict a binary label.

    The first ``n_groups`` columns each initialise a group. Every later column is added to the group below
    ``max_size`` whose score it reduces most (ties go to the first), or is dropped if it improves none. A group's
    score is the log loss of its fitted values.

    All fits reuse one QR decomposition. Computing losses requires a scan, so each pass scores every possible
    extension of each group by the next few columns. This matches column-by-column selection in far fewer passes.
    """
    width = len(columns) + 1
    vectors_df = df.select(
        row_key, sql_text.double_array([*columns, label]).alias("vector")
    )
    vectors_df = assign_stable_blocks(vectors_df, row_key, df.count(), width)
    with RowBlocks(vectors_df, vectors_df["vector"], width) as blocks:
        r_factor = blocks.summarise(_qr_r_factor, _merge_r_factors)
        groups = [(index,) for index in range(min(n_groups, len(columns)))]
        scores = np.full(len(groups), STARTING_SCORE)
        losses, pending = {}, range(len(groups), len(columns))
        while pending and any(len(group) < max_size for group in groups):
            batch, candidates = _plan_next_pass(groups, pending, max_size)
            losses |= _compute_log_losses(blocks, r_factor, candidates)
            for column in batch:
                new_scores = np.array(
                    [losses.get((*group, column), np.inf) for group in groups]
                )
                best_idx = np.argmax(scores - new_scores)
                if scores[best_idx] - new_scores[best_idx] > ROUNDING_TOLERANCE:
                    groups[best_idx], scores[best_idx] = (
                        *groups[best_idx],
                        column,
                    ), new_scores[best_idx]
            pending = pending[len(batch) :]
        if unscored_groups := [group for group in groups if group not in losses]:
            losses |= _compute_log_losses(blocks, r_factor, unscored_groups)
    return [
        LinearGroup(
            [columns[member] for member in group],
            _solve_least_squares(r_factor, group).tolist(),
            losses[group],
        )
        for group in groups
    ]


def _qr_r_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the R factor of a QR decomposition, which can replace the rows in any least-squares problem.

    Unlike the Gram matrix, it does not square the condition number, which is large when many columns share an extreme
    fill value.
    """
    return np.linalg.qr(matrix, mode="r")


def _merge_r_factors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _qr_r_factor(np.vstack([left, right]))


def _solve_least_squares(r_factor: np.ndarray, members: MemberIndices) -> np.ndarray:
    return np.linalg.lstsq(
        r_factor[:, members], r_factor[:, -1], rcond=_RANK_TOLERANCE
    )[0]


def _plan_next_pass(
    groups: Sequence[MemberIndices], pending: range, max_size: int
) -> tuple[range, list[MemberIndices]]:
    """Return the largest batch of pending columns that fits in one pass, and the candidate groups to score for it."""
    if singletons := [group for group in groups if len(group) == 1]:
        # STARTING_SCORE gives single-member groups priority, so each receives one of the next columns.
        groups, pending, max_size = singletons, pending[: len(singletons)], 2
    n = 1
    while (
        n < len(pending)
        and len(_enumerate_candidate_groups(groups, pending[: n + 1], max_size))
        <= CANDIDATES_PER_PASS
    ):
        n += 1
    return pending[:n], _enumerate_candidate_groups(groups, pending[:n], max_size)


def _enumerate_candidate_groups(
    groups: Sequence[MemberIndices], batch: Sequence[int], max_size: int
) -> list[MemberIndices]:
    """List every group that could result from assigning the columns in ``batch``."""
    return [
        group + added
        for group in groups
        for n_added in range(1, min(max_size - len(group), len(batch)) + 1)
        for added in combinations(batch, n_added)
    ]


def _compute_log_losses(
    blocks: RowBlocks, r_factor: np.ndarray, groups: Sequence[MemberIndices]
) -> dict[MemberIndices, float]:
    """Compute the log loss of each group's fit in one pass."""
    coefficients = np.zeros((r_factor.shape[1], len(groups)))
    for position, group in enumerate(groups):
        coefficients[group, position] = _solve_least_squares(r_factor, group)
    active_columns = np.flatnonzero(coefficients.any(axis=1))
    coefficients = coefficients[active_columns]

    def sum_block_losses(block: np.ndarray) -> tuple[np.ndarray, int]:
        label = block[:, -1:]
        p_true = (block[:, active_columns] * (2 * label - 1)) @ coefficients
        p_true += 1 - label
        return 0.0 - _sum_of_logs(
            np.clip(p_true, PROBABILITY_FLOOR, 1, out=p_true)
        ), len(block)

    loss_sums, n_rows = blocks.summarise(sum_block_losses)
    return dict(zip(groups, (loss_sums / n_rows).tolist(), strict=True))


def _sum_of_logs(probabilities: np.ndarray) -> np.ndarray:
    """Return the sum of log probabilities for each column."""
    n_products, remainder = divmod(len(probabilities), _FACTORS_PER_LOG)
    products = (
        probabilities[remainder:]
        .reshape(_FACTORS_PER_LOG, n_products, probabilities.shape[1])
        .prod(axis=0)
    )
    return np.log(products).sum(axis=0) + np.log(probabilities[:remainder]).sum(axis=0)
