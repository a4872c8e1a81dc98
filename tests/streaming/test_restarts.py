"""Test that streaming results match batch results regardless of arrival order, restarts and replays."""

import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foldcraft import streaming
from foldcraft.plans import get_job_sql
from foldcraft.sources.keyed_table import KeyedTable
from foldcraft.sources.tables import ACCOUNT_FEATURES
from foldcraft.streaming import runner
from tests.support import (
    assert_same_table,
    balanced_weights,
    fit_l2_logistic,
    to_sorted_pandas,
    read_raw_table,
    run_sql,
    sigmoid,
    z_scores,
)

N_FILES = 5


class IncrementalFileSource:
    """A data directory where one table starts empty and is populated file by file, in random row order."""

    def __init__(self, source: str, folder: Path, table: str, at_rest: str):
        self.data_dir = str(folder)
        self._folder = folder / f"{table}.parquet"
        self._folder.mkdir(parents=True)
        shutil.copyfile(
            Path(source, f"{at_rest}.parquet"), folder / f"{at_rest}.parquet"
        )
        source_table = pq.read_table(Path(source, f"{table}.parquet"))
        shuffled_indices = np.random.default_rng(0).permutation(len(source_table))
        self._waiting = [
            source_table.take(indices)
            for indices in np.array_split(shuffled_indices, N_FILES)
        ]

    def deliver(self, n_files: int) -> None:
        for _ in range(n_files):
            pq.write_table(
                self._waiting.pop(), self._folder / f"part-{len(self._waiting)}.parquet"
            )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_win_ratios", "season_games"),
        ("stream_blend_upsert", "claim_scores"),
        ("stream_daily_metrics", "claim_scores"),
    ],
)
def test_exactly_once_results_across_restarts_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    source = IncrementalFileSource(
        awkward_dir, tmp_path / "data", table, at_rest="claims_train"
    )
    original_upsert = KeyedTable.upsert

    def run_stream():
        return getattr(streaming, name)(
            spark, source.data_dir, str(tmp_path / "project"), files_per_batch=1
        )

    def crash_before_upsert(*_):
        raise ConnectionError

    def crash_after_upsert(*args):
        original_upsert(*args)
        raise ConnectionError

    assert run_stream().isEmpty()
    source.deliver(2)
    assert not run_stream().isEmpty()
    for failing_upsert in (crash_before_upsert, crash_after_upsert):
        source.deliver(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", failing_upsert)
            run_stream()
    source.deliver(1)
    for _ in range(2):
        assert_same_table(
            run_stream().toArrow(), run_sql(get_job_sql(streaming, name), awkward_dir)
        )


def test_stream_continues_across_full_snapshots(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "KeyedTable", partial(KeyedTable, whole_every=3))
    source = IncrementalFileSource(
        awkward_dir, tmp_path / "data", "claim_scores", at_rest="claims_train"
    )
    source.deliver(N_FILES)
    blends_df = streaming.stream_blend_upsert(
        spark, source.data_dir, str(tmp_path / "project"), files_per_batch=1
    )
    assert_same_table(
        blends_df.toArrow(),
        run_sql(get_job_sql(streaming, "stream_blend_upsert"), awkward_dir),
    )


def test_stream_leaves_session_config_unchanged(spark, tiny_dir, tmp_path):
    conf_before = spark.conf.getAll
    streaming.stream_win_ratios(spark, tiny_dir, str(tmp_path))
    assert spark.conf.getAll == conf_before
    assert (
        "RocksDB"
        in (tmp_path / "progress" / "win_ratios" / "offsets" / "0").read_text()
    )


def test_each_account_is_scored_once_by_the_saved_model(spark, any_dir, tmp_path):
    source = IncrementalFileSource(
        any_dir, tmp_path / "data", "accounts_test", at_rest="accounts_train"
    )

    def run_stream():
        return streaming.stream_account_scoring(
            spark, source.data_dir, str(tmp_path / "project"), files_per_batch=2
        )

    source.deliver(2)
    run_stream()
    # Simulate a crash just before the first batch is committed, followed by deletion of the training table.
    for commit_file in (
        tmp_path / "project" / "progress" / "account_scores" / "commits"
    ).iterdir():
        commit_file.unlink()
    (tmp_path / "data" / "accounts_train.parquet").unlink()
    source.deliver(3)
    actual = to_sorted_pandas(run_stream(), "id")

    train = read_raw_table(any_dir, "accounts_train")
    test = read_raw_table(any_dir, "accounts_test").sort_values("id")
    features = train[list(ACCOUNT_FEATURES)]
    y = train.target.to_numpy()
    *coefficients, intercept = fit_l2_logistic(
        z_scores(train, features).to_numpy(), y, balanced_weights(y), c=0.1
    )
    assert list(actual.id) == list(test.id)
    np.testing.assert_allclose(
        actual.p,
        sigmoid(z_scores(test, features) @ coefficients + intercept),
        atol=1e-8,
    )
