import re
from importlib.resources import files

import pandas as pd
import pytest

from foldcraft import llm
from foldcraft.llm import batches, jobs
from foldcraft.llm.__main__ import JOBS, main
from foldcraft.llm.tables import read_documents
from tests.support import assert_same_table, get_physical_plan, read_raw_table
from tests.test_executor_loss import simulate_executor_loss

README = files(llm).joinpath("README.md").read_text(encoding="utf-8")


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.shard_placement, jobs.embedding_neighbours]
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, like_a_cluster, job):
    result = job(spark, tiny_dir)
    before = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result.toArrow(), before)


@pytest.mark.parametrize(
    "job", [jobs.bpe_round_trip, jobs.word_piece_counts, jobs.secret_findings]
)
def test_map_only_jobs_prune_columns_and_use_one_python_eval(
    spark, tiny_dir, tmp_path, job
):
    docs = read_raw_table(tiny_dir, "documents")
    (tmp_path / "documents.parquet").mkdir()
    for i in range(spark.sparkContext.defaultParallelism):
        docs.to_parquet(tmp_path / "documents.parquet" / f"{i}.parquet")
    plan = get_physical_plan(job(spark, str(tmp_path)))
    assert (
        "ReadSchema: struct<doc_id:bigint,text:string>" in plan
        and "Exchange" not in plan
    )
    assert len(re.findall(r"\d\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.secret_findings,
        jobs.bpe_round_trip,
        jobs.word_piece_counts,
        jobs.language_predictions,
        jobs.mixture_draws,
        jobs.packed_sequences,
        jobs.near_duplicate_groups,
    ],
)
def test_results_are_independent_of_batch_slice_size(spark, data_dir, monkeypatch, job):
    unsliced = job(spark, data_dir).toArrow()
    monkeypatch.setattr(batches, "SLICE_BYTES", 30_000)
    assert_same_table(job(spark, data_dir).toArrow(), unsliced)


def test_cli_writes_job_output(spark, tiny_dir, tmp_path):
    main(
        [
            "shard_placement",
            "--data-dir",
            tiny_dir,
            "--output",
            str(tmp_path / "placed"),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "placed")) == len(
        read_raw_table(tiny_dir, "documents")
    )


def test_readme_lists_all_jobs_and_example_runs(spark, tiny_dir, capsys):
    assert [name for name in JOBS if f"`{name}`" not in README] == []
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"docs": read_documents(spark, tiny_dir)})
    assert capsys.readouterr().out == "(8, 1024)\n"
