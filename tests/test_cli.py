import json

import pandas as pd
import pytest

from foldcraft.cli import JOBS, main
from tests.support import read_raw_table, read_csv_folder


def test_every_job_is_listed_with_a_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 4 for line in lines)


def test_job_writes_output(spark, tiny_dir, tmp_path):
    main(
        [
            "job",
            "balanced_class_weights",
            "--data-dir",
            tiny_dir,
            "--output",
            str(tmp_path / "weights"),
        ]
    )
    assert pd.read_parquet(tmp_path / "weights").weight.mean() == pytest.approx(1)


def test_stages_run_in_separate_invocations(spark, tiny_dir, tmp_path):
    main(
        [
            "claims",
            "--stages",
            "data",
            "--data-dir",
            tiny_dir,
            "--project-dir",
            str(tmp_path),
        ]
    )
    assert not list((tmp_path / "submissions").iterdir())
    main(
        [
            "claims",
            "--stages",
            "model",
            "--model",
            "elastic_net",
            "--project-dir",
            str(tmp_path),
        ]
    )
    submission = read_csv_folder(
        tmp_path / "submissions" / "submission_elastic_net.csv"
    )
    assert sorted(submission.ID) == sorted(read_raw_table(tiny_dir, "claims_test").id)


def test_csv_load_search_and_submit_end_to_end(spark, tiny_dir, tmp_path):
    table_names = ("accounts_train", "accounts_test")
    project_dir = tmp_path / "project"
    project_args = ["--project-dir", str(project_dir)]
    for name in table_names:
        read_raw_table(tiny_dir, name).to_csv(tmp_path / f"{name}.csv", index=False)
    main(
        [
            "load",
            *(f"{name}={tmp_path / name}.csv" for name in table_names),
            *project_args,
        ]
    )
    main(
        [
            "accounts",
            "--stages",
            "data",
            "--data-dir",
            str(project_dir / "tables"),
            *project_args,
        ]
    )
    main(["search", "accounts", *project_args])
    main(["submit", "accounts", *project_args])

    trials = json.loads((project_dir / "reports" / "logistic_search.json").read_text())[
        "trials"
    ]
    params = json.loads(
        (project_dir / "models" / "logistic" / "settings.json").read_text()
    )["parameters"]
    assert [(trial["penalty"], trial["c"]) for trial in trials if trial["chosen"]] == [
        (params["penalty"], params["c"])
    ]
    submission = read_csv_folder(
        project_dir / "submissions" / "submission_logistic.csv"
    )
    assert sorted(submission.ID) == sorted(read_raw_table(tiny_dir, "accounts_test").id)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["accounts"], "--project-dir"),
        (
            ["accounts", "--project-dir", "PROJECT"],
            "needs the folder of the raw tables",
        ),
        (
            ["images", "--stages", "model", "--project-dir", "PROJECT"],
            "no finished set 'testing_images'",
        ),
        (
            ["seasons", "--stages", "model", "--project-dir", "PROJECT"],
            "no finished set 'games'",
        ),
        (["load", "train.csv", "--project-dir", "PROJECT"], "TABLE=PATH"),
        (
            ["load", "unheard_of=train.csv", "--project-dir", "PROJECT"],
            "not unheard_of",
        ),
        (
            ["search", "claims", "--model", "forest", "--project-dir", "PROJECT"],
            "none for forest",
        ),
        (["submit", "claims", "--project-dir", "PROJECT"], "settings.json"),
    ],
)
def test_usage_errors_exit_with_clear_message(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                str(tmp_path) if argument == "PROJECT" else argument
                for argument in arguments
            ]
        )
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err
