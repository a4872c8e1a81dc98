"""Test the generic tabular pipeline on synthetic club membership data that has no built-in task."""

import numpy as np
import pandas as pd
import pytest

from foldcraft.cli import main
from foldcraft.models import store
from foldcraft.operators.missing import MissingValuesError
from foldcraft.plans.tabular import TableSpec, build_sets, run_tabular_pipeline
from foldcraft.sources.project import Project
from tests.support import (
    balanced_weights,
    fit_l2_logistic,
    to_sorted_pandas,
    read_csv_folder,
    sigmoid,
    z_scores,
)

SCHEMA = "member bigint, `plan.name` string, visits int, town string, `left` int, age double, note string"
SPEC = TableSpec(
    SCHEMA, id="member", label="left", drop=["note"], no_indicators=["town"]
)


@pytest.fixture
def members(tmp_path):
    rng, n = np.random.default_rng(0), 300
    table = pd.DataFrame(
        {
            "member": range(n),
            "plan.name": rng.choice(["gold", "Gold", "a `b`, c"], n),
            "visits": rng.integers(9, size=n),
            "town": rng.choice(["x", "y", None], n),
            "left": rng.integers(2, size=n),
            "age": np.where(rng.random(n) < 0.1, np.nan, rng.normal(40, 9, n)),
            "note": "unused",
        }
    )
    table[:200].to_csv(tmp_path / "train.csv", index=False)
    table[200:].drop(columns="left").to_csv(tmp_path / "test.csv", index=False)
    return table


def test_pipeline_encodes_columns_by_type_and_matches_reference_model(
    spark, members, tmp_path
):
    project = Project.at(spark, str(tmp_path / "project"))
    actual = to_sorted_pandas(
        run_tabular_pipeline(
            project, SPEC, str(tmp_path / "train.csv"), str(tmp_path / "test.csv")
        ),
        "id",
    )
    scaled = z_scores(members, members[["age", "visits"]]).fillna(-999)
    dummies = 2 * pd.get_dummies(members["plan.name"], drop_first=True, dtype=int) - 1
    codes = members[["plan.name", "town"]].apply(lambda column: pd.factorize(column)[0])
    for family, expected in {
        "codes": codes,
        "numbers": scaled,
        "dummies": dummies,
    }.items():
        np.testing.assert_allclose(np.stack(actual[family]), expected, atol=1e-9)

    x = np.column_stack([scaled, dummies])
    y = members.left[:200].to_numpy()
    *coefficients, intercept = fit_l2_logistic(x[:200], y, balanced_weights(y), c=0.1)
    np.testing.assert_allclose(
        actual.p, sigmoid(x @ coefficients + intercept), atol=1e-8
    )
    assert (
        list(actual.is_train)
        == list(actual.label.notna())
        == list(members.member < 200)
    )
    assert (
        len(store.load_model(spark, project.model_path("logistic")).feature_names) == 4
    )


def test_cli_writes_submission_for_table_without_numeric_features(
    spark, members, tmp_path
):
    files = [str(tmp_path / name) for name in ("train.csv", "test.csv")]
    options = [
        "--schema",
        SCHEMA,
        "--id",
        "member",
        "--label",
        "left",
        "--drop",
        "age",
        "visits",
    ]
    main(["table", *files, *options, "--project-dir", str(tmp_path / "project")])
    submission = read_csv_folder(
        tmp_path / "project" / "submissions" / "submission_logistic.csv"
    )
    assert sorted(submission.ID) == list(members.member[200:])


def test_validation_errors_name_the_invalid_column(spark, tmp_path):
    project = Project.at(spark, str(tmp_path))
    spec = TableSpec("", id="id", label="y")
    train_df = spark.range(4).selectExpr(
        "id", "nullif(id % 2, 1) AS y", "id * 2 AS x", "current_date() AS day"
    )
    with pytest.raises(ValueError, match="Drop day"):
        build_sets(project, spec, train_df, train_df.drop("y"))
    with pytest.raises(MissingValuesError, match="target"):
        build_sets(project, spec, train_df.drop("day"), train_df.drop("y", "day"))
