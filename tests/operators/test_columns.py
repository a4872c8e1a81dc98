"""Tests for column-wise operators: selection, missing values, scaling, percentiles and row features."""

import math

import numpy as np
import pandas as pd
import pytest

from foldcraft.operators import frames, missing, profile, quantiles
from foldcraft.operators.scaling import ZScoreScaler
from tests.support import to_sorted_pandas, rows

NAN = float("nan")


@pytest.fixture
def mixed(spark):
    records = [
        (1, 1.0, "a", 7, None, 7),
        (2, NAN, None, 7, None, None),
        (3, None, "", 7, NAN, 7),
        (4, 3.0, "a", 7, None, 7),
    ]
    return spark.createDataFrame(
        records,
        "id int, `a.b` double, `t``x` string, same int, empty double, gappy int",
    )


def test_columns_are_selected_by_type(mixed):
    assert frames.get_numeric_columns(mixed, ignore=["id"]) == [
        "a.b",
        "same",
        "empty",
        "gappy",
    ]
    non_string_df, string_df = frames.split_string_columns(mixed, "id")
    assert string_df.columns == ["id", "t`x"]
    assert non_string_df.columns == ["id", "a.b", "same", "empty", "gappy"]
    assert frames.select_existing(mixed, ["same", "absent", "a.b"]).columns == [
        "same",
        "a.b",
    ]


def test_train_test_union_and_split_round_trip(spark):
    train_df = spark.createDataFrame([(1, 0, 2.0)], "id int, target int, x double")
    test_df = spark.createDataFrame([(3.0, 1)], "x double, id int")
    combined_df = frames.union_train_test(train_df, test_df)
    assert rows(combined_df) == [(False, 1, None, 3.0), (True, 1, 0, 2.0)]
    assert [
        rows(split_df) for split_df in frames.split_train_test(combined_df, "target")
    ] == [[(1, 0, 2.0)], [(1, 3.0)]]


def test_features_do_not_depend_on_column_order(spark):
    df = spark.createDataFrame([(1, 2, 10.0)], "id int, v2 int, v10 double")
    for reordered_df in (df, df.select("v10", "id", "v2")):
        assert rows(
            frames.assemble_features(
                reordered_df, frames.feature_names(reordered_df, ["id"])
            )
        ) == [(1, [10.0, 2.0])]


def test_null_and_nan_are_missing_but_empty_string_is_not(mixed):
    counts = dict(missing.count_missing_values(mixed).collect())
    assert counts == {"id": 0, "a.b": 2, "t`x": 1, "same": 0, "empty": 4, "gappy": 1}
    with pytest.raises(missing.MissingValuesError, match="a.b, t`x, gappy"):
        missing.require_no_missing(mixed, ignore=["empty"])


@pytest.mark.parametrize("broken", [[1.0, NAN], [None, 1.0], None])
def test_missing_values_are_detected_in_array_columns(spark, broken):
    df = spark.createDataFrame(
        [([0.0], [1.0]), ([], broken)], "fine array<float>, broken array<float>"
    )
    assert missing.find_columns_with_missing(df) == ["broken"]


def test_missing_array_element_raises_error_with_column_name(spark):
    df = spark.createDataFrame([(1, [0.5]), (2, [NAN])], "id int, scaled array<float>")
    missing.require_no_missing(df.where("id = 1"))
    with pytest.raises(
        missing.MissingValuesError, match="Missing values in columns: scaled"
    ):
        missing.require_no_missing(df)


def test_fill_replaces_all_missing_values(mixed):
    filled_df = missing.fill_missing_strings(
        missing.fill_missing_numeric(mixed, ["a.b", "empty", "gappy"], -999),
        ["t`x"],
        "-",
    )
    assert rows(filled_df)[1] == (2, -999, "-", 7, -999, -999)
    missing.require_no_missing(filled_df)


def test_column_with_one_value_and_nulls_is_not_constant(mixed):
    assert profile.find_constant_columns(mixed, mixed.columns) == ["same", "empty"]


def test_column_differing_only_in_last_row_is_not_constant(spark):
    df = spark.range(5000).selectExpr(
        "if(id = 4999, 1, 0) AS late", "if(id = 4999, NULL, 'x') AS gap", "0 AS never"
    )
    assert profile.find_constant_columns(df, df.columns) == ["never"]


def test_numeric_summaries_handle_large_offset_and_all_null_partitions(spark):
    ids_df = spark.range(0, 1000, numPartitions=10)
    df = ids_df.selectExpr(
        "if(id >= 500, 1e12 + id, NULL) AS x", "nullif(id, id % 999) AS one"
    )
    summaries = profile.summarise_numeric_columns(df, ["x", "one"])
    assert (
        summaries["x"].n_present,
        summaries["x"].lowest,
        summaries["x"].highest,
    ) == (500, 1e12 + 500, 1e12 + 999)
    assert (summaries["x"].mean - 1e12, summaries["x"].deviation) == pytest.approx(
        (749.5, np.arange(500).std(ddof=1))
    )
    assert summaries["one"] == profile.NumericSummary(1, 999, 999, 999, None)


def test_profiling_empty_dataframe_reports_all_columns(mixed):
    empty_df = mixed.where("id < 0")
    assert dict(missing.count_missing_values(empty_df).collect()) == dict.fromkeys(
        mixed.columns, 0
    )
    assert [
        row.n_present
        for row in profile.compute_column_ranges(empty_df, mixed.columns).collect()
    ] == [0] * 6
    assert profile.find_constant_columns(empty_df, mixed.columns) == []


def test_estimates_are_close_for_high_cardinality_and_exact_for_low(spark):
    ids_df = spark.range(300_000)
    df = ids_df.selectExpr(
        "string(id div 3) AS many", "if(id = 0, '', 'x') AS few", "string(NULL) AS none"
    )
    estimates = {
        name: counts
        for name, *counts in profile.estimate_cardinalities(df, df.columns).collect()
    }
    assert estimates == {
        "many": [300_000, pytest.approx(100_000, rel=0.03)],
        "few": [300_000, 2],
        "none": [0, 0],
    }


def test_z_score_scaler_skips_missing_values_and_constant_columns(mixed):
    scaler = ZScoreScaler.from_dict(
        ZScoreScaler.fit(mixed, ["a.b", "same", "empty"]).to_dict()
    )
    assert (scaler.varying, scaler.constant) == (["a.b"], ["same", "empty"])
    assert scaler.scaled_range() == pytest.approx((-math.sqrt(0.5), math.sqrt(0.5)))
    scaled_pdf = to_sorted_pandas(scaler.transform(mixed, fill=-9), "id")
    assert list(scaled_pdf["a.b"]) == pytest.approx(
        [-math.sqrt(0.5), -9, -9, math.sqrt(0.5)]
    )
    assert set(scaled_pdf.same) == set(scaled_pdf["empty"]) == {-9}


@pytest.mark.parametrize(
    "sketch_size", [quantiles.SKETCH_SIZE, 8], ids=["fine sketch", "misleading sketch"]
)
def test_exact_percentiles_match_full_sort(
    spark, like_a_cluster, monkeypatch, sketch_size
):
    monkeypatch.setattr(quantiles, "SKETCH_SIZE", sketch_size)
    rng, n = np.random.default_rng(0), 100_000
    pdf = pd.DataFrame(
        {
            "distinct": rng.standard_cauchy(n),
            "mostly_zero": rng.normal(size=n) * (rng.random(n) < 0.021),
            "ascending": np.arange(n, dtype=float),
            "gappy": np.where(np.arange(n) % 2, np.nan, rng.random(n)),
            "empty": np.nan,
        }
    )
    percents = [0, 1, 7, 50, 99, 100]
    actual = quantiles.exact_percentiles(
        spark.createDataFrame(pdf), list(pdf), [p / 100 for p in percents]
    )
    assert actual.pop("empty") == []
    for name, percentiles in actual.items():
        sorted_values = np.sort(pdf[name].dropna())
        expected_values = [
            sorted_values[max(-(-p * len(sorted_values) // 100), 1) - 1]
            for p in percents
        ]
        assert percentiles == [
            (value, sorted_values.searchsorted(value, "right"))
            for value in expected_values
        ]


def test_clipping_rounds_half_away_from_zero_and_preserves_missing_values(spark):
    df = spark.createDataFrame(
        enumerate([-9.0, -0.25, 0.25, 9.0, None, NAN]), "i int, x double"
    )
    assert [x for _, x in rows(quantiles.clip_and_round(df, {"x": [-1, 2]}, 1))] == [
        -1,
        -0.3,
        0.3,
        2,
        None,
        None,
    ]


def test_binning_deduplicates_edges(spark):
    df = spark.createDataFrame(
        enumerate([0.0, 0.0, 0.0, 1.0, 2.0, 3.0, None]), "i int, x double"
    )
    assert quantiles.exact_percentiles(df, ["x"], [0.25, 0.5, 0.75]) == {
        "x": [(0, 3), (0, 3), (2, 5)]
    }
    assert [x for _, x in rows(quantiles.bin_by_edges(df, {"x": [0.0, 0.0, 2.0]}))] == [
        0,
        0,
        0,
        1,
        1,
        2,
        None,
    ]
