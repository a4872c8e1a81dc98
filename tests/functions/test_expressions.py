import math

import pytest
from pyspark.sql import functions as F

from foldcraft.functions import arrays, measures, sql_text, text


def evaluate(spark, values, data_type, build_expr):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(build_expr(F.col("x"))).collect()]


def test_to_code_points_left_pads_and_truncates(spark):
    values = [None, "", "A", "ABCDEF", "é\U0001f600"]
    code_points = evaluate(
        spark, values, "string", lambda x: F.array(*text.to_code_points(x))
    )
    assert ["".join(map(chr, row)) for row in code_points] == [
        "@@@@",
        "@@@@",
        "@@@A",
        "ABCD",
        "@@é\U0001f600",
    ]


def test_matchup_ids_are_parsed_strictly(spark):
    ids = [
        "2016_1_2",
        "_2016__01_2_",
        "2016_1_2\n",
        " 2016_1_2",
        "2016_1",
        "2016_-1_2",
        None,
    ]
    parts = evaluate(
        spark, ids, "string", lambda x: F.array(*text.parse_matchup_id(x).values())
    )
    assert parts == [[2016, 1, 2]] * 2 + [[None] * 3] * 5


def test_tournament_rank_parses_only_valid_codes(spark):
    codes = ["N01", " w12b ", "tbd", "N1", "N01\n", None]
    assert evaluate(spark, codes, "string", text.tournament_rank) == [
        1,
        12,
        None,
        None,
        None,
        None,
    ]


def test_join_path_and_file_name(spark):
    paths = evaluate(
        spark,
        ["c1", None],
        "string",
        lambda x: text.join_path(F.lit("a"), x, F.lit("b")),
    )
    assert paths == ["a/c1/b", None]
    assert evaluate(spark, ["a/b/c.jpg", "c.jpg"], "string", text.file_name) == [
        "c.jpg",
        "c.jpg",
    ]


def test_one_hot_encode(spark):
    assert evaluate(
        spark, [0, 2, None], "int", lambda x: arrays.one_hot_encode(x, 3)
    ) == [[1, 0, 0], [0, 0, 1], None]


def test_arg_max_returns_first_index_on_ties(spark):
    assert evaluate(
        spark, [[0.1, 0.4, 0.4], [0.5, 0.5]], "array<double>", arrays.arg_max
    ) == [1, 0]


def test_log_loss_clips_extreme_probabilities(spark):
    losses = evaluate(
        spark, [0.0, 1.0, 0.5], "double", lambda p: measures.log_loss(F.lit(1), p)
    )
    assert losses == pytest.approx([-math.log(1e-15), 0, math.log(2)])


def test_format_fixed_point_rounds_half_up_despite_float_error(spark):
    values = [0.0005, 0.1235 - 1e-13, 0.1235 - 1e-9, -0.0, 34.5387764, None]
    formatted = evaluate(
        spark, values, "double", lambda x: measures.format_fixed_point(x, 3)
    )
    assert formatted == ["0.001", "0.124", "0.123", "0.000", "34.539", "nan"]


def test_numeric_literals_round_trip_exactly(spark):
    values = [0.1, -1e-300, 1.7976931348623157e308, 1 / 3, -math.inf, 5.0]
    assert (
        list(spark.range(1).selectExpr(*map(sql_text.number, values)).first()) == values
    )


def test_weighted_sum_handles_thousands_of_terms(spark):
    sum_expr = sql_text.weighted_sum(["id"] * 3000, range(3000))
    assert spark.range(2, 3).selectExpr(sum_expr).first()[0] == 2 * sum(range(3000))
