import pytest
from pyspark.sql import functions as F

from foldcraft.operators import categories, target_coding
from tests.support import rows


@pytest.fixture
def levels(spark):
    records = [
        (1, "b", "y", 1),
        (2, "a", "x", 0),
        (3, None, "y", 1),
        (4, "b", "z", 0),
        (5, "c", "x", None),
    ]
    return spark.createDataFrame(
        records, "id int, gappy string, whole string, target int"
    )


@pytest.mark.parametrize("inline_levels", [0, 2, 3, 128])
def test_codes_follow_first_occurrence_for_inline_and_join_encoding(
    spark, levels, monkeypatch, inline_levels
):
    monkeypatch.setattr(categories, "INLINE_LEVELS", inline_levels)
    codebook = categories.build_codebook(
        levels.filter("id <> 4"), ["gappy", "whole"], order="id"
    )
    encoded_df = categories.apply_codebook(levels, codebook, ["gappy", "whole"], "id")
    assert encoded_df.columns == levels.columns
    assert rows(encoded_df.drop("target")) == [
        (1, 0, 0),
        (2, 1, 1),
        (3, -1, 0),
        (4, 0, -1),
        (5, 2, 1),
    ]


def test_codebook_orders_by_source_then_id(levels):
    codebook = categories.build_codebook(
        levels, ["gappy"], order="id", source=(F.col("id") < 4).cast("int")
    )
    assert rows(codebook.select("code", "category", "n_rows")) == [
        (0, "b", 2),
        (1, "c", 1),
        (2, "a", 1),
    ]


def test_indicator_encoder_drops_null_if_present_otherwise_first_level(levels):
    encoder = categories.IndicatorEncoder.fit(levels, ["gappy", "whole"])
    assert encoder.names == ["gappy_a", "gappy_b", "gappy_c", "whole_y", "whole_z"]
    vectors = dict(levels.select("id", encoder.vector()).collect())
    assert (vectors[2], vectors[3]) == ([1, 0, 0, 0, 0], [0, 0, 0, 1, 0])
    signed_df = levels.select("id", *encoder.columns(signed=True))
    assert signed_df.columns[1:] == encoder.names
    assert rows(signed_df) == [
        (key, *(2 * value - 1 for value in vectors[key])) for key in sorted(vectors)
    ]


def test_indicator_encoder_rejects_too_many_indicators(levels, monkeypatch):
    monkeypatch.setattr(categories, "MAX_INDICATORS", 4)
    with pytest.raises(ValueError, match="at most 4 indicator columns"):
        categories.IndicatorEncoder.fit(levels, ["gappy", "whole"])


def test_target_encoding_uses_global_mean_for_unlabelled_level(levels):
    encoded_df = target_coding.with_smoothed_target_encoding(
        levels, {"code": ["gappy"]}, "target", "id", prior_rows=1
    )
    assert dict(encoded_df.select("id", "code").collect()) == {
        1: 0.5,
        2: 0.25,
        3: 0.75,
        4: 0.5,
        5: 0.5,
    }


def test_leave_one_out_encoding_does_not_leak_own_label(levels):
    flipped_df = levels.withColumn(
        "target", F.when(F.col("id") == 1, 0).otherwise(F.col("target"))
    )
    for df in (levels, flipped_df):
        encoded_df = target_coding.with_leave_one_out_encoding(
            df, ["whole"], "target", "id"
        )
        assert rows(
            encoded_df.filter("id IN (1, 4)").select("id", "n_others", "target_mean")
        ) == [(1, 1, 1.0), (4, 0, None)]
