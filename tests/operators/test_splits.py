import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldcraft.operators import splits
from tests.support import to_sorted_pandas, rows


def classes(spark, *sizes):
    bounds = [sum(sizes[: k + 1]) for k in range(len(sizes))]
    label = sum((F.col("id") >= bound).cast("int") for bound in bounds)
    return spark.range(bounds[-1]).withColumn("label", label)


@pytest.mark.parametrize(
    ("sizes", "percent"),
    [
        ((10,), 30),
        ((100, 100), 7),
        ((1, 1, 1), 50),
        ((7, 200_003), 33),
        ((5, 9), 0),
        ((5, 9), 100),
    ],
)
def test_hold_out_sizes_are_exact(spark, sizes, percent):
    split_pdf = to_sorted_pandas(
        splits.assign_hold_out(
            classes(spark, *sizes), "id", percent / 100, stratify="label"
        )
    )
    assert split_pdf.held_out.sum() == -(-percent * sum(sizes) // 100)
    for size, n_held_out in zip(
        sizes, split_pdf.groupby("label").held_out.sum(), strict=True
    ):
        assert n_held_out in (percent * size // 100, -(-percent * size // 100))


@pytest.mark.parametrize(
    ("sizes", "n_folds"),
    [((3, 4), 3), ((4, 4), 3), ((1, 1), 5), ((50_000, 1001, 2), 26), ((9,), 1)],
)
def test_stratified_folds_are_balanced_per_class_and_overall(spark, sizes, n_folds):
    folds_pdf = to_sorted_pandas(
        splits.assign_folds(classes(spark, *sizes), "id", n_folds, stratify="label")
    )
    counts = pd.crosstab(folds_pdf.label, folds_pdf.fold).reindex(
        columns=range(n_folds), fill_value=0
    )
    assert counts.to_numpy().sum() == sum(sizes)
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1
    assert counts.sum().max() - counts.sum().min() <= 1


def test_splits_depend_on_seed_but_not_on_partitioning_or_row_order(spark):
    df = classes(spark, 3000, 500)
    folds = rows(splits.assign_folds(df, "id", 3, "label"))
    for variant_df in (df.coalesce(1), df.orderBy(F.desc("id")), df.repartition(64)):
        assert rows(splits.assign_folds(variant_df, "id", 3, "label")) == folds
    assert rows(splits.assign_folds(df, "id", 3, "label", seed=2)) != folds


def test_splits_are_uncorrelated_with_id_order_and_each_other(spark):
    splits_pdf = to_sorted_pandas(
        splits.assign_folds(
            splits.assign_hold_out(spark.range(20_000), "id", 0.5), "id", 2
        ),
        "id",
    ).astype(float)
    splits_pdf["parity"], splits_pdf["previous"] = (
        splits_pdf.id % 2,
        splits_pdf.held_out.shift(),
    )
    assert splits_pdf.corr().held_out.drop("held_out").abs().max() < 0.03


def test_hold_out_assignment_needs_no_shuffle(spark, capsys):
    splits.assign_hold_out(classes(spark, 100, 50), "id", 0.3, "label").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_group_splits_keep_groups_together_despite_skew(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id < 2000, 'large', string(id % 9)) AS person"
    )
    folds_by_person = (
        to_sorted_pandas(splits.assign_group_folds(df, "person", 4))
        .groupby("person")
        .fold
    )
    assert (folds_by_person.nunique() == 1).all()
    assert sorted(folds_by_person.first().value_counts()) == [2, 2, 3, 3]
    held_out_by_person = (
        to_sorted_pandas(splits.assign_group_hold_out(df, "person", 0.3))
        .groupby("person")
        .held_out
    )
    assert (held_out_by_person.nunique() == 1).all()
    assert held_out_by_person.first().sum() == 3


def test_fewer_groups_than_folds_fill_the_first_folds(spark):
    df = spark.range(50).selectExpr("string(id % 4) AS person")
    assert set(to_sorted_pandas(splits.assign_group_folds(df, "person", 26)).fold) == {
        0,
        1,
        2,
        3,
    }


def test_hold_out_treats_null_as_class_and_accepts_empty_input(spark):
    df = spark.range(20).selectExpr("id", "if(id < 10, NULL, 'x') AS label")
    held_out_counts_df = (
        splits.assign_hold_out(df, "id", 0.2, "label")
        .where("held_out")
        .groupBy("label")
        .count()
    )
    assert rows(held_out_counts_df) == [(None, 2), ("x", 2)]
    assert splits.assign_hold_out(df.where("id < 0"), "id", 0.2, "label").isEmpty()


def test_balanced_weight_is_one_for_single_class(spark):
    assert set(
        to_sorted_pandas(
            splits.with_balanced_weights(classes(spark, 5), "label")
        ).weight
    ) == {1.0}
