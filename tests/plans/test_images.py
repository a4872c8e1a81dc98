import numpy as np
import pandas as pd
import pytest

from foldcraft.plans import images
from foldcraft.plans.images.lists import CLASSES
from foldcraft.sources.project import Project
from tests.support import (
    to_sorted_pandas,
    read_raw_table,
    read_csv_folder,
    rows,
    reference_rotate_and_resize,
)


def test_dataset_contains_valid_images_rotated_resized_and_indexed(
    spark, any_dir, tmp_path
):
    actual = to_sorted_pandas(
        images.image_data_set(spark, any_dir, str(tmp_path)), "path"
    )
    audit = to_sorted_pandas(images.image_file_audit(spark, any_dir))
    project = Project.at(spark, str(tmp_path))
    assert list(actual.path) == sorted(audit.path[audit.status == "ok"])
    assert sorted(pd.read_parquet(tmp_path / "quarantine" / "images").img) == sorted(
        audit.img[audit.status != "ok"]
    )
    for folder, group in actual.groupby("folder"):
        assert list(group.i) == list(range(len(group)))
        assert rows(
            project.read_list(f"{folder}_index", "i bigint, path string")
        ) == list(enumerate(group.path))

    files = read_raw_table(any_dir, "image_files").set_index("path")
    for image in actual.sample(12, random_state=0).itertuples():
        file = files.loc[image.path]
        expected = reference_rotate_and_resize(
            file.pixels.reshape(int(file.height), -1), image.angle, (64, 64)
        )
        np.testing.assert_allclose(image.pixels, expected.ravel(), atol=0.51 / 255)


def test_subjects_do_not_overlap_across_folds_or_splits(spark, any_dir, tmp_path):
    train_images = (
        read_raw_table(any_dir, "image_list")
        .query("folder == 'train'")
        .dropna(subset="subject")
        .drop_duplicates()
    )
    n_subjects = train_images.subject.nunique()

    folds = to_sorted_pandas(images.subject_folds(spark, any_dir))
    subjects_per_fold = folds.groupby("fold").subject.nunique()
    assert sorted(folds.img) == sorted(train_images.img)
    assert list(subjects_per_fold.index) == list(range(min(26, n_subjects)))
    assert subjects_per_fold.sum() == n_subjects and np.ptp(subjects_per_fold) <= 1

    splits = to_sorted_pandas(images.image_subject_split(spark, any_dir, str(tmp_path)))
    n_holdout = -(-3 * n_subjects // 10)
    assert list(splits.groupby("held_out").subject.nunique()) == [
        n_subjects - n_holdout,
        n_holdout,
    ]
    holdout_images = read_csv_folder(
        tmp_path / "lists" / "evaluation_testing_images.csv"
    )
    assert sorted(holdout_images.img) == sorted(splits.img[splits.held_out])
    assert read_csv_folder(
        tmp_path / "lists" / "subject_image_counts.csv"
    ).n_images.sum() == len(train_images)


def test_posture_classifier_generalises_to_unseen_subjects(spark, data_dir, tmp_path):
    predictions = to_sorted_pandas(
        images.image_subject_cv(spark, data_dir, str(tmp_path))
    )
    probs = np.stack(predictions.probs)
    predictions["is_right"] = probs.argmax(axis=1) == predictions.label
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert predictions.is_right.mean() >= 0.5
    assert (predictions.groupby("subject").fold.nunique() == 1).all()

    report = Project.at(spark, str(tmp_path)).read_report("average_folds")
    assert [fold["fold"] for fold in report["folds"]] == list(range(26))
    assert all(1 <= fold["best_epoch"] <= 50 for fold in report["folds"])
    assert report["mean_acc"] == pytest.approx(
        predictions.groupby("fold").is_right.mean().mean()
    )


@pytest.mark.parametrize(
    "job",
    [
        images.image_average_submission,
        images.image_warm_start_submission,
        images.image_single_model_submission,
    ],
)
def test_submission_agrees_with_nearest_centroid_classifier(
    spark, data_dir, tmp_path, job
):
    predictions = to_sorted_pandas(job(spark, data_dir, str(tmp_path)), "img")
    probs = predictions[list(CLASSES)].to_numpy()
    np.testing.assert_allclose(probs.sum(axis=1), 1)

    train, test = (
        pd.read_parquet(tmp_path / "sets" / name)
        for name in ("training_images", "testing_images")
    )
    centroids = np.stack(
        [np.mean(train.pixels[train.classname == name].to_numpy()) for name in CLASSES]
    )
    test_pixels = np.stack(test.sort_values("img").pixels)
    nearest_class = (
        np.square(test_pixels[:, None] - centroids).sum(axis=2).argmin(axis=1)
    )
    assert (probs.argmax(axis=1) == nearest_class).mean() >= 0.5

    (submission_path,) = (tmp_path / "submissions").iterdir()
    pd.testing.assert_frame_equal(
        read_csv_folder(submission_path).sort_values("img", ignore_index=True),
        predictions,
    )
