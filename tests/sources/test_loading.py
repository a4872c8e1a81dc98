import struct
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldcraft.plans import images
from foldcraft.sources.csv import LineOptions
from foldcraft.sources.loading import load_images, load_tables, read_image_files
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table
from tests.support import to_sorted_pandas, read_raw_table, rows


def encode_png(image: np.ndarray) -> bytes:
    """Encode a grayscale or channels-last RGB/RGBA array as an 8-bit PNG."""

    def encode_chunk(tag: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + tag
            + data
            + struct.pack(">I", zlib.crc32(tag + data))
        )

    height, width, n_channels = np.atleast_3d(image).shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[n_channels], 0, 0, 0
    )
    scanlines = b"".join(b"\0" + row.astype(np.uint8).tobytes() for row in image)
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_chunk(b"IEND", b"")
    )


@pytest.fixture
def picture_dir(tmp_path):
    # Synthetic test data: three valid images and one undecodable file.
    contents = {
        "train/c0/grey.png": encode_png(np.array([[0, 7, 255], [128, 64, 1]])),
        "train/c1/a+b 50%.png": encode_png(
            np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [90, 90, 90]]])
        ),
        "test/opaque.png": encode_png(
            np.array([[[10, 20, 30, 255]], [[255, 255, 255, 255]]])
        ),
        "test/broken.png": b"no picture",
    }
    image_dir = tmp_path / "my pictures"
    for path, content in contents.items():
        (image_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (image_dir / path).write_bytes(content)
    return str(image_dir)


def test_images_are_decoded_to_grayscale_and_keyed_by_relative_path(spark, picture_dir):
    assert rows(read_image_files(spark, picture_dir)) == [
        ("test/broken.png", -1, -1, []),
        ("test/opaque.png", 2, 1, [18, 255]),
        ("train/c0/grey.png", 2, 3, [0, 7, 255, 128, 64, 1]),
        ("train/c1/a+b 50%.png", 1, 4, [76, 150, 29, 90]),
    ]


def test_detects_format_from_content_and_quarantines_undecodable_files(
    spark, picture_dir, tmp_path
):
    jvm, image_dir = spark._jvm, Path(picture_dir)
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.File(str(image_dir / "train/c1/a+b 50%.png"))
    )
    jvm.javax.imageio.ImageIO.write(
        image, "jpeg", jvm.java.io.File(str(image_dir / "test/jpeg.png"))
    )
    project = Project.at(spark, str(tmp_path / "project"))
    actual = rows(load_images(project, picture_dir))
    assert actual[0] == ("test/broken.png", False, None, None, None) and actual[1][
        :4
    ] == ("test/jpeg.png", True, 1, 4)
    assert rows(read_table(spark, project.tables_dir, "image_files")) == [
        (row[0], *row[2:]) for row in actual[1:]
    ]
    assert rows(spark.read.parquet(project.path("quarantine", "image_files"))) == [
        ("test/broken.png",)
    ]


def test_small_images_are_packed_into_few_partitions_and_output_files(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    image_dir = tmp_path / "pictures"
    image_dir.mkdir()
    for i in range(100 * n_cores):
        (image_dir / f"{i}.png").write_bytes(encode_png(np.full((2, 2), i % 256)))
    project = Project.at(spark, str(tmp_path / "project"))
    conf_before = spark.conf.getAll
    assert (
        load_images(project, str(image_dir)).where("decoded").count() == 100 * n_cores
    )
    assert (
        len(read_table(spark, project.tables_dir, "image_files").inputFiles())
        <= n_cores + 1
    )
    assert spark.conf.getAll == conf_before


def test_unclosed_quote_does_not_drop_valid_rows(spark, tmp_path):
    # Inject a synthetic record with an unclosed quote.
    records = [
        '2,"B,2.0' if row_id == 2 else f"{row_id},A,1.0" for row_id in range(1, 1001)
    ]
    (tmp_path / "own.csv").write_text("\n".join(["id,code,x", *records]) + "\n")
    project = Project.at(spark, str(tmp_path / "project"))
    schemas = {"own": "id int, code string, x double"}
    (loaded_df,) = load_tables(
        project, {"own": str(tmp_path / "own.csv")}, schemas=schemas
    )
    assert project.read_report("own_load") == {"loaded": 999, "quarantined": 1}
    with pytest.raises(ValueError, match="own.csv spans several lines"):
        load_tables(
            project,
            {"own": str(tmp_path / "own.csv")},
            LineOptions(quoted_breaks=True),
            schemas,
        )
    assert loaded_df.count() == 999


def test_loaded_tables_can_be_used_as_data_dir(spark, picture_dir, tmp_path):
    image_list_path = tmp_path / "list.csv"
    image_list_path.write_text(
        "img,folder,subject,classname\ngrey.png,train,p1,c0\nbroken.png,test,,\nlost.png,test,,\n"
    )
    project = Project.at(spark, str(tmp_path / "project"))
    load_tables(
        project, {"image_list": str(image_list_path), "image_files": picture_dir}
    )
    audit_df = images.image_file_audit(spark, project.tables_dir).select(
        "img", "status"
    )
    assert rows(audit_df) == [
        ("broken.png", "no_file"),
        ("grey.png", "ok"),
        ("lost.png", "no_file"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_numeric_csv_load_quarantines_malformed_line(
    spark, tiny_dir, tmp_path, line_end
):
    accounts = read_raw_table(tiny_dir, "accounts_train").sort_values(
        "id", ignore_index=True
    )
    csv_text = accounts.rename(columns={"id": "ID", "target": "TARGET"}).to_csv(
        index=False, lineterminator=line_end
    )
    # Append a synthetic truncated record.
    (tmp_path / "train.csv").write_bytes(f"{csv_text}7,0,1.5{line_end}".encode())
    project = Project.at(spark, str(tmp_path / "project"))
    load_tables(
        project, {"accounts_train": str(tmp_path / "train.csv")}, LineOptions(line_end)
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(read_table(spark, project.tables_dir, "accounts_train"), "id"),
        accounts,
    )
    assert rows(spark.read.parquet(project.path("quarantine", "accounts_train"))) == [
        ("train.csv", "7,0,1.5")
    ]
