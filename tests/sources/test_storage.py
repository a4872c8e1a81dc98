import re

import pytest

from foldcraft.operators.missing import MissingValuesError
from foldcraft.sources.keyed_table import KeyedTable
from foldcraft.sources.project import Project
from tests.support import read_csv_folder, rows


@pytest.fixture
def project(spark, tmp_path):
    return Project.at(spark, str(tmp_path))


def test_store_overwrites_existing_dataset(spark, project):
    project.store("numbers", spark.range(10))
    project.store("numbers", spark.range(2))
    assert rows(project.load("numbers")) == [(0,), (1,)]


def test_rejected_write_leaves_files_unchanged(spark, project, tmp_path):
    project.store("fine", spark.range(1))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(MissingValuesError, match="x"):
        project.store_complete(
            {
                "fine": spark.range(5),
                "gappy": spark.range(3).selectExpr("nullif(id, 2) AS x"),
            }
        )
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "last", ["float('NaN')", "float(raise_error('lost on the way'))"]
)
def test_rejected_or_failed_array_write_preserves_existing_dataset(
    spark, project, last
):
    for n_rows in (5, 2):
        project.store_complete(
            {"arrays": spark.range(n_rows).selectExpr("array(float(id)) AS pixels")}
        )
    with pytest.raises(Exception, match="columns: pixels|lost on the way"):
        project.store_complete(
            {
                "arrays": spark.range(50).selectExpr(
                    f"array(if(id = 49, {last}, 1F)) AS pixels"
                )
            }
        )
    assert rows(project.load("arrays")) == [([0.0],), ([1.0],)]


def test_empty_dataset_passes_completeness_check(spark, project):
    assert project.store_complete({"none": spark.range(5).limit(0)})[0].collect() == []


def test_load_rejects_dataset_from_failed_write(spark, project):
    with pytest.raises(Exception, match="lost on the way"):
        project.store(
            "numbers",
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('lost on the way'), id) AS id"
            ),
        )
    with pytest.raises(FileNotFoundError, match="no finished set 'numbers'"):
        project.load("numbers")


def test_reports_round_trip(project):
    project.report("names", {"levels": ["é", "\U0001f600"], "share": 0.1})
    assert project.read_report("names") == {"levels": ["é", "\U0001f600"], "share": 0.1}


def test_submission_filename_is_timestamped_to_the_minute(spark, project):
    path = project.write_submission("net", spark.range(3), time_stamped=True)
    assert re.search(r"/submission_net_\d{4}(-\d\d){4}\.csv$", path)
    assert sorted(read_csv_folder(path).id) == [0, 1, 2]


def test_upserts_replace_by_key_across_full_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",), whole_every=3)
    expected = {}
    for version in range(8):
        changes = {
            version: "new",
            version // 2: None if version % 2 else f"changed in {version}",
        }
        assert table.upsert(
            spark.createDataFrame(changes.items(), "key int, value string"), version
        )
        expected |= changes
        assert rows(table.read()) == sorted(expected.items())
    assert spark.read.parquet(str(tmp_path / "version=7")).count() == 2


def test_upsert_matches_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",))
    for version in range(2):
        table.upsert(
            spark.createDataFrame([(None, version)], "key string, value int"), version
        )
    assert rows(table.read()) == [(None, 1)]


def test_replayed_failed_and_out_of_order_upserts_leave_table_unchanged(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ("id",))
    table.upsert(spark.range(2).selectExpr("id", "'first' AS value"), 0)
    assert not table.upsert(spark.range(5).selectExpr("id", "'replayed' AS value"), 0)
    with pytest.raises(Exception, match="lost on the way"):
        table.upsert(
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('lost on the way'), 'x') AS value"
            ),
            1,
        )
    with pytest.raises(ValueError, match="would skip"):
        table.upsert(spark.range(1).selectExpr("id", "'too early' AS value"), 2)
    assert rows(table.read()) == [(0, "first"), (1, "first")]
