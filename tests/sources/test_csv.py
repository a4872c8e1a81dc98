import pytest
from py4j.protocol import Py4JJavaError

from foldcraft.runtime import cached
from foldcraft.sources import csv
from tests.awkward_tables import TEXTS
from tests.support import rows

SCHEMA = "first string, id bigint, x double, last string"


def test_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    texts = [
        *TEXTS,
        "﻿A",
        "\x00",
        "a b",
        "\x85",
        '"a',
        'a"',
        '" ',
        ",",
        "\r\n",
        "first",
    ]
    records = [
        (text, index, 1 / (index + 3), text) for index, text in enumerate(texts) if text
    ]
    csv.write_csv(spark.createDataFrame(records, SCHEMA), str(tmp_path))
    assert rows(
        csv.read_csv(spark, str(tmp_path), SCHEMA, csv.LineOptions(quoted_breaks=True))
    ) == sorted(records)


@pytest.mark.parametrize(
    "lines", [csv.LineOptions(), csv.LineOptions(quoted_breaks=True)]
)
def test_corrupt_records_are_quarantined_with_source_file_name(spark, tmp_path, lines):
    # The malformed records are synthetic test data.
    (tmp_path / "one.csv").write_text('first,id,x,last\na,1,NaN,""\nb,two,1.5,z\n')
    (tmp_path / "two.csv").write_text(
        "first,id,x,last\nc,3,2.5,NA\nd,4,1,z,extra\ne,5\n"
    )
    with cached(csv.parse_csv(spark, str(tmp_path), SCHEMA, lines)) as parsed_df:
        assert csv.count_records(parsed_df) == {"loaded": 2, "quarantined": 3}
        assert rows(csv.get_valid_rows(parsed_df)) == [
            ("a", 1, None, None),
            ("c", 3, 2.5, "NA"),
        ]
        assert rows(csv.get_corrupt_records(parsed_df)) == [
            ("one.csv", "b,two,1.5,z"),
            ("two.csv", "d,4,1,z,extra"),
            ("two.csv", "e,5"),
        ]


@pytest.mark.parametrize(
    "header", ["first,x,id,last", "first,id,x", "first,id,x,last,more", "a,1,2,b"]
)
def test_rejects_file_with_mismatched_header(spark, tmp_path, header):
    (tmp_path / "wrong.csv").write_text(f"{header}\na,1,2,b\n")
    with cached(csv.parse_csv(spark, str(tmp_path), SCHEMA)) as parsed_df:
        with pytest.raises(Py4JJavaError, match="wrong.csv"):
            csv.get_valid_rows(parsed_df).collect()


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "first,id,x,last\n" + f'"a,b",1,2,{"c" * 1000}\n' * 10_000
    )
    parsed_df = csv.parse_csv(spark, str(tmp_path), SCHEMA)
    assert parsed_df.rdd.getNumPartitions() > 1
    with cached(parsed_df):
        assert csv.count_records(parsed_df) == {"loaded": 10_000, "quarantined": 0}


def test_reads_crlf_line_endings(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b"first,id,x,last\r\na,1,2,b\r\n")
    assert rows(
        csv.read_csv(spark, str(tmp_path), SCHEMA, csv.LineOptions("\r\n"))
    ) == [("a", 1, 2, "b")]
