"""Read and write CSV directories with headers, using a single dialect so that text round-trips unchanged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from foldcraft.functions import sql_text
from foldcraft.operators.frames import with_expressions

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CORRUPT_RECORD_COLUMN = "_bad_line"
_FILE_COLUMN = "_file"


@dataclass(frozen=True)
class LineOptions:
    """Line separator and multiline options for reading CSV.

    By default each line is one record, so files are splittable and an unbalanced quote corrupts only its own line.
    With ``quoted_breaks``, quoted fields may contain line breaks, and each file is read by a single task.
    """

    end: str = "\n"
    quoted_breaks: bool = False


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of CSV files, one per task, each with a header."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    line_options: LineOptions = LineOptions(),
) -> DataFrame:
    """Read a CSV directory, failing on any corrupt record or header mismatch."""
    return _build_reader(spark, StructType.fromDDL(schema), line_options).csv(
        path, mode="FAILFAST"
    )


def parse_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    line_options: LineOptions = LineOptions(),
) -> DataFrame:
    """Parse a CSV directory, retaining records that do not match ``schema``. A header mismatch is an error.

    Cache the result before splitting it with :func:`get_valid_rows` and :func:`get_corrupt_records`. Spark validates
    only the columns that a query reads, and caching forces it to parse all of them once.
    """
    read_schema = StructType.fromDDL(schema).add(_CORRUPT_RECORD_COLUMN, StringType())
    parsed_df = _build_reader(spark, read_schema, line_options).csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    return parsed_df.withColumn(
        _FILE_COLUMN,
        F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), F.col("_metadata.file_name")),
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that match the schema. NaN values become null, as empty fields do."""
    valid_df = parsed_df.filter(F.col(_CORRUPT_RECORD_COLUMN).isNull()).drop(
        _CORRUPT_RECORD_COLUMN, _FILE_COLUMN
    )
    double_columns = [
        field.name
        for field in valid_df.schema
        if isinstance(field.dataType, DoubleType)
    ]
    return with_expressions(
        valid_df, {name: sql_text.present(name) for name in double_columns}
    )


def get_corrupt_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and raw ``line`` of each record that does not match the schema."""
    corrupt_df = parsed_df.filter(F.col(_CORRUPT_RECORD_COLUMN).isNotNull())
    return corrupt_df.select(
        F.col(_FILE_COLUMN).alias("file_name"),
        F.col(_CORRUPT_RECORD_COLUMN).alias("line"),
    )


def count_records(parsed_df: DataFrame) -> dict[str, int]:
    """Count ``loaded`` and ``quarantined`` records. Raise on a multiline corrupt record, which may hide valid rows."""
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    multiline_file = F.when(
        F.btrim(corrupt_record, F.lit("\r\n")).contains("\n"), F.col(_FILE_COLUMN)
    )
    n_records, n_corrupt, file_name = parsed_df.agg(
        F.count("*"), F.count(corrupt_record), F.min(multiline_file)
    ).first()
    if file_name:
        raise ValueError(
            f"A bad record in {file_name} spans several lines. Look for a stray quote, or read by line."
        )
    return {"loaded": n_records - n_corrupt, "quarantined": n_corrupt}


def _build_reader(
    spark: SparkSession, schema: StructType, line_options: LineOptions
) -> DataFrameReader:
    """Build a CSV reader. Setting ``lineSep`` explicitly preserves line breaks inside quoted fields."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(
        multiLine=line_options.quoted_breaks,
        lineSep=line_options.end,
        enforceSchema=False,
    )
