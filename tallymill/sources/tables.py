"""Schemas, path resolution and readers for the input tables.

Every job takes its inputs as ``data``, which is one of

* a directory containing each table as ``<name>.parquet`` (a file or a directory of files), or
* a mapping from table name to path. A path is read as Parquet if it or the files in it end in
  ``.parquet``, and otherwise as text: raw lines for the ``*_lines`` tables, CSV with a header row
  for the others.
"""

from collections.abc import Mapping
from os import PathLike, fspath
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.sources.text import as_books, read_numbered_lines

DataLocation = str | PathLike | Mapping[str, str]
_Format = Literal["parquet", "csv", "lines", "books"]

_LINES_SCHEMA = "line_id BIGINT, line STRING"

SCHEMAS = {
    "book_lines": "line_id BIGINT, book_id BIGINT, line STRING",
    "student_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "urls": "id BIGINT, url STRING, visit_count BIGINT",
    "visits": "id BIGINT, url BIGINT, visit_time BIGINT",
    "state_values": "state_name STRING, amount BIGINT",
    "people": "id STRING, name STRING, age BIGINT",
    "relationships": "src STRING, dst STRING, relationship STRING",
    "airports": "id STRING, name STRING",
    "routes": "src STRING, dst STRING, flight_number BIGINT",
    "flights": (
        "flight_id BIGINT, flight_no STRING, flight_date STRING, flight_time STRING, "
        "actual_date STRING, origin STRING, destination STRING, actual_time STRING"
    ),
}


def table_path(data: DataLocation, table_name: str) -> str:
    """Resolve the path of an input table."""
    if not isinstance(data, Mapping):
        return f"{fspath(data).rstrip('/')}/{table_name}.parquet"
    if table_name not in data:
        raise ValueError(f"no path was given for the table {table_name}")
    return fspath(data[table_name]).rstrip("/")


def read_table(spark: SparkSession, data: DataLocation, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data, table_name)
    if (file_format := _detect_format(spark, path, table_name)) == "lines":
        return read_numbered_lines(spark, path)
    return _load(spark.read, path, table_name, file_format)


def read_stream(
    spark: SparkSession, data: DataLocation, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files.

    An empty directory is treated as Parquet only if its name ends in ``.parquet``.
    """
    require_stable_ids(spark, data, table_name)
    path = table_path(data, table_name)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so use a glob to support single files too.
    parent, separator, basename = path.rpartition("/")
    return _load(
        reader,
        f"{parent}{separator}{{{basename}}}",
        table_name,
        _detect_format(spark, path, table_name),
    )


def require_stable_ids(
    spark: SparkSession, data: DataLocation, table_name: str
) -> None:
    """Reject input with IDs generated at read time: streams and merges compare IDs across runs."""
    path = table_path(data, table_name)
    if _detect_format(spark, path, table_name) == "lines":
        raise ValueError(
            f"{table_name} must be Parquet here: ids read from {path} hold for one run only"
        )


def _detect_format(spark: SparkSession, path: str, table_name: str) -> _Format:
    has_known_extension = path.endswith((".parquet", ".csv", ".txt"))
    files = [path] if has_known_extension else spark.read.text(path).inputFiles()
    if any(file.endswith(".parquet") for file in files):
        return "parquet"
    if table_name == "book_lines":
        return "books"
    return "lines" if SCHEMAS[table_name] == _LINES_SCHEMA else "csv"


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table_name: str,
    file_format: _Format,
) -> DataFrame:
    if file_format == "parquet":
        return reader.schema(SCHEMAS[table_name]).parquet(path)
    if file_format == "books":
        return as_books(reader.text(path))
    return reader.csv(
        path,
        SCHEMAS[table_name],
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )
