"""Helpers for building small test tables and inspecting query plans."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymill import scratch
from tallymill.settings import HOT_KEY_ROWS, TILE_SIZE
from tallymill.sources.tables import SCHEMAS

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS.key: "8",
    TILE_SIZE.key: "16",
}

_ARROW_TYPES = {"BIGINT": pa.int64(), "DOUBLE": pa.float64(), "STRING": pa.string()}


def get_sample_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema such as ``"id BIGINT, name STRING"``."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in fields
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that it needs no Python worker."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each named table under ``folder`` and return the folder path."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        pq.write_table(create_arrow_table(rows, SCHEMAS[name]), path / ".incoming")
        (path / ".incoming").rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def number_lines(*lines: str, first: int = 1) -> list[tuple[int, str]]:
    """Assign sequential IDs to lines, starting at ``first``."""
    return list(enumerate(lines, first))


def rating_lines(ratings: dict[int, dict[int, float]]) -> list[tuple[int, str]]:
    """Convert ``{user: {movie: rating}}`` to the numbered lines of a ratings CSV file."""
    return number_lines(
        *(
            f"{u},{m},{r}"
            for u, by_movie in ratings.items()
            for m, r in by_movie.items()
        )
    )


def to_webkit_timestamp(iso_string: str) -> int:
    """Convert an ISO date or datetime to microseconds since the WebKit epoch (1601-01-01)."""
    delta = datetime.fromisoformat(iso_string) - datetime(1601, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_rows() -> Iterator[Counter]:
    """Track the maximum row count per label of scratch tables written within the context."""
    max_row_counts = Counter()
    original_write = scratch._write

    def write_and_count(df: DataFrame, path: str) -> DataFrame:
        written_df = original_write(df, path)
        label = Path(path).name.rpartition("-")[0]
        max_row_counts[label] = max(max_row_counts[label], written_df.count())
        return written_df

    with patch.object(scratch, "_write", write_and_count):
        yield max_row_counts


@contextmanager
def moved_bytes(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of shuffle, spill and output bytes, populated from the event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf = log_conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, log_conf, hadoop_conf
    )
    io_bytes = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield io_bytes
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            io_bytes["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            io_bytes["spilled"] += task_metrics["Disk Bytes Spilled"]
            io_bytes["written"] += task_metrics["Output Metrics"]["Bytes Written"]
