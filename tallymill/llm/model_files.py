"""Save and load fitted models as single-line JSON on any file system that Spark supports."""

import json

import pyarrow as pa
from pyspark.sql import SparkSession


def write_model(spark: SparkSession, path: str, kind: str, **fields: object) -> None:
    """Write the fields of a bounded-size model to a directory, which must not already exist."""
    payload = json.dumps({"kind": kind, **fields})
    spark.createDataFrame(pa.table({"value": [payload]})).coalesce(1).write.text(path)


def read_model(spark: SparkSession, path: str, kind: str) -> dict:
    """Read the fields saved by ``write_model``, raising ValueError if ``kind`` does not match."""
    row = spark.read.text(path).first()
    fields = json.loads(row.value) if row else {}
    if fields.pop("kind", None) != kind:
        raise ValueError(f"{path} does not hold a {kind}")
    return fields
