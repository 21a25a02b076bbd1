"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import DataLocation, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, location: DataLocation, name: str) -> DataFrame:
    """Read the named Parquet table, widening numeric columns to the types in its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))
