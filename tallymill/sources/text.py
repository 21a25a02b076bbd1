"""Read plain text files as tables with one row per line. Blank lines are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftleft,
)

# monotonically_increasing_id() stores the per-partition row number in its low 33 bits. That leaves
# 30 bits of a line ID for file splits: half the range for byte offsets, half for per-file padding.
_ROW_BITS = 33
_BYTE_SLOTS = 2**29


def as_books(text_df: DataFrame) -> DataFrame:
    """Return ``(book_id, line)`` from a text file scan, using the file path as the book ID."""
    return text_df.select(
        col("_metadata.file_path").alias("book_id"), col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(line_id, line)``.

    IDs increase within each file and across files in path order, but are not consecutive. Spark
    packs file splits into partitions by size, so the high bits encode the split's position in the
    input. This needs one scan and no shuffle. IDs from different reads are not comparable.
    """
    file_offsets, bytes_per_slot = _compute_file_offsets(spark, path)
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        expr(f"_metadata.file_block_start div {bytes_per_slot}").alias("slot_in_file"),
        (monotonically_increasing_id() % 2**_ROW_BITS).alias("row_in_task"),
        col("value").alias("line"),
    )
    slot = col("first_slot") + col("slot_in_file")
    line_id = shiftleft(slot, _ROW_BITS) + col("row_in_task")
    # Safe to broadcast: one row per file, no larger than Spark's in-memory listing for the scan.
    return lines.join(broadcast(file_offsets), "file_path").select(
        line_id.alias("line_id"), "line"
    )


def _compute_file_offsets(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Assign consecutive fixed-size slots to files in path order.

    Return each file's starting slot and the slot size in bytes.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    files = sorted(listing.collect())
    bytes_per_slot = sum(file.length for file in files) // _BYTE_SLOTS + 1
    file_offsets, next_slot = [], 0
    for file in files:
        file_offsets.append((file.file_path, next_slot))
        next_slot += file.length // bytes_per_slot + 1
    return (
        spark.createDataFrame(file_offsets, "file_path STRING, first_slot BIGINT"),
        bytes_per_slot,
    )
