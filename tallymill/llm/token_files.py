"""Store a tokenized corpus as seekable Zstandard files, with one frame per document.

Each frame holds a document's token ids as little-endian uint16, or uint32 if the vocabulary
requires it. A trailing skippable frame stores the integer width and the document ids. The
``manifest`` Parquet table in the same folder lists the files in order.

Each task attempt writes uniquely named files, and only files from successful attempts are added to
the manifest. A lost executor can therefore leave orphaned files but cannot corrupt the corpus.
Tasks access the folder through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import io
import json
import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tallymill.filesystem import HadoopDirectory
from tallymill.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    to_lists,
    bytes_to_strings,
    flatten_lists,
)
from tallymill.llm.batches import iter_slices, sanitize_text
from tallymill.llm.byte_bpe import ByteEncoder
from tallymill.llm.seekable import FrameReader, FrameWriter
from tallymill.llm.token_ids import broadcast_tokenizer, get_tokenizer_path
from tallymill.llm.workspace import spread

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MANIFEST_SCHEMA = (
    "file STRING, first_id BIGINT, last_id BIGINT, n_docs BIGINT, n_tokens BIGINT"
)
_SLICE_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 20
# Limits the size of a file's seek table and id list, which writers and readers hold in memory.
_DOCS_PER_FILE = 1_000_000

_EncodedDocument = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int | None = None,
    tokens_per_file: int = 1 << 28,
    level: int = 3,
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into a new folder, sorted by id, and return the manifest.

    Null text is treated as empty. Every row is written as a document: null ids sort first, and
    duplicate ids are ordered by text hash. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    encoder = ByteEncoder(tokenizer_path or get_tokenizer_path(DEFAULT_TOKENIZER))
    (output_dir := HadoopDirectory(spark, folder)).create()
    write_partition = partial(
        _write_partition,
        uri=output_dir.uri(),
        encoder=broadcast_tokenizer(spark, encoder),
        end_id=end_id,
        tokens_per_file=tokens_per_file,
        level=level,
    )
    df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    df = df.withColumn("tie", xxhash64("text")).orderBy("doc_id", "tie")
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    start_offset = coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
    df.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start_offset
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file, first_id, last_id, n_docs, n_tokens, start)`` for each token file."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start BIGINT").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, where ``start`` is the token offset in the corpus.

    If ``doc_ids`` is given, files are pruned by id range and only matching frames are
    decompressed. If ``packed`` is true, ``ids`` is a binary column of little-endian 32-bit
    integers instead of an array. A frame checksum mismatch fails the job.
    """
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    read_partition = partial(
        _read_partition,
        uri=HadoopDirectory(spark, folder).uri(),
        wanted=requested_ids,
        packed=packed,
    )
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    return spread(read_manifest(spark, folder)).mapInArrow(read_partition, schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Translate Hadoop's s3a scheme to PyArrow's s3.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Broadcast,
    end_id: int | None,
    tokens_per_file: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)
    documents = _encode(batches, encoder, end_id)
    for file_index, first_doc in enumerate(documents):
        filename = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid4().hex}.zst"
        path = f"{folder}/{filename}"
        with filesystem.open_output_stream(path, None, _BUFFER_BYTES) as stream:
            writer = FrameWriter(stream, level)
            file_stats = _write_documents(
                writer, chain([first_doc], documents), tokens_per_file
            )
        stats_columns = {
            key: pa.array([value], pa.int64()) for key, value in file_stats.items()
        }
        yield pa.record_batch({"file": [filename], **stats_columns})


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int | None
) -> Iterator[_EncodedDocument]:
    for batch in batches:
        dtype = "<u2" if max(encoder.value.n_ids - 1, end_id or 0) < 1 << 16 else "<u4"
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            token_ids, offsets = flatten_lists(
                encoder.value.encode(batch["text"][row_slice], end_id)
            )
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            yield from zip(
                doc_ids, np.split(token_ids.astype(dtype), offsets[1:-1]), strict=True
            )


def _write_documents(
    writer: FrameWriter, documents: Iterable[_EncodedDocument], max_tokens: int
) -> dict:
    """Write one or more documents until the file is full, and return its manifest entry."""
    doc_ids, n_tokens = [], 0
    for doc_id, token_ids in documents:
        writer.add(token_ids.tobytes())
        doc_ids.append(doc_id)
        n_tokens += len(token_ids)
        if n_tokens >= max_tokens or len(doc_ids) >= _DOCS_PER_FILE:
            break
    writer.add_note(
        json.dumps({"id_bytes": token_ids.itemsize, "doc_ids": doc_ids}).encode()
    )
    writer.finish()
    first_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    return dict(
        first_id=first_id, last_id=doc_ids[-1], n_docs=len(doc_ids), n_tokens=n_tokens
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str, wanted: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        if (selected_ids := _ids_in_file_range(entry, wanted)) == set():
            continue
        with filesystem.open_input_file(f"{folder}/{entry['file']}") as stream:
            # Read-ahead buffering only helps when scanning the whole file.
            reader = FrameReader(
                stream if selected_ids else io.BufferedReader(stream, _BUFFER_BYTES)
            )
            yield from _read_file(reader, entry["start"], selected_ids, packed)


def _ids_in_file_range(entry: dict, wanted: np.ndarray | None) -> set[int] | None:
    if wanted is None:
        return None
    if entry["first_id"] is None:
        return set()
    low = wanted.searchsorted(entry["first_id"], "left")
    high = wanted.searchsorted(entry["last_id"], "right")
    return set(wanted[low:high].tolist())


def _read_file(
    reader: FrameReader, start_offset: int, selected_ids: set[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    metadata = json.loads(reader.read_note(len(reader.sizes) - 1))
    doc_ids = pa.array(metadata["doc_ids"], pa.int64())
    lengths = reader.sizes // metadata["id_bytes"]
    doc_offsets = start_offset + lengths_to_offsets(lengths)
    frame_indices = np.flatnonzero(
        [
            selected_ids is None or doc_id in selected_ids
            for doc_id in metadata["doc_ids"]
        ]
    )
    batch_offsets = run_offsets(
        lengths_to_offsets(lengths[frame_indices])[:-1] // _TOKENS_PER_BATCH
    )
    for indices in (
        frame_indices[low:high] for low, high in zip(batch_offsets, batch_offsets[1:])
    ):
        content = b"".join(map(reader.read, indices.tolist()))
        flat_ids = np.frombuffer(content, f"<u{metadata['id_bytes']}").astype("<i4")
        offsets = lengths_to_offsets(lengths[indices])
        token_ids = (
            bytes_to_strings(flat_ids, 4 * offsets, pa.binary())
            if packed
            else to_lists(flat_ids, offsets)
        )
        columns = [
            doc_ids.take(indices),
            doc_offsets[indices],
            lengths[indices],
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
