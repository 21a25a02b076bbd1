"""Arrow UDF helpers that process batches in small slices of whole texts to limit memory use."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallymill.llm.arrays import lengths_to_offsets, run_offsets

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text length, so slices of very short texts are also bounded.
_ROW_BYTES = 64

ArrayFunction = Callable[[pa.Array], pa.Array | np.ndarray]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(array: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array on row boundaries into slices of about ``slice_bytes``."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
    )
    starts = lengths_to_offsets(
        length_func(array).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    bounds = run_offsets(starts // slice_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def map_slices(
    function: ArrayFunction,
    result_type: str,
    column: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` slice by slice in an Arrow UDF. It must return one result per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                results = function(batch[row_slice])
                yield results if isinstance(results, pa.Array) else pa.array(results)

    return arrow_udf(process_batches, result_type)(column)


def map_texts(
    function: ArrayFunction, result_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``map_slices`` to the sanitized ``text`` column, so ``function`` receives no nulls."""
    return map_slices(function, result_type, sanitize_text(), slice_bytes)
