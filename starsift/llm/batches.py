"""Helpers for applying vectorised functions to a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` and ``offsets`` without copying the data."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_texts(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to a DataFrame of long texts while limiting memory usage.

    Unless it is already configured, the Arrow batch byte limit is lowered for the rest of the
    session. At Spark's default, the copies of one batch use hundreds of megabytes off-heap.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, and their allocators retain memory from earlier tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return function(batches)

    conf = df.sparkSession.conf
    if conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        conf.set(_ARROW_MAX_BYTES_CONF, 2 * SLICE_BYTES)
    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: int | str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches of about ``limit`` bytes, assuming ``text_col`` dominates size."""
    pending, bytes_left = [], limit
    for batch in filter(len, batches):
        _, offsets = to_utf8_buffers(batch[text_col])
        offsets = offsets + np.linspace(0, batch.nbytes - offsets[-1], len(offsets))
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + bytes_left)), len(batch)
            )
            pending.append(batch.slice(start, end - start))
            bytes_left = bytes_left - (offsets[end] - offsets[start])
            start = end
            if bytes_left < 1:
                yield pa.concat_batches(pending)
                pending, bytes_left = [], limit
    if pending:
        yield pa.concat_batches(pending)


def annotate(
    df: DataFrame,
    text: Column | str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Select the ``keep`` columns (default: all) and append the computed columns in ``schema``.

    ``compute`` receives complete texts, with nulls as empty strings, and returns one array per new
    column. New columns replace existing columns of the same name. No shuffle is required.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    requested_names = df.columns if keep is None else keep
    names = [name for name in requested_names if name.lower() not in added_schema.names]
    passthrough_schema = df.select(*map(column, names)).schema
    text_col = column(text) if isinstance(text, str) else text
    # If the text is also a passthrough column, serialise it to the Python worker only once.
    text_index = (
        names.index(text) if isinstance(text, str) and text in names else len(names)
    )
    inputs = [*map(column, names), text_col][: max(len(names), text_index + 1)]

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, text_index, slice_bytes):
            values = compute(batch[text_index].fill_null(""))
            arrays = [
                (
                    value.cast(dtype)
                    if isinstance(value, pa.Array)
                    else pa.array(value, dtype)
                )
                for value, dtype in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                batch.columns[: len(names)] + arrays, names + added_schema.names
            )

    input_df = df.select(*[value.alias(f"c{i}") for i, value in enumerate(inputs)])
    return map_texts(
        input_df,
        annotate_partition,
        StructType(passthrough_schema.toNullable().fields + added_schema.fields),
    )


def filter_by_flag(
    df: DataFrame, add_flag: Callable[..., DataFrame], flag_col: str, *input_cols: str
) -> DataFrame:
    """Keep rows where ``add_flag(df, *input_cols)`` sets ``flag_col``, with their original columns.

    ``add_flag`` receives the columns under temporary aliases, so the columns it adds cannot
    overwrite them.
    """
    aliases = [f"column_{position}" for position in range(len(df.columns))]
    flagged_df = add_flag(
        df.toDF(*aliases), *[aliases[df.columns.index(name)] for name in input_cols]
    )
    return flagged_df.where(flag_col).select(*aliases).toDF(*df.columns)
