"""Helpers for tokenising and normalising text, and for processing it in Arrow batches on Python workers."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Words are delimited by ASCII whitespace, matching `bytes.split()`.
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def sanitised_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. For ASCII input, `lower` is equivalent to `translate` and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def map_batches(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Apply `batch_fn` to batches of `input_col`, returning `passthrough_cols` and the outputs for each row.

    `batch_fn` returns one list or array per field of `schema`. Its memory usage scales with batch size, so
    a small batch byte limit is set on the session unless one is already configured. A text that exceeds the
    limit gets its own batch and is never truncated.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused, and reference cycles keep models from earlier tasks alive until garbage collection.
        gc.collect()
        for batch in batches:
            result = batch.remove_column(0)
            for field, column in zip(
                arrow_schema, batch_fn(batch.column(0)), strict=True
            ):
                result = result.append_column(field, pa.array(column, field.type))
            yield result
            pa.default_memory_pool().release_unused()

    input_df = df.select(input_col.alias("_values"), *passthrough_cols)
    return input_df.mapInArrow(
        process_batches, StructType(input_df.schema.fields[1:] + output_schema.fields)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 encoded bytes."""
    return texts.cast(pa.large_binary()).to_pylist()
