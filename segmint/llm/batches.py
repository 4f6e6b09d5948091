"""Running a Python function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows whose texts are Python objects at the same time.
ROWS_AT_ONCE = 500

#: Bytes of text that a function gets at once; a longer text comes alone.
PART_BYTES = 12 << 20

#: ASCII white space, which separates words.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


def column_values(column: pa.Array) -> Iterator:
    """The values of a column, few of them as Python objects at once."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        yield from column.slice(start, ROWS_AT_ONCE).to_pylist()


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of a text column; a null text is empty."""
    return (value or b"" for value in column_values(column.cast(pa.large_binary())))


def parts_of(batch: pa.RecordBatch, position: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts or bytes of one column exceed ``PART_BYTES``."""
    lengths = pc.fill_null(pc.binary_length(batch.column(position)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, stop - start) for start, stop in zip(cuts, cuts[1:]))


def returning_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``; after the last one, memory that Arrow keeps for later goes back to the system.

    Python workers outlive their tasks, and an idle one would hold on to it.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def add_columns(df: DataFrame, source: str, fields: Sequence[T.StructField],
                compute: Callable[[], Callable[[pa.Array], list[list]]]) -> DataFrame:
    """``df`` with new columns computed from the column ``source``, batch by batch.

    ``compute`` runs once per task and returns the function that maps a batch
    of ``source`` to one list of values for each of ``fields``. Rows stay in
    their partition and nothing is shuffled.
    """
    schema = T.StructType([*df.schema.fields, *fields])
    added = to_arrow_schema(T.StructType(list(fields)))
    position = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in (part for whole in batches for part in parts_of(whole, position)):
            values = function(batch.column(position))
            arrays = [pa.array(v, field.type) for v, field in zip(values, added)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *arrays], names=[*batch.schema.names, *added.names])

    return df.mapInArrow(lambda batches: returning_memory(run(batches)), schema)
