"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows handed to a Python helper at once, so that Python objects of long
#: texts are alive for a few documents only, whatever Spark's batch size.
ROWS_AT_ONCE = 256


def map_chunks(frame: DataFrame, start: Callable[[], Callable[..., dict[str, list]]], schema: str) -> DataFrame:
    """Run a Python helper over small runs of rows inside Spark's tasks.

    `start()` is called once per task and returns the helper. The helper gets
    one list per column of `frame` and returns the output columns as lists of
    equal length; it may return more or fewer rows than it got.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        helper = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                out = helper(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], type=field.type) for field in arrow], schema=arrow
                )

    return frame.mapInArrow(run, schema)


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null text counts as empty."""
    return text.encode() if text else b""
