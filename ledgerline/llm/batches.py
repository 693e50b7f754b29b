"""Run a Python function over the Arrow batches of a table, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text a worker holds as Python objects at once (a single longer text still passes whole).
SLICE_CHARS = 8_000_000


_KEPT: dict[Hashable, Any] = {}


def kept_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept in this Python process for its next partitions.

    Spark uses processes again for later stages, so only the latest thing is
    kept: what one operator has learnt takes no memory from the next.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def slices(batch: pa.RecordBatch, text_column: str, limit: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each, without losing rows."""
    sizes = pc.binary_length(batch.column(text_column)).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        held += size or 0
        if held >= limit:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, list]]], schema: str, text_column: str) -> DataFrame:
    """Apply ``make()`` (called once per partition) to column lists of ``df``; it returns the columns of ``schema``.

    Rows stay in their partitions, so no shuffle is added, and a lost task is
    simply run again.
    """
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in slices(batch, text_column):
                out = apply(part.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], type=field.type) for field in arrow_schema], schema=arrow_schema
                )

    return df.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def id_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the two columns an operator reads, as ``id`` and ``text``; a null text reads as empty."""
    return df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
