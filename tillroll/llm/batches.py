"""Small helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 256
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds few rows and, unless a single row is longer, few bytes."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, min(SLICE_ROWS, rows * SLICE_BYTES // max(1, batch.nbytes)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, list]], schema: StructType) -> DataFrame:
    """Apply ``function`` to every slice; it returns the output columns by name."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for part in slices(batches):
            columns = function(part)
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, empty where null."""
    return [x or "" for x in batch.column(column).to_pylist()]
