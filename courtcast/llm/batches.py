"""Adding columns that Python computes from a text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts handed to Python at once.  Bounds a worker's memory whatever the
# number of rows in an Arrow batch; a single longer text is passed whole.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes."""
    values = batch.column(column)
    nested = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if nested else pc.binary_length(values)
    start, held = 0, 0
    sizes = pc.multiply(lengths.fill_null(0), 8 if nested else 1).to_pylist()
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def add_columns(
    df: DataFrame,
    source: str,
    fields: list[T.StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    keep_source: bool = True,
) -> DataFrame:
    """``df`` with ``fields`` computed from column ``source``.

    ``compute`` gets one slice of the column and returns one array per field.
    Columns of ``df`` that have a new field's name are replaced.  Without
    ``keep_source``, the source column isn't sent back.
    """
    kept = df.drop(*[f.name for f in fields if f.name != source])
    names = [c for c in kept.columns if keep_source or c != source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                arrays = compute(part.column(source))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, names), *arrays], [*names, *[f.name for f in fields]]
                )

    return kept.mapInArrow(run, T.StructType([*[kept.schema[c] for c in names], *fields]))
