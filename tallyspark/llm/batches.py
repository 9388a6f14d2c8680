"""Run a Python function over the Arrow batches of a DataFrame, several columns at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def map_columns(frame: DataFrame, start: Callable[[], Callable], outputs: list[StructField], keep: int = 1) -> DataFrame:
    """Keep the first ``keep`` columns of ``frame`` and add ``outputs`` computed from the others.

    ``start`` runs once per task and returns a function that takes the other
    columns of a batch as Python lists and returns one list per output column.
    Rows stay in their partition; nothing is shuffled.
    """
    schema = StructType([*frame.schema.fields[:keep], *outputs])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            results = function(*(column.to_pylist() for column in batch.columns[keep:]))
            arrays = [pa.array(values, type=arrow.field(keep + i).type) for i, values in enumerate(results)]
            kept = [batch.column(i).cast(arrow.field(i).type) for i in range(keep)]
            yield pa.RecordBatch.from_arrays([*kept, *arrays], schema=arrow)

    return frame.mapInArrow(run, schema)
