"""Run plain functions over the texts of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of column data that are turned into Python objects at a time.
SLICE_BYTES = 4 << 20
#: Spark's limit for the batches that it hands to Python; its own default of 64 MB is held several times per task.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of about SLICE_BYTES, so that very long texts never pile up."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
            for start in range(0, batch.num_rows, step):
                yield batch.slice(start, step)


def map_slices(rows: DataFrame, schema: str, work: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply work to slices of rows; it returns the columns of schema, by name, as lists or arrays.

    From then on the session hands rows to Python in batches of about SLICE_BYTES too.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    types = to_arrow_schema(_parse_datatype_string(schema))
    rows.sparkSession.conf.set(BATCH_SETTING, str(SLICE_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = work(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in types], schema=types)

    return rows.mapInArrow(run, schema)


class Memo(dict):
    """Results of a function by argument; emptied when it holds limit of them, so its memory is bounded."""

    def __init__(self, function: Callable, limit: int = 600_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self.function(key)
        if len(key) <= 64:
            self[key] = value
        return value


def annotate(docs: DataFrame, keep: list[str], text_col: str, schema: str,
             work: Callable[[list[str | None]], dict]) -> DataFrame:
    """Add results for each text to the columns in keep, which come back together as the struct ``row``.

    ``.select("row.*")`` restores them; being in a struct, they never clash with the names in schema.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text_col).alias("text"))
    return map_slices(rows, f"row {rows.schema['row'].dataType.simpleString()}, {schema}",
                      lambda batch: {"row": batch.column(0)} | work(batch.column(1).to_pylist()))
