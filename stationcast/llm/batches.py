"""Run a function over rows in small Arrow pieces inside Spark tasks.

Texts can be very long, so a piece is bounded by the bytes of its rows as
well as by their number. Memory in a Python worker then depends on the
piece (or on one row, where a single row is larger), never on the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.session import scratch_path

PIECE_BYTES = 2 << 20


def pieces(batch: pa.RecordBatch, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` at most."""
    rows = batch.num_rows
    if not rows:
        return
    step = max(1, int(rows * max_bytes / max(batch.nbytes, 1)))
    for start in range(0, rows, step):
        part = batch.slice(start, step)
        if part.nbytes > 2 * max_bytes and part.num_rows > 1:
            half = part.num_rows // 2
            for sub in (part.slice(0, half), part.slice(half)):
                yield from pieces(sub, max_bytes)
        else:
            yield part


def map_pieces(df: DataFrame, schema: str, make: Callable[[], Callable[[dict], dict | None]],
               max_bytes: int = PIECE_BYTES) -> DataFrame:
    """Apply a function to every piece of ``df``.

    ``make`` runs once per task and returns the function, so caches live as
    long as the task. The function takes a dict of column lists and returns
    a dict of columns (lists, numpy arrays or Arrow arrays) or None.
    """
    out_type = StructType.fromDDL(schema)
    out = to_arrow_schema(out_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for piece in pieces(batch, max_bytes):
                made = apply(piece.to_pydict())
                if made is not None:
                    yield pa.RecordBatch.from_arrays(
                        [_array(made[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, out_type)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and what
    made them is computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored`` for a table that nothing reads after the block, where it is deleted.

    Without a local context, as on Spark Connect, the table stays.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        context = getattr(spark, "_sc", None)
        if context is not None:
            place = context._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have."""
    return stem if stem not in df.columns else f"{stem}_{uuid.uuid4().hex[:8]}"


def text_rows(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns ``doc_id`` and ``text`` alone, a null text as the empty one."""
    return df.select(F.col(id_column).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
