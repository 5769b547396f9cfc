"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows. Station
# rows are about 100 bytes, so the limit keeps a broadcast near 100 MB; a
# larger dimension is joined by a shuffle instead.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       bound: DataFrame | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast when a count shows it is small enough.

    ``bound``, when given, is a frame known to have at least as many rows as
    ``dim`` (for example the raw table ``dim`` is parsed from); counting an
    unfiltered Parquet table reads only file footers, so the check costs
    no parse. Beyond the limit the frame is returned unmarked, and Spark
    plans a shuffle (sort-merge) join, which adaptive execution may still
    turn into a broadcast at run time.
    """
    if bound is not None:
        n = bound.count()
    else:
        n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
