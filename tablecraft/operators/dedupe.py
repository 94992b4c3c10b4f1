"""Removing repeated rows.

Both operators are hash aggregations, so Spark combines map-side before the
shuffle: a key repeated many times (even a third of the table) is reduced in
each input partition before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, key: str | Sequence[str], exact_copies: bool = True) -> DataFrame:
    """One row per ``key``.

    With ``exact_copies`` (rows sharing a key are identical, as the visit log
    promises) a batch uses a plain ``distinct()``: a hash aggregation on the
    row, combined map-side.  A stream deduplicates on the key.  Otherwise an arbitrary row per key is kept with
    ``dropDuplicates``, which plans as a sort-based aggregation when the row
    has text columns.  Apply row filters before calling this: filters on
    non-key columns are not pushed below a keyed deduplication.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if exact_copies and not df.isStreaming:
        return df.distinct()
    # a stream keeps every key seen in its state store: the key alone is far
    # smaller state than the whole row
    return df.dropDuplicates(keys)


def keep_lowest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """For each group of rows equal on ``keys``, keep the row with the lowest ``order_col``.

    NULL key values group together (grouping is null-safe) and text compares
    exactly.  Implemented as a grouped ``min_by`` of the whole row rather than
    a window, so duplicates collapse in the partial aggregation before the
    shuffle and no group is sorted in one task.
    """
    cols = df.columns
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) for c in cols])
