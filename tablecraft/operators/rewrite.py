"""Table rewrites: each mutation returns the table's next version.

Parquet files are immutable, so UPDATE, DELETE and ALTER become lazy
transformations, chained into one plan and written once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns from expressions on the same row, optionally only where ``where`` is true.

    Rows where ``where`` is false or NULL keep their values; the row count is unchanged.
    """
    if where is None:
        return df.withColumns(dict(assignments))
    cond = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(cond, e).otherwise(F.col(c)) for c, e in assignments.items()})


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each column of ``values`` by its constant; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def filled_within(key: str, order_col: str, col: str) -> Column:
    """``col``, or where it is NULL the value of the lowest-``order_col`` row of the same ``key`` that has one."""
    order = F.when(F.col(col).isNotNull(), F.col(order_col))
    return F.coalesce(F.col(col), F.min_by(F.col(col), order).over(Window.partitionBy(key)))


def fill_from_group(df: DataFrame, key: str, order_col: str, col: str) -> DataFrame:
    """Fill NULL ``col`` from the lowest-``order_col`` row of the same ``key`` that has one.

    Rows with a NULL ``key`` or without any donor keep NULL; non-NULL values
    never change; the row count is unchanged.  Rows are shuffled once, by
    ``key``; those without a key pass by untouched.  Running it twice gives
    the same result.
    """
    keyed = df.filter(F.col(key).isNotNull()).withColumn(col, filled_within(key, order_col, col))
    return keyed.unionByName(df.filter(F.col(key).isNull()))


def update_from(
    df: DataFrame,
    src: DataFrame,
    key: str,
    assignments: Mapping[str, str],
    order_col: str,
) -> DataFrame:
    """Set columns from a matching ``src`` row; the row count does not change.

    ``src`` is first reduced to one row per ``key`` (its lowest ``order_col``),
    so several matches never multiply target rows.  ``assignments`` maps a
    target column to a ``src`` column.  Unmatched rows keep their values.
    """
    picked = src.groupBy(key).agg(
        *[F.min_by(F.col(s), F.col(order_col)).alias(f"_src_{t}") for t, s in assignments.items()],
        F.lit(True).alias("_matched"),
    )
    joined = df.join(picked, key, "left")
    return joined.withColumns(
        {t: F.when(F.col("_matched"), F.col(f"_src_{t}")).otherwise(F.col(t)) for t in assignments}
    ).select(*df.columns)
