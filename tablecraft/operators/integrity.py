"""Data-quality checks and constraint actions, run as distributed jobs.

Parquet does not enforce keys, NOT NULL, CHECK or foreign keys, so each
declared rule becomes a job that returns the offending rows or keys (empty
when the rule holds), plus the actions a database would apply on change
(cascades, defaults, generated ids).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.operators.ranking import number_rows


def check_unique(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else null_key | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counts.filter((F.col(count_col) > 1) | null_key)


def check_not_null(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Rows missing a required value: ``id_cols`` and the checked ``cols``."""
    missing = None
    for c in cols:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    return df.filter(missing).select(*id_cols, *[c for c in cols if c not in id_cols])


def check_in(df: DataFrame, id_cols: Sequence[str], col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``allowed`` (exact comparison; NULL passes)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed))).select(*id_cols, col)


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """The names of all rules that a row breaks, in order; ``rules`` maps names to conditions that are true where broken.

    A condition that is NULL is not broken, as in a declared check.
    """
    return F.filter(F.array(*[F.when(condition, name) for name, condition in rules.items()]), lambda name: name.isNotNull())


def width_violations(
    df: DataFrame, id_cols: Sequence[str], widths: Mapping[str, int]
) -> DataFrame:
    """One row per (row, column) whose value is longer than its declared width.

    Lengths are in characters, spaces counted; NULL passes.  Output columns:
    ``id_cols``, ``column_name`` and ``value_length``.
    """
    entry = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("value_length", T.IntegerType())])
    cells = [
        F.when(F.length(F.col(c)) > w, F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("value_length")))
        for c, w in widths.items()
    ]
    found = F.filter(F.array(*cells).cast(T.ArrayType(entry)), lambda s: s.isNotNull())
    return df.select(*id_cols, F.explode(found).alias("_v")).select(*id_cols, "_v.column_name", "_v.value_length")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (exact comparison).

    One anti join; adaptive execution splits a key that holds a large share of
    the child rows.
    """
    known = parent.select(F.col(parent_key or child_key).alias(child_key))
    return child.filter(F.col(child_key).isNotNull()).join(known, child_key, "left_anti").select(*child.columns)


def _param_table(df: DataFrame, rows, schema: T.StructType) -> DataFrame:
    return df.sparkSession.createDataFrame(list(rows), schema)


def cascade_delete(child: DataFrame, key: str, deleted) -> DataFrame:
    """Remove the child rows whose ``key`` is among ``deleted`` parent keys.

    ``deleted`` is a list of key values or a one-column DataFrame.  Rows with
    a NULL key stay.
    """
    if isinstance(deleted, DataFrame):
        gone = deleted.select(F.col(deleted.columns[0]).alias("_k"))
    else:
        values = sorted({v for v in deleted if v is not None})
        gone = _param_table(child, [(v,) for v in values], T.StructType([T.StructField("_k", child.schema[key].dataType)]))
    return child.join(gone, child[key] == gone["_k"], "left_anti")


def cascade_update(child: DataFrame, key: str, renames) -> DataFrame:
    """Carry changed parent keys into the child: ``key`` equal to an old value becomes the new one.

    ``renames`` is a list of (old, new) pairs with distinct old values, or a
    two-column DataFrame.  Other values and NULL stay; the row count is unchanged.
    """
    if isinstance(renames, DataFrame):
        old, new = renames.columns[:2]
        mapping = renames.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    else:
        pairs = dict(renames)
        dtype = child.schema[key].dataType
        schema = T.StructType([T.StructField("_old", dtype), T.StructField("_new", dtype)])
        mapping = _param_table(child, sorted(pairs.items()), schema)
    joined = child.join(mapping, child[key] == mapping["_old"], "left")
    return joined.withColumn(key, F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(key))).select(
        *child.columns
    )


def with_defaults(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """Align ``df`` to ``schema``: columns it lacks get their default (or NULL).

    Columns ``df`` has keep their values, an explicit NULL included.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_ids(df: DataFrame, order: Sequence[Column], out: str, start: Column | int) -> DataFrame:
    """Give rows consecutive ids ``start + 1, start + 2, ...`` in ``order``.

    Numbering is distributed (see ``number_rows``), so it does not depend on
    how the input is partitioned and never funnels all rows into one task.
    """
    numbered = number_rows(df, order, out="_n")
    base = F.lit(start) if isinstance(start, int) else start
    return numbered.withColumn(out, (base + F.col("_n")).cast("bigint")).drop("_n")
