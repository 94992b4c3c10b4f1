"""Dataset inventory: the row count of each table and a profile of every column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its lower-case name and stored row count (repeats included).

    Each count is a global aggregate over a scan that reads no columns.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("housing", "employee", "location", "water_source", "visits", "water_quality", "well_pollution",
              "auditor_report", "project_progress")
)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing, blank, padded, distinct and most frequent values of every column of ``tables``.

    Each column is read once, by itself: its values are counted in their own type, and the profile is made from those
    counts.  So a frequent value is summed up before the shuffle, and a task holds the values of one column at most.
    Lengths and spaces are given for text columns only.
    """
    return reduce(DataFrame.unionByName, [_profile(name, table, f) for name, table in tables.items() for f in table.schema.fields])


def _profile(name: str, table: DataFrame, field: T.StructField) -> DataFrame:
    value = F.col("value")
    # as text, since grouping takes 0.0 and -0.0 for one value
    own = F.col(f"`{field.name}`").cast("string") if isinstance(field.dataType, T.FractionalType) else F.col(f"`{field.name}`")
    counts = table.select(own.alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n")).otherwise(0)), F.lit(0))
    texts = {"blank_count": F.lit(None).cast("long"), "padded_count": F.lit(None).cast("long"),
             "min_length": F.lit(None).cast("int"), "max_length": F.lit(None).cast("int")}
    if isinstance(field.dataType, T.StringType):
        blank = value.isNotNull() & (F.trim(value) == "")
        texts = {"blank_count": total(blank), "padded_count": total((value != F.trim(value)) & ~blank),
                 "min_length": F.min(F.length(value)), "max_length": F.max(F.length(value))}
    found = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), total(value.isNull()).alias("null_count"),
        F.count("value").alias("distinct_count"), F.coalesce(F.max(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("top_count"),
        *[column.alias(c) for c, column in texts.items()])
    return found.select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), *found.columns)
