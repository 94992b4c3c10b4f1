"""Numbering, ranking and neighbours without single-task windows.

A window partitioned by a low-cardinality key (five source types) or with no
partition at all sends every row of a group to one task.  ``number_rows``
instead range-partitions on the full sort key, numbers rows inside each range
partition, and adds the counts of earlier partitions of the same group; a
group of any size is spread over many tasks.  Only the per-(partition, group)
counts go through a window, and they number at most partitions + groups rows.
The tagged rows are checkpointed once, into the session's shared checkpoint
folder, so the counts and the numbers are read from one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources.workspace import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_cols: Sequence[str] = (),
    out: str = "row_num",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` (bigint) = 1, 2, 3, ... within each ``partition_cols`` group in ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(...).orderBy(...))``
    (NULL partition values form their own group); end ``order`` with a unique
    column for a deterministic numbering.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(partition_cols)
    keys = [F.col(c).asc_nulls_first() for c in group] + list(order)
    # With an explicit partition count adaptive execution keeps the range
    # partitions as asked (it does not coalesce them).
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1))
    )
    # Positions are read twice (counts, then numbers).  A second evaluation
    # may draw different range bounds, so the tagged rows are materialized
    # once, in the shared checkpoint folder, and both reads use that copy.
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint()
    stats = tagged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_part") if group else Window.orderBy("_part")
    stats = stats.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    s = stats.alias("_s")
    t = tagged.alias("_t")
    cond = F.col("_t._part") == F.col("_s._part")
    for c in group:
        cond = cond & F.col(f"_t.{c}").eqNullSafe(F.col(f"_s.{c}"))
    joined = t.join(s, cond, "inner")
    number = (F.col("_s._before") + F.col("_t._pos") - F.col("_s._first") + 1).cast("bigint")
    return joined.select(*[F.col(f"_t.{c}").alias(c) for c in df.columns], number.alias(out))


def running_totals(df: DataFrame, weight: str, order: Sequence[Column], group: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``weight`` over the rows of the same ``group`` up to this one in ``order``.

    Like ``number_rows``, rows are put in order over many tasks: sums within range partitions, plus the totals of
    earlier partitions.  ``order`` must not have ties within a group; NULL is a group like others.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # kept once, as another evaluation may draw other bounds
    dealt = df.repartitionByRange(n, F.col(group).asc_nulls_first(), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_group").orderBy("_earlier").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(F.col("_part").alias("_earlier"), F.col(group).alias("_group")).agg(F.sum(weight).alias("_sum"))
    parts = parts.select("_earlier", "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    joined = dealt.withColumn("_here", F.sum(weight).over(here)).join(
        parts, (F.col("_part") == F.col("_earlier")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*df.columns, (F.col("_before") + F.col("_here")).alias(out))


def rank_aggregated(
    df: DataFrame,
    value_col: str,
    out: str,
    dense: bool = False,
    descending: bool = True,
) -> DataFrame:
    """Rank the rows of an aggregated table by ``value_col``.

    Equal values share a rank; ``dense=False`` leaves gaps (1, 1, 3) like
    ``rank()``, ``dense=True`` does not (1, 1, 2).  NULL values rank last.
    The window runs over the distinct values only; for a count column their
    number is at most sqrt(2 * rows counted), since distinct counts add up to
    at most the number of rows.
    """
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    values = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_mult"))
    w = Window.orderBy(order)
    if dense:
        ranks = values.withColumn(out, F.row_number().over(w))
    else:
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranks = values.withColumn(out, (F.sum("_mult").over(running) - F.col("_mult") + 1))
    ranks = ranks.select(F.col(value_col).alias("_v"), F.col(out).cast("int").alias(out))
    joined = df.join(ranks, df[value_col].eqNullSafe(ranks["_v"]), "inner")
    return joined.drop("_v")


def neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    prev_cols: dict[str, str],
    next_cols: dict[str, str],
) -> DataFrame:
    """Previous and next row values within each group (lag/lead by one).

    ``prev_cols`` and ``next_cols`` map a source column to the output column
    holding its value on the previous / next row (NULL at the ends).  A group is
    sorted within one task, so the groups should be small beside the table.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    outs = [F.lag(src).over(window).alias(dst) for src, dst in prev_cols.items()]
    outs += [F.lead(src).over(window).alias(dst) for src, dst in next_cols.items()]
    return df.select(*df.columns, *outs)
