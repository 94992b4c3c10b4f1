"""Conditional aggregates: category shares, means that skip a sentinel, cross-tabs.

Each report is a single grouped aggregation: the group total and every
category's part are computed in the same pass, so the joined input is
evaluated once and the only shuffle carries partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.numeric import ratio_rounded, share_pct


def category_shares(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    weight: str,
    categories: Sequence[str],
) -> DataFrame:
    """Per group of non-NULL ``keys``, each category's whole-number share of the weight.

    The total covers every category, listed or not; a listed category absent
    from a group gets 0; a group whose total is 0 or NULL gets NULL shares.
    Shares are rounded half away from zero from the exact ratio and need not
    add up to 100.
    """
    present = None
    for k in keys:
        present = F.col(k).isNotNull() if present is None else present & F.col(k).isNotNull()
    w = F.col(weight).cast("bigint")
    parts = [
        F.coalesce(F.sum(F.when(F.col(category) == F.lit(c), w)), F.lit(0)).alias(f"_part_{i}")
        for i, c in enumerate(categories)
    ]
    grouped = df.filter(present).groupBy(*keys).agg(F.sum(w).alias("_total"), *parts)
    shares = [share_pct(F.col(f"_part_{i}"), F.col("_total")).alias(c) for i, c in enumerate(categories)]
    return grouped.select(*keys, *shares)


def mean_skipping(value: str | Column, skip=0) -> Column:
    """Aggregate: mean of ``value`` ignoring NULL and the ``skip`` sentinel (not rounded)."""
    v = F.col(value) if isinstance(value, str) else value
    kept = F.when(v != F.lit(skip), v)
    return F.try_divide(F.sum(kept.cast("bigint")).cast("double"), F.count(kept).cast("double"))


def rounded_mean_skipping(value: str | Column, skip=0, where: Column | None = None) -> Column:
    """Aggregate: mean of ``value`` ignoring NULL and ``skip``, rounded half away from zero.

    With ``where`` only rows meeting it count.  NULL when nothing is left.
    """
    v = F.col(value) if isinstance(value, str) else value
    cond = v != F.lit(skip)
    if where is not None:
        cond = cond & where
    kept = F.when(cond, v.cast("bigint"))
    return ratio_rounded(F.sum(kept), F.count(kept))


def crosstab_rounded_mean(
    df: DataFrame,
    row_key: Column,
    row_name: str,
    col_key: Column,
    col_values: Sequence[str],
    value: str,
    skip=0,
) -> DataFrame:
    """Cross-tab of the rounded mean of ``value`` (skipping ``skip``).

    One row per ``row_key`` value, one column per entry of ``col_values``
    (cells without values are NULL).  The columns are conditional aggregates
    of one ``groupBy``, so the table is read and shuffled once.
    """
    keyed = df.select(row_key.alias(row_name), col_key.alias("_ck"), F.col(value))
    cells = [
        rounded_mean_skipping(value, skip, where=F.col("_ck") == F.lit(c)).alias(c) for c in col_values
    ]
    return keyed.groupBy(row_name).agg(*cells)
