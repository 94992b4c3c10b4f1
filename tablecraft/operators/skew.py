"""Joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task.  When the large side may
have a hot key (one location with a third of all visits, one parcel with a
third of all sales) and the other side is small, the large side's rows get a
deterministic salt in ``[0, buckets)`` and the small side is replicated once
per salt; the join then runs on (key, salt), so a hot key is spread over
``buckets`` tasks.  The small side grows ``buckets`` times, so use these only
where it is a small fraction of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def _salted(big: DataFrame, buckets: int) -> DataFrame:
    return big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(buckets)))


def _replicated(small: DataFrame, buckets: int) -> DataFrame:
    return small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "inner",
    buckets: int = DEFAULT_SALT_BUCKETS,
    extra=None,
) -> DataFrame:
    """Join ``big`` with ``small`` on ``on`` = [(big column, small column), ...].

    ``how`` is ``inner`` or ``left_semi`` (the row-preserving joins of the
    large side that salting keeps exact).  ``extra`` is an optional function
    of (big, small) returning an additional join condition.  Column names of
    the two sides must not clash except on the salt.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError("salted joins support inner and left_semi")
    b = _salted(big, buckets).alias("_b")
    s = _replicated(small, buckets).alias("_s")
    cond = F.col("_b._salt") == F.col("_s._salt")
    for bc, sc in on:
        cond = cond & (F.col(f"_b.{bc}") == F.col(f"_s.{sc}"))
    if extra is not None:
        cond = cond & extra(b, s)
    joined = b.join(s, cond, how)
    if how == "left_semi":
        return joined.select(*[F.col(f"_b.{c}").alias(c) for c in big.columns])
    return joined.select(
        *[F.col(f"_b.{c}").alias(c) for c in big.columns],
        *[F.col(f"_s.{c}").alias(c) for c in small.columns],
    )


# A key is hot when it holds more than 1/MAX_HOT_KEYS of the rows, so there
# are fewer than MAX_HOT_KEYS hot keys: a set small enough to broadcast.
MAX_HOT_KEYS = 1000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL ``key`` (column ``_n``), combined map-side."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def hot_keys(df: DataFrame, key: str, max_hot: int = MAX_HOT_KEYS, counts: DataFrame | None = None) -> DataFrame:
    """Keys of ``df`` holding more than 1/``max_hot`` of its rows (fewer than ``max_hot`` keys).

    From ``counts`` (``key_counts(df, key)``) when given; the total is a
    scalar subquery over the counts.
    """
    counts = key_counts(df, key) if counts is None else counts
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") * F.lit(max_hot) > total).select(key)


def join_split_hot(df: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """``df.join(dim, key, how)`` for a ``dim`` with one row per key, safe for hot keys in ``df``.

    The ``dim`` rows of hot keys (fewer than ``max_hot``, since ``dim`` is
    unique per key) are broadcast to the rows that carry them; all other rows
    take an ordinary shuffled join, where no key is hot.  ``how`` is
    ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_split_hot supports inner and left joins")
    hot = F.broadcast(hot_keys(df, key, max_hot))
    dim_hot = F.broadcast(dim.join(hot, key, "left_semi"))
    hot_rows = df.join(hot, key, "left_semi").join(dim_hot, key, how)
    cold_rows = df.join(hot, key, "left_anti").join(dim, key, how)
    cols = hot_rows.columns
    return hot_rows.unionByName(cold_rows.select(*cols))
