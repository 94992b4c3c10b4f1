"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times that the mix should take it.  Of
all rates under which every source gives its target number of words, entropy
balancing takes those that stay closest to one, in the sense of relative
entropy, and no higher than the limit of copies.  They are exponential tilts,
``exp(a * size)`` with one parameter for each source: a source that must grow
repeats its long documents, one that must shrink drops them.  Newton's method
finds the parameters from the convex dual problem.  The rates are then rounded
into whole copies so that each source meets its target in words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import ensure_checkpoint_dir, stored

#: The mix takes a document at most so many times.
MOST_COPIES = 3
#: Documents that are rounded together, about.
ROUNDED_TOGETHER = 20_000
_STEPS = 200
#: How near, as a share of its target, the words of each source come to it before rounding.
_PRECISION = 1e-9


def count_words(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of each source of ``sized`` (``source``, ``size``).

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share the words of all documents.  A target above ``MOST_COPIES`` times the
    source's size stops there, and what it leaves is shared by the others.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights))) + 1)
    # In order of the room that a source has for its weight, those that are full come first.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - full_before) / F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing))
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * MOST_COPIES)
        .withColumn("level", level)
        # Filling sources raises the level of the others while they are below it, and lowers it from there on.
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "documents",
                F.least(F.col("most"), F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def balanced_rates(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``tilt`` and ``mean``: a document of ``size`` words gets ``rate_of_size``.

    The dual problem has one unknown a source, the tilt at which the words taken meet the target.  Every Newton step is
    one aggregation over the documents, which are counted by source and size before, as equal sizes have equal rates.  A
    step that leaves the range known to hold the solution is replaced by halving the range.
    """
    counts = stored(sized.where("size > 0").groupBy(F.col("source").alias("of"), "size").agg(F.count("*").alias("n")), "source-mix")
    sources = counts.groupBy("of").agg(F.min("size").alias("shortest"), (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    full = F.log(F.lit(float(MOST_COPIES))) * F.col("mean") / F.col("shortest")  # from here on, all rates are at the limit
    least = F.log(F.col("target") / F.col("source_size")) * F.col("mean") / F.col("shortest")
    state = targets.where("target > 0").join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", "mean", F.least(F.lit(0.0), least).alias("low"), full.alias("high"),
        F.when(F.col("target") >= F.col("source_size") * MOST_COPIES * (1 - 1e-12), full).otherwise(F.lit(0.0)).alias("tilt"))
    rate = rate_of_size(F.col("size"))
    slope = F.when(rate < MOST_COPIES, rate).otherwise(F.lit(0.0)) * F.col("size") / F.col("mean")
    for _ in range(_STEPS):
        sums = state.join(counts, F.col("source").eqNullSafe(F.col("of"))).groupBy(F.col("source").alias("of")).agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("taken"), F.sum(F.col("n") * F.col("size") * slope).alias("slope"))
        judged = stored(state.join(sums, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
            "off", F.col("taken") - F.col("target")), "source-mix")
        if judged.where(F.abs("off") > _PRECISION * F.col("target")).isEmpty():
            break
        low = F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("off", "slope")
        state = judged.withColumns({"low": low, "high": high, "next": newton}).withColumn("tilt", F.when(
            (F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next")).otherwise(
                (F.col("low") + F.col("high")) / 2)).select(*state.columns)
    return state.select("source", "source_size", "target", "mean", "tilt")


def rate_of_size(size: Column) -> Column:
    """How often a document of ``size`` words is taken under its source's ``tilt``; texts without words never are."""
    tilted = F.exp(F.col("tilt") * size / F.col("mean"))
    return F.when(size > 0, F.least(tilted, F.lit(float(MOST_COPIES)))).otherwise(F.lit(0.0))


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies, from the longest document to the shortest: each time the choice that keeps the sum closer."""
    group = group.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
    copies, off = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        low = int(rate)
        less, more = off + (low - rate) * size, off + (low + 1 - rate) * size
        up = low < MOST_COPIES and abs(more) < abs(less)
        copies.append(low + up)
        off = more if up else less
    return group.assign(copies=np.array(copies, np.int32))[_MIXED]


_MIXED = ["doc_id", "size", "source_size", "target", "copies"]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """How often the mix takes each document, so that sources meet their target weights.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (0 to ``MOST_COPIES``), a row for each row of ``docs``.  The
    words taken of a source differ from its target by about the size of its
    shortest documents.  Null texts have size 0 and are not taken, nor are
    documents whose source is full of such.  Null sources form one source, the
    last.  The same rows give the same mix, in any order and partitioning.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    targets = stored(source_targets(sized, weights), "source-mix")
    tilts = balanced_rates(sized, targets).select(F.col("source").alias("tilted"), "tilt", "mean")
    rates = targets.join(tilts, F.col("source").eqNullSafe(F.col("tilted")), "left").withColumnRenamed("source", "of_source")
    order = F.xxhash64("doc_id", "size")
    groups = F.ceil(F.col("documents") / ROUNDED_TOGETHER)
    rated = (
        sized.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("rate", F.coalesce(rate_of_size(F.col("size")), F.lit(0.0)))
        .withColumn("order", order)
        .withColumn("part", F.pmod("order", groups))
        .select("doc_id", "source", "part", "order", "size", "source_size", "target", "rate")
    )
    return rated.groupBy("source", "part").applyInPandas(
        _rounded, "doc_id bigint, size bigint, source_size bigint, target double, copies int")

