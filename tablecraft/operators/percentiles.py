"""Exact percentiles of groups of any size.

Equal values are counted first.  The counts are then put in order over many tasks
(see ``ranking.running_totals``), which gives every value the positions that it takes
in the sorted group, so no task sorts or holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ranking import running_totals


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Mapping[str, float]) -> DataFrame:
    """One row for each ``group`` with a column for each of ``percents`` (name: share between 0 and 1).

    With n values sorted and numbered from 0, share p is the value at position p x (n - 1), interpolated between its
    neighbours.  NULL values do not count; a group without others is left out.  NULL is a group like others.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    placed = running_totals(counts, "_n", [F.col(value).asc()], group, "_upto")
    totals = placed.groupBy(F.col(group).alias("_group")).agg(F.max("_upto").alias("_total"))
    rows = placed.join(totals, placed[group].eqNullSafe(totals["_group"]))

    position = {name: F.col("_total").cast("double").__sub__(1) * p for name, p in percents.items()}
    at = lambda place: F.max(F.when((F.col("_upto") - F.col("_n") <= place) & (place < F.col("_upto")), F.col(value)))
    found = rows.groupBy(group).agg(
        *[at(F.floor(place)).alias(f"_{name}_low") for name, place in position.items()],
        *[at(F.ceil(place)).alias(f"_{name}_high") for name, place in position.items()],
        *[F.max(place - F.floor(place)).alias(f"_{name}_part") for name, place in position.items()])
    between = lambda n: F.col(f"_{n}_low") + (F.col(f"_{n}_high") - F.col(f"_{n}_low")) * F.col(f"_{n}_part")
    return found.select(group, *[between(name).alias(name) for name in percents])
