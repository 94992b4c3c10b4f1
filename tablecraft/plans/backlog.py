"""Loading the improvement backlog into the project log.

The log's earlier rows are never rewritten: each load adds one part of its own
beside them, and failing rows go to a quarantine table with the rule they break.
A load that stopped and is run again replaces its own part, so the log is the one
that an uninterrupted run leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.plans.planning import backlog_rows, improvement_candidates
from tablecraft.sources.schemas import PROJECT_PROGRESS_SCHEMA
from tablecraft.sources.sinks import read_parts, write_part
from tablecraft.sources.workspace import stored

_PARTS_SCHEMA = T.StructType(PROJECT_PROGRESS_SCHEMA.fields + [T.StructField("part", T.StringType())])


def project_log(spark: SparkSession, existing: DataFrame, folder: str) -> DataFrame:
    """The project log: the ``existing`` rows and those of all loads into ``folder``."""
    return existing.unionByName(read_parts(spark, f"{folder}/log", PROJECT_PROGRESS_SCHEMA))


def load_backlog(
    spark: SparkSession,
    existing: DataFrame,
    water_source: DataFrame,
    well_pollution: DataFrame,
    visits: DataFrame,
    location: DataFrame,
    folder: str,
    name: str = "improvement-backlog",
) -> DataFrame:
    """Append the backlog to the project log and return the log.

    New rows go to ``folder/log`` and failing ones to ``folder/quarantine``, each as the part ``name``.  Ids
    continue from the largest among ``existing`` and the other loads.
    """
    others = read_parts(spark, f"{folder}/log", _PARTS_SCHEMA).where(F.col("part") != name)
    taken = existing.select("Project_id").unionByName(others.select("Project_id"))
    # read by both writes below
    candidates = stored(improvement_candidates(water_source, well_pollution, visits, location), "improvement-candidates")
    accepted, quarantined = backlog_rows(candidates, taken, water_source)
    write_part(quarantined, f"{folder}/quarantine", name)
    write_part(accepted, f"{folder}/log", name)
    return project_log(spark, existing, folder)
