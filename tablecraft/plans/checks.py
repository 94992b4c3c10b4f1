"""Integrity checks on the project log, the auditor report and the visit log.

Each check returns the offending rows or keys and is empty when the rule
holds.  They use the generic operators of ``tablecraft.operators.integrity``
with the declared rules of each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.integrity import (
    cascade_delete,
    cascade_update,
    check_in,
    check_not_null,
    check_unique,
    orphans,
    width_violations,
)
from tablecraft.sources.schemas import AUDITOR_REPORT_WIDTHS, PROJECT_PROGRESS_WIDTHS, PROJECT_STATUSES


def progress_key_check(project_progress: DataFrame) -> DataFrame:
    """Project ids that are NULL or used by more than one row, with their row counts."""
    return check_unique(project_progress, ["Project_id"], "copies")


PROGRESS_KEY_CHECK_SQL = """
SELECT Project_id, CAST(count(*) AS BIGINT) AS copies FROM project_progress GROUP BY Project_id
HAVING count(*) > 1 OR Project_id IS NULL
"""


def progress_required_check(project_progress: DataFrame) -> DataFrame:
    """Project rows without a source id."""
    return check_not_null(project_progress, ["Project_id"], ["source_id"])


PROGRESS_REQUIRED_CHECK_SQL = "SELECT Project_id, source_id FROM project_progress WHERE source_id IS NULL"


def progress_status_check(project_progress: DataFrame) -> DataFrame:
    """Project rows whose non-NULL status is outside the allowed list (exact text)."""
    return check_in(project_progress, ["Project_id"], "Source_status", PROJECT_STATUSES)


PROGRESS_STATUS_CHECK_SQL = """
SELECT Project_id, Source_status FROM project_progress
WHERE Source_status IS NOT NULL AND Source_status NOT IN ('Backlog', 'In progress', 'Complete')
"""


def progress_length_check(project_progress: DataFrame) -> DataFrame:
    """(project, column) pairs whose value is longer than the declared width."""
    return width_violations(project_progress, ["Project_id"], PROJECT_PROGRESS_WIDTHS)


def _width_sql(table: str, id_col: str, widths: dict) -> str:
    return " UNION ALL ".join(
        f"SELECT {id_col}, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS value_length "
        f"FROM {table} WHERE length({c}) > {w}"
        for c, w in widths.items()
    )


PROGRESS_LENGTH_CHECK_SQL = _width_sql("project_progress", "Project_id", PROJECT_PROGRESS_WIDTHS)


def progress_orphan_check(project_progress: DataFrame, water_source: DataFrame) -> DataFrame:
    """Projects whose non-NULL source id matches no water source."""
    return orphans(project_progress, water_source, "source_id").select("Project_id", "source_id")


PROGRESS_ORPHAN_CHECK_SQL = """
SELECT Project_id, source_id FROM project_progress p
WHERE source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM water_source s WHERE s.source_id = p.source_id)
"""


def progress_cascade_delete(project_progress: DataFrame, deleted) -> DataFrame:
    """Project log without the projects of deleted sources."""
    return cascade_delete(project_progress, "source_id", deleted)


def progress_cascade_update(project_progress: DataFrame, renames) -> DataFrame:
    """Project log with renamed source ids carried over."""
    return cascade_update(project_progress, "source_id", renames)


def auditor_width_check(auditor_report: DataFrame) -> DataFrame:
    """(auditor row, column) pairs longer than the declared widths; repeated rows repeat."""
    return width_violations(auditor_report, ["location_id"], AUDITOR_REPORT_WIDTHS)


AUDITOR_WIDTH_CHECK_SQL = _width_sql("auditor_report", "location_id", AUDITOR_REPORT_WIDTHS)


def visits_repeated_records(visits: DataFrame) -> DataFrame:
    """Record ids stored in more than one visit row, with their row counts."""
    counts = visits.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


VISITS_REPEATED_RECORDS_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS copies FROM visits GROUP BY record_id HAVING count(*) > 1
"""


def visits_orphan_check(
    visits: DataFrame, location: DataFrame, water_source: DataFrame, employee: DataFrame
) -> DataFrame:
    """(record, reference) pairs where the visit's location, source or employee does not exist.

    Each reference is checked on its distinct values first, so the location
    visited over and over costs one key, not a third of the visit table in
    one task.
    """
    refs = [
        ("location_id", location, "location_id"),
        ("source_id", water_source, "source_id"),
        ("assigned_employee_id", employee, "assigned_employee_id"),
    ]
    found = None
    for col, parent, parent_key in refs:
        bad = orphans(visits.select("record_id", col), parent, col, parent_key).select(
            "record_id", F.lit(col).alias("column_name")
        )
        found = bad if found is None else found.unionByName(bad)
    return found.distinct()


VISITS_ORPHAN_CHECK_SQL = """
SELECT DISTINCT record_id, 'location_id' AS column_name FROM visits v
  WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location l WHERE l.location_id = v.location_id)
UNION
SELECT DISTINCT record_id, 'source_id' FROM visits v
  WHERE source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM water_source s WHERE s.source_id = v.source_id)
UNION
SELECT DISTINCT record_id, 'assigned_employee_id' FROM visits v
  WHERE assigned_employee_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.assigned_employee_id = v.assigned_employee_id)
"""


def record_link_check(visits: DataFrame, water_quality: DataFrame) -> DataFrame:
    """Record ids present in only one of visits and water_quality, and which one lacks it.

    One aggregation over the union of both key sets (combined map-side)
    instead of two anti joins.
    """
    keys = visits.select("record_id", F.lit(True).alias("_v"), F.lit(False).alias("_q")).unionByName(
        water_quality.select("record_id", F.lit(False).alias("_v"), F.lit(True).alias("_q"))
    )
    seen = keys.filter(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.bool_or("_v").alias("_v"), F.bool_or("_q").alias("_q")
    )
    return seen.filter(F.col("_v") != F.col("_q")).select(
        "record_id", F.when(F.col("_v"), F.lit("water_quality")).otherwise(F.lit("visits")).alias("missing_from")
    )


RECORD_LINK_CHECK_SQL = """
SELECT DISTINCT record_id, 'water_quality' AS missing_from FROM visits
  WHERE record_id NOT IN (SELECT record_id FROM water_quality)
UNION
SELECT DISTINCT record_id, 'visits' FROM water_quality WHERE record_id NOT IN (SELECT record_id FROM visits)
"""


# Default deletion: the sources the log names that the source table no longer holds.
PROGRESS_CASCADE_DELETE_SQL = """
SELECT * FROM project_progress
WHERE source_id IS NULL OR source_id IN (SELECT source_id FROM water_source)
"""

# Default renaming: every source id re-coded to upper case where that differs.
PROGRESS_CASCADE_UPDATE_SQL = """
SELECT * REPLACE (CASE WHEN source_id IN (SELECT source_id FROM water_source WHERE upper(source_id) <> source_id)
                       THEN upper(source_id) ELSE source_id END AS source_id)
FROM project_progress
"""
