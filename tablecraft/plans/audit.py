"""Audit reconciliation: survey scores against an independent auditor.

An auditor's row for a location is compared with the first survey visit to
that location.  The audit covers a few percent of locations, so the pairing
starts from the auditor side; first visits are reduced to one row per record
before any join, and the pairs are a small fraction of the visit table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.dedupe import distinct_records
from tablecraft.operators.integrity import width_violations
from tablecraft.plans.sqltext import FIRST_VISITS_SQL
from tablecraft.sources.schemas import AUDITOR_REPORT_WIDTHS
from tablecraft.sources.sinks import snapshot, write_table

MISMATCH_VIEW = "incorrect_records"


def first_visits(visits: DataFrame, cluster_by: str | None = "location_id") -> DataFrame:
    """Visits with ``visit_count`` 1, each record once (filter applied before the dedupe).

    With ``cluster_by`` the rows are hash-partitioned on that column before
    the dedupe; the dedupe accepts that partitioning, so a following join on
    the same column needs no further shuffle.  First visits are about one per
    location, so partitioning them by location is even.
    """
    rows = visits.filter(F.col("visit_count") == 1)
    if cluster_by is not None and not rows.isStreaming:
        rows = rows.repartition(cluster_by)
    return distinct_records(rows, "record_id")


def distinct_audits(auditor_report: DataFrame) -> DataFrame:
    """Auditor rows with exact repeats removed, partitioned by location for the pairing join."""
    rows = auditor_report if auditor_report.isStreaming else auditor_report.repartition("location_id")
    return rows.distinct()


def score_pairs(auditor_report: DataFrame, visits: DataFrame, water_quality: DataFrame) -> DataFrame:
    """Audited first visits: one row per (distinct auditor row, first visit of its location).

    Columns: location_id, auditor_source, auditor_score, statements, record_id,
    assigned_employee_id, time_of_record, surveyor_score.  Scores may be NULL.
    """
    audits = distinct_audits(auditor_report).select(
        "location_id",
        F.col("type_of_water_source").alias("auditor_source"),
        F.col("true_water_source_score").alias("auditor_score"),
        "statements",
    )
    fv = first_visits(visits.select("record_id", "location_id", "visit_count", "assigned_employee_id", "time_of_record"))
    scores = water_quality.select("record_id", F.col("subjective_quality_score").alias("surveyor_score"))
    return (
        audits.join(fv.drop("visit_count"), "location_id", "inner")
        .join(scores, "record_id", "inner")
    )


def audit_mismatches(
    auditor_report: DataFrame, visits: DataFrame, water_quality: DataFrame, employee: DataFrame
) -> DataFrame:
    """Audited first visits whose surveyor score differs from the auditor's.

    A NULL score on either side is no mismatch.  Different auditor rows for
    one location each count; no cap on the result.
    """
    staff = employee.select("assigned_employee_id", "employee_name")
    pairs = score_pairs(auditor_report, visits, water_quality).join(staff, "assigned_employee_id", "inner")
    return pairs.filter(F.col("auditor_score") != F.col("surveyor_score")).select(
        "location_id", "auditor_source", "auditor_score", "surveyor_score", "record_id", "employee_name", "statements"
    )


AUDIT_PAIRS_SQL = f"""
SELECT a.location_id, a.type_of_water_source AS auditor_source, a.true_water_source_score AS auditor_score,
       a.statements, v.record_id, v.assigned_employee_id, q.subjective_quality_score AS surveyor_score
FROM (SELECT DISTINCT * FROM auditor_report) a
JOIN {FIRST_VISITS_SQL} v ON a.location_id = v.location_id
JOIN water_quality q ON v.record_id = q.record_id
"""

AUDIT_MISMATCHES_SQL = f"""
SELECT p.location_id, p.auditor_source, p.auditor_score, p.surveyor_score, p.record_id, e.employee_name, p.statements
FROM ({AUDIT_PAIRS_SQL}) p JOIN employee e ON p.assigned_employee_id = e.assigned_employee_id
WHERE p.auditor_score <> p.surveyor_score
"""


def audit_error_counts(mismatches: DataFrame) -> DataFrame:
    """Mismatches per employee name; namesakes merge, the NULL-name group counts 0."""
    return mismatches.groupBy("employee_name").agg(F.count("employee_name").alias("number_of_mistakes"))


AUDIT_ERROR_COUNTS_SQL = f"""
SELECT employee_name, CAST(count(employee_name) AS BIGINT) AS number_of_mistakes
FROM ({AUDIT_MISMATCHES_SQL}) GROUP BY employee_name
"""


def audit_mean_errors(counts: DataFrame) -> DataFrame:
    """Mean of the per-name mismatch counts (NULL when there is no mismatch)."""
    return counts.agg(F.avg(F.col("number_of_mistakes").cast("double")).alias("avg_error_count"))


AUDIT_MEAN_ERRORS_SQL = f"""
SELECT CAST(avg(number_of_mistakes) AS DOUBLE) AS avg_error_count FROM ({AUDIT_ERROR_COUNTS_SQL})
"""


def audit_suspects(counts: DataFrame) -> DataFrame:
    """Names whose mismatch count is strictly above the mean count.

    The mean is an uncorrelated scalar subquery over the counts table.
    """
    mean = audit_mean_errors(counts).scalar()
    return counts.filter(F.col("number_of_mistakes") > mean).select("employee_name", "number_of_mistakes")


AUDIT_SUSPECTS_SQL = f"""
SELECT employee_name, number_of_mistakes FROM ({AUDIT_ERROR_COUNTS_SQL})
WHERE number_of_mistakes > ({AUDIT_MEAN_ERRORS_SQL})
"""


def audit_evidence(mismatches: DataFrame, suspects: DataFrame) -> DataFrame:
    """Location, record, name and statement of every mismatch by a suspect."""
    names = suspects.select("employee_name")
    return mismatches.join(names, "employee_name", "left_semi").select(
        "location_id", "record_id", "employee_name", "statements"
    )


def audit_reconciliation(
    spark: SparkSession,
    auditor_report: DataFrame,
    visits: DataFrame,
    water_quality: DataFrame,
    employee: DataFrame,
    widths_folder: str | None = None,
) -> DataFrame:
    """Every mismatch recorded by a surveyor whose mismatch count is above the mean.

    Report values over their declared widths are kept whole; with ``widths_folder`` they are listed in a table there.

    The mismatch set is published as the view ``incorrect_records``; the
    counts and the evidence both read that view, and it is a snapshot
    (checkpointed once in the shared folder) so the four-table join runs
    once for both.
    """
    if widths_folder is not None:
        write_table(width_violations(auditor_report, ["location_id"], AUDITOR_REPORT_WIDTHS), widths_folder)
    mismatches = audit_mismatches(auditor_report, visits, water_quality, employee)
    published = snapshot(mismatches, MISMATCH_VIEW)
    suspects = audit_suspects(audit_error_counts(published))
    return audit_evidence(published, suspects)


AUDIT_RECONCILIATION_SQL = f"""
SELECT location_id, record_id, employee_name, statements FROM ({AUDIT_MISMATCHES_SQL})
WHERE employee_name IN (SELECT employee_name FROM ({AUDIT_SUSPECTS_SQL}))
"""


def audit_agreement_rate(auditor_report: DataFrame, visits: DataFrame, water_quality: DataFrame) -> DataFrame:
    """Pairs with both scores, how many agree, and the percentage that agree (not rounded)."""
    pairs = score_pairs(auditor_report, visits, water_quality).filter(
        F.col("auditor_score").isNotNull() & F.col("surveyor_score").isNotNull()
    )
    agg = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("auditor_score") == F.col("surveyor_score")).alias("agreeing"),
    )
    return agg.withColumn(
        "pct_agree", F.try_divide((F.col("agreeing") * 100).cast("double"), F.col("pairs").cast("double"))
    ).select("pairs", "agreeing", "pct_agree")


AUDIT_AGREEMENT_RATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE auditor_score = surveyor_score) AS BIGINT) AS agreeing,
       CAST(100 * count(*) FILTER (WHERE auditor_score = surveyor_score) AS DOUBLE)
         / CAST(nullif(count(*), 0) AS DOUBLE) AS pct_agree
FROM ({AUDIT_PAIRS_SQL}) WHERE auditor_score IS NOT NULL AND surveyor_score IS NOT NULL
"""


def employee_audit_scorecard(
    auditor_report: DataFrame, visits: DataFrame, water_quality: DataFrame, employee: DataFrame
) -> DataFrame:
    """Per employee id: audited first visits, mismatches and mismatch percentage (namesakes separate)."""
    staff = employee.select("assigned_employee_id", "employee_name")
    pairs = (
        score_pairs(auditor_report, visits, water_quality)
        .filter(F.col("auditor_score").isNotNull() & F.col("surveyor_score").isNotNull())
        .select("assigned_employee_id", "auditor_score", "surveyor_score")
    )
    per_id = pairs.groupBy("assigned_employee_id").agg(
        F.count(F.lit(1)).alias("audited"),
        F.count_if(F.col("auditor_score") != F.col("surveyor_score")).alias("mismatches"),
    )
    return per_id.join(staff, "assigned_employee_id", "inner").select(
        "assigned_employee_id",
        "employee_name",
        "audited",
        "mismatches",
        ((F.col("mismatches") * 100).cast("double") / F.col("audited").cast("double")).alias("mismatch_pct"),
    )


EMPLOYEE_AUDIT_SCORECARD_SQL = f"""
SELECT p.assigned_employee_id, e.employee_name, CAST(count(*) AS BIGINT) AS audited,
       CAST(count(*) FILTER (WHERE auditor_score <> surveyor_score) AS BIGINT) AS mismatches,
       CAST(100 * count(*) FILTER (WHERE auditor_score <> surveyor_score) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS mismatch_pct
FROM ({AUDIT_PAIRS_SQL}) p JOIN employee e ON p.assigned_employee_id = e.assigned_employee_id
WHERE auditor_score IS NOT NULL AND surveyor_score IS NOT NULL
GROUP BY p.assigned_employee_id, e.employee_name
"""


def audit_coverage(auditor_report: DataFrame, visits: DataFrame) -> DataFrame:
    """Per location in the audit or with a first visit: audited, first_visited.

    Built as a union of flagged keys and one aggregation (map-side combined)
    instead of a full outer join of two deduplicated sides.
    """
    audited = auditor_report.select("location_id", F.lit(True).alias("audited"), F.lit(False).alias("first_visited"))
    visited = visits.filter(F.col("visit_count") == 1).select(
        "location_id", F.lit(False).alias("audited"), F.lit(True).alias("first_visited")
    )
    return (
        audited.unionByName(visited)
        .groupBy("location_id")
        .agg(F.bool_or("audited").alias("audited"), F.bool_or("first_visited").alias("first_visited"))
    )


AUDIT_COVERAGE_SQL = """
SELECT location_id, bool_or(audited) AS audited, bool_or(first_visited) AS first_visited FROM (
  SELECT location_id, true AS audited, false AS first_visited FROM auditor_report
  UNION ALL
  SELECT location_id, false, true FROM visits WHERE visit_count = 1)
GROUP BY location_id
"""


def employee_error_trend(
    auditor_report: DataFrame, visits: DataFrame, water_quality: DataFrame, employee: DataFrame
) -> DataFrame:
    """Per employee id and calendar month of the visit: audited first visits and mismatches.

    Pairs need both scores; months without an audited visit have no row.
    """
    staff = employee.select("assigned_employee_id", "employee_name")
    pairs = score_pairs(auditor_report, visits, water_quality).filter(
        F.col("auditor_score").isNotNull() & F.col("surveyor_score").isNotNull()
    )
    per_month = pairs.groupBy(
        "assigned_employee_id", F.trunc(F.to_date("time_of_record"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("audited"),
        F.count_if(F.col("auditor_score") != F.col("surveyor_score")).alias("mismatches"),
    )
    return per_month.join(staff, "assigned_employee_id", "inner").select(
        "assigned_employee_id", "employee_name", "month", "audited", "mismatches"
    )


EMPLOYEE_ERROR_TREND_SQL = f"""
SELECT p.assigned_employee_id, e.employee_name, CAST(date_trunc('month', p.time_of_record) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS audited,
       CAST(count(*) FILTER (WHERE auditor_score <> surveyor_score) AS BIGINT) AS mismatches
FROM (SELECT a.true_water_source_score AS auditor_score, q.subjective_quality_score AS surveyor_score,
             v.assigned_employee_id, v.time_of_record
      FROM (SELECT DISTINCT * FROM auditor_report) a
      JOIN {FIRST_VISITS_SQL} v ON a.location_id = v.location_id
      JOIN water_quality q ON v.record_id = q.record_id) p
JOIN employee e ON p.assigned_employee_id = e.assigned_employee_id
WHERE auditor_score IS NOT NULL AND surveyor_score IS NOT NULL
GROUP BY 1, 2, 3
"""
