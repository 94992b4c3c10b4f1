"""Reports on the survey's fieldwork: late records, doubtful presence, wrong scores, missed pollution, effect of repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.rewrite import update_from
from tablecraft.plans.planning import WELL_LATEST_TEST_SQL, well_latest_test

#: Days after a visit at which a day's figures are looked at.
DELAY_DAYS = {"within_1_day": 1, "within_7_days": 7, "within_30_days": 30}

#: Biological contamination above which a test should not have passed as clean.
DEFAULT_LIMIT = 0.01

#: What completing a project makes of a source: (type, improvement) to new type.
REPAIRED_TYPES = {
    ("river", "Drill well"): "well",
    ("tap_in_home_broken", "Diagnose local infrastructure"): "tap_in_home",
}


def visit_delay_report(visits: DataFrame, visit_arrivals: DataFrame) -> DataFrame:
    """Per visit date, how many visits had reached the office after 1, 7 and 30 days, and when the last one did.

    A visit counts once, as received at its first arrival.  Periods are of 24 hours.
    """
    made = visits.select("record_id", "time_of_record").distinct()
    received = visit_arrivals.groupBy("record_id").agg(F.min("received_at").alias("received_at"))
    within = lambda days: F.count_if(F.col("received_at") <= F.col("time_of_record") + F.expr(f"INTERVAL {days * 24} HOURS"))
    return made.join(received, "record_id", "left").groupBy(F.to_date("time_of_record").alias("visit_date")).agg(
        F.count("*").alias("visits"), *[within(days).alias(name) for name, days in DELAY_DAYS.items()],
        F.count_if(F.col("received_at").isNull()).alias("never_received"), F.max("received_at").alias("last_received"))


VISIT_DELAY_REPORT_SQL = f"""
SELECT CAST(time_of_record AS DATE) AS visit_date, count(*) AS visits,
  {", ".join(f"count(*) FILTER (received_at - time_of_record <= to_hours({d * 24})) AS {n}" for n, d in DELAY_DAYS.items())},
  count(*) FILTER (received_at IS NULL) AS never_received, max(received_at) AS last_received
FROM (SELECT DISTINCT record_id, time_of_record FROM visits)
LEFT JOIN (SELECT record_id, min(received_at) AS received_at FROM visit_arrivals GROUP BY record_id) USING (record_id)
GROUP BY 1
"""


def surveyor_double_presence(visits: DataFrame, employee: DataFrame) -> DataFrame:
    """Moments at which one surveyor recorded visits at several locations.

    Spark counts the distinct locations and records of a moment in two steps, first by their values, so a surveyor
    with a large share of the visits is spread over many tasks.
    """
    moments = visits.groupBy("assigned_employee_id", "time_of_record").agg(
        F.count_distinct("location_id").alias("locations"), F.count_distinct("record_id").alias("records"))
    names = employee.select("assigned_employee_id", "employee_name")
    return moments.where("locations >= 2").join(names, "assigned_employee_id", "left").select(
        "assigned_employee_id", "time_of_record", "employee_name", "locations", "records")


SURVEYOR_DOUBLE_PRESENCE_SQL = """
SELECT assigned_employee_id, time_of_record, employee_name, locations, records FROM (
  SELECT assigned_employee_id, time_of_record, count(DISTINCT location_id) AS locations, count(DISTINCT record_id) AS records
  FROM visits GROUP BY ALL HAVING count(DISTINCT location_id) >= 2)
LEFT JOIN employee USING (assigned_employee_id)
"""


def audited_scores(visits: DataFrame, auditor_report: DataFrame) -> DataFrame:
    """The auditor's score for each first visit whose location's audits agree: ``record_id`` and ``audited_score``."""
    agreed = auditor_report.groupBy("location_id").agg(
        F.min("true_water_source_score").alias("audited_score"), F.max("true_water_source_score").alias("_highest"))
    first = visits.where("visit_count = 1").select("record_id", "location_id").distinct()
    return first.join(agreed.where("audited_score = _highest"), "location_id").select("record_id", "audited_score")


def quality_score_correction(water_quality: DataFrame, audited: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores with the auditor's in place of wrong ones, record of the changes) from ``audited_scores``.

    Rows without an audited score stay as they are, and the row count does not change; on its own output the job
    changes nothing.
    """
    score = "subjective_quality_score"
    corrected = update_from(water_quality, audited, "record_id", {score: "audited_score"}, "audited_score")
    changes = water_quality.join(audited, "record_id").where(~F.col(score).eqNullSafe(F.col("audited_score"))).select(
        "record_id", F.col(score).alias("old_score"), F.col("audited_score").alias("new_score"))
    return corrected, changes


QUALITY_SCORE_CORRECTION_SQL = """
WITH a AS (
  SELECT location_id, min(true_water_source_score) AS score FROM auditor_report
  GROUP BY location_id HAVING count(DISTINCT true_water_source_score) = 1),
c AS (SELECT DISTINCT record_id, score FROM visits JOIN a USING (location_id) WHERE visit_count = 1)
SELECT record_id, coalesce(score, subjective_quality_score) AS subjective_quality_score, visit_count
FROM water_quality LEFT JOIN c USING (record_id)
"""


def missed_contamination(
    well_pollution: DataFrame, water_source: DataFrame, project_progress: DataFrame, limit: float = DEFAULT_LIMIT
) -> DataFrame:
    """Sources whose latest test says Clean although it measured biological contamination above ``limit``."""
    missed = well_latest_test(well_pollution).where((F.col("results") == "Clean") & (F.col("biological") > limit))
    planned = project_progress.select("source_id").distinct().withColumn("has_project", F.lit(True))
    return missed.join(water_source, "source_id", "left").join(planned, "source_id", "left").select(
        "source_id", "date", "biological", "type_of_water_source", "number_of_people_served",
        F.coalesce("has_project", F.lit(False)).alias("has_project"))


MISSED_CONTAMINATION_SQL = f"""
SELECT t.source_id, date, biological, type_of_water_source, number_of_people_served,
  t.source_id IN (SELECT source_id FROM project_progress WHERE source_id IS NOT NULL) AS has_project
FROM ({WELL_LATEST_TEST_SQL}) t LEFT JOIN water_source USING (source_id)
WHERE results = 'Clean' AND biological > 0.01
"""


def source_breakdown_after_repair(project_progress: DataFrame, water_source: DataFrame) -> DataFrame:
    """People served per source type now, after all backlog projects, and those with a backlog project of any kind.

    Every source is counted once before and once after, in one aggregation, so both columns have the same total.
    """
    backlog = project_progress.where("Source_status = 'Backlog'").groupBy("source_id").agg(
        F.lit(True).alias("improved"), F.collect_set(
            F.when(F.col("Improvement").isin(*[work for _, work in REPAIRED_TYPES]), F.col("Improvement"))).alias("works"))
    kind, people = F.col("type_of_water_source"), F.coalesce("number_of_people_served", F.lit(0)).cast("bigint")
    after = kind
    for (old, work), new in REPAIRED_TYPES.items():
        after = F.when((kind == old) & F.array_contains("works", work), new).otherwise(after)
    improved, none = F.when(F.col("improved"), people).otherwise(0), F.lit(0)
    row = lambda *values: F.struct(*[v.alias(n) for n, v in zip(("kind", "now", "after", "improved"), values)])
    counted = water_source.join(backlog, "source_id", "left").select(
        F.explode(F.array(row(kind, people, none, improved), row(after, none, people, none))).alias("r"))
    return counted.groupBy(F.col("r.kind").alias("type_of_water_source")).agg(
        F.sum("r.now").alias("people_now"), F.sum("r.after").alias("people_after"), F.sum("r.improved").alias("people_improved"))


SOURCE_BREAKDOWN_AFTER_REPAIR_SQL = """
WITH s AS (
  SELECT type_of_water_source AS before, coalesce(number_of_people_served, 0) AS people, source_id IN (
      SELECT source_id FROM project_progress WHERE Source_status = 'Backlog' AND source_id IS NOT NULL) AS improved,
    CASE WHEN type_of_water_source = 'river' AND source_id IN (
        SELECT source_id FROM project_progress WHERE Source_status = 'Backlog' AND Improvement = 'Drill well') THEN 'well'
      WHEN type_of_water_source = 'tap_in_home_broken' AND source_id IN (SELECT source_id FROM project_progress
        WHERE Source_status = 'Backlog' AND Improvement = 'Diagnose local infrastructure') THEN 'tap_in_home'
      ELSE type_of_water_source END AS after
  FROM water_source)
SELECT type_of_water_source, CAST(sum(now) AS BIGINT) AS people_now, CAST(sum(later) AS BIGINT) AS people_after,
  CAST(sum(improved) AS BIGINT) AS people_improved
FROM (SELECT before AS type_of_water_source, people AS now, 0 AS later, CASE WHEN improved THEN people ELSE 0 END AS improved FROM s
      UNION ALL SELECT after, 0, people, 0 FROM s)
GROUP BY 1
"""
