"""Access analysis and improvement planning on first survey visits.

``first_visit_combined`` is the analysis table: one row per first visit with
its place, source and latest pollution result.  The shares are one grouped
aggregation over it; the backlog picks sources needing work, names an action
for each and appends them to the project log with validated, consecutive ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.operators.integrity import with_defaults, with_ids
from tablecraft.operators.shares import category_shares
from tablecraft.plans.audit import first_visits
from tablecraft.plans.sqltext import FIRST_VISITS_SQL, pct_sql
from tablecraft.sources.sinks import publish_view, snapshot
from tablecraft.sources.schemas import (
    PROJECT_DEFAULT_STATUS,
    PROJECT_PROGRESS_SCHEMA,
    PROJECT_PROGRESS_WIDTHS,
    PROJECT_STATUSES,
)

# Source types reported as shares, in report column order.
SOURCE_TYPES = ("well", "tap_in_home", "tap_in_home_broken", "shared_tap", "river")

COMBINED_VIEW = "combined_analysis_table"
TOWN_ACCESS_VIEW = "town_aggregated_water_access"

# Improvement actions, first matching rule wins.
ACTION_RO_FILTER = "Install RO filter"
ACTION_UV_FILTER = "Install UV filter"
ACTION_DRILL_WELL = "Drill well"
ACTION_DIAGNOSE = "Diagnose local infrastructure"
NO_ACTION = "null"
TAPS_PER_QUEUE_MINUTES = 30


def well_latest_test(well_pollution: DataFrame) -> DataFrame:
    """The latest test of each tested source, all columns unchanged.

    Among tests on the latest date the greatest results, then description,
    pollutant_ppm and biological win; exact repeats count once.  A grouped
    ``max`` of the row as a struct ordered by those fields: one partial
    aggregation, no window.
    """
    latest = well_pollution.groupBy("source_id").agg(
        F.max(F.struct("date", "results", "description", "pollutant_ppm", "biological")).alias("_t")
    )
    return latest.select(
        "source_id", "_t.date", "_t.description", "_t.pollutant_ppm", "_t.biological", "_t.results"
    )


WELL_LATEST_TEST_SQL = """
SELECT source_id, date, description, pollutant_ppm, biological, results FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id
      ORDER BY date DESC, results DESC, description DESC, pollutant_ppm DESC, biological DESC) AS rn
  FROM well_pollution) WHERE rn = 1
"""

LATEST_RESULTS_SQL = f"(SELECT source_id, results FROM ({WELL_LATEST_TEST_SQL}))"


def first_visit_combined(
    location: DataFrame, visits: DataFrame, water_source: DataFrame, well_pollution: DataFrame | None
) -> DataFrame:
    """One analysis row per first visit with place, source, people, queue and latest test result.

    Visits join location and water_source (inner); the latest test result
    joins by source (left, NULL when untested).  With ``well_pollution`` None
    only the columns the access shares need are kept (record_id, province,
    town, type, people), so the visit scan reads no more than that.
    """
    visit_cols = ["record_id", "location_id", "source_id", "visit_count"]
    if well_pollution is not None:
        visit_cols.append("time_in_queue")
    fv = first_visits(visits.select(*visit_cols))
    loc = location.select("location_id", "province_name", "town_name", "location_type")
    src = water_source.select("source_id", "type_of_water_source", "number_of_people_served")
    rows = fv.join(loc, "location_id", "inner").join(src, "source_id", "inner")
    if well_pollution is None:
        return rows.select("record_id", "province_name", "town_name", "type_of_water_source", "number_of_people_served")
    cols = [
        "record_id", "province_name", "town_name", "type_of_water_source", "location_type",
        "number_of_people_served", "time_in_queue",
    ]
    latest = well_latest_test(well_pollution).select("source_id", "results")
    return rows.join(latest, "source_id", "left").select(*cols, "results")


FIRST_VISIT_COMBINED_SQL = f"""
SELECT v.record_id, l.province_name, l.town_name, s.type_of_water_source, l.location_type,
       s.number_of_people_served, v.time_in_queue, p.results
FROM {FIRST_VISITS_SQL} v
JOIN location l ON v.location_id = l.location_id
JOIN water_source s ON v.source_id = s.source_id
LEFT JOIN {LATEST_RESULTS_SQL} p ON v.source_id = p.source_id
"""


def province_access(combined: DataFrame) -> DataFrame:
    """Per province, each source type's whole-number share of the people served."""
    return category_shares(combined, ["province_name"], "type_of_water_source", "number_of_people_served", SOURCE_TYPES)


def _shares_sql(keys: str) -> str:
    cols = ", ".join(
        f"{pct_sql(f'coalesce(sum(number_of_people_served) FILTER (WHERE type_of_water_source = {chr(39)}{t}{chr(39)}), 0)', 'sum(number_of_people_served)')} AS {t}"
        for t in SOURCE_TYPES
    )
    nonnull = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return (
        f"SELECT {keys}, {cols} FROM (SELECT v.record_id, l.province_name, l.town_name, s.type_of_water_source, "
        f"s.number_of_people_served FROM {FIRST_VISITS_SQL} v JOIN location l ON v.location_id = l.location_id "
        f"JOIN water_source s ON v.source_id = s.source_id) WHERE {nonnull} GROUP BY {keys}"
    )


PROVINCE_ACCESS_SQL = _shares_sql("province_name")


def town_access(combined: DataFrame) -> DataFrame:
    """Per (province, town), each source type's whole-number share of the people served."""
    return category_shares(
        combined, ["province_name", "town_name"], "type_of_water_source", "number_of_people_served", SOURCE_TYPES
    )


def flag_low_access(town_shares: DataFrame, threshold: int = 50, fallback: str = NO_ACTION) -> DataFrame:
    """Add ``province_name2``: the province when both home-tap shares are under ``threshold``.

    Otherwise (a NULL share included) the text ``fallback``.
    """
    low = (F.col("tap_in_home") < threshold) & (F.col("tap_in_home_broken") < threshold)
    return town_shares.withColumn(
        "province_name2", F.when(F.coalesce(low, F.lit(False)), F.col("province_name")).otherwise(F.lit(fallback))
    )


def town_access_report(spark: SparkSession, location: DataFrame, visits: DataFrame, water_source: DataFrame) -> DataFrame:
    """Town shares with low home-tap access flagged.

    The combined first-visit rows are published as a view; the town shares
    are checkpointed into the session's shared checkpoint folder as a
    snapshot (lineage cut), which the flagging step then reads.
    """
    combined = publish_view(first_visit_combined(location, visits, water_source, None), COMBINED_VIEW)
    shares = snapshot(town_access(combined), TOWN_ACCESS_VIEW)
    return flag_low_access(shares)


TOWN_ACCESS_REPORT_SQL = (
    f"SELECT *, CASE WHEN tap_in_home < 50 AND tap_in_home_broken < 50 THEN province_name ELSE 'null' END "
    f"AS province_name2 FROM ({_shares_sql('province_name, town_name')})"
)


# --- improvement backlog ---------------------------------------------------

def improvement_action(
    source_type: Column, results: Column, queue: Column, ignore_case: bool = False, fallback: str = NO_ACTION
) -> Column:
    """The improvement for a source, first matching rule wins.

    Types and result words match exactly unless ``ignore_case``; a source no
    rule matches gets the text ``fallback``.
    """
    t = F.lower(source_type) if ignore_case else source_type
    r = F.lower(results) if ignore_case else results

    def word(w: str) -> str:
        return w.lower() if ignore_case else w

    taps = F.floor(queue / F.lit(TAPS_PER_QUEUE_MINUTES)).cast("bigint").cast("string")
    return (
        F.when((t == "well") & r.contains(word("Chemical")), F.lit(ACTION_RO_FILTER))
        .when((t == "well") & r.contains(word("Biological")), F.lit(ACTION_UV_FILTER))
        .when(t == "river", F.lit(ACTION_DRILL_WELL))
        .when((t == "shared_tap") & (queue >= TAPS_PER_QUEUE_MINUTES),
              F.concat(F.lit("Install "), taps, F.lit(" taps nearby")))
        .when(t == "tap_in_home_broken", F.lit(ACTION_DIAGNOSE))
        .otherwise(F.lit(fallback))
    )


def improvement_candidates(
    water_source: DataFrame, well_pollution: DataFrame, visits: DataFrame, location: DataFrame
) -> DataFrame:
    """First visits whose source needs work, with address, place, type and action.

    Kept when the latest test is not ``Clean`` (untested does not qualify),
    the type is ``river`` or ``tap_in_home_broken``, or a ``shared_tap`` has a
    queue of 30 minutes or more.
    """
    fv = first_visits(visits.select("record_id", "location_id", "source_id", "visit_count", "time_in_queue"))
    src = water_source.select("source_id", "type_of_water_source")
    loc = location.select("location_id", "address", "town_name", "province_name")
    latest = well_latest_test(well_pollution).select("source_id", "results")
    # location first (first visits are already partitioned by location), then
    # both source-keyed joins share one partitioning by source_id
    rows = fv.join(loc, "location_id", "inner").join(src, "source_id", "inner").join(latest, "source_id", "left")
    t, q, r = F.col("type_of_water_source"), F.col("time_in_queue"), F.col("results")
    keep = (r != "Clean") | t.isin("river", "tap_in_home_broken") | ((t == "shared_tap") & (q >= TAPS_PER_QUEUE_MINUTES))
    return rows.filter(F.coalesce(keep, F.lit(False))).select(
        "record_id",
        "source_id",
        F.col("address").alias("Address"),
        F.col("town_name").alias("Town"),
        F.col("province_name").alias("Province"),
        F.col("type_of_water_source").alias("Source_type"),
        improvement_action(t, r, q).alias("Improvement"),
    )


def validate_new_projects(new_rows: DataFrame, water_source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split new project rows into (accepted, quarantined).

    Rules: declared widths, source_id present and known in water_source,
    status in the allowed list.  Quarantined rows carry ``rule`` naming the
    first rule they break.
    """
    too_long = None
    for c, w in PROJECT_PROGRESS_WIDTHS.items():
        cond = F.length(F.col(c)) > w
        too_long = cond if too_long is None else too_long | cond
    # distinct: the aggregate is hash-partitioned by id, so the join reuses it
    known = water_source.select(F.col("source_id").alias("_known")).distinct()
    checked = new_rows.join(known, new_rows["source_id"] == known["_known"], "left")
    rule = (
        F.when(F.col("source_id").isNull(), F.lit("source_id required"))
        .when(F.col("_known").isNull(), F.lit("source_id unknown"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("value longer than declared width"))
        .when(F.col("Source_status").isNotNull() & ~F.col("Source_status").isin(list(PROJECT_STATUSES)),
              F.lit("status not allowed"))
    )
    checked = checked.withColumn("rule", rule).drop("_known")
    accepted = checked.filter(F.col("rule").isNull()).drop("rule")
    quarantined = checked.filter(F.col("rule").isNotNull())
    return accepted, quarantined


def backlog_rows(
    candidates: DataFrame, existing: DataFrame, water_source: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """New project-log rows for the candidates: (accepted with ids, quarantined).

    Status defaults to ``Backlog``; completion date and comments are NULL.
    Accepted rows get consecutive ``Project_id`` from the log's maximum + 1 in
    ``record_id`` order (the maximum is a scalar subquery).
    """
    staged = with_defaults(
        candidates.withColumn("Source_status", F.lit(PROJECT_DEFAULT_STATUS)),
        T.StructType(PROJECT_PROGRESS_SCHEMA.fields + [T.StructField("record_id", T.LongType())]),
        {},
    )
    accepted, quarantined = validate_new_projects(staged, water_source)
    start = existing.agg(F.coalesce(F.max("Project_id"), F.lit(0)).cast("bigint")).scalar()
    numbered = with_ids(accepted.drop("Project_id"), [F.col("record_id").asc()], "Project_id", start)
    cols = [f.name for f in PROJECT_PROGRESS_SCHEMA.fields if f.name != "record_id"]
    return numbered.select(*cols), quarantined


def _backlog_candidates_sql() -> str:
    rules = (
        "CASE WHEN s.type_of_water_source = 'well' AND p.results LIKE '%Chemical%' THEN 'Install RO filter' "
        "WHEN s.type_of_water_source = 'well' AND p.results LIKE '%Biological%' THEN 'Install UV filter' "
        "WHEN s.type_of_water_source = 'river' THEN 'Drill well' "
        "WHEN s.type_of_water_source = 'shared_tap' AND v.time_in_queue >= 30 "
        "THEN 'Install ' || CAST(CAST(floor(v.time_in_queue / 30) AS BIGINT) AS VARCHAR) || ' taps nearby' "
        "WHEN s.type_of_water_source = 'tap_in_home_broken' THEN 'Diagnose local infrastructure' ELSE 'null' END"
    )
    return (
        f"SELECT v.record_id, s.source_id, l.address AS Address, l.town_name AS Town, l.province_name AS Province, "
        f"s.type_of_water_source AS Source_type, {rules} AS Improvement "
        f"FROM {FIRST_VISITS_SQL} v JOIN water_source s ON v.source_id = s.source_id "
        f"JOIN location l ON v.location_id = l.location_id LEFT JOIN {LATEST_RESULTS_SQL} p ON v.source_id = p.source_id "
        f"WHERE coalesce(p.results <> 'Clean' OR s.type_of_water_source IN ('river', 'tap_in_home_broken') "
        f"OR (s.type_of_water_source = 'shared_tap' AND v.time_in_queue >= 30), false)"
    )


IMPROVEMENT_BACKLOG_LOAD_SQL = f"""
WITH c AS ({_backlog_candidates_sql()}),
ok AS (SELECT * FROM c WHERE length(source_id) <= 20 AND coalesce(length(Address), 0) <= 50
       AND coalesce(length(Town), 0) <= 30 AND coalesce(length(Province), 0) <= 30
       AND coalesce(length(Source_type), 0) <= 50 AND coalesce(length(Improvement), 0) <= 50)
SELECT Project_id, source_id, Address, Town, Province, Source_type, Improvement, Source_status,
       Date_of_completion, Comments FROM project_progress
UNION ALL
SELECT CAST((SELECT coalesce(max(Project_id), 0) FROM project_progress) + row_number() OVER (ORDER BY record_id) AS BIGINT),
       source_id, Address, Town, Province, Source_type, Improvement, 'Backlog', CAST(NULL AS DATE), CAST(NULL AS VARCHAR)
FROM ok
"""


IMPROVEMENT_CANDIDATES_SQL = _backlog_candidates_sql()


def project_status_by_town(project_progress: DataFrame) -> DataFrame:
    """Projects in the log per town, province and status, to follow the backlog."""
    return project_progress.groupBy("Province", "Town", "Source_status").agg(F.count(F.lit(1)).alias("projects"))


PROJECT_STATUS_BY_TOWN_SQL = """
SELECT Province, Town, Source_status, CAST(count(*) AS BIGINT) AS projects
FROM project_progress GROUP BY Province, Town, Source_status
"""


def pollution_by_province(
    well_pollution: DataFrame, visits: DataFrame, location: DataFrame
) -> DataFrame:
    """Tested sources per province and latest test result.

    A source belongs to the provinces of the locations whose first visit
    recorded it; each (source, province) counts once.
    """
    links = (
        first_visits(visits.select("record_id", "location_id", "source_id", "visit_count"))
        .select("source_id", "location_id")
        .join(location.select("location_id", "province_name"), "location_id", "inner")
        .select("source_id", "province_name")
        .distinct()
    )
    latest = well_latest_test(well_pollution).select("source_id", "results")
    return (
        latest.join(links, "source_id", "inner")
        .groupBy("province_name", "results")
        .agg(F.count(F.lit(1)).alias("sources"))
    )


POLLUTION_BY_PROVINCE_SQL = f"""
SELECT l.province_name, p.results, CAST(count(*) AS BIGINT) AS sources
FROM {LATEST_RESULTS_SQL} p
JOIN (SELECT DISTINCT v.source_id, l.province_name FROM {FIRST_VISITS_SQL} v
      JOIN location l ON v.location_id = l.location_id) l ON p.source_id = l.source_id
GROUP BY 1, 2
"""
