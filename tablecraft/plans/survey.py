"""The consistent visits table, and studies of surveyors, projects and witnesses made from the survey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.integrity import broken_rules
from tablecraft.plans.audit import AUDIT_SUSPECTS_SQL, first_visits
from tablecraft.sources.workspace import broadcast_if_small, stored

CLEAN_VISIT_COLUMNS = (
    "record_id", "time_of_record", "visit_count", "time_in_queue", "assigned_employee_id", "location_id",
    "province_name", "town_name", "location_type", "source_id", "type_of_water_source", "number_of_people_served",
)


def survey_clean(
    visits: DataFrame, location: DataFrame, water_source: DataFrame, employee: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(visits with their place and source, visits whose references are broken, with ``broken_references``).

    Each visit is taken once.  Labels lose outer spaces, source types are written in one way, and a missing location
    type follows from the town.  The joined visits are stored once, and both results are read from there.
    """
    found = {"location_id": location, "source_id": water_source,
             "assigned_employee_id": broadcast_if_small(employee.select("assigned_employee_id"))}
    joined = visits.distinct()
    for key, table in found.items():
        joined = joined.join(table.withColumn(f"_has_{key}", F.lit(True)), key, "left")
    broken = broken_rules({key: F.col(f"_has_{key}").isNull() for key in found}).alias("broken_references")
    checked = stored(joined.select(*CLEAN_VISIT_COLUMNS, broken), "checked-visits")
    town = F.trim("town_name")
    clean = checked.where(F.size("broken_references") == 0).select(
        *visits.columns, F.trim("province_name").alias("province_name"), town.alias("town_name"),
        F.coalesce(F.trim("location_type"), F.when(town == "Rural", "Rural").when(town.isNotNull(), "Urban")).alias("location_type"),
        F.replace(F.lower(F.trim("type_of_water_source")), F.lit(" "), F.lit("_")).alias("type_of_water_source"),
        "number_of_people_served").select(*CLEAN_VISIT_COLUMNS)
    return clean, checked.where(F.size("broken_references") > 0).select(*visits.columns, "broken_references")


SURVEY_CLEAN_SQL = """
SELECT record_id, time_of_record, visit_count, time_in_queue, assigned_employee_id, location_id,
  trim(province_name, ' ') AS province_name, trim(town_name, ' ') AS town_name,
  coalesce(trim(location_type, ' '), CASE WHEN trim(town_name, ' ') = 'Rural' THEN 'Rural' WHEN town_name IS NOT NULL THEN 'Urban' END)
    AS location_type,
  source_id, replace(lower(trim(type_of_water_source, ' ')), ' ', '_') AS type_of_water_source, number_of_people_served
FROM (SELECT DISTINCT * FROM visits) JOIN location USING (location_id) JOIN water_source USING (source_id)
WHERE assigned_employee_id IN (SELECT assigned_employee_id FROM employee)
"""


def project_effect_report(project_progress: DataFrame, visits: DataFrame, water_quality: DataFrame) -> DataFrame:
    """Queues and quality scores at each completed project's source before and after the day of completion.

    Visits are summed up by source and day first, so a source with many visits and many projects stays small.
    """
    done = project_progress.where(
        (F.col("Source_status") == "Complete") & F.col("source_id").isNotNull() & F.col("Date_of_completion").isNotNull()
    ).select("Project_id", "source_id", "Improvement", "Date_of_completion")
    made = visits.select("record_id", "source_id", "time_of_record", "time_in_queue").distinct()
    scores = water_quality.select("record_id", F.col("subjective_quality_score").alias("score"))
    sums = {"visits": F.count("*"), "queue": F.sum("time_in_queue"), "queues": F.count("time_in_queue"),
            "score": F.sum("score"), "scores": F.count("score")}
    daily = made.join(done.select("source_id").distinct(), "source_id", "left_semi").join(scores, "record_id", "left").groupBy(
        "source_id", F.to_date("time_of_record").alias("day")).agg(*[total.alias(name) for name, total in sums.items()])
    sides = {"before": F.col("day") < F.col("Date_of_completion"), "after": F.col("day") > F.col("Date_of_completion")}
    measured = done.select("source_id", "Date_of_completion").distinct().join(daily, "source_id").groupBy(
        "source_id", "Date_of_completion").agg(
            *[F.sum(F.when(when, F.col(name)).otherwise(0)).alias(f"{name}_{side}") for side, when in sides.items() for name in sums])
    mean = lambda total, number, side: F.try_divide(
        F.col(f"{total}_{side}").cast("double"), F.col(f"{number}_{side}")).alias(f"{total}_{side}")
    return done.join(measured, ["source_id", "Date_of_completion"], "left").select(
        "Project_id", "source_id", "Improvement", "Date_of_completion",
        *[F.coalesce(f"visits_{side}", F.lit(0)).alias(f"visits_{side}") for side in sides],
        *[mean("queue", "queues", side) for side in sides], *[mean("score", "scores", side) for side in sides])


def _side_sql(name: str, value: str, side: str) -> str:
    sign = "<" if side == "before" else ">"
    return f"{value} FILTER (CAST(time_of_record AS DATE) {sign} Date_of_completion) AS {name}_{side}"


PROJECT_EFFECT_REPORT_SQL = f"""
WITH p AS (
  SELECT row_number() OVER () AS n, * FROM project_progress
  WHERE Source_status = 'Complete' AND source_id IS NOT NULL AND Date_of_completion IS NOT NULL),
v AS (
  SELECT source_id, time_of_record, time_in_queue, subjective_quality_score AS score, record_id
  FROM (SELECT DISTINCT * FROM visits) LEFT JOIN water_quality USING (record_id))
SELECT Project_id, source_id, Improvement, Date_of_completion,
  {", ".join(_side_sql(name, value, side) for name, value in
             (("visits", "count(record_id)"), ("queue", "avg(time_in_queue)"), ("score", "avg(score)")) for side in ("before", "after"))}
FROM p LEFT JOIN v USING (source_id) GROUP BY n, Project_id, source_id, Improvement, Date_of_completion
"""


def shared_places(sums: DataFrame) -> DataFrame:
    """The ``sums`` of scores at places that several surveyors visited, each with the totals of its place.

    Rows of a place stay together, so that later sums by place need no shuffle while the table is persisted.
    """
    at_place = Window.partitionBy("location_id")
    totals = {"all_n": F.sum("n"), "all_s": F.sum("s"), "surveyors": F.count("*")}
    return sums.where("location_id IS NOT NULL").select(
        "*", *[total.over(at_place).alias(name) for name, total in totals.items()]).where("surveyors > 1").drop("surveyors")


def mean_at_places(shared: DataFrame, values: DataFrame) -> DataFrame:
    """For each surveyor, ``pull``: the mean ``p`` of all who scored at a place, summed up over the surveyor's scores.

    ``values`` has each surveyor's ``p``.  Only the sums by surveyor are shuffled if it is small and ``shared`` persisted.
    """
    who = "assigned_employee_id"
    moved = shared.select("location_id", who, "n", "all_n").join(broadcast_if_small(values.select(who, "p")), who)
    level = F.sum(F.col("n") * F.col("p")).over(Window.partitionBy("location_id")) / F.col("all_n")
    return moved.select(who, (F.col("n") * level).alias("pull")).groupBy(who).agg(F.sum("pull").alias("pull"))


def surveyor_score_bias(visits: DataFrame, water_quality: DataFrame, precision: float = 1e-11, most_steps: int = 500) -> DataFrame:
    """How high each surveyor scores, compared with colleagues at the same places.

    Every score is explained by a level of its place and a bias of its surveyor; the levels and biases minimise the
    squared errors plus the squared biases.  Levels are eliminated, which leaves one equation for each surveyor.  They
    are solved by conjugate gradients: each step sums up by place and then by surveyor, over the places that several
    surveyors visited, so neither the equations nor the biases pass through the driver.  Steps end when the remaining
    error is ``precision`` of the first one.
    """
    who, place = "assigned_employee_id", "location_id"
    # dealt out by record once, for taking each visit once and for finding its score
    scored = visits.select("record_id", place, who).repartition("record_id").distinct().join(
        water_quality.select("record_id", "subjective_quality_score"), "record_id")
    sums = scored.groupBy(place, who).agg(F.count("*").alias("n"), F.sum("subjective_quality_score").alias("s"))
    sums = stored(sums.where(F.col("s").isNotNull()), "scores-by-place")
    shared = shared_places(sums).persist()

    # r: what the equations still lack; p: the direction of the next step; d: the diagonal
    state = stored(shared.where(F.col(who).isNotNull()).groupBy(who).agg(
        (F.sum("n") + 1).cast("double").alias("d"), F.sum(F.col("s") - F.col("n") * F.col("all_s") / F.col("all_n")).alias("r")
    ).withColumns({"b": F.lit(0.0), "p": F.col("r") / F.col("d")}), "biases")
    error = state.agg(F.coalesce(F.sum(F.col("r") * F.col("r") / F.col("d")), F.lit(0.0))).first()[0]
    goal = error * precision**2
    for _ in range(most_steps):
        if error <= goal:
            break
        pulled = state.join(mean_at_places(shared, state), who)
        state = stored(pulled.withColumn("mp", F.col("d") * F.col("p") - F.col("pull")).drop("pull"), "biases")
        along = error / state.agg(F.sum(F.col("p") * F.col("mp"))).first()[0]
        state = state.withColumns({"b": F.col("b") + along * F.col("p"), "r": F.col("r") - along * F.col("mp")}).drop("mp")
        before, error = error, state.agg(F.sum(F.col("r") * F.col("r") / F.col("d"))).first()[0]
        state = state.withColumn("p", F.col("r") / F.col("d") + error / before * F.col("p"))
    shared.unpersist()
    total = sums.agg((F.sum("s") / F.sum("n")).alias("mean")).scalar()
    return sums.groupBy(who).agg(F.sum("n").alias("scores"), (F.sum("s") / F.sum("n")).alias("mean_score")).join(
        state.select(who, "b"), who, "left").select(
            who, "scores", "mean_score", (total + F.coalesce("b", F.lit(0.0))).alias("comparable_score"))


def _words(text: str) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.lower))


def suspect_statement_words(
    auditor_report: DataFrame, visits: DataFrame, employee: DataFrame, suspects: DataFrame
) -> DataFrame:
    """How often each word stands in statements about suspected surveyors (``suspects``: their names) and about others."""
    names = employee.where(F.col("employee_name").isNotNull()).select("assigned_employee_id", "employee_name")
    about = suspects.select("employee_name").distinct().withColumn("suspect", F.lit(True))
    statements = auditor_report.distinct().join(first_visits(visits), "location_id").join(names, "assigned_employee_id").join(
        about, "employee_name", "left").select("statements", F.coalesce("suspect", F.lit(False)).alias("suspect"))
    statements = stored(statements, "statements")
    sides = {"suspect": F.col("suspect"), "other": ~F.col("suspect")}
    words = statements.select(F.explode(_words("statements")).alias("word"), "suspect").groupBy("word").agg(
        *[F.count_if(when).alias(f"{side}_statements") for side, when in sides.items()])
    share = lambda side, when: F.try_divide(
        (F.col(f"{side}_statements") * 100).cast("double"), statements.agg(F.count_if(when)).scalar()).alias(f"{side}_pct")
    return words.select("*", *[share(side, when) for side, when in sides.items()])


SUSPECT_STATEMENT_WORDS_SQL = f"""
WITH s AS (
  SELECT row_number() OVER () AS n, statements, employee_name IN (SELECT employee_name FROM ({AUDIT_SUSPECTS_SQL})) AS suspect
  FROM (SELECT DISTINCT * FROM auditor_report) JOIN (SELECT DISTINCT * FROM visits WHERE visit_count = 1) USING (location_id)
  JOIN employee USING (assigned_employee_id) WHERE employee_name IS NOT NULL),
w AS (SELECT DISTINCT n, suspect, lower(unnest(regexp_extract_all(statements, '\\p{{L}}+'))) AS word FROM s)
SELECT word, count(*) FILTER (suspect) AS suspect_statements, count(*) FILTER (NOT suspect) AS other_statements,
  100.0 * count(*) FILTER (suspect) / nullif((SELECT count(*) FILTER (suspect) FROM s), 0) AS suspect_pct,
  100.0 * count(*) FILTER (NOT suspect) / nullif((SELECT count(*) FILTER (NOT suspect) FROM s), 0) AS other_pct
FROM w GROUP BY word
"""
