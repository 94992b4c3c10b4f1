"""Survey exploration: staff, locations, water sources and queue times.

Every report is one scan plus one aggregation whose shuffle carries partial
aggregates.  Reports over visits first keep each record once (visit rows
that repeat a record id are exact copies), which adds one shuffle of the
few columns they read.  Rankings and numberings avoid single-task windows
(``tablecraft.operators.ranking``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.numeric import ratio_rounded, rounded_mean, share_pct
from tablecraft.functions.text import email_from_name
from tablecraft.functions.timefmt import hour_label, weekday_name, whole_days_between
from tablecraft.operators.dedupe import distinct_records
from tablecraft.operators.ranking import number_rows, rank_aggregated
from tablecraft.operators.rewrite import update
from tablecraft.operators.shares import crosstab_rounded_mean, mean_skipping, rounded_mean_skipping
from tablecraft.plans.sqltext import DISTINCT_VISITS_SQL, HOUR_LABEL_SQL, pct_sql, round_ratio_sql

# Weekday names in calendar order, as column names of the queue cross-tab.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

DEFAULT_EMAIL_DOMAIN = "example.org"


# --- staff -----------------------------------------------------------------

def staff_contact_update(employee: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """Employee table with a derived email for everyone and phones without trailing spaces.

    The email is the lower-cased name with each space turned into a dot, then
    ``@domain``; the old email is discarded.  Idempotent.
    """
    return update(employee, {"email": email_from_name("employee_name", domain), "phone_number": F.rtrim("phone_number")})


STAFF_CONTACT_UPDATE_SQL = """
SELECT assigned_employee_id, employee_name, rtrim(phone_number, ' ') AS phone_number,
       replace(lower(employee_name), ' ', '.') || '@example.org' AS email,
       address, town_name, province_name, position
FROM employee
"""


def staff_phone_lengths(employee: DataFrame) -> DataFrame:
    """Each phone number with its length in UTF-8 bytes, trailing spaces included."""
    return employee.select(
        "assigned_employee_id", "phone_number", F.octet_length("phone_number").cast("int").alias("phone_bytes")
    )


STAFF_PHONE_LENGTHS_SQL = """
SELECT assigned_employee_id, phone_number, CAST(strlen(phone_number) AS INTEGER) AS phone_bytes
FROM employee
"""


def staff_per_town(employee: DataFrame) -> DataFrame:
    """Employees with a name per town (NULL town is its own group)."""
    return employee.groupBy("town_name").agg(F.count("employee_name").alias("number_of_employee"))


STAFF_PER_TOWN_SQL = """
SELECT town_name, CAST(count(employee_name) AS BIGINT) AS number_of_employee
FROM employee GROUP BY town_name
"""


def visits_per_employee(visits: DataFrame) -> DataFrame:
    """Visit records per assigned employee id, each record once."""
    return (
        distinct_records(visits.select("record_id", "assigned_employee_id"), "record_id")
        .groupBy("assigned_employee_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def staff_fewest_visits(visits: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` employee ids with the fewest recorded visits (ties by lower id)."""
    counts = visits_per_employee(visits).withColumnRenamed("record_count", "sum_of_record_collected")
    # a top-k plan: each partition keeps its own k rows before the final merge
    return counts.orderBy(F.col("sum_of_record_collected").asc(), F.col("assigned_employee_id").asc()).limit(k)


STAFF_FEWEST_VISITS_SQL = """
SELECT assigned_employee_id, CAST(count(*) AS BIGINT) AS sum_of_record_collected
FROM (SELECT DISTINCT record_id, assigned_employee_id FROM visits)
GROUP BY assigned_employee_id
ORDER BY sum_of_record_collected, assigned_employee_id
LIMIT 2
"""


def staff_lookup(employee: DataFrame, ids) -> DataFrame:
    """Full employee rows for ``ids``: a list of ids or a DataFrame whose first column holds them."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("_id"))
        return employee.join(wanted, employee["assigned_employee_id"] == wanted["_id"], "left_semi")
    return employee.filter(F.col("assigned_employee_id").isin(sorted({int(i) for i in ids})))


STAFF_LOOKUP_SQL = """
SELECT * FROM employee WHERE assigned_employee_id IN (
  SELECT assigned_employee_id FROM visits GROUP BY assigned_employee_id
  ORDER BY count(DISTINCT record_id) DESC, assigned_employee_id LIMIT 3)
"""


def staff_top_recorders(visits: DataFrame, employee: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` employee ids with the most recorded visits, with their names."""
    counts = visits_per_employee(visits)
    top = counts.orderBy(F.col("record_count").desc(), F.col("assigned_employee_id").asc()).limit(k)
    names = employee.select("assigned_employee_id", "employee_name")
    return top.join(names, "assigned_employee_id", "left").select(
        "assigned_employee_id", "employee_name", "record_count"
    )


STAFF_TOP_RECORDERS_SQL = """
WITH c AS (
  SELECT assigned_employee_id, CAST(count(*) AS BIGINT) AS record_count
  FROM (SELECT DISTINCT record_id, assigned_employee_id FROM visits)
  GROUP BY assigned_employee_id ORDER BY record_count DESC, assigned_employee_id LIMIT 3)
SELECT c.assigned_employee_id, e.employee_name, c.record_count
FROM c LEFT JOIN employee e USING (assigned_employee_id)
"""


# --- locations -------------------------------------------------------------

def count_by(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Rows per distinct combination of ``keys`` (NULL is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def locations_per_town(location: DataFrame) -> DataFrame:
    return count_by(location, ["town_name"], "record_per_town")


LOCATIONS_PER_TOWN_SQL = """
SELECT town_name, CAST(count(*) AS BIGINT) AS record_per_town FROM location GROUP BY town_name
"""


def locations_per_province(location: DataFrame) -> DataFrame:
    return count_by(location, ["province_name"], "record_per_province")


LOCATIONS_PER_PROVINCE_SQL = """
SELECT province_name, CAST(count(*) AS BIGINT) AS record_per_province FROM location GROUP BY province_name
"""


def locations_per_province_town(location: DataFrame) -> DataFrame:
    """Locations per (town, province), sorted by province then count descending."""
    return count_by(location, ["town_name", "province_name"], "locations_count").orderBy(
        F.col("province_name").asc(), F.col("locations_count").desc()
    )


LOCATIONS_PER_PROVINCE_TOWN_SQL = """
SELECT town_name, province_name, CAST(count(*) AS BIGINT) AS locations_count
FROM location GROUP BY town_name, province_name
ORDER BY province_name NULLS FIRST, locations_count DESC
"""


def locations_rural_urban(location: DataFrame, rural_name: str = "Rural") -> DataFrame:
    """Rural (town name exactly ``rural_name``) against urban (anything else, NULL included)."""
    town_type = F.when(F.col("town_name") == F.lit(rural_name), F.lit("Rural")).otherwise(F.lit("Urban"))
    return (
        location.groupBy(town_type.alias("town_type"))
        .agg(F.count(F.lit(1)).alias("locations_count"))
        .orderBy(F.col("locations_count").desc())
    )


LOCATIONS_RURAL_URBAN_SQL = """
SELECT CASE WHEN town_name = 'Rural' THEN 'Rural' ELSE 'Urban' END AS town_type,
       CAST(count(*) AS BIGINT) AS locations_count
FROM location GROUP BY 1 ORDER BY locations_count DESC
"""


def locations_per_type(location: DataFrame) -> DataFrame:
    return count_by(location, ["location_type"], "locations_count")


LOCATIONS_PER_TYPE_SQL = """
SELECT location_type, CAST(count(*) AS BIGINT) AS locations_count FROM location GROUP BY location_type
"""


# --- water sources ---------------------------------------------------------

def sources_totals(water_source: DataFrame) -> DataFrame:
    """Number of sources and total people served."""
    return water_source.agg(
        F.count(F.lit(1)).alias("number_of_sources"),
        F.sum(F.col("number_of_people_served").cast("bigint")).alias("total_people"),
    )


SOURCES_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS number_of_sources, CAST(sum(number_of_people_served) AS BIGINT) AS total_people
FROM water_source
"""


def sources_per_family(water_source: DataFrame) -> DataFrame:
    """Sources counted as ``river``, ``well`` or ``taps`` (everything else)."""
    t = F.col("type_of_water_source")
    family = F.when(t == "river", "river").when(t == "well", "well").otherwise("taps")
    return water_source.groupBy(family.alias("water_source_type")).agg(F.count(F.lit(1)).alias("number_of_sources"))


SOURCES_PER_FAMILY_SQL = """
SELECT CASE WHEN type_of_water_source = 'river' THEN 'river'
            WHEN type_of_water_source = 'well' THEN 'well' ELSE 'taps' END AS water_source_type,
       CAST(count(*) AS BIGINT) AS number_of_sources
FROM water_source GROUP BY 1
"""


def sources_avg_people(water_source: DataFrame) -> DataFrame:
    """Mean people served per source type, rounded half away from zero."""
    return water_source.groupBy("type_of_water_source").agg(
        rounded_mean("number_of_people_served").alias("avg_people")
    )


SOURCES_AVG_PEOPLE_SQL = f"""
SELECT type_of_water_source,
       {round_ratio_sql("sum(number_of_people_served)", "count(number_of_people_served)")} AS avg_people
FROM water_source GROUP BY type_of_water_source
"""


def people_per_type(water_source: DataFrame, out: str) -> DataFrame:
    return water_source.groupBy("type_of_water_source").agg(
        F.sum(F.col("number_of_people_served").cast("bigint")).alias(out)
    )


def sources_total_people(water_source: DataFrame) -> DataFrame:
    """Total people per source type, largest first."""
    return people_per_type(water_source, "sum_of_number_of_people_served").orderBy(
        F.col("sum_of_number_of_people_served").desc()
    )


SOURCES_TOTAL_PEOPLE_SQL = """
SELECT type_of_water_source, CAST(sum(number_of_people_served) AS BIGINT) AS sum_of_number_of_people_served
FROM water_source GROUP BY type_of_water_source ORDER BY 2 DESC NULLS LAST
"""


def sources_people_pct(water_source: DataFrame, total: int | None = None) -> DataFrame:
    """Each type's whole-number percentage of all people served.

    ``total`` defaults to the people served over all sources, computed as an
    uncorrelated scalar subquery (one global partial aggregate).
    """
    if total is None:
        denom = water_source.agg(F.sum(F.col("number_of_people_served").cast("bigint"))).scalar()
    else:
        denom = F.lit(total).cast("bigint")
    return (
        people_per_type(water_source, "_people")
        .select("type_of_water_source", share_pct(F.col("_people"), denom).alias("pct_people"))
        .orderBy(F.col("pct_people").desc())
    )


SOURCES_PEOPLE_PCT_SQL = f"""
SELECT type_of_water_source,
       {pct_sql("sum(number_of_people_served)", "(SELECT sum(number_of_people_served) FROM water_source)")} AS pct_people
FROM water_source GROUP BY type_of_water_source ORDER BY 2 DESC NULLS LAST
"""


def sources_type_rank(water_source: DataFrame) -> DataFrame:
    """Source types ranked by total people served; ties share a rank and leave a gap."""
    return rank_aggregated(people_per_type(water_source, "total_people"), "total_people", "people_rank")


SOURCES_TYPE_RANK_SQL = """
SELECT type_of_water_source, CAST(sum(number_of_people_served) AS BIGINT) AS total_people,
       CAST(rank() OVER (ORDER BY sum(number_of_people_served) DESC NULLS LAST) AS INTEGER) AS people_rank
FROM water_source GROUP BY type_of_water_source
"""


def source_priority(water_source: DataFrame, types: Sequence[str] | None = ("river",)) -> DataFrame:
    """Number sources by people served (most first, NULL last, ties by id) within each type.

    ``types`` restricts to those types; ``None`` numbers every type.
    """
    rows = water_source.select("source_id", "type_of_water_source", "number_of_people_served")
    if types is not None:
        rows = rows.filter(F.col("type_of_water_source").isin(list(types)))
    order = [F.col("number_of_people_served").desc_nulls_last(), F.col("source_id").asc()]
    numbered = number_rows(rows, order, ["type_of_water_source"], out="priority")
    return numbered.withColumn("priority", F.col("priority").cast("int"))


RIVER_PRIORITY_SQL = """
SELECT source_id, type_of_water_source, number_of_people_served,
       CAST(row_number() OVER (ORDER BY number_of_people_served DESC NULLS LAST, source_id) AS INTEGER) AS priority
FROM water_source WHERE type_of_water_source = 'river'
"""

SOURCE_PRIORITY_ALL_TYPES_SQL = """
SELECT source_id, type_of_water_source, number_of_people_served,
       CAST(row_number() OVER (PARTITION BY type_of_water_source
                               ORDER BY number_of_people_served DESC NULLS LAST, source_id) AS INTEGER) AS priority
FROM water_source
"""


# --- visits and queues -----------------------------------------------------

def survey_duration(visits: DataFrame) -> DataFrame:
    """First and last time of record and the whole days between them."""
    span = visits.agg(F.min("time_of_record").alias("first_record"), F.max("time_of_record").alias("last_record"))
    return span.withColumn("duration_days", whole_days_between("first_record", "last_record"))


SURVEY_DURATION_SQL = """
SELECT min(time_of_record) AS first_record, max(time_of_record) AS last_record,
       CAST((epoch_us(max(time_of_record)) - epoch_us(min(time_of_record))) // 86400000000 AS BIGINT) AS duration_days
FROM visits
"""


def _queue_rows(visits: DataFrame) -> DataFrame:
    return distinct_records(visits.select("record_id", "time_of_record", "time_in_queue"), "record_id")


def queue_overall(visits: DataFrame) -> DataFrame:
    """Mean queue time over visits with a queue (0 and NULL skipped), not rounded."""
    return _queue_rows(visits).agg(mean_skipping("time_in_queue").alias("avg_time_in_queue"))


QUEUE_OVERALL_SQL = f"""
SELECT CAST(sum(time_in_queue) FILTER (WHERE time_in_queue <> 0) AS DOUBLE)
       / CAST(count(time_in_queue) FILTER (WHERE time_in_queue <> 0) AS DOUBLE) AS avg_time_in_queue
FROM {DISTINCT_VISITS_SQL}
"""


def queue_by_weekday(visits: DataFrame) -> DataFrame:
    """Rounded mean queue time per weekday name; all-zero days stay with NULL."""
    return (
        _queue_rows(visits)
        .groupBy(weekday_name("time_of_record").alias("dayname_of_time_record"))
        .agg(rounded_mean_skipping("time_in_queue").alias("avg_time_in_queue"))
    )


QUEUE_BY_WEEKDAY_SQL = f"""
SELECT dayname(time_of_record) AS dayname_of_time_record,
       {round_ratio_sql("sum(time_in_queue) FILTER (WHERE time_in_queue <> 0)",
                        "count(time_in_queue) FILTER (WHERE time_in_queue <> 0)")} AS avg_time_in_queue
FROM {DISTINCT_VISITS_SQL} GROUP BY 1
"""


def queue_by_hour(visits: DataFrame) -> DataFrame:
    """Rounded mean queue time per hour label ``HH:00``, in hour order."""
    return (
        _queue_rows(visits)
        .groupBy(hour_label("time_of_record").alias("hour_of_time_record"))
        .agg(rounded_mean_skipping("time_in_queue").alias("avg_time_in_queue"))
        .orderBy("hour_of_time_record")
    )


QUEUE_BY_HOUR_SQL = f"""
SELECT {HOUR_LABEL_SQL} AS hour_of_time_record,
       {round_ratio_sql("sum(time_in_queue) FILTER (WHERE time_in_queue <> 0)",
                        "count(time_in_queue) FILTER (WHERE time_in_queue <> 0)")} AS avg_time_in_queue
FROM {DISTINCT_VISITS_SQL} GROUP BY 1 ORDER BY 1
"""


def queue_pivot(visits: DataFrame) -> DataFrame:
    """Rounded mean queue time, hours as rows and Sunday..Saturday as columns."""
    return crosstab_rounded_mean(
        _queue_rows(visits),
        hour_label("time_of_record"),
        "hour_of_time_record",
        weekday_name("time_of_record"),
        WEEKDAYS,
        "time_in_queue",
    ).orderBy("hour_of_time_record")


def _pivot_cell(day: str) -> str:
    cond = f"time_in_queue <> 0 AND dayname(time_of_record) = '{day}'"
    return round_ratio_sql(f"sum(time_in_queue) FILTER (WHERE {cond})", f"count(time_in_queue) FILTER (WHERE {cond})")


QUEUE_PIVOT_SQL = (
    f"SELECT {HOUR_LABEL_SQL} AS hour_of_time_record, "
    + ", ".join(f"{_pivot_cell(d)} AS {d}" for d in WEEKDAYS)
    + f" FROM {DISTINCT_VISITS_SQL} GROUP BY 1 ORDER BY 1"
)


def queue_time_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour label: exact count of queue values and approximate median and 90th percentile.

    Values are queue times other than 0 and NULL, each record once.  The
    quantiles come from mergeable Greenwald-Khanna summaries built map-side
    (rank error at most 1/``accuracy`` of the count).
    """
    q = F.col("time_in_queue")
    rows = _queue_rows(visits).filter(q.isNotNull() & (q != 0))
    stats = rows.groupBy(hour_label("time_of_record").alias("hour_of_time_record")).agg(
        F.count(F.lit(1)).alias("n_values"), F.percentile_approx(q, [0.5, 0.9], accuracy).alias("_q")
    )
    return stats.select(
        "hour_of_time_record",
        "n_values",
        F.col("_q")[0].cast("int").alias("median_queue"),
        F.col("_q")[1].cast("int").alias("p90_queue"),
    ).orderBy("hour_of_time_record")


def text_lengths(df: DataFrame, id_col: str, col: str) -> DataFrame:
    """Lengths of a text column three ways: characters, characters without
    trailing spaces, and UTF-8 bytes (trailing spaces included)."""
    return df.select(
        id_col,
        col,
        F.length(col).alias("char_length"),
        F.length(F.rtrim(col)).alias("trimmed_length"),
        F.octet_length(col).alias("byte_length"),
    )


ADDRESS_LENGTHS_SQL = """
SELECT UniqueID, PropertyAddress, CAST(length(PropertyAddress) AS INTEGER) AS char_length,
       CAST(length(rtrim(PropertyAddress, ' ')) AS INTEGER) AS trimmed_length,
       CAST(strlen(PropertyAddress) AS INTEGER) AS byte_length
FROM housing
"""


def queue_by_source_type(visits: DataFrame, water_source: DataFrame) -> DataFrame:
    """Rounded mean queue time per source type over all visits with a queue.

    Visits are first reduced to one row per source (sum and count of queue
    times other than 0 and NULL), combined map-side, so the source visited
    over and over is a single row before it meets the source table.
    """
    q = F.col("time_in_queue")
    kept = F.when(q != 0, q.cast("bigint"))
    per_source = (
        distinct_records(visits.select("record_id", "source_id", "time_in_queue"), "record_id")
        .filter(F.col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(F.sum(kept).alias("_sum"), F.count(kept).alias("_n"))
    )
    types = water_source.select("source_id", "type_of_water_source")
    return (
        per_source.join(types, "source_id", "inner")
        .groupBy("type_of_water_source")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("visits_with_queue"))
        .select(
            "type_of_water_source",
            ratio_rounded(F.col("_sum"), F.col("visits_with_queue")).alias("avg_time_in_queue"),
            "visits_with_queue",
        )
    )


QUEUE_BY_SOURCE_TYPE_SQL = f"""
SELECT s.type_of_water_source,
       {round_ratio_sql("sum(v.time_in_queue) FILTER (WHERE v.time_in_queue <> 0)",
                        "count(v.time_in_queue) FILTER (WHERE v.time_in_queue <> 0)")} AS avg_time_in_queue,
       CAST(count(v.time_in_queue) FILTER (WHERE v.time_in_queue <> 0) AS BIGINT) AS visits_with_queue
FROM {DISTINCT_VISITS_SQL} v JOIN water_source s ON v.source_id = s.source_id
GROUP BY s.type_of_water_source
"""


def repeat_visit_queue_change(visits: DataFrame) -> DataFrame:
    """Per location visited more than once: queue at the first visit against later visits.

    Columns: location_id, first_queue (mean queue of its first-visit records),
    later_visits (records with visit_count above 1), later_mean_queue, and
    queue_change = later_mean_queue - first_queue.  Queue values are taken
    as recorded (0 included, NULL skipped); each record counts once.  One
    grouped aggregation: a location visited over and over is combined
    map-side before the shuffle.
    """
    rows = distinct_records(
        visits.select("record_id", "location_id", "visit_count", "time_in_queue"), "record_id"
    )
    first = F.col("visit_count") == 1
    later = F.col("visit_count") > 1
    q = F.col("time_in_queue").cast("bigint")
    agg = rows.groupBy("location_id").agg(
        F.sum(F.when(first, q)).alias("_fs"), F.count(F.when(first, q)).alias("_fn"),
        F.sum(F.when(later, q)).alias("_ls"), F.count(F.when(later, q)).alias("_ln"),
        F.count(F.when(later, F.lit(1))).alias("later_visits"),
    )
    first_mean = F.try_divide(F.col("_fs").cast("double"), F.col("_fn").cast("double"))
    later_mean = F.try_divide(F.col("_ls").cast("double"), F.col("_ln").cast("double"))
    return agg.filter(F.col("later_visits") > 0).select(
        "location_id",
        first_mean.alias("first_queue"),
        "later_visits",
        later_mean.alias("later_mean_queue"),
        (later_mean - first_mean).alias("queue_change"),
    )


REPEAT_VISIT_QUEUE_CHANGE_SQL = f"""
SELECT location_id, first_queue, later_visits, later_mean_queue, later_mean_queue - first_queue AS queue_change
FROM (
  SELECT location_id,
    CAST(sum(time_in_queue) FILTER (WHERE visit_count = 1) AS DOUBLE)
      / CAST(nullif(count(time_in_queue) FILTER (WHERE visit_count = 1), 0) AS DOUBLE) AS first_queue,
    CAST(count(*) FILTER (WHERE visit_count > 1) AS BIGINT) AS later_visits,
    CAST(sum(time_in_queue) FILTER (WHERE visit_count > 1) AS DOUBLE)
      / CAST(nullif(count(time_in_queue) FILTER (WHERE visit_count > 1), 0) AS DOUBLE) AS later_mean_queue
  FROM {DISTINCT_VISITS_SQL} GROUP BY location_id)
WHERE later_visits > 0
"""
