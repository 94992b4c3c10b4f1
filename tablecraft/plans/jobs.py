"""Jobs: each takes a SparkSession and a dataset directory and returns a DataFrame.

A job loads the tables it needs from ``root`` (one ``<name>.parquet`` per
table) and calls the DataFrame-level builder of the same name.  Further
arguments are the job's parameters.

Jobs that write tables take the folder ``out`` for them and return the main table
as read back.  A job that stopped is completed by running it again with the same
``out``; without one, each run writes to a fresh folder inside the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans import audit, backlog, checks, exploration, fieldwork, housing, intake, inventory, planning, prices, spelling, survey
from tablecraft.sources.schemas import AUDITOR_REPORT_SCHEMA, VISITS_SCHEMA
from tablecraft.sources.sinks import write_table
from tablecraft.sources.tables import SALES_TABLES, SURVEY_TABLES, load, table_path
from tablecraft.sources.workspace import output_folder, stored


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load(spark, root, name)


def _auditor(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "auditor_report", AUDITOR_REPORT_SCHEMA)


# --- sales ------------------------------------------------------------------

def sale_date_convert(spark, root):
    """Each sale with the calendar date of its sale timestamp."""
    return housing.sale_date_convert(_t(spark, root, "housing"))


def missing_address_rows(spark, root):
    """Sales whose property address is missing."""
    return housing.missing_address_rows(_t(spark, root, "housing"))


def address_fill_preview(spark, root):
    """For each address-less sale, every other sale of its parcel and the address it offers."""
    return housing.address_fill_preview(_t(spark, root, "housing"))


def address_fill(spark, root):
    """Sales with missing addresses filled from the lowest-id sale of the same parcel."""
    return housing.address_fill(_t(spark, root, "housing"))


def property_address_split(spark, root):
    """Property addresses split at the first comma into street and city."""
    return housing.property_address_split(_t(spark, root, "housing"))


def owner_address_split(spark, root):
    """Owner addresses split into street, city and state, counted from the right."""
    return housing.owner_address_split(_t(spark, root, "housing"))


def sold_as_vacant_recode(spark, root):
    """The vacancy flag with exactly 'Y' and 'N' spelled out."""
    return housing.sold_as_vacant_recode(_t(spark, root, "housing"))


def sales_dedupe(spark, root):
    """Raw sales with repeated records removed, keeping the lowest id."""
    return housing.sales_dedupe(_t(spark, root, "housing"))


def sales_fill_missing(spark, root, fill=None):
    """Sales with NULLs in chosen columns replaced by constants; ``fill`` maps columns to them."""
    return housing.sales_fill_missing(_t(spark, root, "housing"), fill)


def parcel_sale_history(spark, root):
    """Each sale beside the previous and next sale of its parcel."""
    return housing.parcel_sale_history(_t(spark, root, "housing"))


def land_use_rank(spark, root):
    """Land-use classes by number of sales, ranked without gaps."""
    return housing.land_use_rank(_t(spark, root, "housing"))


def approx_distinct_parcels(spark, root):
    """Estimated number of distinct parcels with sales."""
    return housing.approx_distinct_parcels(_t(spark, root, "housing"))


def sales_summary_table(spark, root, out=None):
    """Write the sales summary as a reporting table and return it as stored."""
    folder = output_folder(spark, "sales_summary_table", root, out)
    return write_table(housing.sales_summary(_t(spark, root, "housing")), folder)


def housing_clean(spark, root, out=None):
    """Write the clean sales table (never over the raw one) and return it as stored."""
    return write_table(housing.clean_sales(_t(spark, root, "housing")), output_folder(spark, "housing_clean", root, out))


def sales_export_load(spark, root, out=None):
    """Load exported text lines of sales: ``sales`` and, for lines that cannot be used, ``quarantine`` in ``out``."""
    folder = output_folder(spark, "sales_export_load", root, out)
    # parsed once; both tables are made from it
    parsed = stored(intake.parse_sales_lines(_t(spark, root, "sales_export")), "parsed-sales-lines")
    sales, refused = intake.sales_export(parsed)
    write_table(refused, f"{folder}/quarantine")
    return write_table(sales, f"{folder}/sales")


def land_use_standardize(spark, root, out=None):
    """Each sale's land use in standard spelling; the replaced texts are listed in ``out``."""
    sales, replaced = spelling.land_use_standardize(_t(spark, root, "housing"))
    write_table(replaced, f"{output_folder(spark, 'land_use_standardize', root, out)}/replaced")
    return sales


def parcel_register(spark, root, out=None):
    """Write the register of parcels, with what is known of each from its latest sales, and return it as stored."""
    return write_table(prices.parcel_register(_t(spark, root, "housing")), output_folder(spark, "parcel_register", root, out))


def assessment_ratio_study(spark, root):
    """How assessed values follow sale prices in each tax district."""
    return prices.assessment_ratio_study(_t(spark, root, "housing"))


def repeat_sales_index(spark, root):
    """Price level of each quarter, from parcels sold more than once."""
    return prices.repeat_sales_index(_t(spark, root, "housing"))


def sale_price_anomalies(spark, root, k=prices.DEFAULT_RANGES):
    """Sales priced more than ``k`` interquartile ranges outside the usual prices of their land use."""
    return prices.sale_price_anomalies(_t(spark, root, "housing"), k)


# --- staff, locations, sources, queues --------------------------------------

def staff_contact_update(spark, root, domain=exploration.DEFAULT_EMAIL_DOMAIN, out=None):
    """Write the employee table with e-mail addresses at ``domain`` and trimmed phone numbers, and return it as stored."""
    updated = exploration.staff_contact_update(_t(spark, root, "employee"), domain)
    return write_table(updated, output_folder(spark, "staff_contact_update", root, out))


def staff_phone_lengths(spark, root):
    """Phone numbers with their length in bytes, to find padded values."""
    return exploration.staff_phone_lengths(_t(spark, root, "employee"))


def staff_per_town(spark, root):
    """Named employees per town."""
    return exploration.staff_per_town(_t(spark, root, "employee"))


def staff_fewest_visits(spark, root, k=2):
    """The ``k`` employees who recorded the fewest visits."""
    return exploration.staff_fewest_visits(_t(spark, root, "visits"), k)


def staff_lookup(spark, root, ids=None):
    """Full employee rows of ``ids``; by default, of the three employees who recorded the most visits."""
    employee = _t(spark, root, "employee")
    if ids is None:
        ids = exploration.staff_top_recorders(_t(spark, root, "visits"), employee)
    return exploration.staff_lookup(employee, ids)


def staff_top_recorders(spark, root, k=3):
    """The ``k`` employees who recorded the most visits, with names."""
    return exploration.staff_top_recorders(_t(spark, root, "visits"), _t(spark, root, "employee"), k)


def locations_per_town(spark, root):
    """Locations per town name, namesakes across provinces merged."""
    return exploration.locations_per_town(_t(spark, root, "location"))


def locations_per_province(spark, root):
    """Locations per province."""
    return exploration.locations_per_province(_t(spark, root, "location"))


def locations_per_province_town(spark, root):
    """Locations per town and province, by province then count."""
    return exploration.locations_per_province_town(_t(spark, root, "location"))


def locations_rural_urban(spark, root):
    """Rural against urban locations, by town name."""
    return exploration.locations_rural_urban(_t(spark, root, "location"))


def locations_per_type(spark, root):
    """Locations per recorded location type."""
    return exploration.locations_per_type(_t(spark, root, "location"))


def sources_totals(spark, root):
    """Number of water sources and people served."""
    return exploration.sources_totals(_t(spark, root, "water_source"))


def sources_per_family(spark, root):
    """Sources counted as rivers, wells or taps."""
    return exploration.sources_per_family(_t(spark, root, "water_source"))


def sources_avg_people(spark, root):
    """Rounded mean people served per source type."""
    return exploration.sources_avg_people(_t(spark, root, "water_source"))


def sources_total_people(spark, root):
    """People served per source type, largest first."""
    return exploration.sources_total_people(_t(spark, root, "water_source"))


def sources_people_pct(spark, root, total=None):
    """Each source type's whole-number share of all people served, or of ``total`` people."""
    return exploration.sources_people_pct(_t(spark, root, "water_source"), total)


def sources_type_rank(spark, root):
    """Source types ranked by people served."""
    return exploration.sources_type_rank(_t(spark, root, "water_source"))


def river_priority(spark, root):
    """Rivers numbered by people served, most first."""
    return exploration.source_priority(_t(spark, root, "water_source"), ("river",))


def source_priority_all_types(spark, root):
    """Sources numbered by people served within every type."""
    return exploration.source_priority(_t(spark, root, "water_source"), None)


def survey_duration(spark, root):
    """First and last visit and the whole days between them."""
    return exploration.survey_duration(_t(spark, root, "visits"))


def queue_overall(spark, root):
    """Mean queue time over visits with a queue."""
    return exploration.queue_overall(_t(spark, root, "visits"))


def queue_by_weekday(spark, root):
    """Rounded mean queue time per weekday."""
    return exploration.queue_by_weekday(_t(spark, root, "visits"))


def queue_by_hour(spark, root):
    """Rounded mean queue time per hour of the day."""
    return exploration.queue_by_hour(_t(spark, root, "visits"))


def queue_pivot(spark, root):
    """Rounded mean queue time, hours by weekdays."""
    return exploration.queue_pivot(_t(spark, root, "visits"))


# --- audit ------------------------------------------------------------------

def _mismatches(spark, root):
    return audit.audit_mismatches(
        _auditor(spark, root), _t(spark, root, "visits"), _t(spark, root, "water_quality"), _t(spark, root, "employee")
    )


def audit_mismatches(spark, root):
    """First-visit scores that differ from the auditor's."""
    return _mismatches(spark, root)


def audit_error_counts(spark, root):
    """Score mismatches per surveyor name."""
    return audit.audit_error_counts(_mismatches(spark, root))


def audit_mean_errors(spark, root):
    """Mean mismatch count over the names with mismatches."""
    return audit.audit_mean_errors(audit.audit_error_counts(_mismatches(spark, root)))


def audit_suspects(spark, root):
    """Surveyor names with more mismatches than the mean."""
    return audit.audit_suspects(audit.audit_error_counts(_mismatches(spark, root)))


def audit_reconciliation(spark, root, out=None):
    """Every mismatch recorded by a surveyor above the mean mismatch count; overlong report values are listed in ``out``."""
    return audit.audit_reconciliation(
        spark, _auditor(spark, root), _t(spark, root, "visits"), _t(spark, root, "water_quality"),
        _t(spark, root, "employee"), f"{output_folder(spark, 'audit_reconciliation', root, out)}/overlong_values",
    )


def audit_agreement_rate(spark, root):
    """Share of audited first visits whose scores agree."""
    return audit.audit_agreement_rate(_auditor(spark, root), _t(spark, root, "visits"), _t(spark, root, "water_quality"))


def audit_coverage(spark, root):
    """Locations audited, first-visited, or both."""
    return audit.audit_coverage(_auditor(spark, root), _t(spark, root, "visits"))


def employee_audit_scorecard(spark, root):
    """Audited visits, mismatches and mismatch percentage per employee id."""
    return audit.employee_audit_scorecard(
        _auditor(spark, root), _t(spark, root, "visits"), _t(spark, root, "water_quality"), _t(spark, root, "employee")
    )


# --- planning ---------------------------------------------------------------

def well_latest_test(spark, root):
    """The latest pollution test of each tested source."""
    return planning.well_latest_test(_t(spark, root, "well_pollution"))


def first_visit_combined(spark, root):
    """One analysis row per first visit with place, source, people, queue and latest test."""
    return planning.first_visit_combined(
        _t(spark, root, "location"), _t(spark, root, "visits"), _t(spark, root, "water_source"),
        _t(spark, root, "well_pollution"),
    )


def province_access(spark, root):
    """Per province, the share of surveyed people on each source type."""
    combined = planning.first_visit_combined(
        _t(spark, root, "location"), _t(spark, root, "visits"), _t(spark, root, "water_source"), None
    )
    return planning.province_access(combined)


def town_access_report(spark, root):
    """Per town, the share of surveyed people on each source type, low home-tap access flagged."""
    return planning.town_access_report(
        spark, _t(spark, root, "location"), _t(spark, root, "visits"), _t(spark, root, "water_source")
    )


def improvement_backlog_load(spark, root, out=None):
    """Append the improvement backlog to the project log and return the log.

    The new rows are written to ``log`` and refused ones to ``quarantine`` in ``out``; the log's earlier rows stay where
    they are.
    """
    return backlog.load_backlog(
        spark, _t(spark, root, "project_progress"), _t(spark, root, "water_source"), _t(spark, root, "well_pollution"),
        _t(spark, root, "visits"), _t(spark, root, "location"),
        output_folder(spark, "improvement_backlog_load", root, out),
    )


def project_log_load(spark, root, out=None):
    """Load the project log into the declared table: ``projects`` and, for rows that break a rule, ``quarantine`` in ``out``."""
    folder = output_folder(spark, "project_log_load", root, out)
    accepted, refused = intake.project_log(_t(spark, root, "project_progress"), _t(spark, root, "water_source"))
    write_table(refused, f"{folder}/quarantine")
    return write_table(accepted, f"{folder}/projects")


def source_breakdown_after_repair(spark, root):
    """People served per source type now and after all backlog projects."""
    return fieldwork.source_breakdown_after_repair(_t(spark, root, "project_progress"), _t(spark, root, "water_source"))


# --- fieldwork ----------------------------------------------------------------

def survey_clean(spark, root, out=None):
    """Write the consistent table of ``visits`` and, for broken references, ``quarantine`` in ``out``."""
    folder = output_folder(spark, "survey_clean", root, out)
    clean, broken = survey.survey_clean(*[_t(spark, root, t) for t in ("visits", "location", "water_source", "employee")])
    write_table(broken, f"{folder}/quarantine")
    return write_table(clean, f"{folder}/visits")


def project_effect_report(spark, root):
    """Queues and scores at each completed project's source before and after."""
    return survey.project_effect_report(*[_t(spark, root, t) for t in ("project_progress", "visits", "water_quality")])


def surveyor_score_bias(spark, root):
    """How high each surveyor scores, compared with colleagues at the same places."""
    return survey.surveyor_score_bias(_t(spark, root, "visits"), _t(spark, root, "water_quality"))


def suspect_statement_words(spark, root):
    """Words of witnesses' statements about suspected surveyors and about others."""
    suspects = audit.audit_suspects(audit.audit_error_counts(_mismatches(spark, root)))
    return survey.suspect_statement_words(_auditor(spark, root), _t(spark, root, "visits"), _t(spark, root, "employee"), suspects)


def quality_score_correction(spark, root, out=None):
    """Correct quality scores that audits prove wrong: ``scores`` and the record of ``changes`` in ``out``."""
    folder = output_folder(spark, "quality_score_correction", root, out)
    audited = stored(fieldwork.audited_scores(_t(spark, root, "visits"), _auditor(spark, root)), "audited-scores")
    corrected, changes = fieldwork.quality_score_correction(_t(spark, root, "water_quality"), audited)
    write_table(changes, f"{folder}/changes")
    return write_table(corrected, f"{folder}/scores")


def missed_contamination(spark, root, limit=fieldwork.DEFAULT_LIMIT):
    """Sources passed as clean although their latest test measured biological contamination above ``limit``."""
    return fieldwork.missed_contamination(
        _t(spark, root, "well_pollution"), _t(spark, root, "water_source"), _t(spark, root, "project_progress"), limit)


def visit_delay_report(spark, root):
    """How late each day's visits reach the office."""
    return fieldwork.visit_delay_report(_t(spark, root, "visits"), _t(spark, root, "visit_arrivals"))


def surveyor_double_presence(spark, root):
    """Moments at which a surveyor recorded visits at several locations."""
    return fieldwork.surveyor_double_presence(_t(spark, root, "visits"), _t(spark, root, "employee"))


# --- checks -----------------------------------------------------------------

def progress_key_check(spark, root):
    """Project ids missing or used more than once."""
    return checks.progress_key_check(_t(spark, root, "project_progress"))


def progress_required_check(spark, root):
    """Projects without a source id."""
    return checks.progress_required_check(_t(spark, root, "project_progress"))


def progress_status_check(spark, root):
    """Projects whose status is outside the allowed list."""
    return checks.progress_status_check(_t(spark, root, "project_progress"))


def progress_length_check(spark, root):
    """Project values longer than their declared width."""
    return checks.progress_length_check(_t(spark, root, "project_progress"))


def progress_orphan_check(spark, root):
    """Projects naming a source the source table lacks."""
    return checks.progress_orphan_check(_t(spark, root, "project_progress"), _t(spark, root, "water_source"))


def progress_cascade_delete(spark, root, deleted=None):
    """Project log without the projects of ``deleted`` sources.

    By default the deleted sources are those the log still names but the
    source table no longer holds; any list of ids or one-column DataFrame can
    be passed instead.
    """
    log = _t(spark, root, "project_progress")
    if deleted is None:
        deleted = removed_sources(log, _t(spark, root, "water_source"))
    return checks.progress_cascade_delete(log, deleted)


def removed_sources(project_progress: DataFrame, water_source: DataFrame) -> DataFrame:
    """Source ids referenced by the project log that are missing from the source table."""
    return checks.progress_orphan_check(project_progress, water_source).select("source_id").distinct()


def progress_cascade_update(spark, root, renames=None):
    """Project log with source ids renamed.

    By default every id is renamed to its upper-case form where that differs
    (a re-coding of the source catalogue); any (old, new) pairs or two-column
    DataFrame can be passed instead.
    """
    log = _t(spark, root, "project_progress")
    if renames is None:
        ws = _t(spark, root, "water_source")
        renames = ws.select(F.col("source_id").alias("old"), F.upper("source_id").alias("new")).filter(
            F.col("old") != F.col("new")
        )
    return checks.progress_cascade_update(log, renames)


def auditor_width_check(spark, root):
    """Auditor report values longer than their declared width."""
    return checks.auditor_width_check(_auditor(spark, root))


def visits_repeated_records(spark, root):
    """Visit record ids stored more than once."""
    return checks.visits_repeated_records(_t(spark, root, "visits"))


def visits_orphan_check(spark, root):
    """Visits naming a location, source or employee that does not exist."""
    return checks.visits_orphan_check(
        _t(spark, root, "visits"), _t(spark, root, "location"), _t(spark, root, "water_source"),
        _t(spark, root, "employee"),
    )


def record_link_check(spark, root):
    """Record ids present in only one of visits and quality scores."""
    return checks.record_link_check(_t(spark, root, "visits"), _t(spark, root, "water_quality"))


def table_inventory(spark, root):
    """Stored row count of every sales and survey table."""
    names = SALES_TABLES + SURVEY_TABLES
    return inventory.table_inventory({n: _t(spark, root, n) for n in names})


def column_profile(spark, root):
    """Missing, blank, padded and distinct values of every column of the sales and survey tables."""
    return inventory.column_profile({n: _t(spark, root, n) for n in SALES_TABLES + SURVEY_TABLES})


# --- streaming ----------------------------------------------------------------

def _visit_source(spark, root: str):
    from tablecraft.streaming.visits import prefer_rocksdb_state, table_stream_source

    # each run starts fresh checkpoints, so the state provider can be chosen here
    prefer_rocksdb_state(spark)
    return table_stream_source(spark, table_path(root, "visits"))


def visits_stream_ingest(spark, root, out=None):
    """Stream the visit log into a clean visits table (plus quarantine) and return the clean table."""
    from tablecraft.streaming.visits import start_ingest

    folder = output_folder(spark, "visits_stream_ingest", root, out)
    for query in start_ingest(spark, _visit_source(spark, root), folder):
        query.awaitTermination()
    return spark.read.schema(VISITS_SCHEMA).parquet(f"{folder}/visits")


def queue_by_hour_stream(spark, root, out=None):
    """Stream the visit log into the running hourly queue report and return it."""
    from tablecraft.streaming.visits import start_queue_by_hour

    folder = output_folder(spark, "queue_by_hour_stream", root, out)
    start_queue_by_hour(spark, _visit_source(spark, root), folder).awaitTermination()
    return spark.read.parquet(f"{folder}/queue_by_hour")


def daily_visits_stream(spark, root, out=None):
    """Stream the visit log into the running per-day counts and return them."""
    from tablecraft.streaming.visits import start_daily_visits

    folder = output_folder(spark, "daily_visits_stream", root, out)
    start_daily_visits(spark, _visit_source(spark, root), folder).awaitTermination()
    return spark.read.parquet(f"{folder}/daily_visits")


def location_status_stream(spark, root, out=None):
    """Stream the visit log into a table of each location's latest visit and return it."""
    from tablecraft.streaming.visits import location_status, start_location_status

    folder = output_folder(spark, "location_status_stream", root, out)
    start_location_status(spark, _visit_source(spark, root), folder).awaitTermination()
    return location_status(spark, folder)


def audit_mismatch_stream(spark, root, out=None):
    """Stream first visits against the static audit tables and return the mismatches appended."""
    from tablecraft.streaming.visits import start_audit_mismatches

    folder = output_folder(spark, "audit_mismatch_stream", root, out)
    start_audit_mismatches(
        spark, _visit_source(spark, root), _auditor(spark, root), _t(spark, root, "water_quality"),
        _t(spark, root, "employee"), folder,
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/mismatches")


# --- estimates and models -------------------------------------------------------

def queue_time_quantiles(spark, root):
    """Approximate median and 90th-percentile queue time per hour."""
    return exploration.queue_time_quantiles(_t(spark, root, "visits"))


def mismatch_risk_model(spark, root):
    """Rank unaudited first visits by the learned probability of a score mismatch."""
    from tablecraft.plans.risk import mismatch_risk

    return mismatch_risk(
        _auditor(spark, root), _t(spark, root, "visits"), _t(spark, root, "water_quality"),
        _t(spark, root, "employee"), _t(spark, root, "water_source"), _t(spark, root, "location"),
    )


# --- single operators on the tables -------------------------------------------

def scan_table(spark, root):
    """All rows and columns of the sales table."""
    return _t(spark, root, "housing")


def address_lengths(spark, root):
    """Property address lengths: characters, without trailing spaces, and bytes."""
    return exploration.text_lengths(_t(spark, root, "housing"), "UniqueID", "PropertyAddress")


def improvement_candidates(spark, root):
    """First visits whose source needs work, each with its improvement action."""
    return planning.improvement_candidates(
        _t(spark, root, "water_source"), _t(spark, root, "well_pollution"), _t(spark, root, "visits"),
        _t(spark, root, "location"),
    )


def auditor_report_load(spark, root, out=None):
    """Load the auditor report into a table with its declared schema and return it as stored."""
    return write_table(
        _auditor(spark, root), output_folder(spark, "auditor_report_load", root, out), AUDITOR_REPORT_SCHEMA)


SCAN_TABLE_SQL = "SELECT * FROM housing"

AUDITOR_REPORT_LOAD_SQL = "SELECT * FROM auditor_report"


def queue_by_source_type(spark, root):
    """Rounded mean queue time per source type over all visits."""
    return exploration.queue_by_source_type(_t(spark, root, "visits"), _t(spark, root, "water_source"))


def project_status_by_town(spark, root):
    """Projects per province, town and status."""
    return planning.project_status_by_town(_t(spark, root, "project_progress"))


def employee_error_trend(spark, root):
    """Audited visits and mismatches per employee and month."""
    return audit.employee_error_trend(
        _auditor(spark, root), _t(spark, root, "visits"), _t(spark, root, "water_quality"), _t(spark, root, "employee")
    )


def pollution_by_province(spark, root):
    """Tested sources per province by latest result."""
    return planning.pollution_by_province(
        _t(spark, root, "well_pollution"), _t(spark, root, "visits"), _t(spark, root, "location")
    )


def repeat_visit_queue_change(spark, root):
    """Queue at each location's first visit against its later visits."""
    return exploration.repeat_visit_queue_change(_t(spark, root, "visits"))
