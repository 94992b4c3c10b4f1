"""Every job with a SQL statement of its result, compared with DuckDB.

Runs on sf0.01 and on the odd tables (NULLs, repeated rows, repeated keys).
"""

import pytest

from tablecraft.plans import audit as au
from tablecraft.plans import checks as ch
from tablecraft.plans import exploration as ex
from tablecraft.plans import fieldwork as fw
from tablecraft.plans import housing as ho
from tablecraft.plans import intake
from tablecraft.plans import inventory as inv
from tablecraft.plans import jobs
from tablecraft.plans import planning as pl
from tablecraft.plans import prices, spelling, survey
from tablecraft.sources.tables import SALES_TABLES, SURVEY_TABLES, load
from tablecraft.streaming import visits as sv
from tests.conftest import data_dir
from tests.oracle import compare, duck

CASES = {
    "sale_date_convert": ho.SALE_DATE_CONVERT_SQL,
    "missing_address_rows": ho.MISSING_ADDRESS_ROWS_SQL,
    "address_fill_preview": ho.ADDRESS_FILL_PREVIEW_SQL,
    "address_fill": ho.ADDRESS_FILL_SQL,
    "property_address_split": ho.PROPERTY_ADDRESS_SPLIT_SQL,
    "owner_address_split": ho.OWNER_ADDRESS_SPLIT_SQL,
    "sold_as_vacant_recode": ho.SOLD_AS_VACANT_RECODE_SQL,
    "sales_dedupe": ho.SALES_DEDUPE_SQL,
    "sales_fill_missing": ho.SALES_FILL_MISSING_SQL,
    "parcel_sale_history": ho.PARCEL_SALE_HISTORY_SQL,
    "land_use_rank": ho.LAND_USE_RANK_SQL,
    "sales_summary_table": ho.SALES_SUMMARY_TABLE_SQL,
    "housing_clean": ho.HOUSING_CLEAN_SQL,
    "staff_contact_update": ex.STAFF_CONTACT_UPDATE_SQL,
    "staff_phone_lengths": ex.STAFF_PHONE_LENGTHS_SQL,
    "staff_per_town": ex.STAFF_PER_TOWN_SQL,
    "staff_fewest_visits": ex.STAFF_FEWEST_VISITS_SQL,
    "staff_lookup": ex.STAFF_LOOKUP_SQL,
    "staff_top_recorders": ex.STAFF_TOP_RECORDERS_SQL,
    "locations_per_town": ex.LOCATIONS_PER_TOWN_SQL,
    "locations_per_province": ex.LOCATIONS_PER_PROVINCE_SQL,
    "locations_per_province_town": ex.LOCATIONS_PER_PROVINCE_TOWN_SQL,
    "locations_rural_urban": ex.LOCATIONS_RURAL_URBAN_SQL,
    "locations_per_type": ex.LOCATIONS_PER_TYPE_SQL,
    "sources_totals": ex.SOURCES_TOTALS_SQL,
    "sources_per_family": ex.SOURCES_PER_FAMILY_SQL,
    "sources_avg_people": ex.SOURCES_AVG_PEOPLE_SQL,
    "sources_total_people": ex.SOURCES_TOTAL_PEOPLE_SQL,
    "sources_people_pct": ex.SOURCES_PEOPLE_PCT_SQL,
    "sources_type_rank": ex.SOURCES_TYPE_RANK_SQL,
    "river_priority": ex.RIVER_PRIORITY_SQL,
    "source_priority_all_types": ex.SOURCE_PRIORITY_ALL_TYPES_SQL,
    "survey_duration": ex.SURVEY_DURATION_SQL,
    "queue_overall": ex.QUEUE_OVERALL_SQL,
    "queue_by_weekday": ex.QUEUE_BY_WEEKDAY_SQL,
    "queue_by_hour": ex.QUEUE_BY_HOUR_SQL,
    "queue_pivot": ex.QUEUE_PIVOT_SQL,
    "address_lengths": ex.ADDRESS_LENGTHS_SQL,
    "queue_by_source_type": ex.QUEUE_BY_SOURCE_TYPE_SQL,
    "project_status_by_town": pl.PROJECT_STATUS_BY_TOWN_SQL,
    "employee_error_trend": au.EMPLOYEE_ERROR_TREND_SQL,
    "pollution_by_province": pl.POLLUTION_BY_PROVINCE_SQL,
    "repeat_visit_queue_change": ex.REPEAT_VISIT_QUEUE_CHANGE_SQL,
    "audit_mismatches": au.AUDIT_MISMATCHES_SQL,
    "audit_error_counts": au.AUDIT_ERROR_COUNTS_SQL,
    "audit_mean_errors": au.AUDIT_MEAN_ERRORS_SQL,
    "audit_suspects": au.AUDIT_SUSPECTS_SQL,
    "audit_reconciliation": au.AUDIT_RECONCILIATION_SQL,
    "audit_agreement_rate": au.AUDIT_AGREEMENT_RATE_SQL,
    "audit_coverage": au.AUDIT_COVERAGE_SQL,
    "employee_audit_scorecard": au.EMPLOYEE_AUDIT_SCORECARD_SQL,
    "well_latest_test": pl.WELL_LATEST_TEST_SQL,
    "first_visit_combined": pl.FIRST_VISIT_COMBINED_SQL,
    "province_access": pl.PROVINCE_ACCESS_SQL,
    "town_access_report": pl.TOWN_ACCESS_REPORT_SQL,
    "improvement_candidates": pl.IMPROVEMENT_CANDIDATES_SQL,
    "improvement_backlog_load": pl.IMPROVEMENT_BACKLOG_LOAD_SQL,
    "progress_key_check": ch.PROGRESS_KEY_CHECK_SQL,
    "progress_required_check": ch.PROGRESS_REQUIRED_CHECK_SQL,
    "progress_status_check": ch.PROGRESS_STATUS_CHECK_SQL,
    "progress_length_check": ch.PROGRESS_LENGTH_CHECK_SQL,
    "progress_orphan_check": ch.PROGRESS_ORPHAN_CHECK_SQL,
    "progress_cascade_delete": ch.PROGRESS_CASCADE_DELETE_SQL,
    "progress_cascade_update": ch.PROGRESS_CASCADE_UPDATE_SQL,
    "auditor_width_check": ch.AUDITOR_WIDTH_CHECK_SQL,
    "visits_repeated_records": ch.VISITS_REPEATED_RECORDS_SQL,
    "visits_orphan_check": ch.VISITS_ORPHAN_CHECK_SQL,
    "record_link_check": ch.RECORD_LINK_CHECK_SQL,
    "table_inventory": inv.TABLE_INVENTORY_SQL,
    "scan_table": jobs.SCAN_TABLE_SQL,
    "auditor_report_load": jobs.AUDITOR_REPORT_LOAD_SQL,
    "visits_stream_ingest": sv.VISITS_STREAM_INGEST_SQL,
    "queue_by_hour_stream": ex.QUEUE_BY_HOUR_SQL,
    "daily_visits_stream": sv.DAILY_VISITS_STREAM_SQL,
    "audit_mismatch_stream": au.AUDIT_MISMATCHES_SQL,
    "location_status_stream": sv.LOCATION_STATUS_STREAM_SQL,
    "sales_export_load": intake.SALES_EXPORT_LOAD_SQL,
    "project_log_load": intake.PROJECT_LOG_LOAD_SQL,
    "parcel_register": prices.PARCEL_REGISTER_SQL,
    "assessment_ratio_study": prices.ASSESSMENT_RATIO_STUDY_SQL,
    "land_use_standardize": spelling.LAND_USE_STANDARDIZE_SQL,
    "survey_clean": survey.SURVEY_CLEAN_SQL,
    "project_effect_report": survey.PROJECT_EFFECT_REPORT_SQL,
    "suspect_statement_words": survey.SUSPECT_STATEMENT_WORDS_SQL,
    "sale_price_anomalies": prices.SALE_PRICE_ANOMALIES_SQL,
    "quality_score_correction": fw.QUALITY_SCORE_CORRECTION_SQL,
    "missed_contamination": fw.MISSED_CONTAMINATION_SQL,
    "visit_delay_report": fw.VISIT_DELAY_REPORT_SQL,
    "surveyor_double_presence": fw.SURVEYOR_DOUBLE_PRESENCE_SQL,
    "source_breakdown_after_repair": fw.SOURCE_BREAKDOWN_AFTER_REPAIR_SQL,
}

_DUCK = {}


def _con(scale):
    if scale not in _DUCK:
        _DUCK[scale] = duck(data_dir(scale))
    return _DUCK[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    ok, msg = compare(df, _con(scale), CASES[name])
    assert ok, msg


def test_sorted_reports_are_in_order(spark, sf001):
    hours = [r[0] for r in jobs.queue_by_hour(spark, sf001).collect()]
    assert hours == sorted(hours)
    people = [r[1] for r in jobs.sources_total_people(spark, sf001).collect()]
    assert people == sorted(people, key=lambda v: (v is None, -(v or 0)))
    rows = jobs.locations_per_province_town(spark, sf001).collect()
    keys = [(r.province_name or "", -r.locations_count) for r in rows]
    assert keys == sorted(keys)


def _profile_sql(columns):
    """The profile as SQL, for ``columns``: table to column to whether it holds text."""
    parts = []
    for table, found in columns.items():
        for c, text in found.items():
            top = f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})), 0)"
            spaces = (f"count(*) FILTER (trim({c}, ' ') = ''), count(*) FILTER ({c} <> trim({c}, ' ') AND trim({c}, ' ') <> ''), "
                      f"min(length({c})), max(length({c}))") if text else "NULL, NULL, NULL, NULL"
            parts.append(f"SELECT '{table}', '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}), {top}, {spaces} FROM {table}")
    names = "table_name, column_name, row_count, null_count, distinct_count, top_count, blank_count, padded_count, min_length, max_length"
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) AS profile({names})"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_matches_sql(spark, scale):
    tables = SALES_TABLES + SURVEY_TABLES
    columns = {t: {f.name: f.dataType.simpleString() == "string" for f in load(spark, data_dir(scale), t).schema.fields} for t in tables}
    ok, msg = compare(jobs.column_profile(spark, data_dir(scale)), _con(scale), _profile_sql(columns))
    assert ok, msg
