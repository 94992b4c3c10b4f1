"""Physical plans: no Python in the hot path, no cartesian products, and
filters and column pruning reaching the Parquet scan."""

import pytest

from tablecraft.plans import housing, inventory, jobs, survey
from tablecraft.sources.tables import load

PLANNED = [
    "address_fill", "sales_dedupe", "audit_mismatches", "audit_reconciliation", "province_access",
    "first_visit_combined", "queue_pivot", "queue_by_hour", "visits_orphan_check", "record_link_check",
    "sources_people_pct", "staff_top_recorders", "well_latest_test", "address_fill_preview", "progress_orphan_check",
    "queue_by_source_type", "audit_coverage", "repeat_visit_queue_change", "visit_delay_report",
    "surveyor_double_presence", "missed_contamination", "source_breakdown_after_repair", "sale_price_anomalies",
    "quality_score_correction", "project_log_load", "sales_export_load",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_sales_are_cleaned_with_one_shuffle_by_parcel(spark, sf001):
    plan = _plan(housing.clean_sales(load(spark, sf001, "housing")))
    assert plan.count("FileScan parquet") == 2
    # one for sales with a parcel, one for those without
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "Join" not in plan


def test_first_visit_filter_and_pruning_reach_scan(spark, sf001):
    plan = _plan(jobs.province_access(spark, sf001))
    assert "PushedFilters: [IsNotNull(visit_count), EqualTo(visit_count,1)" in plan
    assert "ReadSchema: struct<record_id:bigint,location_id:string,source_id:string,visit_count:int>" in plan
    assert "SortAggregate" not in plan


def test_reference_checks_are_anti_joins(spark, sf001):
    # plain anti joins, which adaptive execution can split where one key is hot
    plan = _plan(jobs.visits_orphan_check(spark, sf001))
    assert plan.count("LeftAnti") == 3
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_steps_of_the_surveyor_bias_shuffle_only_sums_by_surveyor(spark):
    rows = [(f"L{n % 5}", n % 3, 2, 9) for n in range(15)]
    shared = survey.shared_places(spark.createDataFrame(rows, "location_id string, assigned_employee_id long, n long, s long")).persist()
    assert shared.count() == 15
    values = spark.createDataFrame([(n, n / 2) for n in range(3)], "assigned_employee_id long, p double")
    pulled = survey.mean_at_places(shared, values)
    plan = _plan(pulled)
    # the persisted table's own plan stands in it, too
    assert plan.count("Exchange hashpartitioning") == _plan(shared).count("Exchange hashpartitioning") + 1
    assert plan.count("Exchange hashpartitioning(assigned_employee_id") == 1
    assert {tuple(r) for r in pulled.collect()} == {(n, 5.0) for n in range(3)}
    shared.unpersist()


def test_column_profile_counts_each_column_by_itself(spark):
    rows = [(1, 0.0, " a"), (1, -0.0, "  "), (2, None, None), (None, 0.0, "bc")]
    found = inventory.column_profile({"t": spark.createDataFrame(rows, "id long, size double, name string")})
    plan = _plan(found)
    assert "Generate" not in plan and plan.count("Scan") == 3
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("id", 4, 1, 2, 2, None, None, None, None), ("size", 4, 1, 2, 2, None, None, None, None),
        ("name", 4, 1, 3, 1, 1, 1, 2, 2)}


def test_clean_visits_and_quarantine_come_from_one_join(spark, sf001):
    tables = [load(spark, sf001, t) for t in ("visits", "location", "water_source", "employee")]
    clean, broken = survey.survey_clean(*tables)
    for part in (clean, broken):
        assert "Join" not in _plan(part) and part.count() > 0
    assert clean.count() + broken.count() == tables[0].distinct().count()
