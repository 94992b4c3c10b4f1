"""Pipeline laws: idempotence, restartable writes, the incremental merge and
the backlog load."""

import os

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import exploration, housing, jobs
from tablecraft.plans.backlog import load_backlog
from tablecraft.plans.merge import merge_sales, read_clean_sales
from tablecraft.sources.sinks import write_part
from tablecraft.sources.tables import load


def _same(a, b):
    cols = a.columns
    assert cols == b.columns
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def test_cleaning_steps_are_idempotent(spark, sf001):
    raw = load(spark, sf001, "housing")
    _same(housing.address_fill(housing.address_fill(raw)), housing.address_fill(raw))
    _same(housing.sales_dedupe(housing.sales_dedupe(raw)), housing.sales_dedupe(raw))
    emp = load(spark, sf001, "employee")
    once = exploration.staff_contact_update(emp)
    _same(exploration.staff_contact_update(once), once)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = load(spark, sf001, "housing")
    _same(housing.clean_sales(raw.repartition(3)), housing.clean_sales(raw.repartition(11)))


def test_fill_then_dedupe_keeps_lower_id(spark):
    import datetime as dt

    d = dt.datetime(2015, 1, 1)
    cols = ("UniqueID long, ParcelID string, LandUse string, PropertyAddress string, SaleDate timestamp_ntz, "
            "SalePrice double, LegalReference string, SoldAsVacant string, OwnerAddress string")
    df = spark.createDataFrame(
        [(7, "P1", "LU", None, d, 10.0, "R1", "Y", None), (3, "P1", "LU", "1 A ST, X", d, 10.0, "R1", "Y", "1 A ST, X, ZZ"),
         (9, "P1", "LU", "1 A ST, X", d.replace(hour=13), 10.0, "R1", "Y", None)], cols)
    out = sorted(housing.clean_sales(df).collect(), key=lambda r: r.UniqueID)
    assert [r.UniqueID for r in out] == [3, 9]
    assert out[0].PropertySpliteCity == " X" and out[0].OwnerSpliteState == " ZZ" and out[0].SoldAsVacant == "Yes"


def test_merge_revisits_earlier_rows(spark, scratch):
    cols = ("UniqueID long, ParcelID string, LandUse string, PropertyAddress string, SaleDate timestamp_ntz, "
            "SalePrice double, LegalReference string, SoldAsVacant string, OwnerAddress string")
    import datetime as dt

    d = dt.datetime(2015, 1, 1)
    early = spark.createDataFrame(
        [(1, "P", "LU", "1 A ST, X", d, 5.0, "R", "N", None), (2, "P", "LU", None, d, 5.0, "R", "N", None),
         (3, "Q", "LU", None, d, 7.0, "S", "N", None), (4, None, "LU", "Z", d, 1.0, "T", "N", None)], cols)
    late = spark.createDataFrame(
        [(5, "Q", "LU", "9 B RD, Y", d, 8.0, "U", "N", None), (6, None, "LU", "Z", d, 1.0, "T", "N", None)], cols)
    table = os.path.join(scratch, "revisited-sales")
    merge_sales(spark, early, table, "early")
    merged = merge_sales(spark, late, table, "late")
    _same(merged, housing.clean_sales(early.unionByName(late)))
    got = {r.UniqueID: r.PropertySpliteAddress for r in merged.collect()}
    assert got == {1: "1 A ST", 3: "9 B RD", 4: "Z", 5: "9 B RD"}


def test_backlog_rules_on_built_rows(spark):
    from tablecraft.plans.planning import improvement_action

    rows = [("well", "Contaminated: Biological and Chemical", 0), ("well", "Inconclusive", 0),
            ("shared_tap", None, 29), ("shared_tap", None, 30), ("shared_tap", None, 59), ("shared_tap", None, 60),
            ("river", None, 0), ("tap_in_home_broken", None, 0), ("Well", "Chemical", 0)]
    df = spark.createDataFrame(rows, "t string, r string, q int")
    got = [r[0] for r in df.select(improvement_action(F.col("t"), F.col("r"), F.col("q"))).collect()]
    assert got == ["Install RO filter", "null", "null", "Install 1 taps nearby", "Install 1 taps nearby",
                   "Install 2 taps nearby", "Drill well", "Diagnose local infrastructure", "null"]
    loose = df.select(improvement_action(F.col("t"), F.col("r"), F.col("q"), ignore_case=True, fallback="none"))
    assert [r[0] for r in loose.collect()][-1] == "Install RO filter"
    assert [r[0] for r in loose.collect()][1] == "none"


def test_low_access_flag(spark):
    from tablecraft.plans.planning import flag_low_access

    df = spark.createDataFrame([("A", "t1", 49, 49), ("B", "t2", 50, 10), ("C", "t3", None, 0)],
                               "province_name string, town_name string, tap_in_home long, tap_in_home_broken long")
    assert [r.province_name2 for r in flag_low_access(df).collect()] == ["A", "null", "null"]


def test_suspects_example(spark):
    from tablecraft.plans.audit import audit_mean_errors, audit_suspects

    counts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "employee_name string, number_of_mistakes long")
    assert audit_mean_errors(counts).first()[0] == 2.0
    assert [r.employee_name for r in audit_suspects(counts).collect()] == ["c"]


def test_housing_clean_job_writes_new_version(spark, sf001):
    df = jobs.housing_clean(spark, sf001)
    assert df.count() == housing.clean_sales(load(spark, sf001, "housing")).count()
    assert "SaleDate" not in df.columns and "PropertyAddress" not in df.columns


def test_csv_export_round_trip(spark, odd, scratch):
    from tablecraft.sources.schemas import AUDITOR_REPORT_SCHEMA
    from tablecraft.sources.sinks import write_csv
    from tablecraft.sources.tables import load_csv

    # statements with surrounding spaces, curly quotes and commas must survive
    report = load(spark, odd, "auditor_report", AUDITOR_REPORT_SCHEMA)
    folder = os.path.join(scratch, "auditor-csv")
    write_csv(report, folder)
    back = load_csv(spark, folder, AUDITOR_REPORT_SCHEMA)
    assert back.schema == report.schema
    _same(back, report)


def test_queue_mean_skips_zero_and_keeps_empty_groups(spark):
    from tablecraft.operators.shares import rounded_mean_skipping

    df = spark.createDataFrame([("a", 0), ("a", 10), ("a", 20), ("b", 0), ("b", None)], "g string, q int")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean_skipping("q").alias("m")).collect()}
    assert got == {"a": 15, "b": None}


def test_share_edge_cases(spark):
    from tablecraft.operators.shares import category_shares

    rows = [("P1", "well", 29), ("P1", "river", 171), ("P2", "well", 0), ("P2", "Shared tap", 0),
            (None, "well", 50), ("P3", "odd_type", 10), ("P3", "river", None)]
    df = spark.createDataFrame(rows, "province string, t string, people int")
    got = {r.province: (r.well, r.river) for r in category_shares(df, ["province"], "t", "people", ["well", "river"])
           .collect()}
    # 29 of 200 rounds to 15 and 171 of 200 to 86; a zero total gives NULL; an
    # unlisted type counts in the total; a NULL province gives no row
    assert got == {"P1": (15, 86), "P2": (None, None), "P3": (0, 0)}


def test_mismatch_rules_on_built_rows(spark):
    import datetime as dt

    from tablecraft.plans.audit import audit_mismatches

    d = dt.datetime(2022, 1, 1, 9, 0)
    auditor = spark.createDataFrame(
        [("L1", "well", 5, "note a"), ("L1", "well", 5, "note a"), ("L2", "river", None, "note b"),
         ("L3", "well", 7, "note c")],
        "location_id string, type_of_water_source string, true_water_source_score int, statements string")
    visits = spark.createDataFrame(
        [(1, "L1", "S1", d, 1, 0, 10), (1, "L1", "S1", d, 1, 0, 10), (2, "L2", "S2", d, 1, 0, 10),
         (3, "L3", "S3", d, 1, 0, 10), (4, "L3", "S3", d, 2, 0, 10)],
        "record_id long, location_id string, source_id string, time_of_record timestamp_ntz, visit_count int, "
        "time_in_queue int, assigned_employee_id long")
    scores = spark.createDataFrame([(1, 4, 1), (2, 3, 1), (3, 7, 1), (4, 1, 2)],
                                   "record_id long, subjective_quality_score int, visit_count int")
    staff = spark.createDataFrame([(10, "Field Agent")], "assigned_employee_id long, employee_name string")
    got = [tuple(r) for r in audit_mismatches(auditor, visits, scores, staff).collect()]
    # the repeated auditor row and visit count once; a NULL auditor score and a
    # differing score on a second visit are no mismatch
    assert got == [("L1", "well", 5, 4, 1, "Field Agent", "note a")]


def test_loaded_backlog_passes_every_check(spark, sf001, scratch):
    from tablecraft.plans import checks

    existing = load(spark, sf001, "project_progress")
    ws = load(spark, sf001, "water_source")
    args = [ws] + [load(spark, sf001, t) for t in ("well_pollution", "visits", "location")]
    full = load_backlog(spark, existing, *args, os.path.join(scratch, "backlog-checked"))
    new = full.join(existing.select("Project_id"), "Project_id", "left_anti")
    assert new.count() > 0
    assert new.filter(F.col("Source_status") != "Backlog").count() == 0
    assert new.filter(F.col("Date_of_completion").isNotNull() | F.col("Comments").isNotNull()).count() == 0
    assert checks.progress_key_check(full).count() == checks.progress_key_check(existing).count()
    for check in (checks.progress_required_check, checks.progress_status_check, checks.progress_length_check):
        assert check(new).count() == 0
    assert checks.progress_orphan_check(new, ws).count() == 0


def test_command_line_runs_a_job(spark, sf001, scratch):
    from tablecraft.__main__ import job_parameters, main

    assert {"province_access", "housing_clean", "visits_stream_ingest"} <= set(job_parameters())
    out = os.path.join(scratch, "cli-province-access")
    assert main(["province_access", sf001, out]) == 0
    _same(spark.read.parquet(out), jobs.province_access(spark, sf001))
    staff = os.path.join(scratch, "cli-staff")
    assert main(["staff_lookup", sf001, staff, "--set", "ids=[2, 1, 2]"]) == 0
    everyone = load(spark, sf001, "employee")
    _same(spark.read.parquet(staff), everyone.filter("assigned_employee_id IN (1, 2)"))
    with pytest.raises(SystemExit):
        main(["staff_lookup", sf001, staff + "-2", "--set", "k=1"])


def test_merge_rewrites_only_touched_buckets(spark, sf001, scratch):
    raw = load(spark, sf001, "housing")
    table = os.path.join(scratch, "merged-sales")
    small = raw.filter("UniqueID % 500 = 7")
    merge_sales(spark, raw.filter("UniqueID % 500 != 7"), table, "2021")
    stamp = lambda: {f: os.path.getmtime(os.path.join(table, "clean", f)) for f in os.listdir(os.path.join(table, "clean"))
                     if f.startswith("bucket=")}
    before = stamp()
    merged = merge_sales(spark, small, table, "2022")
    touched = {f for f, t in stamp().items() if before.get(f) != t}
    assert 0 < len(touched) < len(before)
    _same(merged, housing.clean_sales(raw))
    merge_sales(spark, small, table, "2022")
    _same(read_clean_sales(spark, table), housing.clean_sales(raw))


def test_merge_completes_after_a_stop(spark, sf001, scratch, monkeypatch):
    from tablecraft.plans import merge

    raw = load(spark, sf001, "housing")
    table = os.path.join(scratch, "stopped-merge")
    early, late = raw.filter("UniqueID % 3 = 0"), raw.filter("UniqueID % 3 != 0")
    merge_sales(spark, early, table, "early")
    write = merge.write_buckets

    def stop_before_clean(df, path, *columns):
        if path.endswith("/clean"):
            raise RuntimeError("stopped")
        write(df, path, *columns)

    monkeypatch.setattr(merge, "write_buckets", stop_before_clean)
    try:
        merge_sales(spark, late, table, "late")
    except RuntimeError:
        pass
    monkeypatch.undo()
    _same(merge_sales(spark, late, table, "late"), housing.clean_sales(raw))


def test_backlog_loads_are_restartable_and_follow_each_other(spark, sf001, scratch):
    existing = load(spark, sf001, "project_progress")
    args = [load(spark, sf001, t) for t in ("water_source", "well_pollution", "visits", "location")]
    folder = os.path.join(scratch, "backlog-log")
    # a stopped load left some rows under its name
    write_part(existing.limit(3), f"{folder}/log", "first")
    once = load_backlog(spark, existing, *args, folder, "first")
    new = once.join(existing.select("Project_id"), "Project_id", "left_anti")
    top = existing.agg(F.max("Project_id")).first()[0]
    ids = sorted(r.Project_id for r in new.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids))) and once.count() == existing.count() + len(ids)
    assert new.filter(F.length("Address") > 50).count() == 0
    assert spark.read.parquet(f"{folder}/quarantine").filter(F.col("rule").isNull()).count() == 0
    rows = sorted(map(tuple, once.collect()), key=str)
    assert sorted(map(tuple, load_backlog(spark, existing, *args, folder, "first").collect()), key=str) == rows
    twice = load_backlog(spark, existing, *args, folder, "second")
    assert sorted(r.Project_id for r in twice.collect())[-1] == top + 2 * len(ids)


WRITING = ["housing_clean", "sales_summary_table", "staff_contact_update", "auditor_report_load", "sales_export_load",
           "project_log_load", "quality_score_correction", "improvement_backlog_load"]


@pytest.mark.parametrize("name", WRITING)
def test_stopped_jobs_are_completed_by_running_them_again(spark, sf001, scratch, name):
    job, out = getattr(jobs, name), os.path.join(scratch, f"again-{name}")
    rows = sorted(map(tuple, job(spark, sf001, out=out).collect()), key=str)
    # a stop while writing: the tables lack their last file and the mark of a finished write
    for folder, _, files in os.walk(out):
        if "_SUCCESS" in files:
            data = sorted(f for f in files if f.endswith(".parquet"))
            for f in ["_SUCCESS", "._SUCCESS.crc", data[-1], f".{data[-1]}.crc"]:
                os.remove(os.path.join(folder, f))
    assert sorted(map(tuple, job(spark, sf001, out=out).collect()), key=str) == rows


def test_no_job_writes_into_its_dataset(spark, sf001):
    with pytest.raises(ValueError):
        jobs.housing_clean(spark, sf001, out=f"{sf001}/housing.parquet")
