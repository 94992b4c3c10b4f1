"""Raw deliveries and fieldwork reports on small built rows with hand-worked results."""

import datetime as dt
import random

import numpy as np
import pytest

from tablecraft.plans import fieldwork, intake, prices, spelling, survey
from tablecraft.sources.schemas import HOUSING_SCHEMA, PROJECT_PROGRESS_SCHEMA

DAY = dt.datetime(2022, 3, 1)
VISITS = ("record_id long, location_id string, source_id string, time_of_record timestamp_ntz, visit_count int, "
          "time_in_queue int, assigned_employee_id long")
SOURCES = "source_id string, type_of_water_source string, number_of_people_served int"


def _line(number="1", use="HOUSE", date='"April 9, 2013"', price="100", rest=",,,,,,,,,,,,"):
    """A line of a sales export; all values are made up for the test."""
    return f"{number},P 1,{use},\"1 A ST, X\",{date},{price},R1{rest}"


def test_every_export_line_is_loaded_or_quarantined_once(spark):
    lines = [
        ",".join(HOUSING_SCHEMA.fieldNames()),
        _line(),
        _line("2", '"A ""B"", C"', '"April 19, 2013 14:05"', '"$1,218,900"'),
        _line("3", " spaced ", price=""),
        _line("1", "LATER"),
        ",".join(HOUSING_SCHEMA.fieldNames()),
        _line("", "NO ID"),
        _line("5", date='"February 30, 2015"', price="N/A"),
        _line("6", rest=",No"),
        _line("7", rest=",,,,,,,,,,,,,"),
        _line("8", date='"April 9, 2013 25:00"'),
        _line("9", price='"12,34"'),
        "10,cut \"sho",
        _line("1.5"),
        _line("11", rest=',Yes,,,2.5,GSD,1,2,3,1990,3,2,1'),
        "",
    ]
    export = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    parsed = intake.parse_sales_lines(export)
    sales, refused = intake.sales_export(parsed)
    found = {r.UniqueID: r for r in sales.collect()}
    assert set(found) == {1, 2, 3, 11}
    assert found[1].LandUse == "HOUSE" and found[1].SaleDate == dt.datetime(2013, 4, 9) and found[1].PropertyAddress == "1 A ST, X"
    assert found[2].LandUse == 'A "B", C' and found[2].SaleDate == dt.datetime(2013, 4, 19, 14, 5)
    assert found[2].SalePrice == 1218900.0 and found[3].SalePrice is None and found[3].LandUse == " spaced "
    assert tuple(found[11])[7:] == ("Yes", None, None, 2.5, "GSD", 1, 2, 3, 1990, 3, 2, 1)
    assert sales.schema == HOUSING_SCHEMA
    reasons = {r.line_no: r.reason for r in refused.collect()}
    assert reasons == {
        5: "repeats line 2", 7: "no UniqueID", 8: "SaleDate does not fit; SalePrice does not fit", 9: "not 19 fields",
        10: "not 19 fields", 11: "SaleDate does not fit", 12: "SalePrice does not fit", 13: "not 19 fields",
        14: "UniqueID does not fit", 16: "not 19 fields"}
    assert refused.count() + sales.count() == len(lines) - 2
    assert all(lines[r.line_no - 1] == r.line for r in refused.collect())


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_written_dates_do_not_depend_on_the_session_zone(spark, zone):
    # 02:30 on this day does not exist in Chicago
    export = spark.createDataFrame([(1, _line(date='"March 10, 2013 02:30"'))], "line_no long, line string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert intake.parse_sales_lines(export).first().SaleDate == dt.datetime(2013, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_project_log_rows_are_accepted_or_refused_with_every_reason(spark):
    row = lambda n, source, status, town="T": (n, source, "A", town, "P", "river", "Drill well", status, None, None)
    log = spark.createDataFrame(
        [row(1, "S1", None), row(2, "S1", "Complete"), row(3, None, "complete"), row(4, "S9", "In progress "),
         row(5, "S2", "In progress", "x" * 30 + " "), row(None, "S2", "Backlog")], PROJECT_PROGRESS_SCHEMA)
    sources = spark.createDataFrame([("S1", "river", 1), ("S2", "well", 1), ("S2", "well", 1)], SOURCES)
    accepted, refused = intake.project_log(log, sources)
    assert {(r.Project_id, r.Source_status) for r in accepted.collect()} == {(1, "Backlog"), (2, "Complete"), (None, "Backlog")}
    assert accepted.schema.fieldNames() == PROJECT_PROGRESS_SCHEMA.fieldNames()
    assert {r.Project_id: r.broken_rules for r in refused.collect()} == {
        3: ["source_id is required", "Source_status is not allowed"],
        4: ["source_id is unknown", "Source_status is not allowed"], 5: ["Town is longer than 30"]}


def test_scores_are_corrected_only_where_audits_agree(spark):
    visit = lambda record, place, count: (record, place, "S", DAY, count, 0, 1)
    visits = spark.createDataFrame(
        [visit(1, "A", 1), visit(1, "A", 1), visit(2, "A", 2), visit(3, "B", 1), visit(4, "C", 1), visit(5, "D", 1), visit(7, "E", 1)],
        VISITS)
    report = spark.createDataFrame(
        [("A", "well", 9, "x"), ("A", "well", 9, "y"), ("A", "well", None, "z"), ("B", "well", 3, "x"), ("B", "well", 4, "x"),
         ("C", "well", None, "x"), ("E", "well", 6, "x")],
        "location_id string, type_of_water_source string, true_water_source_score int, statements string")
    scores = spark.createDataFrame([(1, 5, 2), (2, 5, 1), (3, 5, 1), (4, 5, 1), (5, 5, 1), (6, 5, 1), (7, 6, 1)],
                                   "record_id long, subjective_quality_score int, visit_count int")
    audited = fieldwork.audited_scores(visits, report)
    corrected, changes = fieldwork.quality_score_correction(scores, audited)
    assert sorted(map(tuple, corrected.collect())) == [(1, 9, 2), (2, 5, 1), (3, 5, 1), (4, 5, 1), (5, 5, 1), (6, 5, 1), (7, 6, 1)]
    assert [tuple(r) for r in changes.collect()] == [(1, 5, 9)]
    again, more = fieldwork.quality_score_correction(corrected, audited)
    assert more.count() == 0 and again.exceptAll(corrected).count() == 0


def test_visit_delays(spark):
    hour = dt.timedelta(hours=1)
    visits = spark.createDataFrame(
        [(n, "L", "S", time, 1, 0, 1) for n, time in
         [(1, DAY), (1, DAY), (2, DAY + hour), (3, DAY + 2 * hour), (4, DAY + 3 * hour), (5, DAY + 30 * hour)]], VISITS)
    arrivals = spark.createDataFrame(
        [(1, DAY + 24 * hour), (1, DAY + 900 * hour), (2, DAY - hour), (3, DAY + 2 * hour + 168 * hour + dt.timedelta(microseconds=1)),
         (99, DAY)], "record_id long, received_at timestamp_ntz")
    assert {tuple(r) for r in fieldwork.visit_delay_report(visits, arrivals).collect()} == {
        (DAY.date(), 4, 2, 2, 3, 1, DAY + 170 * hour + dt.timedelta(microseconds=1)),
        (DAY.date() + dt.timedelta(days=1), 1, 0, 0, 0, 1, None)}


def test_surveyors_at_several_places_at_once(spark):
    visit = lambda record, place, who, time=DAY: (record, place, "S", time, 1, 0, who)
    visits = spark.createDataFrame(
        [visit(1, "A", 7), visit(2, "B", 7), visit(3, "B", 7), visit(2, "B", 7), visit(4, "A", 8), visit(5, "A", 8),
         visit(6, "A", 9), visit(7, "a", 9), visit(8, "C", 8, DAY + dt.timedelta(microseconds=1))], VISITS)
    staff = spark.createDataFrame([(7, "Same Name"), (8, "Same Name")], "assigned_employee_id long, employee_name string")
    assert {tuple(r) for r in fieldwork.surveyor_double_presence(visits, staff).collect()} == {
        (7, DAY, "Same Name", 2, 3), (9, DAY, None, 2, 2)}


def test_contamination_missed_by_the_latest_test(spark):
    later = DAY + dt.timedelta(days=1)
    tests = spark.createDataFrame(
        [("A", DAY, "d", 0.0, 5.0, "Clean"), ("A", later, "d", 0.0, 0.01, "Clean"), ("B", later, "d", 0.0, 0.5, "Clean"),
         ("B", later, "d", 0.0, 0.5, "Clean"), ("C", later, "d", 0.0, 2.0, "Contaminated: Biological"), ("D", DAY, "d", 0.0, 0.02, "Clean")],
        "source_id string, date timestamp_ntz, description string, pollutant_ppm double, biological double, results string")
    sources = spark.createDataFrame([("B", "well", 40)], SOURCES)
    log = spark.createDataFrame([("B",), ("B",), (None,)], "source_id string")
    assert {tuple(r) for r in fieldwork.missed_contamination(tests, sources, log).collect()} == {
        ("B", later, 0.5, "well", 40, True), ("D", DAY, 0.02, None, None, False)}
    assert {r.source_id for r in fieldwork.missed_contamination(tests, sources, log, limit=0.1).collect()} == {"B"}


def test_people_per_source_type_after_repairs(spark):
    sources = spark.createDataFrame(
        [("A", "river", 10), ("B", "river", 20), ("C", "tap_in_home_broken", 5), ("D", "well", None), ("E", "shared_tap", 7)], SOURCES)
    log = spark.createDataFrame(
        [("A", "Drill well", "Backlog"), ("A", "Drill well", "Backlog"), ("B", "Drill well", "Complete"),
         ("C", "Diagnose local infrastructure", "Backlog"), ("C", "Other", "Backlog"), ("E", "Drill well", "Backlog"),
         ("X", "Drill well", "Backlog"), (None, "Drill well", "Backlog")],
        "source_id string, Improvement string, Source_status string")
    found = {tuple(r) for r in fieldwork.source_breakdown_after_repair(log, sources).collect()}
    assert found == {("river", 30, 20, 10), ("well", 0, 10, 0), ("tap_in_home_broken", 5, 0, 5), ("tap_in_home", 0, 5, 0),
                     ("shared_tap", 7, 7, 7)}


def test_unusual_prices(spark):
    sales = [(n, "HOUSE", float(n)) for n in range(1, 100)] + [(100, "HOUSE", 1000.0), (101, "HOUSE", None), (102, "LOT", 5.0)]
    df = spark.createDataFrame(sales, "UniqueID long, LandUse string, SalePrice double")
    (found,) = prices.sale_price_anomalies(df).collect()
    assert tuple(found) == (100, "HOUSE", 1000.0, 25.75 - 1.5 * 49.5, 75.25 + 1.5 * 49.5)
    assert prices.sale_price_anomalies(df, k=100).count() == 0


def test_staff_lookup_defaults_to_those_with_most_visits(spark, scratch):
    from tablecraft.plans import jobs

    counts = {1: 5, 2: 1, 3: 4, 4: 4, 5: 4}
    visits = [(who * 100 + n, "L", "S", DAY, 1, 0, who) for who, total in counts.items() for n in range(total)]
    root = f"{scratch}/staff-lookup"
    spark.createDataFrame(visits + visits[:1] * 9, VISITS).write.parquet(f"{root}/visits.parquet")
    spark.createDataFrame([(n, f"Name {n}") for n in counts], "assigned_employee_id long, employee_name string").write.parquet(
        f"{root}/employee.parquet")
    assert sorted(r[0] for r in jobs.staff_lookup(spark, root).collect()) == [1, 3, 4]
    assert [r[0] for r in jobs.staff_lookup(spark, root, ids=[2, 2, 77]).collect()] == [2]


def _bias_by_least_squares(scores):
    """Mean score plus bias of each surveyor, from one dense least-squares problem."""
    places, people = sorted({p for p, _, _ in scores}), sorted({w for _, w, _ in scores})
    rows, right = [], []
    for place, who, score in scores:
        row = np.zeros(len(places) + len(people))
        row[places.index(place)] = row[len(places) + people.index(who)] = 1
        rows.append(row)
        right.append(score)
    for k in range(len(people)):
        row = np.zeros(len(places) + len(people))
        row[len(places) + k] = 1
        rows.append(row)
        right.append(0)
    solved = np.linalg.lstsq(np.array(rows), np.array(right, float), rcond=None)[0][len(places):]
    return {who: np.mean([s for *_, s in scores]) + bias for who, bias in zip(people, solved)}


def test_surveyor_bias_is_that_of_least_squares(spark):
    rng = random.Random(8)
    made = [(n, f"L{rng.randint(0, 25)}", rng.randint(1, 9)) for n in range(150)]
    made += [(200 + n, "ALONE", 77) for n in range(3)] + [(300 + n, "HOT", n % 9 + 1) for n in range(80)]
    scores = [(n, rng.randint(0, 10), 1) for n, _, _ in made]
    visits = spark.createDataFrame([(n, place, "S", DAY, 1, 0, who) for n, place, who in made + made[:5]], VISITS)
    quality = spark.createDataFrame(scores + [(999, 3, 1)], "record_id long, subjective_quality_score int, visit_count int")
    found = {r.assigned_employee_id: r for r in survey.surveyor_score_bias(visits, quality).collect()}
    rows = [(place, who, score) for (_, place, who), (_, score, _) in zip(made, scores)]
    expected = _bias_by_least_squares(rows)
    assert {who: r.comparable_score for who, r in found.items()} == pytest.approx(expected, abs=1e-8)
    assert found[77].comparable_score == pytest.approx(np.mean([s for *_, s in rows])) and found[77].scores == 3
    assert found[77].mean_score == pytest.approx(np.mean([s for _, who, s in rows if who == 77]))


def test_price_index_follows_parcels_sold_again(spark):
    date = lambda quarter: dt.datetime(2010 + quarter // 4, quarter % 4 * 3 + 2, 5)
    sales = [(n, f"P{n // 3}", date(q), 100.0 * (1 + n // 3) * factor)
             for n, (q, factor) in enumerate([(0, 1.0), (1, 1.1), (3, 1.5)] * 20)]
    sales += [(90, "X", date(9), 5.0), (91, "X", date(10), 50.0), (92, "Y", date(1), 7.0), (93, "Y", date(1), 9.0),
              (94, None, date(0), 1.0), (95, "P0", date(2), None), (96, "Z", date(2), 3.0)]
    df = spark.createDataFrame(sales, "UniqueID long, ParcelID string, SaleDate timestamp_ntz, SalePrice double")
    found = {r.quarter: (r.pairs, r.price_index) for r in prices.repeat_sales_index(df).collect()}
    day = lambda quarter: dt.date(2010 + quarter // 4, quarter % 4 * 3 + 1, 1)
    assert {d: p for d, (p, _) in found.items()} == {day(0): 20, day(1): 40, day(3): 20, day(9): 1, day(10): 1}
    assert [found[day(q)][1] for q in (0, 1, 3)] == pytest.approx([100, 110, 150]) and found[day(9)][1] is found[day(10)][1] is None
    assert prices.repeat_sales_index(df.where("false")).count() == 0


def test_levels_fit_contradicting_changes_best():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 6, 40), rng.integers(6, 12, 40)
    n, change = rng.integers(1, 5, 40).astype(float), rng.normal(size=40)
    rows = np.zeros((40, 12))
    rows[np.arange(40), b], rows[np.arange(40), a] = 1, -1
    solved = np.linalg.lstsq(rows * np.sqrt(n)[:, None], change * np.sqrt(n), rcond=None)[0]
    found = prices.linked_levels(a, b, n, n * change)
    first = min(found)
    assert found == pytest.approx({k: solved[k] - solved[first] for k in found})


def test_land_uses_get_one_spelling(spark):
    rows = ["VACANT RESIDENTIAL LAND"] * 9 + ["Vacant  Res Land "] * 4 + ["VACANT RES LANDS"] * 2 + ["VACANT RESIENTIAL LAND"] + [
        "DUPLEX"] * 3 + ["TRIPLEX"] * 2 + ["A"] * 2 + ["", "B", "CHURCH", "CHIRCH"]
    df = spark.createDataFrame(list(enumerate(rows)), "UniqueID long, LandUse string")
    sales, replaced = spelling.land_use_standardize(df)
    found = {r.LandUse: r.land_use_standard for r in sales.collect()}
    assert sales.count() == len(rows)
    whole = "VACANT RESIDENTIAL LAND"
    assert found == {whole: whole, "Vacant  Res Land ": whole, "VACANT RES LANDS": whole, "VACANT RESIENTIAL LAND": whole,
                     "DUPLEX": "DUPLEX", "TRIPLEX": "TRIPLEX", "A": "A", "": "A", "B": "A", "CHURCH": "CHURCH", "CHIRCH": "CHIRCH"}
    assert {tuple(r) for r in replaced.select("text", "standard", "n").collect()} == {
        ("VACANT RES LAND", whole, 4), ("VACANT RES LANDS", whole, 2), ("VACANT RESIENTIAL LAND", whole, 1), ("", "A", 1), ("B", "A", 1)}
