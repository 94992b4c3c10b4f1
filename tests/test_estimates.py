"""Approximate and learned results against exact, brute-force answers."""

from pyspark.sql import functions as F

from tablecraft.plans import jobs
from tablecraft.plans.risk import audit_labels, held_out_auc, visit_features
from tablecraft.sources.schemas import AUDITOR_REPORT_SCHEMA
from tablecraft.sources.tables import load
from tests.conftest import data_dir


def test_distinct_parcels_within_two_percent(spark):
    for scale in ("sf0.01", "sf0.1", "odd"):
        root = data_dir(scale)
        est = jobs.approx_distinct_parcels(spark, root).first()[0]
        exact = load(spark, root, "housing").select("ParcelID").filter(F.col("ParcelID").isNotNull()).distinct().count()
        assert abs(est - exact) <= 0.02 * exact


def test_queue_quantiles_within_rank_error(spark):
    root = data_dir("odd")
    got = {r.hour_of_time_record: r for r in jobs.queue_time_quantiles(spark, root).collect()}
    pdf = load(spark, root, "visits").dropDuplicates(["record_id"]).toPandas()
    pdf = pdf[pdf.time_in_queue.notna() & (pdf.time_in_queue != 0)]
    pdf["hour"] = pdf.time_of_record.dt.strftime("%H:00")
    assert set(got) == set(pdf.hour)
    for hour, values in pdf.groupby("hour").time_in_queue:
        v = sorted(int(x) for x in values)
        n = len(v)
        assert got[hour].n_values == n
        for q, est in ((0.5, got[hour].median_queue), (0.9, got[hour].p90_queue)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (hour, q, est)
            # some rank holding the estimate lies within 1% of n of q * n
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_risk_model_beats_chance_on_held_out_audits(spark):
    root = data_dir("sf0.1")
    feats = visit_features(*(load(spark, root, t) for t in ("visits", "water_quality", "water_source", "location")))
    labelled = audit_labels(load(spark, root, "auditor_report", AUDITOR_REPORT_SCHEMA), feats).cache()
    assert labelled.filter(F.col("label") == 1.0).count() > 0
    # better than chance on average over three stable held-out splits
    aucs = [held_out_auc(labelled, seed=s) for s in (7, 11, 13)]
    assert sum(aucs) / len(aucs) > 0.55, aucs


def test_risk_ranking_covers_unaudited_first_visits(spark):
    root = data_dir("sf0.01")
    ranked = jobs.mismatch_risk_model(spark, root)
    rows = ranked.select("audit_priority", "mismatch_risk", "location_id").collect()
    assert sorted(r.audit_priority for r in rows) == list(range(1, len(rows) + 1))
    risks = [r.mismatch_risk for r in sorted(rows, key=lambda r: r.audit_priority)]
    assert risks == sorted(risks, reverse=True)
    audited = {r.location_id for r in load(spark, root, "auditor_report").collect()}
    assert not audited & {r.location_id for r in rows}
