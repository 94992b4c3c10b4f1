"""Which unaudited survey records are likely wrong: a mismatch-risk model.

Audited first visits carry a label (the surveyor's score differs from the
auditor's).  A logistic regression learns the mismatch probability from who
surveyed, what was surveyed and where; it then scores every unaudited first
visit, and the locations are ordered by risk to choose the next audits.
Training and scoring are distributed MLlib stages.  Each employee enters as a
smoothed mismatch rate computed by a grouped aggregation (leave-one-out on
the training rows); the few low-cardinality categories are hashed into a
small fixed-width vector, so the model stays small however many employees
there are and no vocabulary is collected on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ranking import number_rows
from tablecraft.operators.skew import join_split_hot
from tablecraft.plans.audit import first_visits
from tablecraft.sources.workspace import ensure_checkpoint_dir

CATEGORICAL = ("score_key", "type_of_water_source", "location_type", "province_name")
NUMERIC = ("surveyor_score", "queue_minutes", "people_served", "employee_rate", "employee_audits")

# Width of the hashed feature vector (the low-cardinality categories hash into it).
HASHED_FEATURES = 1 << 12

# Weight of the overall mismatch rate in each employee's smoothed rate, in audited visits.
RATE_PRIOR_WEIGHT = 5.0

# L2 penalty of the logistic regression (many employees have few audited visits).
REG_PARAM = 0.1


def visit_features(
    visits: DataFrame, water_quality: DataFrame, water_source: DataFrame, location: DataFrame
) -> DataFrame:
    """One feature row per first visit with a surveyor score."""
    fv = first_visits(visits.select("record_id", "location_id", "source_id", "visit_count", "time_in_queue",
                                    "assigned_employee_id"))
    scores = water_quality.select("record_id", F.col("subjective_quality_score").alias("surveyor_score"))
    src = water_source.select("source_id", "type_of_water_source", "number_of_people_served")
    loc = location.select("location_id", "location_type", "province_name")
    rows = (
        fv.join(loc, "location_id", "left")
        .join(scores, "record_id", "inner")
        .join(src, "source_id", "left")
        .filter(F.col("surveyor_score").isNotNull())
    )
    return rows.select(
        "record_id",
        "location_id",
        "assigned_employee_id",
        F.col("surveyor_score").cast("string").alias("score_key"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL[1:]],
        F.col("surveyor_score").cast("double").alias("surveyor_score"),
        F.coalesce(F.col("time_in_queue"), F.lit(0)).cast("double").alias("queue_minutes"),
        F.coalesce(F.col("number_of_people_served"), F.lit(0)).cast("double").alias("people_served"),
    )


def audit_labels(auditor_report: DataFrame, features: DataFrame) -> DataFrame:
    """Features of audited first visits with ``label`` 1.0 when any auditor score for
    the location differs from the surveyor's (NULL auditor scores are ignored)."""
    audits = (
        auditor_report.filter(F.col("true_water_source_score").isNotNull())
        .select("location_id", F.col("true_water_source_score").alias("auditor_score"))
        .distinct()
    )
    paired = features.join(audits, "location_id", "inner")
    label = F.max((F.col("auditor_score") != F.col("surveyor_score")).cast("double")).alias("label")
    return paired.groupBy(*features.columns).agg(label)


def risk_pipeline(reg_param: float = REG_PARAM) -> Pipeline:
    """Hashed one-hot categories plus numeric features, then a logistic regression.

    Feature hashing keeps the width fixed and needs no vocabulary collected
    on the driver; the employee enters through ``with_employee_rates``.
    """
    hasher = FeatureHasher(
        inputCols=list(CATEGORICAL) + list(NUMERIC), outputCol="features",
        categoricalCols=list(CATEGORICAL), numFeatures=HASHED_FEATURES,
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[hasher, model])


def employee_rates(labelled: DataFrame) -> DataFrame:
    """Per employee: audited visits and mismatches among the labelled rows."""
    return labelled.groupBy("assigned_employee_id").agg(
        F.count(F.lit(1)).alias("_audits"), F.sum("label").alias("_errors")
    )


def with_employee_rates(rows: DataFrame, rates: DataFrame, base_rate, leave_one_out: bool) -> DataFrame:
    """Add ``employee_rate`` (smoothed mismatch rate of the row's employee) and ``employee_audits``.

    The rate is (errors + w * base) / (audits + w).  With ``leave_one_out``
    the row's own label is taken out first, so a training row never sees
    itself.  Employees without audits get the base rate.
    """
    # one employee may have recorded a large share of the visits
    joined = join_split_hot(rows, rates, "assigned_employee_id", "left")
    audits = F.coalesce(F.col("_audits"), F.lit(0)).cast("double")
    errors = F.coalesce(F.col("_errors"), F.lit(0.0))
    if leave_one_out:
        audits = audits - 1.0
        errors = errors - F.col("label")
    w = F.lit(RATE_PRIOR_WEIGHT)
    return joined.withColumns(
        {"employee_rate": (errors + w * base_rate) / (audits + w), "employee_audits": F.log1p(audits)}
    ).drop("_audits", "_errors")


def fit_risk_model(labelled: DataFrame, reg_param: float = REG_PARAM) -> PipelineModel:
    """Fit on labelled rows that already carry the employee features.

    The rows are kept for the duration of the fit: every pass of the
    optimizer reads them, and they come from a join.
    """
    rows = labelled.persist()
    try:
        return risk_pipeline(reg_param).fit(rows)
    finally:
        rows.unpersist()


def _prepare_training(labelled: DataFrame):
    rates = employee_rates(labelled)
    base = labelled.agg(F.avg("label")).scalar()
    return with_employee_rates(labelled, rates, base, leave_one_out=True), rates, base


def held_out_auc(labelled: DataFrame, test_fraction: float = 0.3, seed: int = 7, reg_param: float = REG_PARAM) -> float:
    """Area under the ROC curve on a held-out split of the audited visits.

    The split is by a hash of the record id, so it is stable across runs;
    employee rates come from the training part only.
    """
    bucket = F.pmod(F.xxhash64("record_id", F.lit(seed)), F.lit(1000))
    test = labelled.filter(bucket < int(test_fraction * 1000))
    train = labelled.filter(bucket >= int(test_fraction * 1000))
    train_rows, rates, base = _prepare_training(train)
    model = fit_risk_model(train_rows, reg_param)
    scored = model.transform(with_employee_rates(test, rates, base, leave_one_out=False))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def mismatch_risk(
    auditor_report: DataFrame,
    visits: DataFrame,
    water_quality: DataFrame,
    employee: DataFrame,
    water_source: DataFrame,
    location: DataFrame,
) -> DataFrame:
    """Unaudited first visits ranked by estimated probability of a score mismatch.

    Columns: audit_priority (1 = audit first), location_id, record_id,
    assigned_employee_id, employee_name, type_of_water_source, surveyor_score,
    mismatch_risk.
    """
    # the features (a four-table join) feed both training and scoring; they
    # are materialized once in the shared checkpoint folder
    ensure_checkpoint_dir(visits.sparkSession)
    features = visit_features(visits, water_quality, water_source, location).checkpoint(eager=True)
    # the audited visits are a few percent of first visits; keep them for
    # every optimizer iteration
    labelled = audit_labels(auditor_report, features).persist()
    train_rows, rates, base = _prepare_training(labelled)
    model = fit_risk_model(train_rows)
    audited = auditor_report.select("location_id").distinct()
    unaudited = with_employee_rates(
        features.join(audited, "location_id", "left_anti"), rates, base, leave_one_out=False
    )
    scored = model.transform(unaudited).withColumn(
        "mismatch_risk", vector_to_array(F.col("probability"))[1]
    )
    names = employee.select("assigned_employee_id", "employee_name")
    ranked = number_rows(
        scored.select("location_id", "record_id", "assigned_employee_id", "type_of_water_source", "surveyor_score",
                      "mismatch_risk"),
        [F.col("mismatch_risk").desc(), F.col("record_id").asc()],
        out="audit_priority",
    )
    # the numbering has materialized the scores; the training rows can go
    labelled.unpersist()
    return ranked.join(names, "assigned_employee_id", "left").select(
        "audit_priority", "location_id", "record_id", "assigned_employee_id", "employee_name",
        "type_of_water_source", F.col("surveyor_score").cast("int").alias("surveyor_score"), "mismatch_risk",
    )
