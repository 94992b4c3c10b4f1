"""Streaming jobs: results equal the batch reports, and a restart after more
files arrive neither loses nor repeats rows."""

import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from tablecraft.plans import audit, exploration
from tablecraft.sources.schemas import AUDITOR_REPORT_SCHEMA, VISITS_SCHEMA
from tablecraft.sources.tables import load
from tablecraft.streaming.visits import (
    StreamSource,
    daily_visits,
    latest_visits,
    location_status,
    start_audit_mismatches,
    start_daily_visits,
    start_ingest,
    start_location_status,
    start_queue_by_hour,
    use_rocksdb_state,
)


def _same(a, b):
    assert a.columns == b.columns
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def _split_visits(spark, folder, scratch):
    """Write the visit log as four files, to arrive one after another.

    Every row goes to exactly one file; repeated rows may land in different
    files, so later files repeat record ids already seen."""
    visits = load(spark, folder, "visits")
    parts = visits.withColumn("_b", F.pmod(F.monotonically_increasing_id(), F.lit(4)) + 1)
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    for b in range(1, 5):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(base, f"stage{b}"))
    return visits, base


def _publish(base, dest, stage):
    """Move one staged file into the watched folder (a new arrival)."""
    src = os.path.join(base, f"stage{stage}")
    name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(dest, exist_ok=True)
    os.link(os.path.join(src, name), os.path.join(dest, f"part-{stage}.parquet"))


def test_streams_restart_without_loss_or_repeats(spark, odd, scratch):
    use_rocksdb_state(spark)
    visits, base = _split_visits(spark, odd, scratch)
    watched = os.path.join(base, "incoming")
    out = os.path.join(base, "out")
    source = StreamSource(watched, pattern="*.parquet", max_files_per_trigger=1)
    auditor = load(spark, odd, "auditor_report", AUDITOR_REPORT_SCHEMA)
    wq, emp = load(spark, odd, "water_quality"), load(spark, odd, "employee")

    def run_all():
        for query in start_ingest(spark, source, out):
            query.awaitTermination()
        start_location_status(spark, source, out).awaitTermination()
        start_queue_by_hour(spark, source, out).awaitTermination()
        start_daily_visits(spark, source, out).awaitTermination()
        start_audit_mismatches(spark, source, auditor, wq, emp, out).awaitTermination()

    for stage in (1, 2):
        _publish(base, watched, stage)
    run_all()
    run_all()  # a restart with nothing new changes nothing
    for stage in (3, 4):
        _publish(base, watched, stage)
    run_all()

    bad = (F.col("source_id").isNull() | F.col("time_in_queue").isNull() | (F.col("time_in_queue") < 0)
           | (F.col("visit_count") < 1))
    accepted = spark.read.parquet(os.path.join(out, "visits"))
    _same(accepted, visits.filter(~F.coalesce(bad, F.lit(False))).dropDuplicates(["record_id"]))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    _same(quarantined, visits.filter(F.coalesce(bad, F.lit(False))))
    hourly = spark.read.parquet(os.path.join(out, "queue_by_hour"))
    _same(hourly, exploration.queue_by_hour(visits))
    daily = spark.read.parquet(os.path.join(out, "daily_visits"))
    _same(daily, daily_visits(visits))
    _same(location_status(spark, out), latest_visits(visits))
    found = spark.read.parquet(os.path.join(out, "mismatches"))
    _same(found, audit.audit_mismatches(auditor, visits, wq, emp))


def test_stream_source_for_file_and_folder_tables(spark, sf001, scratch):
    from tablecraft.sources.tables import table_path
    from tablecraft.streaming.visits import table_stream_source

    single = table_stream_source(spark, table_path(sf001, "visits"))
    assert single.pattern == "visits.parquet" and single.folder == sf001
    folder = os.path.join(scratch, f"folder-table-{uuid.uuid4().hex[:6]}", "visits.parquet")
    load(spark, sf001, "visits").repartition(3).write.parquet(folder)
    many = table_stream_source(spark, folder, max_files_per_trigger=1)
    assert many.pattern is None and many.folder == folder
    out = os.path.join(scratch, f"folder-ingest-{uuid.uuid4().hex[:6]}")
    for query in start_ingest(spark, many, out):
        query.awaitTermination()
    visits = load(spark, sf001, "visits")
    bad = (F.col("source_id").isNull() | F.col("time_in_queue").isNull() | (F.col("time_in_queue") < 0)
           | (F.col("visit_count") < 1))
    _same(spark.read.parquet(os.path.join(out, "visits")),
          visits.filter(~F.coalesce(bad, F.lit(False))).dropDuplicates(["record_id"]))


def test_location_status_does_not_depend_on_the_order_of_arrival(spark, scratch):
    import datetime as dt

    day = lambda n: dt.datetime(2022, 1, n)
    rows = [(1, "A", "S1", day(1), 1, 5, 7), (2, "A", None, day(3), 2, None, 7), (3, "A", "S1", day(2), 3, 9, 7),
            (5, "B", "S2", day(4), 1, 0, 8), (4, "B", "S2", day(4), 1, 3, 8), (5, "B", "S2", day(4), 1, 0, 8)]
    expected = {("A", 2, day(3), None, None, 7), ("B", 5, day(4), "S2", 0, 8)}
    for name, order in (("forward", rows), ("backward", rows[::-1])):
        base = os.path.join(scratch, f"status-{name}")
        for n, row in enumerate(order):
            spark.createDataFrame([row], VISITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
            if n % 2:  # a restart after every second file
                start_location_status(spark, StreamSource(f"{base}/in", "*.parquet", 1), f"{base}/out").awaitTermination()
        assert set(map(tuple, location_status(spark, f"{base}/out").collect())) == expected


def test_reports_sum_up_each_partition_of_their_state_in_its_own_task(spark, scratch):
    import datetime as dt

    rows = [(n, "A", "S", dt.datetime(2022, 1, 1 + n % 28, n % 24), 1, 5, 7) for n in range(200)]
    base = os.path.join(scratch, "report-tasks")
    spark.createDataFrame(rows, VISITS_SCHEMA).coalesce(1).write.parquet(f"{base}/in")
    query = start_daily_visits(spark, StreamSource(f"{base}/in", "*.parquet"), f"{base}/out")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [tracker.getStageInfo(s).numCompletedTasks for s in stages]
    # one stage knows the records, one keeps the sums
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2
    days = [r.visit_date.day for r in spark.read.parquet(f"{base}/out/daily_visits").collect()]
    assert days == list(range(1, 29))
