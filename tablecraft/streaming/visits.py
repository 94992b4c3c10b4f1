"""Streaming jobs on the visit log: clean ingest, running queue and daily reports,
each location's latest status, and audit mismatches as first visits arrive.

Every job writes plain Parquet under its ``out_root`` and keeps its progress in
``out_root/_checkpoints``.  Started again with the same ``out_root`` after a stop, it goes
on where it was: appended rows use Spark's file sink, which takes each batch once, and
other results replace what the same batch had written before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablecraft.operators.dedupe import distinct_records
from tablecraft.plans import audit, exploration
from tablecraft.sources.schemas import VISITS_SCHEMA
from tablecraft.sources.sinks import read_parts, write_part

#: Files taken by one micro-batch unless a source says otherwise.
MAX_FILES_PER_TRIGGER = 1000


@dataclass(frozen=True)
class StreamSource:
    """A folder of Parquet files read as a stream.

    ``pattern`` restricts the files read (a glob on file names), and
    ``max_files_per_trigger`` bounds each micro-batch.
    """

    folder: str
    pattern: str | None = None
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(VISITS_SCHEMA).option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.pattern:
            reader = reader.option("pathGlobFilter", self.pattern)
        return reader.parquet(self.folder)


def table_stream_source(
    spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> StreamSource:
    """A stream over a stored table, whether it is one Parquet file or a folder of them.

    A file stream source watches a folder; a single-file table is watched
    through its parent folder with a filter on its file name.  One row tells
    which it is, as read by Spark itself, so any file system works.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    row = spark.read.parquet(path).select("_metadata.file_name").first()
    if row is not None and row[0] == name:
        return StreamSource(folder, name, max_files_per_trigger)
    return StreamSource(path, None, max_files_per_trigger)


def bad_visit() -> Column:
    """A visit row is bad when source_id or time_in_queue is missing, the queue
    is negative, or visit_count is below 1."""
    cond = (
        F.col("source_id").isNull()
        | F.col("time_in_queue").isNull()
        | (F.col("time_in_queue") < 0)
        | (F.col("visit_count") < 1)
    )
    return F.coalesce(cond, F.lit(False))


def _start(
    df: DataFrame, out_root: str, name: str, available_now: bool, mode: str = "append",
    commit: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the stream ``name``: appended to the table ``out_root/name``, or handed to ``commit`` batch by batch."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out_root}/_checkpoints/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if commit is not None:
        return writer.foreachBatch(commit).start()
    return writer.format("parquet").start(f"{out_root}/{name}")


def start_ingest(
    spark: SparkSession, source: StreamSource, out_root: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the clean ingest: accepted rows to ``out_root/visits``, bad rows to ``out_root/quarantine``.

    Accepted rows are taken once for each record id, late ones included; the
    state keeps every such id.  Bad rows pass without state, each as it arrived.
    """
    rows, bad = source.read(spark), bad_visit()
    accepted = rows.filter(~bad).dropDuplicates(["record_id"])
    return (
        _start(accepted, out_root, "visits", available_now),
        _start(source.read(spark).filter(bad), out_root, "quarantine", available_now),
    )


def start_audit_mismatches(
    spark: SparkSession,
    source: StreamSource,
    auditor_report: DataFrame,
    water_quality: DataFrame,
    employee: DataFrame,
    out_root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append score mismatches to ``out_root/mismatches`` as first visits stream in.

    The same pairing as the batch audit: streaming dedup of first visits, then
    stream-static joins with the auditor report, quality scores and staff.
    """
    found = audit.audit_mismatches(auditor_report, source.read(spark), water_quality, employee)
    return _start(found, out_root, "mismatches", available_now)


def _start_report(report: DataFrame, out_root: str, name: str, available_now: bool) -> StreamingQuery:
    """Keep the small table ``out_root/name`` equal to the running aggregate ``report``, in the order of its first column.

    Only the finished rows are brought together in one file: each partition of the state is summed up in a task of its own.
    """

    def commit(batch: DataFrame, _: int) -> None:
        batch.repartition(1).sortWithinPartitions(batch.columns[0]).write.mode("overwrite").parquet(f"{out_root}/{name}")

    return _start(report, out_root, name, available_now, "complete", commit)


def start_queue_by_hour(
    spark: SparkSession, source: StreamSource, out_root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the hourly rounded mean queue time in ``out_root/queue_by_hour``."""
    return _start_report(exploration.queue_by_hour(source.read(spark)), out_root, "queue_by_hour", available_now)


def daily_visits(visits: DataFrame) -> DataFrame:
    """Distinct visit records per calendar date of time_of_record."""
    rows = distinct_records(visits.select("record_id", "time_of_record"), "record_id")
    return rows.groupBy(F.to_date("time_of_record").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits")
    )


def start_daily_visits(
    spark: SparkSession, source: StreamSource, out_root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the per-day distinct visit counts in ``out_root/daily_visits``."""
    return _start_report(daily_visits(source.read(spark)), out_root, "daily_visits", available_now)


STATUS_SCHEMA = T.StructType(
    [VISITS_SCHEMA[c] for c in (
        "location_id", "record_id", "time_of_record", "source_id", "time_in_queue", "assigned_employee_id")]
)


def latest_visits(visits: DataFrame) -> DataFrame:
    """The latest visit of each location: by time, then by record id.

    The greatest of a location's rows, whatever order they come in, so results of
    parts can be combined by the same function and repeated rows change nothing.
    """
    others = [c for c in STATUS_SCHEMA.fieldNames() if c not in ("location_id", "time_of_record", "record_id")]
    newest = F.max(F.struct("time_of_record", "record_id", *others)).alias("newest")
    grouped = visits.groupBy("location_id").agg(newest)
    return grouped.select(*[c if c == "location_id" else F.col("newest")[c].alias(c) for c in STATUS_SCHEMA.fieldNames()])


def start_location_status(
    spark: SparkSession, source: StreamSource, out_root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each location's latest visit in ``out_root/location_status`` (read it with ``location_status``).

    The stream's state holds one row for each location.  Each micro-batch writes the locations it changed as a part
    of its own, so its cost follows what arrived, not the number of locations.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, f"{out_root}/location_status", f"{batch_id:012d}")

    return _start(latest_visits(source.read(spark)), out_root, "location_status", available_now, "update", commit)


def location_status(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest visit of each location that the stream has seen so far."""
    return latest_visits(read_parts(spark, f"{out_root}/location_status", STATUS_SCHEMA))


# The clean visits table the ingest stream converges to: good rows, each record once.
VISITS_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM visits
WHERE NOT coalesce(source_id IS NULL OR time_in_queue IS NULL OR time_in_queue < 0 OR visit_count < 1, false)
"""

# The quarantine output: every bad row as it arrived, repeats included.
VISITS_QUARANTINE_SQL = """
SELECT * FROM visits
WHERE coalesce(source_id IS NULL OR time_in_queue IS NULL OR time_in_queue < 0 OR visit_count < 1, false)
"""

# The per-day counts the daily stream converges to.
DAILY_VISITS_STREAM_SQL = """
SELECT CAST(time_of_record AS DATE) AS visit_date, CAST(count(DISTINCT record_id) AS BIGINT) AS visits
FROM visits GROUP BY 1
"""

# The status table that the stream converges to.
LOCATION_STATUS_STREAM_SQL = """
SELECT location_id, record_id, time_of_record, source_id, time_in_queue, assigned_employee_id FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time_of_record DESC, record_id DESC) AS rn FROM visits)
WHERE rn = 1
"""


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use RocksDB for streaming state unless the session chose a provider other than the default.

    The visit streams keep every record id they have seen; the default
    provider holds that state (and recent versions of it) on the JVM heap.
    """
    current = spark.conf.get(PROVIDER_CONF, DEFAULT_PROVIDER)
    if current in (DEFAULT_PROVIDER, ""):
        use_rocksdb_state(spark)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared folder).

    The visit streams remember every record id they have seen; in the default
    in-memory provider that state would have to fit in executor memory.  Set
    this before a stream's first start: a checkpoint keeps the provider it
    was created with.
    """
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
