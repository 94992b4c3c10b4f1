"""Shared working folders for snapshots, versioned tables and stream state.

Everything a job materializes between steps (snapshots, stream checkpoints,
new table versions written by the example jobs) goes under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on storage
every executor can reach (HDFS, an object store, a shared mount), so a lost
executor never takes job state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    local-mode session without one gets a fresh local folder; any other
    session must name one (a machine-local folder is not shared on a
    cluster), else this raises.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root and sc is not None and sc.master.startswith("local"):
        # a local-mode session runs every task in this process, so a folder
        # on this machine is shared by all of them
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablecraft-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the session's shared folder."""
    root = checkpoint_root(spark)
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tablecraft/{job}/run-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, job: str, root: str, out: str | None) -> str:
    """Where ``job`` writes: ``out``, or a fresh folder where that is None.

    ``out`` must lie outside the dataset folder ``root``, so that no table a job reads is written over.
    """
    if out is None:
        return new_run_folder(spark, job)
    if f"{out.rstrip('/')}/".startswith(f"{root.rstrip('/')}/"):
        raise ValueError(f"{out} lies in the dataset folder {root}, which is only read")
    return out.rstrip("/")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of ``job`` and read it back.

    Cuts the lineage like a checkpoint, but compressed and by column.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark ``df``, a table of a few numbers a row, for broadcast if it has at most ``rows`` rows.

    Larger tables come back unmarked, and Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
