"""Publishing results: named views, snapshots and Parquet tables.

* ``publish_view`` names a query (a temporary view); every read re-evaluates
  it, like a stored view.
* ``snapshot`` materializes a result once, into the shared checkpoint folder,
  and names it; later reads use the stored rows and the lineage is cut.
* ``write_table`` replaces a whole table, ``write_part`` one named part of it
  (a load, a batch) and ``write_buckets`` the buckets that the given rows touch.
  Each leaves one complete result when a stopped job is run again on the same
  folder, as it replaces whatever the stopped run had written.
* ``write_csv`` exports rows as CSV without trimming their values.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecraft.sources.workspace import ensure_checkpoint_dir


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` and return it as read back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(df_or_spark, name: str) -> bool:
    """Drop the temporary view ``name`` if present."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return spark.catalog.dropTempView(name)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` once (reliable checkpoint) and publish it as view ``name``."""
    ensure_checkpoint_dir(df.sparkSession)
    return publish_view(df.checkpoint(eager=True), name)


def write_table(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and read it back.

    With ``schema`` columns are taken by name in its order and cast to its types; a missing column fails.
    ``df`` must not read from ``path``: Parquet files cannot be replaced while they are read.
    """
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_part(df: DataFrame, path: str, part: str) -> None:
    """Write ``df`` as the part named ``part`` of the table at ``path``; other parts stay as they are."""
    df.write.mode("overwrite").parquet(f"{path}/part={part}")


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All parts of the table at ``path``, without their names; no rows before the first part is written."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/part=*").select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_buckets(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the buckets (values of ``columns``) that ``df`` holds in the table at ``path``; others stay as they are.

    Rows are dealt out by bucket first, so each bucket has few files; a large one is split over tasks.
    """
    dealt = df.hint("rebalance", *columns)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV files with a header, keeping values exactly.

    Spark's CSV writer trims leading and trailing spaces by default; here
    they are kept, so ``tables.load_csv`` with the same schema reads back the
    same rows.  Fails if ``path`` exists.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
