"""Loading the sales and survey tables from a directory of Parquet files.

A dataset is a directory holding one ``<name>.parquet`` per table.  Loading is
lazy: Spark reads only the columns and row groups a plan needs (column pruning
and filter pushdown reach the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SALES_TABLES = ("housing",)
SURVEY_TABLES = (
    "employee",
    "location",
    "water_source",
    "visits",
    "water_quality",
    "well_pollution",
    "auditor_report",
    "project_progress",
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside dataset directory ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` of the dataset at ``root``.

    With ``schema`` the table is read with that declared schema instead of the
    one stored in the files (no inference, columns missing from the files
    read as NULL).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def load_many(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Load several tables of one dataset, keyed by name."""
    return {n: load(spark, root, n) for n in names}


def load_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV exports (a file, folder or glob) with a declared schema.

    No schema inference (one pass, types fixed up front); rows that do not
    fit the schema fail the read rather than turning into NULLs silently.
    Leading and trailing spaces inside values are kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(path)
    )
