"""Keeping a clean sales table up to date as raw sales arrive in batches.

The table folder holds two Parquet tables, both divided into buckets of parcels:

* ``raw``    the sales as received, also divided by batch
* ``clean``  the clean sales

All cleaning stays within a parcel (see ``bucket_of_sale``), so a new batch can only
change the buckets that it touches.  ``merge_sales`` stores the batch, cleans all raw
sales of those buckets and replaces them; the rest of the table is neither read nor
written.  Any order of batches gives the table that one full clean of all rows gives.

Each step replaces what an earlier attempt may have left, and the clean buckets are made
from raw sales alone, so a merge that stopped anywhere is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.plans.housing import clean_sales
from tablecraft.sources.sinks import write_buckets

#: Buckets of the stored tables.  More of them let a small batch touch a smaller share of a large table.
BUCKETS = 64


def bucket_of_sale(buckets: int) -> Column:
    """The bucket of a sale: by parcel or, without one, by legal reference.

    Sales of a parcel fill each other's addresses and may repeat each other.  Sales without a parcel are never
    filled, and those that repeat each other share their legal reference.
    """
    return F.pmod(F.xxhash64(F.coalesce("ParcelID", "LegalReference", F.lit(""))), F.lit(buckets)).cast("int")


def merge_sales(spark: SparkSession, batch: DataFrame, table: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the raw sales of ``batch`` into the table folder ``table`` and return the clean table.

    ``name`` identifies the batch: merging it again replaces its rows instead of adding them.  A batch that is sent
    again must hold the same sales or more of them.  The number of ``buckets`` must stay the same for a table.
    """
    columns = batch.columns
    write_buckets(batch.withColumns({"batch": F.lit(name), "bucket": bucket_of_sale(buckets)}), f"{table}/raw", "batch", "bucket")
    stored = T.StructType(batch.schema.fields + [T.StructField("batch", T.StringType()), T.StructField("bucket", T.IntegerType())])
    raw = spark.read.schema(stored).parquet(f"{table}/raw")
    # at most one number a bucket comes to the driver; the filter then leaves the other buckets' files unread
    touched = [row.bucket for row in raw.where(F.col("batch") == name).select("bucket").distinct().collect()]
    if touched:
        again = clean_sales(raw.where(F.col("bucket").isin(touched)).select(*columns))
        # rows that stay share the bucket of their sale: the clean table keeps parcel and legal reference
        write_buckets(again.withColumn("bucket", bucket_of_sale(buckets)), f"{table}/clean", "bucket")
    return read_clean_sales(spark, table)


def read_clean_sales(spark: SparkSession, table: str) -> DataFrame:
    """The clean sales of a table folder that ``merge_sales`` keeps."""
    return spark.read.parquet(f"{table}/clean").drop("bucket")
