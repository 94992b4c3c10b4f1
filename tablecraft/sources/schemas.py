"""Declared schemas and column widths of the tables.

Parquet keeps no VARCHAR widths, so the declared widths are kept here and
enforced by validation jobs (see ``tablecraft.operators.integrity``).
"""

from __future__ import annotations

from pyspark.sql import types as T

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("time_of_record", T.TimestampNTZType()),
        T.StructField("visit_count", T.IntegerType()),
        T.StructField("time_in_queue", T.IntegerType()),
        T.StructField("assigned_employee_id", T.LongType()),
    ]
)

AUDITOR_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("type_of_water_source", T.StringType()),
        T.StructField("true_water_source_score", T.IntegerType()),
        T.StructField("statements", T.StringType()),
    ]
)

# Declared VARCHAR widths of the auditor report, in characters.
AUDITOR_REPORT_WIDTHS = {"location_id": 32, "type_of_water_source": 64, "statements": 255}

PROJECT_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("Project_id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("Town", T.StringType()),
        T.StructField("Province", T.StringType()),
        T.StructField("Source_type", T.StringType()),
        T.StructField("Improvement", T.StringType()),
        T.StructField("Source_status", T.StringType()),
        T.StructField("Date_of_completion", T.DateType()),
        T.StructField("Comments", T.StringType()),
    ]
)

# Declared VARCHAR widths of the project log, in characters.
PROJECT_PROGRESS_WIDTHS = {
    "source_id": 20,
    "Address": 50,
    "Town": 30,
    "Province": 30,
    "Source_type": 50,
    "Improvement": 50,
    "Source_status": 50,
}

# Allowed project statuses, and the status a new project gets by default.
PROJECT_STATUSES = ("Backlog", "In progress", "Complete")
PROJECT_DEFAULT_STATUS = "Backlog"

HOUSING_SCHEMA = T.StructType(
    [
        T.StructField("UniqueID", T.LongType()),
        T.StructField("ParcelID", T.StringType()),
        T.StructField("LandUse", T.StringType()),
        T.StructField("PropertyAddress", T.StringType()),
        T.StructField("SaleDate", T.TimestampNTZType()),
        T.StructField("SalePrice", T.DoubleType()),
        T.StructField("LegalReference", T.StringType()),
        T.StructField("SoldAsVacant", T.StringType()),
        T.StructField("OwnerName", T.StringType()),
        T.StructField("OwnerAddress", T.StringType()),
        T.StructField("Acreage", T.DoubleType()),
        T.StructField("TaxDistrict", T.StringType()),
        T.StructField("LandValue", T.LongType()),
        T.StructField("BuildingValue", T.LongType()),
        T.StructField("TotalValue", T.LongType()),
        T.StructField("YearBuilt", T.IntegerType()),
        T.StructField("Bedrooms", T.IntegerType()),
        T.StructField("FullBath", T.IntegerType()),
        T.StructField("HalfBath", T.IntegerType()),
    ]
)
