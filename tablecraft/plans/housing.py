"""Property-sales cleaning.

The clean table is one plan: type the sale date, fill missing property
addresses from another sale of the same parcel, split both addresses, make
the vacancy flag uniform, and remove repeated sales.  Order matters: the
repeated-sale key uses the filled address and the raw timestamp, so the fill
runs first and the raw columns are dropped last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.text import after_first, part_from_right, recode_exact
from tablecraft.operators.dedupe import keep_lowest
from tablecraft.operators.ranking import neighbours, rank_aggregated
from tablecraft.operators.rewrite import fill_from_group, fill_missing, filled_within
from tablecraft.operators.skew import salted_join

# Columns that identify one sale; rows equal on all of them are the same sale.
SALE_KEY = ("ParcelID", "LandUse", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference")

# Vacancy flag spellings rewritten to the full word (exact match only).
VACANCY_RECODE = {"Y": "Yes", "N": "No"}

# Default constants for sales_fill_missing.
DEFAULT_FILL = {"SoldAsVacant": "Unknown", "OwnerName": "Unknown", "TaxDistrict": "Unknown"}

RAW_COLUMNS_DROPPED = ("SaleDate", "PropertyAddress", "OwnerAddress")


def sale_date_convert(housing: DataFrame) -> DataFrame:
    """Each sale with ``SaleDateConverted``, the calendar date of ``SaleDate``."""
    return housing.select("UniqueID", "SaleDate", F.to_date("SaleDate").alias("SaleDateConverted"))


SALE_DATE_CONVERT_SQL = "SELECT UniqueID, SaleDate, CAST(SaleDate AS DATE) AS SaleDateConverted FROM housing"


def missing_address_rows(housing: DataFrame) -> DataFrame:
    """Sales whose property address is NULL (an empty or blank address is present)."""
    return housing.filter(F.col("PropertyAddress").isNull())


MISSING_ADDRESS_ROWS_SQL = "SELECT * FROM housing WHERE PropertyAddress IS NULL"


def address_fill_preview(housing: DataFrame) -> DataFrame:
    """For each sale lacking an address, every other sale of its parcel and the address it offers.

    Only address-less sales are paired, so the output grows with (missing
    rows x parcel size), never with the square of a parcel.
    """
    missing = housing.filter(F.col("PropertyAddress").isNull() & F.col("ParcelID").isNotNull()).select(
        "UniqueID", "PropertyAddress", "ParcelID"
    )
    donors = housing.filter(F.col("ParcelID").isNotNull()).select(
        F.col("ParcelID").alias("_parcel"), F.col("UniqueID").alias("donor_id"),
        F.col("PropertyAddress").alias("proposed_address"),
    )
    # all sales of a parcel meet its few address-less sales; a parcel with a
    # large share of the sales is spread over many tasks by salting
    pairs = salted_join(
        donors, missing, [("_parcel", "ParcelID")], "inner",
        extra=lambda b, s: F.col("_b.donor_id") != F.col("_s.UniqueID"),
    )
    return pairs.select("UniqueID", "PropertyAddress", "proposed_address", "ParcelID", "donor_id")


ADDRESS_FILL_PREVIEW_SQL = """
SELECT a.UniqueID, a.PropertyAddress, b.PropertyAddress AS proposed_address, a.ParcelID, b.UniqueID AS donor_id
FROM housing a JOIN housing b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
"""


def address_fill(housing: DataFrame) -> DataFrame:
    """Fill NULL addresses from the lowest-id sale of the same parcel that has one."""
    return fill_from_group(housing, "ParcelID", "UniqueID", "PropertyAddress")


_DONORS_SQL = (
    "(SELECT ParcelID, arg_min(PropertyAddress, UniqueID) AS donor FROM housing "
    "WHERE PropertyAddress IS NOT NULL AND ParcelID IS NOT NULL GROUP BY ParcelID)"
)

ADDRESS_FILL_SQL = f"""
SELECT h.* REPLACE (coalesce(h.PropertyAddress, d.donor) AS PropertyAddress)
FROM housing h LEFT JOIN {_DONORS_SQL} d ON h.ParcelID = d.ParcelID
"""


def split_property_address(df: DataFrame) -> DataFrame:
    """Add street and city: text before / after the first comma of ``PropertyAddress``."""
    return df.withColumns(
        {
            "PropertySpliteAddress": F.substring_index("PropertyAddress", ",", 1),
            "PropertySpliteCity": after_first("PropertyAddress", ","),
        }
    )


def property_address_split(housing: DataFrame) -> DataFrame:
    """Raw property address split at its first comma."""
    return split_property_address(housing.select("UniqueID", "PropertyAddress"))


_PROP_STREET_SQL = (
    "CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1) "
    "ELSE PropertyAddress END"
)
_PROP_CITY_SQL = "CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END"

PROPERTY_ADDRESS_SPLIT_SQL = f"""
SELECT UniqueID, PropertyAddress, {_PROP_STREET_SQL} AS PropertySpliteAddress, {_PROP_CITY_SQL} AS PropertySpliteCity
FROM housing
"""


def split_owner_address(df: DataFrame) -> DataFrame:
    """Add owner street, city and state: the third-last, second-last and last comma parts."""
    return df.withColumns(
        {
            "OwnerSpliteAddress": part_from_right("OwnerAddress", ",", 3),
            "OwnerSpliteCity": part_from_right("OwnerAddress", ",", 2),
            "OwnerSpliteState": part_from_right("OwnerAddress", ",", 1),
        }
    )


def owner_address_split(housing: DataFrame) -> DataFrame:
    """Owner address split into street, city and state, aligned from the right."""
    return split_owner_address(housing.select("UniqueID", "OwnerAddress"))


def _owner_part_sql(n: int) -> str:
    return (
        f"CASE WHEN len(string_split(OwnerAddress, ',')) >= {n} "
        f"THEN nullif(string_split(OwnerAddress, ',')[len(string_split(OwnerAddress, ',')) - {n - 1}], '') END"
    )


OWNER_ADDRESS_SPLIT_SQL = f"""
SELECT UniqueID, OwnerAddress, {_owner_part_sql(3)} AS OwnerSpliteAddress, {_owner_part_sql(2)} AS OwnerSpliteCity,
       {_owner_part_sql(1)} AS OwnerSpliteState
FROM housing
"""


def recode_vacancy(df: DataFrame) -> DataFrame:
    """``SoldAsVacant``: exactly ``Y`` becomes ``Yes`` and exactly ``N`` becomes ``No``."""
    return df.withColumn("SoldAsVacant", recode_exact("SoldAsVacant", VACANCY_RECODE))


def sold_as_vacant_recode(housing: DataFrame) -> DataFrame:
    return recode_vacancy(housing.select("UniqueID", "SoldAsVacant"))


_RECODE_SQL = "CASE WHEN SoldAsVacant = 'Y' THEN 'Yes' WHEN SoldAsVacant = 'N' THEN 'No' ELSE SoldAsVacant END"

SOLD_AS_VACANT_RECODE_SQL = f"SELECT UniqueID, {_RECODE_SQL} AS SoldAsVacant FROM housing"


def sales_dedupe(housing: DataFrame) -> DataFrame:
    """Raw sales with repeats removed: the lowest ``UniqueID`` of each sale stays."""
    return keep_lowest(housing, SALE_KEY, "UniqueID")


_DEDUPE_PARTITION = ", ".join(SALE_KEY)

SALES_DEDUPE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_DEDUPE_PARTITION} ORDER BY UniqueID) AS rn FROM housing)
WHERE rn = 1
"""


def sales_fill_missing(housing: DataFrame, values: Mapping[str, str] | None = None) -> DataFrame:
    """Replace NULL in chosen columns with constants (default: 'Unknown' in three text columns)."""
    return fill_missing(housing, dict(DEFAULT_FILL if values is None else values))


SALES_FILL_MISSING_SQL = """
SELECT * REPLACE (coalesce(SoldAsVacant, 'Unknown') AS SoldAsVacant, coalesce(OwnerName, 'Unknown') AS OwnerName,
                  coalesce(TaxDistrict, 'Unknown') AS TaxDistrict)
FROM housing
"""


def parcel_sale_history(housing: DataFrame) -> DataFrame:
    """Each sale beside the previous and next sale of its parcel (by date, then id)."""
    rows = housing.filter(F.col("ParcelID").isNotNull()).select("UniqueID", "ParcelID", "SaleDate", "SalePrice")
    return neighbours(
        rows,
        ["ParcelID"],
        [F.col("SaleDate").asc_nulls_first(), F.col("UniqueID").asc()],
        prev_cols={"SalePrice": "prev_sale_price", "SaleDate": "prev_sale_date"},
        next_cols={"SalePrice": "next_sale_price"},
    ).select("UniqueID", "ParcelID", "SaleDate", "SalePrice", "prev_sale_price", "prev_sale_date", "next_sale_price")


PARCEL_SALE_HISTORY_SQL = """
SELECT UniqueID, ParcelID, SaleDate, SalePrice,
  lag(SalePrice) OVER w AS prev_sale_price, lag(SaleDate) OVER w AS prev_sale_date, lead(SalePrice) OVER w AS next_sale_price
FROM housing WHERE ParcelID IS NOT NULL
WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate NULLS FIRST, UniqueID)
"""


def land_use_rank(housing: DataFrame) -> DataFrame:
    """Land-use classes by number of sales, dense-ranked (no gaps)."""
    counts = housing.groupBy("LandUse").agg(F.count(F.lit(1)).alias("sales_count"))
    return rank_aggregated(counts, "sales_count", "sales_rank", dense=True)


LAND_USE_RANK_SQL = """
SELECT LandUse, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS sales_rank
FROM housing GROUP BY LandUse
"""


def sales_summary(housing: DataFrame) -> DataFrame:
    """Sale-price statistics per land use and sale year (raw rows, repeats included)."""
    return housing.groupBy("LandUse", F.year("SaleDate").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("SalePrice").alias("total_price"),
        F.avg("SalePrice").alias("mean_price"),
        F.min("SalePrice").alias("min_price"),
        F.max("SalePrice").alias("max_price"),
    )


SALES_SUMMARY_TABLE_SQL = """
SELECT LandUse, CAST(year(SaleDate) AS INTEGER) AS sale_year, CAST(count(*) AS BIGINT) AS sales_count,
       sum(SalePrice) AS total_price, avg(SalePrice) AS mean_price, min(SalePrice) AS min_price,
       max(SalePrice) AS max_price
FROM housing GROUP BY LandUse, year(SaleDate)
"""


def approx_distinct_parcels(housing: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct non-NULL parcel ids (HyperLogLog++)."""
    return housing.agg(F.approx_count_distinct("ParcelID", rsd=rsd).cast("bigint").alias("parcels"))


def clean_sales(housing: DataFrame) -> DataFrame:
    """The clean sales table from raw sales (see module docstring for the steps).

    One shuffle by parcel serves both the address fill and the removal of
    repeats, as repeats share their parcel.  Sales without a parcel are never
    filled; they are cleaned apart, spread by their whole sale key.
    """
    with_parcel = housing.filter(F.col("ParcelID").isNotNull())
    filled = with_parcel.withColumn("PropertyAddress", filled_within("ParcelID", "UniqueID", "PropertyAddress"))
    return _cleaned(filled).unionByName(clean_sales_without_parcel(housing))


def clean_sales_without_parcel(housing: DataFrame) -> DataFrame:
    """The clean rows of the sales whose ``ParcelID`` is NULL."""
    return _cleaned(housing.filter(F.col("ParcelID").isNull()))


def _cleaned(sales: DataFrame) -> DataFrame:
    """All cleaning steps that follow the address fill."""
    raw_cols = [c for c in sales.columns if c not in RAW_COLUMNS_DROPPED]
    added = [
        "SaleDateConverted", "PropertySpliteAddress", "PropertySpliteCity",
        "OwnerSpliteAddress", "OwnerSpliteCity", "OwnerSpliteState",
    ]
    steps = (
        keep_lowest(sales, SALE_KEY, "UniqueID")
        .withColumn("SaleDateConverted", F.to_date("SaleDate"))
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(recode_vacancy)
    )
    return steps.select(*raw_cols, *added)


HOUSING_CLEAN_SQL = f"""
WITH filled AS ({ADDRESS_FILL_SQL}),
steps AS (
  SELECT *, CAST(SaleDate AS DATE) AS SaleDateConverted,
    {_PROP_STREET_SQL} AS PropertySpliteAddress, {_PROP_CITY_SQL} AS PropertySpliteCity,
    {_owner_part_sql(3)} AS OwnerSpliteAddress, {_owner_part_sql(2)} AS OwnerSpliteCity,
    {_owner_part_sql(1)} AS OwnerSpliteState,
    row_number() OVER (PARTITION BY {_DEDUPE_PARTITION} ORDER BY UniqueID) AS rn
  FROM filled)
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference, {_RECODE_SQL} AS SoldAsVacant, OwnerName, Acreage,
       TaxDistrict, LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath, SaleDateConverted,
       PropertySpliteAddress, PropertySpliteCity, OwnerSpliteAddress, OwnerSpliteCity, OwnerSpliteState
FROM steps WHERE rn = 1
"""
