"""Studies of sale prices, assessed values and parcels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.dedupe import keep_lowest
from tablecraft.operators.percentiles import exact_percentiles
from tablecraft.operators.ranking import neighbours

#: How many interquartile ranges beyond the quartiles a price may lie.
DEFAULT_RANGES = 1.5


def sale_price_anomalies(housing: DataFrame, k: float = DEFAULT_RANGES) -> DataFrame:
    """Sales priced more than ``k`` interquartile ranges below the first or above the third quartile of their land use.

    Quartiles are exact and cover all sales with a price, repeated ones included.
    """
    quartiles = exact_percentiles(housing.select("LandUse", "SalePrice"), "LandUse", "SalePrice", {"q1": 0.25, "q3": 0.75})
    spread = (F.col("q3") - F.col("q1")) * k
    limits = quartiles.select(
        F.col("LandUse").alias("_use"), (F.col("q1") - spread).alias("low_limit"), (F.col("q3") + spread).alias("high_limit"))
    sales = housing.select("UniqueID", "LandUse", "SalePrice").where(F.col("SalePrice").isNotNull())
    return sales.join(limits, F.col("LandUse").eqNullSafe(F.col("_use"))).where(
        (F.col("SalePrice") < F.col("low_limit")) | (F.col("SalePrice") > F.col("high_limit"))).drop("_use")


SALE_PRICE_ANOMALIES_SQL = """
WITH q AS (
  SELECT LandUse, quantile_cont(SalePrice, 0.25) AS q1, quantile_cont(SalePrice, 0.75) AS q3 FROM housing GROUP BY LandUse),
l AS (SELECT LandUse, q1 - 1.5 * (q3 - q1) AS low_limit, q3 + 1.5 * (q3 - q1) AS high_limit FROM q)
SELECT UniqueID, h.LandUse, SalePrice, low_limit, high_limit
FROM housing h JOIN l ON h.LandUse IS NOT DISTINCT FROM l.LandUse
WHERE SalePrice < low_limit OR SalePrice > high_limit
"""


def parcel_register(housing: DataFrame) -> DataFrame:
    """One row per parcel: its latest sale, latest known address, owner and values, and how far its records disagree.

    Each group of columns comes whole from the latest sale that has it, found by one aggregation.
    """
    latest = lambda known, *columns: F.max(F.when(known, F.struct("SaleDate", "UniqueID", *columns)))
    register = housing.where(F.col("ParcelID").isNotNull()).groupBy("ParcelID").agg(
        latest(F.lit(True), "LandUse", "SalePrice").alias("sale"),
        latest(F.col("PropertyAddress").isNotNull(), "PropertyAddress").alias("place"),
        latest(F.col("OwnerName").isNotNull(), "OwnerName", "OwnerAddress").alias("owner"),
        latest(F.col("TotalValue").isNotNull(), "LandValue", "BuildingValue", "TotalValue").alias("worth"),
        F.count_distinct("LegalReference").alias("sales"), F.count_distinct("PropertyAddress").alias("address_count"))
    return register.select(
        "ParcelID", "sale.LandUse", "place.PropertyAddress", "owner.OwnerName", "owner.OwnerAddress", "worth.LandValue",
        "worth.BuildingValue", "worth.TotalValue", "sale.SaleDate", "sale.SalePrice", "sales", "address_count")


def _latest_sql(column: str, known: str | None = None) -> str:
    value = f"arg_max_null({column}, (SaleDate, UniqueID))" if known is None else f"arg_max_null({column}, (SaleDate, UniqueID)) FILTER ({known} IS NOT NULL)"
    return f"{value} AS {column}"


PARCEL_REGISTER_SQL = f"""
SELECT ParcelID, {_latest_sql("LandUse")}, {_latest_sql("PropertyAddress", "PropertyAddress")},
  {", ".join(_latest_sql(c, "OwnerName") for c in ("OwnerName", "OwnerAddress"))},
  {", ".join(_latest_sql(c, "TotalValue") for c in ("LandValue", "BuildingValue", "TotalValue"))},
  max(SaleDate) AS SaleDate, {_latest_sql("SalePrice")},
  count(DISTINCT LegalReference) AS sales, count(DISTINCT PropertyAddress) AS address_count
FROM housing WHERE ParcelID IS NOT NULL GROUP BY ParcelID
"""


def assessment_ratio_study(housing: DataFrame) -> DataFrame:
    """How assessed values follow sale prices in each tax district, how evenly, and whether dear property is favoured.

    A sale that was entered twice counts once.
    """
    used = housing.where("TaxDistrict IS NOT NULL AND TotalValue > 0 AND SalePrice > 0").select(
        "UniqueID", "ParcelID", "LegalReference", "TaxDistrict", "TotalValue", "SalePrice")
    sales = keep_lowest(used, ["ParcelID", "LegalReference"], "UniqueID").withColumn("ratio", F.col("TotalValue") / F.col("SalePrice"))
    medians = exact_percentiles(sales.select("TaxDistrict", "ratio"), "TaxDistrict", "ratio", {"median_ratio": 0.5})
    off = F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) * 100 / F.first("median_ratio")
    return sales.join(medians, "TaxDistrict").groupBy("TaxDistrict").agg(
        F.count("*").alias("sales"), F.first("median_ratio").alias("median_ratio"), off.alias("dispersion_pct"),
        (F.avg("ratio") / (F.sum("TotalValue") / F.sum("SalePrice"))).alias("price_differential"))


ASSESSMENT_RATIO_STUDY_SQL = """
WITH s AS (
  SELECT *, TotalValue / SalePrice AS ratio FROM housing WHERE TaxDistrict IS NOT NULL AND TotalValue > 0 AND SalePrice > 0
  QUALIFY row_number() OVER (PARTITION BY ParcelID, LegalReference ORDER BY UniqueID) = 1),
m AS (SELECT TaxDistrict, median(ratio) AS median_ratio FROM s GROUP BY TaxDistrict)
SELECT TaxDistrict, count(*) AS sales, any_value(median_ratio) AS median_ratio,
  100 * avg(abs(ratio - median_ratio)) / any_value(median_ratio) AS dispersion_pct,
  avg(ratio) / (sum(TotalValue) / sum(SalePrice)) AS price_differential
FROM s JOIN m USING (TaxDistrict) GROUP BY TaxDistrict
"""


def linked_levels(earlier: np.ndarray, later: np.ndarray, n: np.ndarray, total: np.ndarray) -> dict:
    """Levels of periods that fit ``n`` observed changes of ``total`` from ``earlier`` to ``later`` best, the first being 0.

    Periods that no chain of changes links to the first are left out.
    """
    periods = np.unique(np.concatenate([earlier, later]))
    a, b = np.searchsorted(periods, earlier), np.searchsorted(periods, later)
    linked = np.arange(len(periods)) == 0
    for _ in periods:
        linked[a[linked[b]]] = linked[b[linked[a]]] = True
    matrix, right = np.zeros((len(periods),) * 2), np.zeros(len(periods))
    for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
        np.add.at(matrix, (i, j), sign * n)
    np.add.at(right, b, total)
    np.add.at(right, a, -total)
    free = np.flatnonzero(linked)[1:]
    levels = np.zeros(len(periods))
    levels[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    return {period: float(level) for period, level, known in zip(periods.tolist(), levels, linked) if known}


def repeat_sales_index(housing: DataFrame) -> DataFrame:
    """Price level of each calendar quarter (the first is 100), from parcels that were sold more than once.

    Sales are paired and summed up by quarter and quarter with Spark; only those sums, whose number the calendar bounds,
    come to the driver, where the levels are solved.
    """
    sales = housing.where("ParcelID IS NOT NULL AND SalePrice > 0").select("ParcelID", "UniqueID", "SaleDate", "SalePrice")
    paired = neighbours(sales, ["ParcelID"], [F.col("SaleDate").asc(), F.col("UniqueID").asc()], {},
                        {"SaleDate": "next_date", "SalePrice": "next_price"})
    quarter = lambda date: F.trunc(F.to_date(date), "quarter")
    changes = paired.where(F.col("next_price").isNotNull()).select(
        quarter("SaleDate").alias("earlier"), quarter("next_date").alias("later"),
        F.log(F.col("next_price") / F.col("SalePrice")).alias("change")).where("earlier < later")
    sums = changes.groupBy("earlier", "later").agg(F.count("*").alias("n"), F.sum("change").alias("total")).toPandas()
    counts = {}
    for row in sums.itertuples():
        for period in (row.earlier, row.later):
            counts[period] = counts.get(period, 0) + row.n
    days = lambda column: np.array([day.toordinal() for day in sums[column]], np.int64)
    levels = linked_levels(days("earlier"), days("later"), sums["n"].to_numpy(float), sums["total"].to_numpy(float)) if counts else {}
    rows = [(period, int(n), None if (level := levels.get(period.toordinal())) is None else 100 * float(np.exp(level)))
            for period, n in sorted(counts.items())]
    return housing.sparkSession.createDataFrame(rows, "quarter date, pairs bigint, price_index double")
