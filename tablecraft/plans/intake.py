"""Taking in raw deliveries: text lines of sales, and rows for the declared project table.

Nothing is lost on the way.  What fits the declared table is loaded; everything else
goes to quarantine, unchanged and with every reason against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.operators.dedupe import keep_lowest
from tablecraft.operators.integrity import broken_rules
from tablecraft.operators.rewrite import fill_missing
from tablecraft.sources.schemas import (
    HOUSING_SCHEMA,
    PROJECT_DEFAULT_STATUS,
    PROJECT_PROGRESS_SCHEMA,
    PROJECT_PROGRESS_WIDTHS,
    PROJECT_STATUSES,
)

#: The forms in which an export writes whole numbers, decimal numbers, prices and dates.
WHOLE = r"^-?\d+$"
DECIMAL = r"^-?(\d+\.?\d*|\.\d+)$"
PRICE = r"^\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?$"
WRITTEN_DATE = r"^([A-Z][a-z]+ \d{1,2}, \d{4})( (\d{1,2}:\d{2}))?$"

_FIELDS = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in HOUSING_SCHEMA.fields] + [T.StructField("_malformed", T.StringType())]
)
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}


def _written_date(text: Column) -> Column:
    """``April 9, 2013`` or ``April 9, 2013 14:00`` as a timestamp without zone; NULL if there is no such day or hour."""
    day = F.try_to_date(F.regexp_extract(text, WRITTEN_DATE, 1), "MMMM d, yyyy").cast("string")
    hour = F.lpad(F.regexp_extract(text, WRITTEN_DATE, 3), 5, "0")
    # date and hour are joined as text, so no session time zone takes part
    return F.concat(day, F.lit(" "), F.when(hour == "00000", "00:00").otherwise(hour), F.lit(":00")).try_cast("timestamp_ntz")


def _typed(field: T.StructField, text: Column) -> Column:
    """The text as the field's type; NULL where it does not fit."""
    if isinstance(field.dataType, T.StringType):
        return text
    if field.name == "SalePrice":
        return F.when(text.rlike(PRICE), F.regexp_replace(text, "[$,]", "").try_cast("double"))
    if isinstance(field.dataType, T.TimestampNTZType):
        return F.when(text.rlike(WRITTEN_DATE), _written_date(text))
    form = DECIMAL if isinstance(field.dataType, T.DoubleType) else WHOLE
    return F.when(text.rlike(form), text.try_cast(field.dataType))


def parse_sales_lines(export: DataFrame) -> DataFrame:
    """Each line but headers, with its typed fields and ``reasons``: what is wrong with it (empty for a good line).

    A line is split as comma-separated text in which double quotes enclose fields and two of them mean one.  Empty
    fields are NULL; all other characters stay.
    """
    fields = F.from_csv("line", F.lit(_FIELDS.simpleString()), _CSV_OPTIONS)
    split = export.select("line_no", "line", fields.alias("f"))
    split = split.where(~F.coalesce(F.col("f.UniqueID") == "UniqueID", F.lit(False)))
    texts = {f.name: F.nullif(F.col("f")[f.name], F.lit("")) for f in HOUSING_SCHEMA.fields}
    typed = split.select("line_no", "line", "f", *[_typed(f, texts[f.name]).alias(f.name) for f in HOUSING_SCHEMA.fields])
    whole = F.coalesce(F.col("line") != "", F.lit(False)) & F.col("f._malformed").isNull()
    rules = {"not 19 fields": ~whole, "no UniqueID": whole & texts["UniqueID"].isNull()}
    for field in HOUSING_SCHEMA.fields:
        if not isinstance(field.dataType, T.StringType):
            rules[f"{field.name} does not fit"] = whole & texts[field.name].isNotNull() & F.col(field.name).isNull()
    return typed.withColumn("reasons", broken_rules(rules)).drop("f")


def sales_export(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales to load, lines for quarantine) from parsed lines.

    Of good lines with one ``UniqueID`` the first is loaded; the others are repeats.  Quarantined lines carry
    ``line_no``, ``line`` and ``reason``.
    """
    good = parsed.where(F.size("reasons") == 0)
    loaded = keep_lowest(good.select("line_no", *HOUSING_SCHEMA.fieldNames()), ["UniqueID"], "line_no")
    first = good.groupBy(F.col("UniqueID").alias("_id")).agg(F.min("line_no").alias("_first"), F.count("*").alias("_n"))
    again = good.join(first.where("_n > 1"), (F.col("UniqueID") == F.col("_id")) & (F.col("line_no") > F.col("_first")))
    repeats = again.select("line_no", "line", F.concat(F.lit("repeats line "), F.col("_first")).alias("reason"))
    bad = parsed.where(F.size("reasons") > 0).select("line_no", "line", F.array_join("reasons", "; ").alias("reason"))
    return loaded.select(*HOUSING_SCHEMA.fieldNames()), bad.unionByName(repeats)


def _field_sql(n: int) -> str:
    return f"""nullif(CASE WHEN f[{n}] LIKE '"%' THEN replace(f[{n}][2:-2], '""', '"') ELSE f[{n}] END, '')"""


def _typed_sql(n: int, field: T.StructField) -> str:
    """The n-th field as a (text, value) pair of DuckDB expressions."""
    text = _field_sql(n)
    if isinstance(field.dataType, T.StringType):
        return text
    if field.name == "SalePrice":
        return f"CASE WHEN regexp_matches({text}, '{PRICE}') THEN TRY_CAST(regexp_replace({text}, '[$,]', '', 'g') AS DOUBLE) END"
    if isinstance(field.dataType, T.TimestampNTZType):
        return f"try_strptime({text}, ['%B %d, %Y', '%B %d, %Y %H:%M'])"
    if isinstance(field.dataType, T.DoubleType):
        return f"CASE WHEN regexp_matches({text}, '{DECIMAL}') THEN TRY_CAST({text} AS DOUBLE) END"
    kind = "BIGINT" if isinstance(field.dataType, T.LongType) else "INTEGER"
    return f"CASE WHEN regexp_matches({text}, '{WHOLE}') THEN TRY_CAST({text} AS {kind}) END"


_LINES_SQL = """
SELECT line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f FROM sales_export
"""
_FITS_SQL = " AND ".join(
    f"(({_field_sql(n)}) IS NULL OR {f.name} IS NOT NULL)" for n, f in enumerate(HOUSING_SCHEMA.fields, 1))

SALES_EXPORT_LOAD_SQL = f"""
WITH lines AS ({_LINES_SQL}),
typed AS (
  SELECT line_no, f, {", ".join(f"{_typed_sql(n, f)} AS {f.name}" for n, f in enumerate(HOUSING_SCHEMA.fields, 1))}
  FROM lines WHERE len(f) = {len(HOUSING_SCHEMA.fields)} AND f[1] <> 'UniqueID'),
good AS (SELECT * FROM typed WHERE UniqueID IS NOT NULL AND {_FITS_SQL})
SELECT * EXCLUDE (line_no, f) FROM good QUALIFY row_number() OVER (PARTITION BY UniqueID ORDER BY line_no) = 1
"""


def project_log(project_progress: DataFrame, water_source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, refused rows with ``broken_rules``) of a log offered to the declared project table.

    A missing status becomes the default one.  A row is refused if its source is missing or unknown, its status is
    not allowed, or a value is longer than declared; all rules it breaks are named.
    """
    known = water_source.select(F.col("source_id").alias("_known")).distinct()
    offered = fill_missing(project_progress, {"Source_status": PROJECT_DEFAULT_STATUS}).join(
        known, F.col("source_id") == F.col("_known"), "left")
    rules = {
        "source_id is required": F.col("source_id").isNull(),
        "source_id is unknown": F.col("source_id").isNotNull() & F.col("_known").isNull(),
        "Source_status is not allowed": ~F.col("Source_status").isin(*PROJECT_STATUSES),
    } | {f"{c} is longer than {width}": F.length(c) > width for c, width in PROJECT_PROGRESS_WIDTHS.items()}
    checked = offered.withColumn("broken_rules", broken_rules(rules)).select(*PROJECT_PROGRESS_SCHEMA.fieldNames(), "broken_rules")
    return checked.where(F.size("broken_rules") == 0).drop("broken_rules"), checked.where(F.size("broken_rules") > 0)


PROJECT_LOG_LOAD_SQL = f"""
SELECT * FROM (SELECT * REPLACE (coalesce(Source_status, '{PROJECT_DEFAULT_STATUS}') AS Source_status) FROM project_progress)
WHERE source_id IN (SELECT source_id FROM water_source) AND Source_status IN {PROJECT_STATUSES}
  AND {" AND ".join(f"coalesce(length({c}), 0) <= {width}" for c, width in PROJECT_PROGRESS_WIDTHS.items())}
"""
