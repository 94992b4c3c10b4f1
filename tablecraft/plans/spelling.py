"""Bringing variant spellings of a label to one standard text, learned from how often each is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.sources.workspace import stored


def tidy(column: Column | str) -> Column:
    """Upper case, without outer spaces and with single spaces between words."""
    return F.upper(F.trim(F.regexp_replace(column, " +", " ")))


def _meeting_places(text: str) -> Column:
    """Keys of which two texts share one if they differ in one character, or if one abbreviates the other's words."""
    n = F.length(text)
    left_out = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: F.concat(
        F.lit("="), F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, n)))
    initials = F.concat(F.lit("#"), F.array_join(F.transform(F.split(text, " "), lambda word: F.left(word, F.lit(1))), " "))
    return F.array_distinct(F.concat(left_out, F.array(F.concat(F.lit("="), F.col(text)), initials)))


def standard_texts(counts: DataFrame) -> DataFrame:
    """The standard text of every variant among ``counts`` (``text``, ``n``): ``text``, ``n``, ``standard``.

    A text is a variant of one with more rows if they differ by one character, or if both have as many words and each of
    its words begins the other's.  It is replaced by the most frequent such text (ties: the first in code-point order),
    and so on while that is a variant, too.  Texts that are no variants are left out.  Only texts that share a key are
    compared, so the comparison does not grow with the square of their number.
    """
    keyed = counts.select("text", "n", F.explode(_meeting_places("text")).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    words = lambda side: F.split(f"{side}.text", " ")
    begins = F.forall(F.zip_with(words("a"), words("b"), lambda x, y: F.coalesce(F.startswith(y, x), F.lit(False))), lambda same: same)
    near = F.levenshtein("a.text", "b.text", 1) == 1
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.n") < F.col("b.n"))).where(near | begins)
    best = F.min(F.struct(-F.col("b.n"), F.col("b.text").alias("text")))["text"]
    found = stored(pairs.groupBy("a.text", "a.n").agg(best.alias("standard")), "spellings")
    while True:
        # each step doubles how far the replacement looks ahead; counts rise along it, so it ends
        further = found.select(F.col("text").alias("standard"), F.col("standard").alias("_next"))
        longer = found.join(further, "standard", "left")
        if longer.where(F.col("_next").isNotNull()).isEmpty():
            return found
        found = stored(longer.select("text", "n", F.coalesce("_next", "standard").alias("standard")), "spellings")


def land_use_standardize(housing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(each sale's land use and its standard text, the replaced texts with their standard and row count)."""
    counts = stored(housing.groupBy(tidy("LandUse").alias("text")).agg(F.count("*").alias("n")).where("text IS NOT NULL"), "spellings")
    replaced = standard_texts(counts)
    sales = housing.select("UniqueID", "LandUse", tidy("LandUse").alias("text")).join(replaced.drop("n"), "text", "left").select(
        "UniqueID", "LandUse", F.coalesce("standard", "text").alias("land_use_standard"))
    return sales, replaced


LAND_USE_STANDARDIZE_SQL = """
WITH RECURSIVE tidied AS (
  SELECT UniqueID, LandUse, upper(trim(regexp_replace(LandUse, ' +', ' ', 'g'), ' ')) AS text FROM housing),
c AS (SELECT text, count(*) AS n FROM tidied WHERE text IS NOT NULL GROUP BY text),
v AS (
  SELECT a.text, b.text AS next FROM c a JOIN c b ON a.n < b.n AND (levenshtein(a.text, b.text) = 1 OR (
    len(string_split(a.text, ' ')) = len(string_split(b.text, ' ')) AND list_bool_and(list_transform(
      list_zip(string_split(a.text, ' '), string_split(b.text, ' ')), lambda p: starts_with(p[2], p[1])))))
  QUALIFY row_number() OVER (PARTITION BY a.text ORDER BY b.n DESC, b.text) = 1),
r AS (SELECT text, text AS standard FROM c UNION ALL SELECT r.text, v.next FROM r JOIN v ON r.standard = v.text)
SELECT UniqueID, LandUse, standard AS land_use_standard
FROM tidied LEFT JOIN (SELECT * FROM r WHERE standard NOT IN (SELECT text FROM v)) USING (text)
"""
