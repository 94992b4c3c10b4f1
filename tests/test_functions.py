"""Hand-computed cases for the column helpers and the cleaning steps."""

import datetime as dt

from pyspark.sql import functions as F

from tablecraft.functions import (
    after_first,
    email_from_name,
    hour_label,
    part_from_right,
    recode_exact,
    share_pct,
    weekday_name,
    whole_days_between,
)
from tablecraft.functions.numeric import ratio_rounded, rounded_mean


def test_first_comma_split(spark):
    df = spark.createDataFrame([("1 A ST, UNIT 2, X",), ("LOT 9",), (None,), ("A, B  ",)], "a string")
    got = df.select(F.substring_index("a", ",", 1), after_first("a", ",")).collect()
    assert [tuple(r) for r in got] == [
        ("1 A ST", " UNIT 2, X"),
        ("LOT 9", None),
        (None, None),
        ("A", " B  "),
    ]


def test_right_aligned_split(spark):
    df = spark.createDataFrame([("X, ZZ",), ("9 ST. JOHN RD, X, ZZ",), ("a,,b",), (None,), ("a, b, c, d",)], "o string")
    got = df.select(*[part_from_right("o", ",", n) for n in (3, 2, 1)]).collect()
    assert [tuple(r) for r in got] == [
        (None, "X", " ZZ"),
        ("9 ST. JOHN RD", " X", " ZZ"),
        ("a", None, "b"),
        (None, None, None),
        (" b", " c", " d"),
    ]


def test_lengths_bytes_and_trimmed(spark):
    df = spark.createDataFrame([("é ",)], "s string")
    row = df.select(F.octet_length("s"), F.length(F.rtrim("s")), F.length("s")).first()
    assert tuple(row) == (3, 1, 2)


def test_recode_is_exact(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("Yes",), ("y",), (None,), (" No",)], "v string")
    got = [r[0] for r in df.select(recode_exact("v", {"Y": "Yes", "N": "No"})).collect()]
    assert got == ["Yes", "No", "Yes", "y", None, " No"]
    twice = df.select(recode_exact("v", {"Y": "Yes", "N": "No"}).alias("v")).select(
        recode_exact("v", {"Y": "Yes", "N": "No"})
    )
    assert [r[0] for r in twice.collect()] == got


def test_email(spark):
    df = spark.createDataFrame([("Ada B Obi",), (None,), ("Émile  Zola",)], "n string")
    got = [r[0] for r in df.select(email_from_name("n", "example.org")).collect()]
    assert got == ["ada.b.obi@example.org", None, "émile..zola@example.org"]


def test_elapsed_days_and_labels(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 3, 1, 0)),
         (dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 4, 1, 1, 29, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(whole_days_between("a", "b"), hour_label("a"), weekday_name("a")).collect()
    assert [tuple(r) for r in got] == [(1, "23:00", "Monday"), (0, "01:00", "Sunday")]


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (-1, 2), (5, 0), (None, 4), (2, 4)], "n long, d long")
    got = [tuple(r) for r in df.select(share_pct("n", "d"), ratio_rounded("n", "d")).collect()]
    assert got == [(15, 0), (33, 0), (-50, -1), (None, None), (None, None), (50, 1)]


def test_rounded_mean(spark):
    df = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    assert df.agg(rounded_mean("v")).first()[0] == 3
