"""Property tests: column helpers against plain-Python statements of the same rule."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tablecraft.functions import after_first, part_from_right
from tablecraft.functions.numeric import ratio_rounded

TEXT = st.text(alphabet=["a", "b", ",", " ", ".", "é"], max_size=12)


def _round_half_away(n: int, d: int):
    if d == 0:
        return None
    q = Fraction(n, d)
    whole = int(abs(q) + Fraction(1, 2))
    return whole if q >= 0 else -whole


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=60))
def test_ratio_rounded_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_rounded("n", "d")).collect()]
    assert got == [_round_half_away(n, d) for n, d in pairs]


def _split_first(s):
    if s is None:
        return None, None
    if "," not in s:
        return s, None
    i = s.index(",")
    return s[:i], s[i + 1:]


def _part(s, n):
    if s is None:
        return None
    parts = s.split(",")
    if len(parts) < n:
        return None
    v = parts[-n]
    return v if v != "" else None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_address_splits_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        F.substring_index("s", ",", 1), after_first("s", ","),
        part_from_right("s", ",", 3), part_from_right("s", ",", 2), part_from_right("s", ",", 1),
    ).collect()
    want = [(*_split_first(v), _part(v, 3), _part(v, 2), _part(v, 1)) for v in values]
    assert [tuple(r) for r in got] == want
