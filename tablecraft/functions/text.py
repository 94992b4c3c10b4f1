"""String column helpers for splitting addresses, recoding flags and deriving
contact fields.  All work in characters (not bytes) and keep spaces as they
are unless stated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after_first(value, sep: str) -> Column:
    """Everything after the first ``sep`` exactly as it stands; NULL when absent."""
    v = _col(value)
    pos = F.instr(v, sep)
    return F.when(pos > 0, v.substr(pos + len(sep), F.length(v) + 1))


def part_from_right(value, sep: str, n: int) -> Column:
    """The ``n``-th ``sep``-separated part counted from the right (1 = last).

    Splits on the literal separator only.  A part that does not exist or is
    empty is NULL; spaces inside parts are kept.
    """
    import re

    parts = F.split(_col(value), re.escape(sep), -1)
    return F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))


def recode_exact(value, mapping: Mapping[str, str], ignore_case: bool = False) -> Column:
    """Replace values equal to a key of ``mapping``; anything else passes through.

    Matching is exact (case- and space-sensitive) unless ``ignore_case``.
    """
    v = _col(value)
    probe = F.lower(v) if ignore_case else v
    expr = None
    for old, new in mapping.items():
        key = old.lower() if ignore_case else old
        expr = F.when(probe == F.lit(key), F.lit(new)) if expr is None else expr.when(probe == F.lit(key), F.lit(new))
    return v if expr is None else expr.otherwise(v)


def email_from_name(name, domain: str) -> Column:
    """``first.middle.last@domain`` from a full name.

    The name is lower-cased and each single space becomes a dot (two spaces
    give two dots).  NULL when the name is NULL.
    """
    local = F.replace(F.lower(_col(name)), F.lit(" "), F.lit("."))
    return F.concat(local, F.lit("@" + domain))
