"""Column expressions that no single built-in function gives.

Where a built-in ``pyspark.sql.functions`` call already has the needed
semantics (``F.rtrim``, ``F.octet_length``, ``F.coalesce``, ``F.floor`` ...)
the pipelines call it directly; only the compositions live here.
"""

from tablecraft.functions.numeric import ratio_rounded, share_pct
from tablecraft.functions.text import (
    after_first,
    email_from_name,
    part_from_right,
    recode_exact,
)
from tablecraft.functions.timefmt import hour_label, weekday_name, whole_days_between

__all__ = [
    "after_first",
    "email_from_name",
    "hour_label",
    "part_from_right",
    "ratio_rounded",
    "recode_exact",
    "share_pct",
    "weekday_name",
    "whole_days_between",
]
