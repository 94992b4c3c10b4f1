"""Small SQL fragments shared by the SQL statements that state each query's result.

The statements are written for DuckDB over views named like the tables.
"""


def round_ratio_sql(n: str, d: str) -> str:
    """SQL for ``n / d`` rounded half away from zero in integer arithmetic (NULL when d is 0)."""
    return (
        f"CAST(CASE WHEN ({d}) <> 0 THEN sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END AS BIGINT)"
    )


def pct_sql(part: str, total: str) -> str:
    """SQL for the whole-number percentage ``100 * part / total``."""
    return round_ratio_sql(f"(100 * ({part}))", total)


# First visits, each record once.
FIRST_VISITS_SQL = "(SELECT DISTINCT * FROM visits WHERE visit_count = 1)"

# All visits, each record once.
DISTINCT_VISITS_SQL = "(SELECT DISTINCT * FROM visits)"

HOUR_LABEL_SQL = "lpad(CAST(hour(time_of_record) AS VARCHAR), 2, '0') || ':00'"
