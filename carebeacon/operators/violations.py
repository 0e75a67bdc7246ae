"""Shared aggregation for data quality reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def count_violations(df: DataFrame, **rules: str) -> DataFrame:
    """Return one (rule, violations) row per rule, including zero counts, in a single pass.

    Each rule is a SQL expression: either a violation predicate or a per-row violation count.
    """
    rule_totals_sql = ", ".join(
        f"struct('{rule}' AS rule, coalesce(sum(CAST({violation_expr} AS BIGINT)), 0) AS violations)"
        for rule, violation_expr in rules.items()
    )
    return df.agg(expr(f"array({rule_totals_sql}) AS totals")).selectExpr(
        "inline(totals)"
    )
