"""Named row filters with audit counts of the rows they remove."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def count_rules_passed(rules: Rules) -> Column:
    """Count the rules a row passes before its first failure. A null condition is a failure."""
    failures = [
        F.when(~rule.eqNullSafe(True), step) for step, rule in enumerate(rules.values())
    ]
    return F.coalesce(*failures, F.lit(len(rules)))


def apply_filters(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(count_rules_passed(rules) == len(rules))


def audit_filters(df: DataFrame, rules: Rules, weight: str | None = None) -> DataFrame:
    """Count the input, removed and output rows for each rule in order, in a single pass."""
    row_weight = F.col(weight) if weight else F.lit(1)
    evaluated_df = df.select(
        count_rules_passed(rules).alias("passed"), row_weight.alias("n")
    )
    remaining = [
        F.coalesce(F.sum(F.when(F.col("passed") >= step, F.col("n"))), F.lit(0))
        for step in range(len(rules) + 1)
    ]
    steps = [
        F.struct(
            F.lit(step).alias("step_no"),
            F.lit(name).alias("rule_name"),
            remaining[step - 1].alias("rows_in"),
            (remaining[step - 1] - remaining[step]).alias("rows_removed"),
            remaining[step].alias("rows_out"),
        )
        for step, name in enumerate(rules, 1)
    ]
    return evaluated_df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def conditional_counts(df: DataFrame, conditions: Rules) -> DataFrame:
    """Return a single row with the count of rows matching each named condition."""
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
