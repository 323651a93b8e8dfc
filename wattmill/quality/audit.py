"""Post-load table audits. Violations are reported without raising errors or removing rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A SQL violation predicate and the number of rows ``expected`` to match it, usually zero."""

    table: str
    name: str
    violation: str
    expected: int = 0


# Rules keyed by their violation count column. Each rule's name is its label in reports.
COUNTED_RULES = {
    "negative_values": Rule(
        "fuel_generation", "Value should be non-negative", "value < 0"
    ),
    "null_periods": Rule("fuel_generation", "No NULLs in period", "period IS NULL"),
    "null_state_ids": Rule("retail_sales", "No NULLs in state_id", "state_id IS NULL"),
}
RULES = tuple(COUNTED_RULES.values())

_CHECK_RESULTS_TYPE = "ARRAY<STRUCT<check_name: STRING, status: STRING, actual: BIGINT, expected: BIGINT>>"


def status(passed: Column) -> Column:
    """Map a boolean column to a ``status`` column of ``passed`` or ``failed``."""
    return F.when(passed, "passed").otherwise("failed").alias("status")


def evaluate_rules(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan each table once; return its ``table_rows`` count and rule results in ``findings``."""
    unknown_tables = {rule.table for rule in rules} - set(tables)
    if unknown_tables:
        raise ValueError(
            f"rules name tables that were not given: {sorted(unknown_tables)}"
        )
    result_dfs = (
        df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("table_rows"),
            F.array(
                *[_check_result(rule) for rule in rules if rule.table == table_name]
            )
            .cast(_CHECK_RESULTS_TYPE)
            .alias("findings"),
        )
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.union, result_dfs)


def audit(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule with its violation count."""
    return evaluate_rules(tables, rules).select("table_name", F.inline("findings"))


def _check_result(rule: Rule) -> Column:
    actual = F.count_if(F.expr(rule.violation))
    return F.struct(
        F.lit(rule.name), status(actual == rule.expected), actual, F.lit(rule.expected)
    )
