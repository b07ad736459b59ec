"""Validation of typed rows against a table's declared constraints, which Parquet does not enforce."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.errors import ConstraintError
from bankmart.tables import Field, Table

log = logging.getLogger(__name__)


def violated_rule_sql(field: Field, prefix: str = "") -> str:
    """Build SQL returning the violated rule: 'required', 'length', 'range' or null. Nulls pass the last two."""
    column_ref = prefix + field.name
    conditions = {
        "required": f"{column_ref} IS NULL" if field.required else "false",
        "length": (
            f"length({column_ref}) > {field.max_length}"
            if field.max_length
            else "false"
        ),
        "range": f"NOT ({column_ref} {field.check})" if field.check else "false",
    }
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{rule}'" for rule, condition in conditions.items()
        )
        + " END"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count violating rows per column and rule. Duplicate keys are reported with column '' and rule 'key'."""
    rule_exprs = ", ".join(
        f"'{field.name}', {violated_rule_sql(field)}" for field in table.fields
    )
    violations = df.selectExpr(
        f"stack({len(table.fields)}, {rule_exprs}) AS (column_name, rule)",
        "1L AS row_count",
    )
    if table.key:
        duplicates = find_duplicate_keys(df, table.key).selectExpr(
            "'' AS column_name", "'key' AS rule", "row_count"
        )
        violations = violations.unionByName(duplicates)
    return (
        violations.filter("rule IS NOT NULL")
        .groupBy("column_name", "rule")
        .agg(F.sum("row_count").alias("row_count"))
    )


def validate_constraints(df: DataFrame, table: Table) -> None:
    """Raise ConstraintError if existing rows have a duplicate key or a null in a required column.

    Jobs depend on these two constraints. Length and range violations do not affect them and are only logged.
    """
    if not table.has_rules:
        return
    violations = sorted(count_constraint_violations(df, table).collect())
    details = "; ".join(
        f"{rule} {column}".strip() + f": {count} rows"
        for column, rule, count in violations
    )
    if any(violation.rule in ("key", "required") for violation in violations):
        raise ConstraintError(f"rows for {table} break its constraints ({details})")
    if violations:
        log.warning("rows for %s break its rules (%s)", table, details)
