"""Query-based validation of key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import union_all


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint. ``violations`` maps each failed check to its violation count."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(sorted(violations.items()))
        super().__init__(
            "; ".join(
                f"{check}: {count} found" for check, count in self.violations.items()
            )
        )


@dataclass(frozen=True)
class TableConstraints:
    """The constraints of one table. Each of its ``parents`` implies a foreign key named after that primary key."""

    table: str
    primary: str
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple[TableConstraints, ...] = ()

    @property
    def never_null(self) -> tuple[str, ...]:
        """The non-nullable columns: the primary key, required columns and foreign keys."""
        return (
            self.primary,
            *self.required,
            *(parent.primary for parent in self.parents),
        )


def enforce_constraints(tables: Mapping[TableConstraints, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` if any constraint fails. ``tables`` must include all parent tables.

    Each table is scanned once. Every row emits one occurrence per key value that it contains or references, and a
    single aggregation finds the duplicate keys and orphaned foreign keys. Null is treated as a regular value.
    """
    occurrences_df = union_all(
        _explode_key_occurrences(constraints, df) for constraints, df in tables.items()
    )
    key_counts_df = occurrences_df.groupBy("table", "columns", "number", "text").agg(
        F.sum("held").alias("held")
    )
    totals_df = key_counts_df.groupBy("table", "columns").agg(
        F.expr("count_if(held > 1) AS repeated"),
        F.expr("count_if(held = 0) AS unknown"),
        F.sum("held").alias("held"),
    )
    totals_by_key = {(row.table, row.columns): row for row in totals_df.collect()}

    def get_count(table: str, columns: str, metric: str) -> int:
        return (
            totals_by_key[table, columns][metric]
            if (table, columns) in totals_by_key
            else 0
        )

    check_counts = {}
    for constraints in tables:
        check_counts[f"{constraints.table}: missing required value"] = get_count(
            constraints.table, "", "held"
        )
        for columns in (constraints.primary, *map(", ".join, constraints.unique)):
            check_counts[f"{constraints.table}: repeated {columns}"] = get_count(
                constraints.table, columns, "repeated"
            )
        for parent in constraints.parents:
            check_counts[f"{constraints.table}: unknown {parent.primary}"] = get_count(
                parent.table, parent.primary, "unknown"
            )
    if violations := {check: count for check, count in check_counts.items() if count}:
        raise ConstraintViolation(violations)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key values that appear in more than one row, with their ``row_count``."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def _explode_key_occurrences(constraints: TableConstraints, df: DataFrame) -> DataFrame:
    """Emit one row per key occurrence, with integer keys in ``number`` and all other keys as JSON in ``text``.

    Rows with a null in a non-nullable column are counted under an empty ``columns`` value.
    """
    integer_columns = {
        name for name, data_type in df.dtypes if data_type in ("int", "bigint")
    }

    def build_occurrence_expr(table: str, columns: str, count_expr: str) -> str:
        number_expr = columns if columns in integer_columns else "NULL"
        text_expr = (
            f"to_json(struct({columns}))"
            if columns and columns not in integer_columns
            else "NULL"
        )
        return f"""struct('{table}' AS table, '{columns}' AS columns, bigint({number_expr}) AS number,
                          string({text_expr}) AS text, int({count_expr}) AS held)"""

    occurrence_exprs = [
        build_occurrence_expr(
            constraints.table,
            "",
            " OR ".join(f"{name} IS NULL" for name in constraints.never_null),
        ),
        *(
            build_occurrence_expr(constraints.table, columns, "1")
            for columns in (constraints.primary, *map(", ".join, constraints.unique))
        ),
        *(
            build_occurrence_expr(parent.table, parent.primary, "0")
            for parent in constraints.parents
        ),
    ]
    return df.selectExpr(f"inline(array({', '.join(occurrence_exprs)}))")
