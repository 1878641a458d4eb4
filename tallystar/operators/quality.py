"""Set-based data quality checks for constraints a relational warehouse would enforce row by row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import total
from tallystar.functions.text import first_reason, trimmed
from tallystar.operators.frames import exprs, create_literal_df, union_all
from tallystar.operators.ordering import top_n_per_key


class ValidationError(ValueError):
    """Raised when rows fail validation. None of them are published."""


def unpivot_expressions(
    df: DataFrame, expressions: Mapping[str, str], label_column: str, *id_columns: str
) -> DataFrame:
    """Unpivot named expressions into rows of `label_column` and non-null `value` in one pass."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in expressions.items())
    stacked = df.selectExpr(
        *id_columns,
        f"stack({len(expressions)}, {stack_args}) AS ({label_column}, value)",
    )
    return stacked.filter("value IS NOT NULL")


def count_rule_violations(
    df: DataFrame, rules: Mapping[str, str], example_column: str
) -> DataFrame:
    """Count the rows that violate each rule, grouped by the value of `example_column`."""
    violation_exprs = {
        name: f"IF({condition}, {example_column}, NULL)"
        for name, condition in rules.items()
    }
    return (
        unpivot_expressions(df, violation_exprs, "rule")
        .groupBy("rule", "value")
        .count()
    )


def summarize_violations(
    violations: DataFrame, rules: Mapping[str, str], max_examples: int = 5
) -> DataFrame:
    """Summarize `count_rule_violations` per rule: total `violations` and the lowest `examples`."""
    counts = violations.groupBy("rule").agg(F.expr("sum(count) AS violations"))
    examples = (
        top_n_per_key(violations, ["rule"], "value", max_examples)
        .groupBy("rule")
        .agg(
            F.expr(
                "concat_ws(',', CAST(sort_array(collect_list(value)) AS ARRAY<STRING>)) AS examples"
            )
        )
    )
    rule_names = create_literal_df(
        violations.sparkSession, [(name,) for name in rules], {"rule": "string"}
    )
    return (
        rule_names.join(counts, "rule", "left")
        .join(examples, "rule", "left")
        .selectExpr("rule", "coalesce(violations, 0) AS violations", "examples")
    )


def find_duplicate_values(values: DataFrame) -> DataFrame:
    """Return duplicate (`rule`, `value`) pairs with their counts. The input needs a `row_id`."""
    return (
        values.groupBy("rule", "value")
        .agg(
            *exprs("count(*) AS occurrences", "count(DISTINCT row_id) AS distinct_rows")
        )
        .filter("occurrences > 1")
    )


def find_limit_violations(
    df: DataFrame, code_spec: tuple[str, int], name_spec: tuple[str, int]
) -> DataFrame:
    """Return distinct code and name violations per `row_id`. Each spec is (column, max length)."""
    stack_args = ", ".join(
        f"'{column}', string({column}), {limit}"
        for column, limit in (code_spec, name_spec)
    )
    reason = first_reason(
        {
            "null": "value IS NULL",
            "blank": f"column_name = '{code_spec[0]}' AND {trimmed('value')} = ''",
            "too_long": "length(value) > max_chars",
        }
    )
    return (
        df.selectExpr(
            "row_id", f"stack(2, {stack_args}) AS (column_name, value, max_chars)"
        )
        .selectExpr(
            "row_id",
            "column_name",
            f"{reason} AS problem",
            "length(value) AS chars",
            "max_chars",
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def dangling_values(
    relation: str, foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return each non-null foreign key `value` missing from `parent_keys`, with its `occurrences`.

    Both inputs have one column. Keys are counted before the join, so a hot key is only one row.
    """
    return (
        foreign_keys.toDF("value")
        .groupBy("value")
        .count()
        .join(parent_keys.toDF("value"), "value", "left_anti")
        .filter("value IS NOT NULL")
        .selectExpr(
            f"'{relation}' AS relation",
            "string(value) AS value",
            "count AS occurrences",
        )
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and character counts and a decimal sum per table, to reconcile copies."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        def sum_columns(template: str, type_prefix: str) -> str:
            terms = [
                template.format(column)
                for column, dtype in df.dtypes
                if dtype.startswith(type_prefix)
            ]
            return " + ".join(terms) or "0"

        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({sum_columns('int({} IS NULL)', '')}), 0) AS null_cells",
            f"coalesce(sum({sum_columns('coalesce(length({}), 0)', 'string')}), 0) AS text_chars",
            f"{total(sum_columns('coalesce({}, 0)', 'decimal'))} AS decimal_sum",
        )

    return union_all(compute_table_totals(name, df) for name, df in tables.items())
