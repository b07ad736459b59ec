"""Parsing and validation of incoming CSV records against a table's schema.

Records are validated in their input partitions, so a file of any size is processed by many tasks. Only
headers, keys and counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, min_by, struct, when

from bankmart.functions import csv
from bankmart.operators.constraints import violated_rule_sql
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.sizes import materialize_for_size_estimate
from bankmart.tables import ColumnBinding, Table


def parse_lines(records: DataFrame, table: Table) -> DataFrame:
    """Parse the records of the files targeting ``table``, returning one row per header and non-empty line.

    In addition to ``file_no`` and ``line_no``, each row has:

    - ``is_data``: false on the header line;
    - ``carried``: the names of the columns present in its file;
    - ``texts``: its unquoted fields in table column order, with null markers converted to null;
    - ``value``: the same fields cast to their column types, as a struct;
    - ``line_fault``: 'header' for an invalid header or 'shape' for a malformed data line;
    - ``field_faults``: the violated rule for each column, or null.
    """
    return parse_lines_with_layouts(attach_header_layouts(records, table), table)


def attach_header_layouts(records: DataFrame, table: Table) -> DataFrame:
    """Join each header and non-empty line to its file's layout. This is the cheap step of ``parse_lines``."""
    records = records.filter(col("target_table") == table.name).drop("target_table")
    return (
        skew_lookup_join(
            records,
            materialize_for_size_estimate(_parse_header_layouts(records, table)),
            ["file_no"],
            "inner",
        )
        .filter("line_no = header_no OR line_text <> ''")
        .selectExpr("*", "line_no > header_no AS is_data")
    )


def parse_lines_with_layouts(lines: DataFrame, table: Table) -> DataFrame:
    """Split, cast and validate fields. This step of ``parse_lines`` is expensive, so drop unneeded files first."""
    file_format = table.file_format
    fields_expr = csv.split_fields("line_text", file_format.separator)
    line_violation_expr = """CASE
        WHEN NOT is_data AND NOT header_is_sound THEN 'header'
        WHEN is_data AND header_is_sound AND array_size(fields) IS DISTINCT FROM array_size(carried) THEN 'shape'
    END AS line_fault"""
    text_expr = csv.field_text(
        "field", null_tokens=file_format.binding is not ColumnBinding.POSITION
    )
    indexed_fields = list(enumerate(table.fields))
    ordered_fields = ", ".join(
        f"get(fields, positions[{i}])" for i, _ in indexed_fields
    )
    field_violation_exprs = ", ".join(
        f"IF(texts[{i}] IS NOT NULL AND value.{field.name} IS NULL, 'type', {violated_rule_sql(field, 'value.')})"
        for i, field in indexed_fields
    )
    return (
        lines.selectExpr(
            "*", f"IF(is_data AND header_is_sound, {fields_expr}, NULL) AS fields"
        )
        .selectExpr(
            "*",
            line_violation_expr,
            f"transform(array({ordered_fields}), field -> {text_expr}) AS texts",
        )
        .selectExpr("*", f"struct({', '.join(typed_column_exprs(table))}) AS value")
        .selectExpr(
            "file_no",
            "line_no",
            "is_data",
            "carried",
            "texts",
            "value",
            "line_fault",
            f"IF(fields IS NOT NULL AND line_fault IS NULL, array({field_violation_exprs}), NULL) AS field_faults",
        )
    )


def typed_column_exprs(table: Table) -> list[str]:
    """Build SQL expressions that parse a line's ``texts`` into the table's typed columns."""
    return [
        f"{csv.parse_value(f'texts[{i}]', field.type)} AS {field.name}"
        for i, field in enumerate(table.fields)
    ]


def get_raw_field(table: Table, column: str) -> Column:
    """Return the text of ``column`` in a parsed line, before type conversion."""
    return col("texts")[table.columns.index(column)]


def filter_selected_lines(lines: DataFrame, condition: Column) -> DataFrame:
    """Keep the lines matching ``condition``, plus all headers and malformed lines."""
    return _filter_without_pushdown(
        lines, condition | expr("NOT is_data OR line_fault IS NOT NULL")
    )


def get_valid_rows(lines: DataFrame) -> DataFrame:
    """Return the typed values of valid data lines, regardless of violations elsewhere in their file."""
    return _filter_without_pushdown(lines, _is_valid_line()).select("value.*")


def _filter_without_pushdown(lines: DataFrame, condition: Column) -> DataFrame:
    """Filter with a generator to prevent predicate pushdown, which would repeat the parsing for every column."""
    return lines.withColumn("_kept", explode(when(condition, lit([True])))).drop(
        "_kept"
    )


def _parse_header_layouts(records: DataFrame, table: Table) -> DataFrame:
    """Return each file's header line number, header validity and column positions (-1 if absent)."""

    def to_array_sql(columns: list[str]) -> str:
        return f"CAST(array({', '.join(map(csv.literal, columns))}) AS ARRAY<STRING>)"

    file_format = table.file_format
    declared_columns = to_array_sql(table.columns)
    required_columns = to_array_sql(
        [field.name for field in table.fields if field.required]
    )
    header_fields = csv.split_fields("header", file_format.separator)
    file_columns = {
        ColumnBinding.NAME: f"transform({header_fields}, name -> {csv.lower_ascii(csv.unquote('name'))})",
        ColumnBinding.EXACT_NAME: f"transform({header_fields}, name -> {csv.unquote('name')})",
        ColumnBinding.POSITION: declared_columns,
    }[file_format.binding]
    known_and_unique = f"array_size(array_intersect(carried, {declared_columns})) = array_size(carried)"
    has_required_columns = f"array_size(array_except({required_columns}, carried)) = 0"
    return (
        records.groupBy("file_no")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("header"),
        )
        .selectExpr(
            "file_no",
            "header_no",
            f"IF(header IS NULL, NULL, {file_columns}) AS carried",
        )
        .selectExpr(
            "*",
            f"coalesce({known_and_unique} AND {has_required_columns}, false) AS header_is_sound",
            f"transform({declared_columns}, name -> int(array_position(carried, name)) - 1) AS positions",
        )
    )


def _is_valid_line() -> Column:
    return expr("field_faults IS NOT NULL AND array_max(field_faults) IS NULL")


def _dedup_key(table: Table) -> Column:
    """Return the deduplication key for a file's valid lines: the typed table key, or ``texts`` if there is none."""
    return (
        struct(*(f"value.{name}" for name in table.key)) if table.key else col("texts")
    )


def _has_key_conflict(table: Table) -> Column:
    """Check whether a group of lines with the same deduplication key violates the table's key constraint."""
    if not table.key:
        return lit(False)
    return expr(
        "min(texts) <> max(texts)" if table.file_format.drop_repeats else "count(*) > 1"
    )


def find_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Return all violations by file, line, column and rule. Line-level violations have column ''.

    If the table has a key, ``lines`` is read three times, so consider materializing it first.
    """
    columns = ", ".join(map(csv.literal, table.columns))
    violations_expr = f"""CASE
        WHEN line_fault IS NOT NULL THEN map('', line_fault)
        WHEN array_max(field_faults) IS NOT NULL THEN map_from_arrays(array({columns}), field_faults)
    END"""
    exploded = lines.selectExpr(
        "file_no", "line_no", f"explode({violations_expr}) AS (column_name, rule)"
    )
    violations = exploded.filter("rule IS NOT NULL")
    if table.key:
        dedup_key = _dedup_key(table).alias("identity")
        valid_lines = _filter_without_pushdown(lines, _is_valid_line()).select(
            "file_no", "line_no", "texts", dedup_key
        )
        conflicts = (
            valid_lines.groupBy("file_no", "identity")
            .agg(_has_key_conflict(table).alias("clash"))
            .filter("clash")
            .drop("clash")
        )
        conflicting_lines = skew_lookup_join(
            valid_lines.drop("texts"),
            materialize_for_size_estimate(conflicts),
            ["file_no", "identity"],
            "semi",
        )
        violations = violations.unionByName(
            conflicting_lines.selectExpr(
                "file_no", "line_no", "'' AS column_name", "'key' AS rule"
            )
        )
    return violations.select(lit(table.name).alias("target_table"), "*")


def summarize_file_validation(lines: DataFrame, table: Table) -> DataFrame:
    """Count the rows read, the rows a load would keep and the violations per file, in a single pass."""
    counts = [
        expr("count_if(is_data) AS rows_read"),
        expr(
            "count(line_fault) + sum(coalesce(array_size(array_compact(field_faults)), 0)) AS faults"
        ),
    ]
    if table.key or table.file_format.drop_repeats:
        file_stats = (
            lines.groupBy(
                "file_no", when(_is_valid_line(), _dedup_key(table)).alias("identity")
            )
            .agg(*counts, _has_key_conflict(table).alias("clash"))
            .groupBy("file_no")
            .agg(
                expr("sum(rows_read) AS rows_read"),
                expr("count(identity) AS distinct_lines"),
                expr(
                    "sum(faults + IF(identity IS NOT NULL AND clash, rows_read, 0)) AS faults"
                ),
            )
        )
    else:
        file_stats = lines.groupBy("file_no").agg(*counts)
    row_count_column = (
        "distinct_lines" if table.file_format.drop_repeats else "rows_read"
    )
    return file_stats.selectExpr(
        f"{csv.literal(table.name)} AS target_table",
        "file_no",
        "rows_read",
        f"IF(faults = 0, {row_count_column}, 0) AS rows_kept",
        "faults",
        "faults = 0 AS accepted",
    )
