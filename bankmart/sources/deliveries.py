"""Read delivered CSV files into a DataFrame of numbered records, ready for validation.

A delivery is one of:

- a directory of UTF-8 files named ``<table>.csv``, ``<table>_<anything>.csv`` or ``<table>/<anything>.csv``.
  Each table's files are numbered in natural sort order of their names;
- a single CSV file with any name, for a job that loads one table;
- a Parquet table of records (``tables.DELIVERY``), or a directory containing one as ``extract_line.parquet``.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
)

from bankmart.errors import MissingInputError
from bankmart.functions.csv import is_well_quoted
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.merge import union_with_label
from bankmart.operators.ordering import with_running_totals
from bankmart.session import run_concurrently
from bankmart.sources import files
from bankmart.sources.scratch import ScratchFolder, materialize
from bankmart.sources.warehouse import Dump
from bankmart.tables import DELIVERY, Table

log = logging.getLogger(__name__)

# Bin size for the range join that matches lines to their multiline records.
LINES_PER_BLOCK = 64


def read_delivery(
    spark: SparkSession, location: str, tables: Sequence[Table]
) -> DataFrame:
    """Read the records for ``tables`` from ``location``. Raise MissingInputError if there are no files."""
    location = location.rstrip("/")
    if not location or not files.exists(spark, location):
        raise MissingInputError(f"the delivery {location!r} does not exist")
    if location.endswith(".parquet"):
        return spark.read.schema(DELIVERY.schema).parquet(location)
    if files.is_file(spark, location):
        if len(tables) != 1:
            raise MissingInputError(
                f"{location} is one file, but the job needs a folder with files for several tables"
            )
        paths_by_table = {tables[0]: [location]}
    elif Dump(spark, location).exists(DELIVERY):
        return Dump(spark, location).read(DELIVERY)
    else:
        paths_by_table = {
            table: paths
            for table in tables
            if (paths := _list_table_files(spark, location, table))
        }
    if not paths_by_table:
        raise MissingInputError(
            f"{location} holds no CSV file for {', '.join(table.name for table in tables)}"
        )
    readers = (
        partial(read_csv_records, spark, paths, table.file_format.separator)
        for table, paths in paths_by_table.items()
    )
    records_by_table = {
        table.name: df
        for table, df in zip(paths_by_table, run_concurrently(spark, *readers))
    }
    return union_with_label("target_table", records_by_table).select(DELIVERY.columns)


def _list_table_files(spark: SparkSession, folder: str, table: Table) -> list[str]:
    patterns = (f"{table.name}.csv", f"{table.name}_*.csv", f"{table.name}/*.csv")
    return [
        path
        for pattern in patterns
        for path in files.matching(spark, f"{folder}/{pattern}")
    ]


def _natural_sort_key(name: str) -> tuple[list[str | int], str]:
    return [
        int(part) if index % 2 else part
        for index, part in enumerate(re.split("([0-9]+)", name))
    ], name


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> DataFrame:
    """Read CSV records as ``file_no``, ``file_name``, ``line_no`` (the record's first line) and ``line_text``.

    Records end at an unquoted LF, CRLF or CR; quoted fields may span any number of lines. A leading
    byte-order mark is dropped. A missing or malformed header has a null ``line_text``.

    Files are read in LF-delimited splits. Lines are numbered without a shuffle by adding each line's
    position within its split to the line count of the file's preceding splits.
    """
    file_names = sorted(
        (path.rsplit("/", 1)[-1] for path in paths), key=_natural_sort_key
    )
    if len(set(file_names)) < len(file_names):
        raise ValueError("the files of one table must have different names")
    log.info("file numbers: %s", dict(enumerate(file_names, start=1)))
    file_numbers = spark.createDataFrame(
        pa.table({"file_name": file_names, "file_no": range(1, len(file_names) + 1)})
    )
    raw_lines, metrics = ScratchFolder(spark).store_observed(
        _lines(spark, paths), has_open_quotes=bool_or("has_odd_quotes")
    )

    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce(F.sum("lines").over(preceding_splits), lit(0)) - col("first_place") + 1
    )
    split_offsets = materialize(
        raw_lines.groupBy("file_name", "split")
        .agg(F.min("place").alias("first_place"), count("*").alias("lines"))
        .select("file_name", "split", offset.alias("offset"))
        .join(file_numbers, "file_name", "right")
    )
    lines = skew_lookup_join(
        raw_lines, split_offsets, ["file_name", "split"], "inner"
    ).withColumn("line_no", expr("place + offset"))
    records = (
        _join_continued_lines(lines, separator) if metrics["has_open_quotes"] else lines
    )
    is_well_formed = (
        f"is_valid_utf8(line_text) AND {is_well_quoted('line_text', separator)}"
    )
    return records.selectExpr(
        "file_no",
        "file_name",
        "line_no",
        f"IF(line_no > 1 OR {is_well_formed}, line_text, NULL) AS line_text",
    ).union(
        split_offsets.filter("split IS NULL").selectExpr(
            "file_no", "file_name", "1L", "NULL"
        )
    )


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read physical lines as ``line_text`` and ``line_end``, with a sequential ``place`` within each file ``split``.

    Invalid UTF-8 is only sliced as bytes, so it stays invalid and causes its file to be rejected.
    """
    has_embedded_cr = (
        r"contains(substr(binary(value), 1, octet_length(value) - 1), binary('\r'))"
    )
    split_expr = rf"IF({has_embedded_cr} AND is_valid_utf8(value), split(value, '(?<=\r)(?!\\z)'), array(value))"
    return (
        spark.read.text(list(paths), lineSep="\n")
        .selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split",
            f"{split_expr} AS pieces",
        )
        .withColumn("last_piece_no", size("pieces") - 1)
        .selectExpr(
            "file_name",
            "split",
            "last_piece_no",
            "posexplode(pieces) AS (piece_no, piece)",
        )
        .selectExpr("*", r"int(endswith(piece, '\r')) AS returns")
        .selectExpr(
            "file_name",
            "split",
            "monotonically_increasing_id() AS place",
            "string(substr(binary(piece), 1, octet_length(piece) - returns)) AS line_text",
            r"repeat('\r', returns) || IF(piece_no = last_piece_no, '\n', '') AS line_end",
            """(octet_length(piece) - octet_length(replace(piece, '"'))) % 2 = 1 AS has_odd_quotes""",
        )
    )


def _join_continued_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Reassemble records whose quoted fields span multiple lines. Only those lines are shuffled.

    Each line is validated before the shuffle by temporarily balancing its quotes. If any is malformed, the
    record's lines stay separate and the file is rejected, so a stray quote cannot pull the rest of a large
    file into one task.
    """
    quote_boundaries = lines.filter("has_odd_quotes").select("file_no", "line_no")
    blocks_expr = f"explode(sequence(opens DIV {LINES_PER_BLOCK}, closes DIV {LINES_PER_BLOCK})) AS block"
    spans = materialize(
        with_running_totals(quote_boundaries, ["file_no"], ["line_no"], lit(0))
        .groupBy("file_no", expr("(row_no + 1) DIV 2"))
        .agg(F.min("line_no").alias("opens"), F.max("line_no").alias("closes"))
        .selectExpr("file_no", "opens", "closes", blocks_expr)
    )
    lines = lines.withColumn("block", expr(f"line_no DIV {LINES_PER_BLOCK}"))

    def join_to_spans(record_spans: DataFrame, how: str) -> DataFrame:
        return skew_lookup_join(
            lines,
            record_spans,
            ["file_no", "block"],
            how,
            expr("line_no BETWEEN opens AND closes"),
        )

    balanced_line = (
        """IF(line_no > opens, '"', '') || line_text || IF(line_no < closes, '"', '')"""
    )
    invalid_spans = (
        join_to_spans(spans, "inner")
        .filter(f"NOT {is_well_quoted(balanced_line, separator)}")
        .select("file_no", "opens")
    )
    valid_spans = materialize(
        spans.join(invalid_spans.distinct(), ["file_no", "opens"], "anti")
    )
    fragment = expr(
        "struct(line_no, line_text || IF(line_no < closes, line_end, '') AS text)"
    )
    multiline_groups = join_to_spans(valid_spans, "inner").groupBy(
        "file_no", "file_name", "opens"
    )
    single_line_records = join_to_spans(valid_spans, "anti").select(
        "file_no", "file_name", "line_no", "line_text"
    )
    return single_line_records.union(
        multiline_groups.agg(array_join(sort_array(collect_list(fragment)).text, ""))
    )
