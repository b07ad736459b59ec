"""Export a report as a single sorted CSV file for consumers outside the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from bankmart.functions import csv
from bankmart.operators.merge import union_all
from bankmart.sources import files
from bankmart.sources.scratch import ScratchFolder


def write_csv_file(
    df: DataFrame, order_by: Sequence[Column], path: str, separator: str
) -> None:
    """Write ``df`` to ``path`` as UTF-8 CSV with a header, replacing any existing file only once complete.

    A single file requires a single write task, so this is intended for aggregated reports; rows are
    still computed and formatted in parallel. Loading the file returns the original rows.
    """
    spark = df.sparkSession
    formatted_cols = [
        expr(csv.format_value(field.name, field.dataType, separator))
        for field in df.schema
    ]
    body = df.withColumns(
        {"_is_body": lit(True), "_line": concat_ws(separator, *formatted_cols)}
    )
    header = spark.range(0, 1, 1, 1).select(
        lit(False).alias("_is_body"), lit(separator.join(df.columns)).alias("_line")
    )
    lines = (
        union_all([body, header])
        .repartition(1)
        .sortWithinPartitions("_is_body", *order_by)
        .select("_line")
    )
    with ScratchFolder(spark, parent=path.rsplit("/", 1)[0]) as staging:
        lines.write.options(compression="none", maxRecordsPerFile=0).text(
            f"{staging.path}/csv", lineSep="\n"
        )
        (part_file,) = files.matching(spark, f"{staging.path}/csv/part-*")
        files.publish(spark, part_file, path)
