"""Strict-mode writes, which reject a day or period with conflicting versions instead of resolving the conflict."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if

from bankmart.sources import audit
from bankmart.sources.scratch import ScratchFolder
from bankmart.sources.warehouse import Warehouse


def overwrite_conflict_free_partitions(
    warehouse: Warehouse,
    procedure: audit.Procedure,
    df: DataFrame,
    partition_labels: Mapping[tuple[date, ...], str],
) -> DataFrame:
    """Overwrite each mart partition in which no row has ``clash`` set, leaving the others unchanged.

    ``partition_labels`` maps each target partition's values to its audit log label. Conflicting keys are
    saved under ``findings/clashing_keys/<table>``. Returns the ``keys``, ``clashing_keys`` and
    ``rows_stored`` counts for each partition after the write.
    """
    spark, table = warehouse.spark, procedure.target
    partition_cols = list(table.partition_by)

    def create_partitions_df(partitions: list[tuple[date, ...]]) -> DataFrame:
        columns = {
            name: pa.array([row[i] for row in partitions], pa.date32())
            for i, name in enumerate(partition_cols)
        }
        return spark.createDataFrame(pa.table(columns))

    with ScratchFolder(spark) as scratch:
        df = scratch.store(df)
        conflicts = warehouse.report(
            f"clashing_keys/{table.name}", df.filter("clash").select(*table.key)
        )
        rejected_partitions = {
            tuple(row)
            for row in conflicts.rows.select(partition_cols).distinct().collect()
        }
        valid_partitions = [
            values for values in partition_labels if values not in rejected_partitions
        ]
        with audit.audited_run(
            warehouse,
            procedure,
            [partition_labels[values] for values in valid_partitions],
        ):
            warehouse.replace_slices(
                table,
                df.join(
                    broadcast(create_partitions_df(valid_partitions)),
                    partition_cols,
                    "semi",
                ),
                valid_partitions,
            )
        key_counts_df = df.groupBy(partition_cols).agg(
            count("*").alias("keys"), count_if("clash").alias("clashing_keys")
        )
        stored_counts_df = (
            warehouse.read(table)
            .groupBy(partition_cols)
            .agg(count("*").alias("rows_stored"))
        )
        summary_df = (
            create_partitions_df(list(partition_labels))
            .join(key_counts_df, partition_cols, "left")
            .join(stored_counts_df, partition_cols, "left")
        )
        return warehouse.note(f"strict_runs/{table.name}", summary_df.fillna(0)).rows
