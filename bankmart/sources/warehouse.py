"""Parquet warehouse with tables at ``<root>/<layer>/<table>`` and fault-tolerant write operations.

Assumes a single writer per table. All writes except ``append`` are safe to retry after a failure.
"""

from __future__ import annotations

import logging
import secrets
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from datetime import UTC, date, datetime
from functools import cached_property, partial
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankmart.errors import BankmartError, ConstraintError, MissingInputError
from bankmart.functions.dates import build_date_filter
from bankmart.session import run_concurrently
from bankmart.sources import files
from bankmart.sources.scratch import ScratchFolder, write_observed
from bankmart.tables import ALL_TABLES, Table

log = logging.getLogger(__name__)

# Spark's partitionOverwriteMode values: overwrite the whole table, or only the partitions present in the new data.
WHOLE_TABLE = "static"
TOUCHED_PARTITIONS = "dynamic"
BUCKET_COLUMN = "bucket"

_creation_lock = threading.Lock()


class Dump:
    """A read-only export from another system, with one ``<table>.parquet`` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))


class Findings(NamedTuple):
    """Rows saved by a job for manual review."""

    rows: DataFrame
    size: int
    path: str
    measures: Mapping[str, object]


class TableSlice(NamedTuple):
    """A subset of a table's partition directories and all the rows they contain."""

    table: Table
    folders: set[str]
    rows: DataFrame


class _WriteResult(NamedTuple):
    rows: int
    partitions: set[str]


def _folder(partition_cols: Iterable[str], values: Iterable[object]) -> str:
    return "/".join(f"{name}={value}" for name, value in zip(partition_cols, values))


class Warehouse:
    """Reads and writes declared tables.

    If ``base`` is set, reads fall back to it for tables not yet written to this warehouse. This lets a job
    run against exported or production data without modifying it or copying tables that it only reads.
    ``base_tables`` restricts the fallback to the given tables; the others start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Dump | Warehouse | None = None,
        base_tables: Iterable[Table] = ALL_TABLES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._base_names = {table.name for table in base_tables} if base else set()

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    @cached_property
    def buckets(self) -> int:
        return int(files.read_text(self.spark, f"{self.root}/buckets") or 1)

    def use_buckets(self, num_buckets: int) -> None:
        """Set the hash bucket count for tables updated by streams, so a micro-batch accesses only affected buckets.

        The count is persisted in the warehouse and can be changed only while the warehouse is empty.
        """
        if num_buckets != self.buckets:
            if num_buckets < 1 or files.has_glob_match(
                self.spark, f"{self.root}/*/*.schema"
            ):
                raise BankmartError(
                    f"{self.root} keeps its {self.buckets} buckets; a new warehouse takes 1 or more"
                )
            files.write_text(self.spark, f"{self.root}/buckets", str(num_buckets))
            self.buckets = num_buckets

    def levels(self, table: Table) -> tuple[str, ...]:
        """Return the table's partition columns, followed by the bucket column if it has multiple buckets."""
        return (
            (*table.partition_by, BUCKET_COLUMN)
            if table.bucket_by and self.buckets > 1
            else table.partition_by
        )

    def exists(self, table: Table) -> bool:
        """Check for the table's schema file, which is created when its first write completes."""
        return files.exists(self.spark, self._schema_note(table))

    def stored_schema(self, table: Table) -> StructType:
        return StructType.fromDDL(files.read_text(self.spark, self._schema_note(table)))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """The table's rows; none if it does not exist yet.

        ``days`` picks values of the first partition column, without even listing the other days' files.
        """
        if pending := self._pending(table):
            rows = self._as_if_published(table, *pending)
        elif self.exists(table):
            rows = self._scan(table, days)
        else:
            rows = (
                self.base.read(table)
                if self._is_in_base(table)
                else self._no_rows(table)
            )
        return (
            rows
            if days is None
            else rows.where(build_date_filter(table.partition_by[0], days))
        )

    def around(
        self, table: Table, batch_df: DataFrame, since: date | None = None
    ) -> TableSlice:
        """Read the partitions and buckets that match ``batch_df``, without listing files in the others.

        Partition columns missing from ``batch_df`` match any value; ``since`` is a lower bound on the first
        partition column. A table that exists only in the base or has a pending overwrite is read in full.
        """
        partition_cols = self.levels(table)
        if not partition_cols or not self.exists(table) or self._pending(table):
            return TableSlice(table, self._all_folders(table), self.read(table))
        batch_df = self._with_bucket(table, batch_df)
        affected = batch_df.select(
            [c if c in batch_df.columns else lit("*") for c in partition_cols]
        ).distinct()
        folders = self._stored_folders(
            table, (_folder(partition_cols, values) for values in affected.collect())
        )
        if since:
            folders = {
                folder
                for folder in folders
                if folder >= _folder(partition_cols, [since])
            }
        return TableSlice(table, folders, self._scan_folders(table, sorted(folders)))

    def create(self, table: Table, rows: DataFrame | None = None) -> bool:
        """Create the table if it does not exist, optionally from ``rows``. Return whether it was created."""
        self._finish_interrupted_write(table)
        if not self.exists(table):
            self._write(table, self.read(table) if rows is None else rows, WHOLE_TABLE)
            return True
        if self.stored_schema(table) != table.schema:
            raise ConstraintError(
                f"{table} is stored with other columns than it is declared with"
            )
        return False

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows and return the number written."""
        self._take_over_base(table)
        return self._write(table, rows).rows

    def append_few(self, table: Table, rows: Iterable[Mapping[str, object]]) -> None:
        """Append a few rows to an unpartitioned table as a single file, without running a Spark job.

        Safe for concurrent writers, unlike Spark appends, which share a temporary directory per output path.
        """
        with _creation_lock:
            self.create(table)
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), buffer
        )
        file_name = f"part-{uuid.uuid4().hex}.parquet"
        files.write_bytes(
            self.spark,
            f"{self.path(table)}/{file_name}",
            buffer.getvalue().to_pybytes(),
        )

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the whole table and return its new row count. ``rows`` may be derived from the table itself.

        The new rows are fully staged before existing data is modified, so an interruption cannot lose data.
        """
        return self._stage_and_publish(table, rows, WHOLE_TABLE)

    def rewrite_partitions(self, table: Table, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows``, staging the data first as ``replace`` does."""
        self._take_over_base(table)
        return self._stage_and_publish(table, rows, TOUCHED_PARTITIONS)

    def replace_slices(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[tuple] = (),
        grouped: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``rows`` and truncate any of ``partitions`` that receive no rows.

        Skips staging, so use it for rows that can be recomputed from other tables. Spark commits the new
        partitions only if the write succeeds; a failed run leaves the old ones intact. Set ``grouped`` to
        avoid a shuffle when each task already holds rows for only a few partitions.
        """
        self._take_over_base(table)
        folders = {_folder(table.partition_by, values) for values in partitions}
        is_bucketed = BUCKET_COLUMN in self.levels(table)
        result = self._write(
            table,
            rows,
            TOUCHED_PARTITIONS,
            is_bucketed or not grouped and len(folders) != 1,
        )
        if is_bucketed:
            folders = {
                f"{folder}/*"
                for folder in folders
                | {leaf.rpartition("/")[0] for leaf in result.partitions}
            }
        return self._empty_others(
            table, self._stored_folders(table, folders - result.partitions), result
        )

    def replace_region(self, target: TableSlice, rows: DataFrame) -> int:
        """Overwrite a slice from ``around``. Like ``replace_slices``, but preserves the partitions' other buckets."""
        self._take_over_base(target.table)
        return self._empty_others(
            target.table,
            target.folders,
            self._write(target.table, rows, TOUCHED_PARTITIONS),
        )

    def refill(self, table: Table, rows: DataFrame) -> int:
        """Run a full refresh without staging, like ``replace_slices``, so a large table is written only once."""
        self._finish_interrupted_write(table)
        return self._empty_others(
            table,
            self._all_folders(table),
            self._write(table, rows, TOUCHED_PARTITIONS),
        )

    def note(
        self, subject: str, rows: DataFrame, /, **metric_exprs: Column
    ) -> Findings:
        """Save rows for auditing under ``<root>/findings/<subject>``, observing ``metric_exprs`` during the write."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/findings/{subject}/run={run_id}"
        saved_rows, metrics = write_observed(
            rows, path, size=count("*"), **metric_exprs
        )
        return Findings(saved_rows, metrics.pop("size"), path, metrics)

    def report(self, subject: str, rows: DataFrame) -> Findings:
        """Save rows with ``note`` and, if there are any, log a warning with their count and path."""
        findings = self.note(subject, rows)
        if findings.size:
            log.warning(
                "%s: %d rows, saved in %s", subject, findings.size, findings.path
            )
        return findings

    def findings(self, subject: str) -> DataFrame:
        """Read all findings saved for ``subject``, with a ``run`` column that sorts chronologically."""
        folder = f"{self.root}/findings/{subject}"
        if not files.has_glob_match(self.spark, f"{folder}/run=*"):
            raise MissingInputError(f"no job has saved findings in {folder}")
        return self.spark.read.parquet(folder)

    def _scan(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        if days is None:
            return self._scan_folders(table, [""])
        partition_glob = f"{table.partition_by[0]}={{{','.join(map(str, days))}}}"
        has_partitions = files.has_glob_match(
            self.spark, f"{self.path(table)}/{partition_glob}"
        )
        return self._scan_folders(table, [partition_glob] if has_partitions else [])

    def _scan_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self._no_rows(table)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.path(table)
        )
        return reader.parquet(
            *(f"{self.path(table)}/{folder}" for folder in folders)
        ).to(table.schema)

    def _with_bucket(self, table: Table, rows: DataFrame) -> DataFrame:
        if BUCKET_COLUMN not in self.levels(table):
            return rows
        bucket_keys = (
            col(name).cast(table.schema[name].dataType) for name in table.bucket_by
        )
        return rows.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(*bucket_keys), lit(self.buckets))
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        overwrite_mode: str | None = None,
        rebalance: bool = True,
    ) -> _WriteResult:
        if is_new := not self.exists(table):
            self._claim_folder(table)
            overwrite_mode = WHOLE_TABLE
        rows = self._with_bucket(table, rows.to(table.schema))
        partition_cols = self.levels(table)
        metric_exprs = [expr("count(*) AS rows")]
        if partition_cols:
            # Rebalance to avoid small files while still letting AQE split skewed partitions across tasks.
            rows = rows.hint("rebalance", *partition_cols) if rebalance else rows
            names = ", ".join(partition_cols)
            ddl = ", ".join(f"{name} STRING" for name in partition_cols)
            metric_exprs.append(
                expr(
                    f"CAST(collect_set(struct({names})) AS ARRAY<STRUCT<{ddl}>>) AS partitions"
                )
            )
        observation = Observation()
        writer = (
            rows.observe(observation, *metric_exprs)
            .write.option("compression", "zstd")
            .partitionBy(*partition_cols)
        )
        if overwrite_mode:
            writer = writer.option("partitionOverwriteMode", overwrite_mode)
        else:
            # With the default attempt ID, Hadoop would also commit files left behind by a killed append.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
        writer.parquet(
            self.path(table), mode="overwrite" if overwrite_mode else "append"
        )
        if is_new:
            files.write_text(self.spark, self._schema_note(table), table.schema.toDDL())
        metrics = observation.get
        return _WriteResult(
            metrics["rows"],
            {_folder(partition_cols, row) for row in metrics.get("partitions", ())},
        )

    def _claim_folder(self, table: Table) -> None:
        """Mark the directory as owned, so a first write can overwrite a failed attempt but never unrelated files."""
        if files.exists(self.spark, self._pending_note(table)):
            return
        if files.has_glob_match(self.spark, f"{self.path(table)}/*"):
            raise BankmartError(
                f"{self.path(table)} holds files that this warehouse has not written"
            )
        files.write_text(self.spark, self._pending_note(table), "")

    def _empty_others(
        self, table: Table, target_folders: set[str], result: _WriteResult
    ) -> int:
        """Truncate the ``target_folders`` that received no new rows and return the number of rows written."""
        stale_folders = target_folders - result.partitions
        run_concurrently(
            self.spark,
            *(
                partial(self._empty_partition, table, folder)
                for folder in stale_folders
            ),
        )
        return result.rows

    def _all_folders(self, table: Table) -> set[str]:
        return self._stored_folders(
            table, [_folder(cols, repeat("*"))] if (cols := self.levels(table)) else []
        )

    def _stored_folders(self, table: Table, patterns: Iterable[str]) -> set[str]:
        paths = (
            path
            for pattern in patterns
            for path in files.matching(self.spark, f"{self.path(table)}/{pattern}")
        )
        return {"/".join(path.split("/")[-len(self.levels(table)) :]) for path in paths}

    def _stage_and_publish(
        self, table: Table, rows: DataFrame, overwrite_mode: str
    ) -> int:
        """Stage all rows, then overwrite the table. A marker file holds the staging path until that completes."""
        self._finish_interrupted_write(table)
        if not self.exists(table):
            return self._write(table, rows, WHOLE_TABLE).rows
        staging_dir = ScratchFolder(
            self.spark, parent=f"{self.root}/staging", durable=True
        )
        staging_path = f"{staging_dir.path}/{table.name}"
        try:
            rows.to(table.schema).write.parquet(staging_path)
        except BaseException:
            staging_dir.remove()
            raise
        files.write_text(
            self.spark, self._pending_note(table), f"{overwrite_mode} {staging_path}"
        )
        row_count = self._publish(table, overwrite_mode, staging_path)
        staging_dir.remove()
        return row_count

    def _publish(self, table: Table, overwrite_mode: str, staging_path: str) -> int:
        result = self._write(
            table,
            self.spark.read.schema(table.schema).parquet(staging_path),
            overwrite_mode,
        )
        files.write_text(self.spark, self._pending_note(table), "")
        return result.rows

    def _pending(self, table: Table) -> list[str]:
        """Return the overwrite mode and staging path of an in-progress or interrupted write, or an empty list."""
        return files.read_text(self.spark, self._pending_note(table)).split(maxsplit=1)

    def _as_if_published(
        self, table: Table, overwrite_mode: str, staging_path: str
    ) -> DataFrame:
        rows = self.spark.read.schema(table.schema).parquet(staging_path)
        if overwrite_mode == WHOLE_TABLE:
            return rows
        partition_key = concat_ws("/", *self.levels(table))
        staged_keys = [
            row[0]
            for row in self._with_bucket(table, rows)
            .select(partition_key)
            .distinct()
            .collect()
        ]
        existing_rows = self._with_bucket(table, self._scan(table))
        return rows.unionByName(
            existing_rows.where(~partition_key.isin(staged_keys)).drop(BUCKET_COLUMN)
        )

    def _finish_interrupted_write(self, table: Table) -> None:
        if pending := self._pending(table):
            self._publish(table, *pending)
            log.warning(
                "finished an interrupted write of %s; its staged copy %s can go",
                table,
                pending[1],
            )

    def _take_over_base(self, table: Table) -> None:
        self._finish_interrupted_write(table)
        if not self.exists(table) and self._is_in_base(table):
            self.create(table)

    def _empty_partition(self, table: Table, folder: str) -> None:
        self._no_rows(table).drop(*table.partition_by).write.parquet(
            f"{self.path(table)}/{folder}", mode="overwrite"
        )

    def _no_rows(self, table: Table) -> DataFrame:
        return (
            self.spark.range(0)
            .selectExpr(*(f"NULL AS {name}" for name in table.columns))
            .to(table.schema)
        )

    def _is_in_base(self, table: Table) -> bool:
        return table.name in self._base_names and self.base.exists(table)

    def _schema_note(self, table: Table) -> str:
        return f"{self.path(table)}.schema"

    def _pending_note(self, table: Table) -> str:
        return f"{self.path(table)}.pending"


def open_tables(spark: SparkSession, folder: str) -> Dump | Warehouse:
    """Open ``folder`` as a ``Warehouse`` if it contains schema files, otherwise as a ``Dump``."""
    return (
        Warehouse(spark, folder)
        if files.has_glob_match(spark, f"{folder}/*/*.schema")
        else Dump(spark, folder)
    )
