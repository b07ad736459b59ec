"""Audit log analysis: run durations, and which days are completed or stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    lead,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from bankmart.functions.dates import build_date_filter, seconds_between
from bankmart.functions.money import multiply_by_count
from bankmart.operators.duplicates import count_rows_by_side, symmetric_difference
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.sizes import materialize_for_size_estimate
from bankmart.plans.postings import get_booking_days, explode_legs
from bankmart.sources import audit
from bankmart.sources.scratch import materialize
from bankmart.tables import POSTING_EXTRACT


def completed_days(log: DataFrame, procedure: audit.Procedure) -> DataFrame:
    """Return each ``day`` a daily job has completed for, with the latest completion time as ``last_run_at``."""
    completed_runs = log.filter(
        (col("event") == audit.CALL)
        & (col("object_name") == procedure.name)
        & (col("status") == audit.COMPLETED)
    )
    day = regexp_extract(
        "value", rf"\A{audit.TARGET_DATE}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\z", 1
    ).try_cast("date")
    return (
        completed_runs.groupBy(day.alias("day"))
        .agg(F.max("datetime").alias("last_run_at"))
        .filter("day IS NOT NULL")
    )


def compute_run_durations(log: DataFrame) -> DataFrame:
    """Compute run durations by pairing each start record with the job's next record, if that is a completion.

    The log can be heavily skewed towards one job, so the window is partitioned by job and hour. To handle
    partition boundaries, each hour's first record is copied into the job's previous hour, where it sorts last.
    """
    job_keys = ["event", "object_name", "schema_name"]
    hour = struct(col("datetime").cast("date"), F.hour("datetime")).alias("hour")
    records = log.select(
        *job_keys, hour, struct("datetime", "id", "status", "value").alias("record")
    )
    boundary_records = (
        records.groupBy(*job_keys, "hour")
        .agg(F.min("record").alias("record"))
        .withColumn(
            "hour", lag("hour").over(Window.partitionBy(*job_keys).orderBy("hour"))
        )
        .filter("hour IS NOT NULL")
    )
    next_record = lead("record").over(
        Window.partitionBy(*job_keys, "hour").orderBy("record.datetime", "record.id")
    )
    return (
        records.withColumn("is_lent", lit(False))
        .unionByName(boundary_records.withColumn("is_lent", lit(True)))
        .withColumn("finish", when(next_record.status == audit.COMPLETED, next_record))
        .filter(~col("is_lent") & (col("record.status") == audit.STARTED))
        .select(
            "record.id",
            "event",
            "object_name",
            col("record.datetime").alias("started_at"),
            col("finish.datetime").alias("finished_at"),
            seconds_between(col("record.datetime"), col("finish.datetime"))
            .cast("long")
            .alias("seconds"),
            col("finish.value").alias("result"),
        )
    )


def find_stale_days(
    postings: DataFrame, log: DataFrame, reloads: DataFrame
) -> DataFrame:
    """Return the days with no completed turnover run, or with postings received or reloaded since the last one.

    Postings added or removed by a reload count as missed, with the reload time as their received time.
    """
    last_runs = materialize_for_size_estimate(
        completed_days(log, audit.FILL_TURNOVER).withColumnRenamed("day", "oper_date")
    )
    missed = skew_lookup_join(postings, last_runs, ["oper_date"]).filter(
        "last_run_at IS NULL OR received_at > last_run_at"
    )
    missed_by_day = (
        explode_legs(missed, "last_run_at", "received_at")
        .groupBy("oper_date", "last_run_at")
        .agg(
            expr("count_if(side = 'debet')"),
            count_distinct("account_rk"),
            F.max("received_at"),
        )
    )
    return (
        reloads.join(last_runs, "oper_date")
        .filter("reloaded_at > last_run_at")
        .selectExpr(
            "oper_date",
            "last_run_at",
            "added_rows + removed_rows AS rows",
            "changed_accounts",
            "reloaded_at",
        )
        .union(missed_by_day)
        .groupBy("oper_date", "last_run_at")
        .agg(
            F.sum("rows").alias("missed_postings"),
            F.max("changed_accounts").alias("missed_accounts"),
            F.max("reloaded_at").alias("last_received_at"),
        )
    )


def diff_postings_by_day(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return row counts and the number of accounts with changed sums for each booking day that differs.

    Days are first compared by count and checksum, so the postings of unchanged days are never shuffled.
    """
    amount_columns = ("credit_amount", "debet_amount")
    old, new = (postings.select(POSTING_EXTRACT.columns) for postings in (old, new))
    checksum = F.sum(
        xxhash64(*POSTING_EXTRACT.columns, *map(isnull, amount_columns)).cast(
            "decimal(20)"
        )
    )
    daily_checksums = (
        postings.groupBy("oper_date").agg(count("*"), checksum.alias("checksum"))
        for postings in (old, new)
    )
    is_changed_day = build_date_filter(
        "oper_date", get_booking_days(symmetric_difference(*daily_checksums))
    )
    counts = materialize(
        count_rows_by_side(
            old=old.filter(is_changed_day), new=new.filter(is_changed_day)
        )
    )
    counts = counts.withColumn("gain", expr("new_rows - old_rows"))
    changed_account_counts = (
        explode_legs(counts.filter("gain <> 0"), "gain")
        .groupBy("oper_date", "account_rk", "side")
        .agg(F.sum(multiply_by_count("amount", "gain")).alias("change"))
        .filter("change <> 0")
        .groupBy("oper_date")
        .agg(count_distinct("account_rk").alias("changed_accounts"))
    )
    daily_row_counts = counts.groupBy("oper_date").agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        expr("sum(greatest(gain, 0)) AS added_rows"),
        expr("sum(greatest(-gain, 0)) AS removed_rows"),
    )
    return daily_row_counts.join(changed_account_counts, "oper_date", "left").fillna(0)
