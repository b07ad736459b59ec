"""Validity intervals and as-of joins for versioned tables.

The common row format is the *span*: key columns, a closed interval ``first_date`` to ``last_date``, and values.
A key has at most one version per start date, so its window partition size is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from bankmart.operators.joins import join_on, skew_lookup_join
from bankmart.periods import Period

# Daily time series are joined within date buckets. Dates outside this range are clamped to the first
# or last bucket, which limits the number of buckets for an interval with a far-future end date.
BUCKET_DAYS = 8
BUCKETED_RANGE = Period(date(1990, 1, 1), date(2069, 12, 31))

# Window frames.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def span_window_sql(keys: Sequence[str], *tie_breakers: str) -> str:
    """Return a SQL window spec partitioned by ``keys`` and ordered by ``first_date``, then ``tie_breakers``."""
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(['first_date', *tie_breakers])}"


def covers(date_col: str) -> Column:
    return F.expr(f"first_date <= {date_col} AND {date_col} <= last_date")


def to_spans(
    versions: DataFrame, start_expr: str, end_expr: str, *columns: str
) -> DataFrame:
    """Convert versions to spans, given SQL expressions for their bounds and columns.

    Versions with a null bound or an end before the start are never valid and are dropped.
    """
    spans = versions.selectExpr(
        *columns, f"{start_expr} AS first_date", f"{end_expr} AS last_date"
    )
    return spans.filter("first_date <= last_date")


def filter_overlapping(spans: DataFrame, period: Period | None) -> DataFrame:
    """Return the spans that overlap ``period``, or all spans if it is None."""
    if period is None:
        return spans
    return spans.filter(
        f"first_date <= DATE '{period.last}' AND last_date >= DATE '{period.first}'"
    )


def clip_spans(spans: DataFrame, period: Period) -> DataFrame:
    """Clip spans to ``period``, dropping those entirely outside it."""
    start_expr = f"greatest(first_date, DATE '{period.first}')"
    end_expr = f"least(last_date, DATE '{period.last}')"
    return filter_overlapping(spans, period).withColumns(
        {"first_date": F.expr(start_expr), "last_date": F.expr(end_expr)}
    )


def repartition_by_date_bucket(
    spans: DataFrame,
    period: Period,
    bucket_days: int,
    keys: Sequence[str] = (),
    num_hash_buckets: int = 1,
) -> DataFrame:
    """Split spans within ``period`` into buckets of ``bucket_days`` days, with one partition per bucket.

    Expanding the result to daily rows then produces few files per day without shuffling the daily rows.
    A date bucket too large for one task is hashed by ``keys`` into ``num_hash_buckets`` partitions, each sorted by key.
    """
    partitioned = _repartition_by_tile(
        _split_by_date_bucket(spans, period, bucket_days),
        "first_date",
        period,
        bucket_days,
        keys,
        num_hash_buckets,
    ).drop("_tile")
    return partitioned.sortWithinPartitions(*keys) if keys else partitioned


def max_rows_per_date_bucket(
    df: DataFrame, date_col: str, period: Period, bucket_days: int
) -> int:
    """Return the row count of the largest bucket when ``period`` is split into buckets of ``bucket_days`` days."""
    return (
        df.groupBy(F.expr(_date_bucket_sql(date_col, period, bucket_days)))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _date_bucket_sql(date_col: str, period: Period, bucket_days: int) -> str:
    return f"(datediff({date_col}, DATE '{period.first}') DIV {bucket_days})"


def _split_by_date_bucket(
    spans: DataFrame, period: Period, bucket_days: int
) -> DataFrame:
    """Split spans within ``period`` at bucket boundaries, every ``bucket_days`` days from the period's start."""
    first_bucket_start = (
        f"first_date - datediff(first_date, DATE '{period.first}') % {bucket_days}"
    )
    start_expr = "greatest(first_date, _cut)"
    end_expr = f"least(last_date, _cut + {bucket_days - 1})"
    return (
        spans.selectExpr(
            "*",
            f"explode(sequence({first_bucket_start}, last_date, INTERVAL {bucket_days} DAYS)) AS _cut",
        )
        .withColumns({"first_date": F.expr(start_expr), "last_date": F.expr(end_expr)})
        .drop("_cut")
    )


def _repartition_by_tile(
    df: DataFrame,
    date_col: str,
    period: Period,
    bucket_days: int,
    keys: Sequence[str],
    num_hash_buckets: int,
) -> DataFrame:
    """Repartition rows within ``period`` into one partition per ``_tile``, a (date bucket, hash bucket) pair."""
    hash_bucket = f"pmod(hash({', '.join(keys)}), {num_hash_buckets})" if keys else "0"
    with_tile_id = df.selectExpr(
        f"int({_date_bucket_sql(date_col, period, bucket_days)} * {num_hash_buckets} + {hash_bucket}) AS _tile",
        "*",
    )
    return with_tile_id.repartitionById(
        ceil(len(period.days()) / bucket_days) * num_hash_buckets, "_tile"
    )


def with_max_previous_end(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``earlier_end``, the latest end date of the key's earlier spans. A span overlaps them up to that date."""
    return spans.selectExpr(
        "*",
        f"max(last_date) OVER ({span_window_sql(keys)} {PRECEDING_ROWS_FRAME}) AS earlier_end",
    )


def latest_per_key(
    versions: DataFrame, keys: Sequence[str], start_col: str = "first_date"
) -> DataFrame:
    """Return the row with the latest ``start_col`` for each key."""
    value_cols = [name for name in versions.columns if name not in keys]
    return (
        versions.groupBy(*keys)
        .agg(max_by(struct(*value_cols), start_col).alias("latest"))
        .select(*keys, "latest.*")
    )


def snapshot_as_of(
    spans: DataFrame, keys: Sequence[str], as_of_date: date
) -> DataFrame:
    """Return each key's values on ``as_of_date``. If spans overlap, the latest start takes precedence."""
    return latest_per_key(
        filter_overlapping(spans, Period.of_day(as_of_date)), keys
    ).drop("first_date", "last_date")


def build_timeline(
    spans: DataFrame, keys: Sequence[str], *tie_breakers: str
) -> DataFrame:
    """Split overlapping spans into non-overlapping segments, so that joining on them cannot duplicate rows.

    On each day the latest start takes precedence, and a long span resumes when a shorter one nested in it ends.
    Among spans with equal starts, the last one ordered by ``tie_breakers`` and then end date is used.

    A span that ends no earlier than all preceding spans supersedes them permanently. It is grouped into a
    ``nest`` with the later spans it contains, up to the next such span. Each group is resolved independently,
    and most contain a single span.
    """
    window_spec = span_window_sql(keys, *tie_breakers, "last_date")
    value_cols_sql = ", ".join(
        name for name in spans.columns if name not in (*keys, "first_date", "last_date")
    )
    single_span_expr = "array(struct(nest[0].first_date AS first_date, nest_end AS last_date, nest[0].held AS held))"
    return (
        spans.selectExpr(
            *keys,
            f"struct(row_number() OVER ({window_spec}) AS place, first_date, last_date, struct({value_cols_sql}) AS held) AS span",
            f"coalesce(lead(first_date - 1) OVER ({window_spec}), max(last_date) OVER ({window_spec} {CUMULATIVE_FRAME})) AS until",
            f"max(struct(last_date, first_date)) OVER ({window_spec} {CUMULATIVE_FRAME}) AS outermost",
        )
        .groupBy(*keys, "outermost")
        .agg(
            F.expr("sort_array(collect_list(span)) AS nest"),
            F.expr("least(max(until), outermost.last_date) AS nest_end"),
        )
        .selectExpr(
            *keys,
            f"inline(IF(size(nest) = 1, {single_span_expr}, {_resolve_overlaps_sql()}))",
        )
        .filter("first_date <= last_date")
        .selectExpr(*keys, "first_date", "last_date", "held.*")
    )


def build_timeline_for_period(
    spans: DataFrame, keys: Sequence[str], period: Period | None
) -> DataFrame:
    """Build a timeline that is valid only within ``period``. A single-day period needs just an aggregation."""
    spans = filter_overlapping(spans, period)
    if period and period.first == period.last:
        return latest_per_key(spans, keys)
    return filter_overlapping(build_timeline(spans, keys), period)


def _resolve_overlaps_sql() -> str:
    """Return SQL that splits the sorted ``nest`` array into non-overlapping segments up to ``nest_end``, in O(n log n).

    The effective span can change only on a start date or the day after an end date. For each such date, one
    binary search finds the last span that has started, and a second searches backwards for the nearest one
    still active. The second uses ``reach``, a sparse table: for each power of two, the maximum end date
    over that many spans up to each index.
    """
    last_started_index = "aggregate(steps, 0, (at, step) -> IF(get(nest, at + step).first_date <= day, at + step, at))"
    next_level_ends = "transform(levels[0].ends, (latest, at) -> greatest(latest, get(levels[0].ends, at - step)))"
    bindings = {
        "steps": "transform(sequence(length(bin(size(nest))) - 1, 0), power -> shiftleft(1, power))",
        "reach": f"""aggregate(reverse(steps), array(named_struct('step', 1, 'ends', nest.last_date)),
            (levels, step) -> array_prepend(levels, named_struct('step', 2 * step, 'ends', {next_level_ends})))""",
        "days": """array_union(filter(nest.first_date, day -> day <= nest_end),
            transform(filter(nest.last_date, day -> day < nest_end), day -> day + 1))""",
        "turns": f"""transform(sort_array(days), day -> named_struct('day', day, 'winner',
            aggregate(reach, {last_started_index}, (at, level) -> IF(level.ends[at] < day, at - level.step, at))))""",
        "changes": "filter(turns, (turn, at) -> turn.winner IS DISTINCT FROM get(turns, at - 1).winner)",
    }
    segments_expr = """transform(changes, (turn, at) -> named_struct('first_date', turn.day,
        'last_date', coalesce(get(changes, at + 1).day - 1, nest_end), 'held', nest[turn.winner].held))"""
    # Emulate a let binding with a lambda over a single-element array, so each expression is evaluated once.
    for name, expr in reversed(bindings.items()):
        segments_expr = f"transform(array({expr}), {name} -> {segments_expr})[0]"
    return segments_expr


def merge_spans(spans: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Merge each key's overlapping and adjacent spans into maximal intervals, aggregating ``measures`` over each.

    Start dates must be unique within a key.
    """
    run_start_expr = "IF(datediff(first_date, earlier_end) <= 1, NULL, first_date)"
    return (
        with_max_previous_end(spans, keys)
        .selectExpr(
            "*",
            f"max({run_start_expr}) OVER ({span_window_sql(keys)} {CUMULATIVE_FRAME}) AS run",
        )
        .groupBy(*keys, "run")
        .agg(F.max("last_date").alias("last_date"), *measures)
        .withColumnRenamed("run", "first_date")
    )


def diff_spans(old_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return intervals on only one side: whole spans if added, removed or changed, or the tail if only the end moved."""
    combined = old_spans.withColumn("is_new", lit(False)).unionByName(
        new_spans.withColumn("is_new", lit(True))
    )
    end_dates_sql = ", ".join(
        f"max(IF({condition}, last_date, first_date - 1))"
        for condition in ("is_new", "NOT is_new")
    )
    return (
        combined.groupBy(old_spans.drop("last_date").columns)
        .agg(
            F.expr(f"least({end_dates_sql}) AS shared_end"),
            F.expr(f"greatest({end_dates_sql}) AS last_date"),
        )
        .filter("shared_end < last_date")
        .withColumn("first_date", F.expr("shared_end + 1"))
        .select(old_spans.columns)
    )


def join_as_of(
    facts: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each fact to the timeline segment that is valid on its ``date_col``.

    Intended for facts with at most a few rows per key and day; use ``lookup_as_of`` for skewed data.
    """
    return join_on(facts, timeline, keys, how, covers(date_col)).drop(
        "first_date", "last_date"
    )


def join_as_of_by_date_bucket(
    facts: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    date_col: str,
    period: Period,
    bucket_days: int,
    num_hash_buckets: int,
) -> DataFrame:
    """Apply ``join_as_of`` to facts within ``period``, partitioning the result like ``repartition_by_date_bucket``.

    Timeline segments are split across every date bucket they overlap, so one shuffle of the facts serves
    both the join and a date-partitioned write.
    """
    facts = _repartition_by_tile(
        facts, date_col, period, bucket_days, keys, num_hash_buckets
    )
    timeline = _repartition_by_tile(
        _split_by_date_bucket(clip_spans(timeline, period), period, bucket_days),
        "first_date",
        period,
        bucket_days,
        keys,
        num_hash_buckets,
    )
    return join_as_of(facts, timeline.hint("merge"), [*keys, "_tile"], date_col).drop(
        "_tile"
    )


def lookup_as_of(
    facts: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform an as-of join like ``join_as_of``, using ``skew_lookup_join`` to handle hot keys."""
    return skew_lookup_join(
        facts, timeline, keys, how, covers(date_col), key_source
    ).drop("first_date", "last_date")


def lookup_time_series(
    facts: DataFrame, timeline: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Apply ``lookup_as_of`` to a timeline with few keys and long histories, such as daily rates.

    Each fact is compared only with the segments in its date bucket instead of its key's full history.
    """

    def bucket_sql(column: str) -> str:
        clamped = f"least(greatest({column}, DATE '{BUCKETED_RANGE.first}'), DATE '{BUCKETED_RANGE.last}')"
        return f"unix_date({clamped}) DIV {BUCKET_DAYS}"

    timeline = timeline.selectExpr(
        "*",
        f"explode(sequence({bucket_sql('first_date')}, {bucket_sql('last_date')})) AS _bucket",
    )
    facts = facts.selectExpr("*", f"{bucket_sql(date_col)} AS _bucket")
    return lookup_as_of(facts, timeline, [*keys, "_bucket"], date_col).drop("_bucket")
