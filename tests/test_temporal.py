from __future__ import annotations

import random
import time
from datetime import date

from pyspark.sql.functions import spark_partition_id

from bankmart.operators import temporal
from bankmart.periods import ONE_DAY, Period
from bankmart.session import settings_for
from tests.helpers import to_multiset, make_df, jan

INTERVALS_SCHEMA = "id int, first_date date, last_date date, value int"


def generate_random_intervals() -> list[tuple]:
    rng = random.Random(5)
    return [
        (key, jan(start), jan(min(start + rng.choice([0, 1, 3, 8, 30]), 31)), start)
        for key in range(300)
        for start in sorted(rng.sample(range(1, 32), rng.randint(1, 12)))
    ]


def test_timeline_assigns_each_day_once_to_latest_starting_interval(spark):
    intervals = generate_random_intervals()
    expected = {
        (key, day): value
        for key, first, last, value in intervals
        for day in Period(first, last).days()
    }
    segments = temporal.build_timeline(
        make_df(spark, INTERVALS_SCHEMA, intervals), ["id"]
    ).collect()
    daily_values = [
        ((key, day), value)
        for key, first, last, value in segments
        for day in Period(first, last).days()
    ]
    assert to_multiset(daily_values) == to_multiset(expected.items())


def test_timeline_resolves_thousands_of_nested_intervals(spark):
    start_dates = [date(1700, 1, 1) + 4 * n * ONE_DAY for n in range(25_000)]
    long_intervals = [(1, start, date(9000, 1, 1), 0) for start in start_dates]
    one_day_intervals = [
        (1, start + ONE_DAY, start + ONE_DAY, 1) for start in start_dates
    ]
    timeline_df = temporal.build_timeline(
        make_df(spark, INTERVALS_SCHEMA, long_intervals + one_day_intervals), ["id"]
    ).filter("year(last_date) < 9000")
    lengths_df = timeline_df.selectExpr("value", "datediff(last_date, first_date) + 1")
    assert to_multiset(lengths_df) == {(0, 1): 25_000, (1, 1): 25_000, (0, 2): 24_999}


def test_timeline_scales_roughly_linearly_with_nested_intervals(spark):
    def measure_runtime(num_versions: int) -> float:
        first, last = date(1900, 1, 1), date(2400, 1, 1)
        intervals_df = make_df(
            spark,
            INTERVALS_SCHEMA,
            [
                (1, first + n * ONE_DAY, last - n * ONE_DAY, n)
                for n in range(num_versions)
            ],
        )
        start = time.perf_counter()
        assert (
            temporal.build_timeline(intervals_df, ["id"]).count()
            == 2 * num_versions - 1
        )
        return time.perf_counter() - start

    measure_runtime(10)
    assert measure_runtime(32_000) < 20 * measure_runtime(4_000)


def test_intervals_with_same_start_resume_in_tiebreak_order_when_sorts_spill(
    spark, forced_spills
):
    rng = random.Random(6)
    intervals = {
        (key, jan(start), jan(start + rng.randrange(20)), rng.randrange(3))
        for key in range(400)
        for start in rng.choices([1, 5, 9], k=12)
    }
    by_precedence = sorted(intervals, key=lambda interval: (interval[1], interval[3]))
    expected = {
        (key, day): value
        for key, first, last, value in by_precedence
        for day in Period(first, last).days()
    }
    segments = temporal.build_timeline(
        make_df(spark, INTERVALS_SCHEMA, intervals), ["id"], "value"
    ).collect()
    daily_values = [
        ((key, day), value)
        for key, first, last, value in segments
        for day in Period(first, last).days()
    ]
    assert to_multiset(daily_values) == to_multiset(expected.items())


def test_merge_spans_returns_maximal_contiguous_intervals(spark):
    intervals = generate_random_intervals()
    covered_days = {
        (key, day)
        for key, first, last, _ in intervals
        for day in Period(first, last).days()
    }
    merged = temporal.merge_spans(
        make_df(spark, INTERVALS_SCHEMA, intervals), ["id"]
    ).collect()
    assert to_multiset(
        (key, day) for key, first, last in merged for day in Period(first, last).days()
    ) == to_multiset(covered_days)
    assert not any(
        {(key, first - ONE_DAY), (key, last + ONE_DAY)} & covered_days
        for key, first, last in merged
    )


def test_time_series_lookup_handles_extreme_boundary_dates(spark):
    timeline_df = make_df(
        spark,
        INTERVALS_SCHEMA,
        [(1, date(1900, 1, 1), jan(8), 1), (1, jan(10), date(9000, 1, 1), 2)],
    )
    expected = [
        (1, date(1899, 12, 31), None),
        (1, date(1900, 1, 1), 1),
        (1, jan(8), 1),
        (1, jan(9), None),
        (1, date(9000, 1, 1), 2),
        (1, date.max, None),
        (1, None, None),
        (None, jan(8), None),
    ]
    facts_df = make_df(spark, "id int, day date", expected)
    assert to_multiset(
        temporal.lookup_time_series(facts_df, timeline_df, ["id"], "day")
    ) == to_multiset(expected)


def test_repartition_by_date_bucket_preserves_coverage_and_colocates_each_day(spark):
    period = Period(jan(3), jan(29))
    intervals_df = temporal.clip_spans(
        make_df(spark, INTERVALS_SCHEMA, generate_random_intervals()), period
    )
    with settings_for(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitioned_rows = (
            temporal.repartition_by_date_bucket(intervals_df, period, 4)
            .withColumn("task", spark_partition_id())
            .collect()
        )

    def explode_days(rows: list) -> list[tuple]:
        return [
            (key, day, *rest)
            for key, first, last, *rest in rows
            for day in Period(first, last).days()
        ]

    assert to_multiset(
        row[:3] for row in explode_days(partitioned_rows)
    ) == to_multiset(explode_days(intervals_df.collect()))
    assert len(
        {
            (day, partition_id)
            for _, day, _, partition_id in explode_days(partitioned_rows)
        }
    ) == len(period.days())
    assert len({row.task for row in partitioned_rows}) > 2
