"""Skew-aware joins that keep partitions balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from bankmart.operators.sizes import (
    should_prefilter,
    fits_broadcast,
    is_within_broadcast_threshold,
)
from bankmart.session import get_shuffle_partitions
from bankmart.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. Sampling affects only row distribution, never the join result.
HOT_KEY_SAMPLE = 0.01
# Salt buckets (lanes) are smaller than a partition, so a few hashing to the same partition do not overload it.
LANES_PER_PARTITION = 8
# Smaller sample counts may be noise, and represent too few rows to justify a salt bucket.
MIN_SAMPLED_ROWS_PER_LANE = 10
# Bloom filter size in 64-bit words. The false positive rate stays low for up to a few million keys.
SIEVE_WORDS = 1 << 18
SIEVE_BITS_PER_KEY = 4


def salt(rows: DataFrame) -> Column:
    """A number that scatters the rows of one key, and even identical rows as widely as they lie now.

    Unlike a random number it does not depend on the order of rows, so a retried task repeats it exactly.
    """
    return expr(f"xxhash64(spark_partition_id(), {', '.join(rows.columns)})")


def join_on(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional extra condition, keeping one copy of the key columns."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    if where is not None:
        condition &= where
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def skew_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_on``, handling skewed keys in ``facts``. ``how`` is left, inner, semi or anti.

    The lookup is broadcast if it is verified to be small. Otherwise each hot key's facts are salted into
    a number of buckets proportional to its frequency, and only hot-key lookup rows are replicated.
    ``key_source`` is an optional cheaper plan with the same keys as ``facts``, used to detect hot keys.
    """
    if fits_broadcast(lookup):
        return join_on(facts, broadcast(lookup), keys, how, where)

    def prevent_broadcast(df: DataFrame) -> DataFrame:
        """Hint a sort-merge join where the planner, which checks only byte size, would broadcast too many rows."""
        return df.hint("merge") if is_within_broadcast_threshold(df) else df

    hot_keys = _find_hot_keys(facts if key_source is None else key_source, keys)
    if hot_keys is None:
        return join_on(facts, prevent_broadcast(lookup), keys, how, where)
    salted = _salt_hot_keys(facts, hot_keys, keys, "_lane")
    replicated = _replicate_hot_keys(lookup, hot_keys, keys, "_lane").drop("_lanes")
    return join_on(
        salted, prevent_broadcast(replicated), [*keys, "_lane"], how, where
    ).drop("_lane")


def skew_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a left or inner join in which either side may have skewed keys.

    The right side's hot keys are salted into shards, and each left row is replicated to every shard of its key.
    A hot key always matches in some shard, so replicas that hit an empty shard are dropped, not null-padded.
    """
    hot_keys = None if fits_broadcast(right) else _find_hot_keys(right, keys)
    if hot_keys is None:
        return skew_lookup_join(left, right, keys, how, key_source=key_source)
    salted_right = _salt_hot_keys(right, hot_keys, keys, "_shard").withColumn(
        "_matched", lit(True)
    )

    def replicate_to_shards(rows: DataFrame) -> DataFrame:
        return _replicate_hot_keys(rows, hot_keys, keys, "_shard").withColumnRenamed(
            "_lanes", "_shards"
        )

    sharded_keys = replicate_to_shards(left if key_source is None else key_source)
    joined = skew_lookup_join(
        replicate_to_shards(left),
        salted_right,
        [*keys, "_shard"],
        how,
        key_source=sharded_keys,
    )
    return joined.filter("_matched OR _shards IS NULL").drop(
        "_shard", "_shards", "_matched"
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` before a join, if that avoids shuffling a large table.

    When a small batch is joined to a large history table, the history is then scanned but not shuffled.
    """
    keys_df = keys_df.select(*keys)
    return (
        skew_lookup_join(rows, keys_df, keys, "semi")
        if should_prefilter(rows, keys_df)
        else rows
    )


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter like ``prefilter_by_keys`` for a ``keys_df`` of any size, but with possible false positives.

    Only a fixed-size Bloom filter built from the keys is broadcast. Nulls are treated as equal.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = shiftright(key_hash, 6 * SIEVE_BITS_PER_KEY).bitwiseAND(
        SIEVE_WORDS - 1
    )
    mask = lit(0).cast("long")
    for shift in range(0, 6 * SIEVE_BITS_PER_KEY, 6):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def _salt_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], lane: str
) -> DataFrame:
    """Assign each row to one of its key's salt buckets. Null keys never match, so they can take any salt."""
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    bucket = when(has_null_key, salt(rows)).otherwise(
        pmod(salt(rows), coalesce("_lanes", lit(1)))
    )
    return (
        join_on(rows, broadcast(hot_keys), keys).withColumn(lane, bucket).drop("_lanes")
    )


def _replicate_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], lane: str
) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    buckets = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
    return join_on(rows, broadcast(hot_keys), keys).withColumn(lane, explode(buckets))


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need more than one salt bucket, or None if there are none.

    There are fewer hot keys than total buckets. They are materialized so both join sides see the same list.
    """
    observation = Observation()
    frequent_keys = materialize(
        facts.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .observe(
            observation, F.sum("_rows").alias("rows"), F.max("_rows").alias("most")
        )
        .filter(col("_rows") > MIN_SAMPLED_ROWS_PER_LANE)
    )
    metrics = observation.get
    total_buckets = LANES_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    rows_per_bucket = max(
        (metrics["rows"] or 0) / total_buckets, MIN_SAMPLED_ROWS_PER_LANE
    )
    if (metrics["most"] or 0) <= rows_per_bucket:
        return None
    return frequent_keys.select(
        *keys, ceil(col("_rows") / rows_per_bucket).alias("_lanes")
    ).filter("_lanes > 1")
