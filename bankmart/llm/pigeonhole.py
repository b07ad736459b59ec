"""Exact Hamming-distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, two fingerprints within ``distance`` are within the threshold in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds every neighbour,
so each fingerprint uses the one with the fewest estimated candidates, which avoids skewed buckets.
Statistics and estimates affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.batches import map_batches, concat_ranges

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 40
# Thresholds that need more probes are never chosen. A plan with distance + 1 partitions can always meet this limit.
MAX_PROBES = 4096
CELL_BITS = 15
ROWS_PER_LANE = 5_000
VALUES_AT_ONCE = 1 << 20

_BUCKETS = "part int, value long, lane long, fingerprint long"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_pairs(
    fingerprints: DataFrame, distance: int, rows_per_lane: int = ROWS_PER_LANE
) -> DataFrame:
    """Return all pairs ``source`` > ``target`` of distinct ``fingerprint`` values within ``distance`` bits.

    The number of pairs per fingerprint is bounded by the distance alone: at most 2,080 for two bits.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    size, correlation = _compute_bit_statistics(fingerprints)
    masks = partition_bits(correlation, partition_count(size, distance))
    plan = PartitionPlan(
        masks,
        distance,
        size,
        _estimate_bucket_skew(fingerprints, masks, size),
        rows_per_lane,
    )
    broadcast_plan = fingerprints.sparkSession.sparkContext.broadcast(plan)
    probes_df, index_df = (
        map_batches(
            fingerprints,
            partial(_assign_buckets, plan=broadcast_plan, probing=probing),
            _BUCKETS,
        )
        for probing in (True, False)
    )
    return (
        probes_df.withColumnRenamed("fingerprint", "source")
        .join(
            index_df.withColumnRenamed("fingerprint", "target").hint("merge"),
            ["part", "value", "lane"],
        )
        .filter(f"source > target AND bit_count(source ^ target) <= {distance}")
        .select("source", "target")
    )


def partition_bits(correlation: np.ndarray, num_partitions: int) -> tuple[int, ...]:
    """Build bit masks of near-equal size, greedily adding the unassigned bit most correlated with each mask's bits.

    This concentrates the skew in a few partitions, which threshold allocation can then avoid.
    """
    unassigned = list(range(BITS))
    masks = []
    abs_correlation = np.abs(correlation)
    for remaining in range(num_partitions, 0, -1):
        bits: list[int] = []
        for _ in range(len(unassigned) // remaining):
            bits.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        masks.append(sum(1 << bit for bit in bits))
    return tuple(masks)


def partition_count(size: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniform fingerprints. Larger inputs favour wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        probes = np.cumsum(
            [0.0, *(comb(width, radius) for radius in range(distance + 1))]
        )
        costs = np.where(
            probes <= MAX_PROBES, probes * (PROBE_COST + size / 2**width), np.inf
        )
        return (
            num_partitions * PROBE_COST
            + allocate_thresholds(np.tile(costs[:, None], (num_partitions, 1, 1)))[1][0]
        )

    return min(range(1, distance + 2), key=estimate_cost)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest-cost thresholds, indexed ``[partition, query]``, and the total cost per query.

    ``costs`` is indexed ``[partition, threshold + 1, query]``. Uses dynamic programming over the partitions,
    where the state is how much of the ``distance + 1`` budget has been allocated.
    """
    num_partitions, num_levels, num_queries = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    allocations = np.empty((num_partitions, num_queries), np.int64)
    allocations[0] = num_levels - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocations[partition] = choices[partition - 1][
            allocations[0], np.arange(num_queries)
        ]
        allocations[0] -= allocations[partition]
    return allocations - 1, min_costs[-1]


@dataclass(frozen=True)
class PartitionPlan:
    """The bit mask of each partition, plus a fixed-size histogram per partition that identifies skewed buckets."""

    masks: tuple[int, ...]
    distance: int
    size: int
    crowds: np.ndarray
    rows_per_lane: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        costs = np.full((len(self.masks), self.distance + 2, len(fingerprints)), np.inf)
        costs[:, 0] = 0
        for partition, mask in enumerate(self.masks):
            flip_masks, probe_counts = _enumerate_flip_masks(mask, self.distance)
            excess_rows = self.crowds[partition][
                _hash_to_cells((fingerprints & np.uint64(mask)) ^ flip_masks[:, None])
            ]
            probe_costs = excess_rows + (PROBE_COST + self.size / 2 ** mask.bit_count())
            costs[partition, 1 : len(probe_counts) + 1] = probe_costs.cumsum(axis=0)[
                probe_counts - 1
            ]
        return allocate_thresholds(costs)[0]

    def buckets(
        self, fingerprints: np.ndarray, partition: int, threshold: int
    ) -> pa.RecordBatch:
        """Return probe rows for the buckets within ``threshold`` bits of each fingerprint, one per salt (``lane``)."""
        flip_masks, probe_counts = _enumerate_flip_masks(
            self.masks[partition], self.distance
        )
        values = (
            (fingerprints & np.uint64(self.masks[partition]))[:, None]
            ^ flip_masks[: probe_counts[threshold]]
        ).ravel()
        salt_counts = self._lanes(partition, values)
        sources = fingerprints.repeat(probe_counts[threshold]).repeat(salt_counts)
        return _build_bucket_batch(
            partition,
            values.repeat(salt_counts),
            concat_ranges(np.zeros_like(salt_counts), salt_counts),
            sources,
        )

    def homes(self, fingerprints: np.ndarray, partition: int) -> pa.RecordBatch:
        """Return one index row per fingerprint, with the bucket and salt (``lane``) it is assigned to."""
        values = fingerprints & np.uint64(self.masks[partition])
        hashes = (fingerprints * _ODD_MULTIPLIER >> np.uint64(32)).astype(np.int64)
        return _build_bucket_batch(
            partition, values, hashes % self._lanes(partition, values), fingerprints
        )

    def _lanes(self, partition: int, values: np.ndarray) -> np.ndarray:
        return 1 + self.crowds[partition][_hash_to_cells(values)] // self.rows_per_lane


@cache
def _enumerate_flip_masks(mask: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return XOR masks over the bits of ``mask``, ordered by popcount, and the probe count per usable threshold."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    flip_masks = []
    probe_counts = []
    for radius in range(distance + 1):
        if len(flip_masks) + comb(len(bits), radius) > MAX_PROBES:
            break
        flip_masks += map(sum, combinations(bits, radius))
        probe_counts.append(len(flip_masks))
    return np.array(flip_masks, np.uint64), np.array(probe_counts)


def _hash_to_cells(values: np.ndarray) -> np.ndarray:
    return (
        (values ^ values >> np.uint64(32)) * _ODD_MULTIPLIER
        >> np.uint64(BITS - CELL_BITS)
    ).view(np.int64)


def _build_bucket_batch(
    partition: int, values: np.ndarray, salts: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.full(len(values), partition, np.int32),
        values.view(np.int64),
        salts,
        fingerprints.view(np.int64),
    ]
    return pa.record_batch(columns, ["part", "value", "lane", "fingerprint"])


def _iter_fingerprint_chunks(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        yield from (
            values[start : start + step] for start in range(0, len(values), step)
        )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], plan: Broadcast, probing: bool
) -> Iterator[pa.RecordBatch]:
    local_plan: PartitionPlan = plan.value
    max_probes = max(
        len(_enumerate_flip_masks(mask, local_plan.distance)[0])
        for mask in local_plan.masks
    )
    for fingerprints in _iter_fingerprint_chunks(batches, VALUES_AT_ONCE // max_probes):
        if not probing:
            yield from (
                local_plan.homes(fingerprints, partition)
                for partition in range(len(local_plan.masks))
            )
            continue
        for partition, thresholds in enumerate(local_plan.thresholds(fingerprints)):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                yield local_plan.buckets(
                    fingerprints[thresholds == threshold], partition, threshold
                )


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    bits = (
        fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)
    ).astype(np.float64)
    return np.append((bits.T @ bits).ravel(), len(bits)).astype(np.int64)


def _count_cells(fingerprints: np.ndarray, masks: tuple[int, ...]) -> np.ndarray:
    cells_by_partition = (
        _hash_to_cells(fingerprints & np.uint64(mask)) for mask in masks
    )
    return np.concatenate(
        [np.bincount(cells, minlength=1 << CELL_BITS) for cells in cells_by_partition]
    )


def _total(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count`` to each chunk of fingerprints and sum the resulting arrays of ``size`` counters."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = sum(
            map(count, _iter_fingerprint_chunks(batches, VALUES_AT_ONCE // BITS)),
            np.zeros(size, np.int64),
        )
        nonzero = np.flatnonzero(counters)
        yield pa.record_batch({"counter": nonzero, "count": counters[nonzero]})

    sums = (
        map_batches(fingerprints, aggregate_partition, "counter long, count long")
        .groupBy("counter")
        .agg(F.sum("count"))
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _compute_bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""
    counts = _total(fingerprints, _count_bit_pairs, BITS * BITS + 1)
    joint_probs = counts[:-1].reshape(BITS, BITS) / max(counts[-1], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return int(counts[-1]), covariance / np.outer(stddev, stddev)


def _estimate_bucket_skew(
    fingerprints: DataFrame, masks: tuple[int, ...], size: int
) -> np.ndarray:
    """Estimate skew from a hashed histogram, attributing any significant excess in a cell to a single bucket."""
    counts = _total(
        fingerprints, partial(_count_cells, masks=masks), len(masks) << CELL_BITS
    )
    expected = size >> CELL_BITS
    return np.where(
        counts > expected + 5 * np.sqrt(expected + 1), counts - expected, 0
    ).reshape(len(masks), -1)
