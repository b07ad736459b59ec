"""Compact document fingerprints using one-permutation MinHash, implemented in pure Spark SQL expressions.

Each shingle is hashed once, and the hash determines its bin (Li, Owen and Zhang, 2012). Empty bins are
filled from other bins by optimal densification (Shrivastava, 2017). Only the lowest bits of each bin's minimum
are kept, and the estimate is corrected for random collisions (b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bankmart.llm.expressions import let, to_valid_text

# A shingle key stores its bin index above this many hash bits, so sorting puts each bin's minimum first.
VALUE_BITS = 40
# The bit between the bin index and the value is set only in the sentinel that terminates each bin.
SENTINEL_BIT = 1 << VALUE_BITS
BIN_SHIFT = VALUE_BITS + 1
MAX_BINS = 1 << (63 - BIN_SHIFT)
DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A fingerprint scheme. Fingerprints are comparable only if they use the same scheme."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "a shingle needs a word, and a bin keeps 1, 2, 4, 8 or 16 bits"
            )
        if self.bins.bit_count() != 1 or not 64 // self.bits <= self.bins <= MAX_BINS:
            raise ValueError(
                "the number of bins must be a power of two that fills whole 64-bit words"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return the fingerprint as an array of 64-bit words, after normalising case and whitespace.

        A text shorter than the shingle size forms one shingle, so null, empty and blank texts share a fingerprint.
        """
        words = array_remove(split(lower(to_valid_text(text)), r"\s+"), "")
        return reduce(
            let,
            [self._shingle_keys, self._bin_minima, self._densified, self._packed],
            words,
        )

    def similarity(self, left: str | Column, right: str | Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either is null."""
        low_bit_mask = int.from_bytes(
            sum(1 << offset for offset in range(0, 64, self.bits)).to_bytes(8),
            signed=True,
        )

        def add_differing_bins(acc: Column, xor_word: Column) -> Column:
            mismatch_bits = xor_word
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(
                    shiftrightunsigned(xor_word, shift)
                )
            return acc + bit_count(
                mismatch_bits.bitwiseAND(lit(low_bit_mask).cast("long"))
            )

        n_differing = aggregate(
            zip_with(left, right, lambda a, b: a.bitwiseXOR(b)),
            lit(0),
            add_differing_bins,
        )
        collision_prob = 0.5**self.bits
        estimate = (1 - n_differing / self.bins - collision_prob) / (1 - collision_prob)
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_keys(self, words: Column) -> Column:
        """Return a sorted array of all shingle keys and bin sentinels."""
        mask = (self.bins - 1) << BIN_SHIFT | SENTINEL_BIT - 1
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        keys = transform(
            starts,
            lambda start: xxhash64(
                F.slice(words, start, self.shingle_words)
            ).bitwiseAND(mask),
        )
        sentinels = sequence(
            lit(SENTINEL_BIT), lit(self.bins << BIN_SHIFT), lit(1 << BIN_SHIFT)
        )
        return sort_array(concat(keys, sentinels))

    def _bin_minima(self, keys: Column) -> Column:
        """Return each bin's minimum key, or null if it is empty. The entry after a sentinel starts the next bin."""

        def is_sentinel(key: Column) -> Column:
            return key.bitwiseAND(SENTINEL_BIT) != 0

        first_keys = F.filter(
            keys, lambda _, idx: (idx == 0) | is_sentinel(get(keys, idx - 1))
        )
        return transform(first_keys, lambda key: when(~is_sentinel(key), key))

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its fixed pseudorandom probe sequence.

        The sequence starts with direct probes and falls back to all bins in hash order, so it always terminates.
        A copied key is rehashed with its new bin index; otherwise a short text's low bits would all be alike.
        """

        def fill_empty_bin(bin_idx: Column, non_empty: Column) -> Column:
            probes = [
                F.hash(bin_idx, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(DIRECT_PROBES)
            ]
            ranked = transform(
                non_empty,
                lambda key: array(xxhash64(bin_idx, shiftright(key, BIN_SHIFT)), key),
            )
            return xxhash64(
                bin_idx,
                coalesce(
                    *(get(minima, probe) for probe in probes), array_min(ranked)[1]
                ),
            )

        return let(
            array_compact(minima),
            lambda non_empty: transform(
                minima, lambda key, idx: coalesce(key, fill_empty_bin(idx, non_empty))
            ),
        )

    def _packed(self, keys: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bits(acc: Column, key: Column) -> Column:
            return shiftleft(acc, self.bits).bitwiseOR(
                key.bitwiseAND((1 << self.bits) - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_word)),
            lambda start: aggregate(
                F.slice(keys, start, bins_per_word), lit(0).cast("long"), append_bits
            ),
        )


def add_fingerprints(
    docs_df: DataFrame,
    scheme: MinHash = MinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_col``, replacing any existing column with that name.

    All rows are preserved, including duplicates, and equal texts get equal fingerprints. No shuffle is needed.
    """
    return docs_df.withColumn(output_col, scheme.fingerprint(text_col))


def as_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
