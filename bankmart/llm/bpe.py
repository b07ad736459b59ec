"""Byte-level byte-pair encoding (BPE) and decoding using a given table of merge ranks.

Tokens are stored in a linked list, and mergeable pairs are held in a bucket queue keyed by rank. A hierarchical
bitmap finds the lowest queued rank, so a pre-token of any length is merged in roughly linear time.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bankmart.llm.batches import (
    map_values,
    sizes_to_offsets,
    get_value_sizes,
    iter_slices,
)
from bankmart.llm.expressions import to_valid_text
from bankmart.llm.pre_tokens import SPLIT_PATTERN, split

# Per-worker cache limits: the number of encoded pre-tokens and their maximum length. Neither affects the ids.
CACHE_ENTRIES = 340_000
CACHED_LENGTH = 64
# Short pre-tokens are batched into one queue, up to this many bytes, to amortize the queue overhead.
QUEUE_BYTES = 1 << 15
# Use smaller slices than other operators, because each worker also holds the vocabulary and the cache.
SLICE_BYTES = 1 << 19
NONE = -1


class RankQueue:
    """Bucket queue of positions keyed by rank. A hierarchical bitmap of 64-bit words tracks occupied buckets."""

    def __init__(self, num_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or num_ranks > 1:
            num_ranks = (num_ranks + 63) >> 6
            self._levels.append([0] * num_ranks)

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
            return
        self.buckets[rank] = [position]
        for words in self._levels:
            words[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def lowest(self) -> int:
        """Return the lowest rank that has a bucket, by finding the first set bit of one word per level."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        return rank

    def remove(self, rank: int) -> None:
        del self.buckets[rank]
        for words in self._levels:
            words[rank >> 6] ^= 1 << (rank & 63)
            rank >>= 6
            if words[rank]:
                break


class Tokenizer:
    """Byte-level BPE tokenizer without special tokens. A token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "a byte-level vocabulary needs every single byte, and a rank of its own for each token"
            )
        self._ranks = dict(ranks)
        self._size = max(ranks.values()) + 1
        self._pattern = pattern
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._cache: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens = split(texts, self._pattern)
        cache = self._cache
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [pre_token for pre_token in distinct if pre_token not in cache]
        cache.update(
            zip(
                cache_misses,
                self._encode_pieces([pre_token.encode() for pre_token in cache_misses]),
            )
        )
        encoded = pa.array(
            [cache[pre_token] for pre_token in distinct], pa.binary()
        ).take(dict_encoded.indices)
        packed = pc.binary_join(
            pa.ListArray.from_arrays(pre_tokens.offsets, encoded), b""
        )
        for pre_token in cache_misses:
            if len(pre_token) > CACHED_LENGTH:
                del cache[pre_token]
        # Evict the newest entries, since frequent pre-tokens tend to be cached first.
        if len(cache) > CACHE_ENTRIES:
            self._cache = dict(islice(cache.items(), CACHE_ENTRIES * 2 // 3))
        ids = np.frombuffer(b"".join(packed.to_pylist()), np.int32)
        offsets = sizes_to_offsets(get_value_sizes(packed)) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._size)),
            flat_ids,
            None,
        )
        offsets = pa.array(sizes_to_offsets(get_value_sizes(ids)), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(self._size)], pa.binary()
        )

    @cached_property
    def _merges(self) -> list[dict[int, int]]:
        """Merge lookup table, in which ``[left][right]`` is the id of the two tokens concatenated."""
        ranks = self._ranks
        merges = defaultdict(dict)
        no_merges = {}
        for token, rank in ranks.items():
            for split_at in range(1, len(token)):
                if token[:split_at] in ranks and token[split_at:] in ranks:
                    merges[ranks[token[:split_at]]][ranks[token[split_at:]]] = rank
        # The extra trailing entry is for the NONE sentinel (index -1).
        return [merges.get(left, no_merges) for left in range(self._size + 1)]

    def _encode_pieces(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Encode each pre-token as packed int32 ids. A pre-token in the vocabulary maps directly to its id."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        merged = chain.from_iterable(
            self._merged(pre_tokens[batch]) for batch in iter_slices(sizes, QUEUE_BYTES)
        )
        exact_matches = map(self._ranks.get, pre_tokens)
        return [
            array("i", ids if rank is None else [rank]).tobytes()
            for ids, rank in zip(merged, exact_matches)
        ]

    def _merged(self, pre_tokens: Sequence[bytes]) -> list[list[int]]:
        """Apply merges to a batch of pre-tokens, delimited by NONE so that no pair crosses a boundary."""
        tokens, spans = [NONE], []
        for pre_token in pre_tokens:
            spans.append(slice(len(tokens), len(tokens) + len(pre_token)))
            tokens += map(self._byte_ids.__getitem__, pre_token)
            tokens.append(NONE)
        self._merge(tokens)
        return [[token for token in tokens[span] if token != NONE] for span in spans]

    def _merge(self, tokens: list[int]) -> None:
        """Apply all merges in place, lowest rank first and leftmost on ties. Consumed tokens become NONE."""
        merges = self._merges
        queue = RankQueue(self._size)
        sorted_buckets = set()
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        # The rank of the pair that starts at each position. A queue entry that differs from it is stale.
        pair_ranks = [
            merges[left].get(right) for left, right in zip(tokens, tokens[1:])
        ]
        push = queue.push
        for position, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, position)
        while queue.buckets:
            rank = queue.lowest()
            bucket = queue.buckets[rank]
            has_lower_rank = False
            # Sorting once is enough: until this bucket is drained, new pairs form longer tokens and never enter it.
            if rank not in sorted_buckets:
                bucket.sort(reverse=True)
                sorted_buckets.add(rank)
            while bucket and not has_lower_rank:
                position = bucket.pop()
                if pair_ranks[position] != rank:
                    continue
                left, consumed = prev_pos[position], next_pos[position]
                next_pos[position] = right = next_pos[consumed]
                prev_pos[right] = position
                tokens[position], tokens[consumed], pair_ranks[consumed] = (
                    rank,
                    NONE,
                    None,
                )
                pair_ranks[left] = new_rank = merges[tokens[left]].get(rank)
                if new_rank is not None:
                    push(new_rank, left)
                    has_lower_rank = new_rank < rank
                pair_ranks[position] = new_rank = merges[rank].get(tokens[right])
                if new_rank is not None:
                    push(new_rank, position)
                    has_lower_rank = has_lower_rank or new_rank < rank
            if not bucket:
                queue.remove(rank)
                sorted_buckets.remove(rank)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Tokenize each text in full into ``output``, replacing any column of that name. Does not shuffle.

    Returns one row per input row, including duplicates. A null or empty text produces no ids, and strings
    that look like special tokens are encoded as ordinary text.
    """
    return docs.withColumn(
        output,
        _apply_tokenizer(
            docs, tokenizer, Tokenizer.encode, to_valid_text(text), "array<int>"
        ),
    )


def decode(
    rows: DataFrame,
    tokenizer: Tokenizer,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each row's ids into ``output``, which is null for a null list or a null or unknown id.

    The result is binary because a partial token sequence may end inside a multi-byte character.
    """
    return rows.withColumn(
        output, _apply_tokenizer(rows, tokenizer, Tokenizer.decode, col(ids), "binary")
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` to verify the ids, using one Python process per task instead of two."""
    result = _apply_tokenizer(
        docs,
        tokenizer,
        Tokenizer.round_trip,
        to_valid_text(text),
        "token_ids array<int>, decoded binary",
    )
    fields = {name: col("decoded")[name] for name in ("token_ids", "decoded")}
    return docs.withColumn("decoded", result).withColumns(fields)


def _apply_tokenizer(
    rows: DataFrame,
    tokenizer: Tokenizer,
    method: Callable,
    values: Column,
    return_type: str,
) -> Column:
    """Apply ``method`` with a broadcast tokenizer, so workers reuse its lookup tables and cache across tasks."""
    broadcast = rows.sparkSession.sparkContext.broadcast(tokenizer)
    return map_values(
        rows.sparkSession,
        values,
        lambda batch: method(broadcast.value, batch),
        return_type,
        SLICE_BYTES,
    )
