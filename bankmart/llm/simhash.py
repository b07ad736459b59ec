"""Near-duplicate detection with SimHash (Charikar, 2002): group documents whose fingerprints differ in a few bits.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh64_intdigest

from bankmart.llm.batches import map_batches, map_values
from bankmart.llm.documents import DOC_KEY_COLUMNS, with_document_key
from bankmart.llm.expressions import to_utf8_bytes
from bankmart.llm.pigeonhole import BITS, find_near_pairs
from bankmart.operators.graphs import connected_components
from bankmart.operators.joins import skew_lookup_join
from bankmart.sources.scratch import ScratchFolder, scratch_scope

SEED = 42
SHINGLES_PER_CHUNK = (1 << 16) - 1
NODES_PER_CHUNK = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Groups are the connected components of the graph that links fingerprints
    within Hamming distance ``max_distance``. The search is exact, so no pair is missed.

    A text shorter than a shingle counts as one shingle; null, empty and blank texts have fingerprint 0. Duplicate
    rows are preserved. A null id is grouped like any other, but is the ``component_id`` only if the group has no
    other id. Other columns are ignored.
    """
    groups_df = _assign_groups(with_document_key(docs), shingle_words, max_distance)
    return groups_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the smallest id, with all its columns."""
    keyed_df = with_document_key(docs)
    groups_df = _assign_groups(keyed_df, shingle_words, max_distance)
    canonical_keys_df = groups_df.filter(
        "doc = first.doc AND variant = first.variant"
    ).select(DOC_KEY_COLUMNS)
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(*DOC_KEY_COLUMNS)
    )
    return (
        keyed_df.join(canonical_keys_df, DOC_KEY_COLUMNS, "semi")
        .select("row", row_number.alias("copy_no"))
        .filter("copy_no = 1")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_CHUNK):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + n : start + n + SHINGLES_PER_CHUNK]
                    for n in range(width)
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _assign_groups(
    keyed_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``fingerprint``, plus its group's canonical key and id as ``first``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    spark = keyed_df.sparkSession
    output_scratch = ScratchFolder(keyed_df.sparkSession)
    fingerprint_col = map_values(
        spark,
        to_utf8_bytes("text"),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprinted_df = output_scratch.store(
        keyed_df.select(
            *DOC_KEY_COLUMNS, "doc_id", fingerprint_col.alias("fingerprint")
        )
    )
    with scratch_scope(spark) as scratch:
        distinct_df = scratch.store(
            fingerprinted_df.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
            )
        )
        pairs_df = find_near_pairs(distinct_df.select("fingerprint"), max_distance)
        components_df = connected_components(
            map_batches(pairs_df, _reduce_to_spanning_edges, "source long, target long")
        )
        members_df = scratch.store(
            components_df.withColumnRenamed("node", "fingerprint").join(
                distinct_df, "fingerprint"
            )
        )
        representatives_df = scratch.store(
            members_df.groupBy("component").agg(F.min("first").alias("leader"))
        )
        assignments_df = skew_lookup_join(
            members_df.drop("first"), representatives_df, ["component"], "inner"
        )
        canonical_df = distinct_df.join(
            assignments_df, "fingerprint", "left"
        ).selectExpr("fingerprint", "coalesce(leader, first) AS first")
        canonical_df = output_scratch.store(canonical_df)
    return skew_lookup_join(fingerprinted_df, canonical_df, ["fingerprint"], "inner")


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to node-to-root edges with union-find, to avoid shuffling a dense group's pairs."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    def flush_edges() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array([find_root(node) for node in nodes], pa.int64()),
        ]
        parents.clear()
        return pa.record_batch(columns, ["source", "target"])

    for batch in batches:
        for edge in zip(batch["source"].to_pylist(), batch["target"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= NODES_PER_CHUNK:
            yield flush_edges()
    yield flush_edges()
