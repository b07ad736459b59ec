"""Tests comparing SimHash grouping and Hamming distance search with an all-pairs reference."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bankmart.llm import pigeonhole, queries
from bankmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

UINT64_MASK = 2**64 - 1


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(
    rows: list[tuple[int, str | None]],
) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    group_ids = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [(doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id, _ in rows]


@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 70_000])
def test_fingerprint_matches_reference(words):
    text = f"\x0b{generate_text(words, words).replace('ka', 'KÉ\xa0')} "
    assert fingerprint(text.encode(), 3) & UINT64_MASK == compute_reference_fingerprint(
        text
    )


def test_threshold_allocation_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    thresholds, total_cost = pigeonhole.allocate_thresholds(costs)
    allocations = [alloc for alloc in product(range(5), repeat=3) if sum(alloc) == 4]
    assert total_cost == pytest.approx(
        np.min(
            [
                sum(costs[part, n] for part, n in enumerate(alloc))
                for alloc in allocations
            ],
            axis=0,
        )
    )
    assert total_cost == pytest.approx(
        sum(
            costs[part, threshold + 1, np.arange(50)]
            for part, threshold in enumerate(thresholds)
        )
    )
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()


def test_correlated_bits_share_a_partition_and_more_rows_widen_partitions():
    same_parity = np.equal.outer(np.arange(64) % 2, np.arange(64) % 2) * 1.0
    assert set(pigeonhole.partition_bits(same_parity, 2)) == {
        0x5555555555555555,
        0xAAAAAAAAAAAAAAAA,
    }
    assert [
        pigeonhole.partition_count(row_count, 2) for row_count in (10**6, 10**11)
    ] == [3, 2]


@pytest.mark.parametrize("distance, partitions", [(2, 3), (2, 2), (4, 5)])
def test_search_finds_every_pair_among_skewed_fingerprints(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(5)]
    values = {
        centre ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63)
        for centre in centres * 80
    }
    values |= {centres[0] ^ rng.getrandbits(11) for _ in range(400)}
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    expected = {
        (b, a)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    }
    assert (
        set(
            to_multiset(
                pigeonhole.find_near_pairs(fingerprints_df, distance, rows_per_lane=50)
            )
        )
        == expected
    )


def test_grouping_handles_transitive_near_duplicates_and_edge_cases(
    spark, without_broadcasts
):
    base_text = generate_text(1, 1_500)
    texts = [f"{base_text} {generate_text(2, 4 * n)}" for n in range(30)] + [
        base_text.upper()
    ]
    texts += [generate_text(3, 40)] * 200 + [None, "", "\t", "a"]
    rows = [*enumerate(texts), (5, texts[5])]
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = [
        (doc_id, value & UINT64_MASK, group_id)
        for doc_id, value, group_id in find_near_duplicate_groups(docs_df).collect()
    ]
    assert to_multiset(actual) == to_multiset(compute_reference_groups(rows))
    assert len({group_id for _, _, group_id in actual}) < len(
        {value for _, value, _ in actual}
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (None, "a b c"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(1, "A b c"), (None, "alone"), (3, None)]
    )
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_near_duplicate_groups_match_reference_on_sample_data(spark, data_dir):
    expected = compute_reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows(data_dir, "documents")
        ]
    )
    assert to_multiset(
        queries.near_duplicate_documents(spark, data_dir)
    ) == to_multiset(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
