"""Tests comparing substring deduplication with a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm import queries, suffix_arrays
from bankmart.llm.repeats import remove_duplicate_substrings
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)


def run_reference_repeat_removal(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def run_repeat_removal(
    docs_df, length: int, **options
) -> list[tuple[list[tuple[int, int]], bytes]]:
    rows = sorted(
        remove_duplicate_substrings(docs_df, length, **options)
        .select("doc_id", "removed_spans", "kept_bytes")
        .collect()
    )
    return [
        ([tuple(span) for span in spans], kept_bytes) for _, spans, kept_bytes in rows
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"aaaaaaaaa", b"a\xffa\xffa"]),
        min_size=21,
        max_size=40,
    ),
    st.integers(8, 21),
)
def test_suffix_order_and_longest_previous_factors_match_brute_force(chunks, depth):
    content = b"".join(chunks)
    windows = [
        content[start : start + depth] for start in range(len(content) - depth + 1)
    ]
    order, lcp = suffix_arrays.sort_suffixes(content, np.arange(len(windows)), depth)
    assert [windows[start] for start in order] == sorted(windows)
    expected = [
        max(
            (len(commonprefix([windows[n], earlier])) for earlier in windows[:n]),
            default=0,
        )
        for n in order
    ]
    assert suffix_arrays.longest_previous_factors(order, lcp).tolist() == expected


@pytest.mark.parametrize(
    "length, windows_per_lane", [(8, 50), (100, 300), (100, 1 << 17)]
)
def test_shared_passages_periodic_texts_and_edge_cases(
    spark, without_broadcasts, length, windows_per_lane
):
    rng = random.Random(length)
    passages = [generate_text(seed, 5 + 3 * seed) for seed in range(8)]
    texts = [
        " ".join(rng.choice([*passages, generate_text(100 + n, 9)]) for _ in range(4))
        for n in range(150)
    ]
    half = generate_text(50, 9)
    texts += [
        None,
        "",
        "x" * length,
        "y" * (length + 1),
        "ab" * 40_000,
        "é" * 300,
        half,
        half[::-1],
        half + half[::-1],
    ]
    texts += [
        generate_text(60, 20_000),
        generate_text(60, 20_000)[50_000:],
        *[passages[7]] * 100,
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    assert run_repeat_removal(
        docs_df, length, windows_per_lane=windows_per_lane
    ) == run_reference_repeat_removal(texts, length)


def test_handles_null_or_duplicate_ids_and_split_utf8_characters(spark):
    shared, other = "0123456789", "abcdefghij"
    rows = [
        (1, f"é{shared}ü"),
        (1, f"é{shared}ü"),
        (2, f"<ǩ{shared}ö>"),
        (None, other),
        (7, other),
        (7, "different"),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows), 10).select(
        "doc_id", "kept_bytes", "kept_text"
    )
    unchanged_rows = [
        (doc_id, text.encode(), text) for doc_id, text in rows if doc_id in (1, 7)
    ]
    assert to_multiset(result_df) == to_multiset(
        [*unchanged_rows, (2, b"<\xc7\xb6>", "<>"), (None, b"", "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(documents(spark, []), 100) == []


def test_repeated_passages_match_reference_on_sample_data(spark, data_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, run_reference_repeat_removal([text for _, text in docs], 100)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )
    assert any(n_removed for _, _, n_removed, _, _ in expected)
