"""Tests for phrase search and decontamination, using a brute-force n-gram scan as the reference."""

from __future__ import annotations

import random
import re

import pytest

from bankmart.llm import lookups, queries, queries_sql
from bankmart.llm.decontamination import find_contamination, drop_contaminated
from bankmart.llm.phrase_index import PositionalIndex
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def compute_reference_contamination(
    doc_id: int | None, text: str | None, items: list[tuple], window_words: int
) -> tuple:
    doc_words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        ngram_size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "size, broadcast_bytes", [(4, lookups.BROADCAST_BYTES), (10, -1)]
)
def test_matches_reference_on_random_and_edge_case_rows(
    spark, without_broadcasts, monkeypatch, size, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(size)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aBcÉé7") + rng.choice(" ,_\n\0") for _ in range(num_words)
        )

    items = [(n, make_random_text(14)) for n in range(12)]
    items += [(20, "solo"), (21, "Two words"), (22, "a a a"), (23, None), (24, "?!")]
    items += [
        items[0],
        (25, items[1][1]),
        (None, "nameless item"),
        (26, "never seen anywhere"),
    ]
    rows = [
        (n, make_random_text(30) + items[n % 12][1][: n % 40] + make_random_text(5))
        for n in range(80)
    ]
    rows += [
        rows[39],
        (90, None),
        (91, ""),
        (None, "SOLO, two-words"),
        (92, "nameless item"),
        (92, "two x words"),
    ]
    rows += [(93, f"{generate_text(1, 60_000)} {items[3][1]}")]
    result_df = find_contamination(
        *map(
            with_clashing_columns,
            (documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)),
        ),
        size,
    )
    assert to_multiset(
        (*row[:3], tuple(row[3]), tuple(row[4]), row[5]) for row in result_df.collect()
    ) == to_multiset(compute_reference_contamination(*row, items, size) for row in rows)


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "the quick brown fox",
        "the very quick brown old fox",
        "fox brown the",
        "the quick a b c d brown fox",
    ]
    PositionalIndex.build(documents(spark, texts), folder=str(tmp_path))
    index = PositionalIndex.open(spark, str(tmp_path))
    phrases_df = make_df(
        spark,
        "phrase long, words array<string>",
        enumerate([texts[0].split(), [], None, ["zebra"]], 1),
    )
    assert to_multiset(index.search(phrases_df).drop("variant")) == to_multiset(
        [(0, 1, 0, 3)]
    )
    assert to_multiset(index.search(phrases_df, slop=1).drop("variant")) == to_multiset(
        [(0, 1, 0, 3), (1, 1, 0, 5)]
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = with_clashing_columns(documents(spark, ["a leak here", "clean", None]))
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "A leak")])
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and {
        row.doc_id for row in clean_df.collect()
    } == {1, 2}


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    (row,) = find_contamination(
        documents(spark, ["a"]), make_df(spark, ITEMS_SCHEMA)
    ).collect()
    assert tuple(row) == (0, 1, 0, [], [], False)


def test_benchmark_overlap_matches_sql_on_sample_documents(spark, data_dir):
    expected = run_duckdb_query(data_dir, queries_sql.BENCHMARK_OVERLAP)
    assert to_multiset(queries.benchmark_overlap(spark, data_dir)) == to_multiset(
        expected
    )
    assert any(row[-1] for row in expected)
