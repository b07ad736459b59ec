"""Tests comparing MinHash estimates with the exact Jaccard similarity of shingle sets."""

from __future__ import annotations

from statistics import mean

import pytest

from bankmart.llm.minhash import MinHash, add_fingerprints, as_hex
from tests.helpers import make_df, get_executed_plan
from tests.llm.corpus import documents, generate_text, with_clashing_columns


def jaccard(left: str, right: str) -> float:
    a, b = (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in (left.split(), right.split())
    )
    return len(a & b) / len(a | b)


def compute_estimation_errors(
    spark, minhash: MinHash, pairs: list[tuple[str, str]]
) -> list[float]:
    similarity_col = minhash.similarity(
        minhash.fingerprint("a"), minhash.fingerprint("b")
    )
    rows = (
        make_df(spark, "a string, b string", pairs)
        .select("a", "b", similarity_col)
        .collect()
    )
    return [estimate - jaccard(a, b) for a, b, estimate in rows]


@pytest.mark.parametrize("words", [12, 60, 1_500])
@pytest.mark.parametrize("bits", [1, 4])
def test_estimates_are_unbiased_with_full_and_mostly_empty_bins(spark, words, bits):
    pairs = [
        tuple(
            f"{generate_text(n, words)} {generate_text(-n - offset, words // 4)}"
            for offset in (1, 1_000)
        )
        for n in range(80)
    ]
    errors = compute_estimation_errors(spark, MinHash(bits=bits), pairs)
    assert abs(mean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            compute_estimation_errors(
                spark, MinHash(), [(f"a{n}", f"b{n}") for n in range(200)]
            )
        )
        < 0.1
    )


def test_add_fingerprints_handles_edge_cases(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        None,
        "",
        " \n",
        "Some Words",
        " some\twords\n",
        long_text,
        long_text,
        f"{long_text} more",
        "other words",
    ]
    result_df = add_fingerprints(with_clashing_columns(documents(spark, texts)))
    actual = [
        row[0]
        for row in result_df.orderBy("doc_id").select(as_hex("fingerprint")).collect()
    ]
    assert (
        actual[0] == actual[1] == actual[2]
        and actual[3] == actual[4]
        and actual[5] == actual[6]
    )
    assert len({actual[0], actual[3], actual[5], actual[8]}) == 4 and {
        len(digest) for digest in actual
    } == {256}
    assert "Python" not in get_executed_plan(result_df)
    assert add_fingerprints(documents(spark, [])).count() == 0


def test_similarity_is_null_for_null_fingerprint(spark):
    pairs_df = make_df(
        spark, "a array<long>, b array<long>", [([1], None), ([1], [1]), ([0], [-1])]
    )
    assert [
        row[0]
        for row in pairs_df.select(MinHash(bins=16).similarity("a", "b")).collect()
    ] == [None, 1, 0]


@pytest.mark.parametrize(
    "options", [{"bins": 100}, {"bins": 8}, {"bits": 3}, {"shingle_words": 0}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        MinHash(**options)
