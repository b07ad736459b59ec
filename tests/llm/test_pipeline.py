"""End-to-end pipeline tests on a corpus with known edge cases. All texts, including insults, are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bankmart.llm.queries import load_standard_tokenizer
from tests.helpers import make_df
from tests.llm.corpus import generate_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1_001, 60)
LEAK = generate_text(1_002, 10)
CLEAN_DOCS = {n: generate_text(n, 80) for n in range(100, 200)}
TOXIC_DOCS = {n: f"{generate_text(n, 80)} you moron" for n in range(200, 240)}
EDGE_CASE_DOCS = {
    1: generate_text(1, 3_000),
    2: generate_text(1, 3_000),
    3: generate_text(1, 3_000).replace(" ", "\n"),
    4: f"{PASSAGE}.{generate_text(4, 200)}",
    5: f"{generate_text(5, 200)}!{PASSAGE}",
    6: PASSAGE,
    7: f"{generate_text(7, 50)} {LEAK}",
    8: f"{generate_text(8, 50)} you m0ron",
    9: None,
    10: "",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "made up", len(text or ""))
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items()
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{path}/documents.parquet")
    labels = {
        "doc_id": [*CLEAN_DOCS, *TOXIC_DOCS],
        "toxic": [0] * len(CLEAN_DOCS) + [1] * len(TOXIC_DOCS),
    }
    pq.write_table(pa.table(labels), path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), path / "benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    decoded = (
        load_standard_tokenizer()
        .decode(pa.array([row.token_ids for row in rows]))
        .to_pylist()
    )
    expected = CLEAN_DOCS | {
        1: EDGE_CASE_DOCS[1],
        4: EDGE_CASE_DOCS[4],
        5: f"{generate_text(5, 200)}!",
        9: "",
    }
    assert {row.doc_id: text.decode() for row, text in zip(rows, decoded)} == expected
    assert all(
        row.round_trips and row.n_chars == len(expected[row.doc_id]) for row in rows
    )


def test_filter_stages_preserve_schema_on_empty_input(spark, folder):
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA))
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, docs_df, folder)
        assert filtered_df.dtypes == docs_df.dtypes and not filtered_df.collect()
    assert not encode(spark, docs_df, folder).collect()
