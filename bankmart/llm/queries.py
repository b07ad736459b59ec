"""Predefined queries that run the corpus operators over whole tables, each with the signature ``(spark, data_dir)``.

``data_dir`` contains ``<table>.parquet`` for ``documents`` (doc_id, text), ``pages`` (page_id, url, html),
``labels`` (doc_id, toxic) and ``benchmark`` (item_id, text). Large values are reported by size and SHA-256
so that two runs can be compared cheaply; the operators themselves return the full texts, spans and ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
)

from bankmart.errors import BankmartError
from bankmart.llm import bpe, decontamination, html_text, repeats, simhash, warc
from bankmart.llm.expressions import to_utf8_bytes
from bankmart.llm.language_model import LanguageModel
from bankmart.llm.toxicity import ToxicityModel
from bankmart.sources.scratch import ScratchFolder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The number of folds and the index of the held-out fold for each model.
LANGUAGE_MODEL_SPLIT = 7, 2
TOXICITY_SPLIT = 5, 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the 50,256-token byte-level BPE tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise BankmartError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Tokenizer.from_file(Path(folder, VOCABULARY_FILE))


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is held out from training, split deterministically by the CRC-32 of its id string."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out(*TOXICITY_SPLIT))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and verify the records."""
    folder = ScratchFolder(spark).path
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payloads=False).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "fault",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on six of seven folds and score all documents, alongside a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(*LANGUAGE_MODEL_SPLIT)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on four of five folds of the labels and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(*TOXICITY_SPLIT)
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    return model.score(docs, output="score").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of at least 100 bytes that occur earlier in the corpus."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 100
    ).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode them again."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_standard_tokenizer()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
