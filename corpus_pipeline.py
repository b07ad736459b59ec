"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

``sf_dir`` holds ``documents.parquet``, ``labels.parquet`` for toxicity and ``benchmark.parquet`` for decontamination.
Each stage processes the full output of the previous one. Its result is checkpointed to shared storage,
so losing an executor requires recomputing at most part of one stage.

Every stage treats null text as empty, sorts null ids last, passes extra columns through, and returns no rows
for empty input. The near-duplicate stage keeps one copy of duplicate rows; other stages treat all copies alike.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from bankmart.llm import bpe, decontamination, repeats, simhash
from bankmart.llm.expressions import to_utf8_bytes
from bankmart.llm.queries import (
    read_table,
    load_standard_tokenizer,
    read_training_labels,
)
from bankmart.llm.toxicity import ToxicityModel
from bankmart.session import shuffle_cleanup_scope, get_session
from bankmart.sources.scratch import ScratchFolder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. 20% of the labels are held out for evaluation."""
    return ToxicityModel.fit(docs, read_training_labels(spark, sf_dir)).drop_toxic(
        docs, threshold=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. All documents without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence. Drop documents that become empty."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduped_df = repeats.remove_duplicate_substrings(packed_df, min_bytes=100)
    is_unchanged = size("removed_spans") == 0
    row = col("row").withField(
        "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_unchanged, col("row.n_chars")).otherwise(length("kept_text")),
        )
    filtered_df = deduped_df.filter(is_unchanged | (col("kept_text") != "")).select(
        row.alias("row")
    )
    return filtered_df.select([col("row")[name].alias(name) for name in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    encoded_df = bpe.encode_and_decode(docs, load_standard_tokenizer())
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == to_utf8_bytes("text"),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. After each checkpoint, delete the stage's temporary files and the previous checkpoint."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchFolder(spark)
        with shuffle_cleanup_scope(spark), scratch_scope(spark):
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    args = parser.parse_args()
    run(get_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
