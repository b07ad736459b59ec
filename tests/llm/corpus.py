"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """doc variant row content start spans runs fingerprint first position word term phrase family fold toxic
    token count part removed_spans kept_text token_ids copy_no _lane""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne pu ra si to vé zü ñe ba".split()

    def make_word(word_id: int) -> str:
        return "".join(syllables[word_id // 12**position % 12] for position in range(4))

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts whose id is their zero-based index."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, pairs).repartition(num_partitions)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "odd name.with dot": create_map(lit(1), lit(2))
    }
    return rows.withColumns(extra_columns)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "conversations"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).fetchall()
