"""Document keys for joining results back to the source rows, even when ids are null or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Non-null composite key that defines corpus order: by id with nulls last, then by text hash.
DOC_KEY_COLUMNS = ["doc", "variant"]
MAX_DOC_ID = 2**63 - 1


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``doc_id``, ``text`` and the full ``row``, nested to avoid name collisions.

    Rows with the same ``doc_id`` and ``text`` share a key and are treated as one document.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(coalesce("text", lit(""))).alias("variant"),
        "doc_id",
        "text",
        struct("*").alias("row"),
    )
