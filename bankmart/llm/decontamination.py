"""Detect passages in training documents that also occur in a benchmark, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from bankmart.llm.documents import DOC_KEY_COLUMNS, MAX_DOC_ID, with_document_key
from bankmart.llm.expressions import let
from bankmart.llm.lookups import LookupTable
from bankmart.llm.phrase_index import PositionalIndex, tokenize_words
from bankmart.sources.scratch import materialize


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Report the n-gram overlap of each row of ``docs`` with the items (``item_id``, ``text``) of ``benchmark``.

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``slop`` also
    allows near matches, as in ``PositionalIndex.search``. Returns ``doc_id``, ``n_words``, ``n_hit`` (the number
    of words covered by any match), their ``hit_positions``, the sorted ``item_ids`` and ``contaminated``.

    Null and empty texts in either input have no words. Duplicate documents are preserved and duplicate items
    count once. An item with a null id still matches but is omitted from ``item_ids``. Extra columns are ignored.
    """
    index, hits = _find_benchmark_matches(docs, benchmark, window_words, slop)
    positions = coalesce("hit_positions", array())
    return (
        index.documents()
        .join(hits, DOC_KEY_COLUMNS, "left")
        .select(
            nullif("doc", lit(MAX_DOC_ID)).alias("doc_id"),
            "n_words",
            size(positions).cast("long").alias("n_hit"),
            positions.alias("hit_positions"),
            coalesce("item_ids", array()).alias("item_ids"),
            (size(positions) > 0).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    _, hits = _find_benchmark_matches(docs, benchmark, window_words, slop)
    return (
        with_document_key(docs)
        .join(materialize(hits.select(DOC_KEY_COLUMNS)), DOC_KEY_COLUMNS, "anti")
        .select("row.*")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> tuple[PositionalIndex, DataFrame]:
    """Return the positional index, and the ``hit_positions`` and ``item_ids`` of each matching document."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, window_words)),
        )

    ngrams = benchmark.select(
        "item_id", explode(let(tokenize_words("text"), build_ngrams)).alias("words")
    )
    # Deduplicate so that an n-gram shared by many items, such as a common instruction, is searched only once.
    phrases = materialize(
        ngrams.select("words")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id())
    )
    phrase_items = ngrams.join(phrases, "words").select("phrase", "item_id").distinct()
    phrase_items = LookupTable.store(
        phrase_items, coalesce(octet_length(col("item_id").cast("string")), lit(0))
    )
    index = PositionalIndex.build(docs, phrases.select(explode("words").alias("word")))
    positions = flatten(
        transform(
            collect_set(array("first", "last")), lambda span: sequence(span[0], span[1])
        )
    )
    return index, (
        phrase_items.joined_to(index.search(phrases, slop), ["phrase"])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(array_distinct(positions)).alias("hit_positions"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
