"""A Parquet-backed positional inverted index with phrase and proximity search, implemented in pure Spark SQL.

The index is sharded by document: each task sorts its own postings by term, so building it needs no shuffle
and no posting list is ever collected in one place. A search generates candidates from a phrase's rarest term
and intersects them with the other terms' posting lists, each shifted by its offset in the phrase. The join
keys include document and position, so frequent words or passages do not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    count,
    count_distinct,
    expr,
    first,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    size,
    split,
    translate,
    when,
)

from bankmart.llm.documents import DOC_KEY_COLUMNS, with_document_key
from bankmart.llm.expressions import to_valid_text
from bankmart.llm.lookups import LookupTable
from bankmart.operators.joins import bloom_filter_by_keys
from bankmart.session import shuffle_cleanup_scope
from bankmart.sources.scratch import ScratchFolder, materialize

# Word delimiters: all non-alphanumeric ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Term ID of the empty sentinel word appended to every document. Its position is the document's length.
END = -1


def tokenize_words(text: str | Column) -> Column:
    """Split text into words with A-Z lowercased. Null text yields an empty array."""
    normalized = translate(
        to_valid_text(text),
        ascii_uppercase + SEPARATORS,
        ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class PositionalIndex:
    """An index of a ``lexicon`` (word, term, frequency) and ``postings`` (term, document key, zero-based position)."""

    lexicon: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        vocabulary: DataFrame | None = None,
        folder: str | None = None,
    ) -> PositionalIndex:
        """Index the full text of each document into a new ``folder``, which defaults to a scratch folder.

        If the phrases are known in advance, pass their words as ``vocabulary`` (column ``word``) to skip storing
        postings for all other words. Only phrases made up of those words can then be found.
        """
        spark = docs_df.sparkSession
        folder = folder or ScratchFolder(spark).path
        words_df = with_document_key(docs_df).select(
            *DOC_KEY_COLUMNS,
            posexplode(array_append(tokenize_words("text"), "")).alias(
                "position", "word"
            ),
        )
        vocab_df = (
            (words_df if vocabulary is None else vocabulary)
            .select("word")
            .union(spark.sql("SELECT ''"))
            .distinct()
        )
        term_id = when(col("word") == "", END).otherwise(monotonically_increasing_id())
        term_lookup = LookupTable.store(
            vocab_df.withColumn("term", term_id), octet_length("word")
        )
        postings_df = (
            term_lookup.joined_to(words_df, ["word"])
            .select("term", *DOC_KEY_COLUMNS, "position")
            .sortWithinPartitions("term")
        )
        postings_df.write.parquet(f"{folder}/postings")
        frequencies_df = (
            spark.read.parquet(f"{folder}/postings")
            .groupBy("term")
            .agg(count("*").alias("frequency"))
        )
        term_lookup.joined_to(
            frequencies_df.filter(col("term") != END), ["term"]
        ).write.parquet(f"{folder}/lexicon")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(
            spark.read.parquet(f"{folder}/lexicon"),
            spark.read.parquet(f"{folder}/postings"),
        )

    def documents(self) -> DataFrame:
        """Return the document key and ``n_words`` for every indexed row."""
        return self.postings.filter(col("term") == END).select(
            *DOC_KEY_COLUMNS, col("position").cast("long").alias("n_words")
        )

    def search(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches for ``phrases_df`` (a unique ``phrase`` ID and its ``words``), including overlapping ones.

        Returns the document key, ``phrase``, and the positions of the ``first`` and ``last`` matched word. Each
        word may be up to ``slop`` positions from its expected position relative to the phrase's rarest word, so
        one word in the text may match repeated words in the phrase. An empty phrase matches nothing.
        """
        if slop < 0:
            raise ValueError("the slop cannot be negative")
        query_terms = self._slots(phrases_df)

        def filter_terms(condition: str) -> LookupTable:
            return query_terms._replace(rows=query_terms.rows.filter(condition))

        candidates_df = filter_terms("rarity = 1").joined_to(self.postings, ["term"])
        candidates_df = candidates_df.selectExpr(
            *DOC_KEY_COLUMNS,
            "phrase",
            "position AS pivot",
            "position AS first",
            "position AS last",
        )
        # A phrase with no terms left rechecks its last one, so the join does not drop its candidates.
        with shuffle_cleanup_scope(phrases_df.sparkSession):
            pairs_df = self._intersected(
                candidates_df, filter_terms("rarity = least(2, length)"), "1", slop
            )
            matches_df = self._intersected(
                pairs_df,
                filter_terms("rarity >= least(3, length)"),
                "greatest(length - 2, 1)",
                slop,
            )
        return matches_df.drop("pivot")

    def _slots(self, phrases_df: DataFrame) -> LookupTable:
        """Return each term's ``rarity`` rank and ``shift`` from the rarest term. Drop phrases with unindexed words."""
        words_df = phrases_df.select(
            "phrase",
            size("words").alias("length"),
            posexplode("words").alias("offset", "word"),
        )
        rarity_window = Window.partitionBy("phrase").orderBy("frequency", "offset")
        phrase_window = rarity_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        query_terms_df = words_df.join(self.lexicon, "word").select(
            "phrase",
            "length",
            "term",
            row_number().over(rarity_window).alias("rarity"),
            (col("offset") - first("offset").over(phrase_window)).alias("shift"),
            count("*").over(phrase_window).alias("occurring"),
        )
        return LookupTable.store(
            query_terms_df.filter("occurring = length").drop("occurring")
        )

    def _intersected(
        self,
        candidates_df: DataFrame,
        query_terms: LookupTable,
        n_terms_expr: str,
        slop: int,
    ) -> DataFrame:
        """Keep candidates with a posting at the expected position for all ``n_terms_expr`` of their ``query_terms``."""
        join_keys = [*DOC_KEY_COLUMNS, "position", "term"]
        expected_df = query_terms.joined_to(candidates_df, ["phrase"]).selectExpr(
            "*",
            f"explode(sequence(pivot + shift - {slop}, pivot + shift + {slop})) AS position",
        )
        postings_df = query_terms._replace(
            rows=query_terms.rows.select("term").distinct()
        ).joined_to(self.postings, ["term"], "semi")
        return materialize(
            expected_df.join(
                bloom_filter_by_keys(postings_df, expected_df, join_keys),
                join_keys,
                "semi",
            )
            .groupBy(*DOC_KEY_COLUMNS, "phrase", "pivot", "length")
            .agg(
                expr("min(least(first, position)) AS first"),
                expr("max(greatest(last, position)) AS last"),
                count_distinct("rarity").alias("found"),
            )
            .filter(f"found = {n_terms_expr}")
            .select(candidates_df.columns)
        )
