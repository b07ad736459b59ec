"""A toxicity classifier: gradient-boosted trees over dense features, calibrated to probabilities.

The features are lexicon match densities, the proximity of insults to second-person pronouns, and the rates of
capitalization, punctuation and obfuscated words. The lexicon combines a short predefined list with words and stems
learned from the labels. Training features use an out-of-fold lexicon, so the trees learn how well it generalizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from bankmart.llm.batches import map_batches, map_values, slice_batches, split_words
from bankmart.llm.boosting import CalibratedTrees, Tree
from bankmart.llm.expressions import let, to_valid_text
from bankmart.llm.model_files import read_model, write_model
from bankmart.llm.toxicity_features import (
    EVIDENCE_THRESHOLDS,
    LISTED_TERMS,
    Lexicon,
    NormalizedWords,
    extract_features,
    extract_terms,
)
from bankmart.operators.ordering import top_n_per_key
from bankmart.session import shuffle_cleanup_scope
from bankmart.sources.scratch import ScratchFolder

MAX_EXAMPLES = 50_000
MAX_TERMS = 50_000
NUM_FOLDS = 5
# A learned term's toxic share must close at least this fraction of the gap between the base rate and 1.
MIN_TOXIC_SHARE = 0.6

_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        listed_terms: Sequence[str] = tuple(LISTED_TERMS),
    ) -> ToxicityModel:
        """Train on the rows of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

        At most ``max_examples`` labels are sampled by id hash, and the lexicon keeps the top ``max_terms``
        terms. These limits bound all broadcast and collected data. Null ids and labels are skipped, and an
        id with several labels is toxic if any of them is. If the labels contain a single class, every score
        equals that class. If there are no labels, every score is 0.
        """
        spark = docs.sparkSession
        with shuffle_cleanup_scope(spark), ScratchFolder(spark) as scratch:
            examples = scratch.store(
                _build_training_examples(docs, labels, max_examples)
            )
            lexicon = Lexicon(
                list(listed_terms),
                *_learn_terms(examples, listed_terms, max_terms, scratch),
            )
            featurize = partial(_featurize_batches, lexicon=lexicon)
            table = map_batches(
                examples,
                featurize,
                "family long, toxic int, fold int, features array<float>",
            ).toArrow()
        table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
        features = np.array(table["features"].to_numpy().tolist())
        return cls(
            lexicon,
            CalibratedTrees.fit(
                features, table["toxic"].to_numpy() * 1.0, table["fold"].to_numpy()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        model_data = read_model(spark, f"{folder}/toxicity.json")
        listed_terms, terms, evidence = model_data["lexicon"]
        trees = [
            Tree(splits, np.array(leaves)) for splits, leaves in model_data["trees"]
        ]
        lexicon = Lexicon(
            listed_terms, pa.array(terms, pa.string()), np.array(evidence, np.float32)
        )
        return cls(lexicon, CalibratedTrees(trees, *map(np.array, model_data["curve"])))

    def save(self, spark: SparkSession, folder: str) -> None:
        curve = self.trees.margins, self.trees.probabilities
        write_model(
            spark,
            f"{folder}/toxicity.json",
            lexicon=self.lexicon,
            trees=self.trees.trees,
            curve=curve,
        )

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "toxicity"
    ) -> DataFrame:
        """Add the document-level toxicity probability as ``output``, replacing any column of that name.

        The score depends only on the text, and null is treated as empty. Preserves the row count and does not shuffle.
        """
        return docs.withColumn(output, self._probability(docs, text))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows whose toxicity score is below ``threshold``."""
        return docs.filter(self._probability(docs, text) < threshold)

    def predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.trees.predict(
                extract_features(texts, self.lexicon, np.full(len(texts), NUM_FOLDS))
            )
        )

    def _probability(self, docs: DataFrame, text: str) -> Column:
        return map_values(
            docs.sparkSession, to_valid_text(text), self.predict, "double"
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return labelled texts, deduplicated by family and label and assigned to folds.

    ``family`` is the MinHash of a text's five-word shingles, which exact duplicates and most near-duplicates share.
    Without deduplication, harmless words in a heavily duplicated toxic text would be learned as toxic.
    """

    def compute_minhash(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - 4, lit(1)))
        return array_min(
            transform(starts, lambda start: xxhash64(F.slice(words, start, 5)))
        )

    sampled_labels = (
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", to_valid_text("text"))
    )
    hashed_texts = texts.withColumn("family", let(split("text", " "), compute_minhash))
    return top_n_per_key(
        hashed_texts, ["family", "toxic"], [xxhash64("text")], 1
    ).select(
        "family", "toxic", pmod(F.hash("family"), lit(NUM_FOLDS)).alias("fold"), "text"
    )


def _learn_terms(
    examples: DataFrame,
    listed_terms: Sequence[str],
    max_terms: int,
    scratch: ScratchFolder,
) -> tuple[pa.Array, np.ndarray]:
    """Return terms that predict toxicity, and their evidence with each fold held out in turn and then on all folds."""

    def term_count(label: str, view: int) -> Column:
        return sum(col(f"{label}_{fold}") for fold in range(NUM_FOLDS) if fold != view)

    def total_word_count(label: str, view: int) -> Column:
        return (
            coalesce(
                F.sum(when(~col("term").endswith(" "), term_count(label, view))), lit(0)
            )
            + 1
        )

    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    views = range(NUM_FOLDS + 1)
    partial_counts = map_batches(
        examples, partial(_count_terms, listed_terms=listed_terms), schema
    )
    counts, metrics = scratch.store_observed(
        partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        ),
        odds=array(
            *(
                total_word_count("toxic", view) / total_word_count("clean", view)
                for view in views
            )
        ),
    )
    base_rates = [odds / (1 + odds) for odds in metrics["odds"]]
    scores = array(
        *(
            _log_likelihood_ratio(
                term_count("clean", view), term_count("toxic", view), base_rates[view]
            )
            for view in views
        )
    )
    top_terms = (
        counts.select("term", scores.cast("array<float>").alias("evidence"))
        .filter(array_max("evidence") >= EVIDENCE_THRESHOLDS[0])
        .orderBy(array_max("evidence").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    evidence = np.array([row.evidence for row in top_terms], np.float32).reshape(
        len(top_terms), NUM_FOLDS + 1
    )
    return pa.array([row.term for row in top_terms], pa.string()), evidence.T


def _log_likelihood_ratio(
    clean_count: Column, toxic_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a term's toxic share against the base rate, or 0 if the share is too low."""
    share = try_divide(toxic_count, clean_count + toxic_count)
    ratio = toxic_count * log(share / base_rate) + coalesce(
        clean_count * log((1 - share) / (1 - base_rate)), lit(0.0)
    )
    return when(
        share >= base_rate + MIN_TOXIC_SHARE * (1 - base_rate), ratio
    ).otherwise(0.0)


def _count_terms(
    batches: Iterator[pa.RecordBatch], listed_terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count the terms in each batch by fold and label, counting each word once per text.

    Toxic texts that contain a listed term are skipped, since their label says little about their other words.
    """
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        toxic = batch["toxic"].to_numpy()
        normalized = NormalizedWords.of(words.distinct)
        column_indices = 2 * batch["fold"].to_numpy() + toxic
        listed_counts = np.bincount(
            words.rows, normalized.among(listed_terms)[words.codes], len(batch)
        )
        encoded_words = normalized.plain.dictionary_encode()
        pairs = np.sort(
            (words.rows << 32 | encoded_words.indices.to_numpy()[words.codes])[
                (toxic * listed_counts == 0)[words.rows]
            ]
        )
        row_indices, word_codes = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32
        )
        for terms in extract_terms(encoded_words.dictionary):
            encoded_terms = terms.dictionary_encode()
            codes = encoded_terms.indices.fill_null(-1).to_numpy()[word_codes]
            num_terms = len(encoded_terms.dictionary)
            counts = np.bincount(
                (column_indices[row_indices] * num_terms + codes)[codes >= 0],
                minlength=2 * NUM_FOLDS * num_terms,
            )
            yield pa.record_batch(
                [encoded_terms.dictionary, *counts.reshape(2 * NUM_FOLDS, num_terms)],
                ["term", *_COUNT_COLUMNS],
            )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        features = extract_features(batch["text"], lexicon, batch["fold"].to_numpy())
        yield batch.drop_columns("text").append_column(
            "features", pa.array(list(features))
        )
