"""Score documents with a log-bilinear language model trained on the full corpus.

Text is split on ASCII whitespace with A-Z lowercased, and one end token is appended to each text.

The vocabulary is unbounded, so the network predicts token classes: each of the most frequent tokens has a
singleton class, and the rest are grouped by their two-character suffix. Within a class, a token's probability
is proportional to its count plus one (add-one smoothing), and all unseen words are treated as a single token
with count 0. Token probabilities therefore sum to 1 in every context.

Token counts stay in a distributed table. Tasks hold the counts for a bounded number of frequent tokens and
the rest are looked up with a join, so every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    when,
    xxhash64,
)

from bankmart.llm.batches import (
    Words,
    map_batches,
    map_values,
    sizes_to_offsets,
    slice_batches,
    split_words,
)
from bankmart.llm.expressions import to_valid_text
from bankmart.llm.log_bilinear import Network, Trainer
from bankmart.llm.model_files import read_model, write_model
from bankmart.operators.joins import skew_lookup_join
from bankmart.session import shuffle_cleanup_scope
from bankmart.sources.scratch import ScratchFolder, materialize

# Whitespace, so it cannot collide with a real word.
END_TOKEN = " "
SUFFIX_LENGTH = 2
MAX_COMMON_TOKEN_BYTES = 64

_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, log_classes double, rare array<string>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model hyperparameters. Training is one epoch split into ``rounds``, with task updates averaged after each."""

    context: int = 3
    width: int = 16
    own_classes: int = 256
    ending_classes: int = 255
    context_tokens: int = 2048
    common_tokens: int = 1 << 17
    rounds: int = 3
    learning_rate: float = 0.2


class _TokenBatch(NamedTuple):
    """A batch's tokens in order, including end tokens, and the frequency rank of each distinct word (-1 if rare)."""

    words: Words
    ranks: np.ndarray
    rows: np.ndarray
    contexts: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The bounded part of the vocabulary: suffixes and ``common`` tokens (end token first, then by descending count).

    Class and context symbol IDs share one order: each suffix, a catch-all suffix, then the most frequent tokens.
    The end token also pads the context before the start of a text.
    """

    settings: LanguageModelConfig
    common: pa.Array
    counts: np.ndarray
    endings: pa.Array
    class_sizes: np.ndarray

    @classmethod
    def of(
        cls,
        counts_df: DataFrame,
        texts: int,
        smoothed_total: int,
        config: LanguageModelConfig,
    ) -> Vocabulary:
        """Build a vocabulary from token counts. ``smoothed_total`` is the sum of ``count + 1`` over all tokens."""
        words_df = counts_df.filter(col("token") != END_TOKEN)
        short_words_df = words_df.filter(
            octet_length("token") <= MAX_COMMON_TOKEN_BYTES
        )
        top_tokens = _get_top_tokens(short_words_df, config.common_tokens)
        common = pa.array([END_TOKEN, *top_tokens["token"].to_pylist()], pa.string())
        common_counts = np.array([texts, *top_tokens["count"].to_pylist()])
        suffixes = (
            words_df.filter(
                ~col("token").isin(common[: config.own_classes].to_pylist())
            )
            .groupBy(right("token", lit(SUFFIX_LENGTH)).alias("ending"))
            .agg(F.sum(col("count") + 1).alias("size"))
            .orderBy(desc("size"), "ending")
            .limit(config.ending_classes)
            .collect()
        )
        singleton_sizes = common_counts[: config.own_classes] + 1
        suffix_sizes = [row.size for row in suffixes]
        other_size = max(smoothed_total - singleton_sizes.sum() - sum(suffix_sizes), 0)
        class_sizes = np.concatenate(
            [np.array([*suffix_sizes, other_size]) + 1, singleton_sizes]
        )
        return cls(
            config,
            common,
            common_counts,
            pa.array([row.ending for row in suffixes], pa.string()),
            class_sizes,
        )

    def network(self) -> Network:
        n_symbols = (
            len(self.endings) + 1 + min(self.settings.context_tokens, len(self.common))
        )
        return Network(
            n_symbols,
            self.settings.context,
            self.settings.width,
            self.class_sizes / self.class_sizes.sum(),
        )

    def tokens(self, texts: pa.Array) -> _TokenBatch:
        config = self.settings
        words = split_words(pc.ascii_lower(texts))
        token_id_offset = len(self.endings) + 1
        ranks = pc.index_in(words.distinct, self.common).fill_null(-1).to_numpy()
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(words.distinct, -SUFFIX_LENGTH), self.endings
        )
        suffix_ids = suffix_ids.fill_null(len(self.endings)).to_numpy()
        rows = np.repeat(
            np.arange(len(texts)), np.bincount(words.rows, minlength=len(texts)) + 1
        )

        def encode_tokens(top_k: int) -> np.ndarray:
            token_ids = np.full(len(rows), token_id_offset, np.int32)
            word_ids = np.where(
                (ranks >= 0) & (ranks < top_k), token_id_offset + ranks, suffix_ids
            )
            token_ids[np.arange(len(words.rows)) + words.rows] = word_ids[words.codes]
            return token_ids

        positions = np.arange(len(rows)) + (rows + 1) * config.context
        padded = np.full(
            len(rows) + len(texts) * config.context, token_id_offset, np.int32
        )
        padded[positions] = encode_tokens(config.context_tokens)
        contexts = np.stack(
            [padded[positions - lag] for lag in range(1, config.context + 1)], axis=1
        )
        return _TokenBatch(
            words, ranks, rows, contexts, encode_tokens(config.own_classes)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the ``counts`` (token, count) of all ``distinct_tokens`` among the ``train_tokens``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
    ) -> LanguageModel:
        """Train on the full ``text`` of every row, including duplicates. Null is empty text; empty input is allowed."""
        spark = docs_df.sparkSession
        texts_df = docs_df.select(to_valid_text("text").alias("text"))
        partial_counts_df = map_batches(
            texts_df, _count_tokens, "token string, count long"
        )
        with shuffle_cleanup_scope(spark):
            counts_df, metrics = ScratchFolder(spark).store_observed(
                partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
                distinct=count("*"),
                tokens=F.sum("count"),
                texts=F.sum(when(col("token") == END_TOKEN, col("count"))),
            )
        n_tokens = metrics["tokens"] or 0
        n_distinct = metrics["distinct"]
        vocabulary = Vocabulary.of(
            counts_df, metrics["texts"] or 0, n_tokens + n_distinct, config
        )
        weights = vocabulary.network().initial()
        for round_no in range(config.rounds):
            shard_df = texts_df.filter(
                pmod(xxhash64("text"), lit(config.rounds)) == round_no
            )
            weights = weights + _compute_mean_update(
                shard_df, vocabulary, weights, round_no
            )
        return cls(counts_df, n_tokens, n_distinct, vocabulary, weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        state = read_model(spark, f"{folder}/network.json")
        string_arrays = {
            name: pa.array(state[name], pa.string()) for name in ("common", "endings")
        }
        numeric_arrays = {
            name: np.array(state[name]) for name in ("counts", "class_sizes")
        }
        vocabulary = Vocabulary(
            LanguageModelConfig(**state["settings"]), **string_arrays, **numeric_arrays
        )
        counts_df = spark.read.parquet(f"{folder}/counts")
        weights = np.array(state["weights"], np.float32)
        return cls(counts_df, *state["totals"], vocabulary, weights)

    def save(self, folder: str) -> None:
        """Write the model to a new folder. Until saved, its counts exist only in temporary scratch storage."""
        self.counts.write.parquet(f"{folder}/counts")
        state = vars(self.vocabulary) | {
            "settings": asdict(self.vocabulary.settings),
            "weights": self.weights,
        }
        totals = self.train_tokens, self.distinct_tokens
        write_model(
            self.counts.sparkSession, f"{folder}/network.json", totals=totals, **state
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``score`` and ``base_score`` for each row.

        ``score`` is the model's log10 probability of the full text, and ``base_score`` is the add-one unigram
        baseline. A null or empty text contains only the end token. Duplicate rows and null IDs are scored
        normally, and extra columns are ignored.
        """
        score_fn = partial(
            _score_texts, vocabulary=self.vocabulary, weights=self.weights
        )
        partial_score = map_values(
            docs_df.sparkSession, to_valid_text("text"), score_fn, _PARTIAL_SCORE_SCHEMA
        ).alias("part")
        partial_df = materialize(
            docs_df.select("doc_id", partial_score).select(
                monotonically_increasing_id().alias("row_no"), "doc_id", "part.*"
            )
        )
        rare_scores_df = (
            skew_lookup_join(
                partial_df.select("row_no", explode("rare").alias("token")),
                self.counts,
                ["token"],
                "inner",
            )
            .groupBy("row_no")
            .agg(
                count("*").alias("rare_known"),
                F.sum(F.log10(col("count") + 1)).alias("rare_log_counts"),
            )
        )
        log_counts = expr("log_counts + coalesce(rare_log_counts, 0)")
        return partial_df.join(rare_scores_df, "row_no", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(rare_known, 0) AS n_known"),
            (log_counts + col("log_classes")).alias("score"),
            (
                log_counts
                - col("n_tokens") * log10(self.train_tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
        )


def _get_top_tokens(counts_df: DataFrame, top_k: int) -> pa.Table:
    """Return the most frequent tokens, prefiltering on a histogram cutoff so each task need not send its own top k."""
    min_count, n_selected = 0, 0
    for exponent, n_tokens in sorted(
        counts_df.groupBy(length(F.bin("count")) - 1).count().collect(), reverse=True
    ):
        if n_selected < top_k:
            min_count = 2**exponent
            n_selected = n_selected + n_tokens
    return (
        counts_df.filter(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(top_k)
        .toArrow()
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = split_words(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        yield pa.record_batch(
            {"token": tokens, "count": np.append(np.bincount(words.codes), len(batch))}
        )


def _compute_mean_update(
    texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, round_no: int
) -> np.ndarray:
    """Train on each partition independently and return the mean weight update, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learning_rate = vocabulary.settings.learning_rate / 2**round_no
        seed = [round_no, TaskContext.get().partitionId()]
        trainer = Trainer(vocabulary.network(), weights, learning_rate, seed)
        for batch in slice_batches(batches, "text"):
            tokens = vocabulary.tokens(batch["text"])
            trainer.learn(tokens.contexts, tokens.classes)
        # Append the token count as an extra element so it is summed along with the weight updates.
        weighted_deltas = np.append(trainer.flat - weights, 1.0) * trainer.tokens
        yield pa.record_batch(
            {
                "place": np.flatnonzero(weighted_deltas),
                "change": weighted_deltas[weighted_deltas != 0],
            }
        )

    updates = (
        map_batches(texts, train_partition, "place long, change double")
        .groupBy("place")
        .sum("change")
        .toArrow()
    )
    totals = np.zeros(len(weights) + 1)
    totals[updates[0].to_numpy()] = updates[1].to_numpy()
    return (totals[:-1] / max(totals[-1], 1)).astype(np.float32)


def _score_texts(
    texts: pa.Array, vocabulary: Vocabulary, weights: np.ndarray
) -> pa.StructArray:
    """Return each text's partial score and the ``rare`` words whose counts still need to be looked up."""
    words, ranks, rows, contexts, classes = vocabulary.tokens(texts)
    log_classes = vocabulary.network().log_probabilities(
        weights, contexts, classes
    ) / np.log(10)
    log_classes -= np.log10(vocabulary.class_sizes)[classes]
    is_rare = (ranks < 0)[words.codes]
    end_count = vocabulary.counts[0]
    n_tokens = np.bincount(rows)
    n_rare = np.bincount(words.rows[is_rare], minlength=len(texts))
    log_counts = np.where(ranks < 0, 0, np.log10(vocabulary.counts[ranks] + 1))[
        words.codes
    ]
    columns = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_rare - int(end_count == 0),
        "log_counts": np.bincount(words.rows, log_counts, len(texts))
        + np.log10(end_count + 1),
        "log_classes": np.bincount(rows, log_classes),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(n_rare), words.distinct.take(words.codes[is_rare])
        ),
    }
    return pa.record_batch(columns).to_struct_array()
