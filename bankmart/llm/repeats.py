"""Exact substring deduplication: remove every passage that already occurs earlier in the corpus.

A single suffix array would be many times the size of the corpus. Only suffixes that match over a whole
window matter, and those share an anchor (minimizer), so the array is built in independent partitions:

1. Count the anchors. Windows whose anchor occurs once cannot repeat, so their bytes are never shuffled.
2. Partition the remaining windows by anchor. Each partition sorts its suffixes and computes their longest
   previous factors; a factor as long as the window marks a duplicate.
3. Salt frequent anchors (the ``lane`` column) to bound the group size, then compare the first occurrences
   from each salted group in a second pass.

Hashes are used only for partitioning. Matching always compares the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    lag,
    lit,
    sort_array,
    struct,
    zip_with,
)

from bankmart.llm import suffix_arrays
from bankmart.llm.batches import (
    map_batches,
    map_values,
    sizes_to_offsets,
    concat_ranges,
    get_value_sizes,
    slice_batches,
)
from bankmart.llm.documents import DOC_KEY_COLUMNS, with_document_key
from bankmart.llm.expressions import to_utf8_bytes, let
from bankmart.operators.joins import skew_lookup_join
from bankmart.session import shuffle_cleanup_scope
from bankmart.sources.scratch import ScratchFolder, materialize

WINDOWS_PER_SALT = 1 << 17
BYTES_PER_SUFFIX_ARRAY = 1 << 16

_POSITION_SCHEMA = "doc long, variant long, start long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, windows_per_lane: int = WINDOWS_PER_SALT
) -> DataFrame:
    """Remove each byte of ``text`` covered by a substring of ``min_bytes`` bytes that also starts earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Substrings are matched against the
    original input, may overlap, and never span documents. Three columns are added or replaced:

    - ``removed_spans``: the maximal removed ranges, as UTF-8 offsets ``start`` and (exclusive) ``end``;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``kept_text``: the remaining bytes as text, dropping partial characters at span boundaries.

    Returns one row per input row. Null text is treated as empty and null ids sort last. Rows with the same id and
    text count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    if min_bytes < suffix_arrays.WORD_BYTES:
        raise ValueError(f"repeats must have at least {suffix_arrays.WORD_BYTES} bytes")
    spark = docs.sparkSession
    keyed_df = with_document_key(docs)
    texts = keyed_df.select(*DOC_KEY_COLUMNS, to_utf8_bytes("text").alias("content"))
    with shuffle_cleanup_scope(spark), ScratchFolder(spark) as scratch:
        candidates_df = _find_candidate_runs(
            texts, min_bytes, windows_per_lane, scratch
        )
        classified_df = materialize(
            _classify_windows(texts.join(candidates_df, DOC_KEY_COLUMNS), min_bytes)
        )
    byte_span = struct(
        "start", (col("start") + col("windows") + min_bytes - 1).alias("end")
    )
    spans_df = (
        _find_duplicate_windows(classified_df)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(let(sort_array(collect_list(byte_span)), _merged).alias("spans"))
    )
    row_with_spans = col("row").withField(
        "removed_spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    result_df = (
        keyed_df.join(spans_df, DOC_KEY_COLUMNS, "left")
        .select(row_with_spans.alias("row"))
        .select("row.*")
    )
    content_and_spans = struct(to_utf8_bytes("text").alias("content"), "removed_spans")
    return result_df.withColumns(
        {
            "kept_bytes": map_values(
                spark, content_and_spans, _join_retained_bytes, "binary"
            ),
            "kept_text": map_values(
                spark, content_and_spans, _join_retained_text, "string"
            ),
        }
    )


def _find_candidate_runs(
    texts: DataFrame, length: int, windows_per_salt: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each document's ``runs`` that may contain a duplicate. ``lane`` is 0 unless the anchor is salted."""
    with ScratchFolder(texts.sparkSession) as local_scratch:
        schema = f"{_POSITION_SCHEMA}, windows long, anchor long, periodic boolean"
        runs_df = local_scratch.store(
            map_batches(texts, partial(_find_runs, length=length), schema)
        )
        repeated_anchors_df = local_scratch.store(
            runs_df.groupBy("anchor")
            .agg(
                expr("sum(IF(periodic, 2, 1)) AS occurrences"),
                F.sum("windows").alias("windows"),
            )
            .filter("occurrences > 1")
            .select("anchor", ceil(col("windows") / windows_per_salt).alias("lanes"))
        )
        salt = expr(
            "IF(lanes = 1, 0, 1 + pmod(xxhash64(doc, variant, start), lanes)) AS lane"
        )
        return scratch.store(
            skew_lookup_join(
                runs_df.drop("periodic"), repeated_anchors_df, ["anchor"], "inner"
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(collect_set(struct("start", "windows", "anchor", salt)).alias("runs"))
        )


def _classify_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return runs of duplicate ``windows``, plus the first occurrences in each salted group with their ``content``."""
    schema = f"{_POSITION_SCHEMA}, anchor long, lane long, content binary"
    segments_df = map_batches(
        texts, partial(_extract_run_segments, length=length), schema
    )
    grouped_df = segments_df.repartition("anchor", "lane").sortWithinPartitions(
        "anchor", "lane"
    )
    return map_batches(
        grouped_df,
        partial(_classify_groups, length=length),
        f"{_POSITION_SCHEMA}, windows long, content binary",
    )


def _find_duplicate_windows(classified_df: DataFrame) -> DataFrame:
    """Return all duplicate windows, including those whose earlier occurrence has a different salt.

    A window has at most one first occurrence per salt, so each ``content`` group has at most one row per salt.
    Spark's sort provides the suffix order here, so the previous smaller position is the preceding row.
    """
    suffix_order = Window.partitionBy("content").orderBy(*DOC_KEY_COLUMNS, "start")
    first_occurrences_df = classified_df.filter("content IS NOT NULL").withColumn(
        "previous", lag("start").over(suffix_order)
    )
    return classified_df.filter("content IS NULL").union(
        first_occurrences_df.filter("previous IS NOT NULL").drop("previous")
    )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The spans must be sorted, and none may be nested inside another."""
    starts = F.filter(
        spans, lambda span, i: coalesce(get(spans, i - 1).end < span.start, lit(True))
    )
    ends = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch with the document keys of the given ``rows``, followed by ``columns``."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS} | columns
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        content = b"".join(batch["content"].to_pylist())
        offsets = sizes_to_offsets(get_value_sizes(batch["content"]))
        if chunks := list(suffix_arrays.find_anchor_runs(content, offsets, length)):
            runs = suffix_arrays.AnchorRuns(
                *map(np.concatenate, zip(*chunks))
            )._asdict()
            yield _build_keyed_batch(batch, runs.pop("row"), **runs)


def _extract_run_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run, with the bytes covered by its windows."""
    for batch in slice_batches(batches, "content"):
        starts, window_counts, anchors, salts = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        rows, texts = (
            np.repeat(np.arange(len(batch)), get_value_sizes(batch["runs"])),
            batch["content"].to_pylist(),
        )
        bounds = zip(
            rows.tolist(),
            starts.tolist(),
            (starts + window_counts + length - 1).tolist(),
        )
        content = pa.array(
            [texts[row][start:end] for row, start, end in bounds], pa.binary()
        )
        yield _build_keyed_batch(
            batch, rows, start=starts, anchor=anchors, lane=salts, content=content
        )


def _classify_groups(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Classify sorted segments, processing several complete (anchor, salt) groups at a time."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "content", BYTES_PER_SUFFIX_ARRAY):
        anchors = batch["anchor"].to_numpy()
        salts = batch["lane"].to_numpy()
        if last_group_start := np.count_nonzero(
            (anchors != anchors[-1]) | (salts != salts[-1])
        ):
            yield from _classify_segments(
                pa.concat_batches([*buffered, batch[:last_group_start]]), length
            )
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield from _classify_segments(pa.concat_batches(buffered), length)


def _classify_segments(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, then the first occurrences in salted groups.

    Segments are concatenated in corpus order, so a smaller offset means an earlier occurrence.
    """
    segments = segments.sort_by(
        [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
    )
    sort_keys = np.stack(
        [segments[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "start")]
    )
    segments = segments.filter(
        np.concatenate([[True], (sort_keys[:, 1:] != sort_keys[:, :-1]).any(axis=0)])
    )
    content = b"".join(segments["content"].to_pylist())
    sizes = get_value_sizes(segments["content"])
    offsets = sizes_to_offsets(sizes)[:-1]
    window_counts = sizes - length + 1

    suffix_array, lcp = suffix_arrays.sort_suffixes(
        content, concat_ranges(offsets, window_counts), length
    )
    is_duplicate = np.zeros(len(content), bool)
    is_duplicate[suffix_array] = (
        suffix_arrays.longest_previous_factors(suffix_array, lcp, length) >= length
    )

    def build_output_batch(
        positions: np.ndarray, counts: np.ndarray, texts: pa.Array
    ) -> pa.RecordBatch:
        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = segments["start"].to_numpy()[rows] + positions - offsets[rows]
        return _build_keyed_batch(
            segments, rows, start=starts, windows=counts, content=texts
        )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    yield build_output_batch(
        run_starts, run_ends - run_starts, pa.nulls(len(run_starts), pa.binary())
    )
    if (is_salted := segments["lane"].to_numpy() > 0).any():
        first_occurrences = concat_ranges(offsets[is_salted], window_counts[is_salted])
        first_occurrences = first_occurrences[~is_duplicate[first_occurrences]]
        texts = pa.array(
            [content[start : start + length] for start in first_occurrences.tolist()],
            pa.binary(),
        )
        yield build_output_batch(
            first_occurrences, np.ones_like(first_occurrences), texts
        )


def _iter_retained_parts(texts: pa.StructArray) -> Iterator[list[bytes]]:
    for content, spans in zip(*(field.to_pylist() for field in texts.flatten())):
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(content),
        ]
        yield [
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]


def _join_retained_bytes(texts: pa.StructArray) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_retained_parts(texts)], pa.binary()
    )


def _join_retained_text(texts: pa.StructArray) -> pa.Array:
    retained_texts = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_parts(texts)
    ]
    return pa.array(retained_texts, pa.string())
