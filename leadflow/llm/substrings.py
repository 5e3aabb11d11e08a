"""Exact substring deduplication across a corpus using relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own reference. Factorizing every document against every block would take
quadratic time, so blocks are partitioned by content. The *anchor* of a window is the minimum hash
of its word n-grams, so identical windows share an anchor. Consecutive windows with the same anchor
form a *passage*, and a block contains all passages for its anchors. Each document is therefore
factorized against every block that can yield a long factor, and the result is exact. Passages are
only shuffled for anchors that occur more than once.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import (
    group_sums,
    list_array,
    lengths_to_offsets,
    group_indices,
    chunk_slices,
    concat_ranges,
    runs,
    to_binary,
    align_batches_by_key,
)
from leadflow.llm.corpus import ROW_KEY, digest, row_key, sanitize_text
from leadflow.llm.rlz import ReferenceBlock, find_long_factors, merge_intervals
from leadflow.llm.text import Words, split_batches, window_hashes, window_starts
from leadflow.operators.joins import lookup_join

ANCHOR_WORDS = 8
# To avoid skew, windows whose anchor occurs more often than this are partitioned by their own hash.
HOT_ANCHOR_THRESHOLD = 1024
BLOCK_PASSAGES = 4096
_WINDOW_CACHE_SIZE = 100_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, crowded: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Duplicates are detected on the
    original input. Words are split on ASCII whitespace and compared exactly, and a removed word's
    trailing whitespace is removed too. Returns one row per input row with ``doc_id``, the remaining
    ``text``, ``n_words``, ``n_removed`` and the removed ``spans`` as ``[start, end)`` word indices.

    Null text is treated as empty. Every row is a separate document, even with a null or duplicate id,
    so identical rows count as duplicates of each other. Other columns are ignored. ``crowded`` is the
    hot-anchor threshold; it affects the execution plan but never the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
    candidates = texts.join(_find_repeated_anchors(texts, window, crowded), "row")

    passage_schema = f"row {ROW_KEY}, first bigint, anchor bigint, passage string"
    references = candidates.mapInArrow(
        partial(_reference_passages, window=window), passage_schema
    )
    blocks = (
        references.select(
            F.coalesce("anchor", F.xxhash64("passage")).alias("anchor"), "passage"
        )
        .repartition("anchor")
        .groupBy("anchor", "passage")
        .agg((F.count("*") > 1).alias("repeated"))
        .withColumn("digest", digest(F.col("passage")))
        .sortWithinPartitions("anchor")
    )
    factors = blocks.mapInArrow(
        partial(_factor_blocks, window=window),
        "digest binary, start bigint, end bigint",
    )

    passages = candidates.mapInArrow(
        partial(_extract_passages, window=window), passage_schema
    )
    spans = (
        passages.select("row", "first", digest(F.col("passage")).alias("digest"))
        .join(factors, "digest")
        .groupBy("row")
        .agg(
            F.expr(
                "collect_set(named_struct('start', first + start, 'end', first + end)) AS spans"
            )
        )
    )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start: long, end: long>>"
    return texts.join(spans, "row", "left").mapInArrow(_remove_spans, schema)


def _find_repeated_anchors(texts: DataFrame, window: int, crowded: int) -> DataFrame:
    """For each ``row``, collect the ``runs`` of windows with a repeated anchor. Hot anchors are set to null."""
    schema = (
        f"row {ROW_KEY}, anchor bigint, first bigint, windows bigint, sightings bigint"
    )
    anchored = texts.mapInArrow(partial(_anchored_runs, window=window), schema)
    counts = (
        anchored.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .filter("total > 1")
    )
    run_expr = f"named_struct('anchor', IF(total <= {crowded}, anchor, NULL), 'first', first, 'windows', windows)"
    return (
        lookup_join(anchored, counts, "anchor", "inner")
        .groupBy("row")
        .agg(F.expr(f"collect_set({run_expr}) AS runs"))
    )


def _anchored_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of up to ``window`` consecutive windows sharing an anchor. Each window is in exactly one run.

    A repetitive run can contain its anchor more than once, so ``sightings`` counts the occurrences per run.
    """
    anchor_words = min(ANCHOR_WORDS, window)
    for batch in split_batches(batches):
        words = Words(batch["text"])
        starts, counts = window_starts(words.offsets, window)
        ngram_hashes = window_hashes(words.hashes(), anchor_words)
        anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[starts]
        text_idx = group_indices(counts)
        run_starts, run_lengths = runs(
            text_idx, anchors, concat_ranges(0, runs(text_idx, anchors)[1]) // window
        )
        n_ngrams = run_lengths + window - anchor_words
        is_anchor = ngram_hashes[
            concat_ranges(starts[run_starts], n_ngrams)
        ] == np.repeat(anchors[run_starts], n_ngrams)
        yield pa.record_batch(
            {
                "row": batch["row"].take(text_idx[run_starts]),
                "anchor": anchors[run_starts].view(np.int64),
                "first": starts[run_starts] - words.offsets[text_idx[run_starts]],
                "windows": run_lengths,
                "sightings": group_sums(is_anchor, lengths_to_offsets(n_ngrams)),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run as a space-joined passage. Runs with a null (hot) anchor yield one passage per window."""
    for batch in split_batches(batches, 2**17):
        words = Words(batch["text"])
        flat_runs = batch["runs"].flatten()
        n_windows = flat_runs.field("windows").to_numpy()
        is_hot = flat_runs.field("anchor").is_null().to_numpy(False)
        n_passages = np.where(is_hot, n_windows, 1)
        run_idx = group_indices(n_passages)
        text_idx = group_indices(pc.list_value_length(batch["runs"]).to_numpy())[
            run_idx
        ]
        first_word_idx = concat_ranges(flat_runs.field("first").to_numpy(), n_passages)

        joined, offsets = words.spaced()
        starts = words.offsets[text_idx] + first_word_idx
        ends = starts + np.where(is_hot, 1, n_windows)[run_idx] + window - 1
        passages = [
            joined[start : end - 1]
            for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist())
        ]
        yield pa.record_batch(
            {
                "row": batch["row"].take(text_idx),
                "first": first_word_idx,
                "anchor": flat_runs.field("anchor").take(run_idx),
                "passage": pa.array(passages, pa.binary()).view(pa.string()),
            }
        )


def _reference_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Filter ``_extract_passages`` to two copies of each hot window per task, enough to detect a duplicate."""
    seen_counts = Counter()
    for batch in _extract_passages(batches, window):
        if len(seen_counts) > _WINDOW_CACHE_SIZE:
            seen_counts.clear()
        keep_mask = batch["anchor"].is_valid().to_numpy(False, writable=True)
        hot_idx = np.flatnonzero(~keep_mask)
        for i, passage in zip(
            hot_idx.tolist(), batch["passage"].take(hot_idx).to_numpy(False)
        ):
            seen_counts[passage] += 1
            keep_mask[i] = seen_counts[passage] <= 2
        yield batch.filter(keep_mask)


def _factor_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in each passage as word offsets from the start of the passage."""
    for batch in _rebatch_by_anchor(batches):
        block = ReferenceBlock(batch["passage"], batch["repeated"].to_numpy(False))
        starts, ends = find_long_factors(block, window)
        passage_idx = block.passage_at[starts]
        digests = batch["digest"].take(passage_idx)
        base_offsets = block.starts[passage_idx]
        yield pa.record_batch(
            {
                "digest": digests,
                "start": starts - base_offsets,
                "end": ends - base_offsets,
            }
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted rows into blocks of about ``BLOCK_PASSAGES`` rows without splitting an anchor."""
    for batch in align_batches_by_key(batches, "anchor"):
        sizes = runs(batch["anchor"].to_numpy())[1]
        offsets = lengths_to_offsets(sizes)
        yield from (
            batch[offsets[chunk.start] : offsets[chunk.stop]]
            for chunk in chunk_slices(sizes, BLOCK_PASSAGES)
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        spans = batch["spans"].flatten()
        # Leave a one-word gap between texts so that spans from adjacent texts are never merged.
        base_offsets = words.offsets + np.arange(batch.num_rows + 1)
        shift = np.repeat(
            base_offsets[:-1],
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
        )
        starts, ends = merge_intervals(
            spans.field("start").to_numpy() + shift,
            spans.field("end").to_numpy() + shift,
        )
        span_offsets = np.searchsorted(starts, base_offsets)
        text_idx = group_indices(np.diff(span_offsets))

        byte_starts = words.starts[starts - text_idx]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends - text_idx],
            words.text_offsets[text_idx + 1],
        )
        output_bytes = np.delete(
            words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
        )
        output_offsets = (
            words.text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        merged = pa.StructArray.from_arrays(
            [starts - base_offsets[text_idx], ends - base_offsets[text_idx]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["row"].field("doc_id"),
                "text": to_binary(output_bytes, output_offsets).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": list_array(merged, span_offsets),
            }
        )
