"""Detect benchmark contamination in a corpus, including edited or reformatted passages.

Benchmark items are split into overlapping windows, and a document is contaminated if it contains any
window within a maximum edit distance. Matching is case-insensitive and collapses each run of punctuation
and whitespace to one space. The benchmark is sent to tasks in bounded blocks; documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import group_indices, concat_ranges
from leadflow.llm.corpus import (
    ROW_KEY,
    filter_by_row_keys,
    row_key,
    stored,
    sanitize_text,
)
from leadflow.llm.qgrams import Occurrences, PatternIndex
from leadflow.llm.text import code_points, split_batches
from leadflow.operators.conform import union_by_name

# Approximate number of benchmark characters a task indexes at a time (about 150 MB of memory).
BLOCK_CHARS = 500_000
_LEAK_SCHEMA = f"row {ROW_KEY}, item_id bigint, start bigint, end bigint, edits int"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.array(
    [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in map(chr, range(2**16))],
    np.uint32,
)


@dataclass(frozen=True)
class MatchRules:
    """Fuzzy matching settings for leak detection.

    Attributes:
        window: Window length in characters. Windows overlap by 75%; a shorter item is a single window.
        error_rate: Edits allowed per window character, capped so that at least one q-gram stays intact.
        q: Length of each q-gram.
        min_chars: Minimum item length. Shorter items are skipped, as a match is not evidence of a leak.
    """

    window: int = 64
    error_rate: float = 0.1
    q: int = 7
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not 1 < self.q <= self.min_chars <= self.window or self.error_rate < 0:
            raise ValueError(
                "Expected 1 < q <= min_chars <= window and an error rate of at least 0"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document span that matches windows of a benchmark item.

    Each row has the document's ``row`` key, the ``item_id``, ``start`` and exclusive ``end`` in code points
    of the original text, and the minimum ``edits`` of any window in the span. Null texts in either input
    are treated as empty, ids may be null or duplicated, and other columns are ignored. The corpus is
    scanned once per ``block_chars`` characters of the benchmark.
    """
    texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        return stored(
            texts.mapInArrow(
                partial(_search_batches, items=block_items, rules=rules), _LEAK_SCHEMA
            )
        )

    return union_by_name(*map(search_block, range(n_blocks)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and sorted ``leaks`` (see ``find_leaks``) for every row."""
    leak = F.struct("start", "end", "item_id", "edits")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )
    joined = docs.select(row_key().alias("row")).join(leaks, "row", "left")
    return joined.selectExpr(
        "row.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows that contain a benchmark leak, leaving all columns unchanged."""
    return filter_by_row_keys(docs, find_leaks(docs, benchmark, rules), "anti")


def normalize_texts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized code points, their per-text offsets, their original positions and the original offsets."""
    raw_chars, original_offsets = code_points(texts)
    chars = np.where(
        raw_chars < len(_NORMALIZATION_TABLE),
        _NORMALIZATION_TABLE.take(raw_chars, mode="clip"),
        raw_chars,
    )
    keep_mask = np.ones(len(raw_chars) + 1, bool)
    keep_mask[1:-1] = (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)
    keep_mask[original_offsets] = True
    positions = np.flatnonzero(keep_mask[:-1])
    return (
        chars[positions],
        np.searchsorted(positions, original_offsets),
        positions,
        original_offsets,
    )


def index_windows(
    items: pa.Array, rules: MatchRules
) -> tuple[PatternIndex, np.ndarray]:
    """Index the items' sliding windows and return the index with a window-to-item mapping."""
    chars, offsets, _, _ = normalize_texts(items)
    padded = np.append(chars, 0)
    starts = offsets[:-1] + (padded[offsets[:-1]] == _SPACE)
    ends = offsets[1:] - (padded[offsets[1:] - 1] == _SPACE)
    stride = -(-rules.window // 4)
    max_shifts = np.maximum(ends - starts - rules.window, 0)
    window_counts = (1 + -(-max_shifts // stride)) * (ends - starts >= rules.min_chars)

    item_indices = group_indices(window_counts)
    window_starts = starts[item_indices] + np.minimum(
        concat_ranges(0, window_counts) * stride, max_shifts[item_indices]
    )
    lengths = np.minimum(ends[item_indices] - window_starts, rules.window)
    max_edits = np.minimum(
        (lengths * rules.error_rate).astype(np.int64), lengths // rules.q - 1
    )
    return PatternIndex(chars, window_starts, lengths, max_edits, rules.q), item_indices


def _search_batches(
    batches: Iterator[pa.RecordBatch], items: pa.Table, rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    index, window_to_item = index_windows(items["text"].combine_chunks(), rules)
    item_ids = items["item_id"].combine_chunks()
    for batch in split_batches(batches):
        chars, offsets, positions, original_offsets = normalize_texts(batch["text"])
        match_chunks = [
            chunk for chunk in index.search(chars, offsets) if len(chunk.text)
        ]
        if match_chunks:
            matches = Occurrences(*map(np.concatenate, zip(*match_chunks)))
            leaks = _merge_occurrences(
                matches._replace(pattern=window_to_item[matches.pattern])
            )
            yield pa.record_batch(
                {
                    "row": batch["row"].take(leaks.text),
                    "item_id": item_ids.take(leaks.pattern),
                    "start": positions[leaks.start] - original_offsets[leaks.text],
                    "end": positions[leaks.end - 1] + 1 - original_offsets[leaks.text],
                    "edits": leaks.edits,
                }
            )


def _merge_occurrences(matches: Occurrences) -> Occurrences:
    """Merge overlapping or adjacent occurrences of the same pattern in the same text."""
    group_offsets = (matches.pattern * (matches.text.max() + 1) + matches.text) * (
        matches.end.max() + 1
    )
    order = np.argsort(group_offsets + matches.start)
    text, pattern, start, end, edits = (values[order] for values in matches)
    running_max_end = np.maximum.accumulate(group_offsets[order] + end)
    run_starts = np.flatnonzero(
        np.append(True, (group_offsets[order] + start)[1:] > running_max_end[:-1])
    )
    merged_ends = np.maximum.reduceat(end, run_starts)
    min_edits = np.minimum.reduceat(edits, run_starts)
    return Occurrences(
        text[run_starts], pattern[run_starts], start[run_starts], merged_ends, min_edits
    )
