"""Detect and redact personally identifiable information (PII).

Regex patterns match well-formed emails, IPv4 addresses, card numbers and international phone numbers. A
linear-chain conditional random field (CRF) over word shapes detects what they miss, such as national phone
formats, spelled-out emails and secrets. Both run in one pass over the texts, without a shuffle.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import runs
from leadflow.llm.corpus import apply_text_udf, sanitize_text
from leadflow.llm.crf import OUTSIDE, ChainCRF, fit_crf
from leadflow.llm.pii_patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    find_pattern_spans,
)
from leadflow.llm.shapes import N_FEATURES, Tokens

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII character span from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger using BIO labels: kind ``k`` has begin label ``2k + 1`` and inside label ``2k + 2``."""

    kinds: tuple[str, ...]
    crf: ChainCRF

    def tagged_spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans predicted by the CRF alone for each text."""
        tokens = Tokens(texts)
        labels = self.crf.decode(tokens.features, tokens.offsets)
        pii_indices = np.flatnonzero(labels != OUTSIDE)
        kind_ids = (labels[pii_indices] - 1) // 2
        span_ids = np.cumsum(labels[pii_indices] % 2)
        starts, lengths = runs(
            pii_indices - np.arange(len(pii_indices)),
            tokens.texts[pii_indices],
            kind_ids,
            span_ids,
        )

        spans_by_text = [[] for _ in range(len(texts))]
        for first, last, kind_id in zip(
            pii_indices[starts], pii_indices[starts + lengths - 1], kind_ids[starts]
        ):
            span = Span(
                self.kinds[kind_id],
                int(tokens.starts[first]),
                int(tokens.ends[last]),
                False,
            )
            spans_by_text[tokens.texts[first]].append(span)
        return spans_by_text

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's pattern spans plus the CRF spans that do not overlap them, sorted by kind and start."""
        spans_by_text = self.tagged_spans(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            pattern_spans = [
                Span(*span, True) for span in find_pattern_spans(texts[i].as_py())
            ]
            spans_by_text[i] = pattern_spans + _drop_overlapping_spans(
                spans_by_text[i], pattern_spans
            )
        return [
            sorted(spans, key=lambda span: (self.kinds.index(span.kind), span.start))
            for spans in spans_by_text
        ]

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII spans masked, or null if it has none."""
        pairs = zip(texts, self.spans(texts))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )


def train_tagger(examples: DataFrame, max_examples: int = 5_000) -> Tagger:
    """Train the CRF on sentences with a ``text`` and annotated ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_examples`` rows, sampled by hash, are collected to the driver for training. Null texts
    and null span arrays are treated as empty, and spans containing a null are ignored. If there are no
    training spans, the tagger returns only pattern matches.
    """
    rows = examples.select(sanitize_text().alias("text"), "spans").orderBy(
        F.xxhash64("text"), "text", "spans"
    )
    rows = rows.limit(max_examples).collect()
    valid_spans = [
        [span for span in row.spans or () if span and None not in tuple(span)]
        for row in rows
    ]
    kinds = (
        *PATTERN_KINDS,
        *sorted(
            {span.kind for spans in valid_spans for span in spans} - set(PATTERN_KINDS)
        ),
    )

    tokens = Tokens(pa.array([row.text for row in rows], pa.string()))
    labels = np.full(len(tokens.starts), OUTSIDE)
    for spans, start, end in zip(valid_spans, tokens.offsets, tokens.offsets[1:]):
        for span in spans:
            token_indices = np.flatnonzero(
                (tokens.ends[start:end] > span.start)
                & (tokens.starts[start:end] < span.end)
            )
            labels[start + token_indices] = 2 * kinds.index(span.kind) + 2
            labels[start + token_indices[:1]] -= 1
    return Tagger(
        kinds,
        fit_crf(
            tokens.features, labels, tokens.offsets, N_FEATURES, 2 * len(kinds) + 1
        ),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of detected PII, replacing any existing column of that name.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag.
    Rows are processed independently, regardless of their ids; a null or empty text has no spans.
    """
    return docs.withColumn(
        "spans",
        apply_text_udf(
            lambda texts: pa.array(tagger.spans(texts), _ARROW_SPANS_TYPE), _SPANS_TYPE
        ),
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. All rows and other columns are preserved, and texts
    without spans, including nulls, are unchanged.
    """
    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(tagger.redacted, "string"), "text")
    )


def _drop_overlapping_spans(
    spans: list[Span], priority_spans: list[Span]
) -> list[Span]:
    priority_spans = sorted(priority_spans, key=lambda span: span.start)
    starts = [span.start for span in priority_spans]
    max_ends = [0, *accumulate((span.end for span in priority_spans), max)]
    return [
        span for span in spans if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
