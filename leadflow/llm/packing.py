"""Pack tokenized documents into training sequences using online best-fit bin packing in bounded memory.

Each task keeps a fixed number of open sequences (windows) and adds each document to the best-fitting one.
If none has room, the fullest window is flushed. No sorting or text shuffle is needed; only the
underfilled windows left at the end of each task are shuffled and merged.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadflow.llm.arrays import list_array, list_values, lengths_to_offsets
from leadflow.llm.corpus import stored, sanitize_text
from leadflow.llm.text import split_batches
from leadflow.llm.tokens import ENCODING_PORTION_BYTES, Vocabulary
from leadflow.operators.conform import union_by_name

_PIECE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
SEQUENCE = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int32(),
        "pieces": pa.list_(_PIECE),
        "input_ids": pa.list_(pa.int32()),
    }
)
# Number of underfilled windows merged per task.
MERGE_WINDOWS = 4096
_BATCH_SEQUENCES = 256


@dataclass(frozen=True)
class PackingRules:
    """Sequence packing settings.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        open_windows: Maximum number of open sequences per task.
        max_gap: A window with more free slots than this is filled with a prefix of the document that did
            not fit before it is flushed. If set to ``capacity``, only oversized documents are split.
        pad_id: Token id used to pad a sequence to ``capacity``, unless its length is a power of two.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_gap: int = 16
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and open_windows must be positive, and max_gap must not be negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class OpenSequence:
    """A sequence that is still being filled."""

    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.free)
        # Copy the slice so that an open window does not keep the whole batch's token ids in memory.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.free -= len(head.ids)
        return remainder


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize and pack all documents, returning one row per sequence.

    Each row has a unique ``sequence_id``, the padded ``input_ids``, ``n_tokens`` excluding padding,
    and its ``pieces``: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset``
    in the sequence. Every token belongs to exactly one piece, and at most one sequence has more than
    ``max_gap`` free slots. A null or empty text produces only the end-of-document token. Every input
    row is packed regardless of its id; other columns are ignored.
    """
    schema = from_arrow_schema(SEQUENCE)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sequences = texts.mapInArrow(
        partial(_pack_texts, vocabulary=vocabulary, rules=rules), schema
    )
    is_underfilled = F.col("n_tokens") < rules.capacity - rules.max_gap

    completed = []
    while True:
        sequences = stored(sequences)
        underfilled = sequences.where(is_underfilled)
        if (n_underfilled := underfilled.count()) <= 1:
            return union_by_name(*completed, sequences)
        completed.append(sequences.where(~is_underfilled))
        merge = partial(_merge_leftovers, rules=rules, level=len(completed))
        sequences = underfilled.repartition(
            math.ceil(n_underfilled / MERGE_WINDOWS)
        ).mapInArrow(merge, schema)


def pack_best_fit(
    pieces: Iterable[Piece], rules: PackingRules
) -> Iterator[OpenSequence]:
    """Pack a stream of pieces using best fit. Only the last window can have more than ``max_gap`` free slots."""
    by_free_slots, windows = attrgetter("free"), []
    for piece in pieces:
        while len(piece.ids):
            best_fit_index = bisect_left(windows, len(piece.ids), key=by_free_slots)
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(windows) < rules.open_windows:
                window = OpenSequence(rules.capacity)
            elif windows[0].free > rules.max_gap:
                window = windows.pop(0)
            else:
                yield windows.pop(0)
                continue
            piece = window.take(piece)
            if window.free:
                insort(windows, window, key=by_free_slots)
            else:
                yield window

    yield from (window for window in windows if window.free <= rules.max_gap)
    underfilled = [window for window in windows if window.free > rules.max_gap]
    if len(underfilled) > 1:
        underfilled = pack_best_fit(
            (piece for window in underfilled for piece in window.pieces),
            replace(rules, open_windows=1),
        )
    yield from underfilled


def unpack_sequences(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Piece]]:
    """Yield ``(sequence_id, offset, piece)`` for each piece in a batch of sequences, including its token ids."""
    ids, offsets = list_values(batch["input_ids"])
    for sequence_id, sequence_start, pieces in zip(
        batch["sequence_id"].to_pylist(), offsets, batch["pieces"].to_pylist()
    ):
        for piece in pieces:
            token_ids = ids[sequence_start + piece["offset"] :][: piece["length"]]
            yield sequence_id, piece["offset"], Piece(
                piece["doc_id"], piece["start"], piece["doc_tokens"], token_ids
            )


def _pack_texts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, rules: PackingRules
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[Piece]:
        for batch in split_batches(batches, ENCODING_PORTION_BYTES):
            ids, offsets = vocabulary.encoder().encode(batch["text"])
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                yield Piece(doc_id, 0, end - start, ids[start:end])

    return _to_sequence_batches(
        pack_best_fit(tokenize_documents(), rules), rules, level=0
    )


def _merge_leftovers(
    batches: Iterator[pa.RecordBatch], rules: PackingRules, level: int
) -> Iterator[pa.RecordBatch]:
    pieces = (piece for batch in batches for _, _, piece in unpack_sequences(batch))
    return _to_sequence_batches(pack_best_fit(pieces, rules), rules, level)


def _to_sequence_batches(
    windows: Iterable[OpenSequence], rules: PackingRules, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``SEQUENCE`` batches whose sequence ids encode the merge level, partition id and output order."""
    first_id = level << 56 | TaskContext.get().partitionId() << 32
    for chunk in batched(enumerate(windows, first_id), _BATCH_SEQUENCES):
        n_tokens = np.array([rules.capacity - window.free for _, window in chunk])
        offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), rules.capacity, n_tokens)
        )
        ids = np.full(offsets[-1], rules.pad_id, np.int32)
        piece_metadata = []
        for (_, window), sequence_start in zip(chunk, offsets.tolist()):
            piece_metadata.append([])
            position = sequence_start
            for doc_id, start, doc_tokens, token_ids in window.pieces:
                piece_metadata[-1].append(
                    (
                        doc_id,
                        start,
                        len(token_ids),
                        doc_tokens,
                        position - sequence_start,
                    )
                )
                ids[position : position + len(token_ids)] = token_ids
                position += len(token_ids)
        columns = [
            [sequence_id for sequence_id, _ in chunk],
            n_tokens.tolist(),
            piece_metadata,
            list_array(ids, offsets),
        ]
        yield pa.record_batch(columns, SEQUENCE)
