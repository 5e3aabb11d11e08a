"""Tokenisation and word-shape feature extraction for PII tagging."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from leadflow.llm.arrays import find_sorted, group_sums, group_indices
from leadflow.llm.text import Words, code_points, hash_slices

# Context words that indicate the type of a nearby number or string. Words on the same line share a shape id.
CUE_WORDS = (
    "at",
    "dot",
    "com org net edu gov",
    "email mail contact",
    "phone tel telephone mobile cell fax call telefon",
    "card visa mastercard amex",
    "ip host server",
    "ssn social",
    "token key secret password passwd bearer apikey",
    "version release section isbn order invoice commit checksum",
)

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SYMBOL = 8
_LENGTH_BUCKET_BOUNDS = np.array([1, 2, 3, 4, 5, 8, 9, 11, 12, 19, 31])
# Shape ids below 128 are the code points of ASCII symbols.
_OTHER_SYMBOL = 128
_LETTERS = 129
_NUMBERS = 136
_MIXED = 150
_CUES = 164
_EDGE = 180
_NO_SPACE_OFFSET = 192
_CONTEXT_RADIUS = 4
_SHAPES, _PAIRS = 2 * _NO_SPACE_OFFSET, 4093
_TEMPLATE_SIZES = (_SHAPES,) * (2 * _CONTEXT_RADIUS + 1) + (_PAIRS,) * 5
N_FEATURES = sum(_TEMPLATE_SIZES)


def _classify_char(char: str) -> int:
    if char.isspace() and char != "\n":
        return _SPACE
    if char.isdecimal():
        return _DIGIT
    return _LOWER if char.islower() else _UPPER if char.isupper() else _SYMBOL


_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(2**16)], np.uint8
)


class Tokens:
    """Non-null texts tokenised into alphanumeric runs and single-character symbols.

    Attributes:
        starts, ends: Character offsets of each token, relative to the start of its text.
        offsets: Index of each text's first token.
        features: Feature ids, with one row per template and one column per token.
    """

    def __init__(self, texts: pa.Array):
        chars, text_offsets = code_points(texts)
        classes = _CHAR_CLASSES.take(chars, mode="clip")
        is_alnum = (classes != _SPACE) & (classes != _SYMBOL)
        continues_token = np.zeros(len(chars) + 1, bool)
        continues_token[1:-1] = is_alnum[1:] & is_alnum[:-1]
        continues_token[text_offsets] = False
        starts = np.flatnonzero((classes != _SPACE) & ~continues_token[:-1])
        ends = np.flatnonzero((classes != _SPACE) & ~continues_token[1:]) + 1

        self.offsets = np.searchsorted(starts, text_offsets)
        self.texts = group_indices(np.diff(self.offsets))
        self.starts, self.ends = (
            starts - text_offsets[self.texts],
            ends - text_offsets[self.texts],
        )

        shapes = _token_shapes(chars, classes, starts, ends)
        no_space = (self.starts > 0) & (starts == np.roll(ends, 1))
        no_space &= (shapes != ord("\n")) & (np.roll(shapes, 1) != ord("\n"))
        self.features = _extract_features(
            shapes + _NO_SPACE_OFFSET * no_space,
            _word_signatures(shapes, no_space),
            self.texts,
            len(texts),
        )


def _token_shapes(
    chars: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each token's shape id: its symbol, cue group, case pattern or, if it has digits, length bucket."""
    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.int32)
    case_shapes = (
        _LETTERS
        + class_mask
        + (class_mask == _LOWER | _UPPER) * (classes[starts] == _LOWER)
    )
    shapes = np.where(
        class_mask == _SYMBOL,
        np.minimum(chars[starts], _OTHER_SYMBOL).astype(np.int32),
        case_shapes,
    )

    numeric_indices = np.flatnonzero(class_mask & _DIGIT)
    length_buckets = np.searchsorted(
        _LENGTH_BUCKET_BOUNDS, ends[numeric_indices] - starts[numeric_indices]
    )
    shapes[numeric_indices] = (
        np.where(class_mask[numeric_indices] == _DIGIT, _NUMBERS, _MIXED)
        + length_buckets
    )

    cues = Words(pa.array(CUE_WORDS))
    order = np.argsort(cues.hashes())
    lowercased = np.minimum(chars, 255).astype(np.uint8) | np.uint8(32)
    matched, cue_indices = find_sorted(
        cues.hashes()[order], hash_slices(lowercased, starts, ends)
    )
    shapes[matched] = _CUES + group_indices(cues.counts)[order[cue_indices]]
    return shapes


def _word_signatures(shapes: np.ndarray, no_space: np.ndarray) -> np.ndarray:
    """For each token, encode the at signs, digits, dots, dashes and colons in its whitespace-delimited word."""
    offsets = np.append(np.flatnonzero(~no_space), len(shapes))
    symbol_specs = [
        (shapes == ord(symbol), cap)
        for symbol, cap in (("@", 1), (".", 3), ("-", 3), (":", 2))
    ]
    signatures = np.zeros(len(offsets) - 1, np.int64)
    for mask, cap in [*symbol_specs, ((shapes >= _NUMBERS) & (shapes < _CUES), 1)]:
        signatures = signatures * (cap + 1) + np.minimum(group_sums(mask, offsets), cap)
    return np.repeat(signatures, np.diff(offsets))


def _extract_features(
    shapes: np.ndarray, signatures: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return feature ids for context-window shapes, nearby shape bigrams and each (word signature, shape) pair."""
    positions = np.arange(len(shapes)) + _CONTEXT_RADIUS * (text_ids + 1)
    padded = np.full(len(shapes) + _CONTEXT_RADIUS * (n_texts + 1), _EDGE, np.int32)
    padded[positions] = shapes
    context = [
        padded[positions + shift]
        for shift in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    ]
    pairs = [
        *pairwise(context[_CONTEXT_RADIUS - 2 : _CONTEXT_RADIUS + 3]),
        (signatures, shapes),
    ]
    features = np.stack(
        [*context, *((first * _SHAPES + second) % _PAIRS for first, second in pairs)],
        dtype=np.int32,
    )
    features += np.cumsum((0, *_TEMPLATE_SIZES[:-1]))[:, None]
    return features
