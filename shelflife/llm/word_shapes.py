"""Tokenization and word-shape feature extraction for each token and its neighbours."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelflife.llm.batches import lengths_to_offsets, positions_within_runs
from shelflife.llm.characters import (
    MARK,
    SPACE,
    UPPER,
    classify_code_points,
    to_code_points,
)

# Cue words that signal PII or a harmless look-alike. Words in the same group share weights.
CUE_GROUPS = (
    "dr frau herr madame monsieur mr mrs ms prof sra",
    "dear miss regards",
    "name signed",
    "by is",
    "address lives",
    "avenue blvd drive lane road street",
    "ave rd st",
    "call cell fax mobile phone tel",
    "at",
    "dot",
    "com net org",
    "account acct card iban passport ssn",
    "born dob",
    "apikey bearer key secret token",
    "passwd password pwd",
    "checksum commit invoice isbn order sha version",
)
_MAX_CUE_LENGTH = 8
# A word's lookup key is its bytes packed into a little-endian integer.
_CUES = sorted(
    (int.from_bytes(word.encode(), "little"), group)
    for group, words in enumerate(CUE_GROUPS, 1)
    for word in words.split()
)
_CUE_KEYS, _GROUP_OF_CUE = np.array(_CUES, "<u8").T.copy()
# Byte masks indexed by word length. Words too long to be a cue get a zero mask.
_CUE_MASKS = np.array(
    [*((1 << 8 * length) - 1 for length in range(_MAX_CUE_LENGTH + 1)), 0], "<u8"
)

# Words have one of 16 shapes, based on their character classes and initial capital. Each of these
# punctuation marks has its own shape.
_SHAPE_PUNCTUATION = ".,:-/@_=()\"'+[]"
_PUNCTUATION_SHAPES = np.array(
    [17 + _SHAPE_PUNCTUATION.find(chr(code_point)) for code_point in range(128)],
    np.int16,
)
_SHAPE_COUNT = 17 + len(_SHAPE_PUNCTUATION)
_LENGTH_BUCKETS = np.searchsorted([1, 2, 3, 4, 5, 8, 12, 19, 31], np.arange(33)).astype(
    np.int16
)

# Maps each token attribute to its cardinality and the relative token offsets at which it is read.
_ATTRIBUTES = {
    "shape and length": (_SHAPE_COUNT * (int(_LENGTH_BUCKETS[-1]) + 1), (-2, 0, 2)),
    "shape and spacing": (_SHAPE_COUNT * 4, (-2, -1, 0, 1, 2)),
    "pair of shapes": (_SHAPE_COUNT * _SHAPE_COUNT, (0, 1)),
    "cue word": (len(CUE_GROUPS) + 1, (-4, -3, -2, -1, 0, 1)),
}
_FEATURE_TEMPLATES = [
    (name, size, offset)
    for name, (size, offsets) in _ATTRIBUTES.items()
    for offset in offsets
]
_MAX_FEATURE_OFFSET = max(abs(offset) for _, _, offset in _FEATURE_TEMPLATES)
# A token's features depend on at most this many tokens on either side of it in the same line.
CONTEXT_TOKENS = _MAX_FEATURE_OFFSET + 2
FEATURE_COUNT = sum(size for _, size, _ in _FEATURE_TEMPLATES)


class Tokens:
    """The tokens of a batch of texts: alphanumeric runs and single other non-space characters.

    Positions are code point offsets into the concatenated texts, which start at ``text_offsets``.
    Each line is a separate sequence, so a text is not affected by other texts in the batch.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self._points = to_code_points("\n".join(["", *texts, " " * _MAX_CUE_LENGTH]))
        self._classes = classify_code_points(self._points)
        is_non_space = self._classes != SPACE
        is_word_char = is_non_space & (self._classes != MARK)
        continues_word = is_word_char[1:] & is_word_char[:-1]
        self.starts = np.flatnonzero(is_non_space[1:] & ~continues_word) + 1
        self.ends = np.flatnonzero(is_non_space[:-1] & ~continues_word) + 1
        tokens_per_line = np.diff(
            self.starts.searchsorted(np.flatnonzero(self._points == ord("\n")))
        )
        self.line_lengths = tokens_per_line[tokens_per_line > 0]

    def _cues(self) -> np.ndarray:
        lowercase_bytes = (np.minimum(self._points, 255) | 0x20).astype(np.uint8)
        windows = np.ndarray(
            len(lowercase_bytes) - _MAX_CUE_LENGTH + 1,
            "<u8",
            lowercase_bytes,
            strides=(1,),
        )
        keys = windows[self.starts] & _CUE_MASKS.take(
            self.ends - self.starts, mode="clip"
        )
        cue_indices = _CUE_KEYS.searchsorted(keys)
        # Consecutive duplicates of a word are not treated as cues.
        is_repeat = np.append(False, keys[1:] == keys[:-1])
        is_repeat[lengths_to_offsets(self.line_lengths)[:-1]] = False
        is_cue = (
            (_CUE_KEYS.take(cue_indices, mode="clip") == keys)
            & ~is_repeat
            & ~np.roll(is_repeat, -1)
        )
        return np.where(is_cue, _GROUP_OF_CUE.take(cue_indices, mode="clip"), 0)

    def _shapes(self) -> np.ndarray:
        first_class = self._classes[self.starts]
        class_mask = np.bitwise_or.reduceat(self._classes, self.starts)
        punctuation_shapes = _PUNCTUATION_SHAPES.take(
            self._points[self.starts], mode="clip"
        )
        return np.where(
            first_class == MARK,
            punctuation_shapes,
            class_mask + np.int16(8) * (first_class == UPPER),
        )

    def features(self) -> np.ndarray:
        """Return feature indices, with one row per template and one column per token."""
        # Lines are separated by zero padding, so offsets past a line boundary read zeros.
        line_offsets = (
            lengths_to_offsets(self.line_lengths + _MAX_FEATURE_OFFSET)
            + _MAX_FEATURE_OFFSET
        )
        token_indices = np.repeat(
            line_offsets[:-1], self.line_lengths
        ) + positions_within_runs(self.line_lengths)

        def pad_lines(values: np.ndarray) -> np.ndarray:
            padded = np.zeros(line_offsets[-1], np.int16)
            padded[token_indices] = values
            return padded

        shapes = self._shapes()
        length_buckets = _LENGTH_BUCKETS.take(self.ends - self.starts, mode="clip")
        prev_class = self._classes[self.starts - 1]
        next_class = self._classes[self.ends]
        spacing = 2 * (prev_class == SPACE) + (next_class == SPACE)
        attributes = {
            "shape and length": pad_lines(shapes + _SHAPE_COUNT * length_buckets),
            "shape and spacing": pad_lines(shapes + _SHAPE_COUNT * spacing),
            "pair of shapes": pad_lines(
                shapes + _SHAPE_COUNT * pad_lines(shapes)[token_indices - 1]
            ),
            "cue word": pad_lines(self._cues()),
        }
        base_indices = lengths_to_offsets([size for _, size, _ in _FEATURE_TEMPLATES])[
            :-1, None
        ].astype(np.int16)
        return base_indices + np.stack(
            [
                attributes[name][token_indices + offset]
                for name, _, offset in _FEATURE_TEMPLATES
            ]
        )
