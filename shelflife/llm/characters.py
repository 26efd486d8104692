"""Vectorized character classification using a lookup table."""

from __future__ import annotations

import unicodedata

import numpy as np

# Bit flags, so that a word's classes can be ORed together. Caseless letters count as lowercase.
SPACE, LOWER, UPPER, DIGIT, MARK = 0, 1, 2, 4, 8


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    if character.isspace():
        return SPACE
    return {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], MARK)


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the class of each code point. Those outside the BMP (mostly emoji) are ``MARK``."""
    return _CHAR_CLASS_TABLE.take(code_points, mode="clip")
