"""Secret detection using a keyword prefilter, regex matching at each hit and checksum validation."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from shelflife.llm.batches import decoded
from shelflife.llm.documents import text_bytes
from shelflife.llm.pii_patterns import Span
from shelflife.llm.secret_formats import FORMATS, SecretFormat

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
# Characters scanned per window. This bounds the number of hits buffered for a long text.
_SCAN_WINDOW_SIZE = 1 << 18

# Texts and keywords are lowercased and every hex digit is mapped to 0, so even a bare hex string
# has a keyword. This can only add false positives, which the regex patterns then reject.
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode(), ascii_lowercase.encode()
).translate(bytes.maketrans(hexdigits.encode(), b"0" * len(hexdigits)))


def _normalize_text(text: str) -> str:
    """Normalize text to one ASCII character per code point, preserving character offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


class SecretScanner:
    """Scans text for secrets using an Aho-Corasick keyword automaton and a regex per format."""

    def __init__(self, formats: Sequence[SecretFormat] = FORMATS) -> None:
        self._formats = formats
        self._patterns = [re.compile(fmt.pattern, re.ASCII) for fmt in formats]
        formats_by_keyword = defaultdict(set)
        for format_idx, fmt in enumerate(formats):
            for keyword in fmt.keywords:
                formats_by_keyword[_normalize_text(keyword)].add(format_idx)
        self._longest = max(map(len, formats_by_keyword))
        self._automaton = ahocorasick.Automaton()
        for keyword, format_indices in formats_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), format_indices))
        self._automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and format index of each keyword hit, in ascending order."""
        for offset in range(0, len(text), _SCAN_WINDOW_SIZE):
            window = _normalize_text(
                text[offset : offset + _SCAN_WINDOW_SIZE + self._longest]
            )
            yield from sorted(
                (offset + start, format_idx)
                for last_pos, (length, format_indices) in self._automaton.iter(window)
                if (start := last_pos + 1 - length) < _SCAN_WINDOW_SIZE
                for format_idx in format_indices
            )

    def scan(self, text: str) -> list[Span]:
        """Return each format's leftmost non-overlapping matches, excluding invalid ones."""
        spans, match_ends = [], [0] * len(self._formats)
        for start, format_idx in self.hits(text):
            if start >= match_ends[format_idx] and (
                match := self._patterns[format_idx].match(text, start)
            ):
                match_ends[format_idx] = match.end()
                if self._formats[format_idx].is_valid(match):
                    spans.append((self._formats[format_idx].kind, *match.span()))
        return spans


def detect_secrets(
    text: Column | str, formats: Sequence[SecretFormat] = FORMATS
) -> Column:
    """Return the secrets in a text as an array of ``kind``, ``start`` and ``end`` structs.

    The result can be passed to ``pii.redact``. Offsets are in code points and ``end`` is exclusive.
    Spans are sorted by start, with ties following the order of ``formats``. Spans of different
    kinds may overlap.

    Null or empty text returns an empty array. Long texts are scanned in full, and match length is
    unlimited. The result depends only on the text: duplicate rows get the same result, other
    columns are ignored, and empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(formats)
        for batch in batches:
            yield pa.array(list(map(scanner.scan, decoded(batch))), _SPANS_TYPE)

    return find_spans(text_bytes(text))
