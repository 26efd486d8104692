"""PII detection using regex patterns, plus a conditional random field (CRF) for what they miss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct, transform, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from shelflife.llm.batches import decoded, lengths_to_offsets, slice_by_size
from shelflife.llm.crf import JOINT_CONTEXT_SIZE, LinearChainCRF, Lattice
from shelflife.llm.documents import text_bytes
from shelflife.llm.pii_patterns import Span, find_pattern_spans
from shelflife.llm.word_shapes import CONTEXT_TOKENS, FEATURE_COUNT, Tokens

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "tagged": pa.bool_(),
        }
    )
)
# Inference batches hold about this many characters; training batches hold 64 lines.
_BATCH_SIZE = 1 << 20
_TRAINING_BATCH_SIZE = 64


class Tagger:
    """BIO tagger: labels tokens as outside (0), beginning (odd) or inside (even) a PII span."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], epochs: int
    ) -> None:
        self.kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        self._model = LinearChainCRF(FEATURE_COUNT, 1 + 2 * len(self.kinds))
        batches = []
        for start in range(0, len(examples), _TRAINING_BATCH_SIZE):
            texts, spans = zip(*examples[start : start + _TRAINING_BATCH_SIZE])
            tokens = Tokens(texts)
            if len(tokens.starts):
                lattice = Lattice(tokens.features(), tokens.line_lengths)
                batches.append((lattice, self._labels_of(tokens, spans)))
        self._model.train(batches, epochs)

    def _labels_of(
        self, tokens: Tokens, spans_by_text: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        labels = np.zeros(len(tokens.starts), np.int64)
        for (offset, limit), spans in zip(pairwise(tokens.text_offsets), spans_by_text):
            for kind, start, end in spans:
                bounds = np.clip([offset + start, offset + end], offset, limit)
                span_labels = labels[slice(*tokens.starts.searchsorted(bounds))]
                span_labels[:] = 2 * self.kinds.index(kind) + 2
                span_labels[:1] -= 1
        return labels

    def _decode(self, texts: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(text index, kind, start, end)`` for each span in one batch."""
        tokens = Tokens(texts)
        if not len(tokens.starts):
            return
        labels = self._model.decode(tokens.features(), tokens.line_lengths)
        kind_ids = (labels - 1) // 2
        is_boundary = np.append(
            (labels % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0), True
        )
        is_boundary[lengths_to_offsets(tokens.line_lengths)] = True
        boundaries = np.flatnonzero(is_boundary)
        is_entity = kind_ids[boundaries[:-1]] >= 0
        for start, end in zip(boundaries[:-1][is_entity], boundaries[1:][is_entity]):
            text_index = (
                tokens.text_offsets.searchsorted(tokens.starts[start], "right") - 1
            )
            bounds = [tokens.starts[start], tokens.ends[end - 1]] - tokens.text_offsets[
                text_index
            ]
            yield text_index, self.kinds[kind_ids[start]], *bounds.tolist()

    def _pieces(self, text: str) -> Iterator[tuple[slice, range]]:
        """Split a text into batch-sized chunks, each with the range of span starts that it owns.

        Chunks end at a line break where possible. Within a very long line, chunks overlap around a
        token guaranteed to be outside any span, so they yield the same spans as the whole line.
        """
        start, owned_start, size = 0, 0, _BATCH_SIZE
        while (limit := start + size) < len(text):
            if end := text.rfind("\n", owned_start, limit) + 1:
                yield slice(start, end), range(owned_start, end)
                start, owned_start, size = end, end, _BATCH_SIZE
                continue
            tokens = Tokens([text[start:limit]])
            search_bounds = CONTEXT_TOKENS + 1, len(tokens.starts) - CONTEXT_TOKENS
            split_points = self._model.joints(tokens.features(), *search_bounds)
            if len(split_points):
                token_indices = split_points[-1] - [
                    CONTEXT_TOKENS + JOINT_CONTEXT_SIZE,
                    0,
                ]
                context_start, split_offset = (
                    start + tokens.starts[token_indices]
                ).tolist()
                yield slice(start, limit), range(owned_start, split_offset)
                start = context_start
                owned_start = split_offset
                size = _BATCH_SIZE
            else:
                size *= 2
        yield slice(start, len(text)), range(owned_start, len(text))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans, using the most likely label sequence for each line."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        chunks = [
            (spans, text_slice.start, owned_range, text[text_slice])
            for spans, text in zip(spans_by_text, texts)
            for text_slice, owned_range in self._pieces(text)
        ]
        for batch_slice in slice_by_size(
            [len(chunk[-1]) for chunk in chunks], _BATCH_SIZE
        ):
            spans, offsets, owned_ranges, batch = zip(*chunks[batch_slice])
            for i, kind, start, end in self._decode(batch):
                if offsets[i] + start in owned_ranges[i]:
                    spans[i].append((kind, offsets[i] + start, offsets[i] + end))
        return spans_by_text


def train_tagger(
    examples: DataFrame, max_examples: int = 20_000, epochs: int = 8
) -> Tagger:
    """Train a tagger on labelled lines: ``text`` and ``spans`` of ``kind``, ``start`` and ``end``.

    At most ``max_examples`` rows are used, sampled and ordered by hash so that training is
    deterministic. Null texts and incomplete spans are ignored, and a tagger trained without any
    spans predicts none.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    span_structs = transform(
        valid_spans, lambda span: struct(span.kind, span.start, span.end)
    )
    training_df = examples.select("text", span_structs.alias("spans")).dropna(
        subset="text"
    )
    sample = (
        training_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    return Tagger([(text, spans or []) for text, spans in sample], epochs)


def _merged(text: str, tagged: list[Span]) -> list[tuple]:
    """Merge the regex spans with the tagger spans they do not fully cover, sorted by start."""
    spans = [(*span, False) for span in find_pattern_spans(text)]
    if tagged:
        matched = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            matched[start:end] = True
        spans += [
            (kind, *bounds, True)
            for kind, *bounds in tagged
            if not matched[slice(*bounds)].all()
        ]
    return sorted(spans, key=itemgetter(1))


def detect_pii(text: Column | str, tagger: Tagger) -> Column:
    """Return an array of PII spans (``kind``, ``start``, ``end``, ``tagged``), sorted by start.

    Offsets are in code points and ``end`` is exclusive. All regex spans are included; tagger spans
    they do not fully cover are added and marked as ``tagged``. Ties on start are ordered e-mail,
    IP, card, phone, tagged.

    Null or empty text gives an empty array, and long text is never truncated. The result depends
    only on the text: duplicate rows get the same spans, other columns are ignored, and empty input
    gives empty output.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(contents: pa.Array) -> pa.Array:
        spans_by_text = []
        for batch_slice in slice_by_size(
            pc.binary_length(contents).to_numpy(), _BATCH_SIZE
        ):
            texts = list(decoded(contents[batch_slice]))
            spans_by_text += map(_merged, texts, tagger.tag(texts))
        return pa.array(spans_by_text, _SPANS_TYPE)

    return find_spans(text_bytes(text))


def _redact_text(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in spans or ():
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace the spans from :func:`detect_pii` with placeholders such as ``[EMAIL]``.

    Overlapping spans become one placeholder, named after the first. Null gives an empty string.
    """

    @arrow_udf("string")
    def replace_spans(contents: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact_text, decoded(contents), spans_by_text.to_pylist())),
            pa.string(),
        )

    return replace_spans(text_bytes(text), spans)
