"""Tests for PII patterns, the CRF tagger and redaction. All PII and secrets here are synthetic."""

import re
import time
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import crf, pii, queries
from shelflife.llm.crf import LinearChainCRF, Lattice
from shelflife.llm.pii import detect_pii, redact, train_tagger
from shelflife.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    labelled,
    generate_synthetic_examples,
)
from shelflife.llm.pii_patterns import find_pattern_spans
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_stored_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEQUENCE_LENGTHS = np.array([3, 1, 5, 2, 5])


def is_valid_match(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        int("0246813579"[d]) if i % 2 else d for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@pytest.fixture
def small_field():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(features=6, labels=3)
    model.weights, model.transitions = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    return (
        model,
        rng.integers(0, 6, (2, SEQUENCE_LENGTHS.sum())),
        rng.integers(0, 3, SEQUENCE_LENGTHS.sum()),
    )


def compute_path_scores(model, features):
    """Yield a mapping from every possible label path to its score, one per sequence."""
    for sequence_features in np.split(features, SEQUENCE_LENGTHS.cumsum()[:-1], axis=1):
        emissions = model.weights[sequence_features].sum(axis=0)
        yield {
            path: emissions[range(len(path)), path].sum()
            + sum(model.transitions[pair] for pair in zip(path, path[1:]))
            for path in product(range(3), repeat=len(emissions))
        }


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a_.-+@ (é1", "0", "255", "256", "1.2.3", "b@c.d", "4111 1111", "+1 20"]
        )
    ).map("".join)
)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_long_token():
    start_time = time.process_time()
    assert (
        find_pattern_spans("7" * 300_000 + " @ " + "0" * 5000 + "1.2.3.4")[0][0] == "ip"
    )
    assert time.process_time() - start_time < 5


def test_viterbi_finds_the_best_path(small_field):
    model, features, _ = small_field
    best_paths = [
        max(scores, key=scores.get) for scores in compute_path_scores(model, features)
    ]
    assert (
        model.viterbi(Lattice(features, SEQUENCE_LENGTHS)).tolist()
        == np.concatenate(best_paths).tolist()
    )


def test_gradients_match_finite_differences(small_field):
    model, features, labels = small_field

    def loss():
        sequences = zip(
            compute_path_scores(model, features),
            np.split(labels, SEQUENCE_LENGTHS.cumsum()[:-1]),
        )
        return sum(
            np.logaddexp.reduce([*scores.values()]) - scores[tuple(true_path)]
            for scores, true_path in sequences
        )

    gradients = model.gradients(Lattice(features, SEQUENCE_LENGTHS), labels)
    base_loss = loss()
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    texts, spans = zip(
        *generate_synthetic_examples(spark, per_template=30, seed=1).collect()
    )
    expected = {(i, *span) for i, text_spans in enumerate(spans) for span in text_spans}
    predicted = {
        (i, *span)
        for i, text_spans in enumerate(tagger.tag(texts))
        for span in text_spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "marked",
    [
        "Please ask Dr. <name:Émile Novak> about the results.",
        "She lives at <address:221 Baker Street> with her sister.",
        "You can reach us on <contact:(202) 555-0147> during the day.",
        "Write to <contact:jane at example dot org> for details.",
        "His SSN is <account:078-05-1120>, he said.",
        '🙂 token = "<secret:00112233445566778899aabbccddeeff00112233>" was leaked',
        "Licensed under the Apache License, Version 2.0.",
        "On 2021-03-04 we met at the station at noon and paid 1,250.00 for 12 tickets.",
        "at " * 50 + "St " * 50,
    ],
)
def test_tags_handwritten_sentences(tagger, marked):
    text, spans = labelled(marked)
    assert tagger.tag([text]) == [[tuple(span.values()) for span in spans]]


def test_tagging_is_independent_of_other_texts_in_batch(tagger):
    texts = [
        "Ask Dr.",
        "Jones went home",
        "",
        "token",
        'token = "0011223344556677aabbccddeeff"',
    ]
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


def test_multi_batch_tagging_matches_single_batch(tagger, monkeypatch):
    text = "Please ask Dr. Ada Stone.\n\nThank you.\n" * 20
    expected = tagger.tag([text])
    monkeypatch.setattr(pii, "_BATCH_SIZE", 50)
    assert tagger.tag([text]) == expected and len(expected[0]) == 20


def test_long_line_is_tagged_in_bounded_chunks_with_same_result(tagger, monkeypatch):
    # The names and numbers are synthetic test data.
    pii_sentences = (
        "Write to Dr. Ada Quill today.",
        "Her password is x7!kq92z",
        "call 555 010 4477 now",
    )
    line = " ".join(
        f"{generate_text(n % 40 + 1, n)} {pii_sentences[n % 3]}" for n in range(600)
    )
    line = f"{line} {generate_text(8000, seed=1)}".replace("\n", " ")
    monkeypatch.setattr(crf, "_STRETCH", len(line))
    (expected,) = tagger.tag([line])

    original_viterbi = crf.LinearChainCRF.viterbi
    lattice_sizes = []

    def spy_viterbi(model, lattice):
        lattice_sizes.append((len(lattice.tokens), len(list(lattice.steps()))))
        return original_viterbi(model, lattice)

    monkeypatch.setattr(crf.LinearChainCRF, "viterbi", spy_viterbi)
    monkeypatch.setattr(crf, "_STRETCH", 16)
    monkeypatch.setattr(pii, "_BATCH_SIZE", 5000)
    assert len(expected) > 300 and tagger.tag([line]) == [expected]
    assert all(
        num_tokens < 2500 and num_steps < 500 for num_tokens, num_steps in lattice_sizes
    )


def test_learns_new_entity_type_despite_edge_case_rows(spark):
    examples = [
        labelled(f"{generate_text(4, n)} <plate:AB-{n + 100}> {generate_text(4, -n)}")
        for n in range(100)
    ]
    incomplete_span = {"kind": "plate", "start": None, "end": 1}
    edge_cases = [
        (None, None),
        ("", []),
        ("no spans", None),
        ("half a span", [None, incomplete_span]),
    ]
    custom_tagger = train_tagger(
        create_local_df(spark, examples + edge_cases, EXAMPLE_SCHEMA)
    )
    assert custom_tagger.tag(["Seen. XY-987 Again."]) == [[("plate", 6, 12)]]
    assert train_tagger(create_local_df(spark, [], EXAMPLE_SCHEMA)).tag(["XY-987"]) == [
        []
    ]


def test_redact_preserves_edge_cases_and_masks_pii_at_end_of_long_text(spark, tagger):
    pii_suffix = " 🙂 Ask Dr. Ada Stone: ada@example.com, +1 (202) 555-0147 or 4111 1111 1111 1111."
    docs = frame(
        spark,
        "documents",
        [*EDGE_CASE_DOCUMENTS, (99, EDGE_CASE_TEXTS[-1] + pii_suffix, None)],
    )
    redacted_df = docs.select("doc_id", redact("text", detect_pii("text", tagger)))
    expected = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    expected.append(
        (99, EDGE_CASE_TEXTS[-1] + " 🙂 Ask Dr. [NAME]: [EMAIL], [PHONE] or [CARD].")
    )
    assert collect_sorted_rows(redacted_df) == sort_rows(expected)


def test_sample_corpus_reports_all_pattern_spans_and_none_for_plain_prose(
    spark, sample_export
):
    texts = dict(read_stored_rows(sample_export, "documents", "doc_id", "text"))
    rows = collect_sorted_rows(queries.personal_data_spans(spark, sample_export))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, serialized_spans in rows:
        spans = sorted(reference_spans(texts[doc_id]), key=lambda span: span[1])
        expected_entries = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected_entries).encode()).hexdigest()
        assert [
            entry for entry in serialized_spans.split(",") if entry in expected_entries
        ] == expected_entries
        assert not serialized_spans or re.search("[0-9@]", texts[doc_id])
        assert "secret" in serialized_spans or 'token = "' not in texts[doc_id]
