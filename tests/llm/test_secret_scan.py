"""Tests that the secret scanner matches a full-text regex search. All credentials are synthetic."""

import base64
import re
import time
import zlib
from hashlib import sha256

import pytest

from shelflife.llm import queries
from shelflife.llm.secret_scan import SecretScanner
from tests.llm.corpus import generate_text, read_stored_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_alphabet(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def make_pgp_key():
    # 0x21CF02 is the standard CRC-24 check value for the input "123456789".
    body, checksum = (
        base64.b64encode(part).decode() for part in (b"123456789", b"\x21\xcf\x02")
    )
    label = "PGP PRIVATE KEY BLOCK-----"
    return (
        f"-----BEGIN {label}\nComment: made up\n\n{body}\n={checksum}\n-----END {label}"
    )


TEXT_FRAGMENTS = (
    *"password PassWD secret secretoken token TOKEN api_key APIKEY api_k0y AKIA akia".split(),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "🙂",
        "x",
        "abc",
        "Q7" * 4,
        "deadbeef0123",
        "DEADBEEF",
    ),
)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("🙂 Api_Key': 'abc.123'", [("assign", 2, 20)]),
        ("token=12345 token=123456", [("assign", 12, 24)]),
        ("token=token :a-failed-match-is-not-tried-again", []),
        (f"AKIA{'Q' * 15} AKIA{'Q' * 16}", [("access", 20, 40)]),
        (f"{'a' * 23} F{'a' * 24}F", [("hex", 25, 49)]),
        (f"secret={'0' * 24}", [("assign", 0, 31), ("hex", 7, 31)]),
    ],
)
def test_scan_returns_expected_spans(text, spans):
    assert SecretScanner().scan(text) == spans


def test_keyword_prefilter_finds_no_candidates_in_plain_text():
    assert list(SecretScanner().hits(generate_text(5000, seed=1))) == []


@pytest.mark.parametrize(
    "unit", ["a", "A", "token", "token ", "AKIA", make_pgp_key()[:50]]
)
def test_scan_takes_linear_time_on_repeated_keywords(unit):
    text = unit * (1_000_000 // len(unit))
    start_time = time.process_time()
    assert SecretScanner().scan(text) == reference_spans(text)
    assert time.process_time() - start_time < 8


def expected_report(rows):
    for doc_id, text in rows:
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        yield doc_id, *counts, sha256(
            serialized_spans.encode()
        ).hexdigest(), serialized_spans
