"""Test that BPE encoding matches tiktoken's token ids and that decoding restores the text."""

import base64
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.errors import InputError
from shelflife.llm import bpe, queries
from shelflife.llm.chunks import encode_by_chunk, tokenizer_path
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, read_stored_rows

word_pattern = cache(bpe.word_pattern)


def build_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@cache
def encoders():
    path = tokenizer_path(queries.RANK_FILE)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return bpe.read_vocabulary(path), build_tiktoken_encoder(ranks)


def encode_in_batches(vocabulary, texts, share_bytes=1 << 20):
    text_bytes = pa.array([text.encode() for text in texts], pa.binary())
    input_batch = pa.record_batch({"doc_id": range(len(texts)), "text": text_bytes})
    batches = encode_by_chunk([input_batch], vocabulary.encode, share_bytes)
    return [ids for batch in batches for ids in batch["ids"].to_pylist()]


@settings(deadline=None)
@given(st.lists(st.text("ab'stl 1.\n\té苑🙂\xa0 　\x85\x1c", max_size=30), min_size=1))
def test_chunking_and_batching_preserve_token_ids(texts):
    vocabulary, reference_encode = encoders()
    assert encode_in_batches(vocabulary, texts, share_bytes=200) == list(
        map(reference_encode, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=8),
)
def test_arbitrary_ranks_match_tiktoken_even_if_merge_outranks_its_parts(tokens, texts):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    vocabulary = bpe.Vocabulary(ranks, word_pattern())
    assert encode_in_batches(vocabulary, texts) == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_unicode_letter_and_digit_classes_match_tiktoken():
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    characters = "".join(map(chr, code_points))
    ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern, prefix in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        reference = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        pairs = pa.array([prefix + character for character in characters], pa.binary())
        word_counts = bpe.split_words(pairs, word_pattern()).value_lengths().to_pylist()
        matched = "".join(
            character for character, count in zip(characters, word_counts) if count == 1
        )
        assert matched == reference.decode(reference.encode_ordinary(characters))


def test_invalid_utf8_encodes_as_replacement_character():
    vocabulary, reference_encode = encoders()
    # These synthetic byte sequences are deliberately invalid UTF-8.
    texts = [b" caf\xe9", b"\xc1\x81", b"a\xed\xa0\x80b"]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert actual == [
        reference_encode(text.decode("utf-8", "replace")) for text in texts
    ]


def test_edge_case_documents_round_trip(spark):
    vocabulary, reference_encode = encoders()
    docs = frame(spark, "documents", EDGE_CASE_DOCUMENTS)
    actual = collect_sorted_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert actual == sort_rows(
        (doc_id, reference_encode(text), text.encode()) for doc_id, text in texts
    )


def test_unknown_ids_decode_to_replacement_character(spark):
    vocabulary, reference_encode = encoders()
    rows = [(1, [*reference_encode("a"), -1, 10**6, None]), (2, None)]
    decoded = bpe.decode(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (1, ("a" + "�" * 3).encode()),
        (2, b""),
    ]


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InputError, match="single bytes"):
        bpe.read_vocabulary(tmp_path / "ranks")


def test_round_trip_query_digests_match_reference(spark, sample_export):
    def compute_digests(text):
        ids = encoders()[1](text)
        ids_csv = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = read_stored_rows(sample_export, "documents", "doc_id", "text")
    expected = sort_rows((doc_id, *compute_digests(text)) for doc_id, text in docs)
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_export)) == expected
