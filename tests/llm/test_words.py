"""Tests for word hashing, using ``bytes.split`` as the reference tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rxmart.llm.words import word_hashes

BYTE_FRAGMENTS = [
    *(bytes([byte]) for byte in b"\0\x08\t\n\x0b\x0c\r\x0e !a\xa0"),
    b"a" * 7,
    b"12345678",
]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40).map(b"".join), max_size=6
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes_per_text = word_hashes(texts)
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        pairs.update(zip(text.split(), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_long_word_hash_depends_on_chunk_order():
    first, second = b"a" * 8, b"b" * 8
    words = [
        first + second,
        second + first,
        first * 2,
        first * 2 + b"\0",
        first * 100_000,
    ]
    assert len(set(*word_hashes([b" ".join(words)]))) == len(words)
