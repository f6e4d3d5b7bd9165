"""Tests that words hashed in place have equal hashes if and only if the words are equal."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from fluidledger.llm.words import hash_texts

BYTE_FRAGMENTS = [b" ", b"\n", b"\0", b"a", b"b", b"\xff", b"aaaaaaa"]


@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40).map(b"".join)))
def test_words_of_any_length_map_one_to_one_to_hashes(texts):
    pairs = {
        pair
        for text, hashes in zip(texts, hash_texts(texts), strict=True)
        for pair in zip(text.split(), hashes.tolist(), strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
