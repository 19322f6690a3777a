"""Vectorized text splitting matches the pure-Python reference implementations."""

import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from balancete.llm.text import WordSpans, blocks, terms
from tests.llm.corpus import TEXT_FRAGMENTS, WORD_PATTERN

TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "É", "÷", "ﬁ", "x" * 31, "x" * 64])).map(
        "".join
    ),
    min_size=1,
)


def plain_terms(text):
    def mark_term_boundaries(character):
        is_term_char = unicodedata.category(character)[0] in "LMN"
        return (
            f" {character} "
            if character == "中"
            else character if is_term_char else " "
        )

    return "".join(
        map(
            mark_term_boundaries,
            unicodedata.normalize("NFKC", text)
            .replace("Σ", "σ")
            .replace("İ", "i")
            .lower(),
        )
    ).split()


def assert_hashes_match_words(hashes, bounds, expected):
    assert list(np.diff(bounds)) == list(map(len, expected))
    words = sum(expected, [])
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))


@settings(deadline=None)
@given(TEXT_BATCHES)
@example(["\u00e9 \u00c9 e\u0301"])
def test_words_and_terms_map_one_to_one_to_hashes(texts):
    words = WordSpans(pa.array(texts))
    assert_hashes_match_words(
        words.hashes(), words.bounds, list(map(WORD_PATTERN.findall, texts))
    )
    assert_hashes_match_words(*terms(pa.array(texts)), list(map(plain_terms, texts)))


def test_blocks_cover_each_text_once_and_limit_empty_texts_per_block():
    texts = pa.array([None, "x" * 5000, *[""] * 100, "y"])
    chunks = [texts[block].to_pylist() for block in blocks(texts, 1000)]
    assert sum(chunks, []) == texts.to_pylist() and max(map(len, chunks)) < 20
