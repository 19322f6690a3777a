"""Encode texts with a Hugging Face tokenizer, caching token ids per word where that gives identical results."""

import json
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from balancete.llm.frames import BlockFunction
from balancete.llm.text import (
    SPACE,
    TokenCache,
    WordSpans,
    as_objects,
    bytes_to_unicode,
    split_distinct_pieces,
)

# Pipeline config of lowercase, word-level BPE tokenizers. These steps drop whitespace and treat words independently.
WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Trailing punctuation is a separate pre-token. Exclude ' and <, which may start a contraction or a special token.
PUNCTUATION = string.punctuation.translate(str.maketrans("", "", "'<"))
# For matching words, lowercasing and byte mapping are the only WORD_LEVEL_STEPS that change the letters.
LATIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(PUNCTUATION)}]{{0,4}} $"
# A byte-level tokenizer treats a matching string as a single pre-token.
LATIN_PRE_TOKEN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

Encode = Callable[[str], list[int]]


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether encoding is deterministic and this module's splitting rules keep special tokens intact."""
    added_tokens_safe = all(
        re.fullmatch(r"<\|[a-z]+\|>", token["content"])
        and not (token["normalized"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return added_tokens_safe and not config["model"].get("dropout")


def _is_word_level(config: dict) -> bool:
    return all(config[step] == expected for step, expected in WORD_LEVEL_STEPS.items())


def _is_byte_level(config: dict) -> bool:
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    strips_spaces = any(
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    return expected.items() <= (config["pre_tokenizer"] or {}).items() and not (
        config["normalizer"] or strips_spaces
    )


def _word_level_encoder(tokenizer: Tokenizer, encode: Encode) -> BlockFunction:
    tokenize = tokenizer.model.tokenize
    encode_suffix = lru_cache(2**12)(encode)

    def encode_words(words: pa.Array) -> Iterator[list[int]]:
        latin_mask = pc.match_substring_regex(words, LATIN_WORD)
        stripped = pc.ascii_rtrim(words, PUNCTUATION + " ")
        columns = map(as_objects, (words, latin_mask, pc.utf8_length(stripped)))
        for mapped, word, is_latin, length in zip(
            bytes_to_unicode(pc.utf8_lower(stripped)), *columns
        ):
            yield (
                [token.id for token in tokenize(mapped)] + encode_suffix(word[length:])
                if is_latin
                else encode(word)
            )

    cache = TokenCache(encode_words)

    def encode_block(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts)
        distinct_words, indices = words.distinct()
        return cache.join(distinct_words.view(pa.string()), indices, words.bounds)

    return encode_block


def _pre_token_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed byte-level pre-token starts: a space after a visible character, or the byte after a Latin word."""
    is_latin1_continuation = np.roll(data, 1) == 0xC3
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_letter |= (
        is_latin1_continuation & (data != "×".encode()[1]) & (data != "÷".encode()[1])
    )
    is_visible = ((data > SPACE) & (data < 0x7F)) | is_latin1_continuation
    is_delimiter = ~is_letter & (data < 0x80) & (data != ord("|"))
    return (np.roll(is_letter, 1) & is_delimiter) | (
        np.roll(is_visible, 1) & (data == SPACE)
    )


def _byte_level_encoder(tokenizer: Tokenizer, encode: Encode) -> BlockFunction:
    tokenize = tokenizer.model.tokenize

    def encode_pieces(pieces: pa.Array) -> Iterator[list[int]]:
        latin_mask = as_objects(pc.match_substring_regex(pieces, LATIN_PRE_TOKEN))
        for mapped, piece, is_latin in zip(
            bytes_to_unicode(pieces), as_objects(pieces), latin_mask
        ):
            yield (
                [token.id for token in tokenize(mapped)] if is_latin else encode(piece)
            )

    cache = TokenCache(encode_pieces)
    return lambda texts: cache.join(
        *split_distinct_pieces(texts, _pre_token_start_mask)
    )


def build_text_encoder(tokenizer_json: str) -> BlockFunction:
    """Build a function that encodes texts to token ids without truncating, padding or adding special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if _supports_piecewise_encoding(config) and _is_word_level(config):
        return _word_level_encoder(tokenizer, encode)
    if _supports_piecewise_encoding(config) and _is_byte_level(config):
        return _byte_level_encoder(tokenizer, encode)
    return lambda texts: pa.array(map(encode, as_objects(texts)), pa.list_(pa.int32()))
