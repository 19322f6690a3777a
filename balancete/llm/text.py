"""Vectorized splitting of text blocks into words, terms or pre-tokens within a Spark task."""

import codecs
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from balancete.llm.arrays import (
    lengths_to_bounds,
    from_binaries,
    concat_ranges,
    find_run_bounds,
    segment_sums,
    to_binaries,
    to_buffer,
    to_lists,
)

# Process texts in blocks of this size, so task memory scales with the longest text rather than the total input.
BLOCK_BYTES = 4 * 2**20
# Fixed cost added to each row's size, so that a block of empty texts is also bounded.
ROW_OVERHEAD_BYTES = 64

SPACE, TAB, CARRIAGE_RETURN = 32, 9, 13
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words up to this length use vectorized hashing, eight bytes per iteration; longer ones are hashed individually.
MAX_VECTORIZED_SPAN_LENGTH = 64
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
# Scripts written without spaces between words. Each character is treated as a term.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def blocks(values: pa.Array, block_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `block_size` bytes or elements, without splitting any text or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_bounds(
        length_fn(values).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )[:-1]
    block_bounds = find_run_bounds(starts // block_size).tolist()
    return map(slice, block_bounds[:-1], block_bounds[1:])


def _join_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts with a space after each, and return the byte buffer and text bounds."""
    data, bounds = to_buffer(texts.fill_null(""))
    return np.insert(data, bounds[1:], SPACE), bounds + np.arange(len(bounds))


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each run of true values. The last value must be false."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, stem_bytes: int | None
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, truncated to `stem_bytes` if set."""
    ends = np.minimum(ends, starts + stem_bytes) if stem_bytes else ends
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = ends - starts
    hashes = lengths.view(np.uint64) * HASH_MULTIPLIER
    active = np.arange(len(starts))
    for offset in range(0, MAX_VECTORIZED_SPAN_LENGTH, 8):
        remaining = lengths[active] - offset
        mixed = hashes[active] + (
            uint64_windows[starts[active] + offset]
            & LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        for shift in (32, 29):
            mixed *= HASH_MULTIPLIER
            mixed ^= mixed >> shift
        hashes[active] = mixed
        active = active[remaining > 8]
    for span_idx in active:
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            data[starts[span_idx] : ends[span_idx]]
        )
    return hashes


class WordSpans:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace. A null text has no words.

    Words are indexed across the whole batch; `bounds` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._edges = _join_with_spaces(texts)
        word_mask = (self._data != SPACE) & (
            (self._data < TAB) | (self._data > CARRIAGE_RETURN)
        )
        self._starts, ends = _find_true_runs(word_mask)
        self.bounds = np.searchsorted(self._starts, self._edges)
        self.counts = np.diff(self.bounds)

        word_mask[ends] = True
        self._spaced = self._data[word_mask]
        self._cuts = lengths_to_bounds(ends - self._starts + 1)
        self._spaced[self._cuts[1:] - 1] = SPACE

    def __len__(self) -> int:
        return len(self._starts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, each with a trailing space, and the dictionary index of every word."""
        encoded = to_binaries(self._spaced, self._cuts).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, truncated to `stem_bytes` if set."""
        return _hash_spans(
            self._spaced, self._cuts[:-1], self._cuts[1:] - 1, stem_bytes
        )

    def phrases(
        self, starts: np.ndarray, stops: np.ndarray, batch_size: int = 2**14
    ) -> Iterator[bytes]:
        """Yield the words in each `[start, stop)` range, joined by single spaces."""
        buffer = self._spaced.tobytes()
        for i in range(0, len(starts), batch_size):
            byte_starts, byte_ends = (
                self._cuts[starts[i : i + batch_size]],
                self._cuts[stops[i : i + batch_size]] - 1,
            )
            yield from [
                buffer[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ]

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed, preserving all other bytes."""
        text_ends = self._edges[1:] - 1
        stops = np.minimum(
            np.append(self._starts, len(self._data))[1:],
            np.repeat(text_ends, self.counts),
        )
        deltas = np.zeros(len(self._data), np.int8)
        deltas[self._starts[drop_mask]] += 1
        deltas[stops[drop_mask]] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[text_ends] = False
        lengths = (
            np.diff(self._edges)
            - 1
            - segment_sums((stops - self._starts) * drop_mask, self.bounds)
        )
        return to_binaries(self._data[keep_mask], lengths_to_bounds(lengths)).view(
            pa.string()
        )


def as_objects(strings: pa.Array) -> list:
    """Convert an Arrow array to a list of Python strings or bytes. Several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def _hash_normalized_terms(
    spans: pa.Array, stem_bytes: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes and term count of each short span. Duplicate spans are normalized only once."""
    encoded = spans.dictionary_encode()
    # Arrow's normalizer leaves accents decomposed regardless of the requested form.
    normalized = [
        unicodedata.normalize("NFKC", span.decode())
        for span in as_objects(encoded.dictionary)
    ]
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(pa.array(normalized, pa.string())), TERM_SEPARATOR_PATTERN, " "
    )
    words = WordSpans(
        pc.replace_substring_regex(cleaned, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    indices = encoded.indices.to_numpy()
    return (
        words.hashes(stem_bytes)[
            concat_ranges(words.bounds[indices], words.counts[indices])
        ],
        words.counts[indices],
    )


def terms(
    texts: pa.Array, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each term (or its first `stem_bytes`) and each text's bounds in the hash array.

    A term is a run of letters and digits, lowercased and NFKC-normalized, so the result is insensitive to case,
    punctuation, spacing and Unicode normalization form.
    """
    data, text_bounds = _join_with_spaces(texts)
    data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    starts, ends = _find_true_runs(is_letter | is_digit | (data > 0x7F))

    # Spans of ASCII and the letters ß to ÿ are already normalized. All others take the slow Unicode path.
    lead_idx = np.flatnonzero(data >= 0xC0)
    is_normalized = (
        (data[lead_idx] == 0xC3)
        & (data[lead_idx + 1] >= "ß".encode()[1])
        & (data[lead_idx + 1] != "÷".encode()[1])
    )
    slow_idx = np.flatnonzero(
        np.bincount(np.searchsorted(starts, lead_idx[~is_normalized], "right") - 1)
    )
    lengths = ends[slow_idx] - starts[slow_idx]
    counts = np.ones(len(starts), np.int64)
    slow_spans = to_binaries(
        data[concat_ranges(starts[slow_idx], lengths)], lengths_to_bounds(lengths)
    )
    slow_hashes, counts[slow_idx] = _hash_normalized_terms(slow_spans, stem_bytes)

    hashes = np.repeat(_hash_spans(data, starts, ends, stem_bytes), counts)
    bounds = lengths_to_bounds(counts)
    hashes[concat_ranges(bounds[slow_idx], counts[slow_idx])] = slow_hashes
    return hashes, bounds[np.searchsorted(starts, text_bounds)]


def ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram that does not cross a sequence boundary."""
    num_windows = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(n):
        ngram_hashes += hashes[offset : offset + num_windows]
        ngram_hashes *= HASH_MULTIPLIER
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - n + 1, 0))
    return ngram_hashes[starts], starts


def split_distinct_pieces(
    texts: pa.Array, start_mask_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte flagged by `start_mask_fn` and dictionary-encode the pieces.

    Returns the distinct pieces, the dictionary index of every piece, and each text's bounds in the index array.
    """
    data, text_bounds = to_buffer(texts)
    is_boundary = np.append(start_mask_fn(data), True)
    is_boundary[text_bounds] = True
    piece_bounds = np.flatnonzero(is_boundary)
    encoded = to_binaries(data, piece_bounds).dictionary_encode()
    return (
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(piece_bounds, text_bounds),
    )


class TokenCache:
    """Per-task cache of token ids keyed by text piece, so that frequent pieces are encoded only once."""

    MAX_BYTES = 64 * 2**20

    def __init__(self, encode: Callable[[pa.Array], Iterable[list[int]]]):
        self._encode = encode
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def join(
        self, pieces: pa.Array, indices: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Assemble each text's token ids from its dictionary-encoded pieces, encoding any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > self.MAX_BYTES:
            # Evict the newer half, since frequent pieces tend to be cached early.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        slot_to_piece = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(slot_to_piece >= 0)
        slots = np.full(len(pieces), -1)
        slots[slot_to_piece[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        self._add(pieces.take(misses))
        ids, piece_bounds = from_binaries(self._ids.take(slots).take(indices), np.int32)
        return to_lists(ids, piece_bounds[bounds])

    def _add(self, pieces: pa.Array) -> None:
        ids, bounds = [], [0]
        for piece_ids in self._encode(pieces):
            ids += piece_ids
            bounds.append(len(ids))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays(
            [self._ids, to_binaries(np.array(ids, np.int32), np.array(bounds))]
        )


def _build_byte_alphabet() -> str:
    fallback_chars = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    )


# Byte-level BPE alphabet: visible characters map to themselves, other bytes to consecutive code points from U+0100.
BYTE_ALPHABET = _build_byte_alphabet()


def bytes_to_unicode(strings: pa.Array) -> list[str]:
    """Map each string or binary value to the byte-level alphabet, one visible character per byte."""
    data, bounds = to_buffer(strings)
    mapped = codecs.charmap_decode(data, "strict", BYTE_ALPHABET)[0]
    return [mapped[start:stop] for start, stop in pairwise(bounds.tolist())]
