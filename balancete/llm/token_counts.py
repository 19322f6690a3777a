"""Counting the tokens of a sentencepiece BPE model by merging whole batches of pre-tokens in step.

The different pre-tokens of a block of texts lie in one ragged array of symbols, cut further wherever no piece could
reach across. In each step every sequence merges its lowest-ranked pair, at all its places at once; a sequence that
has none left is counted and retired. No token is ever spelled out, and nothing is shuffled.
"""

from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from balancete.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    find_run_bounds,
    segment_sums,
    to_buffer,
)
from balancete.llm.frames import map_blocks, to_valid_utf8
from balancete.llm.text import as_objects, split_distinct_pieces

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max


class TokenCounter:
    """The merges of a sentencepiece BPE model with byte fallback, as arrays.

    A character's symbol is its code point, and longer pieces are numbered after the last code point.
    """

    FIRST_PIECE = 0x110000

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores):
            raise ValueError("This model has pieces that span several words.")
        multi_char = {
            piece: self.FIRST_PIECE + i
            for i, piece in enumerate(scores)
            if len(piece) > 1
        }
        symbols = {
            character: ord(character) for piece in scores for character in piece
        } | multi_char
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: (score_to_rank[scores[piece]], symbol)
            for piece, symbol in multi_char.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # A failed pair lookup returns -1, which indexes the trailing NO_MERGE sentinel.
        self._ranks, self._merged = np.array(
            [*merges.values(), (NO_MERGE, 0)], np.int64
        ).T.copy()
        self._neighbours = pd.Index(
            list(
                {
                    ord(a) << 32 | ord(b)
                    for piece in multi_char
                    for a, b in pairwise(piece)
                }
            )
        )
        self._longest_piece = max(map(len, scores))
        self._blank_period = _blank_period(processor, list(scores))

        # An out-of-vocabulary character falls back to one token per UTF-8 byte.
        self._tokens = np.ones(self.FIRST_PIECE + len(scores), np.int8)
        for first_code_point in (0x80, 0x800, 0x10000):
            self._tokens[first_code_point : self.FIRST_PIECE] += 1
        self._tokens[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        self._require_same_counts("".join(list(scores)[::7]) + "\U0010fffd\U0010fffc")

    def _require_same_counts(self, sample_text: str) -> None:
        if self(pa.array([sample_text]))[0].as_py() != len(
            self._library.encode(sample_text)
        ):
            raise ValueError(
                "Only BPE models with byte fallback and without user-defined pieces can be counted."
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._library.normalize(text) for text in as_objects(texts)], pa.string()
        )
        pre_tokens, indices, text_bounds = split_distinct_pieces(
            normalized, _find_word_starts
        )
        symbols = np.frombuffer(
            to_buffer(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        symbols = symbols.astype(np.int64)
        bounds = lengths_to_bounds(pc.utf8_length(pre_tokens).to_numpy())
        splits = self._exact_cuts(symbols, bounds)
        counts = segment_sums(
            self._count_in_step(symbols, np.diff(splits)),
            np.searchsorted(splits, bounds),
        )
        return pa.array(segment_sums(counts[indices], text_bounds))

    def _exact_cuts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Find safe split points: at pre-token bounds, between characters no piece joins, and in long space runs."""
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[bounds] = True
        if self._blank_period:
            spaces = np.flatnonzero(symbols == ord(SPACE_MARK))
            runs = np.searchsorted(spaces, bounds)
            start = runs[bounds_to_segment_ids(runs)]
            stop = runs[bounds_to_segment_ids(runs) + 1]
            idx = np.arange(len(spaces))
            is_boundary[
                spaces[
                    ((idx - start) % self._blank_period == 0)
                    & (stop - idx > self._longest_piece)
                ]
            ] = True
        return np.flatnonzero(is_boundary)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _count_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count each sequence's tokens after all merges. `pairs[i]` indexes the merge of symbols `i` and `i + 1`."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        pairs = self._find(symbols, np.roll(symbols, -1))
        while len(active):
            bounds = lengths_to_bounds(lengths)
            pairs[bounds[1:] - 1] = -1
            ranks = self._ranks[pairs]
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            counts[active[~can_merge]] = segment_sums(
                self._tokens[symbols[~keep_mask]],
                lengths_to_bounds(lengths[~can_merge]),
            )

            is_min_rank = keep_mask & (ranks == np.repeat(min_ranks, lengths))
            merged_positions = self._merge(
                symbols, pairs, np.flatnonzero(is_min_rank), bounds
            )
            keep_mask[merged_positions + 1] = False
            lengths = lengths - np.diff(np.searchsorted(merged_positions, bounds))
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            lengths = lengths[can_merge]
            active = active[can_merge]
        return counts

    def _merge(
        self,
        symbols: np.ndarray,
        pairs: np.ndarray,
        positions: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Merge pairs at `positions` in place, as sequential left-to-right BPE would, and return the merged positions.

        Where pairs overlap, as in "aaaa", every other one is merged. A merge that creates a pair of equal or lower rank
        is the last for its sequence in this iteration, because the new pair must be merged next.
        """
        runs = find_run_bounds(positions - np.arange(len(positions)))
        positions = positions[
            (positions - positions[runs[bounds_to_segment_ids(runs)]]) % 2 == 0
        ]
        seq_bounds = np.searchsorted(positions, bounds)
        first_idx = seq_bounds[bounds_to_segment_ids(seq_bounds)]
        merged = self._merged[pairs[positions]]
        follows_merge = (positions - np.roll(positions, 1) == 2) & (
            positions != positions[first_idx]
        )
        left_pairs = self._find(
            np.where(follows_merge, np.roll(merged, 1), symbols[positions - 1]), merged
        )
        right_pairs = self._find(merged, symbols.take(positions + 2, mode="clip"))
        stop_counts = lengths_to_bounds(
            np.minimum(self._ranks[left_pairs], self._ranks[right_pairs])
            <= self._ranks[pairs[positions]]
        )
        applied = stop_counts[:-1] == stop_counts[first_idx]
        symbols[positions[applied]], pairs[positions[applied]] = (
            merged[applied],
            right_pairs[applied],
        )
        pairs[(positions - 1 - follows_merge)[applied]] = left_pairs[applied]
        return positions[applied]


def _blank_period(processor: SentencePieceProcessor, pieces: list[str]) -> int:
    """Return the length of the longest all-space piece if it is always the first token of a longer run, else 0.

    Checking pairs suffices: tokens are a text's BPE encoding iff each adjacent pair is the encoding of its own text.
    """
    space_pieces = sorted(
        (piece for piece in pieces if set(piece) == {SPACE_MARK}), key=len
    )
    prefix_length = len(processor.normalize("a")) - 1
    for suffix in space_pieces:
        if processor.encode(
            " " * (len(space_pieces[-1] + suffix) - prefix_length), out_type=str
        ) != [space_pieces[-1], suffix]:
            return 0
    return max(map(len, space_pieces), default=0)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a run of space marks. No piece can span these boundaries."""
    mark = SPACE_MARK.encode()
    is_mark = np.logical_and.reduce(
        [np.roll(data, -offset) == byte for offset, byte in enumerate(mark)]
    )
    return is_mark & ~np.roll(is_mark, len(mark))


def count_tokens(docs: DataFrame, model_file: str | PathLike) -> DataFrame:
    """Add an `n_tokens` column with the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    Null or empty texts count as 0. Strings such as `<s>` are treated as plain text. Rows are counted independently,
    so duplicates and null ids are preserved, and empty input gives empty output. Each text is processed in a single
    task, which needs about 20 times its size in memory, or 100 times if it has no spaces. A span that cannot be split
    takes one pass per distinct merge.
    """
    counter = TokenCounter(Path(model_file).read_bytes())
    return docs.withColumn(
        "n_tokens", map_blocks(to_valid_utf8(), lambda: counter, "long")
    )
