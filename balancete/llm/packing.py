"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Texts are tokenized and split into pieces without a shuffle. Only the piece lengths are then partitioned into blocks.
Each block is packed with best-fit decreasing and refined by local search (see `bins`), which concentrates its free
space in the least-filled sequences. Those sequences are repartitioned intact and repacked until they fit in one block.
"""

import math
from collections.abc import Iterable, Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.columns import union_by_name
from balancete.llm.arrays import (
    lengths_to_bounds,
    from_lists,
    bounds_to_segment_ids,
    find_run_bounds,
    to_binaries,
)
from balancete.llm.bins import best_fit_decreasing, local_search
from balancete.llm.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    to_valid_utf8,
)
from balancete.llm.text import blocks
from balancete.llm.token_ids import build_text_encoder
from balancete.storage import materialize

SEQUENCE_TOKENS = 2048
# Maximum fraction of a block's pieces carried over to the next pass, which bounds total cost at twice the first pass.
CARRIED_SHARE = 0.5


def _chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, eos_id: int, capacity: int
) -> pa.RecordBatch:
    token_ids, bounds = from_lists(encoded)
    token_ids = np.insert(token_ids, bounds[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(bounds) + 1
    piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
    doc_indices = bounds_to_segment_ids(piece_bounds)
    lengths = np.full(piece_bounds[-1], capacity)
    lengths[piece_bounds[:-1]] = (doc_lengths - 1) % capacity + 1
    token_offsets = lengths_to_bounds(lengths)
    first_piece = piece_bounds[doc_indices]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": (np.arange(len(lengths)) - first_piece).astype(np.int32),
            "start": token_offsets[:-1] - token_offsets[first_piece],
            "length": lengths,
            "ids": to_binaries(token_ids, token_offsets),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document, `length`, and `ids` as packed
    little-endian 32-bit integers. Only a document's first piece may be shorter than `capacity`. A null or empty text
    yields just the EOS token. Rows are processed independently, including duplicates and rows with null ids. Other
    columns are ignored, and empty input produces no pieces. Each text is tokenized in a single task, which needs about
    20 times its size in memory.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    limit_arrow_batch_size()

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or build_text_encoder(tokenizer_json)
            for block in blocks(batch["text"]):
                yield _chunk_batch(
                    batch["doc_id"][block],
                    encode(batch["text"][block]),
                    eos_id,
                    capacity,
                )

    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _select_sequences_to_repack(
    token_counts: np.ndarray, piece_counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a mask of underfull sequences to repack, least-filled first, covering at most CARRIED_SHARE of the pieces."""
    order = np.argsort(token_counts, kind="stable")
    cumulative_pieces = np.empty_like(piece_counts)
    cumulative_pieces[order] = np.cumsum(piece_counts[order])
    return (token_counts < capacity) & (
        cumulative_pieces <= CARRIED_SHARE * piece_counts.sum()
    )


def _pack_block(block: pa.Table, capacity: int) -> pa.Table:
    """Run local search from the block's current packing, or from best-fit decreasing if that uses fewer sequences.

    Each sequence takes the `number` of its first piece as its id.
    """
    block = block.sort_by("number")
    row_ids = block["number"].to_numpy()
    lengths = block["length"].to_numpy()
    current_bins = np.unique(block["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = local_search(
        lengths,
        min(current_bins, best_fit_decreasing(lengths, capacity), key=np.max),
        capacity,
    )

    order = np.argsort(bins, kind="stable")
    row_ids = row_ids[order]
    lengths = lengths[order]
    bounds = find_run_bounds(bins[order])
    sequence_indices = bounds_to_segment_ids(bounds)
    offsets = lengths_to_bounds(lengths)
    return pa.table(
        {
            "number": row_ids,
            "length": lengths,
            "sequence_id": row_ids[bounds[sequence_indices]],
            "offset": offsets[:-1] - offsets[bounds[sequence_indices]],
            "is_carried": _select_sequences_to_repack(
                np.diff(offsets[bounds]), np.diff(bounds), capacity
            )[sequence_indices],
        }
    )


def _places(pending_df: DataFrame, capacity: int, block_pieces: int) -> DataFrame:
    """Pack pieces in repeated passes until the carried-over sequences fit in a single block."""
    finalized_dfs = []
    while True:
        n_blocks = math.ceil(pending_df.count() / block_pieces) or 1
        block_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(len(finalized_dfs))), F.lit(n_blocks)
        )
        packed = materialize(
            pending_df.groupBy(block_id).applyInArrow(
                lambda block: _pack_block(block, capacity),
                "number long, length long, sequence_id long, offset long, is_carried boolean",
            )
        )
        if n_blocks == 1:
            return union_by_name([*finalized_dfs, packed])
        finalized_dfs.append(packed.filter(~F.col("is_carried")))
        pending_df = packed.filter("is_carried")


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, *, block_pieces: int = 2**13
) -> DataFrame:
    """Bin-pack rows by `length` into sequences of at most `capacity`, adding `sequence_id` and a gapless `offset`.

    Every row, including duplicates, is assigned once and keeps its other columns. Rows whose length is null, below 1
    or above `capacity` get nulls. Pieces of equal length are interchangeable, and sequence ids are only grouping keys.
    Empty input produces empty output.

    Each task packs about `block_pieces` lengths. Partitioning is by row id, not content, so duplicates cause no skew.
    """
    id_col = unique_column_name(pieces, "_number")
    length = F.col("length").cast("long")
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    singletons_df = indexed_df.select(
        F.col(id_col).alias("number"),
        length.alias("length"),
        F.col(id_col).alias("sequence_id"),
    )
    full_df = singletons_df.filter(length == capacity).withColumn(
        "offset", F.lit(0).cast("long")
    )
    assignments_df = union_by_name(
        [
            full_df,
            _places(
                singletons_df.filter(length.between(1, capacity - 1)),
                capacity,
                block_pieces,
            ),
        ]
    )
    return indexed_df.join(
        assignments_df.selectExpr(f"number AS {id_col}", "sequence_id", "offset"),
        id_col,
        "left",
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, and their `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
