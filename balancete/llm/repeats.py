"""Deduplicate passages that already occur in an earlier document, or earlier in the same document.

Nearly all sliding windows of words are unique, so grouping all of them would be wasteful. Instead:

1. Each block of documents counts its windows in a count-min sketch, and the sketches are merged. The sketch never
   underestimates, so a window with an estimated count of 1 is guaranteed to be unique.
2. Only candidate windows, those with an estimate above 1, are grouped by a 128-bit digest of their words. All but the
   first occurrence in each group are duplicates.
3. Words covered by a duplicate window are removed.

A single sketch for the whole corpus would either saturate or not fit on one machine. Its width therefore scales with
the corpus, its counters are sharded, and it is never collected or broadcast. Each block pre-aggregates its counters,
sends the nonzero ones to their shards (see `exchange`), and gets back flags for those that exceed 1 in the merged
sketch. Candidates are also pre-aggregated, so a very frequent passage reaches its shard only once per sender. The
texts are shuffled once.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.functions.columns import lot
from balancete.llm.arrays import (
    unpack_bits,
    delta_decode,
    bounds_to_segment_ids,
    concat_ranges,
    find_run_bounds,
    segment_sums,
    to_binaries,
    to_gaps,
)
from balancete.llm.exchange import Entries, Exchange
from balancete.llm.frames import (
    document_key,
    estimate_num_partitions,
    estimate_row_bytes,
    split_duplicates,
)
from balancete.llm.text import HASH_MULTIPLIER, WordSpans, ngrams

WINDOW_WORDS = 20

# One odd multiplier for each row of the sketch; these are the first two primes of XXH64.
ROW_MULTIPLIERS = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F], np.uint64)
# Only nonzero counters are stored, so a wider sketch adds almost no cost.
COUNTERS_PER_BYTE = 8
# Each sketch bucket holds 2 ** BUCKET_BITS counters per row.
BUCKET_BITS = 8
# Hashes that differ only in this many low-order bits share a bucket.
LOCAL_BITS = 16

DIGEST_DTYPE = np.dtype("V16")
MAX_DOC_ID = np.iinfo(np.int64).max


class CountMinSketch:
    """A count-min sketch whose counters saturate at 2, partitioned into shards of buckets that span all rows.

    A partial sketch is a sorted list of nonzero counters, each encoded as twice its cell index, plus 1 if the count
    exceeds 1. The list is delta-encoded for the shuffle, so every counter but the first in a bucket takes about one
    byte, regardless of sketch width.
    """

    columns = {"counters": np.dtype(np.int64)}

    def __init__(self, width: int, shards: int):
        self._multipliers = ROW_MULTIPLIERS[:, None]
        self._buckets = (width >> BUCKET_BITS) + 1
        self.shards = shards
        self._shard_cells = (
            math.ceil(self._buckets / shards) * len(self._multipliers)
        ) << BUCKET_BITS

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cell index of each hash in each sketch row."""
        buckets = ((hashes >> LOCAL_BITS) % self._buckets).view(np.int64)
        offsets = ((hashes * self._multipliers) >> (64 - BUCKET_BITS)).view(np.int64)
        return (
            (buckets * len(offsets) + np.arange(len(offsets))[:, None]) << BUCKET_BITS
        ) | offsets

    def count(self, hashes: np.ndarray) -> Entries:
        """Build a partial sketch from the given hashes."""
        cells = np.sort(self.cells(hashes), axis=None)
        bounds = find_run_bounds(cells)
        return {"counters": 2 * cells[bounds[:-1]] + (np.diff(bounds) > 1)}

    def shard_of(self, entries: Entries) -> np.ndarray:
        return entries["counters"] // (2 * self._shard_cells)

    def pool(self, entries: Entries) -> tuple[Entries, np.ndarray, np.ndarray]:
        """Merge sketches by adding their counters, and flag those whose sum exceeds 1."""
        order = np.argsort(entries["counters"])
        counters = entries["counters"][order]
        bounds = find_run_bounds(counters >> 1)
        merged = counters[bounds[:-1]] | (np.diff(bounds) > 1)
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = bounds_to_segment_ids(bounds)
        return (
            {"counters": merged},
            inverse_indices,
            (merged & 1).astype(bool)[inverse_indices],
        )


class FirstOccurrences:
    """Deduplicates windows by digest, flagging all but the first occurrence in the earliest document."""

    columns = {"digests": DIGEST_DTYPE, "doc_ids": np.dtype(np.int64)}

    def __init__(self, shards: int):
        self.shards = shards

    def shard_of(self, entries: Entries) -> np.ndarray:
        return entries["digests"].view(np.int64)[::2] % self.shards

    def pool(self, entries: Entries) -> tuple[Entries, np.ndarray, np.ndarray]:
        """Keep the first window for each digest. Ties on document id are broken by input order."""
        order = np.argsort(entries["doc_ids"], kind="stable")
        digests = to_binaries(entries["digests"][order], np.arange(len(order) + 1))
        # Dictionary codes are assigned in order of appearance, so a first occurrence raises the running maximum.
        codes = digests.dictionary_encode().indices.to_numpy()
        first_indices = order[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]
        inverse_indices = np.empty_like(order)
        is_duplicate = np.ones(len(order), bool)
        inverse_indices[order], is_duplicate[first_indices] = codes, False
        return (
            {name: values[first_indices] for name, values in entries.items()},
            inverse_indices,
            is_duplicate,
        )


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of `length` values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def hash_windows(words: WordSpans, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's hash and start index. Equal windows hash equally, and adjacent ones usually share a bucket.

    The bucket is derived from the window's minimizer: the smallest hash among its n-grams of half the window length.
    For 20-word windows, about six consecutive windows share a minimizer.
    """
    half_length = (window + 1) // 2
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    half_hashes, _ = ngrams(words.hashes(), np.array([0, len(words)]), half_length)
    window_hashes = (
        half_hashes[starts] * HASH_MULTIPLIER
        ^ half_hashes[starts + window - half_length]
    )
    minimizers = _sliding_minimum(half_hashes, window - half_length + 1)[starts]
    return (minimizers << LOCAL_BITS) | (window_hashes >> (64 - LOCAL_BITS)), starts


class _DocumentBlock:
    """A block of documents in corpus order, so that word indices are the same in every pass."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by(
            [("order", "ascending"), ("lot", "ascending")]
        ).combine_chunks()
        self.number = self.rows["block"][0].as_py()
        self.window = window
        self.words = WordSpans(self.rows["text"].chunk(0))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's hash and the index of its first word."""
        return hash_windows(self.words, self.window)


def _sketch(rows: pa.Table, window: int, counting: Exchange) -> pa.Table:
    block = _DocumentBlock(rows, window)
    return counting.send(block.number, counting.tally.count(block.windows()[0]))


def _flag_candidate_windows(
    hashes: np.ndarray, responses: pa.Table, counting: Exchange
) -> np.ndarray:
    """Flag windows with an estimated count above 1, i.e. whose counter exceeds 1 in every row of the merged sketch."""
    cells = counting.tally.cells(hashes)
    local_counters, inverse_indices, _ = counting.tally.pool(
        {"counters": 2 * cells.ravel()}
    )
    return (
        counting.flags(local_counters, responses)[inverse_indices]
        .reshape(cells.shape)
        .all(axis=0)
    )


def _emit_candidate_windows(
    rows: pa.Table,
    responses: pa.Table,
    window: int,
    counting: Exchange,
    grouping: Exchange,
) -> pa.Table:
    """Emit the block's first occurrence of each candidate window. Later occurrences are sent as `known` duplicates."""
    block = _DocumentBlock(rows, window)
    hashes, starts = block.windows()
    starts = starts[_flag_candidate_windows(hashes, responses, counting)]
    digests = np.frombuffer(
        b"".join(
            map(xxhash.xxh3_128_digest, block.words.phrases(starts, starts + window))
        ),
        DIGEST_DTYPE,
    )
    doc_ids = block.rows["order"].to_numpy()[
        np.searchsorted(block.words.bounds, starts, "right") - 1
    ]
    first_occurrences, _, is_duplicate = grouping.tally.pool(
        {"digests": digests, "doc_ids": doc_ids, "starts": starts}
    )
    messages = grouping.send(block.number, first_occurrences)
    # Known duplicates are only passed through, so spread them evenly across the block's messages.
    known_bounds = np.linspace(0, is_duplicate.sum(), len(messages) + 1, dtype=np.int64)
    return messages.append_column("known", to_gaps(starts[is_duplicate], known_bounds))


def _find_repeat_starts(responses: pa.Table) -> np.ndarray:
    """Return the index of the first word of each duplicate window in a block."""
    (candidate_starts, bounds), (known_starts, _) = (
        delta_decode(responses[name].combine_chunks()) for name in ("starts", "known")
    )
    return np.append(
        candidate_starts[unpack_bits(responses["flags"].combine_chunks(), bounds)],
        known_starts,
    )


def _remove_repeated_spans(
    rows: pa.Table, responses: pa.Table, window: int
) -> pa.Table:
    block = _DocumentBlock(rows, window)
    starts = _find_repeat_starts(responses)
    texts = block.rows["text"]
    coverage_deltas = np.zeros(len(block.words) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    deduplicated_texts = pc.if_else(
        texts.is_valid(), block.words.without(is_removed).cast(texts.type), texts
    )
    return (
        block.rows.set_column(
            block.rows.column_names.index("text"), "text", deduplicated_texts
        )
        .drop_columns(["block", "order", "lot"])
        .append_column("n_words", [block.words.counts])
        .append_column("n_removed", [segment_sums(is_removed, block.words.bounds)])
    )


def _remove_repeats_by_block(
    docs: DataFrame,
    window: int,
    count_columns: tuple[str, str],
    num_blocks: int,
    sketch: CountMinSketch,
) -> DataFrame:
    # Alias the input columns by position to avoid name collisions with the internal columns.
    column_aliases = {
        name: "text" if name.lower() == "text" else f"_{index}"
        for index, name in enumerate(docs.columns)
    }
    hash_fraction = lot("doc_id", "text")

    def group_by_block() -> GroupedData:
        """Group by block. Block ids increase with `lot`, so ties on `doc_id` break the same way for any block count."""
        return docs.select(
            F.floor(hash_fraction * num_blocks).alias("block"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("order"),
            hash_fraction.alias("lot"),
            *(
                F.col(f"`{name.replace('`', '``')}`").alias(alias)
                for name, alias in column_aliases.items()
            ),
        ).groupBy("block")

    counting = Exchange(sketch)
    grouping = Exchange(FirstOccurrences(sketch.shards))
    sketches = group_by_block().applyInArrow(
        lambda rows: _sketch(rows, window, counting),
        "sender long, route long, counters binary",
    )
    candidates = (
        group_by_block()
        .cogroup(counting.answers(sketches).groupBy("sender"))
        .applyInArrow(
            lambda rows, responses: _emit_candidate_windows(
                rows, responses, window, counting, grouping
            ),
            "sender long, route long, digests binary, doc_ids binary, starts binary, known binary",
        )
    )
    schema = StructType(
        [
            *docs.toDF(*column_aliases.values()).schema,
            *StructType.fromDDL("n_words long, n_removed long"),
        ]
    )
    # Timestamps arrive in the session time zone, but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    blocks_with_repeats = group_by_block().cogroup(
        grouping.answers(candidates).groupBy("sender")
    )
    deduplicated = blocks_with_repeats.applyInArrow(
        lambda rows, responses: _remove_repeated_spans(rows, responses, window).cast(
            arrow_schema
        ),
        schema,
    )
    return deduplicated.toDF(*column_aliases, *count_columns)


def _remove_repeats_from_duplicates(
    duplicates: DataFrame, window: int, count_columns: tuple[str, str]
) -> DataFrame:
    """Remove all words from duplicate rows, since every window repeats. Texts shorter than a window are unchanged."""
    word_count_column, removed_count_column = count_columns
    return (
        duplicates.withColumn(
            word_count_column,
            F.zeroifnull(F.regexp_count("text", F.lit(r"[^ \t-\r]+"))).cast("long"),
        )
        .withColumn(
            removed_count_column,
            F.when(
                F.col(word_count_column) >= window, F.col(word_count_column)
            ).otherwise(0),
        )
        .withColumn(
            "text",
            F.coalesce(
                F.when(
                    F.col(removed_count_column) > 0,
                    F.regexp_extract("text", r"^[ \t-\r]*", 0),
                ),
                "text",
            ),
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    count_columns: tuple[str, str] = ("n_words", "n_removed"),
    block_bytes: int = 4 * 2**20,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Remove from `text` every word covered by a sequence of `window` words that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Windows are compared on
    the original input. Each word is removed with its trailing whitespace and everything else is preserved, so a text
    without repeats is unchanged. Adds the two `count_columns`: the original and removed word counts.

    A null text stays null and has zero words. Null ids sort last, ties on id are broken by a hash, and every duplicate
    of a row is treated as a later document, regardless of how many there are. Empty input returns an empty DataFrame.

    `block_bytes` sets how much text a task reads at a time, and `shard_bytes` how much one sketch shard covers. Neither
    affects the result or needs to scale with the corpus. A task needs about 40 times `block_bytes` or 20 times
    `shard_bytes` of memory. A text larger than a block is never split, so its task needs 40 times the text's size.
    """
    docs = docs.drop(*count_columns)
    # Rows with the same id and text hash to the same block. If they would overflow it, send only one to avoid skew.
    group_bytes = F.sum(estimate_row_bytes())
    is_hot_key = (F.count("*") > 1) & (group_bytes > block_bytes)
    key_sizes = docs.groupBy(document_key().alias("key")).agg(
        group_bytes.alias("size"), is_hot_key.alias("is_crowd")
    )
    total_bytes, has_hot_keys = key_sizes.agg(
        F.zeroifnull(F.sum("size")), F.bool_or("is_crowd")
    ).first()
    num_blocks = estimate_num_partitions(docs, total_bytes, block_bytes)
    sketch = CountMinSketch(
        total_bytes * COUNTERS_PER_BYTE,
        estimate_num_partitions(docs, total_bytes, shard_bytes),
    )
    if not has_hot_keys:
        return _remove_repeats_by_block(docs, window, count_columns, num_blocks, sketch)
    remaining_docs, duplicates = split_duplicates(docs, key_sizes.where("is_crowd"))
    deduplicated = _remove_repeats_by_block(
        remaining_docs, window, count_columns, num_blocks, sketch
    )
    return deduplicated.union(
        _remove_repeats_from_duplicates(duplicates, window, count_columns)
    )
