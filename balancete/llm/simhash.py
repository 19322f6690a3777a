"""SimHash near-duplicate detection: documents are linked if their fingerprints are within a small Hamming distance.

Only distinct fingerprints are shuffled, so a group of exact duplicates costs one row. The bits are partitioned into
`radius + 1` bands, so two fingerprints within the radius match on at least one band and share its bucket. Oversized
buckets are split recursively on the remaining bits, which preserves every edge and keeps the work per fingerprint
bounded at any corpus size. Each bucket uses bit-sliced comparison (see `hamming`) and emits a spanning forest rather
than all matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, union_by_name
from balancete.llm.arrays import lengths_to_bounds, concat_ranges, find_run_bounds
from balancete.llm.frames import (
    join_on_document_key,
    document_key,
    map_blocks,
    unique_column_name,
    to_valid_utf8,
)
from balancete.llm.hamming import BITS, find_spanning_edges
from balancete.llm.text import WordSpans
from balancete.operators.components import connected_components
from balancete.operators.joins import look_up
from balancete.storage import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42
MAX_BUCKET_SIZE = 4096


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordSpans(pc.ascii_lower(texts))
    nonempty_indices = np.flatnonzero(words.counts)
    shingle_counts = np.maximum(words.counts[nonempty_indices] - shingle_words + 1, 1)
    starts = concat_ranges(words.bounds[nonempty_indices], shingle_counts)
    stops = np.minimum(
        starts + shingle_words,
        np.repeat(words.bounds[nonempty_indices + 1], shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.phrases(starts, stops), repeat(HASH_SEED)),
        np.uint64,
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    shingle_offsets = lengths_to_bounds(shingle_counts)[:-1]
    for bit in np.arange(BITS, dtype=np.uint64):
        set_bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), shingle_offsets)
        fingerprints[nonempty_indices] |= (2 * set_bit_counts > shingle_counts).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def fingerprint(
    text: ColumnLike = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash: each bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Text is ASCII-lowercased first. A text shorter than a shingle counts as one shingle. Null or blank text maps to 0.
    """
    fingerprint_block = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_blocks(
        to_valid_utf8(text), lambda: fingerprint_block, "long", block_size=2**19
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into bands and return the mask extended by each band, as signed 64-bit integers."""
    unmasked_bits = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unmasked_bits[band :: radius + 1]) for band in range(radius + 1)]


def _can_split(mask: int, radius: int) -> bool:
    return (~mask % 2**BITS).bit_count() > radius


def _buckets(fingerprints: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """Assign distinct fingerprints to buckets (`mask`, `bits`) so that every pair within the radius shares a bucket.

    A bucket exceeds the limit only if it has so few unmasked bits that all its members are within the radius of each
    other. Only masks are collected to the driver, and there are at most `(radius + 1) ** depth` of them.
    """
    bucket_keys, masks, final_assignments = ["mask", "bits"], [0], []
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while masks:
        refined_masks = [_refine_mask(mask, radius) for mask in masks]
        refined_mask_map = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.lit(refined_masks).cast("array<array<long>>"),
        )
        assignments = pending.select(
            "fingerprint", F.explode(refined_mask_map[F.col("mask")]).alias("mask")
        )
        assignments = assignments.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        is_splittable = F.col("mask").isin(
            [
                mask
                for band_masks in refined_masks
                for mask in band_masks
                if _can_split(mask, radius)
            ]
        )
        bucket_sizes = assignments.filter(is_splittable).groupBy(bucket_keys).count()
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("count") > bucket_limit).select(bucket_keys)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            pending = materialize(
                look_up(
                    assignments, oversized_buckets, bucket_keys, "left_semi"
                ).distinct()
            )
            assignments = look_up(
                assignments, oversized_buckets, bucket_keys, "left_anti"
            )
        final_assignments.append(assignments)
    return union_by_name(final_assignments)


def _link_sorted_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's spanning edges. A batch's last bucket is buffered, as it may continue in the next batch."""

    def build_edge_batch(rows: np.ndarray) -> pa.RecordBatch:
        masks, bits, fingerprints = rows
        return pa.record_batch(
            list(
                find_spanning_edges(fingerprints, find_run_bounds(masks, bits), radius)
            ),
            ["one", "other"],
        )

    buffered_rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                [batch[name].to_numpy() for name in ("mask", "bits", "fingerprint")],
            ]
        )
        complete_buckets, buffered_rows = np.hsplit(
            rows, [find_run_bounds(rows[0], rows[1])[-2]]
        )
        yield build_edge_batch(complete_buckets)
    yield build_edge_batch(buffered_rows)


def find_connected_components(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Map distinct `fingerprint` values to their `root`, the smallest in their component. Roots are omitted."""
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must lie between 0 and {BITS - 1}.")
    edges = (
        _buckets(fingerprints, radius, bucket_limit)
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits")
        .mapInArrow(
            lambda batches: _link_sorted_buckets(batches, radius),
            "one long, other long",
        )
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _build_group_membership(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each distinct document's `key`, its `fingerprint`, and the key of the `first` document in its group."""
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints.distinct())
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    first_docs = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(first_docs, radius)

    def with_root(df: DataFrame) -> DataFrame:
        return look_up(df, roots, ["fingerprint"], "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    groups = materialize(
        with_root(first_docs).groupBy("root").agg(F.min("first")["key"].alias("first"))
    )
    return look_up(with_root(fingerprints), groups, ["root"]).drop("root")


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest `doc_id` in the document's connected component.

    Fingerprints are linked if their Hamming distance is at most `radius`. Null and blank texts are duplicates of each
    other. All rows are returned, including duplicates; `component_id` is null only if every id in the group is null.
    Empty input returns an empty DataFrame. Each text is fingerprinted in a single task, which needs about 20 times
    the text's size in memory.
    """
    members = _build_group_membership(docs, shingle_words, radius)
    return join_on_document_key(
        docs,
        members.select(
            "key", "fingerprint", F.col("first.doc_id").alias("component_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group: the one with the smallest id, with nulls sorted last.

    Ties on id are broken by a hash of the text. Rows with the same id and text are deduplicated to one.
    """
    key_column = unique_column_name(docs, "_key")
    row_number_column = unique_column_name(docs, "_copy")
    canonical_keys = (
        _build_group_membership(docs, shingle_words, radius)
        .filter("key = first")
        .select(F.col("key").alias(key_column))
    )
    row_number = F.row_number().over(Window.partitionBy(key_column).orderBy(key_column))
    ranked_docs = docs.withColumn(key_column, document_key()).withColumn(
        row_number_column, row_number
    )
    return (
        ranked_docs.filter(F.col(row_number_column) == 1)
        .join(canonical_keys, key_column)
        .drop(key_column, row_number_column)
    )
