"""Build an inverted index from a benchmark's rare n-grams (seeds) to their alignment targets.

An n-gram is rare if the corpus frequencies of its terms make it unlikely to occur by chance. An item that has leaked a
million times is still rare by this measure, which would not hold if the n-grams themselves were counted.

A seed unique to one item maps to that item. A seed shared by several items maps to a template: their common text around
the seed, with all other terms masked. Each template is aligned once for all the items that share it. Templates that
cannot reach the score threshold even on an exact match are pruned: a contaminated document must then match more of the
item, and is found through the seeds in that additional text.

When items reuse shared parts in many combinations, a part's seeds fan out to many templates. The index lists these
parts so that the same deduplication and pruning can be applied on the document side (see `quotes`).
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from balancete.llm.alignment import MATCH, MISMATCH
from balancete.llm.arrays import to_binaries, to_lists
from balancete.llm.bloom import BloomFilter
from balancete.llm.frames import (
    BlockFunction,
    map_blocks,
    to_valid_utf8,
    with_struct_fields,
)
from balancete.llm.text import HASH_MULTIPLIER, blocks, terms
from balancete.operators.joins import look_up, semi_join
from balancete.storage import materialize

# Term offsets of each n-gram shape. Shapes with the same term count hash alike, to tolerate a deleted or inserted word.
NGRAM_SHAPES = [[0, 1], [0, 2], [0, 1, 2], [0, 1, 2, 3], [0, 1, 3, 4]]
# N-grams with this many terms are seeds regardless of frequency, so text made of common words is indexed too.
UNCONDITIONAL_SEED_TERMS = 4
MIN_ITEM_TERMS = 3
# Number of bytes of each term's hash that are compared during alignment.
TERM_BYTES = 4
# Smoothing prior added to the corpus's total term count, so that terms do not look common in a tiny corpus.
PRIOR_TERMS = 100_000

SEQUENCE_TYPE = (
    "struct<terms: binary, ngrams: array<struct<ngram: long, at: int, shape: int>>>"
)
TEMPLATE_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "terms": pa.binary(),
        "ngram": pa.list_(pa.int64()),
        "at": pa.list_(pa.int32()),
        "all_ngrams": pa.list_(pa.int64()),
    }
)


class SeedIndex(NamedTuple):
    """An index from seeds to alignment targets. A `target` is either a single item or a shared template.

    seeds    per `ngram` and `target`: first position `target_at`, `target_terms`, and the target count `holders`
    targets  per `target`: its packed `terms`, and whether it is a `shared` template
    members  per `target` and `item` containing it: `item_id`, `item_terms`, and the score threshold `needed`
    parts    per `ngram` in templates that share a seed with another: the lowest threshold `needed` among their items
    """

    seeds: DataFrame
    targets: DataFrame
    members: DataFrame
    parts: DataFrame


def slice_terms(start: Column, stop: Column) -> Column:
    """Slice a row's packed `terms` from term index `start` to `stop` (exclusive)."""
    return F.substr("terms", start * TERM_BYTES + 1, (stop - start) * TERM_BYTES)


def _hash_ngrams(hashes: np.ndarray, shape: list[int]) -> np.ndarray:
    """Hash the n-gram at every position, including n-grams that cross a text boundary."""
    count = max(len(hashes) - shape[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in shape:
        combined += hashes[offset : offset + count]
        combined *= HASH_MULTIPLIER
    return combined.view(np.int64)


def extract_terms_and_ngrams(wanted: BloomFilter | None = None) -> Column:
    """Extract a text's packed `terms` and its `ngrams` of all shapes with positions, filtered by `wanted` if given."""

    def make_extractor() -> BlockFunction:
        probe = wanted.prober() if wanted else lambda hashes: np.arange(len(hashes))

        def extract_block(texts: pa.Array) -> pa.Array:
            (hashes, bounds), matches = terms(texts), []
            for shape_id, shape in enumerate(NGRAM_SHAPES):
                ngram_hashes = _hash_ngrams(hashes, shape)
                starts = probe(ngram_hashes)
                text_indices = np.searchsorted(bounds, starts, "right") - 1
                columns = np.stack(
                    np.broadcast_arrays(
                        text_indices,
                        ngram_hashes[starts],
                        starts - bounds[text_indices],
                        shape_id,
                    )
                )
                matches.append(
                    columns[:, starts + shape[-1] < bounds[text_indices + 1]]
                )
            matches = np.hstack(matches)
            text_indices, ngram_hashes, *int32_fields = matches[
                :, np.argsort(matches[0], kind="stable")
            ]
            ngram_structs = pa.StructArray.from_arrays(
                [ngram_hashes, *np.array(int32_fields, np.int32)],
                ["ngram", "at", "shape"],
            )
            ngrams_by_text = to_lists(
                ngram_structs, np.searchsorted(text_indices, np.arange(len(bounds)))
            )
            packed_terms = to_binaries(hashes.astype(np.uint32), bounds)
            return pa.StructArray.from_arrays(
                [packed_terms, ngrams_by_text], ["terms", "ngrams"]
            )

        return extract_block

    return map_blocks(
        to_valid_utf8(),
        make_extractor,
        SEQUENCE_TYPE,
        block_size=2**20,
        compute_once=True,
    )


def _count_terms(docs: DataFrame, wanted: BloomFilter) -> DataFrame:
    """Count corpus occurrences of each `term` that passes the Bloom filter. The null-term row counts all terms."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe = wanted.prober()
        for batch in batches:
            for block in blocks(batch["text"]):
                hashes = terms(batch["text"][block])[0].view(np.int64)
                matched_terms, counts = np.unique(
                    hashes[probe(hashes)], return_counts=True
                )
                term_column = pa.concat_arrays(
                    [pa.array(matched_terms), pa.nulls(1, pa.int64())]
                )
                yield pa.record_batch(
                    {"term": term_column, "count": np.append(counts, len(hashes))}
                )

    partial_counts = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        count_batches, "term long, count long"
    )
    return materialize(
        partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
    )


def _to_term_hash_lists(texts: pa.Array) -> pa.Array:
    hashes, bounds = terms(texts)
    return to_lists(hashes.view(np.int64), bounds)


def _find_rare_ngrams(
    items: DataFrame, docs: DataFrame, max_probability: float
) -> DataFrame:
    """Return the seeds of each `item`, with their positions and shapes."""
    term_positions = items.select("item", F.posexplode("hashes").alias("at", "term"))
    term_counts = _count_terms(docs, BloomFilter(term_positions, "term"))
    smoothed_total = (
        term_counts.agg(F.zeroifnull(F.max("count"))).first()[0] + PRIOR_TERMS
    )
    surprisal = (math.log(smoothed_total) - F.log1p(F.zeroifnull("count"))).alias(
        "surprise"
    )
    ordered_surprisals = F.sort_array(F.collect_list(F.struct("at", surprisal)))[
        "surprise"
    ]
    item_surprisals = (
        look_up(term_positions, term_counts, ["term"], "left")
        .groupBy("item")
        .agg(ordered_surprisals.alias("surprises"))
    )

    def is_seed(ngram: Column) -> Column:
        offsets = F.lit(NGRAM_SHAPES)[ngram["shape"]]
        ngram_surprisal = F.aggregate(
            offsets,
            F.lit(0.0),
            lambda acc, offset: acc + F.col("surprises")[ngram["at"] + offset],
        )
        return (
            F.size(offsets) >= F.least("item_terms", F.lit(UNCONDITIONAL_SEED_TERMS))
        ) | (ngram_surprisal >= -math.log(max_probability))

    return materialize(
        items.join(item_surprisals, "item").select(
            "item", F.inline(F.filter("ngrams", is_seed))
        )
    )


def max_suffix_sums(scores: np.ndarray) -> np.ndarray:
    """Return the maximum subarray sum ending at each position, floored at 0."""
    prefix_sums = np.cumsum(scores)
    return prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))


def _find_alignable_spans(is_shared: np.ndarray, min_score: int) -> Iterator[slice]:
    """Yield spans whose shared terms could reach `min_score`, splitting at gaps that are too costly to bridge."""
    scores = np.where(is_shared, MATCH, MISMATCH)
    positions = np.flatnonzero(is_shared)
    left_scores = max_suffix_sums(scores)[positions[:-1]]
    right_scores = max_suffix_sums(scores[::-1])[::-1][positions[1:]]
    split_indices = np.flatnonzero(
        -MISMATCH * (np.diff(positions) - 1)
        >= np.minimum(np.minimum(left_scores, right_scores), min_score)
    )
    for start, stop in zip(
        positions[np.append(0, split_indices + 1)],
        positions[np.append(split_indices, -1)] + 1,
    ):
        if (
            MATCH * (stop - start) >= min_score
            and max_suffix_sums(scores[start:stop]).max() >= min_score
        ):
            yield slice(start, stop)


def _extract_item_templates(item: dict) -> Iterator[dict]:
    """Yield the template around each shared seed: the text covered by seeds of the same frequency `level` or higher."""
    packed_terms = np.frombuffer(item["terms"], np.uint32)
    levels, ngram_hashes, starts, shapes = (
        np.array(item[name]) for name in ("level", "ngram", "at", "shape")
    )
    is_shared = np.zeros(len(packed_terms), bool)
    for level in np.unique(levels)[::-1]:
        for shape_id, shape in enumerate(NGRAM_SHAPES):
            is_shared[
                starts[(levels == level) & (shapes == shape_id), None] + shape
            ] = True
        for span in _find_alignable_spans(is_shared, item["needed"]):
            in_span = (levels >= level) & (starts >= span.start) & (starts < span.stop)
            if (is_template_seed := in_span & (levels == level)).any():
                yield {
                    "item": item["item"],
                    "terms": (packed_terms[span] * is_shared[span]).tobytes(),
                    "ngram": ngram_hashes[is_template_seed],
                    "at": (starts[is_template_seed] - span.start).tolist(),
                    "all_ngrams": ngram_hashes[in_span],
                }


def _find_shared_templates(items: DataFrame, shared_seeds: DataFrame) -> DataFrame:
    """Return TEMPLATE_SCHEMA rows with a `target` id that is the same for identical templates."""

    def extract_templates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                template
                for item in batch.to_pylist()
                for template in _extract_item_templates(item)
            ]
            yield pa.RecordBatch.from_pylist(records, TEMPLATE_SCHEMA)

    seed = F.struct(F.length(F.bin("holders")).alias("level"), "ngram", "at", "shape")
    seeds_by_item = (
        shared_seeds.groupBy("item")
        .agg(F.collect_list(seed).alias("seeds"))
        .join(items, "item")
    )
    seed_arrays = seeds_by_item.select(
        "item",
        "terms",
        "needed",
        "seeds.level",
        "seeds.ngram",
        "seeds.at",
        "seeds.shape",
    )
    templates = seed_arrays.mapInArrow(
        extract_templates, from_arrow_schema(TEMPLATE_SCHEMA)
    )
    return materialize(templates.withColumn("target", F.xxhash64("terms")))


def _with_holder_counts(seeds: DataFrame, id_column: str) -> DataFrame:
    return look_up(
        seeds,
        seeds.groupBy("ngram").agg(F.count_distinct(id_column).alias("holders")),
        ["ngram"],
    )


def _combine_template_parts(
    templates: DataFrame, items: DataFrame, seeds: DataFrame
) -> DataFrame:
    overlapping_templates = semi_join(
        templates, seeds.where(F.col("holders") > 1), ["target"]
    )
    template_ngrams = overlapping_templates.join(
        items.select("item", "needed"), "item"
    ).withColumn("ngram", F.explode("all_ngrams"))
    return template_ngrams.groupBy("ngram").agg(F.min("needed").alias("needed"))


def index_benchmark(
    benchmark: DataFrame, docs: DataFrame, min_score: Column, max_probability: float
) -> SeedIndex:
    """Index the items (`item_id`, `text`) for a corpus. `min_score` derives the match threshold from `item_terms`."""
    texts = benchmark.groupBy(to_valid_utf8().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(
        with_struct_fields(texts, extract_terms_and_ngrams())
        .withColumn(
            "hashes",
            map_blocks(
                F.col("text"),
                lambda: _to_term_hash_lists,
                "array<long>",
                compute_once=True,
            ),
        )
        .withColumns({"item": F.xxhash64("text"), "item_terms": F.size("hashes")})
        .where(F.col("item_terms") >= MIN_ITEM_TERMS)
        .withColumns({"needed": min_score, "target": F.col("item")})
        .drop("text")
    )
    rare_ngrams = materialize(
        _with_holder_counts(_find_rare_ngrams(items, docs, max_probability), "item")
    )
    templates = _find_shared_templates(items, rare_ngrams.where(F.col("holders") > 1))

    template_targets = templates.select(
        "target", "terms", F.lit(True).alias("shared")
    ).distinct()
    targets = template_targets.union(items.select("target", "terms", F.lit(False)))
    target_items = (
        templates.select("target", "item")
        .distinct()
        .union(items.select("target", "item"))
    )
    members = target_items.join(
        items.select("item", "item_id", "item_terms", "needed"), "item"
    )
    seeds = (
        templates.select("target", F.inline(F.arrays_zip("ngram", "at")))
        .union(rare_ngrams.where(F.col("holders") == 1).select("item", "ngram", "at"))
        .groupBy("target", "ngram")
        .agg(F.min("at").alias("target_at"))
        .join(
            targets.selectExpr(
                "target", f"length(terms) div {TERM_BYTES} AS target_terms"
            ),
            "target",
        )
    )
    seeds = materialize(_with_holder_counts(materialize(seeds), "target"))
    return SeedIndex(
        seeds, targets, members, _combine_template_parts(templates, items, seeds)
    )
