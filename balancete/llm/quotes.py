"""Find quotes: document spans made of template parts that benchmark items reuse in many combinations.

Ten instructions combined with a hundred passages yield a thousand templates, with each instruction in a hundred of
them. To limit this fan-out, a matching part is first scored within the document, treating every term that occurs in
those templates as a match. This gives an upper bound on the alignment score. A quote extends as far as that score
could increase, and is pruned only if it cannot reach the threshold of any item containing its parts. Identical quotes
share an id, so they can be aligned once for all the documents that contain them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.alignment import MATCH, MISMATCH
from balancete.llm.arrays import lengths_to_bounds, from_binaries, to_lists
from balancete.llm.bloom import BloomFilter
from balancete.llm.seeds import NGRAM_SHAPES, max_suffix_sums, slice_terms
from balancete.llm.text import HASH_MULTIPLIER
from balancete.operators.joins import look_up
from balancete.storage import materialize

# Parts whose n-grams start at most this many terms apart are always merged into one quote.
MAX_QUOTE_GAP = 32


def _hash_packed_terms(packed_terms: np.ndarray) -> np.ndarray:
    return (packed_terms.astype(np.uint64) * HASH_MULTIPLIER).view(np.int64)


def _build_term_bloom_filter(templates: DataFrame) -> BloomFilter:
    def extract_term_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "term": _hash_packed_terms(
                        np.unique(from_binaries(batch["terms"], np.uint32)[0])
                    )
                }
            )

    return BloomFilter(
        materialize(
            templates.select("terms")
            .mapInArrow(extract_term_hashes, "term long")
            .distinct()
        ),
        "term",
    )


def _find_enclosing_spans(scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start, stop and best score of each position's span. Spans split where one side adds no score."""
    left_scores = max_suffix_sums(scores)
    right_scores = max_suffix_sums(scores[::-1])[::-1]
    bounds = np.concatenate(
        [
            [0],
            np.flatnonzero((left_scores[:-1] == 0) | (right_scores[1:] == 0)) + 1,
            [len(scores)],
        ]
    )
    spans = np.stack(
        [bounds[:-1], bounds[1:], np.maximum.reduceat(left_scores, bounds[:-1])]
    )
    return spans[:, np.searchsorted(bounds, positions, "right") - 1]


def _spans(term_filter: BloomFilter) -> Column:
    """For each of a text's `ngrams`, bound the `start`, `stop` and `best` score of any alignment through it."""

    @F.arrow_udf("array<struct<start: long, stop: long, best: long>>")
    def compute_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        probe = term_filter.prober()
        for texts, position_lists in batches:
            spans_by_text = []
            for text, positions in zip(texts, position_lists):
                hashes = _hash_packed_terms(np.frombuffer(text.as_py(), np.uint32))
                scores = np.full(len(hashes), MISMATCH)
                scores[probe(hashes)] = MATCH
                spans_by_text.append(
                    _find_enclosing_spans(scores, positions.values.to_numpy())
                )
            span_structs = pa.StructArray.from_arrays(
                list(np.hstack(spans_by_text)), ["start", "stop", "best"]
            )
            yield to_lists(
                span_structs,
                lengths_to_bounds([spans.shape[1] for spans in spans_by_text]),
            )

    return compute_spans.asNondeterministic()("terms", F.col("ngrams.at"))


def find_quotes(texts: DataFrame, parts: DataFrame, templates: DataFrame) -> DataFrame:
    """Find quotes of `SeedIndex.parts` in texts with a `key`, packed `terms` and `ngrams`, deduplicated by key.

    `templates` holds the `terms` of the alignment targets. Each output row has the source text's `key`, the quote's
    `start` offset, its `ngrams` with positions relative to that offset, its `terms`, and their digest as the `quote` id.
    """
    matches = look_up(texts.select("key", F.inline("ngrams")), parts, ["ngram"])
    matches_by_text = matches.groupBy("key").agg(
        F.collect_set(F.struct("ngram", "at", "shape", "needed")).alias("ngrams")
    )
    matched_texts = look_up(
        texts.select("key", "terms"), matches_by_text, ["key"]
    ).dropDuplicates(["key"])
    matched_texts = materialize(
        matched_texts.withColumn("spans", _spans(_build_term_bloom_filter(templates)))
    )
    position_window = Window.partitionBy("key").orderBy("at")
    position = F.col("at")
    start = F.col("start")
    stop = F.col("stop")
    follows_gap = (position - F.lag(position).over(position_window) > MAX_QUOTE_GAP) & (
        start > F.lag(start).over(position_window)
    )
    candidate_spans = (
        matched_texts.select("key", F.inline(F.arrays_zip("ngrams", "spans")))
        .select("key", "ngrams.*", "spans.*")
        .withColumn("follows_gap", follows_gap)
        .withColumn("number", F.count_if("follows_gap").over(position_window))
        .groupBy("key", "number")
        .agg(
            F.min(start).alias("start"),
            F.max(
                F.greatest(
                    stop,
                    position + F.array_max(F.lit(NGRAM_SHAPES)[F.col("shape")]) + 1,
                )
            ).alias("stop"),
            F.max("best").alias("best"),
            F.min("needed").alias("needed"),
            F.collect_list(F.struct("ngram", "at")).alias("ngrams"),
        )
    )
    relative_ngrams = F.transform(
        "ngrams", lambda ngram: ngram.withField("at", ngram["at"] - start)
    )
    return materialize(
        candidate_spans.filter(F.col("best") >= F.col("needed"))
        .join(matched_texts.select("key", "terms"), "key")
        .select(
            "key",
            "start",
            relative_ngrams.alias("ngrams"),
            slice_terms(start, stop).alias("terms"),
        )
        .withColumn("quote", F.unhex(F.sha2("terms", 256)))
    )
