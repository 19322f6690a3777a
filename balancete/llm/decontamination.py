"""Detect benchmark items in training documents, including edited or paraphrased copies.

Texts are compared as term sequences (see `text.terms`) using seed-and-extend alignment:

1. Index the benchmark by its rare n-grams, including gapped n-grams (see `seeds`).
2. Join document n-grams to those seeds, and cluster hits on nearby diagonals into passages.
3. Score each passage against its item with Smith-Waterman alignment. Text shared by many items is aligned only once.
   Where items combine shared parts freely, documents that quote the same parts are also aligned once (see `quotes`).

Whether a document matches an item depends only on those two texts, not on how many other items share the wording.
The benchmark stays distributed and can be any size. The corpus is scanned twice, and only documents that pass a
Bloom filter of the seeds are processed further.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, union_by_name
from balancete.llm.alignment import MATCH, align
from balancete.llm.arrays import from_binaries
from balancete.llm.bloom import BloomFilter
from balancete.llm.frames import (
    join_on_document_key,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from balancete.llm.quotes import find_quotes
from balancete.llm.seeds import (
    SeedIndex,
    index_benchmark,
    extract_terms_and_ngrams,
    slice_terms,
)
from balancete.llm.text import blocks
from balancete.operators.joins import look_up, semi_join
from balancete.storage import materialize

# Maximum number of terms an alignment can extend past its outermost seeds. Shorter items are always aligned in full.
MAX_ALIGNMENT_REACH = 512

CANDIDATE_SPAN_COLUMNS = ["target", "first", "last", "offset", "end"]
EVIDENCE_COLUMNS = ["target", "score", "shared", "shortest", "n_items"]


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for selecting seed n-grams and accepting alignments as matches.

    A bigram or trigram is a seed if its probability at a given position is at most `max_chance`; a 4-gram always is.

    A match must score at least as high as an exact match of a `min_similarity` fraction of the item, with a floor of
    `min_terms` terms (or the whole item, if shorter). An exact match of `quote_terms` terms is always sufficient.
    """

    max_chance: float = 1e-8
    min_similarity: float = 0.5
    min_terms: int = 7
    quote_terms: int = 13

    def needed_score(self, item_terms: Column) -> Column:
        """Return the minimum alignment score required to match an item with `item_terms` terms."""
        required_terms = F.greatest(
            item_terms * self.min_similarity, F.lit(self.min_terms)
        )
        return F.ceil(
            MATCH * F.least(item_terms, required_terms, F.lit(self.quote_terms))
        )


def _find_seed_hits(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join each n-gram in `texts` to every target that has it as a seed.

    Spark partitions a join by input size, not output size. To limit skew, a seed's n targets are salted into sqrt(n)
    buckets, so a row fans out by about sqrt(n) in each of two joins instead of by n in a single task.
    """
    num_buckets = F.floor(F.sqrt("holders"))
    hits = look_up(
        texts.select("key", F.inline("ngrams")),
        seeds.select("ngram", "holders").distinct(),
        ["ngram"],
    )
    salted_hits = hits.select(
        "key",
        "ngram",
        "at",
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lot"),
    )
    return look_up(
        salted_hits,
        seeds.withColumn("lot", F.pmod("target", num_buckets)),
        ["ngram", "lot"],
    )


def _find_candidate_docs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return `key`, packed `terms` and candidate `ngrams` for documents that may contain an `ngram` in `wanted`."""
    keyed_docs = docs.select(
        document_key().alias("key"),
        extract_terms_and_ngrams(BloomFilter(wanted, "ngram")).alias("found"),
    )
    return materialize(keyed_docs.select("key", "found.*").filter(F.size("ngrams") > 0))


def _locate_candidate_spans(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Estimate a target's span in a text from each cluster of seed hits, with padding on both sides.

    Target terms from `first` to `last` correspond to text terms from `offset` (which may be negative) to `end`.
    """
    diagonal = F.col("at") - F.col("target_at")
    target_length = F.col("target_terms")
    first = F.greatest(F.min("target_at") - MAX_ALIGNMENT_REACH, F.lit(0))
    last = F.least(F.max("target_at") + MAX_ALIGNMENT_REACH, target_length)
    band_width = F.least(target_length, F.lit(MAX_ALIGNMENT_REACH))
    clusters = _find_seed_hits(texts, seeds).groupBy(
        "key", "target", target_length, F.floor(diagonal / band_width)
    )
    return clusters.agg(
        first.alias("first"),
        last.alias("last"),
        (F.min(diagonal) + first - F.ceil(band_width / 2)).alias("offset"),
        (F.max(diagonal) + last + F.ceil(band_width / 2)).alias("end"),
    ).select("key", *CANDIDATE_SPAN_COLUMNS)


def _passages(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate span's `passage` and its starting term offset, `origin`."""
    origin = F.greatest("offset", F.lit(0))
    passage = slice_terms(origin, F.col("end"))
    return placed.join(texts, "key").select(
        "key", *CANDIDATE_SPAN_COLUMNS, origin.alias("origin"), passage.alias("passage")
    )


def _align_passage(item: ColumnLike, passage: ColumnLike) -> Column:
    @F.arrow_udf("struct<score: long, start: long, stop: long>")
    def align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = [
            align(
                from_binaries(items[block], np.uint32),
                from_binaries(passages[block], np.uint32),
            )
            for block in blocks(passages, 2**18)
        ]
        return pa.StructArray.from_arrays(
            list(np.hstack(alignments)), ["score", "start", "stop"]
        )

    return align_batch.asNondeterministic()(item, passage)


def _with_score_thresholds(index: SeedIndex) -> DataFrame:
    """Return the targets with their `shortest` item and `demands`, the item count for each score threshold."""
    shortest = F.min(F.struct("item_terms", "item_id")).alias("shortest")
    per_threshold = index.members.groupBy("target", "needed").agg(
        F.count("*").alias("items"), shortest
    )
    threshold_counts = F.collect_list(F.struct("needed", "items")).alias("demands")
    per_target = per_threshold.groupBy("target").agg(
        threshold_counts, F.min("shortest").alias("shortest")
    )
    return materialize(index.targets.join(per_target, "target"))


def _find_matching_alignments(passages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return alignments of a `key` and `target` that meet any item's threshold; `n_items` counts those items."""
    item = slice_terms(F.col("first"), F.col("last"))
    alignments = with_struct_fields(
        look_up(passages, targets, ["target"]), _align_passage(item, "passage")
    )
    met_thresholds = F.filter(
        "demands", lambda threshold: threshold["needed"] <= F.col("score")
    )
    n_items = F.aggregate(
        met_thresholds,
        F.lit(0).cast("long"),
        lambda acc, threshold: acc + threshold["items"],
    ).alias("n_items")
    span_bounds = [
        (F.col("origin") + F.col(name)).alias(name) for name in ("start", "stop")
    ]
    return alignments.select(
        "key", "target", "shared", "shortest", n_items, "score", *span_bounds
    ).filter(F.col("n_items") > 0)


class _Matches(NamedTuple):
    """All benchmark matches. Matches within a quote are stored once, however many documents contain it.

    direct   output of `_find_matching_alignments`, by document `key`
    quoted   output of `_find_matching_alignments`, by `quote` id
    quotes   each matching `quote` and its `origin` in the document, by `key`
    members  see `SeedIndex`
    """

    direct: DataFrame
    quoted: DataFrame
    quotes: DataFrame
    members: DataFrame


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds
) -> _Matches:
    index = index_benchmark(
        benchmark,
        docs,
        thresholds.needed_score(F.col("item_terms")),
        thresholds.max_chance,
    )
    targets = _with_score_thresholds(index)
    shared_seeds = index.seeds.filter(F.col("holders") > 1)

    def match_texts(texts: DataFrame, seeds: DataFrame) -> DataFrame:
        return materialize(
            _find_matching_alignments(
                _passages(_locate_candidate_spans(texts, seeds), texts), targets
            )
        )

    if shared_seeds.isEmpty():
        direct_matches = match_texts(
            _find_candidate_docs(docs, index.seeds), index.seeds
        )
        quotes = direct_matches.limit(0).withColumn("quote", F.lit(b""))
        quote_matches = quotes.drop("key")
    else:
        parts = materialize(index.parts)
        unique_seeds = index.seeds.filter(F.col("holders") == 1)
        candidate_docs = _find_candidate_docs(
            docs, unique_seeds.select("ngram").union(parts.select("ngram"))
        )
        quotes = find_quotes(
            candidate_docs, parts, semi_join(targets, shared_seeds, ["target"])
        )
        distinct_quotes = materialize(
            quotes.selectExpr("quote AS key", "terms", "ngrams").dropDuplicates(["key"])
        )
        quote_matches = match_texts(distinct_quotes, shared_seeds).withColumnRenamed(
            "key", "quote"
        )
        direct_matches = match_texts(candidate_docs, unique_seeds)
        quotes = semi_join(quotes, quote_matches, ["quote"])
    return _Matches(
        direct_matches,
        quote_matches,
        quotes.selectExpr("key", "quote", "start AS origin"),
        index.members,
    )


def _group_evidence_by_document(matches: _Matches) -> DataFrame:
    """Collect the `direct` evidence and `quotes` for each matched `key`, and hash them into a `case` id."""
    evidence = union_by_name(
        [
            matches.direct.select("key", F.struct(*EVIDENCE_COLUMNS).alias("copy")),
            matches.quotes,
        ]
    )
    direct_matches, quotes = (
        F.sort_array(F.collect_set(name)) for name in ("copy", "quote")
    )
    doc_evidence = evidence.groupBy("key").agg(
        direct_matches.alias("direct"), quotes.alias("quotes")
    )
    digest = F.unhex(
        F.sha2(F.to_json(F.struct("direct.target", "direct.score", "quotes")), 256)
    )
    return materialize(doc_evidence.withColumn("case", digest))


def _count_additional_items(evidence: DataFrame, members: DataFrame) -> DataFrame:
    """For each `case`, count the distinct matched items not covered by its `widest` target, as `further`.

    That target's items are already counted, which avoids expanding a template shared by all items into a row per item.
    """
    target_items = members.select("target", "item", "needed")
    meets_threshold = F.col("needed") <= F.col("score")
    other_matches = look_up(
        evidence.filter(F.col("target") != F.col("widest.target")),
        target_items,
        ["target"],
    ).filter(meets_threshold)
    joined = look_up(
        other_matches.select("case", "item", "widest.*").distinct(),
        target_items,
        ["target", "item"],
        "left",
    )
    return joined.groupBy("case").agg(
        (F.count("*") - F.count_if(meets_threshold)).alias("further")
    )


def _compute_contamination_flags(matches: _Matches) -> DataFrame:
    """Compute the `flag_contamination` columns for each matched `key`. Identical evidence is evaluated only once."""
    similarity = F.col("score") / (MATCH * F.col("shortest.item_terms"))
    match_aggs = [
        F.min_by("shortest.item_id", F.struct(-similarity, "shortest.item_id")).alias(
            "item_id"
        ),
        F.max(similarity).alias("similarity"),
        F.bool_and("shared").alias("only_shared"),
    ]
    contaminated = F.lit(True).alias("contaminated")
    if (
        matches.direct.select("shared")
        .union(matches.quoted.select("shared"))
        .filter("shared")
        .isEmpty()
    ):
        # Without shared text, each target is a single item and targets do not overlap.
        return matches.direct.groupBy("key").agg(
            contaminated, F.count_distinct("target").alias("n_items"), *match_aggs
        )

    doc_evidence = _group_evidence_by_document(matches)
    distinct_cases = doc_evidence.drop("key").dropDuplicates(["case"])
    quote_matches = look_up(
        distinct_cases.select("case", F.explode("quotes").alias("quote")),
        matches.quoted,
        ["quote"],
    )
    evidence = materialize(
        distinct_cases.select("case", F.inline("direct")).union(
            quote_matches.select("case", *EVIDENCE_COLUMNS)
        )
    )
    per_case = evidence.groupBy("case").agg(
        F.max(F.struct("n_items", "target", "score")).alias("widest"), *match_aggs
    )
    additional_counts = _count_additional_items(
        evidence.join(per_case.select("case", "widest"), "case"), matches.members
    )
    n_items = (F.col("widest.n_items") + F.zeroifnull("further")).alias("n_items")
    doc_flags = look_up(
        doc_evidence.select("key", "case"),
        per_case.join(additional_counts, "case", "left"),
        ["case"],
    )
    return doc_flags.select(
        "key", contaminated, n_items, "item_id", "similarity", "only_shared"
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, the alignment `score`, `similarity` (1 for an exact copy of the whole item),
    the term offsets `start` (inclusive) and `stop` (exclusive) in the document, and `n_sharing`, the number of items
    that share the match. Ties go to the earliest match. Items with identical text use their smallest id, and
    duplicate documents are reported once. Shared text produces one row per item; use `flag_contamination` to get
    counts instead.
    """
    direct_matches, quote_matches, quotes, members = _find_matches(
        docs, benchmark, thresholds
    )
    doc_offsets = {name: F.col("origin") + F.col(name) for name in ("start", "stop")}
    matches = direct_matches.union(
        look_up(quotes, quote_matches, ["quote"])
        .withColumns(doc_offsets)
        .select(direct_matches.columns)
    )
    item_matches = look_up(matches, members, ["target"]).filter(
        F.col("score") >= F.col("needed")
    )
    similarity = F.col("score") / (MATCH * F.col("item_terms"))
    match_struct = F.struct(
        "score",
        similarity.alias("similarity"),
        "start",
        "stop",
        F.col("n_items").alias("n_sharing"),
    )
    best_match = F.max_by(
        match_struct, F.struct("score", -F.col("stop"), "start", "n_items")
    ).alias("best")
    return (
        item_matches.groupBy("key", "item", "item_id")
        .agg(best_match)
        .select("key.doc_id", "item_id", "best.*")
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add `contaminated`, `n_items`, the `item_id` and `similarity` of the best match, and `only_shared`.

    `n_items` counts the distinct items matched on unique or shared text, as listed by `find_benchmark_matches`.
    `only_shared` marks documents that match only text shared by several items, such as a reading passage or a long
    instruction. Use it together with `similarity` to identify template-only matches.

    Clean documents have a null `item_id` and a similarity of 0; ties go to the smaller item id. Null or empty texts
    and items with fewer than three terms never match. Every row is returned and evaluated on its own text, regardless
    of id. Added columns overwrite existing ones of the same name. If the benchmark is empty, all documents are clean.

    Each text is processed in a single task, which needs about 20 times the text's size in memory. Aligning n terms
    takes O(n^2) time (a few seconds for 10,000) and O(n) memory. A spurious hit on a long item costs no more than
    one on a 1,000-term item.
    """
    flags = _compute_contamination_flags(_find_matches(docs, benchmark, thresholds))
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "similarity": 0.0,
        "only_shared": False,
    }
    return join_on_document_key(docs, flags).withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the rest unchanged."""
    key_col = unique_column_name(docs, "_key")
    matches = _find_matches(docs, benchmark, thresholds)
    contaminated_keys = (
        matches.direct.select("key")
        .union(matches.quotes.select("key"))
        .toDF(key_col)
        .distinct()
    )
    return look_up(
        docs.withColumn(key_col, document_key()),
        materialize(contaminated_keys),
        [key_col],
        "left_anti",
    ).drop(key_col)
