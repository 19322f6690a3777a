"""Multi-label toxicity classification with a chain of linear models, each using earlier predictions as features.

Each model scores a text by its most toxic passage, in both training and inference, so surrounding clean text does not
dilute the signal. Later models are trained on out-of-fold probabilities: each example's come from models that excluded
its fold from both feature selection and fitting. This prevents leakage, so the probabilities are weighted by how well
they generalize to unseen text.

Spark draws a bounded sample of the labelled documents, removes near-duplicates, selects all terms positively associated
with a category, and finds each example's most toxic passage. The models are fitted on those passages' term counts.
Scoring is a single pass over the full texts, with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete import storage
from balancete.functions.columns import ColumnLike, lot, explode_records
from balancete.llm.arrays import (
    from_binaries,
    bounds_to_segment_ids,
    to_binaries,
    to_lists,
)
from balancete.llm.frames import map_blocks, to_valid_utf8, with_struct_fields
from balancete.llm.logistic import LinearModel, SparseRows, fit_logistic
from balancete.llm.passages import TermOccurrences
from balancete.llm.text import BLOCK_BYTES, ngrams, terms

# Assumes that keeping a toxic document costs three times as much as dropping a clean one.
THRESHOLD = 0.25
# Minimum number of positive examples and minimum G statistic (p = 0.001) for a term to be selected for a category.
MIN_EXAMPLES, MIN_EVIDENCE = 2, 10.83
# Texts with the same MinHash over shingles of this many terms are treated as near-duplicates.
NEAR_DUPLICATE_SHINGLE_SIZE = 5
PASSAGE_TERMS = 100
# Longer terms also emit a prefix of this many bytes as a stem, so other forms of the word match too.
STEM_BYTES = 6
# Each passage can produce a false positive, so a text's odds are divided by its passage count raised to this power.
CHANCE_EXPONENT = 0.15
# Passages are first selected by the terms' G statistics, then reselected using the fitted weights.
PASSAGE_SELECTION_ROUNDS = 2
# Terms and stems take twice the memory of terms alone.
TEXT_BLOCK_BYTES = BLOCK_BYTES // 2

OCCURRENCE_DTYPE = np.dtype([("place", np.int32), ("column", np.int32)])
SPARSE_ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])

PassageSelector = Callable[[np.ndarray], SparseRows]


def _hash_terms_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all terms and of longer terms' stems, their positions in the text, and per-text offsets."""
    (term_hashes, bounds), (stem_hashes, _) = terms(texts), terms(texts, STEM_BYTES)
    indices = np.flatnonzero(
        np.column_stack([np.ones(len(term_hashes), bool), stem_hashes != term_hashes])
    )
    hashes = np.column_stack([term_hashes, stem_hashes]).take(indices)
    positions = np.arange(len(term_hashes)) - bounds[bounds_to_segment_ids(bounds)]
    return (
        hashes.view(np.int64),
        positions[indices // 2],
        indices.searchsorted(2 * bounds),
    )


def _find_term_occurrences(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary matches as OCCURRENCE_DTYPE records, their per-text offsets, and each text's term count."""
    hashes, positions, bounds = _hash_terms_and_stems(texts)
    columns = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(columns >= 0)
    occurrences = np.rec.fromarrays(
        [positions[matched], columns[matched]], OCCURRENCE_DTYPE
    )
    return (
        occurrences,
        matched.searchsorted(bounds),
        np.append(0, positions + 1)[bounds[1:]] * (np.diff(bounds) > 0),
    )


def _passages(occurrences: np.ndarray, bounds: np.ndarray) -> PassageSelector:
    return TermOccurrences(
        occurrences["place"], occurrences["column"], bounds, PASSAGE_TERMS
    ).worst_passages


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, over a shared vocabulary of hashed terms."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[LinearModel | None, ...]

    def probabilities(self, text: ColumnLike = "text") -> Column:
        """Return a struct column with a `<category>_score` probability for each category."""
        fields = ", ".join(
            f"`{category}_score`: double" for category in self.categories
        )
        return map_blocks(
            to_valid_utf8(text),
            lambda: self._score,
            f"struct<{fields}>",
            block_size=TEXT_BLOCK_BYTES,
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        occurrences, bounds, lengths = _find_term_occurrences(texts, self.vocabulary)
        select_passages = _passages(occurrences, bounds)
        dense = np.ones((len(texts), 1))
        for model in self.links:
            scores = (
                model.probabilities(select_passages(model.sparse_weights), dense)
                if model
                else np.zeros(len(texts))
            )
            dense = np.column_stack([dense, scores])
        raw_scores = dense[:, 1:].T * (lengths > 0)
        length_penalty = np.maximum(lengths / PASSAGE_TERMS, 1) ** CHANCE_EXPONENT
        names = [f"{category}_score" for category in self.categories]
        return pa.StructArray.from_arrays(
            list(raw_scores / (raw_scores + (1 - raw_scores) * length_penalty)), names
        )


def _fit_category_model(
    select_passages: PassageSelector,
    dense: np.ndarray,
    labels: np.ndarray,
    term_scores: np.ndarray,
) -> tuple[LinearModel | None, np.ndarray]:
    """Fit a model on the non-NaN labels and return it with its predicted probabilities for all examples."""
    if not (labels == 1).any():
        return None, np.zeros(len(labels))
    weights = term_scores
    for _ in range(PASSAGE_SELECTION_ROUNDS):
        passages = select_passages(weights).only(term_scores > 0)
        model = fit_logistic(passages, dense, labels)
        weights = model.sparse_weights
    return model, model.probabilities(passages, dense)


def fit_category_models(
    select_passages: PassageSelector,
    dense: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    term_scores: np.ndarray,
) -> tuple[LinearModel | None, ...]:
    """Fit one model per row of `targets`, returning None for categories with no positive examples.

    `select_passages` returns the examples' features for the given weights. `term_scores[category, fold]` is positive
    for the terms selected with that fold held out. The last fold holds out nothing and produces the final model.
    """
    models = []
    for category, labels in enumerate(targets):
        out_of_fold = np.zeros(len(labels))
        folds = range(term_scores.shape[1])
        for fold in folds if category < len(targets) - 1 else folds[-1:]:
            train_labels = np.where(fold_ids == fold, np.nan, labels)
            model, probabilities = _fit_category_model(
                select_passages, dense, train_labels, term_scores[category, fold]
            )
            out_of_fold = np.where(fold_ids == fold, probabilities, out_of_fold)
        models.append(model)
        dense = np.column_stack([dense, out_of_fold])
    return tuple(models)


def _near_duplicate_keys(texts: pa.Array) -> pa.Array:
    """Return a MinHash key that near-duplicates likely share. Texts shorter than a shingle sum their term hashes."""
    hashes, bounds = terms(texts)
    shingles, starts = ngrams(hashes, bounds, NEAR_DUPLICATE_SHINGLE_SIZE)
    text_ids, (min_hashes, hash_sums) = bounds_to_segment_ids(bounds), np.full(
        (2, len(texts)), np.iinfo(np.uint64).max
    )
    np.minimum.at(min_hashes, text_ids[starts], shingles)
    np.add.at(hash_sums, text_ids, hashes)
    return pa.array(
        np.where(
            np.diff(bounds) < NEAR_DUPLICATE_SHINGLE_SIZE, hash_sums, min_hashes
        ).view(np.int64)
    )


def _deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.xxhash64("text"))
    )
    return (
        rows.withColumn("number", row_number)
        .filter(F.col("number") == 1)
        .drop("number")
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    limit: int,
) -> DataFrame:
    """Sample at most `limit` labelled texts, removing near-duplicates with the same labels to avoid overfitting."""
    binary_labels = F.array(
        *(
            F.max((F.col(category).cast("double") >= 0.5).cast("int"))
            for category in categories
        )
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(binary_labels.alias("labels"))
        .filter(F.isnotnull(F.array_max("labels")))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labelled = storage.materialize(labelled)
    sampled = (
        labelled.filter(lot("doc_id") * labelled.count() < limit)
        .orderBy(lot("doc_id"))
        .limit(limit)
    )
    fold = F.pmod(F.xxhash64("family"), F.lit(folds))
    return storage.materialize(
        docs.select("doc_id", to_valid_utf8().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .transform(_deduplicate_by_key, "doc_id")
        .withColumn(
            "family", map_blocks(F.col("text"), lambda: _near_duplicate_keys, "long")
        )
        .transform(_deduplicate_by_key, "family", "labels")
        .select(
            F.xxhash64("family", "doc_id").alias("example"),
            "labels",
            "text",
            fold.alias("fold"),
        )
    )


def _g_statistic(
    joint_count: Column, term_count: Column, positive_count: Column, total: Column
) -> Column:
    """Compute the G statistic for the 2 x 2 contingency table of term presence and positive label."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    cell_sum = sum_xlogx(
        joint_count,
        term_count - joint_count,
        positive_count - joint_count,
        total - term_count - positive_count + joint_count,
        total,
    )
    return 2 * (
        cell_sum
        - sum_xlogx(
            term_count, total - term_count, positive_count, total - positive_count
        )
    )


def _term_hash_lists(texts: pa.Array) -> pa.Array:
    hashes, _, bounds = _hash_terms_and_stems(texts)
    return to_lists(hashes, bounds)


def _select_terms(examples: DataFrame, num_categories: int, folds: int) -> pa.Table:
    """Return each positively associated `term` and its G statistic (`evidence`), per `category` and held-out `fold`."""
    model_keys = [
        (category, fold)
        for category in range(num_categories)
        for fold in range(folds + 1)
    ]
    train_labels = [
        F.when(F.col("fold") != fold, F.col("labels")[category])
        for category, fold in model_keys
    ]
    count_exprs = [
        F.array(*map(F.count, train_labels)).alias("examples"),
        F.array(*(F.count_if(label == 1) for label in train_labels)).alias("positives"),
    ]
    totals = examples.agg(*count_exprs).first()
    model_counts = [
        (
            *key,
            F.col("positives")[i],
            F.col("examples")[i],
            totals.positives[i],
            totals.examples[i],
        )
        for i, key in enumerate(model_keys)
    ]
    count_columns = ["both", "holding", "positive", "total"]
    joint_count, term_count, positive_count, total = map(F.col, count_columns)
    term_hashes = map_blocks(
        F.col("text"),
        lambda: _term_hash_lists,
        "array<long>",
        block_size=TEXT_BLOCK_BYTES,
    )
    return (
        examples.select(
            "labels", "fold", F.explode(F.array_distinct(term_hashes)).alias("term")
        )
        .groupBy("term")
        .agg(*count_exprs)
        .filter(F.array_max("positives") >= MIN_EXAMPLES)
        .select(
            "term", explode_records(["category", "fold", *count_columns], model_counts)
        )
        .withColumn(
            "evidence", _g_statistic(joint_count, term_count, positive_count, total)
        )
        .filter(
            (joint_count >= MIN_EXAMPLES)
            & (joint_count * total > term_count * positive_count)
            & (F.col("evidence") >= MIN_EVIDENCE)
        )
        .select("category", "fold", "term", "evidence")
        .toArrow()
    )


def _worst_passage_features(occurrences: DataFrame, weights: np.ndarray) -> SparseRows:
    """Collect the features of each example's most toxic passage, sorted by `example` and bounded by passage length."""

    def extract_features(packed: pa.Array) -> pa.Array:
        passages = _passages(*from_binaries(packed, OCCURRENCE_DTYPE))(weights)
        records = np.rec.fromarrays(
            [passages.columns, passages.values], SPARSE_ENTRY_DTYPE
        )
        return to_binaries(
            records, passages.rows.searchsorted(np.arange(len(packed) + 1))
        )

    features = occurrences.select(
        "example",
        map_blocks(F.col("found"), lambda: extract_features, "binary").alias("cells"),
    )
    entries, bounds = from_binaries(
        features.toArrow().sort_by("example")["cells"].combine_chunks(),
        SPARSE_ENTRY_DTYPE,
    )
    columns = entries["column"].astype(np.int64)
    values = entries["value"].astype(np.float64)
    return SparseRows(
        bounds_to_segment_ids(bounds), columns, values, (len(bounds) - 1, len(weights))
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 3,
    max_examples: int = 30_000,
) -> ClassifierChain:
    """Fit a classifier chain over `categories`, in order. `labels` has `doc_id` and a 0/1 column per category.

    At most `max_examples` labelled documents are sampled by hash, and all significant terms in the sample are used.
    A null label excludes the document from that category only, and conflicting labels resolve to positive. Labels
    with no matching document are ignored, and documents are deduplicated by id. Other columns are ignored. A
    category with no positive examples, including when the inputs are empty, always gets probability 0.
    """
    with storage.scratch_scope():
        examples = _sample_training_examples(
            docs, labels, categories, folds, max_examples
        )
        selected = _select_terms(examples, len(categories), folds)
        vocabulary, term_indices = np.unique(
            selected["term"].to_numpy(), return_inverse=True
        )
        term_scores = np.zeros((len(categories), folds + 1, len(vocabulary)))
        term_scores[
            selected["category"].to_numpy(), selected["fold"].to_numpy(), term_indices
        ] = selected["evidence"]

        def pack_occurrences(texts: pa.Array) -> pa.Array:
            return to_binaries(*_find_term_occurrences(texts, vocabulary)[:2])

        occurrences = map_blocks(
            F.col("text"),
            lambda: pack_occurrences,
            "binary",
            block_size=TEXT_BLOCK_BYTES,
        ).alias("found")
        select_passages = partial(
            _worst_passage_features,
            storage.materialize(examples.select("example", occurrences)),
        )
        sample = examples.drop("text").toArrow().sort_by("example")
        targets = (
            pc.list_flatten(sample["labels"])
            .cast(pa.float64())
            .to_numpy()
            .reshape(-1, len(categories))
            .T
        )
        models = fit_category_models(
            select_passages,
            np.ones((len(sample), 1)),
            targets,
            sample["fold"].to_numpy(),
            term_scores,
        )
    return ClassifierChain(tuple(categories), vocabulary, models)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `<category>_score` probability column for each category, replacing existing columns of the same name.

    A text is scored by its most toxic sliding window of PASSAGE_TERMS terms. The length penalty is small: 20,000 more
    terms roughly halve the odds. Each text is processed by one task, which needs about 40 times its size in memory.
    Texts with no letters or digits, including null and empty ones, score 0. Scores depend only on the text, so
    duplicate rows and null ids have no effect. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, chain.probabilities())


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    blocked_categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows, unchanged, whose `score_toxicity` is below the threshold for all `blocked_categories`.

    A single toxic passage is enough to drop a document, regardless of its length.
    """
    scores = chain.probabilities()
    return docs.filter(
        F.array_max(
            F.array(*(scores[f"{category}_score"] for category in blocked_categories))
        )
        < threshold
    )
