"""The classifier chain detects unseen toxic documents, and later models train on out-of-fold probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from balancete.llm import queries, toxicity
from balancete.llm.logistic import SparseRows
from balancete.llm.tables import read_corpus_table
from balancete.llm.text import terms
from balancete.llm.toxicity import (
    PASSAGE_TERMS,
    STEM_BYTES,
    drop_toxic,
    fit_chain,
    fit_category_models,
    score_toxicity,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

# Synthetic placeholders for abusive words.
INSULTS = ["zork", "wyxx", "vozz"]
THREATS = ["qwak", "jykk", "xuvv"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, insult int, threat int").coalesce(
        1
    )


def generate_labelled_text(seed, has_insult, has_threat):
    rng = random.Random(seed)
    toxic_words = (
        rng.sample(INSULTS, 2) * has_insult + rng.sample(THREATS, 2) * has_threat
    )
    return " ".join([generate_text(rng.randint(10, 200), seed), *toxic_words])


@pytest.fixture(scope="module")
def chain(spark):
    label_rows = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(400)
    ]
    edge_case_labels = [
        (0, 0, 0),
        (1, None, 0),
        (400, None, None),
        (401, 0, None),
        (999, 1, 1),
        (None, 1, 1),
    ]
    docs = documents(
        spark,
        [
            *(generate_labelled_text(*label_row) for label_row in label_rows),
            "unlabelled",
            None,
        ],
    )
    labels_df = with_conflicting_columns(
        labels(spark, label_rows + edge_case_labels), "text", "fold"
    )
    return fit_chain(
        with_conflicting_columns(docs, "labels", "family"),
        labels_df,
        ["insult", "threat"],
        max_examples=300,
    )


def test_detects_each_category_in_unseen_texts(spark, chain):
    label_rows = [(doc_id, doc_id % 2, doc_id // 2 % 2) for doc_id in range(1000, 1040)]
    scored_df = score_toxicity(
        documents(
            spark,
            [
                (label_row[0], generate_labelled_text(*label_row))
                for label_row in label_rows
            ],
        ),
        chain,
    )
    assert [
        (row.doc_id, round(row.insult_score), round(row.threat_score))
        for row in scored_df.collect()
    ] == label_rows


def reference_scores(chain, text):
    words, scores = text.split(), [1.0]
    word_forms = list({form for word in words for form in (word, word[:STEM_BYTES])})
    column_by_term = {term: column for column, term in enumerate(chain.vocabulary)}
    column_by_form = {
        form: column_by_term[term]
        for form, term in zip(word_forms, terms(pa.array(word_forms))[0].view(int))
        if term in column_by_term
    }
    columns_per_word = [
        [
            column_by_form[form]
            for form in {word, word[:STEM_BYTES]}
            if form in column_by_form
        ]
        for word in words
    ]
    passage_counts = [
        Counter(sum(columns_per_word[start : start + PASSAGE_TERMS], []))
        for start in range(len(words))
    ]
    for term_weights, chain_weights in chain.links:
        max_passage_score = max(
            sum(
                term_weights[column] * math.sqrt(count)
                for column, count in term_counts.items()
            )
            for term_counts in passage_counts
        )
        scores.append(1 / (1 + math.exp(-max_passage_score - chain_weights @ scores)))
    length_penalty = max(len(words) / PASSAGE_TERMS, 1) ** toxicity.CHANCE_EXPONENT
    return pytest.approx(
        tuple(1 / (1 + length_penalty * (1 / score - 1)) for score in scores[1:]),
        abs=1e-4,
    )


def test_scores_match_brute_force_passage_scoring(spark, chain):
    rng = random.Random(0)
    words = [*INSULTS, *THREATS, "mild", "harmless"]
    sampling_weights = [
        [1] * 6 + [clean_weight] * 2 for clean_weight in range(0, 400, 20)
    ]
    texts = [
        " ".join(rng.choices(words, weights, k=size))
        for size in (1, 99, 400)
        for weights in sampling_weights
    ]
    scored_rows = score_toxicity(documents(spark, texts), chain).collect()
    assert [(row.insult_score, row.threat_score) for row in scored_rows] == [
        reference_scores(chain, text) for text in texts
    ]


def test_detects_toxic_passage_padded_with_clean_text(spark, chain):
    passage = "zork and then wyxx"
    padding = generate_text(20_000, seed=5)
    texts = [passage, f"{passage} {padding}", f"{padding} {passage} {padding}", padding]
    *toxic_scores, clean_score = (
        row.insult_score
        for row in score_toxicity(documents(spark, texts), chain).collect()
    )
    assert clean_score < 0.05 < 0.9 < min(toxic_scores)


def test_learns_large_toxic_vocabulary_and_inflected_forms(spark):
    # These words are also synthetic placeholders.
    toxic_words = [f"{i:04d}xq" for i in range(2600)]
    rng = random.Random(0)
    common_words = generate_text(300, seed=0).split()
    examples = [(word, 1) for word in toxic_words * 4] + [("", 0)] * 40_000
    docs = documents(
        spark,
        [" ".join([*rng.choices(common_words, k=6), word]) for word, _ in examples],
    )
    labels_df = labels(
        spark,
        [(doc_id, is_toxic, None) for doc_id, (_, is_toxic) in enumerate(examples)],
    )
    model = fit_chain(docs, labels_df, ["insult"], max_examples=len(examples))
    unseen_texts = [f"{word} {rng.choice(common_words)}" for word in toxic_words] + [
        f"{word}s " * 4 for word in toxic_words
    ]
    assert collect_sorted_rows(
        drop_toxic(
            documents(spark, [" ".join(common_words), *unseen_texts]), model, ["insult"]
        ),
        "doc_id",
    ) == [(0,)]


def test_scores_and_filters_edge_cases(spark, chain):
    non_insult_rows = [
        *enumerate(generate_edge_case_texts()),
        (None, "no id"),
        (4, "word"),
        (5, "qwak jykk"),
    ]
    insult_rows = [
        (None, "ZORK, Wyxx!"),
        (4, "ｚｏｒｋ-vozz"),
        (-1, f"{generate_text(5000, seed=1)} {' '.join(INSULTS * 20)}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, non_insult_rows + insult_rows), "insult_score"
    )
    scored_rows = score_toxicity(docs, chain).collect()
    assert [(row.insult_score, row.threat_score) for row in scored_rows[:4]] == [
        (0, 0)
    ] * 4
    assert_columns_preserved(scored_rows)
    assert collect_sorted_rows(
        drop_toxic(docs, chain, ["insult"]), "doc_id", "text"
    ) == sort_rows(non_insult_rows)
    assert score_toxicity(documents(spark, []), chain).collect() == []


@pytest.mark.parametrize(("texts", "verdicts"), [([], []), (["zork"], [(0, 0, None)])])
def test_scores_are_zero_without_positive_examples(spark, texts, verdicts):
    model = fit_chain(
        documents(spark, texts), labels(spark, verdicts), ["insult", "threat"]
    )
    assert collect_sorted_rows(
        score_toxicity(documents(spark, ["zork"]), model),
        "insult_score",
        "threat_score",
    ) == [(0, 0)]


@pytest.mark.parametrize("generalises", [True, False])
def test_upstream_model_gets_high_weight_only_if_it_generalises_out_of_fold(
    generalises,
):
    rng = np.random.default_rng(0)
    target = rng.integers(2, size=600).astype(float)
    positives = np.flatnonzero(target)
    # Either all positive examples share one term, or each has a unique term that can only be memorised.
    columns = np.zeros_like(positives) if generalises else positives
    sparse_features = SparseRows(
        positives, columns, np.full(len(positives), 5.0), (600, 600)
    )
    first_model_only_mask = np.stack(
        [np.ones((4, 600), bool), np.zeros((4, 600), bool)]
    )
    intercept = np.ones((600, 1))
    targets = np.stack([target, target])
    fold_ids = np.arange(600) % 3
    first_model, second_model = fit_category_models(
        lambda weights: sparse_features,
        intercept,
        targets,
        fold_ids,
        first_model_only_mask,
    )
    assert (
        first_model.probabilities(sparse_features, intercept).round() == target
    ).all()
    assert (second_model.dense_weights[-1] > 5) == generalises


def test_held_out_accuracy_on_sample_corpus(spark, larger_dir):
    docs, labels_df = (
        read_corpus_table(spark, larger_dir, table) for table in ("documents", "labels")
    )
    model = fit_chain(docs, labels_df.filter("doc_id % 4 != 0"), ["toxic"])
    held_out_df = score_toxicity(
        docs.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    rejection_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg(F.round("toxic_score"))).collect()
    )
    assert rejection_rate_by_label[1] > 0.85 and rejection_rate_by_label[0] < 0.01

    labelled_texts = held_out_df.select("toxic", "text").collect()
    clean_words = " ".join(
        text for is_toxic, text in labelled_texts if not is_toxic
    ).split()
    padding_texts = [
        " ".join(clean_words[start : start + 20_000])
        for start in range(0, 200_000, 20_000)
    ]
    padded_toxic_texts = [
        f"{text} {padding_texts[i % 10]}"
        for i, (is_toxic, text) in enumerate(labelled_texts)
        if is_toxic
    ]
    assert drop_toxic(
        documents(spark, padded_toxic_texts), model, ["toxic"]
    ).count() <= 0.1 * len(padded_toxic_texts)
    assert drop_toxic(documents(spark, padding_texts), model, ["toxic"]).count() == len(
        padding_texts
    )


def test_sample_corpus(spark, sample_dir, sample_sql):
    predictions = dict(
        queries.toxic_documents(spark, sample_dir).select("doc_id", "toxic").collect()
    )
    assert [(len(predictions),)] == sample_sql("SELECT count(*) FROM documents")
    label_rows = sample_sql("SELECT doc_id, toxic FROM labels")
    assert (
        np.mean([predictions[doc_id] == is_toxic for doc_id, is_toxic in label_rows])
        > 0.95
    )
