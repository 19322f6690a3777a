"""Test language identification on held-out texts and decoding of error-correcting output codes."""

import math
import random
import string
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from balancete.llm import language, queries
from balancete.llm.language import (
    build_codewords,
    fit_language_model,
    identify_languages,
    compute_loss_weighted_distances,
)
from balancete.sources.tables import SourceError
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages, each with words generated from its own alphabet.
ALPHABETS = dict(
    zip(
        "abcdefgh",
        ["abcde", "cdefg", "efghi", "ghijk", "klmno", "абвгд", "αβγδε", "日本語文字"],
    )
)


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(30, seed, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(60)
    ]
    noisy_rows = [(None, "no language"), ("z", None), ("z", "123"), *[rows[0]] * 500]
    return fit_language_model(
        with_conflicting_columns(labelled(spark, rows + noisy_rows), "language"),
        max_per_language=40,
    )


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 16, 100])
def test_codewords_differ_in_over_half_their_positions(count):
    codewords = build_codewords(count)
    assert len(codewords) == count and all(
        len(set(column)) == 2 for column in codewords.T
    )
    assert all((a != b).mean() > 0.5 for a, b in combinations(codewords, 2))


@pytest.mark.parametrize("count", [129, 1000, 4000])
def test_codewords_for_many_languages_are_short_and_well_separated(count):
    codewords = build_codewords(count)
    similarity = codewords @ codewords.T / codewords.shape[1] - np.eye(count)
    assert (
        codewords.shape[1] == 20 * math.ceil(math.log2(count))
        and (1 - similarity.max()) / 2 > 1 / 3
    )


def test_scales_to_1000_languages(spark):
    alphabets = {
        f"{i:03d}": random.Random(i).sample(string.ascii_lowercase, 7)
        for i in range(1000)
    }
    rows = [
        (lang, generate_text(60, 5 * int(lang) + i, letters))
        for i in range(5)
        for lang, letters in alphabets.items()
    ]
    model = fit_language_model(labelled(spark, rows[1000:]), max_examples=3000)
    predictions = identify_languages(labelled(spark, rows[:1000]), model).collect()
    assert model.languages == tuple(alphabets)
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert np.mean([row.ambiguous for row in predictions]) < 0.5


def test_predictions_are_robust_to_spurious_labels(spark):
    train_rows = [
        (lang, generate_text(30, seed, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(80)
    ]
    mislabelled_rows = [
        (f"typo {seed}", generate_text(30, seed, ALPHABETS["abcdefgh"[seed % 8]]))
        for seed in range(100, 360)
    ]
    test_rows = [
        (lang, generate_text(size, 900 + size, letters))
        for lang, letters in ALPHABETS.items()
        for size in (4, 50)
    ]
    predictions = identify_languages(
        labelled(spark, test_rows),
        fit_language_model(labelled(spark, train_rows + mislabelled_rows)),
    ).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]


def reference_prediction(model, text):
    normalized = bytes(
        byte if byte > 0x7F or chr(byte).isalpha() else 32
        for byte in f" {text.lower()}   ".encode()
    )
    counts = Counter(
        (int.from_bytes(bytes(4 - n) + normalized[i : i + n], "little") + n)
        * int(language.HASH_MULTIPLIER)
        % 2**32
        >> (32 - language.FEATURE_BITS)
        for i in range(len(normalized) - 3)
        for n in language.BYTE_NGRAM_SIZES
        if normalized[i : i + 2] != b"  "
    )
    margins = sum(
        math.sqrt(count / counts.total()) * model.weights[feature]
        for feature, count in counts.items()
    )
    scores = {
        lang: math.exp(
            -model.sharpness
            * np.average(np.log1p(np.exp(-codeword * margins)), weights=reliability)
        )
        for lang, codeword, reliability in zip(
            model.languages, build_codewords(len(model.languages)), model.reliability
        )
    }
    return max(scores, key=scores.get), pytest.approx(
        max(scores.values()) / sum(scores.values()), abs=1e-4
    )


def test_predictions_match_reference(spark, model):
    rng = random.Random(0)
    texts = [
        generate_text(
            seed, seed, "".join(rng.sample(list(ALPHABETS.values()), 2)) + "K,1"
        )
        for seed in range(3, 60)
    ]
    predictions = identify_languages(documents(spark, texts), model).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [
        reference_prediction(model, text) for text in texts
    ]


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = replace(
        model,
        weights=0 * model.weights[:, :1],
        languages=("a", "b"),
        reliability=np.ones((2, 1)),
    )
    predictions_df = identify_languages(documents(spark, ["text"]), zero_weight_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "ambiguous") == [
        ("a", pytest.approx(0.5), True)
    ]


def test_missing_lang_column_raises_source_error(spark, tmp_path):
    documents(spark, ["text"]).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SourceError, match="lacks the column.* lang"):
        queries.document_languages(spark, str(tmp_path))


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_classifiers():
    codewords = build_codewords(4)
    reliability = np.ones((4, 7))
    single_error_margins = 3 * codewords[2] * (1 - 2 * np.eye(7))
    assert set(
        compute_loss_weighted_distances(
            single_error_margins, codewords, reliability
        ).argmin(axis=1)
    ) == {2}

    flipped_bits = np.flatnonzero(codewords[2] != codewords[0])[:3]
    margins = (
        3 * np.where(np.isin(range(7), flipped_bits), codewords[0], codewords[2])[None]
    )
    assert (
        compute_loss_weighted_distances(margins, codewords, reliability).argmin() == 0
    )
    reliability[2, flipped_bits] = 0.01
    assert (
        compute_loss_weighted_distances(margins, codewords, reliability).argmin() == 2
    )


def test_classifies_short_and_long_unseen_texts(spark, model):
    rows = [
        (lang, generate_text(size, 900 + size, letters))
        for lang, letters in ALPHABETS.items()
        for size in (4, 50, 9000)
    ]
    assert model.languages == tuple(ALPHABETS)
    for row in identify_languages(labelled(spark, rows), model).collect():
        assert (row.lang_pred, row.ambiguous) == (row.lang, False)


def test_scores_full_text_and_flags_even_language_mix_as_ambiguous(spark, model):
    cyrillic, greek = (generate_text(3000, 1, ALPHABETS[lang]) for lang in "fg")
    docs_df = documents(spark, [cyrillic[:3000] + greek, cyrillic + greek])
    mostly_greek, mixed = identify_languages(docs_df, model).collect()
    assert (mostly_greek.lang_pred, mostly_greek.ambiguous, mixed.ambiguous) == (
        "g",
        False,
        True,
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(generate_edge_case_texts()), (None, "12 34!"), (4, "word")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in ALPHABETS
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_columns_preserved(predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([("pt", "olá")], ("pt", 1.0, False))],
)
def test_fewer_than_two_languages(spark, rows, expected):
    predictions_df = identify_languages(
        documents(spark, ["text"]), fit_language_model(labelled(spark, rows))
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "ambiguous") == [
        expected
    ]


def test_fits_with_one_example_per_language(spark):
    rows = [(lang, generate_text(30, 1, ALPHABETS[lang])) for lang in "fg"]
    predictions_df = identify_languages(
        labelled(spark, rows), fit_language_model(labelled(spark, rows))
    )
    assert collect_sorted_rows(predictions_df, "lang", "lang_pred") == [
        ("f", "f"),
        ("g", "g"),
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_sql):
    labels = dict(sample_sql("SELECT doc_id, lang FROM documents"))
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
