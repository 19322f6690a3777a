"""Test alignment against reference Smith-Waterman, and that only contaminated documents are flagged."""

import random
import re
from itertools import product

import numpy as np
import pytest

from balancete.llm import decontamination, queries
from balancete.llm.alignment import GAP, MATCH, MISMATCH, align
from balancete.llm.arrays import lengths_to_bounds
from balancete.llm.bloom import BloomFilter
from balancete.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from balancete.llm.tables import read_corpus_table
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(40, seed=1000)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_term in item:
        row = [0]
        for i, term in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (MATCH if item_term == term else MISMATCH),
                    prev_row[i + 1] + GAP,
                    row[i] + GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def embed_in_random_text(words, seed):
    return (
        f"{generate_text(80, seed)} {' '.join(words)} {generate_text(80, seed + 500)}"
    )


def brute_force_matches(texts, items):
    """Align every full text with every item and return `(doc_id, item_id, score)` for each match."""

    def to_ragged(sequences):
        return np.array(
            [hash(word) for words in sequences for word in words]
        ), lengths_to_bounds(list(map(len, sequences)))

    scores = np.array(
        [align(to_ragged(items), to_ragged([text] * len(items)))[0] for text in texts]
    )
    thresholds = [MATCH * min(len(item), max(len(item) / 2, 7), 13) for item in items]
    return {
        (doc_id, item_id, scores[doc_id, item_id])
        for doc_id, item_id in np.argwhere(scores >= thresholds)
    }


@pytest.fixture
def aligned(monkeypatch):
    """Capture the passage DataFrames aligned during a test. Quote passages precede document passages."""
    captured, original = [], decontamination._passages
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    return captured


def test_alignment_matches_reference():
    rng = random.Random(0)
    items, passages = (
        [rng.choices(range(4), k=rng.randint(1, max_len)) for _ in range(300)]
        for max_len in (20, 50)
    )
    ragged = [
        (np.concatenate(side), lengths_to_bounds([len(terms) for terms in side]))
        for side in (items, passages)
    ]
    for item, passage, (score, start, stop) in zip(items, passages, align(*ragged).T):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:stop])
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    members_df = spark.createDataFrame(
        [(value,) for value in hashes[:5000].tolist()], "value long"
    )
    hits = BloomFilter(members_df, "value").prober()(hashes)
    assert list(hits[:5000]) == list(range(5000)) and len(hits) < 5010


def test_edited_copy_scores_match_full_document_alignment(spark):
    words = BENCHMARK_ITEM.split()
    copies = [
        words,
        ["other" if i % 4 == 3 else word for i, word in enumerate(words)],
        [word for i, word in enumerate(words) if i % 6],
        [f"{word} extra" if i % 5 == 0 else word for i, word in enumerate(words)],
        words[20:] + words[:20],
        words[10:23],
    ]
    clean = [words[10:18], random.Random(0).sample(words, len(words)), []]
    texts = [
        embed_in_random_text(snippet, seed)
        for seed, snippet in enumerate(copies + clean)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts),
        benchmark(spark, [(7, BENCHMARK_ITEM), (8, generate_text(30, seed=1001))]),
    )
    expected = [
        (doc_id, 7, reference_alignment_score(words, texts[doc_id].split()))
        for doc_id in range(len(copies))
    ]
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "score") == expected
    assert collect_sorted_rows(
        matches_df.filter("doc_id = 0"), "similarity", "start", "stop"
    ) == [(1.0, 80, 120)]


def test_handles_edge_case_documents_and_items(spark):
    uppercased = BENCHMARK_ITEM.upper().replace(" ", ",\n")
    cjk_text = "今天的天气非常好我们一起去公园散步"
    items = [
        (9, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, uppercased),
        (None, cjk_text),
        (1, None),
        (2, ""),
        (3, "two words"),
    ]
    contaminated = [(None, BENCHMARK_ITEM), (-1, uppercased), (-1, uppercased)]
    contaminated += [
        (-2, f"{generate_text(50_000, seed=3)} {BENCHMARK_ITEM}"),
        (-3, f"他说{cjk_text}吧"),
    ]
    clean = [
        *enumerate(generate_edge_case_texts(100)),
        (None, "no id"),
        (-1, "same id but clean"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, contaminated + clean), "item_id", "contaminated"
    )
    actual = flag_contamination(
        docs_df, with_conflicting_columns(benchmark(spark, items), "doc_id")
    ).collect()
    flagged = [
        (row.doc_id, row.n_items, row.item_id, row.similarity)
        for row in actual
        if row.contaminated
    ]
    assert sort_rows(flagged) == [
        (None, 2, 7, 1),
        (-3, 1, None, 1),
        (-2, 2, 7, 1),
        (-1, 2, 7, 1),
        (-1, 2, 7, 1),
    ]
    assert {
        (row.n_items, row.item_id, row.similarity)
        for row in actual
        if not row.contaminated
    } == {(0, None, 0)}
    assert_columns_preserved(actual)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark(spark, items)), "doc_id", "text"
    ) == sort_rows(clean)


def test_detects_frequent_item_and_flags_shared_template(spark, as_if_large):
    template = generate_text(15, seed=2000)
    items = [
        (0, BENCHMARK_ITEM),
        *(
            (item_id, f"{template} {generate_text(20, 2000 + item_id)}")
            for item_id in range(1, 30)
        ),
    ]
    texts = [BENCHMARK_ITEM] * 3000 + [
        embed_in_random_text(template.split(), seed=1),
        embed_in_random_text(items[5][1].split(), seed=2),
    ]
    flagged_df = flag_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(
        flagged_df, "doc_id", "item_id", "n_items", "only_shared", "similarity"
    ) == [
        *((doc_id, 0, 1, False, 1) for doc_id in range(3000)),
        (3000, 1, 29, True, 15 / 35),
        (3001, 5, 29, False, 1),
    ]


def test_shared_passage_is_aligned_once_and_scored_independently_of_item_count(
    spark, aligned
):
    passages = {
        n_items: generate_text(60, seed=-n_items) for n_items in (1, 2, 16, 17, 1000)
    }
    phrase = "which of the following statements is true"
    prefixes = [
        passage for n_items, passage in passages.items() for _ in range(n_items)
    ] + [phrase] * 400
    items = [
        (item_id, f"{prefix} {generate_text(70, 10_000 + item_id)}")
        for item_id, prefix in enumerate(prefixes)
    ]
    contaminated = [
        (-n_items, embed_in_random_text([passage], seed=5000 + n_items))
        for n_items, passage in passages.items()
    ]
    clean = [
        (doc_id, embed_in_random_text([phrase], seed=20_000 + doc_id))
        for doc_id in range(1000)
    ]

    flagged_df = flag_contamination(
        documents(spark, contaminated + clean), benchmark(spark, items)
    ).filter("contaminated")
    expected = [(-n_items, n_items, n_items > 1, 60 / 130) for n_items in passages]
    assert collect_sorted_rows(
        flagged_df, "doc_id", "n_items", "only_shared", "similarity"
    ) == sort_rows(expected)
    assert aligned[-1].filter("key.doc_id < 0").count() < 2 * len(contaminated)
    assert sum(df.count() for df in aligned) < len(clean)


def test_shared_fragment_is_not_aligned_with_every_combinatorial_item(
    spark, aligned, as_if_large
):
    def make_fragments(count, n_words, seed):
        return [generate_text(n_words, seed + i) for i in range(count)]

    clauses = [make_fragments(10, 7, seed) for seed in (7000, 7100, 7200)]
    instructions = make_fragments(3, 15, 7300)
    items = list(
        map(
            " ".join,
            [
                *product(*clauses),
                *product(
                    instructions,
                    make_fragments(3, 20, 7400),
                    make_fragments(3, 5, 7500),
                ),
            ],
        )
    )
    clean = [
        embed_in_random_text([clauses[i % 3][i % 10]], seed=20_000 + i)
        for i in range(1000)
    ]
    partial_copies = [
        embed_in_random_text(instructions[1:2], seed=30_000 + i) for i in range(200)
    ]
    full_copies = [
        (-item_id, embed_in_random_text([items[item_id]], seed=40_000 + item_id))
        for item_id in (345, 1020, 1020)
    ]
    flagged_df = flag_contamination(
        documents(spark, partial_copies + clean + full_copies),
        benchmark(spark, list(enumerate(items))),
    )
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "similarity"
    ) == sort_rows(
        [
            *((doc_id, -doc_id, 1) for doc_id, _ in full_copies),
            *((doc_id, 1009, 15 / 40) for doc_id in range(200)),
        ]
    )
    assert sum(df.count() for df in aligned) < 1000


def test_flags_for_combinatorial_items_match_brute_force(spark):
    def make_fragment(prefix, size):
        return [f"{prefix}w{i}" for i in range(size)]

    fragment_groups = [
        [make_fragment(f"{prefix}{i}", size) for i in range(3)]
        for prefix, size in (("a", 15), ("b", 20), ("c", 5))
    ]
    items = [
        *(sum(fragments, []) for fragments in product(*fragment_groups)),
        make_fragment("own", 30),
    ]
    # Bigrams and trigrams of terms this frequent are not used as alignment seeds.
    frequent_words = [word for word in fragment_groups[1][2] for _ in range(500)]
    unseeded_words = apply_word_edits(fragment_groups[1][2], "second replaced", None)
    snippets = [
        items[13],
        items[0][:15] + items[-1],
        items[0][:15] + unseeded_words,
        items[0][7:15] + unseeded_words,
        items[0][:9],
    ]
    texts = [
        tokenize_words(embed_in_random_text(words, seed))
        for seed, words in enumerate([*snippets, frequent_words])
    ]
    reference_matches = brute_force_matches(texts, items)
    expected = []
    for doc_id in sorted({doc_id for doc_id, *_ in reference_matches}):
        doc_matches = [
            (-score / (MATCH * len(items[item_id])), item_id)
            for doc, item_id, score in reference_matches
            if doc == doc_id
        ]
        expected.append(
            (doc_id, len(doc_matches), min(doc_matches)[1], -min(doc_matches)[0])
        )

    docs_df = documents(spark, list(map(" ".join, texts)))
    flagged_df = flag_contamination(
        docs_df, benchmark(spark, list(enumerate(map(" ".join, items))))
    ).filter("contaminated")
    assert (
        len(expected) == 4
        and collect_sorted_rows(
            flagged_df, "doc_id", "n_items", "item_id", "similarity"
        )
        == expected
    )


def test_text_shared_by_many_items_matches_each_item(spark, as_if_large):
    passage = generate_text(200, seed=3000).split()
    words = BENCHMARK_ITEM.split()
    questions = {
        item_id: passage + generate_text(20, 3001 + item_id).split()
        for item_id in range(17)
    }
    variants = {
        item_id: [*words[:20], str(item_id), *words[21:]] for item_id in range(100, 140)
    }
    cases = [
        (passage, questions),
        (passage[50:80], questions),
        ([*words[:20], "999", *words[21:]], variants),
    ]
    texts = [
        embed_in_random_text(snippet, seed) for seed, (snippet, _) in enumerate(cases)
    ]
    items = [
        (item_id, " ".join(item)) for item_id, item in (questions | variants).items()
    ]
    expected = [
        (doc_id, item_id, reference_alignment_score(item, texts[doc_id].split()))
        for doc_id, (_, group) in enumerate(cases)
        for item_id, item in group.items()
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "score") == expected


def test_score_combines_template_and_item_specific_words(spark):
    template = generate_text(15, seed=2000).split()
    item_words = BENCHMARK_ITEM.split()
    items = [
        (
            item_id,
            " ".join(
                [
                    *template,
                    generate_text(40, 2000 + item_id) if item_id else BENCHMARK_ITEM,
                ]
            ),
        )
        for item_id in range(30)
    ]
    unseeded_words = [
        "other" if i % 3 == 0 else word for i, word in enumerate(item_words)
    ]
    snippets = [
        template + unseeded_words,
        template + unseeded_words[:12],
        item_words[:13] + template,
        template,
    ]
    texts = [embed_in_random_text(words, seed) for seed, words in enumerate(snippets)]
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items)
    )
    expected = [
        (
            doc_id,
            0,
            reference_alignment_score(template + item_words, texts[doc_id].split()),
        )
        for doc_id in range(2)
    ]
    assert (
        collect_sorted_rows(
            matches_df.filter("n_sharing = 1"), "doc_id", "item_id", "score"
        )
        == expected
    )
    assert collect_sorted_rows(matches_df.filter("n_sharing = 30"), "score") == [
        (MATCH * len(template),)
    ] * (4 * 30 - 2)


def apply_word_edits(words, edit_type, rng):
    edits = {
        "third replaced": lambda i, word: ["other"] if i % 3 == 2 else [word],
        "third dropped": lambda i, word: [] if i % 3 == 0 else [word],
        "third added": lambda i, word: [word, "extra"] if i % 2 else [word],
        "second replaced": lambda i, word: ["other"] if i % 2 else [word],
        "at random": lambda i, word: (
            rng.choice([[], ["other"], [word, "extra"]])
            if rng.random() < 0.4
            else [word]
        ),
    }
    return [
        new_word
        for i, word in enumerate(words)
        for new_word in edits[edit_type](i, word)
    ]


def test_recall_against_brute_force(spark, larger_dir, sample_sql):
    benchmark_df = read_corpus_table(spark, larger_dir, "benchmark")
    items = [tokenize_words(text) for _, text in sorted(benchmark_df.collect())]
    rng = random.Random(0)
    corpus = [
        text for (text,) in sample_sql("SELECT text FROM documents ORDER BY doc_id")
    ]
    edit_types = [
        "third replaced",
        "third dropped",
        "third added",
        "second replaced",
        "at random",
    ]
    texts = [
        tokenize_words(rng.choice(corpus))[:10] + apply_word_edits(item, edit_type, rng)
        for edit_type in edit_types
        for item in items
    ]
    expected = brute_force_matches(texts, items)
    actual = find_benchmark_matches(
        documents(spark, [*map(" ".join, texts), *corpus]), benchmark_df
    )
    actual = set(
        collect_sorted_rows(
            actual.filter(f"doc_id < {len(texts)}"), "doc_id", "item_id", "score"
        )
    )
    assert actual <= expected
    for i, edit_type in enumerate(edit_types):
        recall = np.mean(
            [match in actual for match in expected if match[0] // len(items) == i]
        )
        assert recall >= 0.95, edit_type


def test_recall_for_items_without_unique_text(spark, sample_sql):
    base_items = [
        tokenize_words(text)
        for (text,) in sample_sql("SELECT text FROM benchmark ORDER BY 1")
    ]
    rng = random.Random(0)
    corpus = [
        text for (text,) in sample_sql("SELECT text FROM documents ORDER BY doc_id")
    ]
    fragment_specs = [(base_items[:2], 9), (base_items[2:8], 7), (base_items[8:14], 12)]
    items = [
        sum(fragments, [])
        for fragments in product(
            *([words[:size] for words in group] for group, size in fragment_specs)
        )
    ]
    edit_types = ["third replaced", "third dropped", "third added", "at random"]
    snippets = [
        *(
            apply_word_edits(item, edit_type, rng)
            for edit_type in edit_types
            for item in items
        ),
        *(item[:13] for item in items),
    ]
    texts = [tokenize_words(rng.choice(corpus))[:10] + words for words in snippets]
    expected = brute_force_matches(texts, items)

    docs_df = documents(spark, [*map(" ".join, texts), *corpus])
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    is_synthetic = f"doc_id < {len(texts)}"
    actual = set(
        collect_sorted_rows(
            find_benchmark_matches(docs_df, benchmark_df).filter(is_synthetic),
            "doc_id",
            "item_id",
            "score",
        )
    )
    retained_ids = {
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df)
        .filter(is_synthetic)
        .collect()
    }
    assert actual <= expected and retained_ids == set(range(len(texts))) - {
        doc_id for doc_id, *_ in actual
    }
    for i, edit_type in enumerate([*edit_types, "opening"]):
        recall = np.mean(
            [match in actual for match in expected if match[0] // len(items) == i]
        )
        assert recall >= 0.95, edit_type


def test_matches_very_long_item(spark):
    words = generate_text(5000, seed=4000).split()
    texts = [
        embed_in_random_text(snippet, seed)
        for seed, snippet in enumerate([words, words[4000:4020], words[700:704]])
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, [(0, " ".join(words))])
    )
    assert collect_sorted_rows(matches_df, "doc_id", "score", "start", "stop") == [
        (0, 10_000, 80, 5080),
        (1, 40, 80, 100),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM], [])]
)
def test_empty_inputs(spark, texts, items):
    flagged_df = flag_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(flagged_df, "contaminated") == [(False,)] * len(texts)


def test_sample_corpus(spark, sample_dir, sample_sql):
    def extract_ngrams(text, n):
        words = tokenize_words(text)
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, n)
                for (text,) in sample_sql("SELECT text FROM benchmark")
            )
        )
        return {
            doc_id
            for doc_id, text in sample_sql("SELECT doc_id, text FROM documents")
            if benchmark_ngrams & extract_ngrams(text, n)
        }

    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert flagged_ids and find_overlapping_doc_ids(
        13
    ) <= flagged_ids <= find_overlapping_doc_ids(6)
