"""Test item-to-product matching accuracy against manually labelled name pairs."""

from balancete.models.products import (
    get_labelled_pairs,
    match_accuracy,
    match_items_to_products,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


def test_pairs_are_deduplicated_and_labelled_by_majority_vote(spark):
    product_by_item = {
        "leite": "leite",
        "LEITE": "leite",
        "leite 1l": "leite",
        "lete": "lete",
        "sal": "sal",
    }
    matches_df = spark.createDataFrame(
        product_by_item.items(), "item string, product string"
    )
    labels = [
        *[
            ("leite", "LEITE", True),
            (" LEITE", "leite\t", True),
            ("leite", "LEITE", False),
            ("leite", "LEITE", None),
        ],
        *[
            ("leite", "leite 1l", False),
            ("leite", "lete", True),
            ("LEITE", "lete", True),
            ("leite", "sal", False),
        ],
        *[("sal", "lete", True), ("lete", "sal", False), ("sal", "LEITE", None)],
        *[("sal", "sal ", False), ("sal", None, True), ("sal", "never bought", True)],
    ]
    labels_df = spark.createDataFrame(
        labels, "item_a string, item_b string, same_product boolean"
    )
    labelled_pairs_df = get_labelled_pairs(labels_df, matches_df)
    assert_rows_equal(match_accuracy(labelled_pairs_df), [(5, 1 / 2, 1 / 3)])
    assert collect_sorted_rows(match_accuracy(labelled_pairs_df.limit(0))) == [
        (0, None, None)
    ]


def test_precision_and_recall_on_sample_tables(spark, larger_dir, tmp_path):
    match_items_to_products(spark, larger_dir, tmp_path)
    [(pair_count, precision, recall)] = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "match_accuracy"))
    )
    assert pair_count > 5000 and precision > 0.95 and recall > 0.95
    assert (
        0
        < spark.read.parquet(str(tmp_path / "disputed_matches")).count()
        < 0.05 * pair_count
    )
