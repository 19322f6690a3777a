"""Test sketches, stratified sampling and frequent itemsets against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from balancete import storage
from balancete.analysis import items as item_analysis
from balancete.analysis import sketches
from balancete.analysis.items import frequent_purchase_sets
from balancete.analysis.quality import audit_sample, sample_entries_by_month
from balancete.sources.ledger import read_purchases
from tests.books import generate_dirty_tables, purchase, write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows, select


@pytest.fixture(scope="module", params=["sample", "messy"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    return (
        sample_dir
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("in"), **generate_dirty_tables())
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT bucket, count(*), count(DISTINCT nullif(trimmed_item, '')), count(DISTINCT shop_id)
        FROM (SELECT *, unnest([period, year::VARCHAR, 'all']) AS bucket FROM bought) GROUP BY 1 ORDER BY 1""",
    )
    for actual, expected in zip(
        collect_sorted_rows(sketches.approx_distinct_items(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT source, coalesce(folded_category, ''), year, list(priced ORDER BY priced)
        FROM dated WHERE is_cash AND priced IS NOT NULL GROUP BY ALL ORDER BY 1, 2, 3""",
    )
    for actual, (*key, amounts) in zip(
        collect_sorted_rows(sketches.approx_amount_quantiles(spark, data_dir)),
        exact,
        strict=True,
    ):
        size = len(amounts)
        assert actual[:6] == (*key, size, amounts[0], amounts[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), actual[6:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_quantiles_of_large_group_merge_partial_sketches(spark):
    size = 200_000
    ledger_df = spark.range(1, size + 1, numPartitions=20).selectExpr(
        "'compras' AS source",
        "'Frios' AS category",
        "timestamp_ntz'2025-01-01' AS ts",
        "id * 100 AS cents",
    )
    quantiles_df = sketches.estimate_amount_quantiles(ledger_df)
    (actual,) = quantiles_df.collect()
    assert actual[:6] == ("compras", "frios", 2025, size, 1, size)
    assert [float(amount) / size for amount in actual[6:]] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.005
    )
    assert (
        quantiles_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("kll_merge_agg_bigint")
    )


def test_approx_frequent_items_includes_frequent_and_excludes_rare_items(
    spark, data_dir
):
    exact = select(
        data_dir,
        """SELECT year, trimmed_item, count(*), sum(count(*)) OVER (PARTITION BY year)
        FROM bought WHERE trimmed_item <> '' GROUP BY year, trimmed_item""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_frequent_items(spark, data_dir))
    }
    for year, item, count, total in exact:
        if (year, item) in estimates:
            estimate, year_entries = estimates.pop((year, item))
            assert (
                year_entries == total
                and count >= 0.005 * total
                and abs(estimate - count) <= 0.0025 * total
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def test_stratified_sample_is_unbiased_complete_and_deterministic(spark, data_dir):
    strata = select(
        data_dir,
        "SELECT shop_id, period, list(entry_id ORDER BY entry_id) FROM bought GROUP BY ALL",
    )
    sample_df = audit_sample(spark, data_dir)
    rows_by_stratum = defaultdict(list)
    ranks = []
    for row in sample_df.collect():
        rows_by_stratum[row.shop_id, row.period].append(row)
    for shop_id, period, entry_ids in strata:
        sampled = rows_by_stratum.pop((shop_id, period))
        assert sorted(record.pick_no for record in sampled) == list(
            range(1, min(5, len(entry_ids)) + 1)
        )
        assert len({record.entry_id for record in sampled}) == len(sampled)
        assert {(record.population, record.weight) for record in sampled} == {
            (len(entry_ids), len(entry_ids) / len(sampled))
        }
        ranks += [
            (entry_ids.index(record.entry_id) + 0.5) / len(entry_ids)
            for record in sampled
        ]
    assert not rows_by_stratum
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 2 / math.sqrt(len(ranks))
    assert collect_sorted_rows(
        sample_entries_by_month(read_purchases(spark, data_dir).repartition(7), 5, 0)
    ) == collect_sorted_rows(sample_df)


def expected_frequent_itemsets(data_dir: str) -> list[tuple]:
    sql = "SELECT list(DISTINCT folded_item) FROM bought WHERE folded_item <> '' GROUP BY shop_id, day"
    baskets = [sorted(items) for (items,) in select(data_dir, sql)]
    min_support = max(10, len(baskets) / 200)
    item_counts = Counter(item for basket in baskets for item in basket)
    pruned_baskets = [
        [item for item in basket if item_counts[item] >= min_support]
        for basket in baskets
    ]
    itemset_counts = Counter(
        items
        for basket in pruned_baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    return [
        (" | ".join(s), len(s), n, 100 * n / len(baskets))
        for s, n in itemset_counts.items()
        if n >= min_support
    ]


def test_itemsets_match_brute_force_counts(spark, data_dir):
    assert_rows_equal(
        frequent_purchase_sets(spark, data_dir), expected_frequent_itemsets(data_dir)
    )


def test_itemset_size_is_capped_at_four_for_large_recurring_baskets(spark, tmp_path):
    purchases = [
        purchase(f"2025-01-{day}", 1, item=f"item {n}")
        for day in range(10, 20)
        for n in range(24)
    ]
    data_dir = write_tables(tmp_path, compras=purchases[1:])
    assert_rows_equal(
        frequent_purchase_sets(spark, data_dir), expected_frequent_itemsets(data_dir)
    )


def test_itemset_counting_spreads_baskets_across_partitions(
    spark, tmp_path, monkeypatch
):
    shop_items = [(shop, n) for shop in range(200) for n in range(6) if shop % (n + 2)]
    data_dir = write_tables(
        tmp_path,
        compras=[
            purchase("2025-01-10", 1, item=str(n), shop_id=shop_id)
            for shop_id, n in shop_items
        ],
    )
    materialized = []
    original_materialize = storage.materialize
    monkeypatch.setattr(storage, "SORT_BYTES", 100)
    monkeypatch.setattr(
        item_analysis,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    assert_rows_equal(
        frequent_purchase_sets(spark, data_dir), expected_frequent_itemsets(data_dir)
    )
    (baskets_df,) = (table for table in materialized if table.columns == ["codes"])
    assert (
        max(
            size
            for _, size in baskets_df.groupBy("_metadata.file_path").count().collect()
        )
        < 25
    )
