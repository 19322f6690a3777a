"""Model tests: accuracy on held-out data, no leakage of future data, and behavior with minimal training data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from balancete.models import (
    categories,
    negative_months,
    products,
    sales_forecast,
    segments,
)
from balancete.sources.ledger import read_ledger, read_purchases
from balancete.sources.sheets import CASH_SHEETS, SALES
from tests.books import generate_dirty_tables, purchase, write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows, select


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_dirty_tables())


def perturb_amounts_from(ledger, start_date: str):
    return ledger.withColumn(
        "cents",
        F.when(F.col("ts") >= start_date, F.hash("entry_id")).otherwise(F.col("cents")),
    )


def test_forecast_outperforms_recent_mean_baseline(spark, sample_dir, tmp_path):
    forecasts = sales_forecast.forecast_daily_sales(spark, sample_dir, tmp_path)
    expected = select(
        sample_dir,
        """WITH days AS (SELECT shop_id, day, sum(priced) AS takings FROM dated
            WHERE source = 'vendas' AND priced IS NOT NULL GROUP BY ALL)
        SELECT shop_id, day, takings, baseline
        FROM (SELECT shop_id, avg(takings) AS baseline, DATE '2025-12-01' + unnest(range(28))::INT AS "day"
            FROM days WHERE DATE '2025-12-01' - days.day BETWEEN 1 AND 56 GROUP BY shop_id HAVING count(*) >= 28)
        LEFT JOIN days USING (shop_id, day)""",
    )
    assert_rows_equal(forecasts.drop("forecast"), expected)
    rows = forecasts.collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    errors = {
        column: median(
            abs(row[column] - float(row.actual))
            for row in rows
            if row.actual is not None
        )
        for column in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 0.9 * errors["baseline"]
    metrics = spark.read.parquet(str(tmp_path / "sales_forecast_error")).first()
    assert metrics.forecast_error == pytest.approx(errors["forecast"], rel=0.02)


def test_forecast_does_not_leak_future_data(spark, small_dir):
    sales = read_ledger(spark, small_dir, [SALES])
    start = date(2025, 12, 1)
    expected = collect_sorted_rows(sales_forecast.forecast(sales, start).drop("actual"))
    assert expected
    assert_rows_equal(
        sales_forecast.forecast(perturb_amounts_from(sales, "2025-12-01"), start).drop(
            "actual"
        ),
        expected,
    )


def test_forecast_is_zero_for_zero_or_negative_sales(spark):
    days = F.explode(
        F.sequence(F.lit(date(2025, 10, 20)), F.lit(date(2025, 11, 30)))
    ).alias("ts")
    sales = spark.createDataFrame(
        [(1, 0), (2, -500)], "shop_id bigint, cents bigint"
    ).select("*", days)
    forecasts = (
        sales_forecast.forecast(sales, date(2025, 12, 1))
        .select("shop_id", "baseline", "forecast")
        .distinct()
    )
    assert collect_sorted_rows(forecasts) == [(1, 0.0, 0.0), (2, -5.0, 0.0)]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_risk_is_scored_for_months_following_an_active_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = negative_months.predict_negative_month(
        spark, data_dir, start=date(2024, 7, 1)
    )
    expected = select(
        data_dir,
        """SELECT shop_id, period, balance < 0 FROM cash_months
        QUALIFY period BETWEEN '2024-07' AND '2024-12'
            AND lag(year * 12 + month) OVER (PARTITION BY shop_id ORDER BY period) = year * 12 + month - 1""",
    )
    assert_rows_equal(predictions.filter("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_risk_ranks_negative_months_higher(spark, sample_dir, tmp_path):
    rows = negative_months.predict_negative_month(spark, sample_dir, tmp_path).collect()
    negative_month_risks, other_risks = (
        [row.risk for row in rows if row.was_negative is label]
        for label in (True, False)
    )
    auc = mean(
        (a > b) + (a == b) / 2 for a in negative_month_risks for b in other_risks
    )
    assert auc >= 0.65
    assert spark.read.parquet(
        str(tmp_path / "negative_month_auc")
    ).first().auc == pytest.approx(auc, abs=0.01)


def test_risk_does_not_leak_future_data(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir, CASH_SHEETS)
    start = date(2025, 7, 1)
    expected = collect_sorted_rows(
        negative_months.predict_risk(ledger, start, 1).drop("was_negative")
    )
    assert_rows_equal(
        negative_months.predict_risk(
            perturb_amounts_from(ledger, "2025-07-01"), start, 1
        ).drop("was_negative"),
        expected,
    )


def test_risk_model_is_fitted_when_both_classes_are_present(spark, tmp_path):
    # Both shops have the same rate of negative months, so only a fitted model can score them differently.
    totals = {1: [5, -5, 5, -5, 5], 2: [5, -5, -5, 5, 5]}
    rows = [
        purchase(f"2025-0{n}-01", total, shop_id=shop)
        for shop in totals
        for n, total in enumerate(totals[shop], 3)
    ]
    predictions = negative_months.predict_negative_month(
        spark, write_tables(tmp_path, compras=rows)
    )
    assert len({row.risk for row in predictions.collect()}) == 2


def test_category_accuracy_is_at_least_exact_match_baseline(
    spark, sample_dir, tmp_path
):
    predictions = categories.predict_missing_category(spark, sample_dir, tmp_path)
    entries = select(
        sample_dir,
        """SELECT entry_id, item, nullif(folded_category, '') AS actual,
            actual IS NOT NULL AND saved_at < '2025-10-01' FROM ledger WHERE trimmed_item <> ''""",
    )
    assert_rows_equal(
        predictions.select("entry_id", "actual"),
        [(n, a) for n, _, a, is_train in entries if not is_train],
    )
    assert predictions.filter(
        "predicted IS NULL OR NOT confidence BETWEEN 0 AND 1"
    ).isEmpty()
    label_counts = defaultdict(Counter)
    for _, item, actual, is_train in entries:
        if is_train:
            label_counts[item][actual] += 1
            label_counts[None][actual] += 1
    top_label = {
        item: min(counts, key=lambda c: (-counts[c], c))
        for item, counts in label_counts.items()
    }
    baseline = mean(
        top_label.get(i, top_label[None]) == a
        for _, i, a, is_train in entries
        if a and not is_train
    )
    accuracy = mean(
        row.predicted == row.actual for row in predictions.collect() if row.actual
    )
    assert accuracy >= baseline
    metrics = spark.read.parquet(str(tmp_path / "category_accuracy")).first()
    assert (metrics.accuracy, metrics.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_category_model_ignores_held_out_labels(spark, small_dir):
    def predict_categories(purchases):
        return categories.suggest_categories(
            categories.count_item_names(purchases, datetime(2025, 10, 1))
        )

    purchases = read_purchases(spark, small_dir)
    relabelled = F.when(F.col("saved_at") >= "2025-10-01", "outra").otherwise(
        F.col("category")
    )
    assert_rows_equal(
        predict_categories(purchases.withColumn("category", relabelled)),
        collect_sorted_rows(predict_categories(purchases)),
    )


def test_category_model_learns_many_rare_categories(spark, tmp_path):
    rng = random.Random(0)
    names = {f"tipo {n}": "".join(rng.choices("abcdefghij", k=12)) for n in range(200)}
    train_rows = [
        purchase("2025-01-01", 1, category, name) for category, name in names.items()
    ]
    test_rows = [
        purchase("2025-11-01", 1, category, name + suffix)
        for category, name in names.items()
        for suffix in ("", "s")
    ]
    data_dir = write_tables(
        tmp_path / "in", compras=train_rows[:128] * 2 + train_rows + test_rows
    )
    categories.predict_missing_category(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "category_accuracy"))
    ) == [(400, 1.0, 201 / 400)]


def test_single_training_category_is_predicted_for_any_item(spark, tmp_path):
    rows = [
        purchase("2025-01-01", 1, "Frios", "Queijo"),
        purchase(None, 1, None, "☕"),
        purchase(None, 1, " ", "\t"),
    ]
    predictions = categories.predict_missing_category(
        spark, write_tables(tmp_path, compras=rows)
    )
    assert collect_sorted_rows(predictions, "actual", "predicted") == [(None, "frios")]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_shops_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    spend = defaultdict(Counter)
    sql = "SELECT shop_id, folded_category, value FROM ledger WHERE purchase > 0 AND folded_category <> ''"
    for shop_id, category, value in select(data_dir, sql):
        spend[shop_id][category] += value
    names = sorted(set().union(*spend.values()))
    shares = {
        shop: [float(shop_spend[name] / shop_spend.total()) for name in names]
        for shop, shop_spend in spend.items()
    }
    rows = segments.segment_shops(spark, data_dir).collect()
    assert sorted(row.shop_id for row in rows) == sorted(shares)
    assert {row.segment for row in rows} == set(range(5))
    centroids = [
        list(map(mean, zip(*(shares[row.shop_id] for row in rows if row.segment == n))))
        for n in range(5)
    ]
    for row in rows:
        shop_spend, distances = spend[row.shop_id], [
            math.dist(shares[row.shop_id], centroid) for centroid in centroids
        ]
        assert (row.spend, row.top_category) == (
            shop_spend.total(),
            min(shop_spend, key=lambda name: (-shop_spend[name], name)),
        )
        assert row.distance == pytest.approx(distances[row.segment], abs=1e-9)
        assert row.distance == pytest.approx(min(distances), abs=1e-3)


@pytest.mark.parametrize("different", [1, 3, 5])
def test_segment_count_matches_distinct_spend_profiles(spark, tmp_path, different):
    rows = [purchase(None, 100, "Frios", shop_id=shop) for shop in range(60)]
    rows += [
        purchase(None, 10**shop / 1000, "Carnes", shop_id=shop)
        for shop in range(1, different)
    ]
    assignments = segments.segment_shops(spark, write_tables(tmp_path, compras=rows))
    assert {row.segment for row in assignments.collect()} == set(range(different))


@pytest.mark.parametrize("others", [4, 300])
def test_segmentation_separates_shops_by_rare_category(spark, tmp_path, others):
    rows = [purchase(None, 100, f"tipo {n}", shop_id=0) for n in range(600)]
    rows += [
        purchase(None, 1, f"raro {shop % others}", shop_id=shop)
        for shop in range(1, 2 * others + 1)
    ]
    assignments = segments.segment_shops(
        spark, write_tables(tmp_path, compras=rows), segments=others + 1
    ).collect()
    assert (
        sorted(Counter(row.segment for row in assignments).values())
        == [1] + [2] * others
    )
    assert all(row.distance == 0 for row in assignments)


def test_product_matching_ignores_brands_packs_lots_notes_and_typos(spark, tmp_path):
    # The brands are made up for this test.
    rng, expected, rows = random.Random(0), {}, []
    product_by_name = {
        "Pão": "pao",
        "Pão de queijo": "pao de queijo",
        "Leite": "leite",
        "Leite condensado": "leite condensado",
    }
    suffixes = [
        " Zorvita",
        " Zorvita pct 3",
        " Quelbor extra",
        " lote 4471",
        " (trocar amanhã)",
        "\nurgente",
        " ☕",
    ]
    for shop in range(20):
        for name, product in product_by_name.items():
            for item in (name, name.upper(), name + rng.choice(suffixes)):
                expected[item] = product
                rows.append(purchase(None, 1, item=item, shop_id=shop))
    typos = {
        "Pão de qeijo": "pao de queijo",
        "Leiite Zorvita": "leite",
        "Leite condensdo": "leite condensado",
    }
    expected |= typos | {"Pão de mel": "pao de mel", "🧾": "🧾"}
    rows += [
        purchase(None, 1, item=item) for item in [*typos, "Pão de mel", "🧾", None, " "]
    ]
    matches = products.match_items_to_products(
        spark, write_tables(tmp_path, compras=rows)
    )
    assert dict(collect_sorted_rows(matches, "item", "product")) == expected


def test_matched_products_agree_with_unseen_category_labels(spark, sample_dir):
    product_by_item = dict(
        collect_sorted_rows(
            products.match_items_to_products(spark, sample_dir), "item", "product"
        )
    )
    label_counts = defaultdict(Counter)
    sql = "SELECT trimmed_item, folded_category FROM ledger WHERE trimmed_item <> '' AND folded_category <> ''"
    for item, category in select(sample_dir, sql):
        label_counts[product_by_item[item]][category] += 1
    majority_count = sum(max(counts.values()) for counts in label_counts.values())
    assert (
        majority_count / sum(counts.total() for counts in label_counts.values()) > 0.95
    )
    assert len(set(product_by_item.values())) < len(product_by_item) / 20


def test_prices_are_normalized_by_pack_size(spark, tmp_path):
    purchases = [("Café", 10), ("café pct 3", 36), ("CAFE lote 7", 15)]
    rows = [
        purchase("2025-01-01", total, None, item, 1, shop_id=shop)
        for shop, (item, total) in enumerate(purchases)
    ]
    prices = products.compare_product_prices(
        spark, write_tables(tmp_path, compras=rows)
    )
    expected = [(0, 10.0, 12.0, -100 / 6), (1, 12.0, 12.0, 0.0), (2, 15.0, 12.0, 25.0)]
    assert_rows_equal(
        prices.select("shop_id", "unit_price", "median_price", "premium_pct"), expected
    )


def test_prices_are_compared_only_within_same_base_unit(spark, tmp_path):
    by_weight = [
        ("Arroz 500 g", 2.5),
        ("arroz 1kg", 5),
        ("Arroz (5 KG)", 25),
        ("Arroz 1,5 kg pct 2", 15),
    ]
    others = [
        ("Arroz 2.000 g", 10),
        ("Arroz 250 ml", 2),
        ("Arroz 12 un", 36),
        ("Arroz", 7),
        ("Arroz 0 g", 7),
    ]
    rows = [
        purchase("2025-01-01", total, None, item, 1, shop_id=n)
        for n, (item, total) in enumerate(by_weight + others)
    ]
    prices = products.compare_product_prices(
        spark, write_tables(tmp_path, compras=rows)
    )
    expected = (
        [("kg", 5.0, 5)] * 5
        + [("l", 8.0, 1), ("un", 3.0, 1)]
        + [("as typed", 7.0, 2)] * 2
    )
    assert_rows_equal(
        prices.filter("product = 'arroz' AND premium_pct = 0").select(
            "unit", "unit_price", "shops"
        ),
        expected,
    )
