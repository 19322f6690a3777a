"""Analyses of purchased items: ABC classification, name clustering and frequent itemset mining."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import union_by_name
from balancete.functions.periods import day
from balancete.functions.text import normalize_text
from balancete.operators import spelling
from balancete.operators.filters import filter_dated, filter_named_items
from balancete.operators.ordered import with_row_number
from balancete.operators.totals import sum_columns
from balancete.sinks.run import Run
from balancete.sources.ledger import read_purchases
from balancete.storage import materialize, repartition_by_size

# An item qualifies for a class if higher-ranked items account for less than this percentage of total spend.
CLASS_A_THRESHOLD_PCT = 80
CLASS_B_THRESHOLD_PCT = 95

MIN_FUZZY_MATCH_LENGTH = 6


def classify_items_abc(purchases: DataFrame) -> DataFrame:
    """Rank each shop's trimmed items with a positive yearly total and assign ABC classes by cumulative spend."""
    cents = F.col("cents")
    total_cents = F.col("whole")
    grouped_items = filter_named_items(filter_dated(purchases)).groupBy(
        "shop_id", F.year("ts").alias("year"), "item"
    )
    ranked_items = with_row_number(
        grouped_items.agg(*sum_columns("cents")).filter(cents > 0),
        ["shop_id", "year"],
        [-cents, "item"],
        running={"through": cents},
        overall={"whole": cents},
    )
    preceding_pct = money.percent(F.col("through") - cents, total_cents)
    abc_class = (
        F.when(preceding_pct < CLASS_A_THRESHOLD_PCT, "A")
        .when(preceding_pct < CLASS_B_THRESHOLD_PCT, "B")
        .otherwise("C")
    )
    return ranked_items.select(
        "shop_id",
        "year",
        "item",
        "seq",
        money.amount(),
        money.percent("through", total_cents).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shop's items by their share of yearly spend to highlight the largest contributors."""
    return classify_items_abc(read_purchases(spark, data_dir))


def cluster_item_spellings(purchases: DataFrame) -> DataFrame:
    """Map each normalized item name to the most frequent name in its connected component of one-edit matches."""
    raw_name_counts = purchases.groupBy("item").agg(F.count("*").alias("entries"))
    names = raw_name_counts.select(
        normalize_text("item").alias("name"), "entries"
    ).filter(F.col("name") != "")
    names = spelling.rank_by_frequency(
        names.groupBy("name").agg(*sum_columns("entries"))
    )
    clustered = spelling.with_canonical(
        names, spelling.find_one_edit_pairs(names, MIN_FUZZY_MATCH_LENGTH)
    )
    return clustered.select(
        F.col("name").alias("item"), "entries", "canonical", "cluster_size"
    )


def item_name_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table of canonical item names, so that totals are not split across spellings."""
    with Run(spark, "item_name_clusters", output_dir) as run:
        return run.replace(
            "item_spellings", cluster_item_spellings(read_purchases(spark, data_dir))
        )


def _generate_frequent_itemsets(
    baskets: DataFrame, frequent_items: DataFrame, needed: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per itemset size, with the itemsets that occur in at least `needed` baskets.

    Each basket must be an ascending array of item `codes`. Each pass streams the baskets and extends the frequent
    itemsets they contain by one later item. A task holds only a counter per itemset and the smaller frequent
    itemsets, whose number depends on the minimum support rather than on the number of baskets.
    """
    itemsets = frequent_items.select(
        F.col("code").alias("set"), F.array("item").alias("items"), "baskets"
    )
    prefixes = baskets.select("codes", F.posexplode("codes").alias("at", "prefix"))
    yield itemsets
    for _ in range(1, max_size):
        suffix = F.slice("codes", F.col("at") + 2, F.size("codes"))
        candidates = prefixes.select("*", F.posexplode(suffix).alias("skipped", "code"))
        support_counts = (
            candidates.groupBy("prefix", "code")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= needed)
        )
        itemsets = materialize(
            support_counts.join(
                itemsets.select(F.col("set").alias("prefix"), "items"), "prefix"
            )
            .join(frequent_items.select("code", "item"), "code")
            .select(
                "prefix",
                "code",
                "baskets",
                F.array_append("items", F.col("item")).alias("items"),
            )
            .withColumn("set", F.monotonically_increasing_id())
        )
        yield itemsets
        prefixes = candidates.join(
            F.broadcast(itemsets.select("prefix", "code", "set")), ["prefix", "code"]
        )
        prefixes = prefixes.select(
            "codes",
            (F.col("at") + F.col("skipped") + 1).alias("at"),
            F.col("set").alias("prefix"),
        )


def find_frequent_itemsets(
    purchases: DataFrame,
    min_support_pct: float = 0.5,
    min_baskets: int = 10,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` normalized items. A basket is one shop's purchases on one day.

    Infrequent items are pruned before baskets are collected, so even a retail chain's basket is bounded by the
    number of frequent items. Itemsets are then counted level-wise up to `max_size`, which avoids exponential
    growth on large baskets and never collects all baskets that share an item. Each basket is sorted by
    ascending item frequency to minimize the candidates for extending a frequent itemset.
    """
    basket_keys = ["shop_id", "day"]
    normalized = spelling.with_folded(
        filter_dated(purchases).select("shop_id", day().alias("day"), "item"), "item"
    )
    basket_items = materialize(
        repartition_by_size(
            normalized.filter(F.col("item") != ""), *basket_keys, "item"
        ).distinct()
    )
    num_baskets = (
        repartition_by_size(basket_items.select(*basket_keys), *basket_keys)
        .distinct()
        .count()
    )
    min_support_count = max(min_baskets, math.ceil(num_baskets * min_support_pct / 100))

    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support_count)
    )
    frequent_items = materialize(
        frequent_items.orderBy("baskets", "item").withColumn(
            "code", F.monotonically_increasing_id()
        )
    )
    encoded = repartition_by_size(
        basket_items.join(frequent_items, "item").select(*basket_keys, "code"),
        *basket_keys
    )
    baskets = materialize(
        encoded.groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .drop(*basket_keys)
    )
    itemsets = union_by_name(
        _generate_frequent_itemsets(
            baskets, frequent_items, min_support_count, max_size
        )
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), " | ").alias("item_set"),
        F.size("items").alias("set_size"),
        "baskets",
        money.percent("baskets", F.lit(num_baskets)).alias("support_pct"),
    )


def frequent_purchase_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that shops frequently buy on the same day, as a basis for standard orders."""
    return find_frequent_itemsets(read_purchases(spark, data_dir))
