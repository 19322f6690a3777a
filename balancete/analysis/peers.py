"""Cross-shop analyses by city and by ownership hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.text import normalize_text
from balancete.operators import statements
from balancete.operators.filters import filter_dated
from balancete.operators.hierarchy import roll_up
from balancete.operators.ordered import exact_medians, scan_groups
from balancete.operators.statements import CASH_MEASURES
from balancete.operators.totals import pivot_by_sheet, sum_columns, totals_by
from balancete.sources.ledger import read_ledger, read_purchases
from balancete.sources.sheets import CASH_SHEETS
from balancete.sources.tables import read_table
from balancete.storage import materialize

# Indexed by Spark's `grouping_id` for a cube over city and category.
GRAINS = ["city_category", "city", "category", "all"]


def _normalize_shop_cities(shops: DataFrame) -> DataFrame:
    return shops.select("shop_id", normalize_text("city").alias("city"))


def aggregate_by_city_and_category(purchases: DataFrame, shops: DataFrame) -> DataFrame:
    """Aggregate yearly purchases by normalized city and category at all four grains; '*' marks a subtotal."""
    shop_totals = (
        totals_by(
            filter_dated(purchases), "shop_id", F.year("ts").alias("year"), "category"
        )
        .withColumn("category", normalize_text("category"))
        .join(_normalize_shop_cities(shops), "shop_id", "left")
        .fillna("", ["city"])
    )
    grouping_sets = [
        ["year", "city", "category"],
        ["year", "city"],
        ["year", "category"],
        ["year"],
    ]
    cube = materialize(
        shop_totals.groupingSets(grouping_sets, "year", "city", "category").agg(
            F.get(F.lit(GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.count_distinct("shop_id").alias("shop_count"),
            *sum_columns("entries", "cents"),
        )
    )
    yearly_totals = cube.filter(F.col("grain") == "all").select(
        "year", F.col("cents").alias("whole")
    )
    return (
        cube.join(yearly_totals, "year")
        .fillna("*", ["city", "category"])
        .withColumn("pct", money.percent("cents", "whole"))
        .select(
            "year",
            "grain",
            "city",
            "category",
            "entries",
            "shop_count",
            money.amount(),
            "pct",
        )
    )


def city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly purchases across all shops by city and category, including all subtotals."""
    return aggregate_by_city_and_category(
        read_purchases(spark, data_dir), read_table(spark, data_dir, "shops")
    )


def rank_shops_by_city(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Rank shops by balance within each normalized city and purchase year; ties share a rank."""
    peer_keys = ["city", "year"]
    margin = F.when(F.col("receipts") > 0, money.percent("balance", "receipts")).alias(
        "margin_pct"
    )
    yearly_balances = materialize(
        statements.purchase_years(ledger)
        .join(_normalize_shop_cities(shops).filter(F.col("city") != ""), "shop_id")
        .select("shop_id", *peer_keys, "balance", margin)
    )
    cumulative_counts = scan_groups(
        yearly_balances.groupBy(*peer_keys, "balance").agg(F.count("*").alias("tied")),
        peer_keys,
        [-F.col("balance")],
        running={"as_good": "tied"},
        overall={"peers": "tied"},
    )
    return (
        yearly_balances.join(cumulative_counts, [*peer_keys, "balance"])
        .join(
            exact_medians(yearly_balances, peer_keys, "margin_pct"), peer_keys, "left"
        )
        .select(
            "shop_id",
            "year",
            "city",
            *money.cent_columns_to_reais("balance"),
            "margin_pct",
            "peers",
            (F.col("as_good") - F.col("tied") + 1).cast("int").alias("city_rank"),
            F.col("median").alias("median_margin_pct"),
        )
    )


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's yearly balance within its city and compare its margin with the city median."""
    return rank_shops_by_city(
        read_ledger(spark, data_dir, CASH_SHEETS), read_table(spark, data_dir, "shops")
    )


def consolidate_closings(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Roll up all-time cash measures over each shop and its descendants, counting each shop once."""
    measures = [sheet.measure for sheet in CASH_SHEETS]
    nodes = (
        shops.join(pivot_by_sheet(ledger, CASH_SHEETS, "shop_id"), "shop_id", "left")
        .select(
            F.col("shop_id").alias("node"),
            F.col("parent_id").alias("parent"),
            *measures,
        )
        .fillna(0, measures)
    )
    return statements.with_balance(roll_up(nodes, measures)).select(
        F.col("node").alias("shop_id"),
        "members",
        F.col("depth").cast("int"),
        *money.cent_columns_to_reais(*CASH_MEASURES),
    )


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each business's closing totals with those of all shops it owns directly or indirectly."""
    return consolidate_closings(
        read_ledger(spark, data_dir, CASH_SHEETS), read_table(spark, data_dir, "shops")
    )
