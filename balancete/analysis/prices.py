"""Unit price analyses: price changes, outlier detection and imputation of missing totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.operators.filters import filter_dated, filter_named_items
from balancete.operators.joins import semi_join
from balancete.operators.ordered import exact_medians, scan_groups
from balancete.operators.spelling import with_folded
from balancete.operators.totals import totals_by_month
from balancete.sources.ledger import read_purchases
from balancete.storage import materialize

# Prevents floating-point error from flagging a price that is exactly on the outlier threshold.
TOLERANCE = 1e-13


def has_unit_price() -> Column:
    """Return a predicate for entries with a positive amount and a positive quantity."""
    return (F.col("cents") > 0) & (F.col("millis") > 0)


def compute_monthly_prices(purchases: DataFrame) -> DataFrame:
    """Compute monthly unit prices per shop and trimmed item, and the change since the item's last purchase month."""
    item_window = Window.partitionBy("shop_id", "item").orderBy("month_start")
    previous_price = F.lag("unit_price").over(item_window)
    price_change = F.col("unit_price") - previous_price
    monthly_totals = totals_by_month(
        filter_named_items(purchases.filter(has_unit_price())), "shop_id", "item"
    )
    return monthly_totals.withColumn("unit_price", money.unit_price()).select(
        "shop_id",
        "item",
        "period",
        money.quantity(),
        money.amount(),
        "unit_price",
        F.lag("period").over(item_window).alias("previous_period"),
        money.percent(price_change, previous_price).alias("change_pct"),
        (price_change * F.col("millis") / 1000).alias("price_effect"),
    )


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly unit price per item and the spend attributable to price changes."""
    return compute_monthly_prices(read_purchases(spark, data_dir))


def impute_from_last_price(purchases: DataFrame) -> DataFrame:
    """Impute totals for unpriced purchases with a quantity from the shop's latest item price as of that date.

    The as-of join is implemented as a running maximum over priced and unpriced entries, which avoids join fan-out.
    """
    is_unpriced = F.isnull("cents")
    valid_purchases = filter_dated(purchases).filter(
        (F.col("millis") > 0) & (F.coalesce("cents", F.lit(1)) > 0)
    )
    entries = filter_named_items(valid_purchases).select(
        "entry_id", "shop_id", "item", "ts", "millis", "cents"
    )
    entries = materialize(
        semi_join(entries, entries.filter(is_unpriced), ["shop_id", "item"])
    )
    price = F.when(
        ~is_unpriced, F.struct("ts", "entry_id", money.unit_price().alias("unit_price"))
    )
    with_last_price = scan_groups(
        entries,
        ["shop_id", "item"],
        ["ts", is_unpriced, "entry_id"],
        highest_before={"last": price},
    )
    return with_last_price.filter(is_unpriced).select(
        "entry_id",
        "shop_id",
        "item",
        F.col("last.entry_id").alias("source_entry_id"),
        "last.unit_price",
        (F.col("last.unit_price") * F.col("millis") / 1000).alias("estimate"),
    )


def estimate_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing purchase totals from the price that the shop last paid for the item."""
    return impute_from_last_price(read_purchases(spark, data_dir))


def find_price_outliers(
    purchases: DataFrame, factor: float = 5, min_peers: int = 10
) -> DataFrame:
    """Find entries priced more than `factor` times above or below the exact median per normalized item and year."""
    peer_keys = ["item", "year"]
    prices = materialize(
        filter_dated(purchases)
        .filter(has_unit_price())
        .select(
            "entry_id",
            "shop_id",
            "item",
            F.year("ts").alias("year"),
            money.unit_price().alias("unit_price"),
        )
        .transform(with_folded, "item")
        .filter(F.col("item") != "")
    )
    medians = exact_medians(prices, peer_keys, "unit_price").filter(
        F.col("size") >= min_peers
    )
    ratio = F.greatest("unit_price", "median") / F.least("unit_price", "median")
    outliers = prices.join(medians, peer_keys).filter(ratio > factor * (1 + TOLERANCE))
    return outliers.select(
        "entry_id",
        "shop_id",
        "item",
        "unit_price",
        F.col("median").alias("median_price"),
        F.col("size").alias("peers"),
    )


def unusual_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose unit price is far from the median across shops, e.g. due to a misplaced decimal point."""
    return find_price_outliers(read_purchases(spark, data_dir))
