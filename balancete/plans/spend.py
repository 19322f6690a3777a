"""Spend reports: a total, followed by categories and items in descending order of spend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import explode_records
from balancete.functions.periods import prior_sunday_week, sunday_week
from balancete.functions.text import trimmed
from balancete.operators.filters import filter_dated, is_from_sheets
from balancete.operators.ordered import with_row_number
from balancete.operators.totals import SHOP_KEY, per_book, sum_columns
from balancete.sources.sheets import PURCHASES
from balancete.storage import repartition_by_size


def breakdown(
    purchases: DataFrame, keys: Sequence[str], groups_fit: bool = False
) -> DataFrame:
    """Build the 'total', 'category' and 'item' sections per key, ranked by `cents` descending, then `label`.

    Item names are trimmed; category names are not. Each category has two shares: `pct_of_all` includes
    unlabelled amounts in the denominator, and `pct_of_labelled` excludes them. Set `groups_fit` if each
    key's rows fit in a single task, so aggregation and ranking share one shuffle.
    """
    if groups_fit:
        purchases = repartition_by_size(purchases, *keys)
    label_records = [
        ("total", None),
        ("category", F.col("category")),
        ("item", trimmed("item")),
    ]
    lines = purchases.select(
        *keys, "cents", explode_records(["section", "label"], label_records)
    )
    section = F.col("section")
    cents = F.col("cents")
    is_labelled = F.isnotnull("label")
    lines = with_row_number(
        lines.groupBy(*keys, "section", "label").agg(*sum_columns("cents")),
        [*keys, "section"],
        [~is_labelled, -cents, "label"],
        overall={"whole": cents, "labelled": F.when(is_labelled, cents)},
        groups_fit=groups_fit,
    )
    return lines.filter(is_labelled | (section == "total")).withColumns(
        {
            "pct_of_all": F.when(
                section == "category", money.percent_or_zero(cents, "whole")
            ),
            "pct_of_labelled": F.when(
                section == "category", money.percent(cents, "labelled")
            ),
        }
    )


@per_book
def overall(ledger: DataFrame) -> DataFrame:
    """Return each shop's all-time spend, including undated purchases."""
    return breakdown(ledger.filter(is_from_sheets(PURCHASES)), SHOP_KEY).select(
        "shop_id",
        "section",
        "seq",
        "label",
        money.amount(),
        "pct_of_all",
        "pct_of_labelled",
    )


@per_book
def weekly(
    ledger: DataFrame, prior_sunday: bool = False, months_fit: bool = False
) -> DataFrame:
    """Return each shop's spend per Sunday-to-Saturday week, keyed by `week_start`.

    With `prior_sunday`, weeks run Monday to Sunday and are keyed by `week_key`, the preceding Sunday.
    Set `months_fit` if each month of every shop fits in a single task; this is an optimization and does
    not affect the output.
    """
    week_col, week = (
        ("week_key", prior_sunday_week())
        if prior_sunday
        else ("week_start", sunday_week())
    )
    lines = breakdown(
        filter_dated(ledger, [PURCHASES]).withColumn(week_col, week),
        ["shop_id", week_col],
        months_fit,
    )
    pct = F.col("pct_of_all").alias("pct")
    return lines.select(
        "shop_id", week_col, "section", "seq", "label", money.amount(), pct
    )
