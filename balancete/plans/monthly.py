"""The four monthly reports, built for each shop and month with purchases.

All sections of a report are derived from one aggregate, so they share its scan and shuffle. Weeks are ISO
weeks, split at month boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import (
    ColumnLike,
    records,
    union_by_name,
    explode_records,
)
from balancete.functions.periods import iso_week, monday_week, month_period
from balancete.operators import statements
from balancete.operators.breakdowns import labelled_shares, numbered, with_week_no
from balancete.operators.filters import filter_dated, is_from_sheets
from balancete.operators.ordered import with_row_number
from balancete.operators.totals import month_key, per_book, sum_columns
from balancete.sources.sheets import (
    CASH_SHEETS,
    COSTS,
    OUTFLOW_SHEETS,
    PURCHASES,
    Sheet,
)
from balancete.storage import repartition_by_size

MONTH_KEY = ("shop_id", "month_start")


def _totals_by_week_and_category(
    ledger: DataFrame, sheets: Sequence[Sheet], week: Column
) -> DataFrame:
    """Sum cents by shop, month, sheet and category. Purchases are also grouped by `week`."""
    week = F.when(is_from_sheets(PURCHASES), week).alias("week")
    grouped = filter_dated(ledger, sheets).groupBy(
        "shop_id", month_key(), "source", week, "category"
    )
    return grouped.agg(*sum_columns("cents"))


def _breakdown_sections(
    totals: DataFrame, closing_measures: Sequence[str]
) -> DataFrame:
    """Build the 'week', 'cost', 'receipt' and 'closing' sections with a single shuffle by month.

    Weeks are numbered before unlabelled rows are filtered out. The closing rows, one per measure, are
    emitted with the first line of the first week.
    """
    breakdown_keys = [*MONTH_KEY, "source", "week"]
    is_labelled = F.isnotnull("category")
    month_window = Window.partitionBy(*MONTH_KEY)
    labelled_cents = F.when(is_labelled, F.col("cents"))
    monthly_totals = {
        sheet.measure: F.zeroifnull(
            F.sum(F.when(is_from_sheets(sheet), F.col("cents"))).over(month_window)
        )
        for sheet in CASH_SHEETS
    }
    lines = (
        with_week_no(totals.repartition(*MONTH_KEY), [*MONTH_KEY, "source"], "week")
        .withColumns(
            {
                **monthly_totals,
                "has_purchases": F.bool_or(is_from_sheets(PURCHASES)).over(
                    month_window
                ),
            }
        )
        .filter("has_purchases")
        .withColumn(
            "pct",
            money.percent(
                "cents", F.sum(labelled_cents).over(Window.partitionBy(*breakdown_keys))
            ),
        )
        .transform(numbered, breakdown_keys, ~is_labelled, F.desc("pct"), "category")
        .withColumn("label", F.col("category"))
        .transform(statements.with_balance)
        .transform(statements.with_outflow)
    )
    fields = ["section", "week", "week_no", "seq", "label", "cents", "pct"]
    week_no = F.col("week_no")
    section = (
        F.when(is_from_sheets(PURCHASES), "week")
        .when(is_from_sheets(COSTS), "cost")
        .otherwise("receipt")
    )
    detail_record = (
        F.when(is_labelled, section),
        F.col("week"),
        F.when(is_from_sheets(PURCHASES), week_no),
        *map(F.col, fields[3:]),
    )
    closing_records = [
        ("closing", None, None, seq, name, F.col(name), None)
        for seq, name in enumerate(closing_measures, 1)
    ]
    is_first_line = is_from_sheets(PURCHASES) & (week_no == 1) & (F.col("seq") == 1)
    exploded = F.inline(
        F.when(
            is_first_line, records(fields, [detail_record, *closing_records])
        ).otherwise(records(fields, [detail_record]))
    )
    return lines.select(*MONTH_KEY, exploded).filter(F.isnotnull("section"))


def _with_section(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("section", F.lit(name))


def _union_sections(
    sections: Sequence[DataFrame], week_col: str | None, *value_columns: ColumnLike
) -> DataFrame:
    week_columns = [F.zeroifnull(week_col).alias(week_col)] if week_col else []
    period = month_period("month_start").alias("period")
    return union_by_name(sections).select(
        "shop_id", period, "section", *week_columns, "seq", "label", *value_columns
    )


@per_book
def statement(ledger: DataFrame, weeks_by_date: bool = False) -> DataFrame:
    """Return ranked purchase categories per numbered week, cost and receipt breakdowns, and the closing balance.

    Unless `weeks_by_date` is set, weeks are ordered by ISO week number alone, so late December can sort first.
    """
    totals = _totals_by_week_and_category(
        ledger, CASH_SHEETS, monday_week() if weeks_by_date else iso_week()
    )
    return _union_sections(
        [_breakdown_sections(totals, statements.CASH_MEASURES)],
        "week_no",
        money.amount(),
        "pct",
    )


@per_book
def outflow(ledger: DataFrame) -> DataFrame:
    """Return weekly purchases and monthly costs by category, and the total outflow."""
    totals = _totals_by_week_and_category(ledger, OUTFLOW_SHEETS, iso_week())
    lines = _breakdown_sections(
        totals, ["purchases", "costs", "outflow"]
    ).withColumnRenamed("week", "iso_week")
    return _union_sections([lines], "iso_week", money.amount(), "pct")


@per_book
def categories(ledger: DataFrame) -> DataFrame:
    """Return the monthly purchase total and each category's share of labelled purchases, in label order."""
    totals = (
        filter_dated(ledger, [PURCHASES])
        .groupBy("shop_id", month_key(), "category")
        .agg(*sum_columns("cents"))
    )
    shares = numbered(labelled_shares(totals, MONTH_KEY), MONTH_KEY, "category")
    sections = [
        _with_section(
            totals.groupBy(*MONTH_KEY).agg(
                F.lit(1).alias("seq"), *sum_columns("cents")
            ),
            "total",
        ),
        _with_section(shares.withColumnRenamed("category", "label"), "category"),
    ]
    return _union_sections(sections, None, money.amount(), "pct")


def weekly_items(ledger: DataFrame) -> DataFrame:
    """Sum `millis` and `cents` by shop, month, `iso_week` and raw item name."""
    item_purchases = filter_dated(ledger, [PURCHASES]).filter(F.isnotnull("item"))
    grouped = item_purchases.groupBy(
        "shop_id", month_key(), iso_week().alias("iso_week"), "item"
    )
    return grouped.agg(*sum_columns("millis", "cents"))


def _weekly_label_totals(purchases: DataFrame) -> DataFrame:
    """Unpivot item and category into `label` and compute weekly totals. Only item rows have `millis`."""
    label_records = [
        (True, F.col("item"), F.zeroifnull("millis")),
        (False, F.col("category"), None),
    ]
    return (
        purchases.select(
            *MONTH_KEY,
            "iso_week",
            "cents",
            explode_records(["is_item", "label", "millis"], label_records)
        )
        .filter(~F.col("is_item") | F.isnotnull("label"))
        .groupBy(*MONTH_KEY, "iso_week", "is_item", "label")
        .agg(F.sum("millis").alias("millis"), *sum_columns("cents"))
    )


def _amount_sections(weekly_categories: DataFrame) -> DataFrame:
    """Build the item report's 'total', 'week_total', 'category' and 'top_category' sections."""
    grouping_sets = [
        ("total", None, None),
        ("week_total", F.col("iso_week"), None),
        ("category", None, F.col("label")),
    ]
    keys = [*MONTH_KEY, "part", "iso_week"]
    is_category = F.col("part") == "category"
    totals = (
        weekly_categories.select(
            *MONTH_KEY,
            "cents",
            explode_records(["part", "iso_week", "label"], grouping_sets)
        )
        .filter(~is_category | F.isnotnull("label"))
        .groupBy(*keys, "label")
        .agg(*sum_columns("cents"))
    )
    ranked_df = numbered(totals, keys, F.desc("cents"), "label", name="cost_rank")
    top_category_section = F.when(
        is_category & (F.col("cost_rank") == 1), "top_category"
    )
    return (
        numbered(ranked_df, keys, "label", name="label_rank")
        .select(
            "*",
            explode_records(
                ["section", "seq"],
                [(F.col("part"), F.col("label_rank")), (top_category_section, 1)],
            ),
        )
        .filter(F.isnotnull("section"))
    )


@per_book
def items(ledger: DataFrame, months_fit: bool = False) -> DataFrame:
    """Return the monthly total, top item by quantity, top category by spend, weekly items and category totals.

    Set `months_fit` if each month of every shop fits in a single task, so all sections share one shuffle by month.
    """
    week = iso_week().alias("iso_week")
    purchases = filter_dated(ledger, [PURCHASES]).select(
        "shop_id", month_key(), week, "category", "item", "millis", "cents"
    )
    if months_fit:
        weekly_totals = _weekly_label_totals(repartition_by_size(purchases, *MONTH_KEY))
        is_item = F.col("is_item")
    else:
        # A filter on the summed `millis` cannot be pushed below the aggregate, so all branches share one scan.
        weekly_totals = _weekly_label_totals(purchases)
        is_item = F.isnotnull("millis")
    items_by_week = weekly_totals.filter(is_item).drop("is_item")
    items_by_month = items_by_week.groupBy(*MONTH_KEY, "label").agg(
        *sum_columns("millis", "cents")
    )
    sections = [
        _amount_sections(weekly_totals.filter(~is_item)),
        _with_section(
            numbered(items_by_month, MONTH_KEY, F.desc("millis"), "label").filter(
                F.col("seq") == 1
            ),
            "top_item",
        ),
        _with_section(
            with_row_number(
                items_by_week,
                [*MONTH_KEY, "iso_week"],
                ["label"],
                groups_fit=months_fit,
            ),
            "week_item",
        ),
    ]
    return _union_sections(sections, "iso_week", money.quantity(), money.amount())
