"""Date range reports, grouped into Monday-to-Sunday weeks, for shops with purchases in the range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import union_by_name, explode_records
from balancete.functions.periods import monday_week
from balancete.functions.sentences import format_week_heading
from balancete.operators import statements
from balancete.operators.breakdowns import (
    labelled_shares,
    numbered,
    with_overall_shares,
    with_week_no,
)
from balancete.operators.filters import DateRange, filter_dated, is_from_sheets
from balancete.operators.joins import semi_join
from balancete.operators.ordered import scan_groups
from balancete.operators.statements import CASH_MEASURES
from balancete.operators.totals import (
    SHOP_KEY,
    per_book,
    pivot_by_sheet,
    sum_columns,
    total,
)
from balancete.sources.sheets import CASH_SHEETS, COSTS, PURCHASES, RECEIPTS

WEEK_KEY = ("shop_id", "week_start")


def _weekly_totals(ledger: DataFrame, span: DateRange) -> DataFrame:
    """Sum cents by week, sheet, category and in-range flag (`inside`), excluding purchases outside the range."""
    full_week_filter = is_from_sheets(COSTS, RECEIPTS) & span.covers_week()
    entries = ledger.filter(
        full_week_filter | (is_from_sheets(PURCHASES) & span.covers())
    )
    keys = [
        monday_week().alias("week_start"),
        "source",
        "kind",
        "category",
        span.covers().alias("inside"),
    ]
    return entries.groupBy("shop_id", *keys).agg(*sum_columns("cents"))


def _mask_outside_range(totals: DataFrame) -> DataFrame:
    """Set `cents` to null outside the range. A filter would be pushed down and cause a second scan."""
    return totals.withColumns(
        {"cents": F.when(F.col("inside"), F.col("cents")), "uncut": F.col("cents")}
    )


def purchase_weeks(ledger: DataFrame, span: DateRange) -> DataFrame:
    """Return totals by sheet and category for weeks with a purchase in the range, numbered chronologically.

    Weeks don't overlap, so entries are matched to them by key without a range join.
    """
    totals = _weekly_totals(ledger, span).repartition("shop_id")
    totals = totals.groupBy(*WEEK_KEY, "source", "kind", "category").agg(
        *sum_columns("cents")
    )
    return with_week_no(
        statements.filter_groups_with_flag(totals, is_from_sheets(PURCHASES), WEEK_KEY),
        SHOP_KEY,
        "week_start",
    )


def closing(ledger: DataFrame, span: DateRange) -> DataFrame:
    """Return each shop's cash measures within the range, in cents."""
    totals = pivot_by_sheet(
        _mask_outside_range(_weekly_totals(ledger, span)), CASH_SHEETS, "shop_id"
    )
    return statements.with_balance(totals.filter("has_purchases"))


@per_book
def statement(
    ledger: DataFrame, span: DateRange, clip_weeks: bool = False
) -> DataFrame:
    """Return weekly purchase shares and totals, weekly costs and receipts, and the closing for the range.

    Weekly costs and receipts cover all seven days, so the weeks may not add up to the closing
    unless `clip_weeks` restricts them to the range, as is always done for purchases.
    """
    ledger = ledger.filter(span.covers()) if clip_weeks else ledger
    group_keys = [*WEEK_KEY, "source"]
    is_purchase = is_from_sheets(PURCHASES)
    weeks = with_overall_shares(purchase_weeks(ledger, span), group_keys)
    shares = labelled_shares(weeks, group_keys).withColumn(
        "pct", F.when(is_purchase, F.col("pct"))
    )
    # The weekly total is emitted with the first purchase category, so a week with no labelled purchases has none.
    records = [
        (F.col("kind"), F.col("category"), F.col("cents"), F.col("pct")),
        (
            F.when(is_purchase & (F.col("seq") == 1), "week_total"),
            "total",
            F.col("whole"),
            None,
        ),
    ]
    weekly_lines = (
        numbered(shares, group_keys, F.desc("pct"), "category")
        .select(
            *WEEK_KEY,
            "week_no",
            "seq",
            explode_records(["section", "label", "cents", "pct"], records),
        )
        .filter(F.isnotnull("section"))
    )
    closing_lines = statements.closing_composition(closing(ledger, span)).withColumns(
        {"section": F.lit("closing"), "week_no": F.lit(0)}
    )
    return union_by_name([weekly_lines, closing_lines]).select(
        "shop_id",
        "section",
        "week_no",
        "seq",
        "week_start",
        "label",
        money.amount(),
        "pct",
    )


def clipped_weeks(ledger: DataFrame, span: DateRange) -> DataFrame:
    """Return in-range cash measures for each week with a purchase, plus its full-week costs and receipts."""
    full_week_aggs = {
        f"whole_week_{sheet.measure}": total(
            F.when(is_from_sheets(sheet), F.col("uncut"))
        )
        for sheet in (COSTS, RECEIPTS)
    }
    totals = _mask_outside_range(_weekly_totals(ledger, span)).repartition("shop_id")
    weeks = pivot_by_sheet(totals, CASH_SHEETS, *WEEK_KEY, **full_week_aggs).filter(
        "has_purchases"
    )
    return with_week_no(statements.with_balance(weeks), SHOP_KEY, "week_start").select(
        *WEEK_KEY,
        "week_no",
        format_week_heading("week_no", "week_start").alias("heading"),
        *money.cent_columns_to_reais(*CASH_MEASURES, *full_week_aggs),
    )


def _timeline(ledger: DataFrame) -> DataFrame:
    """Return totals per shop and timestamp, plus marker rows at the first and last purchase of each week."""
    timestamp_totals = pivot_by_sheet(
        filter_dated(ledger), CASH_SHEETS, "shop_id", "ts"
    ).select(
        "shop_id",
        "ts",
        "purchases",
        "costs",
        "receipts",
        F.col("has_purchases").cast("int").alias("bought"),
    )
    markers = explode_records(
        ["ts", "weeks_begun", "weeks_ended"],
        [(F.col("first"), 1, 0), (F.col("last"), 0, 1)],
    )
    week_markers = (
        filter_dated(ledger, [PURCHASES])
        .groupBy("shop_id", monday_week())
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .select("shop_id", markers)
    )
    return union_by_name([timestamp_totals, week_markers]).withColumn("side", F.lit(0))


def requested_closings(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the closing for each request's shop and date range, or a status explaining why there is none.

    Joining requests to entries would fan out the rows. Instead, the range bounds are unioned into the shop's
    timeline, and each closing is the running total at the end minus the running total before the start.
    The week count is the number of weeks started by the end minus the number ended before the start.
    """
    is_valid = F.coalesce(F.col("range_start") <= F.col("range_end"), F.lit(False))
    endpoints = explode_records(
        ["ts", "side"], [(F.col("range_start"), -1), (F.col("range_end"), 1)]
    )
    bounds = requests.select(
        "request_id", "shop_id", is_valid.alias("is_valid"), endpoints
    )
    measures = ["purchases", "costs", "receipts", "bought"]
    running_sums = {
        f"{name}_so_far": name for name in [*measures, "weeks_begun", "weeks_ended"]
    }
    timeline = semi_join(_timeline(ledger), requests, SHOP_KEY)
    cumulative = scan_groups(
        union_by_name([timeline, bounds]),
        SHOP_KEY,
        ["ts", "side"],
        running=running_sums,
    )

    sign = F.col("side")
    signed_weeks = F.when(sign > 0, F.col("weeks_begun_so_far")).otherwise(
        -F.col("weeks_ended_so_far")
    )
    totals = (
        cumulative.filter(sign != 0)
        .groupBy("request_id", "shop_id", "is_valid")
        .agg(
            F.sum(signed_weeks).alias("weeks"),
            *(F.sum(sign * F.col(f"{n}_so_far")).alias(n) for n in measures),
        )
    )
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("bought") == 0, "no_purchases")
        .otherwise("ok")
    )
    return statements.with_balance(totals).select(
        "request_id",
        "shop_id",
        status.alias("status"),
        F.when(status == "ok", F.col("weeks").cast("int")).alias("weeks"),
        *(
            F.when(status == "ok", money.reais(name)).alias(name)
            for name in CASH_MEASURES
        ),
    )
