"""Test column expressions against Python's decimal, fractions, unicodedata and datetime modules."""

import unicodedata
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balancete.functions import dates, labels, money, periods, text

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def batches_of(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=120)


def evaluate(spark, column, data_type: str, values) -> list:
    """Evaluate the expression with each value as column `x` and return the results in input order."""
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


def assert_evaluates_to(spark, column, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column, data_type, cases))) == cases


def test_parses_amount_strings_to_cents(spark):
    valid = {
        **{
            "12.5": 1250,
            " +7.00 ": 700,
            "4.03E+02": 40300,
            ".5": 50,
            "5.": 500,
            "0e50": 0,
            "1e-999999999": 0,
        },
        **{
            "1.005": 101,
            "-1.005": -101,
            "1.00499999999999999999": 100,
            "9999999999999999.99": 10**18 - 1,
        },
    }
    invalid = [
        "1,50",
        "R$ 9,00",
        "NaN",
        "inf",
        "",
        ".",
        "1e",
        "\t1",
        "1\n",
        "١٢",
        "1d",
        "0x10",
        "1e16",
        None,
    ]
    too_large = ["9999999999999999.995", "1e2147483647"]
    assert_evaluates_to(
        spark,
        money.scaled_text("x", 2),
        "string",
        valid | dict.fromkeys(invalid + too_large),
    )


@batch_settings
@given(
    batches_of(
        st.integers(-(10**14), 10**14).map(lambda n: n * 5 / 1000)
        | st.floats(-1e12, 1e12)
    )
)
def test_doubles_round_half_up_to_cents_using_decimal_repr(spark, values):
    expected = [
        int(Decimal(repr(value)).scaleb(2).to_integral_value(ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(spark, money.scaled_number("x", 2), "double", values) == expected


def test_non_finite_and_out_of_range_doubles_become_null(spark):
    values = [float("nan"), float("inf"), float("-inf"), 1e16, 1e308, None]
    assert evaluate(spark, money.scaled_number("x", 2), "double", values) == [None] * 6


def test_currency_formats(spark):
    formatters = [labels.brl, labels.grouped, labels.plain, labels.brl_whole]
    cases = {
        -123450: ["R$ -1.234,50", "-1,234.50", "-1234.50", "R$ -1,234"],
        -30: ["R$ -0,30", "-0.30", "-0.30", "R$ -0"],
        0: ["R$ 0,00", "0.00", "0.00", "R$ 0"],
        99999950: ["R$ 999.999,50", "999,999.50", "999999.50", "R$ 1,000,000"],
        None: [None] * 4,
    }
    assert_evaluates_to(
        spark,
        F.array(*(formatter(money.reais("x")) for formatter in formatters)),
        "bigint",
        cases,
    )


def test_format_quantity_strips_trailing_zeros(spark):
    cases = {
        30000: "30",
        0: "0",
        -1250: "-1.25",
        1: "0.001",
        100100: "100.1",
        10**15: "1000000000000",
    }
    assert_evaluates_to(
        spark, labels.format_quantity(money.millis_to_quantity("x")), "bigint", cases
    )


@batch_settings
@given(
    batches_of(
        st.tuples(
            st.integers(-(10**7), 10**7), st.sampled_from([2000, -10000, 3, 10**11])
        )
    )
)
def test_format_percent_matches_exact_arithmetic(spark, pairs):
    def expected_label(numerator, denominator):
        tenths = abs(round(Fraction(1000 * numerator, denominator)))
        return f"{'-' * (numerator * denominator < 0)}{tenths // 10}.{tenths % 10}%"

    column = labels.format_percent(money.percent("x.part", "x.whole"))
    assert evaluate(spark, column, "struct<part: bigint, whole: bigint>", pairs) == [
        expected_label(*p) for p in pairs
    ]


def test_labels_match_spark_builtin_formatters(spark):
    cents_df = spark.range(-101, 102).select(
        "id", F.explode(F.lit([0, 10**5, -(10**5), 10**8, -(10**8)])).alias("edge")
    )
    df = cents_df.select(
        money.reais(F.col("id") + F.col("edge")).alias("reais"),
        ((F.col("id") + F.col("edge")) / 40).alias("pct"),
        F.make_date(F.col("id") * 100, F.pmod("id", 12) + 1, F.lit(15)).alias("ts"),
    )
    formatted_pct = F.replace(
        F.format_number(F.col("pct").cast("decimal(38,17)"), 1), F.lit(",")
    )
    pairs = [
        (labels.grouped("reais"), F.format_number("reais", 2)),
        (labels.grouped(F.col("reais") / 2), F.format_number(F.col("reais") / 2, 2)),
        (
            labels.brl("reais"),
            labels.concat_text(
                "R$ ", F.translate(F.format_number("reais", 2), ",.", ".,")
            ),
        ),
        (labels.format_percent("pct"), labels.concat_text(formatted_pct, "%")),
        (labels.short_month_label("ts"), F.date_format("ts", "M/yyyy")),
        (periods.month_period(), F.date_format("ts", "yyyy-MM")),
        (periods.year_period(), F.date_format("ts", "yyyy")),
    ]
    actual_cols, expected_cols = zip(*pairs)
    assert df.select(*actual_cols).collect() == df.select(*expected_cols).collect()


def test_month_names(spark):
    assert_evaluates_to(
        spark,
        labels.month_name("x"),
        "int",
        {3: "Março", 12: "Dezembro", 13: "Mês 13", 0: "Mês 0", None: None},
    )


@batch_settings
@given(
    batches_of(
        st.text(
            "aZçÃéİñŁß한ﬁ☕🧾1 \t\n\xa0\x85\N{EM SPACE}\N{COMBINING TILDE}\N{ZERO WIDTH SPACE}",
            max_size=8,
        )
    )
)
def test_trims_and_normalizes_text(spark, values):
    def normalize(value):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", value)
            if not unicodedata.category(c).startswith("M")
        )
        return " ".join("".join(base_chars).lower().split())

    actual = evaluate(
        spark, F.array(text.trimmed("x"), text.normalize_text("x")), "string", values
    )
    assert actual == [[value.strip(), normalize(value)] for value in values]


def test_parses_date_strings(spark):
    valid = {
        "2025-03-04": datetime(2025, 3, 4),
        "3/4/2025": datetime(2025, 3, 4),
        "2024-09-08T00:30:00": datetime(
            2024, 9, 8, 0, 30
        ),  # Falls in a DST gap in the session time zone
    }
    invalid = [
        "13/04/2025",
        "2025-02-29",
        "2025-3-4",
        "0000-01-01",
        "2025-03-04 23:59:60",
        "2025-03-04Z",
        "2025",
    ]
    assert_evaluates_to(
        spark, dates.parse_date("x"), "string", valid | dict.fromkeys(invalid)
    )
    assert_evaluates_to(
        spark,
        dates.parse_date("x", True),
        "string",
        {"3/4/2025": datetime(2025, 4, 3), "4/13/2025": None},
    )


def test_parses_excel_serial_dates(spark):
    cases = {
        1.0: datetime(1900, 1, 1),
        61.0: datetime(1900, 3, 1),
        45000.9999999: datetime(2023, 3, 16),
    }
    assert_evaluates_to(
        spark,
        dates.parse_excel_serial_date("x", F.lit(False)),
        "double",
        cases | dict.fromkeys([-1.0, 1e30]),
    )
    assert_evaluates_to(
        spark,
        dates.parse_excel_serial_date("x", F.lit(True)),
        "double",
        {0.5: datetime(1904, 1, 1, 12)},
    )


def test_week_keys_for_every_day_over_six_years(spark):
    days = [date(2020, 12, 20) + timedelta(offset) for offset in range(2200)]
    key_funcs = [
        periods.monday_week,
        periods.sunday_week,
        periods.prior_sunday_week,
        periods.iso_week,
    ]
    actual = evaluate(
        spark, F.struct(*(key_func("x") for key_func in key_funcs)), "date", days
    )
    for day, (monday, sunday, prior_sunday, iso_week) in zip(days, actual):
        assert monday.weekday() == 0 and 0 <= (day - monday).days < 7
        assert sunday.weekday() == 6 and 0 <= (day - sunday).days < 7
        assert prior_sunday.weekday() == 6 and 0 < (day - prior_sunday).days <= 7
        assert iso_week == day.isocalendar().week
