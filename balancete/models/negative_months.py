"""Predict the risk of a negative monthly balance with one logistic regression over all shops' monthly histories."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.periods import month_index
from balancete.operators import statements
from balancete.operators.totals import pivot_monthly_by_sheet
from balancete.sinks.run import Run
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import CASH_SHEETS
from balancete.storage import materialize

# A month is full if its entries span at least this many days. Entries that stop early suggest the shop is closing.
FULL_MONTH_DAYS = 20
INACTIVITY_CUTOFF_DAY = 24


def build_history_features(ledger: DataFrame) -> DataFrame:
    """Build `features` for each active month that follows an active month, using only earlier months.

    A month's margin is its balance divided by its gross cash flow, so it ranges from -1 to 1 for any shop size.
    Shop baselines use only full months, because sparse and opening months are not representative.
    """
    shop_window = Window.partitionBy("shop_id").orderBy("month_no")
    history = shop_window.rangeBetween(Window.unboundedPreceding, -1)
    prev_month = shop_window.rangeBetween(-1, -1)
    is_full_month = F.col("last_day") - F.col("first_day") >= FULL_MONTH_DAYS

    def sum_over_full_months(value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(is_full_month, value)).over(history))

    def smoothed_share(value: Column, other: Column) -> Column:
        return (value + 1) / (value + other + 2)

    prior_month_count = F.count("*").over(history)
    full_month_count = sum_over_full_months(F.lit(1))

    def compare_to_baseline(measure: str) -> Column:
        return smoothed_share(
            F.sum(F.abs(measure)).over(prev_month) * full_month_count,
            sum_over_full_months(F.abs(measure)),
        )

    features = [
        sum_over_full_months(F.tanh(F.col("margin") * 10)) / (full_month_count + 2),
        F.sum("margin").over(prev_month),
        compare_to_baseline("receipts"),
        compare_to_baseline("purchases"),
        smoothed_share(
            F.sum(F.abs("costs")).over(history), F.sum(F.abs("receipts")).over(history)
        ),
        (F.max("last_day").over(prev_month) < INACTIVITY_CUTOFF_DAY).cast("double"),
        1 / (prior_month_count + 1),
    ]
    day_bounds = {
        "first_day": F.dayofmonth(F.min("ts")),
        "last_day": F.dayofmonth(F.max("ts")),
    }
    gross_flow = F.abs("receipts") + F.abs("purchases") + F.abs("costs")
    return (
        statements.with_balance(
            pivot_monthly_by_sheet(ledger, CASH_SHEETS, **day_bounds)
        )
        .withColumns(
            {
                "month_no": month_index("month_start"),
                "margin": F.zeroifnull(F.try_divide("balance", gross_flow)),
                "was_negative": F.col("balance") < 0,
            }
        )
        .withColumns(
            {
                "features": F.array(*features),
                "record": (F.count_if("was_negative").over(history) + 0.5)
                / (prior_month_count + 1),
                "follows": F.count("*").over(prev_month) > 0,
            }
        )
        .filter("follows")
        .select(
            "shop_id", "month_start", "period", "was_negative", "record", "features"
        )
    )


def predict_risk(ledger: DataFrame, start: date, months: int) -> DataFrame:
    """Predict `risk` for `months` months from `start`, training only on earlier months.

    The regression needs both classes in the training data. Otherwise, the risk falls back to `record`,
    the shop's smoothed historical rate of negative months.
    """
    start_month = F.trunc(F.lit(start), "month")
    is_training = F.col("month_start") < start_month
    was_negative = F.col("was_negative")
    examples = materialize(
        build_history_features(ledger).filter(
            F.col("month_start") < F.add_months(start_month, months)
        )
    )
    class_counts = (
        examples.filter(is_training)
        .agg(F.count_if(was_negative), F.count_if(~was_negative))
        .first()
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": was_negative.cast("double"),
        }
    )
    scored = examples.filter(~is_training)
    risk = F.col("record")
    if all(class_counts):
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            examples.filter(is_training)
        )
        scored = model.transform(scored)
        risk = vector_to_array(F.col("probability"))[1]
    return scored.select("shop_id", "period", "was_negative", risk.alias("risk"))


def held_out_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the counts of scored and negative months, and the ROC AUC if both classes occur."""
    labelled = scored.select(
        "risk", F.col("was_negative").cast("double").alias("label")
    )
    area_under_roc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        labelled
    )
    month_count = F.count("*")
    negative_count = F.count_if("was_negative")
    auc = F.when((negative_count > 0) & (negative_count < month_count), area_under_roc)
    return scored.agg(
        month_count.alias("months"),
        negative_count.alias("negative_months"),
        auc.alias("auc"),
    )


def predict_negative_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = date(2025, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Predict each shop's risk of a negative balance next month, and write model metrics to `negative_month_auc`."""
    with Run(spark, "predict_negative_month", output_dir) as run:
        scored = run.replace(
            "negative_month_risk",
            predict_risk(read_ledger(spark, data_dir, CASH_SHEETS), start, months),
        )
        run.replace("negative_month_auc", held_out_auc(scored))
        return scored
