"""Predict a purchase's category from its item name.

Names seen in training get their most frequent category. Unseen names are classified with naive Bayes
on character n-grams, which is robust to typos and new brands. The model is a table of counts, so it
supports any number of categories. Training and prediction both operate on distinct names, weighted by
entry count, so only the final joins process individual purchases.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.columns import conform_to_schema
from balancete.functions.dates import timestamp_ntz_literal
from balancete.functions.text import normalize_text, is_blank
from balancete.models.products import strip_remarks
from balancete.operators.joins import look_up
from balancete.operators.spelling import with_folded
from balancete.operators.totals import sum_columns
from balancete.sinks.run import Run
from balancete.sources.ledger import read_purchases
from balancete.storage import materialize

SUGGESTION_SCHEMA = "item string, predicted string, confidence double, baseline string"

# Additive smoothing: the pseudocount added to every n-gram in every category.
SMOOTHING = 0.01


def _with_training_labels(purchases: DataFrame) -> DataFrame:
    """Add the normalized category as `actual`, and flag labelled entries before the cut-off as `is_training`."""
    labelled = with_folded(purchases, "category").withColumn(
        "actual", F.nullif("category", F.lit(""))
    )
    return labelled.withColumn("is_training", F.col("is_early") & F.isnotnull("actual"))


def _most_frequent_category(training: DataFrame, key: str) -> DataFrame:
    """Return each key's most frequent category as `choice`, with its count (`votes`) and the key's total `entries`.

    Ties go to the category that sorts first.
    """
    counts = training.groupBy(key, "actual").agg(F.sum("entries").alias("votes"))
    return counts.groupBy(key).agg(
        F.min_by("actual", F.struct(-F.col("votes"), "actual")).alias("choice"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("entries"),
    )


def _normalized_item_text() -> Column:
    """Build the classifier input from a name: strip remarks, replace numbers with 0, and add a start marker."""
    cleaned = F.trim(F.regexp_replace(strip_remarks("name"), "[0-9]+", "0"))
    return F.concat(F.lit("^^"), cleaned, F.lit(" ")).alias("wording")


def _explode_char_ngrams() -> Column:
    return F.explode(
        F.array_distinct(F.regexp_extract_all("wording", F.lit("(?=(.{4}))."), 1))
    ).alias("run")


def _classify_texts(texts: DataFrame, training: DataFrame) -> DataFrame:
    """Return each text's most likely category as `guess`, with its probability as `certainty`.

    Only categories that share an n-gram with the text are considered. Each score starts by treating all n-grams
    as unseen, then adds a correction for each one seen in the category, so only nonzero counts are stored or joined.
    """
    examples = training.groupBy(_normalized_item_text(), "actual").agg(
        *sum_columns("entries")
    )
    counts = materialize(
        examples.select("actual", "entries", _explode_char_ngrams())
        .groupBy("run", "actual")
        .agg(*sum_columns("entries"))
    )
    smoothing_total = SMOOTHING * counts.select("run").distinct().count()
    unseen_log_probs = counts.groupBy("actual").agg(
        F.log(SMOOTHING / (F.sum("entries") + smoothing_total)).alias("unseen")
    )
    priors = (
        training.groupBy("actual")
        .agg(F.log(F.sum("entries")).alias("prior"))
        .join(unseen_log_probs, "actual")
    )

    text_window = Window.partitionBy("wording")
    score = F.col("score")
    ngrams = texts.select("wording", _explode_char_ngrams()).withColumn(
        "runs", F.count("*").over(text_window)
    )
    return (
        ngrams.join(counts, "run")
        .groupBy("wording", "runs", "actual")
        .agg(F.sum(F.log1p(F.col("entries") / SMOOTHING)).alias("seen"))
        .transform(look_up, priors, ["actual"])
        .withColumn(
            "score",
            F.round(
                F.col("prior") + F.col("runs") * F.col("unseen") + F.col("seen"), 9
            ),
        )
        .withColumn("odds", F.exp(score - F.max(score).over(text_window)))
        .groupBy("wording")
        .agg(
            F.min_by("actual", F.struct(-score, "actual")).alias("guess"),
            (1 / F.sum("odds")).alias("certainty"),
        )
    )


def count_item_names(purchases: DataFrame, cut_off: datetime) -> DataFrame:
    """Count `entries` per raw item name, with its normalized `name`, `actual` category and `is_training` flag."""
    is_early = (F.col("saved_at") < timestamp_ntz_literal(cut_off)).alias("is_early")
    raw_counts = purchases.groupBy("item", "category", is_early).agg(
        F.count("*").alias("entries")
    )
    return (
        _with_training_labels(raw_counts)
        .withColumn("name", normalize_text("item"))
        .filter(~is_blank("item"))
    )


def suggest_categories(item_counts: DataFrame) -> DataFrame:
    """Return `predicted`, `confidence` and a `baseline` prediction for each item with entries outside the training set.

    The baseline is the most frequent training category for the exact spelling, or else the most frequent overall.
    """
    training = item_counts.filter("is_training")
    category_counts = (
        training.groupBy("actual")
        .agg(*sum_columns("entries"))
        .orderBy(F.desc("entries"), "actual")
    )
    majority_class = category_counts.first()
    if majority_class is None:
        return conform_to_schema(item_counts.limit(0), SUGGESTION_SCHEMA)
    fallback = F.lit(majority_class.actual)
    fallback_confidence = (
        majority_class.entries / training.agg(*sum_columns("entries")).first().entries
    )

    to_predict = (
        item_counts.filter(~F.col("is_training")).select("item", "name").distinct()
    )
    to_predict = materialize(
        look_up(
            to_predict, _most_frequent_category(training, "name"), ["name"], "left"
        ).select("*", _normalized_item_text())
    )
    predictions = _classify_texts(
        to_predict.filter(F.isnull("choice")).select("wording").distinct(), training
    )
    baseline = _most_frequent_category(training, "item").select(
        "item", F.col("choice").alias("baseline")
    )
    return (
        look_up(to_predict, predictions, ["wording"], "left")
        .join(baseline, "item", "left")
        .select(
            "item",
            F.coalesce("choice", "guess", fallback).alias("predicted"),
            F.coalesce(
                F.col("votes") / (F.col("entries") + 1),
                "certainty",
                F.lit(fallback_confidence),
            ).alias("confidence"),
            F.coalesce("baseline", fallback).alias("baseline"),
        )
    )


def predict_purchase_categories(
    purchases: DataFrame, suggestions: DataFrame, cut_off: datetime
) -> DataFrame:
    """Return the predicted and, if labelled, `actual` category of each non-training purchase with an item name."""
    entries = purchases.withColumn(
        "is_early", F.col("saved_at") < timestamp_ntz_literal(cut_off)
    )
    # Visible ASCII characters survive normalization, so this cheap check filters out nearly all training entries.
    has_ascii_label = F.coalesce(F.col("category").rlike("[!-~]"), F.lit(False))
    return (
        _with_training_labels(entries.filter(~(F.col("is_early") & has_ascii_label)))
        .filter(~F.col("is_training"))
        .join(suggestions, "item")
        .select("entry_id", "actual", "predicted", "confidence")
    )


def held_out_accuracy(item_counts: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled held-out entries and the model and baseline accuracy on them."""
    held_out = item_counts.filter(~F.col("is_training") & F.isnotnull("actual")).join(
        suggestions, "item"
    )
    accuracies = [
        (
            F.sum((F.col(column) == F.col("actual")).cast("int") * F.col("entries"))
            / F.sum("entries")
        ).alias(name)
        for name, column in (
            ("accuracy", "predicted"),
            ("baseline_accuracy", "baseline"),
        )
    ]
    return held_out.agg(*sum_columns("entries"), *accuracies)


def predict_missing_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Predict categories for purchases that are unlabelled or saved on or after `cut_off`, training on the rest.

    `category_accuracy` compares the predictions with a baseline on the held-out purchases that have a label.
    """
    with Run(spark, "predict_missing_category", output_dir) as run:
        purchases = read_purchases(spark, data_dir)
        item_counts = materialize(count_item_names(purchases, cut_off))
        suggestions = run.replace(
            "category_suggestions", suggest_categories(item_counts)
        )
        run.replace("category_accuracy", held_out_accuracy(item_counts, suggestions))
        return run.replace(
            "predicted_categories",
            predict_purchase_categories(purchases, suggestions, cut_off),
        )
