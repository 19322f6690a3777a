"""Build a product catalogue shared by all shops from their free-text item names.

Remarks, lot numbers and pack sizes are removed by regex. No brand list is needed: the product comes first
and many shops enter it unbranded, so a name's stem is the prefix that far more shops use as a standalone name.
Frequent stems become products, and each name is assigned one by longest prefix match, allowing for typos.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.analysis.prices import has_unit_price
from balancete.functions import money
from balancete.functions.columns import ColumnLike
from balancete.functions.text import normalize_text, trimmed
from balancete.operators import spelling
from balancete.operators.filters import filter_dated, filter_named_items
from balancete.operators.joins import look_up
from balancete.operators.ordered import exact_medians
from balancete.operators.totals import sum_columns, totals_by
from balancete.sinks.run import Run
from balancete.sources.ledger import read_purchases
from balancete.sources.tables import has_table, read_table
from balancete.storage import materialize

# A remark is in brackets, or follows a semicolon, an arrow, a spaced dash or a line break.
REMARK_PATTERN = r"(?s)(?<=.)(\([^)]*\)?|([;→\n\r]| - ).*)"
# Pack, size and lot formats in normalized text, and the connectives in compound names ('pao de queijo').
PACK_PATTERN = r"\b(?:pct|pacote|cx|fardo) ?([0-9]{1,4})\b"
SIZE_PATTERN = r"\b([0-9][0-9.,]*) ?(kg|g|ml|l|un)\b"
LOT_OR_SIZE_PATTERN = rf"\blote \S*[0-9]\S*|\ba granel\b|{SIZE_PATTERN}"
CONNECTIVES = ("de", "da", "do", "das", "dos", "em", "com", "sem", "para", "e")

# Maps each unit to (base unit, units per base unit).
BASE_UNITS = {
    "kg": ("kg", 1),
    "g": ("kg", 1000),
    "l": ("l", 1),
    "ml": ("l", 1000),
    "un": ("un", 1),
}
# Without a size in its name, an item's quantity may be packages or kilos, so it is compared only with other such items.
UNSTATED_UNIT = "as typed"

# A longer name is a separate product if its shop count reaches this minimum and exceeds this share of its prefix's.
MIN_STANDALONE_SHOPS = 8
MIN_STANDALONE_SHARE = 0.5
# A typo is corrected only to a name that is this many times more frequent and at least this long.
TYPO_RATIO = 10
MIN_TYPO_LENGTH = 4


def strip_remarks(item: ColumnLike) -> Column:
    """Remove the remarks that follow an item's name."""
    return F.regexp_replace(item, REMARK_PATTERN, " ")


def _parse_unit_size(text_col: str) -> dict[str, Column]:
    """Parse the base `unit` and `unit_size` from a normalized name, e.g. 'arroz 500 g' gives 0.5 'kg'."""
    digits, raw_unit = (
        F.regexp_extract(text_col, SIZE_PATTERN, group) for group in (1, 2)
    )
    # The dot in '1.500' is a thousands separator, except for kilos and litres: no package holds a thousand of those.
    has_thousands_sep = digits.rlike(r"^[1-9][0-9]{0,2}\.[0-9]{3}$") & ~raw_unit.isin(
        "kg", "l"
    )
    number = F.when(has_thousands_sep, F.translate(digits, ".", "")).otherwise(
        F.translate(digits, ",", ".")
    )
    size = F.nullifzero(number.try_cast("decimal(9,3)").cast("double"))
    base_unit, units_per_base = (
        F.coalesce(
            *(
                F.when(raw_unit == name, base[field])
                for name, base in BASE_UNITS.items()
            )
        )
        for field in (0, 1)
    )
    return {
        "unit": F.when(size.isNull(), UNSTATED_UNIT).otherwise(base_unit),
        "unit_size": F.coalesce(size / units_per_base, F.lit(1.0)),
    }


def parse_items(items: DataFrame) -> DataFrame:
    """Parse each `item` into `pack_size`, `unit` and `unit_size`, with the remaining normalized words as `name`."""
    size_unbracketed = F.regexp_replace("item", rf"(?i)\(({SIZE_PATTERN})\)", " $1")
    words = F.regexp_replace(
        F.regexp_replace("text", f"{PACK_PATTERN}|{LOT_OR_SIZE_PATTERN}", " "),
        r"[^\p{L}\p{N}]+",
        " ",
    )
    pack_size = F.nullifzero(F.regexp_extract("text", PACK_PATTERN, 1).try_cast("int"))
    return (
        items.withColumn("text", normalize_text(strip_remarks(size_unbracketed)))
        .withColumn("name", F.coalesce(F.nullif(F.trim(words), F.lit("")), "text"))
        .withColumn("pack_size", F.coalesce(pack_size, F.lit(1)))
        .withColumns(_parse_unit_size("text"))
        .drop("text")
    )


def _explode_prefixes(names: DataFrame) -> DataFrame:
    """Return one row per word prefix (`opening`), including the full name, without splitting at a connective."""
    words, count = F.col("words"), F.col("count")
    splits_phrase = F.get(words, count).isin(*CONNECTIVES) | F.get(
        words, count - 1
    ).isin(*CONNECTIVES)
    return (
        names.withColumn("words", F.split("name", " "))
        .withColumn("count", F.explode(F.sequence(F.lit(1), F.size(words))))
        .filter((count == F.size(words)) | ~splits_phrase)
        .withColumn("opening", F.array_join(F.slice(words, 1, count), " "))
        .drop("words", "count")
    )


def _select_stems(prefixes: DataFrame, names: DataFrame) -> DataFrame:
    """Select each name's `stem`: the prefix most shops use as a full name, or the name itself if common enough."""
    standalone_counts = names.select(
        F.col("name").alias("opening"), F.col("shops").alias("bare_shops")
    )
    best_prefix = F.min_by("opening", F.struct(-F.col("bare_shops"), "opening"))
    is_standalone = (F.col("shops") >= MIN_STANDALONE_SHOPS) & (
        F.col("shops") > F.max("bare_shops") * MIN_STANDALONE_SHARE
    )
    return (
        look_up(prefixes, standalone_counts, ["opening"])
        .groupBy("name", "shops", "entries")
        .agg(F.when(is_standalone, F.col("name")).otherwise(best_prefix).alias("stem"))
    )


def _match_prefixes_to_stems(prefixes: DataFrame, stems: DataFrame) -> DataFrame:
    """Match each prefix to a frequent stem, preferring an exact match unless a fuzzy match is far more frequent."""
    frequent_stems = (
        stems.groupBy("stem")
        .agg(*sum_columns("entries"))
        .filter(F.col("entries") >= TYPO_RATIO)
    )
    unique_prefixes = prefixes.select("opening").distinct()
    exact_matches = unique_prefixes.join(
        frequent_stems, F.col("opening") == F.col("stem")
    )

    eligible_stems = frequent_stems.filter(F.length("stem") >= MIN_TYPO_LENGTH)
    length = F.length("stem")
    most_frequent = F.max(F.struct("entries", "stem")).alias("commonest")
    targets = (
        spelling.explode_deletion_variants(eligible_stems, "stem")
        .groupBy("rest")
        .agg(most_frequent)
    )
    # Only prefixes within one character of a target's length can match, so this skips most of the work on long strings.
    lengths = eligible_stems.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    probes = spelling.explode_deletion_variants(
        unique_prefixes.join(lengths, F.length("opening") == F.col("length")), "opening"
    )
    fuzzy_matches = probes.join(targets, "rest").select("opening", "commonest.*")

    weight = F.col("entries") * F.when(
        F.col("opening") == F.col("stem"), TYPO_RATIO
    ).otherwise(1)
    best_stem = F.min_by("stem", F.struct(-weight, "stem")).alias("reading")
    return exact_matches.unionByName(fuzzy_matches).groupBy("opening").agg(best_stem)


def match_items(purchases: DataFrame) -> DataFrame:
    """Match each trimmed item to a `product`, with its `pack_size`, `unit`, `unit_size` and `entries`.

    `matched_by` is 'name' for an exact match, 'opening' for a prefix match, or 'typo' for a fuzzy match.
    """
    usage_counts = [
        F.count_distinct("shop_id").alias("shops"),
        F.count("*").alias("entries"),
    ]
    items = materialize(
        parse_items(filter_named_items(purchases).groupBy("item").agg(*usage_counts))
    )
    names = items.groupBy("name").agg(
        F.max("shops").alias("shops"), *sum_columns("entries")
    )
    stems = materialize(_select_stems(_explode_prefixes(names), names))
    prefixes = _explode_prefixes(stems)
    longest_match = F.max_by(
        "reading", F.when(F.isnotnull("reading"), F.length("opening"))
    )
    products = (
        look_up(
            prefixes, _match_prefixes_to_stems(prefixes, stems), ["opening"], "left"
        )
        .groupBy("name", "stem")
        .agg(F.coalesce(longest_match, "stem").alias("product"))
    )
    name, product = F.col("name"), F.col("product")
    matched_by = F.when(name == product, "name").when(
        name.startswith(F.concat(product, F.lit(" "))), "opening"
    )
    return items.join(products, "name").select(
        "item",
        "product",
        "pack_size",
        "unit",
        "unit_size",
        matched_by.otherwise("typo").alias("matched_by"),
        "entries",
    )


def get_labelled_pairs(checks: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the manually labelled pairs of trimmed names, with their `same_product` label and matched products.

    Pairs are deduplicated regardless of order and labelled by majority vote. Pairs with tied or only unsure votes
    are dropped, as are those whose names are equal, null or missing from `matches`.
    """
    item_a = trimmed("item_a")
    item_b = trimmed("item_b")
    vote_margin = F.count_if("same_product") - F.count_if(~F.col("same_product"))
    pairs = (
        checks.filter(item_a != item_b)
        .groupBy(
            F.least(item_a, item_b).alias("item_a"),
            F.greatest(item_a, item_b).alias("item_b"),
        )
        .agg((F.nullifzero(vote_margin) > 0).alias("same_product"))
        .dropna()
    )
    for side in "ab":
        products = matches.selectExpr(
            f"item AS item_{side}", f"product AS product_{side}"
        )
        pairs = look_up(pairs, products, [f"item_{side}"])
    return pairs.select("item_a", "item_b", "same_product", "product_a", "product_b")


def match_accuracy(labelled_pairs: DataFrame) -> DataFrame:
    """Return one row with the number of labelled pairs and the match `precision` and `recall` (null if undefined)."""
    is_actual_match = F.col("same_product")
    is_predicted_match = F.col("product_a") == F.col("product_b")
    true_positives = F.count_if(is_actual_match & is_predicted_match)
    return labelled_pairs.agg(
        F.count("*").alias("pairs"),
        F.try_divide(true_positives, F.count_if(is_predicted_match)).alias("precision"),
        F.try_divide(true_positives, F.count_if(is_actual_match)).alias("recall"),
    )


def compare_prices(purchases: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each shop's yearly price per kilo, litre or piece of a product, over all pack sizes, with the median."""
    market_keys = ["product", "unit", "year"]
    item_totals = totals_by(
        filter_named_items(filter_dated(purchases).filter(has_unit_price())),
        "shop_id",
        "item",
        F.year("ts").alias("year"),
    )
    prices = materialize(
        item_totals.join(matches.drop("entries"), "item")
        .withColumn("millis", F.col("millis") * F.col("pack_size") * F.col("unit_size"))
        .groupBy("shop_id", *market_keys)
        .agg(*sum_columns("millis", "cents"))
        .withColumn("unit_price", money.unit_price())
    )
    return prices.join(
        exact_medians(prices, market_keys, "unit_price"), market_keys
    ).select(
        "shop_id",
        *market_keys,
        money.quantity(),
        money.amount(),
        "unit_price",
        F.col("median").alias("median_price"),
        F.col("size").alias("shops"),
        money.percent(F.col("unit_price") - F.col("median"), "median").alias(
            "premium_pct"
        ),
    )


def match_items_to_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match every item name to a shared product, ignoring brands, packs, lots, remarks and typos.

    If the input has `item_checks`, those labels are used for evaluation only, never for training. Metrics are written
    to `match_accuracy`, and pairs whose label contradicts the match to `disputed_matches`.
    """
    with Run(spark, "match_items_to_products", output_dir) as run:
        matches = run.replace(
            "item_products", match_items(read_purchases(spark, data_dir))
        )
        run.replace(
            "products",
            matches.groupBy("product").agg(
                F.count("*").alias("spellings"), *sum_columns("entries")
            ),
        )
        if has_table(spark, data_dir, "item_checks"):
            labelled_pairs = materialize(
                get_labelled_pairs(read_table(spark, data_dir, "item_checks"), matches)
            )
            run.replace("match_accuracy", match_accuracy(labelled_pairs))
            run.replace(
                "disputed_matches",
                labelled_pairs.filter("same_product != (product_a = product_b)"),
            )
        return matches


def compare_product_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each shop's price per base unit of each matched product with that year's median across shops."""
    with Run(spark, "compare_product_prices", output_dir) as run:
        purchases = read_purchases(spark, data_dir)
        matches = run.replace("item_products", match_items(purchases))
        return run.replace("product_prices", compare_prices(purchases, matches))
