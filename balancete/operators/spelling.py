"""Fuzzy matching of names at edit distance 1, without pairwise comparison.

Two such names become equal once the differing character is deleted, so each name is expanded into
its single-character deletion variants and matches are found by grouping on the variant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.text import normalize_text
from balancete.operators.components import connected_components
from balancete.operators.joins import look_up
from balancete.storage import fits_in_tasks, materialize, repartition_if_small


def with_folded(rows: DataFrame, column: str) -> DataFrame:
    """Apply `normalize_text` to a column. It is expensive, so it runs once per distinct value and is joined back."""
    raw = rows.withColumn("_typed", F.coalesce(column, F.lit(""))).drop(column)
    spellings = materialize(
        raw.select("_typed").distinct().withColumn(column, normalize_text("_typed"))
    )
    # If the lookup is too large to broadcast, use a shuffle hash join to avoid sorting skewed keys.
    lookup = (
        spellings if fits_in_tasks(spellings, 1 / 8) else spellings.hint("shuffle_hash")
    )
    return raw.join(lookup, "_typed").drop("_typed")


def rank_by_frequency(names: DataFrame) -> DataFrame:
    """Assign each name an increasing `id`, ordered by `entries` descending and then by `name`.

    The result is materialized immediately so that the ids stay stable if an executor is lost.
    """
    return materialize(
        names.orderBy(F.desc("entries"), "name").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )


def explode_deletion_variants(names: DataFrame, column: str) -> DataFrame:
    """Emit one row per deletion position `gap` (1-based), plus one with `gap` 0 for the unmodified text.

    `rest` is a 128-bit digest of the text with the character at `gap` removed.
    """
    exploded = repartition_if_small(names, column).withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(column)))
    )
    variant = F.when(F.col("gap") == 0, F.col(column)).otherwise(
        F.overlay(column, F.lit(""), "gap", 1)
    )
    return exploded.withColumn("rest", F.unhex(F.md5(variant)))


def _filter_match_candidates(names: DataFrame) -> DataFrame:
    """Filter out most lot numbers and long remarks using four blocking keys per name instead of one per character.

    Matching names have the same digits, and one edit leaves the shorter name's first or last half intact.
    """
    name, digits = F.col("name"), F.col("digits")
    blocking_keys = [
        F.xxhash64(
            digits,
            F.lit(substring_fn.__name__),
            length,
            substring_fn(name, (length / 2).cast("int")),
        )
        for length in (F.length(name), F.length(name) - 1)
        for substring_fn in (F.left, F.right)
    ]
    name_keys = names.withColumn(
        "digits", F.regexp_replace(name, "[^0-9]+", "")
    ).select("id", F.explode(F.array(*blocking_keys)).alias("half"))
    shared_keys = name_keys.groupBy("half").count().filter(F.col("count") > 1)
    return names.join(
        look_up(name_keys, shared_keys, ["half"], "left_semi"), "id", "left_semi"
    )


def find_one_edit_pairs(names: DataFrame, min_length: int) -> DataFrame:
    """Return enough id pairs to connect all names that differ by one insertion, deletion or substitution.

    Both names need at least `min_length` characters, and edits to digits are excluded. Matches link to one
    representative rather than pairwise. A window holds at most one name per position and character.
    """
    position = F.col("gap")
    is_digit = F.substring("name", position, 1).between("0", "9")
    candidates = _filter_match_candidates(names.filter(F.length("name") >= min_length))
    variants = explode_deletion_variants(candidates, "name").filter(
        (position == 0) | ~is_digit
    )
    shorter_id = F.min(F.when(position == 0, F.col("id"))).over(
        Window.partitionBy("rest").orderBy("gap")
    )
    same_length_id = F.min("id").over(Window.partitionBy("rest", "gap"))
    return variants.withColumn("shorter", shorter_id).select(
        "id", F.coalesce("shorter", same_length_id).alias("other")
    )


def with_canonical(names: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each connected component's `canonical` name and `cluster_size` to the output of `rank_by_frequency`."""
    components = connected_components(edges)
    clusters = (
        components.groupBy("root")
        .agg((F.count("*") + 1).alias("cluster_size"))
        .join(
            names.select(F.col("id").alias("root"), F.col("name").alias("canonical")),
            "root",
        )
    )
    names_with_root = names.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    members = look_up(
        names_with_root.withColumn("root", F.coalesce("root", "id")),
        clusters,
        ["root"],
        "left",
    )
    return members.withColumn("canonical", F.coalesce("canonical", "name")).fillna(
        1, ["cluster_size"]
    )
