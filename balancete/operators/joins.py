"""Skew-aware joins against lookup tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from balancete import storage


def look_up(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `per_key` so that skewed keys in `rows` are split across tasks.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. An aggregate on
    the join keys keeps its partitioning instead, so a hot key would silently go to a single task.
    Rebalancing `per_key` forces the required shuffle.
    """
    lookup = per_key if storage.fits_in_tasks(rows, 1) else per_key.hint("rebalance")
    return rows.join(lookup, list(keys), how)


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `wanted`."""
    return look_up(rows, wanted.select(*keys).distinct(), keys, "left_semi")
