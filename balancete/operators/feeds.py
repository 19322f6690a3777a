"""Change feed operators: batching by arrival time and resolving conflicting edits to an entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.dates import timestamp_ntz_literal
from balancete.sources.ledger import entry_fields
from balancete.sources.sheets import PURCHASES

EDIT_KINDS = ("insert", "update", "delete")
EDIT_ORDER = ("edited_at", "edit_id")


def split_by_arrival_time(
    feed: DataFrame, arrival_col: str, count: int
) -> list[DataFrame]:
    """Split the feed into `count` batches covering equal intervals of arrival time, earliest first."""
    if count < 1:
        raise ValueError("A feed needs at least one batch")
    arrival = F.col(arrival_col)
    min_ts, max_ts = feed.agg(F.min(arrival), F.max(arrival)).first()
    if min_ts is None:
        return []
    starts = [
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * index / count)
        for index in range(count)
    ]
    predicates = [
        (arrival >= start) & (arrival < stop) for start, stop in zip(starts, starts[1:])
    ]
    return [
        feed.filter(predicate) for predicate in [*predicates, arrival >= starts[-1]]
    ]


def is_known_edit() -> Column:
    """True for edits with a supported `edit_kind`."""
    return F.col("edit_kind").isin(*EDIT_KINDS)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest supported edit per entry, as ledger fields with `is_delete`.

    Duplicates and input order do not affect the result.
    """
    edit = F.struct(
        *EDIT_ORDER,
        "shop_id",
        (F.col("edit_kind") == "delete").alias("is_delete"),
        *entry_fields(edits, PURCHASES)
    )
    latest_edits = (
        edits.filter(is_known_edit()).groupBy("entry_id").agg(F.max(edit).alias("edit"))
    )
    return latest_edits.select("entry_id", "edit.*")
