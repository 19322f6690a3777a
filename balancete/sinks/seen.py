"""Track which rows of a growing table have been processed, regardless of timestamps or arrival order.

Ids are stored in bitmap words of 64 consecutive ids. Detecting new rows therefore scans only the id column and
shuffles a small fraction of it, and only the new rows are read in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.sinks.keyed import KeyedTableSpec
from balancete.sinks.run import Run
from balancete.storage import materialize

BITMAP_WORD_KEY = ["_scope", "_first_id"]
SCHEMA = "_scope string, _first_id bigint, _seen bigint, _new bigint"


class SeenIds:
    """Tracks processed ids in one of a run's tables. Ids only need to be unique within a `scope`."""

    def __init__(self, run: Run, name: str, row_id: Column, scope: Column | str = ""):
        self.table = run.keyed(KeyedTableSpec(name, SCHEMA, key=BITMAP_WORD_KEY))
        self._id = row_id
        self._word = {"_scope": F.lit(scope), "_first_id": row_id.bitwiseAND(-64)}
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), row_id.bitwiseAND(63).cast("int")
        )

    def news(self, df: DataFrame) -> DataFrame | None:
        """Return the upserts to `table` that would mark the ids in `df` as seen, or None if there are no new ids."""
        bitmaps_df = (
            df.withColumns(self._word)
            .groupBy(BITMAP_WORD_KEY)
            .agg(F.bit_or(self._bit).alias("_present"))
        )
        before = F.zeroifnull("_seen")
        after = before.bitwiseOR(F.col("_present"))
        changed_df = bitmaps_df.join(self.table.read(), BITMAP_WORD_KEY, "left").filter(
            after != before
        )
        updates_df = materialize(
            changed_df.select(
                *BITMAP_WORD_KEY,
                after.alias("_seen"),
                after.bitwiseXOR(before).alias("_new")
            )
        )
        return None if updates_df.isEmpty() else updates_df

    def new_rows(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the rows that `updates_df` marks as new. A lower bound on their ids is pushed down to the scan."""
        candidates_df = df.filter(
            self._id >= updates_df.agg(F.min("_first_id")).first()[0]
        )
        joined_df = candidates_df.withColumns(self._word).join(
            updates_df, BITMAP_WORD_KEY
        )
        return joined_df.filter(self._bit.bitwiseAND(F.col("_new")) != 0).select(
            *df.columns
        )
