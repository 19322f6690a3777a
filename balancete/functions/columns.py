"""Helpers for building columns and aligning DataFrame schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def lot(*columns: ColumnLike) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1). The result is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def records(field_names: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Build an array of structs with the given field names. Non-Column values become literals."""
    structs = [
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(field_names, row, strict=True)
            )
        )
        for row in rows
    ]
    return F.array(*structs)


def explode_records(
    field_names: Sequence[str], rows: Iterable[Sequence[object]]
) -> Column:
    """Explode each input row into one row per struct built by `records`.

    Unlike a union of projections, this evaluates its input once and preserves its partitioning.
    """
    return F.inline(records(field_names, rows))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, schema: str, *leading_columns: str) -> DataFrame:
    """Select `leading_columns` unchanged, then the schema's columns, cast to its types and null if missing."""
    existing_columns = set(rows.columns)
    return rows.select(
        *leading_columns,
        *(
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ),
    )
