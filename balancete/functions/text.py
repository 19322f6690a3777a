"""Cleaning and normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column

# Characters with the Unicode White_Space property. By default, Spark's trim removes only the ASCII space.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def trimmed(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming by a set of characters is slow, so it is skipped for text that starts and ends with visible ASCII.
    """
    text = as_column(text)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    has_visible_ascii_ends = F.ascii(text).between(
        ord("!"), ord("~")
    ) & last_byte.between(b"!", b"~")
    return F.when(has_visible_ascii_ends, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE_CHARS))
    )


def _has_content(text: ColumnLike) -> Column:
    return as_column(text).rlike(r"\P{IsWhite_Space}")


def is_blank(text: ColumnLike) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~F.coalesce(_has_content(text), F.lit(False))


def null_if_blank(text: ColumnLike) -> Column:
    """Return the text unchanged, or null if it is blank."""
    return F.when(_has_content(text), as_column(text))


def trim_to_null(text: ColumnLike) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return F.when(_has_content(text), trimmed(text))


def normalize_text(text: ColumnLike) -> Column:
    """Strip accents, lowercase, and trim and collapse whitespace. Null becomes ''.

    Spark SQL has no Unicode normalizer, so non-ASCII text is decomposed by the bundled ICU library.
    Spark treats such calls as non-deterministic: select the result as a column before joining or
    aggregating on it, and apply filters first if they should be pushed down to the scan.
    """
    text = F.coalesce(as_column(text), F.lit(""))
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    is_ascii = F.octet_length(text) == F.length(text)
    unaccented = F.when(is_ascii, text).otherwise(
        F.regexp_replace(decomposed, r"\p{M}+", "")
    )
    return F.lower(F.trim(F.regexp_replace(unaccented, r"\p{IsWhite_Space}+", " ")))
