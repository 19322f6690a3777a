"""Render report lines as numbered plain-text pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.labels import concat_text
from balancete.operators.ordered import scan_groups
from balancete.operators.totals import per_book
from balancete.plans.profit import ALL_TIME

DOCUMENT_KEY = ("shop_id", "report", "period")
LINE_SORT_COLUMNS = ("part", "bucket", "section_no", "seq")


@per_book
def paginate(lines: DataFrame, lines_per_page: int) -> DataFrame:
    """Return one row per document and `page`, whose `text` holds the title, headings, lines and footer.

    The footer includes the period because some titles omit the year. A document for a chain of shops can be
    arbitrarily long, so lines are only ever collected per page.
    """
    if lines_per_page < 1:
        raise ValueError("A page needs room for at least one line")
    numbered_df = scan_groups(
        lines.select(*DOCUMENT_KEY, *LINE_SORT_COLUMNS, "title", "heading", "text"),
        DOCUMENT_KEY,
        LINE_SORT_COLUMNS,
        position="line_no",
        overall={"line_count": F.lit(1)},
    )
    page_no, page_count = (
        F.ceil(F.col(name) / lines_per_page).cast("int")
        for name in ("line_no", "line_count")
    )
    pages_df = numbered_df.groupBy(
        *DOCUMENT_KEY, "title", page_no.alias("page"), page_count.alias("pages")
    ).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "heading", "text"))).alias(
            "lines"
        )
    )

    def render_line(line, index):
        is_new_heading = ~line.heading.eqNullSafe(F.get("lines", index - 1).heading)
        return F.concat_ws(
            "\n",
            F.when(is_new_heading, concat_text("\n", line.heading)),
            concat_text("  ", line.text),
        )

    page_label = concat_text("\nPágina ", F.col("page"), " de ", F.col("pages"))
    footer = F.concat_ws(" - ", page_label, F.nullif("period", F.lit(ALL_TIME)))
    text = F.concat_ws("\n", "title", F.transform("lines", render_line), footer)
    return pages_df.select(*DOCUMENT_KEY, "page", "pages", text.alias("text"))
