"""Group words into lines and detect table headers, section titles and totals."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    floor,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgerloom.extraction.layout import DEFAULT_LAYOUT, PAGE_EDGE, Layout
from ledgerloom.functions.text import clean_text, match_token

PAGE_KEY = ("source_file", "page")
LINE_KEY = (*PAGE_KEY, "line_key")
# Predicate for the words that ``mark_words`` flags as a header, title or total.
IS_MARKER = "is_header OR title IS NOT NULL OR is_total"


def line_key(top: Column | str = "top") -> Column:
    """Return the grouping key for a line's words: ``top`` rounded to the nearest integer, ties to even."""
    return floor(rint(top))


def group_lines(words: DataFrame) -> DataFrame:
    """Return one row per line, with its word count and its cleaned text from left to right."""
    sorted_words = sort_array(collect_list(struct("x0", "word_seq", "text")))
    return words.groupBy(*PAGE_KEY, line_key().alias("line_key")).agg(
        count("*").alias("word_count"),
        clean_text(array_join(sorted_words["text"], " ")).alias("line_text"),
    )


def mark_words(words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Repartition words by page, and flag those that represent a header, section title or total.

    A header is represented by the leftmost word of its line (``is_header``), which also holds the
    table's ``labels`` and ``bands``. A title is represented by its line's first word in flow order, whose
    ``title`` is the section kind. Each total keyword is flagged individually (``is_total``). Every word gets
    its line's left edge (``line_x0``), topmost total keyword position (``total_top``) and ``on_header_line``.
    """
    # These aggregates need no ordering, but specifying it lets later page-level windows reuse this sort.
    line_window = Window.partitionBy(*LINE_KEY).orderBy("top", "word_seq")
    line_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_aggs = {
        "keywords": "collect_list(if(token IS NULL, NULL, struct(x0, token)))",
        "leftmost": "min(struct(x0, word_seq))",
        "first_seq": "min(word_seq)",
        "total_top": "min(if(is_total, top, NULL))",
    }
    section_kind = coalesce(
        *(when(_line_contains_all(tokens), kind) for kind, tokens in layout.titles)
    )
    return (
        words.repartition(*PAGE_KEY)
        .withColumns(
            {
                "line_key": line_key(),
                "token": match_token(col("text"), layout.vocabulary),
            }
        )
        .withColumn("is_total", col("token").eqNullSafe(layout.total_token))
        .withColumns(
            {
                name: expr(agg_sql).over(line_window)
                for name, agg_sql in line_aggs.items()
            }
        )
        .withColumn("on_header_line", _line_contains_all(layout.header_tokens))
        .selectExpr(
            "*",
            "leftmost.x0 AS line_x0",
            "on_header_line AND word_seq = leftmost.word_seq AS is_header",
        )
        .withColumn(
            "title",
            when(expr("NOT on_header_line AND word_seq = first_seq"), section_kind),
        )
        .withColumn("labels", when(col("is_header"), _header_labels(layout)))
        .withColumn("bands", compute_column_bands("labels"))
        .drop("token", "keywords", "leftmost", "first_seq")
    )


def find_markers(words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per header, section title and total, with the position of the word that represents it."""
    marker_types = array(
        when(col("is_header"), "header"), col("title"), when(col("is_total"), "total")
    )
    markers = mark_words(words, layout).filter(IS_MARKER)
    return markers.select(
        *PAGE_KEY,
        "word_seq",
        explode(array_compact(marker_types)).alias("marker"),
        "top",
    )


def column_for_label(token: Column, layout: Layout) -> Column:
    """Map a header label token to its column name, or null if it is not a label."""
    return try_element_at(
        create_map(*(lit(text) for label in layout.labels for text in label)), token
    )


def compute_column_bands(labels_col: str) -> Column:
    """Compute the horizontal range (band) of each header label in ``labels_col``.

    A band starts at its label, with two exceptions: the first starts at the page's edge, and the last
    starts midway between its label and the previous one because its values are right-aligned.
    """

    def edge_sql(index: str) -> str:
        return f"""CASE {index}
            WHEN 0 THEN 0
            WHEN size({labels_col}) THEN {PAGE_EDGE}
            WHEN size({labels_col}) - 1 THEN ({labels_col}[{index} - 1].x0 + {labels_col}[{index}].x0) / 2
            ELSE {labels_col}[{index}].x0 END"""

    band = f"label.column_name AS column_name, {edge_sql('place')} AS left_edge, {edge_sql('place + 1')} AS right_edge"
    return expr(f"transform({labels_col}, (label, place) -> struct({band}))")


def _line_contains_all(tokens: tuple[str, ...]) -> Column:
    return reduce(and_, (array_contains("keywords.token", token) for token in tokens))


def _header_labels(layout: Layout) -> Column:
    """Return the line's column labels as (x0, column_name) structs, from left to right."""
    labels = transform(
        "keywords",
        lambda word: struct(
            word["x0"].alias("x0"),
            column_for_label(word["token"], layout).alias("column_name"),
        ),
    )
    return sort_array(F.filter(labels, lambda label: label["column_name"].isNotNull()))
