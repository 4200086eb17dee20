"""Split pages into table blocks and determine each block's section and columns.

A block extends from a header to the next header, title or total on the same page. Its section comes from
the title above it, or is inherited from the statement's previous block, which may be on any earlier page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    last,
    lead,
    lit,
    posexplode_outer,
    struct,
)

from ledgerloom.extraction.layout import DEFAULT_LAYOUT, PAGE_EDGE, PAGE_START, Layout
from ledgerloom.extraction.lines import IS_MARKER, PAGE_KEY, mark_words
from ledgerloom.operators.ordering import forward_fill, with_window_columns
from ledgerloom.schemas import KINDS
from ledgerloom.scratch import materialize

BLOCK_KEY = (*PAGE_KEY, "header_top")
DOCUMENT_ORDER = ("page", "top", "word_seq")
# Maximum number of pages per statement whose table rows are processed by a single task.
PAGES_PER_CHUNK = 256
# Number of bands checked with codegen-friendly comparisons. Any further bands fall back to a slower array search.
TYPICAL_BAND_COUNT = 6


def assign_blocks(
    marked_words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Assign each word from ``mark_words`` to the nearest header at or above it.

    Adds that header's ``header_top`` and ``bands``, and an ``in_body`` flag for words in the block's body.
    For header and body words, ``page_kind`` is the block's section if a title on the same page sets it,
    or null if it depends on earlier pages.
    """
    # Ordering by line_key first does not change the order, and lets Spark reuse the sort from line grouping.
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("line_key", "top")
    running_window = page_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_exprs = {
        "header_top": "max(if(is_header, top, NULL))",
        "bands": "last(bands) IGNORE NULLS",
        "first_header_top": "min(if(is_header, top, NULL))",
        "marker_top": f"max(if({IS_MARKER}, top, NULL))",
        "title_top": "max(if(title IS NULL, NULL, top))",
        "last_title": "last(title) IGNORE NULLS",
    }
    return (
        marked_words.withColumns(
            {
                name: F.expr(expr).over(running_window)
                for name, expr in running_exprs.items()
            }
        )
        .selectExpr(
            "*",
            f"marker_top = header_top AND header_top + {layout.header_gap} < top AND top < {PAGE_EDGE} AS in_body",
            f"if(title_top > least(first_header_top, {PAGE_START}), last_title, NULL) AS page_kind",
        )
        .drop("first_header_top", "marker_top", "title_top", "last_title")
    )


def select_table_words(
    marked_words: DataFrame, layout: Layout, kinds: Sequence[str]
) -> DataFrame:
    """Assign blocks and return all headers, plus body words whose section is in ``kinds`` or not yet known."""
    may_match_kind = col("page_kind").isNull() | col("page_kind").isin(*kinds)
    return assign_blocks(marked_words, layout).filter(
        col("is_header") | (col("in_body") & may_match_kind)
    )


def column_at(bands: str = "bands") -> Column:
    """Return the column name of the band in ``bands`` that contains the word's ``x0``, or null if none does."""
    contains_x0 = "x0 < {0}.right_edge AND {0}.left_edge <= x0".format
    unrolled_bands = (f"get({bands}, {index})" for index in range(TYPICAL_BAND_COUNT))
    cases = " ".join(
        f"WHEN {contains_x0(band)} THEN {band}.column_name" for band in unrolled_bands
    )
    return F.expr(
        f"CASE {cases} ELSE get(filter({bands}, band -> {contains_x0('band')}), 0).column_name END"
    )


def page_chunk() -> Column:
    """Return the index of the row's chunk of consecutive pages, for use with ``with_window_columns``."""
    return floor(col("page") / PAGES_PER_CHUNK)


def forward_fill_sections(rows: DataFrame) -> DataFrame:
    """Add ``kind`` to each header and row by forward-filling ``page_kind`` within each statement."""
    return with_window_columns(
        rows,
        ["source_file"],
        DOCUMENT_ORDER,
        page_chunk(),
        kind=forward_fill(col("page_kind")),
    )


def build_blocks(marked_words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Build one row per block from a materialized subset of ``mark_words`` output that includes every marker."""
    # A total at the same vertical position as a header does not end that header's block, so the header sorts last.
    next_marker_top = lead("top", 1, PAGE_EDGE).over(
        Window.partitionBy(*PAGE_KEY).orderBy("top", "is_header")
    )
    markers = assign_blocks(marked_words.filter(IS_MARKER), layout).withColumn(
        "block_end", next_marker_top
    )
    headers = forward_fill_sections(markers.filter("is_header"))
    return headers.select(*BLOCK_KEY, "kind", "block_end", "bands")


def with_preceding_block(
    words: DataFrame, y_col: str, blocks: DataFrame, gap: float
) -> DataFrame:
    """Attach the nearest block on the page whose header is more than ``gap`` above each word's ``y_col``, or nulls.

    This as-of join uses a union and a forward fill to avoid comparing every word with every block.
    """
    block_struct = struct(*(name for name in blocks.columns if name not in PAGE_KEY))
    block_starts = blocks.select(
        *PAGE_KEY, (col("header_top") + gap).alias(y_col), block_struct.alias("start")
    )
    page_window = Window.partitionBy(*PAGE_KEY).orderBy(y_col, col("start").isNotNull())
    return (
        words.unionByName(block_starts, allowMissingColumns=True)
        .withColumn("block", last("start", ignorenulls=True).over(page_window))
        .filter("start IS NULL")
        .select(*words.drop("bands").columns, "block.*")
    )


def find_blocks(words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per block with its section, end position and whether its rows belong in the ledgers."""
    markers = materialize(mark_words(words, layout).filter(IS_MARKER), "markers")
    is_ledger_kind = coalesce(col("kind").isin(*KINDS), lit(False))
    return build_blocks(markers, layout).select(
        *BLOCK_KEY, "kind", "block_end", is_ledger_kind.alias("kept")
    )


def find_bands(words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per column label in each header, with the horizontal bounds of that column's values."""
    return (
        mark_words(words, layout)
        .filter("is_header")
        .select(
            *PAGE_KEY,
            col("top").alias("header_top"),
            posexplode_outer("bands").alias("index", "band"),
        )
        .select(*BLOCK_KEY, (col("index") + 1).alias("band_no"), "band.*")
    )
