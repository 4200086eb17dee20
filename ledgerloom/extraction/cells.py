"""Assign table words to rows and columns, and reassemble wrapped cells.

Each date in a table's date column anchors one row, and each word is assigned to the nearest anchor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    last,
    max_by,
    min_by,
    regexp_replace,
    row_number,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgerloom.extraction.blocks import (
    BLOCK_KEY,
    DOCUMENT_ORDER,
    forward_fill_sections,
    column_at,
    page_chunk,
    select_table_words,
)
from ledgerloom.extraction.layout import DEFAULT_LAYOUT, Layout
from ledgerloom.extraction.lines import PAGE_KEY, line_key, mark_words
from ledgerloom.functions.dates import is_date
from ledgerloom.functions.labels import CATEGORY_SEPARATOR, ENVELOPE_SEPARATOR
from ledgerloom.functions.text import clean_text, null_if_empty, distinct_non_empty
from ledgerloom.schemas import KINDS
from ledgerloom.scratch import materialize

CELL_TEXTS = (
    "date_text",
    "payee",
    "category",
    "description",
    "envelope",
    "amount_text",
)


def assign_cells(table_words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``column_name`` and the row's ``anchor_seq`` to each body word from ``select_table_words``.

    The nearest anchor is either the last one above the word or the first one below it, so a single
    ordered pass over the page finds it. Ties go to the upper anchor, then to the earlier one in flow order.
    """
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("line_key", "top", "word_seq")
    # Negate word_seq so that, among anchors with the same top, max() picks the first in flow order.
    anchor = "if(is_anchor, struct(top, -word_seq AS precedence, header_top), NULL)"
    neighbours = {
        "above": F.max("anchor").over(
            page_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "below": expr("lead(anchor) IGNORE NULLS").over(page_window),
    }
    dist_above, dist_below = (
        f"if({side}.header_top = header_top, abs(top - {side}.top), double('inf'))"
        for side in neighbours
    )
    in_range = f"column_name IS NOT NULL AND least({dist_above}, {dist_below}) <= {layout.row_reach}"
    nearest_seq = (
        f"-if({dist_above} <= {dist_below}, above.precedence, below.precedence)"
    )
    return (
        table_words.withColumn("column_name", when(col("in_body"), column_at()))
        .withColumn(
            "is_anchor", col("column_name").eqNullSafe("date") & is_date(col("text"))
        )
        .withColumn("anchor", expr(anchor))
        .withColumns(neighbours)
        .withColumn("anchor_seq", expr(f"if({in_range}, {nearest_seq}, NULL)"))
        .drop("anchor", *neighbours)
    )


def trace_words(words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per word in an expense or income transaction, with its column and anchor."""
    assigned = assign_cells(
        select_table_words(mark_words(words, layout), layout, KINDS), layout
    )
    columns = [*PAGE_KEY, "word_seq", "text", "page_kind", "column_name", "anchor_seq"]
    staged = assigned.filter("is_header OR anchor_seq IS NOT NULL").select(
        *columns, "is_header", "top"
    )
    staged = materialize(staged, "placed_words")
    headers = forward_fill_sections(staged.filter("is_header"))
    anchored = staged.filter("anchor_seq IS NOT NULL")

    # Only words above the page's first title need to inherit their section kind from earlier pages.
    initial_kinds = headers.groupBy(*PAGE_KEY).agg(
        min_by("kind", "top").alias("page_kind")
    )
    inherited = (
        anchored.filter("page_kind IS NULL")
        .drop("page_kind")
        .join(initial_kinds, list(PAGE_KEY))
    )
    traced = anchored.select(*columns).union(inherited.select(*columns))
    return traced.withColumnRenamed("page_kind", "kind").filter(
        col("kind").isin(*KINDS)
    )


def join_cell_words(cell: Column) -> Column:
    """Concatenate a cell's words into one cleaned string."""
    return null_if_empty(clean_text(array_join(cell["text"], " ")))


def join_distinct_lines(cell: Column) -> Column:
    """Concatenate the distinct lines of an envelope cell. Each names an account; several form a transfer route."""
    line_keys = array_distinct(transform(cell, lambda word: line_key(word["top"])))
    line_texts = transform(
        line_keys,
        lambda key: clean_text(
            array_join(
                F.filter(cell, lambda word: line_key(word["top"]) == key)["text"], " "
            )
        ),
    )
    return null_if_empty(array_join(distinct_non_empty(line_texts), ENVELOPE_SEPARATOR))


def join_distinct_phrases(cell: Column) -> Column:
    """Concatenate the distinct names in a category cell. A trailing comma ends a name; a line break does not."""

    def delimit_word(text: Column) -> Column:
        # Cleaned words never contain a newline, so it is a safe delimiter between names.
        delimiter = when(text.rlike(r"(?U),\s*\z"), "\n").otherwise("")
        return concat(clean_text(regexp_replace(text, r",+\z", "")), delimiter)

    joined = array_join(array_remove(transform(cell["text"], delimit_word), ""), " ")
    return null_if_empty(
        array_join(distinct_non_empty(split(joined, " ?\n ?")), CATEGORY_SEPARATOR)
    )


def collect_cell_words(column_name: str) -> Column:
    """Collect a group's words for one table column, in reading order."""
    words = f"collect_list(struct(top, x0, word_seq, text)) FILTER (WHERE column_name = '{column_name}')"
    return expr(f"sort_array({words})")


def assemble_rows(assigned: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the words from ``assign_cells`` into one row of cell texts per anchor, plus one row per header.

    ``top`` and ``word_seq`` come from the anchor or header word. ``extra_keys`` are additional grouping columns.
    """
    # An overprinted date contributes its text to the preceding duplicate's row, but also starts its own row.
    own_row_seq = (
        "if(is_header OR (is_anchor AND word_seq != anchor_seq), word_seq, NULL)"
    )
    cells = (
        collect_cell_words(name).alias(name)
        for name in ("date", "payee", "category", "description", "envelope", "amount")
    )
    group_keys = (*BLOCK_KEY, "is_header", "page_kind", *extra_keys)
    return (
        assigned.withColumn(
            "row_seq", expr(f"explode(array(anchor_seq, {own_row_seq}))")
        )
        .filter("row_seq IS NOT NULL")
        .withColumn("column_name", expr("if(row_seq = anchor_seq, column_name, NULL)"))
        .groupBy(*group_keys, "row_seq")
        .agg(expr("max(if(word_seq = row_seq, top, NULL))").alias("row_top"), *cells)
        .select(
            *group_keys,
            col("row_top").alias("top"),
            col("row_seq").alias("word_seq"),
            join_cell_words(col("date")).alias("date_text"),
            join_cell_words(col("payee")).alias("payee"),
            join_distinct_phrases(col("category")).alias("category"),
            join_cell_words(col("description")).alias("description"),
            join_distinct_lines(col("envelope")).alias("envelope"),
            join_cell_words(col("amount")).alias("amount_text"),
        )
    )


def printed_rows(
    marked: DataFrame, layout: Layout = DEFAULT_LAYOUT, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Materialize all headers from ``mark_words``, plus rows whose page-level section is in ``kinds`` or unknown."""
    annotated = marked.withColumn(
        "header_columns", array_join("labels.column_name", ",")
    )
    assigned = assign_cells(select_table_words(annotated, layout, kinds), layout)
    return materialize(assemble_rows(assigned, "header_columns"), "printed_rows")


def extract_row_texts(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return the cell texts of every row in sections of the given kinds, numbered sequentially per statement.

    Each chunk of pages is processed independently. Per-chunk summaries provide the initial section
    kind and the row number offset for later chunks.
    """
    chunk_key = ["source_file", "chunk"]
    chunk_window = Window.partitionBy(*chunk_key).orderBy(*DOCUMENT_ORDER)
    raw_rows = printed_rows(mark_words(words, layout), layout, kinds).withColumn(
        "chunk", page_chunk()
    )
    raw_rows = raw_rows.withColumn(
        "kind", last("page_kind", ignorenulls=True).over(chunk_window)
    )

    is_data_row = ~col("is_header")
    prior_chunks = Window.partitionBy("source_file").orderBy("chunk")
    prior_chunks = prior_chunks.rowsBetween(Window.unboundedPreceding, -1)
    row_count = col("titled") + when(
        col("opening_kind").isin(*kinds), col("untitled")
    ).otherwise(0)
    chunk_offsets = (
        raw_rows.groupBy(*chunk_key)
        .agg(
            max_by("kind", struct(*DOCUMENT_ORDER)).alias("closing_kind"),
            count_if(is_data_row & col("kind").isin(*kinds)).alias("titled"),
            count_if(is_data_row & col("kind").isNull()).alias("untitled"),
        )
        .withColumn(
            "opening_kind", last("closing_kind", ignorenulls=True).over(prior_chunks)
        )
        .select(
            *chunk_key,
            "opening_kind",
            F.sum(row_count).over(prior_chunks).alias("rows_before"),
        )
        .filter("rows_before IS NOT NULL")
    )
    rows = raw_rows.join(chunk_offsets, chunk_key, "left").withColumn(
        "kind", coalesce("kind", "opening_kind")
    )
    seq = row_number().over(chunk_window) + zeroifnull("rows_before")
    rows = rows.filter(is_data_row & col("kind").isin(*kinds))
    return rows.select("source_file", seq.alias("seq"), "page", "kind", *CELL_TEXTS)
