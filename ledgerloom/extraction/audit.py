"""Audit extraction for rejected, missed or possibly misparsed rows, and reconcile it with the printed totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    last,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from ledgerloom.extraction.blocks import (
    BLOCK_KEY,
    build_blocks,
    forward_fill_sections,
    column_at,
    assign_blocks,
    with_preceding_block,
)
from ledgerloom.extraction.cells import (
    assemble_rows,
    assign_cells,
    printed_rows,
    extract_row_texts,
)
from ledgerloom.extraction.layout import DEFAULT_LAYOUT, Layout
from ledgerloom.extraction.lines import (
    IS_MARKER,
    LINE_KEY,
    PAGE_KEY,
    column_for_label,
    mark_words,
)
from ledgerloom.extraction.transactions import with_typed_values
from ledgerloom.functions.amounts import ROUBLE, extract_number, total
from ledgerloom.functions.dates import is_date
from ledgerloom.functions.text import normalise_token
from ledgerloom.operators.merging import find_duplicate_rows
from ledgerloom.operators.skew import lookup
from ledgerloom.operators.tagging import explode_failure_reasons
from ledgerloom.schemas import EXTRACTION_REJECTS, KINDS, TOTAL
from ledgerloom.scratch import materialize


def rejected_rows(words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per extracted row and validation error that would fail a load.

    A single error rejects the statement for that ledger, so ``rows_blocked`` counts all rows of that file and kind.
    """
    rows = with_typed_values(extract_row_texts(words, layout))
    failure_rules = {
        "bad_date": expr("txn_date IS NULL"),
        "missing_amount": expr("amount_text IS NULL"),
        "bad_amount": expr("amount_text IS NOT NULL AND amount IS NULL"),
    }
    row_counts = rows.groupBy("source_file", "kind").agg(
        count("*").alias("rows_blocked")
    )
    return lookup(
        explode_failure_reasons(rows, failure_rules),
        row_counts,
        ["source_file", "kind"],
    ).select(*EXTRACTION_REJECTS.schema.names)


def find_misparsed_amounts(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find transactions whose amount parses but loses a sign, foreign currency, extra number or precision."""
    amount_text = col("amount_text")
    warning_flags = {
        "has_sign": amount_text.rlike("[-−]"),
        "has_foreign": amount_text.rlike("[$€]"),
        "has_several": regexp_replace(amount_text, f"[^0-9{ROUBLE}]+", "").rlike(
            f"[0-9]{ROUBLE}+[0-9]"
        ),
        "was_rounded": extract_number(amount_text).rlike(r"\.[0-9]{3}"),
    }
    return (
        with_typed_values(extract_row_texts(words, layout))
        .select("source_file", "seq", "kind", "amount_text", "amount")
        .withColumns(warning_flags)
        .filter(f"({' OR '.join(warning_flags)}) AND amount IS NOT NULL")
    )


def find_unextracted_rows(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find dates that appear to start a printed row but produce no transaction, with the reason for each."""
    is_date_word = is_date(col("text"))
    markers_and_dates = materialize(
        mark_words(words, layout).filter(expr(IS_MARKER) | is_date_word), "landmarks"
    )
    dates = with_preceding_block(
        markers_and_dates.filter(is_date_word),
        "top",
        build_blocks(markers_and_dates, layout),
        layout.header_gap,
    )
    in_date_column = column_at().eqNullSafe("date")
    reason = (
        when(expr("header_top IS NULL"), when(expr("x0 = line_x0"), "no_header"))
        .when(~in_date_column, None)
        .when(expr("kind IS NULL"), "no_title")
        .when(~col("kind").isin(*KINDS), "skipped_section")
        .when(expr("top >= block_end"), "cut_off")
    )
    dates_with_reason = dates.select(
        *PAGE_KEY, "word_seq", col("text").alias("date_text"), reason.alias("reason")
    )
    return dates_with_reason.filter("reason IS NOT NULL")


def printed_total_differences(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Reconcile the sum of printed totals with the sum of extracted rows, per statement and kind."""
    rows_and_totals = materialize(
        _assemble_rows_and_totals(mark_words(words, layout), layout), "rows_and_totals"
    )
    is_total = col("total_line").isNotNull()
    # Keep header rows so that a statement still appears in the report when its blocks are empty.
    return (
        with_typed_values(forward_fill_sections(rows_and_totals))
        .filter(col("kind").isin(*KINDS))
        .groupBy("source_file", "kind")
        .agg(
            F.sum(when(is_total, col("amount"))).alias("printed_total"),
            count_if(~col("is_header") & ~is_total).alias("txn_count"),
            total(when(~is_total, col("amount"))).alias("extracted_total"),
        )
        .withColumn("difference", expr("printed_total - extracted_total").cast(TOTAL))
    )


def count_layouts(words: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Count headers, statements, transactions and invalid transactions for each column layout."""
    rows = printed_rows(mark_words(words, layout), layout)
    is_transaction = ~col("is_header") & col("kind").isin(*KINDS)
    return (
        with_typed_values(forward_fill_sections(rows))
        .select(
            *BLOCK_KEY,
            "is_header",
            "header_columns",
            "txn_date",
            "amount",
            is_transaction.alias("is_transaction"),
        )
        .withColumn(
            "layout", F.max("header_columns").over(Window.partitionBy(*BLOCK_KEY))
        )
        .groupBy("layout")
        .agg(
            count_if("is_header").alias("header_count"),
            count_distinct("source_file").alias("document_count"),
            count_if("is_transaction").alias("txn_count"),
            count_if(
                expr("is_transaction AND (txn_date IS NULL OR amount IS NULL)")
            ).alias("bad_count"),
        )
    )


def find_unknown_header_labels(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find header words that map to no known column. Values under them are merged into an adjacent cell."""
    return (
        mark_words(words, layout)
        .filter("on_header_line")
        .select(*LINE_KEY, normalise_token(col("text")).alias("token"))
        .filter(column_for_label(col("token"), layout).isNull())
        .distinct()
        .groupBy("token")
        .agg(
            count("*").alias("header_count"),
            count_distinct("source_file").alias("document_count"),
            F.min("source_file").alias("example_file"),
        )
    )


def find_duplicate_pages(words: DataFrame) -> DataFrame:
    """Find pages that exactly duplicate an earlier page of the same statement and so produce duplicate rows."""
    content = to_json(sort_array(collect_list(struct("top", "x0", "text"))))
    pages = words.groupBy(*PAGE_KEY).agg(
        sha2(content, 256).alias("digest"), count("*").alias("word_count")
    )
    duplicates = find_duplicate_rows(pages, ["source_file", "digest"], ["page"])
    return duplicates.select(
        *PAGE_KEY, col("original.page").alias("original_page"), "word_count"
    )


def _assemble_rows_and_totals(marked_words: DataFrame, layout: Layout) -> DataFrame:
    """Assemble headers, rows and each ``total_line`` below a header in a single pass over each page.

    A word on a total line may also belong to a row, so it is duplicated and the copy is used for the total.
    """
    header = last(
        expr("if(is_header, struct(top, word_seq, bands, page_kind), NULL)"),
        ignorenulls=True,
    )
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("line_key")
    latest, previous = (
        header.over(page_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -1)
    )
    header_above = when(latest["top"] < col("total_top"), latest).when(
        col("total_top").isNotNull(), previous
    )
    cell_words = assign_cells(
        assign_blocks(marked_words, layout).withColumn("summed", header_above), layout
    )
    total_overrides = {
        "header_top": col("summed.top"),
        "page_kind": col("summed.page_kind"),
        "anchor_seq": col("summed.word_seq"),
        "column_name": column_at("summed.bands"),
        "is_header": lit(False),
        "is_anchor": lit(False),
    }
    explode_sql = "explode(if(summed IS NULL, array(NULL), array(NULL, line_key)))"
    is_total = col("total_line").isNotNull()
    exploded = cell_words.withColumn("total_line", expr(explode_sql)).withColumns(
        {
            name: when(is_total, value).otherwise(col(name))
            for name, value in total_overrides.items()
        }
    )
    rows = assemble_rows(exploded, "total_line").withColumn(
        "top", coalesce("top", "header_top")
    )
    return rows.select(
        *PAGE_KEY,
        "top",
        "word_seq",
        "is_header",
        "total_line",
        "page_kind",
        "date_text",
        "amount_text",
    )
