"""Recover transactions from pages whose header is missing or was not recognised.

Exports use a small number of *templates*: sequences of columns at fixed offsets from the date column,
shifted by each statement's margin. Templates are learned from pages with headers. A headerless page is
matched to the template whose column starts align with the most words, gets synthetic headers built from
it, and then goes through the standard extraction. No template is excluded for being rare: a page's
candidates are those that share two column starts with it, plus the one most recently used in its statement.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    mode,
    pmod,
    sort_array,
    struct,
    when,
)

from ledgerloom.extraction.blocks import forward_fill_sections, page_chunk
from ledgerloom.extraction.cells import printed_rows
from ledgerloom.extraction.layout import DEFAULT_LAYOUT, Layout
from ledgerloom.extraction.lines import (
    IS_MARKER,
    PAGE_KEY,
    compute_column_bands,
    column_for_label,
    line_key,
    mark_words,
)
from ledgerloom.extraction.transactions import with_typed_values
from ledgerloom.functions.dates import is_date
from ledgerloom.functions.text import match_token
from ledgerloom.operators.merging import keep_last
from ledgerloom.operators.ordering import forward_fill, with_window_columns
from ledgerloom.operators.skew import NUM_SALTS, lookup, spread
from ledgerloom.schemas import KINDS
from ledgerloom.scratch import materialize, materialized

# An offset is a column start if at least one word begins there per this many dates on the page.
DATES_PER_COLUMN_WORD = 4
# Score, in words, for a label from the page's partial header that matches the template's column.
LABEL_WEIGHT = 100
# Templates sharing a pair of column starts are scored in batches of this size; a page keeps the best per batch.
TEMPLATES_PER_BATCH = 512

# A template is an array of (distance, column_name), with distances in whole points from the date label.
_TEMPLATE = """transform(labels, label -> struct(
    floor(label.x0 - get(filter(labels, other -> other.column_name = 'date'), 0).x0 + 0.5) AS distance,
    label.column_name AS column_name))"""
# Amounts are right-aligned, so only the other columns start where their labels do.
_TEXT_STARTS = "array_distinct(filter(template, label -> label.column_name NOT IN ('date', 'amount')).distance)"
_CANDIDATE = f"struct(template, popularity, template.distance AS distances, {_TEXT_STARTS} AS text_starts)"
# Excludes cover pages, which also contain dates but whose other words do not align with a template's columns.
_CANDIDATE_FITS = "size(array_intersect(starts.distance, offer.text_starts)) >= least(2, size(offer.text_starts))"


@materialized("recovered_rows")
def recover_transactions(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract rows from headerless pages, excluding skipped sections and pages that match no template.

    A row is identified by the ``word_seq`` of its date. ``kind`` is null if no title precedes the row.
    Dates and amounts that cannot be parsed are null.
    """
    is_headerless = ~F.max("is_header").over(Window.partitionBy(*PAGE_KEY))
    marked = mark_words(words, layout).withColumn("headerless", is_headerless)
    marked = materialize(
        marked.filter(f"headerless OR {IS_MARKER}"), "headerless_pages"
    )
    headerless_words = marked.filter("headerless").withColumn(
        "labelled",
        column_for_label(match_token(col("text"), layout.vocabulary), layout),
    )
    matched_pages = _match_templates(marked, headerless_words)

    body_words = headerless_words.filter(f"labelled IS NULL OR {IS_MARKER}").drop(
        "labelled"
    )
    repaired = body_words.unionByName(
        _build_synthetic_headers(matched_pages, layout), allowMissingColumns=True
    )
    # Include the markers from the other pages, because sections can span pages.
    raw_rows = printed_rows(
        marked.filter("NOT headerless").unionByName(repaired), layout
    )
    return (
        with_typed_values(forward_fill_sections(raw_rows))
        .filter("NOT is_header")
        .filter(col("kind").isNull() | col("kind").isin(*KINDS))
        .select(
            *PAGE_KEY,
            "word_seq",
            "kind",
            "txn_date",
            "payee",
            "category",
            "description",
            "envelope",
            "amount",
        )
    )


def _summarise_headerless_pages(headerless_words: DataFrame) -> DataFrame:
    """Return the date column start, ``top`` and title positions of each headerless page that contains dates.

    A title keyword in a row's description must not start a section, so a title is valid only if its line
    starts in the date column and contains no date.
    """
    is_date_word = is_date(col("text"))
    is_valid_title = "title.line_x0 < date_x0 + 0.5 AND NOT array_contains(dated_lines, title.line_key)"
    return (
        headerless_words.groupBy(*PAGE_KEY)
        .agg(
            mode(when(is_date_word, col("x0")), deterministic=True).alias("date_x0"),
            count_if(is_date_word).alias("dates"),
            F.min("top").alias("top"),
            collect_set(when(is_date_word, col("line_key"))).alias("dated_lines"),
            expr(
                "collect_list(struct(top, line_key, line_x0)) FILTER (WHERE title IS NOT NULL) AS titles"
            ),
        )
        .filter("date_x0 IS NOT NULL")
        .selectExpr(
            *PAGE_KEY,
            "date_x0",
            "dates",
            "top",
            f"filter(titles, title -> {is_valid_title}).top AS title_tops",
        )
    )


def _match_templates(marked: DataFrame, headerless_words: DataFrame) -> DataFrame:
    """Return the best ``template`` for each page from ``_summarise_headerless_pages``, dropping unmatched pages."""
    headers = marked.filter("is_header").selectExpr(
        *PAGE_KEY, "top", f"{_TEMPLATE} AS template"
    )
    combined = headers.unionByName(
        _summarise_headerless_pages(headerless_words), allowMissingColumns=True
    )
    last_template = forward_fill(col("template"))
    pages = with_window_columns(
        combined,
        ["source_file"],
        ["page", "top"],
        page_chunk(),
        own_template=last_template,
    )
    pages = materialize(
        pages.filter("date_x0 IS NOT NULL").drop("template"), "dated_pages"
    )

    word_offsets = (
        headerless_words.drop("top")
        .join(pages, list(PAGE_KEY))
        .withColumn("distance", expr("floor(x0 - date_x0 + 0.5)"))
    )
    starts = word_offsets.groupBy(*PAGE_KEY, "distance").agg(
        count("*").alias("words"), collect_set("labelled").alias("labels")
    )
    starts = starts.groupBy(*PAGE_KEY).agg(
        collect_list(struct("distance", "words", "labels")).alias("starts")
    )
    pages = materialize(pages.join(starts, list(PAGE_KEY)), "page_starts")

    templates = headers.groupBy("template").agg(count("*").alias("popularity"))
    inherited = pages.selectExpr(
        "*", "own_template AS template", "bigint(NULL) AS popularity"
    )
    inherited = inherited.selectExpr(*pages.columns, f"array({_CANDIDATE}) AS offers")
    candidates = _select_best_candidates(
        _join_on_column_start_pairs(pages, templates)
    ).union(_select_best_candidates(inherited))
    return keep_last(candidates, PAGE_KEY, ["evidence", "is_own", "popularity"])


def _select_best_candidates(pages: DataFrame) -> DataFrame:
    """Select each row's best matching candidate from ``offers``, if any, without exploding the others into rows."""
    column_names = "array_remove(filter(offer.template, label -> label.distance = start.distance).column_name, 'date')"
    start_score = f"if(size({column_names}) > 0, start.words, 0) + if(arrays_overlap({column_names}, start.labels), {LABEL_WEIGHT}, 0)"
    aligned_starts = (
        "filter(starts, start -> array_contains(offer.distances, start.distance))"
    )
    scored = f"""transform(filter(offers, offer -> {_CANDIDATE_FITS}), offer -> struct(
        aggregate({aligned_starts}, 0L, (so_far, start) -> so_far + {start_score}) AS evidence,
        offer.template <=> own_template AS is_own, offer.popularity AS popularity, offer.template AS template))"""
    best_candidate = (
        f"inline(filter(array(array_max({scored})), best -> best.evidence > 0))"
    )
    return pages.selectExpr(*PAGE_KEY, best_candidate, "date_x0", "top", "title_tops")


def _join_on_column_start_pairs(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join pages to batches of candidate templates (``offers``), using pairs of column starts as the join key.

    A template with a single text column pairs it with the date column. A template that shares several
    pairs with a page is kept only for the first. Pages are small but expensive to score, so they are
    distributed across all tasks.
    """
    key_starts = f"if(size({_TEXT_STARTS}) > 1, {_TEXT_STARTS}, array_append({_TEXT_STARTS}, 0L))"
    row_number = F.row_number().over(Window.partitionBy("pair").orderBy("offer"))
    batches = (
        templates.select(
            expr(f"{_CANDIDATE} AS offer"),
            expr(f"{key_starts} AS needed"),
            _explode_pairs(key_starts),
        )
        .withColumn("bundle", ceil(row_number / TEMPLATES_PER_BATCH))
        .groupBy("pair", "bundle")
        .agg(collect_list(struct("offer", "needed")).alias("bundled"))
    )
    column_starts = f"filter(starts, start -> start.words * {DATES_PER_COLUMN_WORD} >= dates).distance"
    pairs = lookup(
        pages.select(*PAGE_KEY, _explode_pairs(column_starts)),
        batches.select("pair"),
        "pair",
        "left_semi",
    )
    pairs = materialize(
        pairs.withColumn("salt", pmod(F.hash(*PAGE_KEY), NUM_SALTS)), "page_pairs"
    )
    # Pages and batches are many times larger in memory than Spark estimates, so neither may be broadcast.
    salted_pages = pairs.join(
        pages.withColumn("columns", sort_array(expr(column_starts))).hint("merge"),
        list(PAGE_KEY),
    )
    salted_batches = (
        pairs.select("pair", "salt").distinct().join(batches.hint("merge"), "pair")
    )
    is_first_pair = (
        "slice(array_intersect(columns, it.needed), 1, 2) = array(pair.near, pair.far)"
    )
    joined = spread(salted_pages, "pair", "salt").join(
        spread(salted_batches, "pair", "salt").hint("merge"), ["pair", "salt"]
    )
    return joined.selectExpr(
        *pages.columns, f"filter(bundled, it -> {is_first_pair}).offer AS offers"
    )


def _explode_pairs(distances: str) -> Column:
    pairs_sql = (
        f"transform(filter({distances}, far -> far > near), far -> struct(near, far))"
    )
    return expr(
        f"explode(flatten(transform({distances}, near -> {pairs_sql}))) AS pair"
    )


def _build_synthetic_headers(matched_pages: DataFrame, layout: Layout) -> DataFrame:
    """Build header rows compatible with ``mark_words``: one above all of a page's words, and one below each title."""
    header_tops = f"array_append(transform(title_tops, title_top -> title_top + 0.01), top - {layout.header_gap} - 1)"
    labels = "transform(template, label -> struct(date_x0 + label.distance AS x0, label.column_name AS column_name))"
    return matched_pages.selectExpr(
        *PAGE_KEY,
        "0 AS word_seq",
        "true AS is_header",
        "false AS is_total",
        f"{labels} AS labels",
        f"explode({header_tops}) AS top",
    ).withColumns({"line_key": line_key(), "bands": compute_column_bands("labels")})
