"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Items and windows are bags of word shingles. Shingles shared by many items are down-weighted, so a
benchmark's template counts for less than its questions. Each bag gets a 64-bit SimHash. The bits are
split into blocks, and an item is indexed under every block value within ``radius // blocks`` bit flips of its
own. Two fingerprints within ``radius`` differ by no more than that in some block, so an equi-join finds
all such pairs (Norouzi, Punjani and Fleet, "Multi-index hashing", 2012). Candidate pairs are then verified
with the exact weighted Jaccard similarity of the two bags.

Only windows that could pass verification are fingerprinted: those in which enough shingles belong to some
item of the same size. Everything is implemented with native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.frames import broadcast_if_small, store, stored
from ledgerloom.llm.words import SHINGLE_WORDS
from ledgerloom.operators.skew import lookup, spread

# Weight of a shingle found in at most one item. For a shingle found in n items, this is divided by sqrt(n).
FULL_WEIGHT = 8

_BITS = 64
_SHAPE_KEY = ["width", "size"]
_WINDOW_KEY = ["text_key", "start", *_SHAPE_KEY]


@dataclass(frozen=True)
class MatchSettings:
    """Settings for benchmark matching.

    At a similarity of 0.75, fingerprints differ in 11 bits on average, and in more than 19 for 1 pair in 250.
    """

    min_similarity: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    radius: int = 19
    blocks: int = 5


def text_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a row key that works even for null or duplicate ids."""
    return xxhash64("doc_id", "text")


@stored("benchmark_matches")
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Output columns are ``doc_id``, ``text_key`` and ``item_id``, plus the ``similarity``, zero-based ``first_word``
    and fingerprint Hamming ``distance`` of the most similar window. Ties go to the earliest window.

    Words are lowercased runs of letters and digits. An item shorter than one shingle must match exactly,
    and a document shorter than an item is treated as one window. Null texts and texts without words never match.
    Null ids are preserved, both inputs are deduplicated, and other columns are ignored.
    The result is empty if either input is empty.
    """
    item_shingles = store(_build_item_shingles(benchmark, settings), "item_shingles")
    weight = ceil(FULL_WEIGHT / sqrt(count_distinct("item"))).alias("weight")
    weights = broadcast_if_small(
        store(item_shingles.groupBy("shingle").agg(weight), "shingle_weights")
    )
    item_bags = store(
        _build_weighted_bags(item_shingles, weights, ["item", "item_id", *_SHAPE_KEY]),
        "item_bags",
    )

    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    window_starts = store(
        _find_candidate_window_starts(texts, item_shingles, weights, settings),
        "window_starts",
    )
    candidate_docs = texts.join(
        broadcast_if_small(window_starts.select("text_key")), "text_key", "left_semi"
    )
    candidate_docs = (
        spread(candidate_docs, "text_key")
        .dropDuplicates(["text_key"])
        .withColumn("words", _tokenize())
    )
    windows = candidate_docs.join(window_starts, "text_key").withColumn(
        "start", explode("starts")
    )
    last_position = (
        least(col("start") + col("size"), size("words") - col("width") + 1) - 1
    )
    window_shingles = _explode_shingles(windows, col("start"), last_position, settings)
    window_bags = store(
        _build_weighted_bags(window_shingles, weights, ["doc_id", *_WINDOW_KEY]),
        "window_bags",
    )

    candidate_pairs = join_by_hamming_distance(
        _compute_simhashes(window_bags, ["doc_id", *_WINDOW_KEY], "window"),
        _compute_simhashes(item_bags, ["item", "item_id", *_SHAPE_KEY], "item"),
        _SHAPE_KEY,
        settings,
    )
    verified_pairs = _with_similarity(candidate_pairs, window_bags, item_bags).filter(
        col("similarity") >= settings.min_similarity
    )
    best_window = expr(
        "max_by((similarity, start AS first_word, distance), (similarity, -start))"
    )
    matches = verified_pairs.groupBy("doc_id", "text_key", "item_id").agg(
        best_window.alias("best")
    )
    return matches.select("doc_id", "text_key", "item_id", "best.*")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Summarize the benchmark matches for each input row.

    Output columns are ``doc_id``, ``contaminated``, ``n_items`` matched, the highest ``similarity``
    (0 if nothing matched) and the corresponding ``best_item``.
    """
    summary = (
        benchmark_matches(docs, benchmark, settings)
        .groupBy("text_key")
        .agg(
            count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            expr("min_by(item_id, (-similarity, item_id))").alias("best_item"),
        )
    )
    report = lookup(
        docs.select("doc_id", text_key().alias("text_key")), summary, "text_key"
    )
    report = report.fillna(0, ["n_items", "similarity"]).withColumn(
        "contaminated", col("n_items") > 0
    )
    return report.select("doc_id", "contaminated", "n_items", "similarity", "best_item")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving the input columns."""
    contaminated_keys = broadcast_if_small(
        benchmark_matches(docs, benchmark, settings).select("text_key", "doc_id")
    )
    keyed_docs = docs.select(text_key().alias("key"), struct("*").alias("row"))
    join_condition = (col("key") == col("text_key")) & col("row.doc_id").eqNullSafe(
        col("doc_id")
    )
    return keyed_docs.join(contaminated_keys, join_condition, "left_anti").select(
        "row.*"
    )


def join_by_hamming_distance(
    windows: DataFrame, items: DataFrame, keys: Sequence[str], settings: MatchSettings
) -> DataFrame:
    """Return distinct pairs with equal ``keys`` whose ``window_print`` and ``item_print`` are within the radius."""
    block_bits = -(-_BITS // settings.blocks)
    flip_masks = [
        mask
        for mask in range(1 << block_bits)
        if mask.bit_count() <= settings.radius // settings.blocks
    ]

    def explode_blocks(df: DataFrame, fingerprint_col: str) -> DataFrame:
        values = (
            shiftrightunsigned(fingerprint_col, shift)
            for shift in range(0, _BITS, block_bits)
        )
        blocks = array(*(value.bitwiseAND((1 << block_bits) - 1) for value in values))
        return df.select("*", posexplode(blocks).alias("block", "value"))

    exploded_masks = expr(f"explode(array({', '.join(map(str, flip_masks))}))")
    index = explode_blocks(spread(items, "item_print"), "item_print").withColumn(
        "flip", exploded_masks
    )
    # Force a sort-merge join: Spark estimates the index at its pre-explode size and would broadcast it.
    index = index.withColumn("value", expr("value ^ flip")).hint("merge")
    pairs = lookup(
        explode_blocks(windows, "window_print"),
        index,
        [*keys, "block", "value"],
        "inner",
    )
    pairs = pairs.drop("block", "value", "flip").withColumn(
        "distance", expr("bit_count(window_print ^ item_print)")
    )
    return pairs.filter(col("distance") <= settings.radius).distinct()


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_shingles(
    df: DataFrame, first: Column, last: Column, settings: MatchSettings
) -> DataFrame:
    """Emit one row per ``position`` from ``first`` to ``last``, with the ``width``-word ``shingle`` starting there."""
    word_exprs = (
        f"if({offset} < width, get(words, position + {offset}), NULL)"
        for offset in range(settings.shingle_words)
    )
    exploded = df.withColumn("position", explode(sequence(first, last)))
    return exploded.withColumn(
        "shingle", expr(f"xxhash64({', '.join(word_exprs)})")
    ).drop("words")


def _build_item_shingles(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Explode benchmark items into shingles. ``width`` is words per shingle and ``size`` is shingles per item."""
    items = (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    width = least(size("words"), lit(settings.shingle_words))
    keyed_items = items.withColumns(
        {"item": xxhash64("item_id", "words"), "width": width}
    )
    return _explode_shingles(
        keyed_items.withColumn("size", size("words") - width + 1),
        lit(0),
        col("size") - 1,
        settings,
    )


def _find_candidate_window_starts(
    texts: DataFrame,
    item_shingles: DataFrame,
    weights: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Find candidate window ``starts`` per text and shape (``width``, ``size``) of the items it shares shingles with.

    A *hit* is a shingle that occurs in any item. All other shingles have full weight and match nothing,
    so a window's fraction of hits is an upper bound on its similarity to any item.
    """
    widths = sorted(
        row.width for row in item_shingles.select("width").distinct().collect()
    )
    tokenized = texts.select("text_key", _tokenize().alias("words"))
    tokenized = tokenized.withColumn("width", explode(lit(widths).cast("array<int>")))
    tokenized = tokenized.withColumn("length", size("words") - col("width") + 1)
    shingles = _explode_shingles(
        tokenized, lit(0), when(col("length") > 0, col("length") - 1), settings
    )
    hits = store(shingles.join(weights, "shingle", "left_semi"), "hits")

    hit_positions = hits.groupBy("text_key", "width", "length").agg(
        array_sort(collect_set("position")).alias("hits")
    )
    hit_shapes = lookup(
        hits, item_shingles.select("shingle", "size").distinct(), "shingle", "inner"
    )
    candidates = hit_positions.join(
        hit_shapes.select("text_key", *_SHAPE_KEY).distinct(), ["text_key", "width"]
    )
    min_hits = greatest(
        ceil(least("size", "length") * settings.min_similarity - 1e-9), lit(1)
    ).cast("int")

    def get_starts_for_first_hit(hit_position: Column, hit_index: Column) -> Column:
        last_required_hit = get("hits", hit_index + min_hits - 1)
        min_start = greatest(
            last_required_hit - col("size") + 1, get("hits", hit_index - 1) + 1, lit(0)
        )
        max_start = least(hit_position, greatest(col("length") - col("size"), lit(0)))
        return when(
            last_required_hit.isNotNull() & (min_start <= max_start),
            sequence(min_start, max_start),
        )

    starts = flatten(array_compact(transform("hits", get_starts_for_first_hit)))
    return candidates.select("text_key", *_SHAPE_KEY, starts.alias("starts")).filter(
        "size(starts) > 0"
    )


def _build_weighted_bags(
    shingles: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per bag and distinct shingle, summing the weight over all occurrences."""
    weight = F.sum(coalesce("weight", lit(FULL_WEIGHT))).alias("weight")
    return (
        lookup(shingles.select(*keys, "shingle"), weights, "shingle")
        .groupBy(*keys, "shingle")
        .agg(weight)
    )


def _compute_simhashes(bags: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Compute each bag's total weight and SimHash, setting each bit by a strict weighted majority vote."""
    votes = (
        expr(f"sum(getbit(shingle, {bit}) * weight) AS vote_{bit}")
        for bit in range(_BITS)
    )
    vote_totals = bags.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    simhash_expr = " | ".join(
        f"shiftleft(CAST(2 * vote_{bit} > total AS LONG), {bit})"
        for bit in range(_BITS)
    )
    return vote_totals.selectExpr(
        *keys, f"total AS {prefix}_weight", f"{simhash_expr} AS {prefix}_print"
    )


def _with_similarity(
    pairs: DataFrame, window_bags: DataFrame, item_bags: DataFrame
) -> DataFrame:
    """Add the weighted Jaccard ``similarity``: the sum of minimum weights divided by the sum of maximum weights."""
    pair_shingles = pairs.join(window_bags.drop("doc_id"), _WINDOW_KEY)
    shared_shingles = lookup(
        pair_shingles,
        item_bags.selectExpr("item", "shingle", "weight AS wanted"),
        ["item", "shingle"],
        "inner",
    )
    intersections = shared_shingles.groupBy(*pairs.columns).agg(
        F.sum(least("weight", "wanted")).alias("common")
    )
    return intersections.withColumn(
        "similarity", expr("common / (window_weight + item_weight - common)")
    )
