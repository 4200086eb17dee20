"""Find strings within one edit of each other, and overlapping sets, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    xxhash64,
)

from ledgerloom.operators.skew import lookup, spread
from ledgerloom.scratch import materialize

# Approximate block size for the self-join: a task pairs this many owners with as many others.
OWNERS_PER_TILE = 1024


def find_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Return edges that transitively connect all distinct ``form`` strings at edit distance 1.

    Two such strings share a blocking key: a pattern with one wildcard replacing a character or inserted
    between two. A pattern matches at most alphabet size + 1 strings, so groups stay small, and linking
    each string to its group's minimum connects the group. Patterns are first shuffled as hashes to keep
    the shuffle size linear in string length; candidates with matching hashes are then compared in full.
    """
    forms_with_ids = forms.select("form", xxhash64("form").alias("form_id"))
    # Even slots insert the wildcard between characters; odd slots replace a character.
    pattern_exprs = (
        "left(form, slot div 2) AS head",
        "substring(form, (slot + 1) div 2 + 1) AS tail",
    )
    candidates = (
        spread(forms_with_ids, "form_id")
        .withColumn("slot", explode(sequence(lit(0), 2 * length("form"))))
        .selectExpr("form_id", "slot", *pattern_exprs)
        .select("form_id", "slot", xxhash64("head", "tail").alias("digest"))
        .withColumn("fitting", count("*").over(Window.partitionBy("digest")))
        .filter("fitting > 1")
    )
    return (
        candidates.join(forms_with_ids, "form_id")
        .selectExpr("form", *pattern_exprs)
        .select(
            "form",
            F.min("form")
            .over(Window.partitionBy("head", "tail"))
            .alias("similar_form"),
        )
    )


def find_overlapping_owners(
    owner_items: DataFrame, owner_col: str, item: Sequence[str], date_col: str
) -> DataFrame:
    """Return the shared item count, its date range and each owner's item count for every overlapping pair.

    ``owner_items`` must be a materialized table of distinct (owner, item) rows. Items with identical
    owner sets are grouped into one bundle before pairing. Many copies of one document therefore generate
    each pair once rather than once per item, keeping the work proportional to the output size.
    """
    item_counts = owner_items.groupBy(owner_col).agg(count("*").alias("size"))
    bundled_df = lookup(
        owner_items,
        _group_items_by_owner_set(owner_items, owner_col, item, date_col),
        item,
        "inner",
    )
    members = lookup(bundled_df, item_counts, owner_col, "inner").selectExpr(
        "bundle", "shared", "owners", f"struct({owner_col} AS name, size) AS member"
    )
    return (
        _generate_pairs_by_block(materialize(members, "bundle_members"))
        .groupBy(col("a.name").alias("owner_a"), col("b.name").alias("owner_b"))
        .agg(
            F.sum("shared.items").alias("shared_items"),
            F.min("shared.first").alias("first_date"),
            F.max("shared.last").alias("last_date"),
            F.max("a.size").alias("items_a"),
            F.max("b.size").alias("items_b"),
        )
    )


def _group_items_by_owner_set(
    owner_items: DataFrame, owner_col: str, item: Sequence[str], date_col: str
) -> DataFrame:
    """Return a representative item, item count and date range for each set of two or more owners.

    Sets are identified by a 192-bit fingerprint to avoid collecting a common item's owners into a list.
    """
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), owner_col)) for seed in range(3))
    )
    summary = struct(
        count("*").alias("items"),
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
    )
    return (
        owner_items.groupBy(*item)
        .agg(count("*").alias("owners"), fingerprint.alias("bundle"))
        .filter("owners > 1")
        .groupBy("bundle", "owners")
        .agg(F.min(struct(*item)).alias("example"), summary.alias("shared"))
        .select("example.*", "bundle", "owners", "shared")
    )


def _generate_pairs_by_block(members: DataFrame) -> DataFrame:
    """Generate all pairs of members within each bundle, with ``a`` < ``b``.

    Members are hashed into blocks, and each pair is generated in exactly one (row, column) block pair.
    This distributes the self-join of a large bundle across tasks.
    """
    num_blocks_expr = f"ceil(owners / {OWNERS_PER_TILE})"
    blocked_df = members.withColumn(
        "strip", expr(f"pmod(xxhash64(member.name), {num_blocks_expr})")
    )
    left_block_exprs = (
        "strip AS row",
        f"explode(sequence(strip, {num_blocks_expr} - 1)) AS column",
    )
    right_block_exprs = ("strip AS column", "explode(sequence(0, strip)) AS row")
    join_keys = ["bundle", "row", "column"]
    return (
        spread(
            blocked_df.selectExpr(
                "bundle", "shared", "member AS one", *left_block_exprs
            ),
            *join_keys,
        )
        .join(
            spread(
                blocked_df.selectExpr("bundle", "member AS other", *right_block_exprs),
                *join_keys,
            ),
            join_keys,
        )
        .filter("row < column OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "shared")
    )
