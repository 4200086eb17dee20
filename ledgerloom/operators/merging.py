"""Merge batches of rows into tables and detect duplicate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, to_json, xxhash64

from ledgerloom.errors import ConstraintError
from ledgerloom.operators.skew import lookup, repeat_rows
from ledgerloom.operators.tagging import union_tagged
from ledgerloom.schemas import Table
from ledgerloom.scratch import materialize


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order`` and adding any ``aggregates`` over all the key's rows.

    Implemented as an aggregation so that hot keys are reduced map-side before the shuffle.
    """
    payload_cols = [name for name in rows.columns if name not in (*keys, *order)]
    last_row = F.max(struct(*order, *payload_cols)).alias("_last")
    grouped_df = rows.groupBy(*keys).agg(
        last_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped_df.select(*keys, "_last.*", *aggregates)


def full_outer_join_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, returning ``stored`` and ``incoming`` structs that are null for a missing side."""

    def pack_values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            *keys,
            struct(*(column for column in rows.columns if column not in keys)).alias(
                name
            ),
        )

    return pack_values(target, "stored").join(
        pack_values(batch, "incoming"), list(keys), "full"
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Insert the batch's new keys and update existing ones, leaving their ``preserve`` columns unchanged.

    Incoming nulls overwrite stored values. Keys must be unique and non-null on both sides.
    """

    def build_expr(name: str) -> str:
        preferred, fallback = (
            ("stored", "incoming") if name in preserve else ("incoming", "stored")
        )
        return (
            name
            if name in keys
            else f"if({preferred} IS NULL, {fallback}.{name}, {preferred}.{name}) AS {name}"
        )

    return full_outer_join_by_key(
        target, batch.select(*target.columns), keys
    ).selectExpr(*map(build_expr, target.columns))


def delete_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key is in the batch, then append the whole batch.

    Nulls never match, so rows with a null in their key are always kept and bypass the join. Duplicates among
    the other rows are collapsed before the join and restored afterwards.
    """
    keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    counts_df = (
        target.filter(keys_not_null)
        .groupBy(*target.columns)
        .agg(F.count("*").alias("_copies"))
    )
    unmatched_df = repeat_rows(
        lookup(counts_df, batch.select(*keys).distinct(), keys, "left_anti"), "_copies"
    )
    return target.filter(~keys_not_null).unionByName(unmatched_df).unionByName(batch)


def build_range_filters(batch: DataFrame, *columns: str) -> list[Column]:
    """Build a filter for each column that spans the batch's minimum to maximum value.

    Unlike a join with the batch, these predicates are pushed down to the scan, so most files can be skipped.
    """
    bounds = batch.agg(*(struct(F.min(name), F.max(name)) for name in columns)).first()
    return [
        col(name).between(lit(low), lit(high))
        for name, (low, high) in zip(columns, bounds)
    ]


def find_new_rows(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows not yet in ``target``, projected to its columns. Nulls compare as equal."""
    return rows.select(*target.columns).subtract(target)


def hash_keys(keys: Sequence[str]) -> Column:
    """Return a null-safe 64-bit hash of the key columns, which is cheaper to shuffle than the columns themselves."""
    return xxhash64(*keys, *map(isnull, keys)).alias("_digest")


def semi_join_by_key_hash(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in the batch, plus very rare hash collisions. Key types must match on both sides."""
    key_hash = hash_keys(keys)
    return lookup(
        rows.select("*", key_hash),
        batch.select(key_hash).distinct(),
        "_digest",
        "left_semi",
    ).drop("_digest")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in ``copies``. Nulls compare as equal."""
    return rows.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def find_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all but the first row of each key, with the first row's ``order`` values in ``original``."""
    rows = materialize(rows, "copies")
    sort_key = struct(*order)
    originals_df = rows.groupBy(*keys).agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )
    return lookup(rows, originals_df.filter("copies > 1"), keys, "inner").filter(
        sort_key != col("original")
    )


def require_unique_keys(table_dfs: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any DataFrame has duplicate values for its table's key.

    Key hashes are checked first; the actual keys are compared only if duplicate hashes are found.
    """
    hashes_df = union_tagged(
        {
            table.name: rows.select(hash_keys(table.key))
            for table, rows in table_dfs.items()
        },
        "name",
    )
    if not find_duplicate_keys(
        hashes_df.select(xxhash64("name", "_digest").alias("_digest")), ["_digest"]
    ).count():
        return
    duplicate_dfs = {
        table.name: find_duplicate_keys(rows, table.key).select(
            to_json(struct(*table.key)).alias("key")
        )
        for table, rows in table_dfs.items()
    }
    if (
        errors := union_tagged(duplicate_dfs, "name")
        .groupBy("name")
        .agg(F.count("*"), F.min("key"))
        .collect()
    ):
        raise ConstraintError(
            "; ".join(
                f"{name} repeats {count} keys, such as {key}"
                for name, count, key in errors
            )
        )
