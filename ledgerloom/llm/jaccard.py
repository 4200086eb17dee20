"""Group near-duplicate documents by exact Jaccard similarity of their word shingles, without enumerating pairs.

Identical shingle sets are deduplicated first. A set that shares too few shingles with all other sets
combined cannot match, and is filtered out before any set is shuffled; this removes most of a corpus. The rest
go through a Jaccard similarity join (``jaccard_regions``). Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    struct,
)

from ledgerloom.llm.arrays import concat_ranges, mix64
from ledgerloom.llm.batches import Batches, list_array, rebatch_by_size
from ledgerloom.llm.frames import broadcast_if_small, select_keyed_texts, store, stored
from ledgerloom.llm.jaccard_regions import JoinSettings, join_sets
from ledgerloom.llm.parcels import build_records
from ledgerloom.llm.shared_keys import TEXT_CHUNK_BYTES, find_shared_key_records
from ledgerloom.llm.words import shingle_sets
from ledgerloom.operators.components import with_components
from ledgerloom.operators.skew import lookup

_DIGEST_COLUMNS = ["digest", "digest_rest"]
_POSTING_DTYPE = np.dtype([("key", "i8"), ("digest", "i8")])
# A set's probe prefix gets one extra hash per this many shingles.
_EXTRA_PROBE_HASHES = 10


@stored("near_duplicates")
def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id in the connected component) per input row.

    A text shorter than one shingle is treated as a single shingle. A null or blank text has no shingles and
    never matches. Rows with a null id are excluded from matching and get a null ``component_id``. Rows with the
    same id are one document, which can match through any of its texts. Other columns are ignored, and empty
    input gives an empty result.

    With ``count_links``, an extra ``n_links`` column counts the documents that each id's texts match,
    including exact duplicates.
    """
    texts = select_keyed_texts(docs)
    set_digests = store(
        _with_shingle_sets(texts, settings, keep_shingles=False), "set_digests"
    )
    valid_digests = set_digests.filter("doc_id IS NOT NULL AND size > 0").distinct()
    distinct_sets = valid_digests.groupBy(*_DIGEST_COLUMNS, "size").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    distinct_sets = store(distinct_sets, "distinct_sets")
    exact_duplicates = lookup(
        valid_digests,
        distinct_sets.filter("copies > 1").drop("size"),
        _DIGEST_COLUMNS,
        "inner",
    )

    candidate_sets = _find_candidate_sets(texts, distinct_sets, settings)
    matches = join_sets(candidate_sets, settings)
    edges = matches.select("doc_id", "partner").union(
        exact_duplicates.select("doc_id", "first")
    )
    components = with_components(set_digests.select("doc_id", "size"), "doc_id", edges)
    components = components.toDF("doc_id", "n_shingles", "component_id")
    if not settings.count_links:
        return components

    set_link_counts = (
        matches.groupBy("member")
        .agg(F.sum("links").alias("links"))
        .join(candidate_sets.drop("doc_id"), "member")
    )
    link_counts = lookup(
        valid_digests, set_link_counts, _DIGEST_COLUMNS, "inner"
    ).select("doc_id", "links")
    link_counts = link_counts.union(
        exact_duplicates.selectExpr("doc_id", "copies - 1")
    ).groupBy("doc_id")
    return lookup(
        components, link_counts.agg(F.sum("links").alias("n_links")), "doc_id"
    ).fillna(0, "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by id and then text, preserving all columns.

    Rows with a null id belong to no group and are always kept.
    """
    representative_ids = (
        near_duplicate_groups(docs, settings)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    deduplicated = (
        keyed_docs.withColumn("rank", rank)
        .filter("rank = 1")
        .join(representative_ids, "doc_id", "left_semi")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _with_shingle_sets(
    texts: DataFrame, settings: JoinSettings, keep_shingles: bool
) -> DataFrame:
    """Return each text's ``doc_id``, shingle set ``size`` and 128-bit set digest, and optionally its ``shingles``."""
    width = settings.shingle_words

    def shingle_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", TEXT_CHUNK_BYTES):
            shingles, offsets = shingle_sets(batch["text"], width)
            columns = {"doc_id": batch["doc_id"], "size": np.diff(offsets)}
            columns |= zip(_DIGEST_COLUMNS, _compute_digests(shingles, offsets))
            if keep_shingles:
                columns["shingles"] = list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch(columns)

    schema = "doc_id long, size long, digest long, digest_rest long"
    return texts.mapInArrow(
        shingle_batches, f"{schema}, shingles array<long>" if keep_shingles else schema
    )


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    digests = b"".join(map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])))
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()


def _find_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Select the candidate sets for ``join_sets`` using prefix filtering.

    A set's *probe prefix* holds its smallest hashes: the set size minus the ``overlap`` required for a match,
    plus some extra. Two matching sets share at least as many prefix hashes as the smaller of their extra
    counts. A set with fewer than that in other sets' prefixes therefore has no match.
    """
    width = settings.shingle_words
    percent = settings.percent

    def build_prefix_postings(batch: pa.RecordBatch) -> np.ndarray:
        shingles, offsets = shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes,
            sizes - (sizes * percent + 99) // 100 - (-sizes // _EXTRA_PROBE_HASHES),
        )
        digest = np.repeat(_compute_digests(shingles, offsets)[0], prefix_lengths)
        return build_records(
            _POSTING_DTYPE,
            key=mix64(shingles[concat_ranges(offsets[:-1], prefix_lengths)]),
            digest=digest,
        )

    estimated_postings = (distinct_sets.agg(F.sum("size")).first()[0] or 0) * (
        1 - percent / 100 + 1 / _EXTRA_PROBE_HASHES
    )
    shared_postings = find_shared_key_records(
        texts.filter("doc_id IS NOT NULL"),
        build_prefix_postings,
        _POSTING_DTYPE,
        int(estimated_postings),
    )
    shared_counts = distinct_sets.join(
        shared_postings.groupBy("digest").count(), "digest"
    )
    candidates = shared_counts.filter(
        col("count") * _EXTRA_PROBE_HASHES >= settings.overlap("size")
    )
    candidates = broadcast_if_small(
        store(
            candidates.select(col("first").alias("doc_id"), *_DIGEST_COLUMNS, "copies"),
            "wanted",
        )
    )

    sets = _with_shingle_sets(
        texts.join(candidates, "doc_id", "left_semi"), settings, keep_shingles=True
    )
    sets = sets.join(candidates, ["doc_id", *_DIGEST_COLUMNS]).dropDuplicates(
        _DIGEST_COLUMNS
    )
    return store(sets.withColumn("member", monotonically_increasing_id()), "sets")
