"""Find and remove passages that are near duplicates of a passage in an earlier document.

Texts are tokenized into word shingles. For each of several hash functions, a text's compact windows
(see ``compact_windows``) group all its long spans by min-hash, their *signature*. Windows with the
same signature are matched, an interval join finds the spans that collide with one source under enough
hash functions, and each candidate pair is verified by exact Jaccard similarity.

One source is enough to remove a passage, so an all-pairs comparison within a signature is avoided. Each window
is first paired with the earliest window and its few predecessors, which handles any number of duplicates in
linear time. Any span that still has an uncovered word is then compared with every earlier candidate source,
whether or not that source is itself removed (see ``passage_sources``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, ceil, col, expr, size

from ledgerloom.llm.arrays import changes, positions_in_runs, mix64
from ledgerloom.llm.batches import (
    Batches,
    flatten_bytes,
    flatten_lists,
    iter_groups,
    columns_to_numpy,
    rebatch_by_size,
)
from ledgerloom.llm.compact_windows import Windows, build_compact_windows
from ledgerloom.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    store,
    stored,
    total_bytes,
)
from ledgerloom.llm.parcels import (
    BucketedRecords,
    bucket_count,
    assign_buckets,
    coalesce_records,
    pack_buckets,
    build_records,
)
from ledgerloom.llm.passage_pairs import (
    EXTENT_COLUMNS,
    SOURCE_EXTENT_COLUMNS,
    WINDOW_COLUMNS,
    PassageSettings,
    fetch_passages,
    join_intervals,
    build_matches,
    collect_spans,
    verify_candidates,
)
from ledgerloom.llm.passage_sources import with_remaining_passages
from ledgerloom.llm.shared_keys import (
    TEXT_CHUNK_BYTES,
    unpack_partial_groups,
    unpack_blocks,
    group_shared_key_records,
)
from ledgerloom.llm.spans import build_span_mask, strip_removed_bytes, count_removals
from ledgerloom.llm.words import shingle_sequences, split_words
from ledgerloom.operators.skew import lookup, spread

# Hot signatures are salted into groups of about this many windows, so that separate tasks can sort them.
WINDOWS_PER_LANE = 1024
NEAREST_LINKS = 3

_BYTES_PER_WORD = 6
_SIGNATURE_DTYPE = np.dtype(
    {"names": ["key", *WINDOW_COLUMNS], "formats": ["i8", "i8", "i4", "i4", "i4", "i4"]}
)
_SALTED_SIGNATURE_DTYPE = np.dtype([*_SIGNATURE_DTYPE.descr, ("original", "?")])


@stored("repeated_passages")
def repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return passages (``doc_id``, zero-based ``first_word``, ``n_words``) similar to one with a smaller ``source_id``.

    ``source_first_word`` and ``source_n_words`` locate the source passage, and ``similarity`` is exact. A passage
    may be listed for several sources, and passages may overlap. Null, empty and short texts yield no passages.
    Rows with a null id are excluded. Rows sharing an id are not compared with each other; ``variant`` and
    ``source_variant`` distinguish their texts. Other columns are ignored.
    """
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    candidates = _find_matching_extents(texts, settings)
    is_run = (col("doc_id") == col("source_id")).alias("is_run")
    candidate_pairs = candidates.filter(~is_run)
    passages = fetch_passages(
        candidates.select(*EXTENT_COLUMNS, is_run).union(
            candidate_pairs.select(*SOURCE_EXTENT_COLUMNS, is_run)
        ),
        texts,
    )
    matches = store(
        verify_candidates(
            candidate_pairs, passages.filter("NOT is_run").drop("is_run"), settings
        ),
        "linked_passages",
    )
    return with_remaining_passages(
        matches, passages.filter("is_run").drop("is_run"), settings
    )


def remove_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the ``repeated_passages`` from their documents, keeping only the earliest occurrence of each.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` words, ``n_spans`` (maximal removed runs) and
    the remaining ``text``, empty for null. Words are removed with their trailing whitespace. Duplicate rows get the
    same result, and empty input gives an empty result.
    """
    texts_with_spans = lookup(
        select_keyed_texts(docs),
        collect_spans(repeated_passages(docs, settings)),
        DOCUMENT_KEY,
    )
    deduplicated = texts_with_spans.mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, n_spans long, text binary"
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _compute_signatures(batch: pa.RecordBatch, settings: PassageSettings) -> np.ndarray:
    """Compute a min-hash signature record for each compact window under each hash function.

    Windows keep their full range, because a long passage can be similar even if no short part of it is.
    """
    doc_id, variant = columns_to_numpy(batch, *DOCUMENT_KEY)
    tokens, offsets = shingle_sequences(batch["text"], settings.shingle_words)
    signatures = []
    for multiplier in mix64(np.arange(1, settings.hashes + 1, dtype=np.uint64)) | 1:
        hashes = tokens * multiplier
        windows = build_compact_windows(hashes, offsets, settings.shortest)
        signatures.append((mix64(hashes[windows.centre]), *windows))
    key, left, centre, right = map(np.concatenate, zip(*signatures))
    text_indices = np.searchsorted(offsets, centre, side="right") - 1
    relative_windows = Windows(
        *(position - offsets[text_indices] for position in (left, centre, right))
    )
    return build_records(
        _SIGNATURE_DTYPE,
        key=key,
        doc_id=doc_id[text_indices],
        variant=variant[text_indices],
        **relative_windows._asdict()
    )


@stored("candidates")
def _find_matching_extents(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return candidate passage-source pairs, plus self-matches for runs that share enough signatures with the rest of the corpus."""

    def match_groups(batches: Batches) -> Iterator[np.ndarray]:
        for windows in unpack_blocks(batches, _SIGNATURE_DTYPE):
            key, doc_id = columns_to_numpy(windows, "key", "doc_id")
            group_ids = np.cumsum(changes(key))
            yield from _link(
                windows, np.bincount(group_ids, changes(key, doc_id))[group_ids] > 1
            )

    def match_salted_groups(batches: Batches) -> Iterator[np.ndarray]:
        for blocks in iter_groups(batches, "bucket"):
            windows = pa.concat_batches(
                list(unpack_blocks([blocks], _SALTED_SIGNATURE_DTYPE))
            )
            yield from _link(windows, *columns_to_numpy(windows, "original"))

    expected_records = (
        2
        * settings.hashes
        * total_bytes(texts)
        // (_BYTES_PER_WORD * settings.shortest)
    )
    shared = group_shared_key_records(
        texts,
        lambda batch: _compute_signatures(batch, settings),
        _SIGNATURE_DTYPE,
        expected_records,
        WINDOWS_PER_LANE,
    )
    partial_groups = store(
        unpack_partial_groups(shared.pieces, _SIGNATURE_DTYPE), "frequent"
    )
    matchers = [
        (shared.parcels, match_groups),
        (_bucket_with_salting(partial_groups, shared.records), match_salted_groups),
    ]
    return join_intervals(matchers, 3 * shared.records, settings)


def _bucket_with_salting(pieces: DataFrame, expected_records: int) -> DataFrame:
    """Bucket windows by signature into packed blocks, keeping only signatures shared by multiple documents.

    Hot signatures are salted. Each salted key gets a replica of the earliest window, with ``original`` set to false.
    """
    num_buckets = bucket_count(pieces.sparkSession, expected_records)

    def bucket_windows(batches: Batches) -> BucketedRecords:
        for windows in coalesce_records(map(_with_salted_keys, batches)):
            yield windows, assign_buckets(windows["key"], num_buckets)

    signature_stats = pieces.groupBy("key").agg(
        F.min(array_min("records")).alias("earliest"),
        F.max(array_max("records.doc_id")).alias("last_id"),
        ceil(F.sum(size("records")) / WINDOWS_PER_LANE).alias("lanes"),
    )
    hot_signatures = store(
        signature_stats.filter("earliest.doc_id < last_id"), "hot_signatures"
    )
    salts = hot_signatures.filter("lanes > 1").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    replicas = salts.selectExpr(
        "array(xxhash64(key, lane)) AS keys",
        "array(earliest) AS records",
        "false AS original",
    )
    with_salt_counts = lookup(
        pieces,
        broadcast_if_small(hot_signatures.select("key", "lanes")),
        "key",
        "inner",
    )
    salted_keys_expr = (
        "transform(records.doc_id, doc_id -> xxhash64(key, pmod(hash(doc_id), lanes)))"
    )
    blocks = pack_buckets(
        replicas.union(
            with_salt_counts.selectExpr(salted_keys_expr, "records", "true")
        ),
        bucket_windows,
    )
    return spread(blocks, "bucket").sortWithinPartitions("bucket")


def _with_salted_keys(pieces: pa.RecordBatch) -> np.ndarray:
    (key, offsets), windows = flatten_lists(pieces["keys"]), pieces["records"].flatten()
    is_original = np.repeat(*columns_to_numpy(pieces, "original"), np.diff(offsets))
    return build_records(
        _SALTED_SIGNATURE_DTYPE,
        key=key,
        original=is_original,
        **{name: windows.field(name).to_numpy() for name in WINDOW_COLUMNS}
    )


def _link(windows: pa.RecordBatch, self_match_mask: np.ndarray) -> Iterator[np.ndarray]:
    """Match each window with the earliest and nearest preceding windows of its key, and with itself where ``self_match_mask`` is set."""
    key, doc_id, variant, centre = columns_to_numpy(
        windows, "key", *DOCUMENT_KEY, "centre"
    )
    order = np.lexsort(
        (~self_match_mask, (variant.astype(np.int64) << 32) + centre, doc_id, key)
    )
    order = order[changes(key[order], doc_id[order], variant[order], centre[order])]
    yield build_matches(
        windows, order[self_match_mask[order]], order[self_match_mask[order]]
    )
    rank = positions_in_runs(changes(key[order]))
    for lag in (rank, *(step * (rank > step) for step in range(1, NEAREST_LINKS + 1))):
        source_rows = order[np.arange(len(order)) - lag]
        is_earlier = doc_id[source_rows] < doc_id[order]
        yield build_matches(windows, order[is_earlier], source_rows[is_earlier])


def _cut(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", TEXT_CHUNK_BYTES):
        (data, offsets), words = flatten_bytes(batch["text"]), split_words(
            batch["text"]
        )
        removed_words = build_span_mask(batch["spans"], words.offsets)
        # Treat each text's leading whitespace as a separate segment that is never removed.
        segment_starts = np.insert(words.starts, words.offsets[:-1], offsets[:-1])
        removed_segments = np.insert(removed_words, words.offsets[:-1], False)
        removed_bytes = np.repeat(
            removed_segments, np.diff(segment_starts, append=len(data))
        )
        columns = [
            batch["doc_id"],
            *count_removals(removed_words, words.offsets),
            strip_removed_bytes(data, offsets, removed_bytes),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "n_spans", "text"]
        )
