"""Generate candidate passage pairs with an interval join, fetch their text and verify them.

A *match* pairs a document's compact window with a source window that has the same signature. A window
represents the spans that start in ``[left, centre]`` and end in ``[centre, right)``. A *candidate* pairs
an extent (word range) in a document with an extent in a source.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from ledgerloom.llm.alignments import align_pairs
from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from ledgerloom.llm.batches import Batches, columns_to_numpy, rebatch_by_size
from ledgerloom.llm.compact_windows import Windows, find_matching_runs
from ledgerloom.llm.frames import DOCUMENT_KEY, broadcast_if_small, store
from ledgerloom.llm.parcels import (
    BucketedRecords,
    bucket_count,
    assign_buckets,
    reduce_buckets,
    coalesce_records,
    pack_buckets,
    build_records,
)
from ledgerloom.llm.shared_keys import TEXT_CHUNK_BYTES
from ledgerloom.llm.spans import build_span_mask
from ledgerloom.llm.words import SHINGLE_WORDS, shingle_sequences, split_words
from ledgerloom.operators.skew import lookup

SOURCE_KEY = ["source_id", "source_variant"]
EXTENT_COLUMNS = [*DOCUMENT_KEY, "first_word", "n_words"]
SOURCE_EXTENT_COLUMNS = [*SOURCE_KEY, "source_first_word", "source_n_words"]
WINDOW_COLUMNS = [*DOCUMENT_KEY, *Windows._fields]
SOURCE_WINDOW_COLUMNS = [*SOURCE_KEY, "source_left", "source_right"]

_PAIR_KEY = [*DOCUMENT_KEY, *SOURCE_KEY]
_MATCH_DTYPE = np.dtype(
    {
        "names": WINDOW_COLUMNS + SOURCE_WINDOW_COLUMNS,
        "formats": ["i8", *["i4"] * 4, "i8", *["i4"] * 3],
    }
)
_CANDIDATE_SCHEMA = ", ".join(
    f"{name} {'long' if name.endswith('_id') else 'int'}"
    for name in EXTENT_COLUMNS + SOURCE_EXTENT_COLUMNS
)
VERIFIED_SCHEMA = f"{_CANDIDATE_SCHEMA}, similarity double"

# Maps a partition of windows to match records.
Matcher = Callable[[Batches], Iterable[np.ndarray]]


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for near-duplicate passage detection.

    A passage has at least ``min_words`` words, is at least ``percent`` similar to its source, and starts
    and ends with shingles from that source.

    Candidates must collide on at least ``min_agreeing`` of the ``hashes`` hash functions. With the defaults,
    recall is 99.6% for a single span at exactly 75% similarity and 100% for an exact duplicate.
    """

    min_words: int = 50
    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 8
    min_agreeing: int = 3

    def __post_init__(self) -> None:
        if not 1 < self.shortest < 1 << 15 or not 0 < self.min_agreeing <= self.hashes:
            raise ValueError(
                "A passage needs 2 to 32,767 shingles, and min_agreeing must be from 1 to hashes"
            )

    @property
    def shortest(self) -> int:
        """The minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1


def build_matches(
    windows: pa.RecordBatch, rows: np.ndarray, source_rows: np.ndarray
) -> np.ndarray:
    """Build match records that pair the windows at ``rows`` with those at ``source_rows``."""
    doc_columns = [
        column[rows] for column in columns_to_numpy(windows, *WINDOW_COLUMNS)
    ]
    source_columns = [
        column[source_rows]
        for column in columns_to_numpy(windows, *DOCUMENT_KEY, "left", "right")
    ]
    return build_records(
        _MATCH_DTYPE, **dict(zip(_MATCH_DTYPE.names, doc_columns + source_columns))
    )


def join_intervals(
    windows: Sequence[tuple[DataFrame, Matcher]],
    expected_matches: int,
    settings: PassageSettings,
) -> DataFrame:
    """Return candidates where enough matches between a document and one source cover the same span.

    ``windows`` pairs each DataFrame with its matcher. ``expected_matches`` estimates the total match count.
    """
    num_buckets = bucket_count(windows[0][0].sparkSession, expected_matches)

    def bucket_by_doc(matcher: Matcher, batches: Batches) -> BucketedRecords:
        for matches in coalesce_records(matcher(batches)):
            yield matches, assign_buckets(
                mix64(matches["doc_id"].astype(np.uint64)), num_buckets
            )

    packed = reduce(
        DataFrame.union,
        (pack_buckets(df, partial(bucket_by_doc, matcher)) for df, matcher in windows),
    )
    return reduce_buckets(
        packed,
        lambda matches, _: _build_candidates(matches, settings),
        _MATCH_DTYPE,
        _CANDIDATE_SCHEMA,
    )


def fetch_passages(extents: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialise each distinct row of ``extents`` with its text as ``passage``, tokenising each document once."""
    extent_fields = extents.drop(*DOCUMENT_KEY).columns

    def extract_passages(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", TEXT_CHUNK_BYTES):
            words, row = (
                split_words(batch["text"]),
                pc.list_parent_indices(batch["extents"]).to_numpy(),
            )
            first_word, n_words, *extra_columns = batch["extents"].flatten().flatten()
            first = words.offsets[row] + first_word.to_numpy()
            bounds = zip(
                words.starts[first], words.ends[first + n_words.to_numpy() - 1]
            )
            passages = pa.array(
                [words.data[begin:end].tobytes() for begin, end in bounds], pa.binary()
            )
            columns = [
                *batch.select(DOCUMENT_KEY).take(row).columns,
                first_word,
                n_words,
                *extra_columns,
                passages,
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, *extent_fields, "passage"])

    doc_extents = store(
        extents.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct(*extent_fields)).alias("extents")
        ),
        "extents",
    )
    matched_texts = texts.join(
        broadcast_if_small(doc_extents.select("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(DOCUMENT_KEY)
    schema = f"{extents.schema.toDDL()}, passage binary"
    return store(
        matched_texts.join(doc_extents, DOCUMENT_KEY).mapInArrow(
            extract_passages, schema
        ),
        "passages",
    )


def verify_candidates(
    candidates: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the spans within candidates that meet the threshold, with their exact ``similarity``."""

    def verify_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "source_passage", TEXT_CHUNK_BYTES):
            is_exact = pc.equal(batch["passage"], batch["source_passage"])
            exact_matches = batch.select(EXTENT_COLUMNS + SOURCE_EXTENT_COLUMNS).filter(
                is_exact
            )
            yield pa.record_batch(
                [*exact_matches.columns, np.ones(len(exact_matches))],
                [*exact_matches.schema.names, "similarity"],
            )
            inexact_chunks = rebatch_by_size(
                [batch.filter(pc.invert(is_exact))], "passage", TEXT_CHUNK_BYTES
            )
            yield from (_verify_batch(chunk, settings) for chunk in inexact_chunks)

    with_source = lookup(
        candidates,
        passages.toDF(*SOURCE_EXTENT_COLUMNS, "source_passage"),
        SOURCE_EXTENT_COLUMNS,
        "inner",
    )
    return lookup(with_source, passages, EXTENT_COLUMNS, "inner").mapInArrow(
        verify_partition, VERIFIED_SCHEMA
    )


def collect_spans(passages: DataFrame) -> DataFrame:
    """Collect the word ``spans`` covered by each document's passages."""
    span = struct(
        col("first_word").alias("begin"), expr("first_word + n_words").alias("end")
    )
    return passages.groupBy(*DOCUMENT_KEY).agg(collect_set(span).alias("spans"))


def uncovered_shingle_mask(
    spans: pa.Array, offsets: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return a mask of the shingles that have at least one word outside their passage's spans."""
    word_offsets = offsets + (shingle_words - 1) * np.arange(len(offsets))
    uncovered_cumsum = lengths_to_offsets(~build_span_mask(spans, word_offsets))
    first_words = concat_ranges(word_offsets[:-1], np.diff(offsets))
    return uncovered_cumsum[first_words + shingle_words] > uncovered_cumsum[first_words]


def alignments_to_passages(
    extents: pa.RecordBatch,
    sources: pa.RecordBatch,
    alignments: np.ndarray,
    settings: PassageSettings,
) -> pa.RecordBatch:
    """Trim each pair of extents to the word ranges of its ``Alignment``."""
    columns = []
    for side, (start, length) in zip(
        (extents, sources), np.split(alignments.T[:4].astype(np.int32), 2)
    ):
        columns += [
            side[0],
            side[1],
            side[2].to_numpy() + start,
            length + settings.shingle_words - 1,
        ]
    return pa.record_batch(
        [*columns, alignments[:, 4].copy()],
        [*EXTENT_COLUMNS, *SOURCE_EXTENT_COLUMNS, "similarity"],
    )


def _build_candidates(matches: np.ndarray, settings: PassageSettings) -> pa.RecordBatch:
    pair_hash = np.zeros(len(matches), np.uint64)
    for name in _PAIR_KEY:
        pair_hash = mix64(pair_hash + GOLDEN_GAMMA + matches[name].astype(np.uint64))
    matches = matches.take(np.argsort(pair_hash))
    doc_id, variant, *window_columns = (matches[name] for name in WINDOW_COLUMNS)
    source_id, source_variant, source_left, source_right = (
        matches[name] for name in SOURCE_WINDOW_COLUMNS
    )
    # Offset each pair into a disjoint coordinate range so one sweep can process all pairs.
    is_pair_start = changes(doc_id, variant, source_id, source_variant)
    pair_idx = np.cumsum(is_pair_start) - 1
    windows = Windows(*(position + (pair_idx << 32) for position in window_columns))
    first, last, selected = find_matching_runs(
        windows, pair_idx, settings.min_agreeing, settings.shortest
    )

    # The source span must also lie within min_agreeing windows, so skip the outermost min_agreeing - 1 bounds.
    run_offset = np.searchsorted(last, windows.centre[selected]) << 32
    lefts = np.sort(run_offset + source_left[selected])
    rights = np.sort(run_offset + source_right[selected])
    offsets = np.searchsorted(lefts, np.arange(len(first) + 1) << 32)
    source_first = lefts[offsets[:-1] + settings.min_agreeing - 1].astype(np.int32)
    source_last = rights[offsets[1:] - settings.min_agreeing].astype(np.int32) - 1

    row = np.flatnonzero(is_pair_start)[first >> 32]
    shingle_words = settings.shingle_words
    doc_columns = [
        doc_id[row],
        variant[row],
        first.astype(np.int32),
        (last - first + shingle_words).astype(np.int32),
    ]
    source_columns = [
        source_id[row],
        source_variant[row],
        source_first,
        source_last - source_first + shingle_words,
    ]
    return pa.record_batch(
        doc_columns + source_columns, EXTENT_COLUMNS + SOURCE_EXTENT_COLUMNS
    ).filter(source_columns[-1] >= settings.min_words)


def _verify_batch(
    candidates: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    sequences = (
        shingle_sequences(candidates[name], settings.shingle_words)
        for name in ("passage", "source_passage")
    )
    alignments = align_pairs(
        *next(sequences), *next(sequences), settings.shortest, settings.percent
    )
    extents, sources = (
        candidates.select(side).take(alignments[:, 0].astype(np.int64))
        for side in (EXTENT_COLUMNS, SOURCE_EXTENT_COLUMNS)
    )
    return alignments_to_passages(extents, sources, alignments[:, 1:], settings)
