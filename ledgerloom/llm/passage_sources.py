"""Compare each span that still has an uncovered word with all earlier text, so that no near duplicate is missed.

Only *runs* (contiguous text ranges) that share enough signatures with the rest of the corpus are searched, whether
or not they are already marked for removal. Shingle frequencies show exactly which spans could still have a source,
and give each a few rare probe shingles, of which a source must contain at least one. Runs containing a probe are
checked in growing samples until the span is matched or all have been checked. The search is therefore exhaustive,
yet a span with a million sources needs only a few comparisons.

A shingle's posting list (``circle``) is the set of runs that contain it, and ``holders`` is its size. Shingles with
the same posting list, such as those of one common line, yield the same sources. The join key is therefore the
posting list id, of which a run has far fewer than shingles. Runs that probe similar posting lists form a candidate
group (``team``) and are verified against their sources together (see ``passage_teams``).
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.llm.alignments import select_probe_tokens, compute_required_overlap
from ledgerloom.llm.arrays import first_occurrences, parent_indices, concat_ranges
from ledgerloom.llm.batches import Batches, flatten_lists, rebatch_by_size
from ledgerloom.llm.frames import DOCUMENT_KEY, broadcast_if_small, store, stored
from ledgerloom.llm.passage_circles import holdings_of
from ledgerloom.llm.passage_pairs import (
    EXTENT_COLUMNS,
    SOURCE_EXTENT_COLUMNS,
    PassageSettings,
    collect_spans,
    uncovered_shingle_mask,
)
from ledgerloom.llm.passage_teams import verify_candidate_groups
from ledgerloom.llm.shared_keys import TEXT_CHUNK_BYTES
from ledgerloom.llm.words import shingle_sequences
from ledgerloom.operators.skew import lookup

# Approximate number of runs sampled per posting list on the first attempt, and the growth factor for each later one.
FIRST_SHARE, SHARE_GROWTH = 16, 32

_SEGMENT_COLUMNS = ["place", "length", "circle", "holders"]
# Posting lists are binned into levels by the bit length of their size. A run joins one candidate group per probed level.
_BITS_PER_LEVEL = 5
_REQUESTS_TYPE = pa.list_(
    pa.struct(
        {
            "team": pa.int64(),
            "holders": pa.int64(),
            "probes": pa.list_(pa.int64()),
            "circle": pa.list_(pa.int64()),
            "shingles": pa.list_(pa.int32()),
            "needed": pa.int32(),
        }
    )
)


def with_remaining_passages(
    matches: DataFrame, runs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Add passages to ``matches`` until no span of ``runs`` with an uncovered word has a source."""
    runs, duplicates = _split_exact_duplicates(runs)
    matches = matches.unionByName(duplicates)
    postings_by_run = holdings_of(runs, settings.shingle_words)
    holdings = store(
        postings_by_run.join(runs, "run").select(*EXTENT_COLUMNS, "held"),
        "held_circles",
    )
    seen_segments = postings_by_run.where("size(seen) > 0").select(
        "run", *(f"seen.{name}" for name in _SEGMENT_COLUMNS)
    )
    query_runs = seen_segments.join(runs, "run")
    postings = holdings.select(*EXTENT_COLUMNS, inline("held"))
    # Use one sampling hash for all of a run's shingles, so that a passage's probes select the same few sources.
    sample_rank = col("holders") * pmod(xxhash64(*EXTENT_COLUMNS), 1 << 30) / (1 << 30)

    prev_sample_size = 0
    for sample_size in (FIRST_SHARE * SHARE_GROWTH**attempt for attempt in count()):
        query_runs = store(
            _with_probe_requests(
                query_runs, collect_spans(matches), prev_sample_size, settings
            ),
            "searching_runs",
        )
        if (
            max_frequency := query_runs.agg(
                F.max(array_max("requests.holders"))
            ).first()[0]
        ) is None:
            break
        requests = query_runs.select(*EXTENT_COLUMNS, "spans", inline("requests"))
        sources = _find_group_sources(
            requests, postings.where(sample_rank < sample_size), holdings
        )
        new_matches = verify_candidate_groups(
            requests.select("team", *EXTENT_COLUMNS, "spans"), sources, runs, settings
        )
        matches = matches.unionByName(store(new_matches, "further_passages"))
        prev_sample_size = sample_size
        if max_frequency <= prev_sample_size:
            break
    return matches


def _split_exact_duplicates(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the runs with no exact duplicate in an earlier document, and the rest as passages matched to the earliest copy."""
    digests = store(
        runs.select(*EXTENT_COLUMNS, unhex(sha2("passage", 256)).alias("digest")),
        "run_digests",
    )
    earliest = digests.groupBy("digest").agg(
        F.min(struct(*EXTENT_COLUMNS)).alias("source")
    )
    duplicates = lookup(digests, earliest, "digest", "inner").where(
        col("source.doc_id") < col("doc_id")
    )
    duplicates = store(
        duplicates.select(*EXTENT_COLUMNS, "source.*").toDF(
            *EXTENT_COLUMNS, *SOURCE_EXTENT_COLUMNS
        ),
        "copied_runs",
    )
    remaining_runs = runs.join(
        broadcast_if_small(duplicates.select(*EXTENT_COLUMNS)),
        EXTENT_COLUMNS,
        "left_anti",
    )
    remaining_runs = store(
        remaining_runs.withColumn("run", xxhash64(*EXTENT_COLUMNS)), "runs"
    )
    return remaining_runs, duplicates.withColumn("similarity", lit(1.0))


@stored("team_sources")
def _find_group_sources(
    requests: DataFrame, members: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Return the runs in each group's probed posting lists that meet its minimum shingle overlap.

    Most runs containing a common line share nothing else with the group.
    """
    probes = requests.select("team", "doc_id", explode("probes").alias("circle"))
    probes = probes.groupBy("team", "circle").agg(F.max("doc_id").alias("last_id"))
    sources = (
        lookup(members, probes, "circle", "inner")
        .where("doc_id < last_id")
        .select("team", *EXTENT_COLUMNS)
        .distinct()
    )
    overlap_thresholds = (
        requests.select("team", "needed", inline(arrays_zip("circle", "shingles")))
        .groupBy("team", "circle")
        .agg(F.min("needed").alias("needed"), F.max("shingles").alias("shingles"))
        .groupBy("team")
        .agg(
            F.min("needed").alias("needed"),
            expr("collect_list((circle, shingles)) AS votes"),
        )
        .selectExpr("team", "needed", "votes.circle AS circles", "votes.shingles")
    )
    candidates = lookup(
        sources,
        holdings.selectExpr(*EXTENT_COLUMNS, "held.circle AS held"),
        EXTENT_COLUMNS,
        "inner",
    )
    # Each posting list contributes at least one shingle, so summing the first `needed` is enough.
    shared_lists_expr = "slice(array_intersect(held, circles), 1, needed)"
    overlap_expr = f"aggregate({shared_lists_expr}, 0, (so_far, circle) -> so_far + shingles[array_position(circles, circle) - 1])"
    return (
        lookup(candidates, overlap_thresholds, "team", "inner")
        .where(f"{overlap_expr} >= needed")
        .select("team", *EXTENT_COLUMNS)
    )


def _build_probe_requests(
    tokens: np.ndarray,
    posting_list_ids: np.ndarray,
    frequencies: np.ndarray,
    uncovered: np.ndarray,
    prev_sample_size: int,
    settings: PassageSettings,
) -> Iterator[tuple]:
    """Yield one request per frequency level for a run's probes that still have unchecked candidates.

    Each request includes the minimum overlap for a source that contains no rarer probe. Tokens are encoded as
    the position of their first occurrence. The group id is the smallest probed posting list id, which is a min-hash.
    """
    probes = select_probe_tokens(
        tokens, frequencies, uncovered, settings.shortest, settings.percent
    )
    if not len(probes := probes[frequencies[probes] > prev_sample_size]):
        return
    levels = np.frexp(frequencies)[1] // _BITS_PER_LEVEL
    for level in set(levels[probes].tolist()):
        level_probes = probes[levels[probes] == level]
        probed_list_ids = sorted(set(posting_list_ids[level_probes].tolist()))
        overlap_tokens, min_overlap = compute_required_overlap(
            tokens,
            frequencies * (levels >= level),
            uncovered,
            settings.shortest,
            settings.percent,
        )
        ids_and_counts = (
            column.tolist()
            for column in np.unique(
                posting_list_ids[overlap_tokens], return_counts=True
            )
        )
        yield probed_list_ids[0], frequencies[
            level_probes
        ].max(), probed_list_ids, *ids_and_counts, min_overlap


def _with_probe_requests(
    runs: DataFrame, spans: DataFrame, prev_sample_size: int, settings: PassageSettings
) -> DataFrame:
    """Add ``requests``, keeping only runs whose words outside ``spans`` have a probe with frequency above ``prev_sample_size``."""
    run_columns = [*EXTENT_COLUMNS, *_SEGMENT_COLUMNS, "passage"]

    def append_requests(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "passage", TEXT_CHUNK_BYTES):
            shingles, offsets = shingle_sequences(
                batch["passage"], settings.shingle_words
            )
            tokens = first_occurrences(shingles, parent_indices(np.diff(offsets)))
            (starts, lengths, *segment_values), (seen_offsets, *_) = zip(
                *(flatten_lists(batch[name]) for name in _SEGMENT_COLUMNS)
            )
            seen_positions = concat_ranges(
                offsets[parent_indices(np.diff(seen_offsets))] + starts, lengths
            )
            posting_list_ids, frequencies = np.zeros((2, len(tokens)), np.int64)
            posting_list_ids[seen_positions], frequencies[seen_positions] = np.repeat(
                segment_values, lengths, axis=1
            )
            uncovered = uncovered_shingle_mask(
                batch["spans"], offsets, settings.shingle_words
            )
            columns = (
                tokens - np.repeat(offsets[:-1], np.diff(offsets)),
                posting_list_ids[tokens],
                frequencies[tokens],
                uncovered,
            )
            by_run = zip(*(np.split(column, offsets[1:-1]) for column in columns))
            requests = [
                list(_build_probe_requests(*run, prev_sample_size, settings))
                for run in by_run
            ]
            yield batch.append_column(
                "requests", pa.array(requests, _REQUESTS_TYPE)
            ).filter(list(map(bool, requests)))

    begin_expr, end_expr = (
        f"least(greatest(span.{bound} - first_word, 0), n_words) AS {bound}"
        for bound in ("begin", "end")
    )
    relative_spans_expr = (
        f"transform(spans, span -> ({begin_expr}, {end_expr})) AS spans"
    )
    runs_with_spans = lookup(runs.select(*run_columns), spans, DOCUMENT_KEY).selectExpr(
        *run_columns, relative_spans_expr
    )
    # A match starts at a previously seen shingle, so skip runs already covered from the first such shingle to the end.
    runs_with_spans = runs_with_spans.where(
        "exists(spans, span -> span.begin <= get(place, 0) AND span.end = n_words) IS NOT TRUE"
    )
    return runs_with_spans.mapInArrow(
        append_requests,
        runs_with_spans.schema.toNullable().add(
            "requests", from_arrow_type(_REQUESTS_TYPE)
        ),
    )
