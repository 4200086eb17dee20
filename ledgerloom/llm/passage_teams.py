"""Compare all query runs of a candidate group (``team``) with all its sources, without materializing a row per pair.

In a large group of near duplicates, proving that a span has no source requires comparing it with every earlier copy.
Each group's cross product is therefore partitioned into tiles of bounded size. A task receives each passage of a tile
once, prunes most pairs with a bound vectorized across sources, and runs an exact search on the rest.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from ledgerloom.llm.alignments import (
    find_candidate_slice,
    find_candidate_sources,
    find_similar_spans,
)
from ledgerloom.llm.arrays import parent_indices, concat_ranges
from ledgerloom.llm.batches import Batches, iter_groups, columns_to_numpy
from ledgerloom.llm.frames import broadcast_if_small
from ledgerloom.llm.passage_pairs import (
    EXTENT_COLUMNS,
    VERIFIED_SCHEMA,
    PassageSettings,
    alignments_to_passages,
    uncovered_shingle_mask,
)
from ledgerloom.llm.words import shingle_sequences
from ledgerloom.operators.skew import lookup, spread

# Approximate number of words on each side of a tile (query runs and sources).
WORDS_PER_SIDE = 150_000

_CELLS_PER_BATCH = 1 << 16


def verify_candidate_groups(
    query_runs: DataFrame,
    sources: DataFrame,
    runs: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return the passages of ``query_runs`` that are similar to one of the earlier ``sources`` in the same ``team``.

    Both inputs are materialized extents of ``runs``. ``query_runs`` also has the ``spans`` that are already matched.
    """

    def verify_tiles(batches: Batches) -> Batches:
        for tile in iter_groups(batches, "tile"):
            if len(
                alignments := np.array(list(_align_tile(tile, settings)), np.float64)
            ):
                query_extents, source_extents = (
                    tile.select(EXTENT_COLUMNS).take(rows.astype(np.int64))
                    for rows in alignments.T[:2]
                )
                yield alignments_to_passages(
                    query_extents, source_extents, alignments[:, 2:], settings
                )

    extents = query_runs.selectExpr("*", "true AS searches").unionByName(
        sources.selectExpr("*", "false AS searches"), allowMissingColumns=True
    )
    grid_sizes = extents.groupBy("team").agg(
        expr(f"ceil(sum(if(searches, n_words, NULL)) / {WORDS_PER_SIDE}) AS height"),
        expr(f"ceil(sum(if(searches, NULL, n_words)) / {WORDS_PER_SIDE}) AS width"),
    )
    tile_assignments = (
        lookup(extents, grid_sizes.dropna(), "team", "inner")
        .withColumn(
            "own", pmod(F.hash(*EXTENT_COLUMNS), expr("if(searches, height, width)"))
        )
        .withColumn(
            "other", expr("explode(sequence(0, if(searches, width, height) - 1))")
        )
        .withColumn(
            "tile",
            expr("xxhash64(team, if(searches, own, other), if(searches, other, own))"),
        )
        .select("tile", *EXTENT_COLUMNS, "searches", "spans")
    )
    referenced_runs = runs.join(
        broadcast_if_small(extents.select(*EXTENT_COLUMNS)), EXTENT_COLUMNS, "left_semi"
    )
    tiles = spread(
        lookup(tile_assignments, referenced_runs, EXTENT_COLUMNS, "inner"), "tile"
    ).sortWithinPartitions("tile", *EXTENT_COLUMNS)
    return tiles.mapInArrow(verify_tiles, VERIFIED_SCHEMA)


class _SourceIndex:
    """Inverted index of each token's first position in each source text."""

    def __init__(self, texts: Sequence[np.ndarray]) -> None:
        lengths = np.array(list(map(len, texts)))
        self.tokens, token_ids = np.unique(np.concatenate(texts), return_inverse=True)
        self.keys, first_indices = np.unique(
            token_ids * len(texts) + parent_indices(lengths), return_index=True
        )
        self.text = self.keys % len(texts)
        self.place = concat_ranges(0, lengths)[first_indices]
        self.repeats = np.bincount(self.text) < lengths

    def possible(
        self,
        tokens: np.ndarray,
        uncovered: np.ndarray,
        count: int,
        settings: PassageSettings,
    ) -> Iterator[int]:
        """Yield the indices, among the first ``count`` texts, of candidate sources for a span with an uncovered token."""
        token_ids = np.searchsorted(self.tokens, tokens)
        matched = self.tokens.take(token_ids, mode="clip") == tokens
        candidate_slice = find_candidate_slice(
            tokens, matched, uncovered, settings.shortest, settings.percent
        )
        if not len(matched_indices := np.flatnonzero(matched[candidate_slice])):
            return
        tokens = tokens[candidate_slice]
        uncovered = uncovered[candidate_slice]
        token_ids = token_ids[candidate_slice]
        keys = token_ids[matched_indices] * len(self.repeats)
        batch_size = max(_CELLS_PER_BATCH // len(tokens), 1)
        for low in range(0, count, batch_size):
            high = min(low + batch_size, count)
            begins, ends = np.searchsorted(self.keys, [keys + low, keys + high])
            entries = concat_ranges(begins, ends - begins)
            positions = np.full((high - low, len(tokens)), -1)
            positions[
                self.text[entries] - low, np.repeat(matched_indices, ends - begins)
            ] = self.place[entries]
            has_repeats = self.repeats[low:high]
            yield from low + find_candidate_sources(
                tokens,
                positions,
                has_repeats,
                uncovered,
                settings.shortest,
                settings.percent,
            )


def _align_tile(tile: pa.RecordBatch, settings: PassageSettings) -> Iterator[tuple]:
    """Yield ``(query_row, source_row, *alignment)`` tuples. Matched tokens are marked covered and trigger no further search."""
    doc_id, is_query = columns_to_numpy(tile, "doc_id", "searches")
    if not len(source_rows := np.flatnonzero(~is_query)):
        return
    tokens, offsets = shingle_sequences(tile["passage"], settings.shingle_words)
    texts = np.split(tokens, offsets[1:-1])
    uncovered = np.split(
        uncovered_shingle_mask(tile["spans"], offsets, settings.shingle_words),
        offsets[1:-1],
    )
    source_index = _SourceIndex([texts[row] for row in source_rows])
    earlier_source_counts = np.searchsorted(doc_id[source_rows], doc_id)
    for row in np.flatnonzero(is_query & (earlier_source_counts > 0)):
        for candidate in source_index.possible(
            texts[row], uncovered[row], earlier_source_counts[row], settings
        ):
            source_row = source_rows[candidate]
            for alignment in find_similar_spans(
                texts[row],
                texts[source_row],
                uncovered[row],
                settings.shortest,
                settings.percent,
            ):
                uncovered[row][
                    alignment.first : alignment.first + alignment.length
                ] = False
                yield row, source_row, *alignment
