"""Exact search for text spans of any length that are similar to a span of a source text.

Score each shared token as ``100 - percent`` and each other token as ``-percent``. Two token sets meet the
Jaccard threshold ``percent`` if the total is non-negative. Prefix sums of these weights bound the score of any
span, which prunes most candidates, and a span can bridge a gap of any width if the surrounding matches offset it.
"""

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import (
    changes,
    first_occurrences,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Approximate number of matrix cells per batch when scoring span ends against source boundaries.
_CELLS_PER_BATCH = 1 << 18


class Alignment(NamedTuple):
    """A text span and a source span, each given by start position and length, with their Jaccard similarity."""

    first: int
    length: int
    source_first: int
    source_length: int
    similarity: float


def find_similar_spans(
    tokens: np.ndarray,
    source: np.ndarray,
    target_mask: np.ndarray,
    min_length: int,
    percent: int,
) -> Iterator[Alignment]:
    """Yield alignments covering every target token in a span of ``min_length`` or more with a similar source span.

    The source span must contain the span's first and last tokens and be at least ``percent`` of ``min_length`` long.
    """
    min_source_length = max(min_length * percent // 100, 1)
    if len(tokens) < min_length or len(source) < min_source_length:
        return
    if np.array_equal(tokens, source):
        yield Alignment(0, len(tokens), 0, len(source), 1.0)
        return
    # Encoding tokens by first occurrence leaves near-duplicates almost sorted, which speeds up searches.
    combined = np.concatenate([source, tokens]).astype(np.uint64)
    token_ids = first_occurrences(combined, np.zeros(len(combined), np.int64))
    source, tokens = token_ids[: len(source)], token_ids[len(source) :]
    matched = tokens < len(source)
    earlier = _previous_occurrences(tokens)
    for start, stop in _find_candidate_extents(
        matched, earlier, target_mask, min_length, percent
    ):
        extent_tokens = tokens[start:stop]
        source_positions = np.flatnonzero(_membership_mask(source, extent_tokens))
        full_alignment = _build_alignment(
            tokens, source, start, stop, source_positions[0], source_positions[-1] + 1
        )
        if (
            full_alignment.source_length >= min_source_length
            and full_alignment.similarity >= percent / 100
        ):
            yield full_alignment
            continue
        window_start = max(source_positions[0] - min_source_length + 1, 0)
        source_window = source[window_start : source_positions[-1] + min_source_length]
        positions = np.flatnonzero(matched[start:stop])
        is_collinear = np.array_equal(
            extent_tokens[positions], source[source_positions]
        )
        if (
            is_collinear
            and earlier[start:stop].max() < start
            and _previous_occurrences(source_window).max() < 0
        ):
            spans = _search_collinear(
                positions, source_positions - window_start, min_length, percent
            )
        else:
            spans = _search(
                extent_tokens,
                source_window,
                target_mask[start:stop],
                min_length,
                min_source_length,
                percent,
            )
        for span_start, span_stop, *source_bounds in spans:
            if target_mask[start + span_start : start + span_stop].any():
                yield _build_alignment(
                    tokens,
                    source,
                    start + span_start,
                    start + span_stop,
                    *(window_start + bound for bound in source_bounds),
                )


def align_pairs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sources: np.ndarray,
    source_offsets: np.ndarray,
    min_length: int,
    percent: int,
) -> np.ndarray:
    """Align a batch of (text, source) pairs, covering the same tokens as ``find_similar_spans``.

    Each output row holds a text index and an alignment. Pairs that are collinear, or similar from their first
    shared token to their last, take a vectorised fast path. Only the rest are searched individually.
    """
    num_pairs = len(offsets) - 1
    pair_ids = np.concatenate(
        [parent_indices(np.diff(source_offsets)), parent_indices(np.diff(offsets))]
    )
    token_ids = first_occurrences(np.concatenate([sources, tokens]), pair_ids)
    positions = np.flatnonzero(token_ids[len(sources) :] < len(sources))
    source_positions = token_ids[len(sources) + positions]
    in_intersection, in_union = np.zeros((2, len(pair_ids)), bool)
    in_intersection[source_positions] = True
    start, length = _bounding_spans(positions, offsets)
    source_start, source_length = _bounding_spans(
        np.flatnonzero(in_intersection[token_ids[: len(sources)]]), source_offsets
    )
    in_union[
        token_ids[
            concat_ranges(
                np.append(source_start, len(sources) + start),
                np.append(source_length, length),
            )
        ]
    ] = True
    intersection, union = (
        np.bincount(pair_ids[mask], minlength=num_pairs)
        for mask in (in_intersection, in_union)
    )

    is_full_match = (
        (length >= min_length)
        & (source_length >= min_length * percent // 100)
        & (100 * intersection >= percent * union)
    )
    alignments = np.column_stack(
        [
            np.arange(num_pairs),
            start,
            length,
            source_start,
            source_length,
            intersection / union.clip(1),
        ]
    )
    unresolved = (length >= min_length) & ~is_full_match
    is_collinear = unresolved & (length + source_length == intersection + union)
    is_collinear[
        pair_ids[source_positions[1:][source_positions[1:] < source_positions[:-1]]]
    ] = False

    positions, source_positions = (
        column[is_collinear[pair_ids[source_positions]]]
        for column in (positions, source_positions)
    )
    first_idx, last_idx = _find_collinear_spans(
        positions, source_positions, pair_ids[source_positions], min_length, percent
    )
    text_sizes, source_sizes, overlaps = (
        side[last_idx] + 1 - side[first_idx]
        for side in (positions, source_positions, np.arange(len(positions)))
    )
    collinear_columns = [
        pair_ids[source_positions[first_idx]],
        positions[first_idx],
        text_sizes,
        source_positions[first_idx],
        source_sizes,
        overlaps / (text_sizes + source_sizes - overlaps),
    ]
    alignments = np.vstack(
        [alignments[is_full_match], np.column_stack(collinear_columns)]
    )
    alignments[:, [1, 3]] -= np.column_stack([offsets, source_offsets])[
        alignments[:, 0].astype(np.int64)
    ]

    fallback_alignments = []
    for row in np.flatnonzero(unresolved & ~is_collinear):
        text, source = (
            tokens[offsets[row] : offsets[row + 1]],
            sources[source_offsets[row] : source_offsets[row + 1]],
        )
        fallback_alignments += [
            (row, *alignment)
            for alignment in find_similar_spans(
                text, source, np.ones(len(text), bool), min_length, percent
            )
        ]
    return np.vstack(
        [alignments, np.reshape(fallback_alignments, (-1, alignments.shape[1]))]
    )


def find_candidate_slice(
    tokens: np.ndarray,
    matched: np.ndarray,
    target_mask: np.ndarray,
    min_length: int,
    percent: int,
) -> slice:
    """Return a possibly empty slice covering every span with a target token and enough ``matched`` tokens."""
    extents = _find_candidate_extents(
        matched, _previous_occurrences(tokens), target_mask, min_length, percent
    )
    return slice(extents[0][0], extents[-1][1]) if extents else slice(0)


def find_candidate_sources(
    tokens: np.ndarray,
    places: np.ndarray,
    has_repeats: np.ndarray,
    target_mask: np.ndarray,
    min_length: int,
    percent: int,
) -> np.ndarray:
    """Return the indices of the sources for which ``find_similar_spans`` could cover a target token.

    ``places`` has one row per source, giving each token's position in it or -1. In a source without repeated
    tokens, a span has at least as many distinct tokens as there are positions between the two endpoints.
    """
    target_positions = np.append(np.flatnonzero(target_mask), len(tokens))
    starts = np.arange(len(tokens))
    min_ends = np.maximum(
        starts + min_length - 1,
        target_positions[np.searchsorted(target_positions, starts)],
    )
    min_ends = min_ends[min_ends < len(tokens)]
    matched = places >= 0
    match_weights = np.where(has_repeats, 100 - percent, 100)[:, None]
    prefix_sums = np.where(
        matched, match_weights, -percent * (_previous_occurrences(tokens) < 0)
    ).cumsum(axis=1)
    prefix_sums -= places * (percent * ~has_repeats)[:, None]
    suffix_max = np.maximum.accumulate(
        np.where(matched, prefix_sums, -(1 << 62))[:, ::-1], axis=1
    )[:, ::-1]
    meets_threshold = (
        suffix_max[:, min_ends] - prefix_sums[:, : len(min_ends)] >= percent - 100
    )
    return np.flatnonzero((meets_threshold & matched[:, : len(min_ends)]).any(axis=1))


def select_probe_tokens(
    tokens: np.ndarray,
    holders: np.ndarray,
    target_mask: np.ndarray,
    min_length: int,
    percent: int,
) -> np.ndarray:
    """Select probe tokens such that every source with a similar span contains at least one of them.

    ``holders`` is 0 for tokens that occur in no source, and only spans with a target token are considered.
    Tokens are selected rarest first, until the remaining ones alone cannot make any such span meet the threshold.
    """
    remaining = holders > 0
    earlier = _previous_occurrences(tokens)
    while extents := _find_candidate_extents(
        remaining, earlier, target_mask, min_length, percent
    ):
        positions = np.concatenate(
            [start + np.flatnonzero(remaining[start:stop]) for start, stop in extents]
        )
        remaining[
            positions[
                holders[positions] < 1 << int(holders[positions].min()).bit_length()
            ]
        ] = False
    return tokens[(holders > 0) & ~remaining]


def compute_required_overlap(
    tokens: np.ndarray,
    holders: np.ndarray,
    target_mask: np.ndarray,
    min_length: int,
    percent: int,
) -> tuple[np.ndarray, int]:
    """Return the distinct candidate tokens and how many of them a matching source must contain.

    Requires a text for which ``select_probe_tokens`` returns at least one token.
    """
    earlier = _previous_occurrences(tokens)
    extent_starts, extent_stops = np.array(
        _find_candidate_extents(holders > 0, earlier, target_mask, min_length, percent)
    ).T
    positions = concat_ranges(extent_starts, extent_stops - extent_starts)
    starts = concat_ranges(extent_starts, extent_stops - extent_starts - min_length + 1)
    min_distinct = int(
        _sliding_distinct_sums(np.ones(len(tokens)), earlier, min_length)[
            starts[holders[starts] > 0]
        ].min()
    )
    return np.unique(tokens[positions[holders[positions] > 0]]), -(
        -min_distinct * percent // 100
    )


def _bounding_spans(
    places: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the span covering each text's sorted positions, with length 0 if it has none."""
    bounds = np.searchsorted(places, offsets)
    padded = np.append(places, 0)
    starts = padded[bounds[:-1]]
    return starts, (padded[bounds[1:] - 1] + 1 - starts) * (np.diff(bounds) > 0)


def _sliding_distinct_sums(
    weights: np.ndarray, earlier: np.ndarray, window_size: int
) -> np.ndarray:
    """Sum the weights in the window starting at each position, counting only each token's first occurrence in it."""
    positions = np.flatnonzero(weights)
    entering_weights = np.bincount(
        np.maximum(earlier[positions], positions - window_size) + 1,
        weights[positions],
        len(weights),
    )
    return np.cumsum(entering_weights - weights) + weights


def _find_candidate_extents(
    matched: np.ndarray,
    earlier: np.ndarray,
    target_mask: np.ndarray,
    min_length: int,
    percent: int,
) -> list[tuple[int, int]]:
    """Return disjoint ranges covering all spans with matched endpoints, enough matched tokens and a target token.

    The first ``min_length`` tokens of a span are scored exactly. Beyond that, a token repeated within that distance
    adds nothing to the set, and one whose previous occurrence (``earlier``) is further back counts only if matched.
    """
    positions = np.flatnonzero(matched)
    if (
        not len(positions)
        or positions[-1] - positions[0] + 1 < min_length
        or not target_mask[positions[0] : positions[-1] + 1].any()
    ):
        return []
    weights = np.where(matched, 100 - percent, -percent)
    effective_weights, window_correction = weights, 0
    if earlier.max() >= 0:
        effective_weights = weights * (
            (earlier < 0) | matched & (np.arange(len(earlier)) - earlier >= min_length)
        )
        window_correction = _sliding_distinct_sums(
            weights - effective_weights, earlier, min_length
        )[positions]
    prefix_sums = lengths_to_offsets(effective_weights)
    suffix_max = np.maximum.accumulate(prefix_sums[positions[::-1] + 1])[::-1]
    stops = np.append(0, positions + 1)[
        np.searchsorted(
            -suffix_max, window_correction - prefix_sums[positions], side="right"
        )
    ]
    target_counts = lengths_to_offsets(target_mask)
    is_candidate = (stops - positions >= min_length) & (
        target_counts[stops] > target_counts[positions]
    )
    if not is_candidate.any():
        return []
    starts = positions[is_candidate]
    stops = np.maximum.accumulate(stops[is_candidate])
    gaps = np.flatnonzero(starts[1:] >= stops[:-1])
    return list(zip([starts[0], *starts[gaps + 1]], [*stops[gaps], stops[-1]]))


def _search_collinear(
    places: np.ndarray, source_places: np.ndarray, min_length: int, percent: int
) -> Iterator[tuple[int, int, int, int]]:
    """Find spans like ``_search`` from the positions of shared tokens, assuming matching order and no repeats."""
    first_idx, last_idx = _find_collinear_spans(
        places, source_places, 0, min_length, percent
    )
    return zip(
        places[first_idx],
        places[last_idx] + 1,
        source_places[first_idx],
        source_places[last_idx] + 1,
    )


def _find_collinear_spans(
    places: np.ndarray,
    source_places: np.ndarray,
    pair: np.ndarray | int,
    min_length: int,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last shared tokens of each maximal similar span in collinear texts.

    The best source span has the same endpoints as the text span, so one prefix sum scores all spans. The sum
    drops between consecutive ``pair`` IDs by more than any span can score, so spans never cross pairs.
    """
    prefix_sums = (
        (100 + percent) * np.arange(len(places))
        - percent * (places + source_places)
        - (pair << 40)
    )
    suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1]
    last_idx = (
        np.searchsorted(-suffix_max, 100 - percent - prefix_sums, side="right") - 1
    )
    first_idx = np.flatnonzero(places[last_idx] + 1 - places >= min_length)
    first_idx = first_idx[changes(np.maximum.accumulate(last_idx[first_idx]))]
    return first_idx, last_idx[first_idx]


def _search(
    tokens: np.ndarray,
    source: np.ndarray,
    target_mask: np.ndarray,
    min_length: int,
    least: int,
    percent: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the longest similar span from each start and its source span, if it covers a new target token.

    ``least`` is the minimum source span length. Adding the same token to both spans never lowers their
    similarity, so only positions where the texts diverge are tested.
    """
    vocabulary, token_ids = np.unique(
        np.concatenate([tokens, source]), return_inverse=True
    )
    tokens, source = token_ids[: len(tokens)], token_ids[len(tokens) :]
    earlier = _previous_occurrences(tokens)
    source_earlier = _previous_occurrences(source)
    matched = _membership_mask(tokens, source)
    starts, stops = _find_bidirectional_bounds(
        lambda text_tokens, source_tokens: _find_candidate_starts(
            text_tokens, source_tokens, min_length
        ),
        tokens,
        source,
    )
    first_position = np.full(len(vocabulary), len(source))
    last_position = np.zeros(len(vocabulary), np.int64)
    np.minimum.at(first_position, source, np.arange(len(source)))
    np.maximum.at(last_position, source, np.arange(len(source)))
    # A source span covers at least the range from the start token's last occurrence to the end token's first.
    prefix_scores = lengths_to_offsets(np.where(matched, 100, -percent * (earlier < 0)))
    prefix_penalties = percent * lengths_to_offsets(source_earlier < 0)
    start_scores = (
        prefix_scores[starts] - prefix_penalties[last_position[tokens[starts]]]
    )
    stop_scores = (
        prefix_scores[stops] - prefix_penalties[first_position[tokens[stops - 1]] + 1]
    )
    suffix_max = np.maximum.accumulate(stop_scores[::-1])[::-1]
    max_stops = np.append(0, stops)[
        np.searchsorted(-suffix_max, -start_scores, side="right")
    ]

    @cache
    def get_source_boundaries(has_enough_distinct: bool) -> np.ndarray:
        """Return candidate source span boundaries.

        If a span has few distinct tokens, its source span may have to pass a divergence point to be long enough.
        """
        window_boundaries = np.union1d(
            *_find_bidirectional_bounds(
                lambda source_tokens: _find_window_boundaries(source_tokens, least),
                source,
            )
        )
        return (
            min(
                np.union1d(
                    *_find_bidirectional_bounds(_find_divergence_points, source, tokens)
                ),
                window_boundaries,
                key=len,
            )
            if has_enough_distinct
            else window_boundaries
        )

    covered_end = 0
    target_counts = lengths_to_offsets(target_mask)
    for start, start_score, stop in np.column_stack([starts, start_scores, max_stops])[
        max_stops >= starts + min_length
    ].tolist():
        if target_counts[stop] <= (
            num_resolved := target_counts[max(start, covered_end)]
        ):
            continue
        ends = stops[
            (stops >= start + min_length)
            & (target_counts[stops] > num_resolved)
            & (stop_scores >= start_score)
        ]
        distinct_positions = start + np.flatnonzero(earlier[start:stop] < start)
        distinct_counts = np.searchsorted(distinct_positions, ends)
        is_candidate = (
            100 * lengths_to_offsets(matched[distinct_positions])[distinct_counts]
            >= percent * distinct_counts
        )
        ends = ends[is_candidate]
        min_scores = percent * distinct_counts[is_candidate]
        if not len(ends):
            continue
        first_seen = np.full(len(vocabulary), len(tokens))
        first_seen[tokens[distinct_positions]] = distinct_positions
        # Fast path: this minimal source range usually matches the longest span, so no other needs testing.
        low = last_position[tokens[start]]
        high = first_position[tokens[ends[-1] - 1]] + 1
        distinct_source_tokens = source[low:high][source_earlier[low:high] < low]
        if (
            high - low >= least
            and np.where(
                first_seen[distinct_source_tokens] < ends[-1], 100, -percent
            ).sum()
            >= min_scores[-1]
        ):
            yield start, (covered_end := ends[-1]), low, high
            continue
        boundaries = get_source_boundaries(bool(min_scores[0] >= 100 * least))
        for end, low, high in _sources(
            first_seen[source],
            source_earlier,
            boundaries,
            ends,
            min_scores,
            least,
            percent,
        ):
            if (
                tokens[start] in source[low:high]
                and tokens[end - 1] in source[low:high]
            ):
                yield start, end, low, high
                covered_end = end
                break


def _sources(
    entry: np.ndarray,
    earlier: np.ndarray,
    edges: np.ndarray,
    ends: np.ndarray,
    needed: np.ndarray,
    least: int,
    percent: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (end, source start, furthest similar source stop) for starts in ``edges``, visiting ``ends`` in reverse.

    ``entry`` gives each source token's first position in the text span, and ``needed`` the minimum score for
    each end. In the upper bounds, a repeated source token can only increase the score.
    """
    segment_ids = np.searchsorted(edges, np.arange(len(entry)), side="right")
    positions = np.flatnonzero(earlier < np.append(0, edges)[segment_ids])
    entry = entry[positions]
    earlier = earlier[positions]
    segment_ids = segment_ids[positions]
    edge_offsets = np.searchsorted(positions, edges)
    first_stop = np.searchsorted(edges, edges + least)
    width = len(edges) + 1
    batch_size = max(_CELLS_PER_BATCH // width, 1)
    for batch_start in reversed(range(0, len(ends), batch_size)):
        batch_ends = ends[batch_start : batch_start + batch_size]
        min_scores = needed[batch_start : batch_start + batch_size]
        cells = np.searchsorted(batch_ends, entry, side="right") * width + segment_ids
        match_scores = np.bincount(
            cells, 100 + percent * (earlier < 0), (len(batch_ends) + 1) * width
        ).reshape(-1, width)[:-1]
        bounds = (
            match_scores.cumsum(axis=0)
            - percent * np.bincount(segment_ids, earlier < 0, width)
        ).cumsum(axis=1)
        bounds[:, -1] = -np.inf
        suffix_max = np.maximum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
        rows, columns = np.nonzero(
            suffix_max[:, first_stop] - bounds[:, :-1] >= min_scores[:, None]
        )
        for row, column in zip(rows[::-1], columns[::-1]):
            prefix_sums = lengths_to_offsets(
                np.where(entry < batch_ends[row], 100, -percent)
                * (earlier < edges[column])
            )[edge_offsets]
            matches = np.flatnonzero(
                prefix_sums[first_stop[column] :] - prefix_sums[column]
                >= min_scores[row]
            )
            if len(matches):
                yield batch_ends[row], edges[column], edges[
                    first_stop[column] + matches[-1]
                ]


def _find_bidirectional_bounds(
    find_starts: Callable[..., np.ndarray], *texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and stops in the first text by applying ``find_starts`` to the original and reversed texts."""
    return (
        find_starts(*texts),
        len(texts[0]) - find_starts(*(text[::-1] for text in texts))[::-1],
    )


def _find_candidate_starts(
    tokens: np.ndarray, source: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the divergence points whose token has not occurred since the last window boundary.

    A span starting at any other divergence point can be extended backwards without changing its token set.
    """
    starts = _find_divergence_points(tokens, source)
    window_boundaries = _find_window_boundaries(tokens, min_length)
    return starts[
        _previous_occurrences(tokens)[starts]
        < window_boundaries[
            np.searchsorted(window_boundaries, starts, side="right") - 1
        ]
    ]


def _find_divergence_points(tokens: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the positions of token IDs that occur in ``other`` with a different predecessor or none."""
    vocab_size = max(tokens.max(), other.max()) + 1
    bigrams = tokens[:-1] * vocab_size + tokens[1:]
    other_bigrams = np.sort(other[:-1] * vocab_size + other[1:])
    bigram_counts = np.searchsorted(
        other_bigrams, bigrams, side="right"
    ) - np.searchsorted(other_bigrams, bigrams)
    return np.flatnonzero(
        np.bincount(other, minlength=vocab_size)[tokens] > np.append(0, bigram_counts)
    )


def _find_window_boundaries(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start positions of windows that do not contain the token immediately preceding them."""
    next_occurrences = len(tokens) - 1 - _previous_occurrences(tokens[::-1])[::-1]
    starts = np.arange(len(tokens) - window_size + 1)
    return starts[
        (starts == 0) | (next_occurrences[starts - 1] >= starts + window_size)
    ]


def _build_alignment(
    tokens: np.ndarray, source: np.ndarray, start: int, stop: int, low: int, high: int
) -> Alignment:
    text_span = tokens[start:stop]
    source_span = source[low:high]
    text_size, source_size, union_size = (
        np.count_nonzero(changes(np.sort(span)))
        for span in (text_span, source_span, np.append(text_span, source_span))
    )
    return Alignment(
        start,
        stop - start,
        low,
        high - low,
        (text_size + source_size - union_size) / union_size,
    )


def _membership_mask(tokens: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the token IDs that also occur in ``other``."""
    return np.bincount(other, minlength=tokens.max() + 1)[tokens] > 0


def _previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the position of each token's previous occurrence, or -1 if there is none."""
    previous = np.full(len(tokens), -1)
    if len(duplicate_idx := np.flatnonzero(~changes(np.sort(tokens)))):
        order = np.argsort(tokens, kind="stable")
        previous[order[duplicate_idx]] = order[duplicate_idx - 1]
    return previous
