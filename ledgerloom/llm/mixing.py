"""Mix sources to target weights by allocating fixed-size word blocks to shards.

Each source's documents are concatenated in a seeded order, repeated if the source is upsampled, and
the resulting word stream is split into blocks. Blocks are allocated to sources by the Sainte-Laguë
method, which gives every shard an integer quota per source and keeps any range of consecutive shards
close to the weights. A seeded permutation then selects which of a source's blocks fill those quotas.

Planning shuffles only ids and sizes, and collects one row per source.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import gcd
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from ledgerloom.llm.apportionment import allocate_capped_shares, sainte_lague
from ledgerloom.llm.batches import Batches
from ledgerloom.llm.frames import order_chunk, store
from ledgerloom.llm.words import word_count
from ledgerloom.operators.ordering import sum_before, with_window_columns
from ledgerloom.operators.skew import lookup

MAX_SOURCES = 10_000

_SHARE_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "party": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
    | dict.fromkeys(["blocks", "stride", "shift"], pa.int64())
)


@dataclass(frozen=True)
class MixSettings:
    """Mix settings: ``budget`` is the output size as a fraction of the corpus; ``max_epochs`` caps uses per word."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    blocks_per_shard: int = 8192
    seed: int = 0


class SourceAllocation(NamedTuple):
    """One source's allocation in the mix. Its ``t``-th selection is block ``(stride * t + shift) mod blocks``."""

    source: str | None
    party: int
    source_size: int
    target: float
    blocks: int
    stride: int
    shift: int


class SizedCorpus:
    """Documents with word counts that are computed once and reused across mixes.

    A null source is treated as its own source, null text has zero words, and null ids are preserved.
    Duplicate rows are counted separately. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.docs = docs
        doc_sizes = docs.select(
            "doc_id",
            "source",
            _row_key().alias("row_key"),
            word_count("text").alias("size"),
        )
        self.sizes = store(doc_sizes, "sizes")
        totals = (
            self.sizes.groupBy("source")
            .sum("size")
            .orderBy(asc_nulls_last("source"))
            .take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"The column source names more than {MAX_SOURCES} sources")
        self.source_sizes: dict[str | None, int] = dict(totals)

    def mix(
        self, weights: Mapping[str | None, float], settings: MixSettings = MixSettings()
    ) -> "Mix":
        """Plan a mix. Sources missing from ``weights`` get zero weight."""
        return Mix(self, apportion(self.source_sizes, weights, settings), settings)


class Mix:
    """A mix plan in which each source's target is rounded to whole blocks."""

    def __init__(
        self,
        corpus: SizedCorpus,
        allocations: list[SourceAllocation],
        settings: MixSettings,
    ) -> None:
        self.shares, self.settings = allocations, settings
        self._docs = corpus.docs
        table = pa.Table.from_pylist(
            [allocation._asdict() for allocation in allocations], _SHARE_SCHEMA
        )
        self._shares = broadcast(corpus.docs.sparkSession.createDataFrame(table))
        sources = self._shares.withColumnRenamed("source", "name")
        with_sort_key = corpus.sizes.join(
            sources, col("source").eqNullSafe(col("name"))
        ).withColumn("draw", xxhash64(lit(settings.seed), "row_key"))
        with_offsets = with_window_columns(
            with_sort_key,
            ["party"],
            ["draw"],
            order_chunk("draw"),
            start=sum_before(col("size")),
        )
        self._line = with_offsets.withColumn(
            "line_end", col("blocks") * settings.block_words
        )

    def quotas(self) -> DataFrame:
        """Return the block ``quota`` and first selection index (``first_turn``) per ``shard`` and ``source``."""
        targets = np.array([allocation.target for allocation in self.shares])
        blocks = np.array([allocation.blocks for allocation in self.shares], np.int64)
        per_shard = self.settings.blocks_per_shard

        def compute_quotas(batches: Batches) -> Batches:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                before, after = (
                    sainte_lague(targets, blocks, num_shards * per_shard)
                    for num_shards in (shard, shard + 1)
                )
                source_idx = np.flatnonzero(after > before)
                columns = [
                    np.full(len(source_idx), shard),
                    source_idx,
                    before[source_idx],
                    (after - before)[source_idx],
                ]
                yield pa.record_batch(
                    columns, ["shard", "party", "first_turn", "quota"]
                )

        shards = self._docs.sparkSession.range(-(-int(blocks.sum()) // per_shard))
        quotas = shards.mapInArrow(
            compute_quotas, "shard long, party long, first_turn long, quota long"
        )
        return quotas.join(self._shares.select("party", "source"), "party")

    def blocks(self) -> DataFrame:
        """Return the read plan for each ``shard``: one row per document segment in a ``block`` of a ``source``.

        A segment covers ``words`` words from the zero-based offset ``first_word``, in the given ``epoch``.
        """
        columns = ["shard", "source", "block", "doc_id", "epoch", "first_word", "words"]
        return self._parts(self._line).select(*columns)

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        return self._usage().select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mix as complete input rows, repeated once per use. Rows with no words are excluded.

        A document truncated by its source's last block counts as a use if at least half of it is selected.
        """
        use_count = F.sum(expr("(2 * taken + size) div (2 * size)")).alias("uses")
        join_key = struct("row_key", "doc_id").alias("identity")
        selected = (
            self._usage()
            .filter("taken > 0")
            .groupBy(join_key)
            .agg(use_count)
            .filter("uses > 0")
        )
        keyed_docs = self._docs.select(
            _row_key().alias("row_key"), "doc_id", struct("*").alias("row")
        )
        selected_docs = (
            keyed_docs.select(join_key, "row")
            .dropDuplicates(["identity"])
            .join(selected, "identity")
        )
        return selected_docs.select("row", explode(sequence(lit(1), "uses"))).select(
            "row.*"
        )

    def _usage(self) -> DataFrame:
        doc_offsets = store(self._line, "line")
        segments = self._parts(doc_offsets)
        word_counts = segments.groupBy("party", "start", "size").agg(
            F.sum("words").alias("taken")
        )
        return lookup(doc_offsets, word_counts, ["party", "start", "size"]).fillna(
            0, "taken"
        )

    def _selected_blocks(self) -> DataFrame:
        selections = self.quotas().withColumn(
            "turn", expr("explode(sequence(first_turn, first_turn + quota - 1))")
        )
        block = expr(
            "CAST((CAST(stride AS DECIMAL(19)) * CAST(turn AS DECIMAL(18)) + shift) % blocks AS LONG)"
        )
        return selections.join(self._shares.drop("source"), "party").select(
            "shard", "party", block.alias("block")
        )

    def _parts(self, doc_offsets: DataFrame) -> DataFrame:
        block_words = self.settings.block_words
        doc_epochs = (
            doc_offsets.filter("size > 0 AND start < line_end")
            .withColumn(
                "epoch",
                expr("explode(sequence(0, (line_end - 1 - start) div source_size))"),
            )
            .withColumn("begin", expr("start + epoch * source_size"))
            .withColumn("end", expr("least(begin + size, line_end)"))
        )
        segments = (
            doc_epochs.withColumn(
                "block",
                expr(
                    f"explode(sequence(begin div {block_words}, (end - 1) div {block_words}))"
                ),
            )
            .withColumn(
                "first_word", expr(f"greatest(block * {block_words} - begin, 0)")
            )
            .withColumn(
                "words",
                expr(f"least(end, (block + 1) * {block_words}) - begin - first_word"),
            )
        )
        return segments.join(self._selected_blocks(), ["party", "block"])


def apportion(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    settings: MixSettings,
) -> list[SourceAllocation]:
    """Compute each source's target word count, total block count and block permutation."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A source's weight cannot be negative")
    word_caps = [settings.max_epochs * size for size in sizes.values()]
    word_budget = Fraction(settings.budget) * sum(sizes.values())
    targets = allocate_capped_shares(
        word_budget, [Fraction(weights.get(source, 0)) for source in sizes], word_caps
    )
    block_caps = np.array(word_caps, np.int64) // settings.block_words
    blocks = sainte_lague(
        np.array(targets, float), block_caps, round(sum(targets) / settings.block_words)
    ).tolist()
    return [
        SourceAllocation(
            source,
            idx,
            size,
            float(targets[idx]),
            blocks[idx],
            *_draw_permutation(blocks[idx], source, settings),
        )
        for idx, (source, size) in enumerate(sizes.items())
    ]


def _draw_permutation(
    num_blocks: int, source: str | None, settings: MixSettings
) -> tuple[int, int]:
    rng = Random(f"{settings.seed}/{source!r}")
    stride = next(
        step
        for step in count(rng.randint(num_blocks // 3, 2 * num_blocks // 3))
        if gcd(step, num_blocks) == 1
    )
    return stride, rng.randint(0, num_blocks)


def _row_key() -> Column:
    return xxhash64("doc_id", isnull("source"), "source", "text")
