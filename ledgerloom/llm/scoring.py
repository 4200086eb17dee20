"""Score texts with a context-mixing language model and a unigram baseline.

A single pass counts all words and byte n-grams in the training texts. The n-grams populate a bounded-size
hash table, which is broadcast. One mixer is then trained online per n-gram partition, and their parameters
are averaged. Word counts are exact for any vocabulary size: the bounded set of frequent words is broadcast,
and the remaining words are looked up with a join, which keeps hot keys out of that join.
"""

import math
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    size,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.arrays import lengths_to_offsets, segment_sums
from ledgerloom.llm.batches import (
    Batches,
    list_array,
    columns_to_numpy,
    rebatch_by_size,
)
from ledgerloom.llm.context_mixing import (
    CostCache,
    Mixer,
    extract_byte_ngrams,
    update_bit_counts,
    pack_slot_states,
)
from ledgerloom.llm.frames import (
    limit_arrow_batch_size,
    select_keyed_texts,
    store,
    text_bytes,
)
from ledgerloom.llm.words import Words, split_words
from ledgerloom.operators.skew import lookup

MAX_TABLE_BITS = 23
# A short word is frequent if it accounts for at least 1 in this many tokens, which caps the number of such words.
MAX_FREQUENT_WORDS = 1 << 21

_FREQUENT_WORD_BYTES = 32
_STRIPE_BITS = 14
_GRAMS_PER_TRAINING_TASK = 500_000
_CHUNK_BYTES = 1 << 20
_CHUNKS_PER_MERGE = 4
_KEYS_PER_FLUSH = 700_000


@dataclass(frozen=True)
class CorpusModel:
    """A model fitted on a training corpus. ``tokens`` counts all words plus one end-of-text token per text."""

    states: Broadcast
    parameters: np.ndarray
    word_counts: DataFrame
    frequent_words: Broadcast
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "CorpusModel":
        """Fit on the full ``text`` of every row. Nulls are treated as empty, and duplicate rows are all counted.

        On empty input, the model assigns probability 0.5 to every bit and the baseline scores every text 0.
        """
        sc = docs.sparkSession.sparkContext
        training_df = limit_arrow_batch_size(docs).select(text_bytes().alias("text"))
        partial_counts = training_df.mapInArrow(
            _count_words_and_grams, "word binary, gram long, n long"
        )
        counts = store(
            partial_counts.groupBy("word", "gram").agg(F.sum("n").alias("n")),
            "corpus_counts",
        )
        words, ngrams = (
            counts.filter(f"{key_col} IS NOT NULL").select(key_col, "n")
            for key_col in ("word", "gram")
        )
        n_tokens, vocab_size, n_texts, n_distinct_ngrams = counts.selectExpr(
            "coalesce(sum(n) FILTER (WHERE word IS NOT NULL), 0)",
            "count(word)",
            "coalesce(sum(n) FILTER (WHERE word = X''), 0)",
            "count(gram)",
        ).first()

        partitioned = ngrams.repartition(
            n_distinct_ngrams // _GRAMS_PER_TRAINING_TASK + 1, "gram"
        )
        table_bits = min(
            max((16 * n_distinct_ngrams).bit_length(), _STRIPE_BITS), MAX_TABLE_BITS
        )
        states = sc.broadcast(_build_state_table(partitioned, table_bits))
        is_frequent = (col("n") >= n_tokens / MAX_FREQUENT_WORDS) & (
            length("word") <= _FREQUENT_WORD_BYTES
        )
        frequent_words = sc.broadcast(
            words.filter(is_frequent).toArrow().combine_chunks()
        )
        return cls(
            states,
            _train_mixer(partitioned, states),
            words,
            frequent_words,
            n_texts,
            n_tokens,
            vocab_size,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per input row, including null ids and duplicates. Extra columns are ignored.

        - ``doc_id``; ``n_tokens``: words plus the end-of-text token; ``n_known``: tokens seen in training.
        - ``base_score``: the unigram log10 probability of the tokens, with add-one smoothing.
        - ``score``: the model's log10 probability of the normalized text (lowercased, single-spaced, end marker).
        - ``n_bytes``: the normalized length; ``bits_per_byte``. A null or empty text has only the end marker.
        """
        states = self.states
        parameters = self.parameters
        frequent_words = self.frequent_words

        def score_partition(batches: Batches) -> Batches:
            cache = CostCache(Mixer(states.value, parameters))
            for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
                words = split_words(batch["text"])
                stats = _compute_coding_cost(
                    words, cache
                ) | _sum_frequent_word_log_counts(words, frequent_words.value)
                yield pa.record_batch({"doc_id": batch["doc_id"]} | stats)

        schema = "doc_id long, bits double, n_bytes long, n_words long, frequent_sum double, rare array<binary>"
        scored = (
            select_keyed_texts(docs).drop("variant").mapInArrow(score_partition, schema)
        )
        with_row_ids = scored.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
        scored = store(with_row_ids, "measured")
        rare = lookup(
            scored.select("row", explode("rare").alias("word")),
            self.word_counts,
            "word",
            "inner",
        )
        rare = rare.groupBy("row").agg(
            count("*").alias("rare_known"), expr("sum(log10(n + 1))").alias("rare_sum")
        )

        n_tokens = col("n_words") + 1
        log_counts = (
            col("frequent_sum") + zeroifnull("rare_sum") + math.log10(self.texts + 1)
        )
        return scored.join(rare, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                col("n_words")
                - col("n_rare")
                + zeroifnull("rare_known")
                + min(self.texts, 1)
            ).alias("n_known"),
            (
                log_counts
                - n_tokens * math.log10(self.tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            (col("bits") * -math.log10(2)).alias("score"),
            "n_bytes",
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )


def _count_words_and_grams(batches: Batches) -> Batches:
    """Yield partial word and n-gram counts for one partition. End of text is counted as the empty word."""
    counts = map(_count_chunk, rebatch_by_size(batches, "text", _CHUNK_BYTES))
    buffers = {"word": [], "gram": []}
    while pending := list(islice(counts, _CHUNKS_PER_MERGE)):
        for key_col, tables in zip(buffers, zip(*pending)):
            grouped = pa.concat_tables([*buffers[key_col], *tables]).group_by(
                key_col, use_threads=False
            )
            buffers[key_col] = [
                grouped.aggregate([("n", "sum")]).rename_columns([key_col, "n"])
            ]
            pa.default_memory_pool().release_unused()
            if buffers[key_col][0].num_rows >= _KEYS_PER_FLUSH:
                yield from _to_count_batches(buffers[key_col].pop())
    for totals in chain(*buffers.values()):
        yield from _to_count_batches(totals)


def _to_count_batches(totals: pa.Table) -> Batches:
    for batch in totals.to_batches(1 << 16):
        null_columns = {
            "word": pa.nulls(len(batch), pa.binary()),
            "gram": pa.nulls(len(batch), pa.int64()),
        }
        yield pa.record_batch(
            null_columns | dict(zip(batch.column_names, batch.columns))
        )


def _count_chunk(batch: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
    words = split_words(batch["text"])
    tokens = pa.chunked_array([words.strings(), pa.repeat(b"", batch.num_rows)])
    ngram_counts = np.unique(extract_byte_ngrams(words)[0], return_counts=True)
    return pa.table(tokens.value_counts().flatten(), ["word", "n"]), pa.table(
        list(ngram_counts), ["gram", "n"]
    )


def _build_state_table(ngrams: DataFrame, table_bits: int) -> np.ndarray:
    """Aggregate n-gram bit counts into one state table by summing per-task tables stripe by stripe."""

    def count_bits(batches: Batches) -> Batches:
        counts = np.zeros((1 << table_bits, 2), np.float32)
        for batch in batches:
            update_bit_counts(counts, *columns_to_numpy(batch, "gram", "n"))
        for stripe, stripe_counts in enumerate(counts.reshape(-1, 2 << _STRIPE_BITS)):
            yield pa.record_batch(
                {"stripe": [stripe], "cells": [stripe_counts.tobytes()]}
            )

    def merge_stripes(batches: Batches) -> Batches:
        partials = (
            pair
            for batch in batches
            for pair in zip(batch["stripe"].to_pylist(), batch["cells"])
        )
        for stripe, group in groupby(partials, itemgetter(0)):
            counts = sum(
                np.frombuffer(cells.as_buffer(), np.float32) for _, cells in group
            )
            yield pa.record_batch(
                {
                    "stripe": [stripe],
                    "cells": [pack_slot_states(counts.reshape(-1, 2)).tobytes()],
                }
            )

    schema = "stripe long, cells binary"
    stripes = (
        ngrams.mapInArrow(count_bits, schema)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    states = np.zeros(1 << table_bits, "<u2")
    for stripe, cells in stripes.mapInArrow(merge_stripes, schema).collect():
        states.reshape(-1, 1 << _STRIPE_BITS)[stripe] = np.frombuffer(cells, "<u2")
    return states


def _train_mixer(ngrams: DataFrame, states: Broadcast) -> np.ndarray:
    def train_partition(batches: Batches) -> Batches:
        mixer = Mixer(states.value)
        for batch in batches:
            mixer.learn(*columns_to_numpy(batch, "gram", "n"))
        yield pa.record_batch(
            {"number": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    trained = ngrams.sortWithinPartitions(xxhash64("gram")).mapInArrow(
        train_partition, "number long, value float"
    )
    parameters = Mixer(states.value).parameters
    for index, value in trained.groupBy("number").avg("value").collect():
        parameters[index] = value
    return parameters


def _compute_coding_cost(words: Words, cache: CostCache) -> dict[str, np.ndarray]:
    ngrams, offsets = extract_byte_ngrams(words)
    return {
        "bits": segment_sums(cache.costs(ngrams), offsets, np.float64),
        "n_bytes": np.diff(offsets),
    }


def _sum_frequent_word_log_counts(
    words: Words, frequent_words: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """For each text, sum log10(count + 1) over its frequent words and list its remaining words."""
    strings = words.strings()
    counts = (
        frequent_words["n"]
        .take(pc.index_in(strings, frequent_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = counts == 0
    return {
        "n_words": np.diff(words.offsets),
        "frequent_sum": segment_sums(np.log10(counts + 1), words.offsets, np.float64),
        "rare": list_array(
            strings.filter(is_rare),
            lengths_to_offsets(segment_sums(is_rare, words.offsets, np.int64)),
        ),
    }
