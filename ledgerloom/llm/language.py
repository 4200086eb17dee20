"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A document is compressed
with every dictionary and assigned the language that gives the smallest output. The dictionaries are
bounded in size and broadcast, so prediction requires no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    get,
    greatest,
    length,
    lit,
    lower,
    min_by,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import list_array
from ledgerloom.llm.frames import limit_arrow_batch_size, unpack_struct

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 256

# Compress in chunks; otherwise a long text would soon match against itself instead of the dictionary.
_CHUNK_BYTES = 4096
_CONTROLS_TO_SPACES = bytes(max(byte, 0x20) for byte in range(256))
_RESULT_COLUMNS = ["lang_pred", "score", "margin", "rejected"]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one raw-content compression dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_documents: int = 512, excerpt_chars: int = 512
    ) -> "LanguageModel":
        """Build a dictionary for each ``lang`` label from a bounded sample of its documents.

        Samples up to ``sample_documents`` per language, taking ``excerpt_chars`` characters from a
        deterministic offset in each. Rows with no label or no letters are ignored; if none remain, the
        model is empty. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
        """
        doc_hash = xxhash64("doc_id", "text")
        start = (
            pmod(doc_hash, greatest(length("text") - excerpt_chars, lit(0)) + 1).cast(
                "int"
            )
            + 1
        )
        training_docs = docs.filter(col("lang").isNotNull() & _has_letter())
        # Sample one document per hash bucket, so a common language is never shuffled to a single task.
        buckets = training_docs.groupBy(
            "lang", pmod(F.hash(doc_hash), sample_documents)
        )
        excerpts = buckets.agg(
            min_by(substring("text", start, excerpt_chars), doc_hash).alias("excerpt")
        )
        content = array_join(array_sort(collect_set(lower("excerpt"))), " ").cast(
            "binary"
        )
        sample = excerpts.groupBy("lang").agg(content.alias("content"))
        languages = sample.orderBy("lang").take(MAX_LANGUAGES + 1)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang names more than {MAX_LANGUAGES} languages"
            )
        return cls({lang: bytes(content) for lang, content in languages})

    def predict(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Predict each row's language using only its full ``text``, adding or replacing these columns.

        - ``lang_pred``: the language with the smallest compressed size, with ties broken by name.
          It is ``und`` if the text is null or has no letters, or if the model is empty.
        - ``margin``: the size reduction relative to the second-best language; 0 for ``und``. A
          single-language model uses compression without a dictionary as the baseline.
        - ``rejected``: whether the margin is below ``min_margin``, making the prediction unreliable.
        - ``score``: the margin rescaled to [0, 1], with ``min_margin`` mapped to 0.5.
        """
        if min_margin <= 0:
            raise ValueError("min_margin must be positive")
        languages = sorted(self.dictionaries)
        dictionaries = [self.dictionaries[lang] for lang in languages] + [b""] * (
            2 - len(languages)
        )
        broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(dictionaries)

        @arrow_udf("array<long>")
        def compressed_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _build_compressor(content) for content in broadcast_dictionaries.value
            ]
            for texts in batches:
                sizes = [
                    size
                    for text in texts
                    for size in _sizes(text.as_py() or b"", compressors)
                ]
                yield list_array(
                    np.array(sizes, np.int64),
                    np.arange(len(texts) + 1) * len(compressors),
                )

        # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
        sizes = compressed_sizes.asNondeterministic()(
            when(_has_letter(), lower("text")).cast("binary")
        )
        with_sizes = limit_arrow_batch_size(docs).select(
            struct("*").alias("row"), sizes.alias("sizes")
        )
        best_size = array_min("sizes")
        baseline_size = sort_array("sizes")[1]
        best_lang = get(
            lit([*languages, UNDETERMINED]),
            array_position("sizes", best_size).cast("int") - 1,
        )
        if len(languages) == 1:
            best_lang = lit(languages[0])
            best_size = col("sizes")[0]
        margin = when(best_size > 0, 1 - best_size / baseline_size).otherwise(0.0)
        predictions = with_sizes.withColumns(
            {
                "lang_pred": when(best_size > 0, best_lang).otherwise(UNDETERMINED),
                "score": 1 - F.pow(0.5, margin / min_margin),
                "margin": margin,
                "rejected": margin < min_margin,
            }
        )
        return unpack_struct(predictions, "row", _RESULT_COLUMNS)

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter out rows rejected by ``predict``, leaving the input columns unchanged."""
        predictions = self.predict(
            docs.select(struct("*").alias("document"), "text"), min_margin
        )
        return predictions.filter(~col("rejected")).select("document.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalise_text(text: bytes) -> bytes:
    """Drop ASCII digits and punctuation, which all languages share, and replace control characters with spaces."""
    return text.translate(
        _CONTROLS_TO_SPACES, (string.digits + string.punctuation).encode()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A positive target length disables literal compression, so all savings come from matches.
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_FAST,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=1,
        min_match=5,
        target_length=1,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        _normalise_text(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    text = _normalise_text(text)
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
